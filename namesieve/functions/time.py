"""Date expressions for timestamps without a time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import to_date, trunc

from namesieve.functions.text import ColumnOrName


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month, independent of the session time zone."""
    return trunc(to_date(timestamp), "month")
