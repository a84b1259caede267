"""Sorting and ranking without shuffling a whole table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from namesieve.functions.text import ColumnOrName
from namesieve.workspace import materialize


def with_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], alias: str
) -> DataFrame:
    """Sort a DataFrame and add a consecutive, zero-based row index.

    Rows are numbered within each range partition, then offset by the row counts of the preceding
    partitions. Only those counts, one row per partition, are shuffled to a single task.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    sizes = partitioned.groupBy("_range").agg(
        count("*").alias("size"), F.min("_id").alias("first")
    )
    preceding_rows = F.sum("size").over(Window.orderBy("_range")) - col("size")
    offsets = sizes.select("_range", (preceding_rows - col("first")).alias("_shift"))
    index = col("_id") + col("_shift")
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns, index.alias(alias)
    )


def top_per_group(
    df: DataFrame, group_by: str | list[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a one-based row number in ``place``.

    Spark applies the limit both before and after the shuffle, so each task sends at most `k` rows
    per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def first_per_group(
    df: DataFrame, group_by: str | list[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group in the given sort order."""
    return top_per_group(df, group_by, order_by, 1).drop("place")
