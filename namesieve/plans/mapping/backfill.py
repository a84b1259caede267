"""Backfill the mapping as if the matching job had run at the end of every month."""

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from namesieve.columns import KEY, MAPPING_SCHEMA, NO_MATCH, TERM
from namesieve.functions.time import truncate_to_month
from namesieve.operators.dictionary import Dictionary, get_first_listed_times
from namesieve.operators.joins import lookup, materialize_with_size
from namesieve.operators.keys import get_first_arrivals, exclude_stored_keys
from namesieve.sources.stored import ParquetTable, StoredTable
from namesieve.sources.tables import Tables
from namesieve.workspace import materialize, new_scratch_path


def monthly_mapping_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a mapping table partitioned by the month in which each key was processed."""
    return ParquetTable(
        spark, path, f"{MAPPING_SCHEMA}, run_month date", "run_month"
    ).finish()


def backfill(
    arrivals: DataFrame,
    master_list: DataFrame,
    target: StoredTable,
    months_per_write: int = 12,
) -> None:
    """Match each key against the master list as of the month of its first ``arrived_at``.

    Months are independent, so they are matched and written in batches of `months_per_write`. An
    interrupted backfill resumes with the keys that are not yet stored. Terms with a null
    ``added_at`` are treated as always listed.
    """
    keys = get_first_arrivals(arrivals).select(
        KEY, truncate_to_month("arrived_at").alias("run_month")
    )
    pending = materialize(exclude_stored_keys(keys, target.read()))
    months = sorted(
        row.run_month for row in pending.select("run_month").distinct().collect()
    )
    dictionary = Dictionary(master_list)
    listed_times = materialize_with_size(get_first_listed_times(master_list))
    was_listed = isnull("listed_at") | (
        truncate_to_month("listed_at") <= col("run_month")
    )

    def build_mapping(start_month: date, end_month: date) -> DataFrame:
        batch_keys = pending.filter(col("run_month").between(start_month, end_month))
        matches = lookup(dictionary.matches(batch_keys), listed_times, TERM).filter(
            was_listed
        )
        return batch_keys.join(matches.select(KEY, TERM), KEY, "left").fillna(
            {TERM: NO_MATCH}
        )

    for batch in batched(months, months_per_write):
        target.append(build_mapping(batch[0], batch[-1]).hint("rebalance", "run_month"))


def backfill_monthly_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the mapping by month, using listing load times and product save times."""
    tables = Tables(spark, data_dir)
    target = monthly_mapping_table(
        spark, output or new_scratch_path(spark, "monthly-mapping")
    )
    backfill(tables.arrivals(), tables.master_list(), target)
    return target.read()
