"""Union names from any number of source tables and normalize them to keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    posexplode,
    zeroifnull,
)

from namesieve.columns import KEY, NAME, RAW_NAME, SOURCE
from namesieve.frames import union_all
from namesieve.functions.text import has_key, to_key


def union_source_rows(sources: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union all source rows as (source, name, *columns); the schemas may otherwise differ."""
    return union_all(
        df.select(lit(source).alias(SOURCE), NAME, *columns)
        for source, df in sources.items()
    )


def get_distinct_raw_names(df: DataFrame) -> DataFrame:
    """Return the distinct non-null names without normalizing them."""
    return df.select(col(NAME).alias(RAW_NAME)).dropna().distinct()


def normalize_to_keys(df: DataFrame) -> DataFrame:
    """Replace each name with its normalized key, dropping rows that have no key."""
    return df.filter(has_key(NAME)).withColumn(KEY, to_key(NAME))


def distinct_keys(df: DataFrame) -> DataFrame:
    """Return the distinct non-empty keys of the input names.

    Names are heavily duplicated, so deduplicating first is cheaper than normalizing every row.
    """
    # The optimizer would drop a distinct nested under another; the count filter prevents that.
    names = df.groupBy(NAME).count().filter(col("count") > 0)
    return normalize_to_keys(names.select(NAME)).distinct()


def count_rows_per_key(df: DataFrame) -> DataFrame:
    """Return each key with ``n_rows``, its row count across all spellings."""
    name_counts = df.groupBy(NAME).count()
    return (
        normalize_to_keys(name_counts).groupBy(KEY).agg(F.sum("count").alias("n_rows"))
    )


def get_first_arrivals(df: DataFrame) -> DataFrame:
    """Return the earliest ``arrived_at`` for each key, ignoring rows where it is null."""
    earliest = F.min("arrived_at").alias("arrived_at")
    name_arrivals = df.dropna(subset="arrived_at").groupBy(NAME).agg(earliest)
    return normalize_to_keys(name_arrivals).groupBy(KEY).agg(earliest)


def exclude_stored_keys(keys: DataFrame, mapping: DataFrame) -> DataFrame:
    """Drop rows whose key is already in the mapping, regardless of its stored match result."""
    return keys.join(mapping.select(KEY).distinct(), KEY, "left_anti")


def reconcile_keys(sources: Mapping[str, DataFrame], mapping: DataFrame) -> DataFrame:
    """Reconcile source keys with the stored mapping in a single pass.

    Returns one row per source or stored key, with ``spellings`` (an array of distinct name counts
    per source, in the order of `sources`), ``stored_rows``, ``is_key`` and ``is_pending``. Names
    without a key are counted under null or '', and stored rows with a null key are counted in a
    separate row. A mapping that is bucketed by key is not shuffled.
    """
    source_keys = (
        union_source_rows(sources).distinct().select(SOURCE, to_key(NAME).alias(KEY))
    )
    spelling_counts = array(*[count_if(col(SOURCE) == source) for source in sources])
    key_counts = source_keys.groupBy(KEY).agg(spelling_counts.alias("spellings"))
    reconciled = key_counts.join(mapping.groupBy(KEY).count(), KEY, "full").select(
        KEY,
        coalesce("spellings", lit([0] * len(sources)).cast("array<bigint>")).alias(
            "spellings"
        ),
        zeroifnull("count").alias("stored_rows"),
        (isnotnull("spellings") & isnotnull(KEY) & (col(KEY) != "")).alias("is_key"),
    )
    return reconciled.withColumn(
        "is_pending", col("is_key") & (col("stored_rows") == 0)
    )


def get_pending_keys_by_source(
    sources: Mapping[str, DataFrame], mapping: DataFrame
) -> DataFrame:
    """Return the keys not yet in the mapping, with one row per source that contains them."""
    return (
        reconcile_keys(sources, mapping)
        .filter("is_pending")
        .select(KEY, posexplode("spellings").alias("place", "spellings"))
        .filter(col("spellings") > 0)
        .select(KEY, lit(list(sources))[col("place")].alias(SOURCE))
    )
