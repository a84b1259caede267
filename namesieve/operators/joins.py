"""Skew-resistant equi-joins for data where one join key holds a large share of the rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from namesieve.frames import prefix_columns, create_small_df
from namesieve.settings import broadcast_limit, runtime_join_filters, shuffle_partitions
from namesieve.workspace import materialize, materialize_with_totals, write_scratch

# Sampling is only used to detect hot keys; the join itself processes all rows.
SAMPLE_FRACTION = 0.02

# Per-row and per-field overhead in a broadcast hash table, excluding the data itself.
_ROW_BYTES = 32
_FIELD_BYTES = 12

# A runtime Bloom filter would saturate for tables above this multiple of the broadcast limit.
_FILTER_REDUCTION_FACTOR = 16

# Maps the hash of each hot join key to its number of salts.
Salts = dict[int, int]


def min_row_bytes(n_columns: int) -> int:
    """Return the `total_bytes` estimate for one numeric row; strings and arrays add more."""
    return _ROW_BYTES + _FIELD_BYTES * n_columns


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates a DataFrame's broadcast size in bytes."""
    size = lit(min_row_bytes(len(df.columns))).cast("bigint")
    for field in df.schema:
        column = col(field.name)
        if isinstance(field.dataType, (StringType, BinaryType, ArrayType, StructType)):
            size += coalesce(octet_length(column.cast("string")), lit(0))
        if isinstance(field.dataType, ArrayType):
            size += coalesce(array_size(column), lit(0)) * _ROW_BYTES
    return coalesce(F.sum(size), lit(0))


@dataclass(frozen=True)
class Measured:
    """A DataFrame with a known upper bound on its `total_bytes`."""

    frame: DataFrame
    size: int

    @property
    def fits(self) -> bool:
        """Whether the DataFrame is within `settings.broadcast_limit`."""
        return self.size <= broadcast_limit(self.frame.sparkSession)

    @property
    def needs_filter(self) -> bool:
        """Whether the DataFrame is too large to broadcast but small enough for a Bloom filter."""
        limit = broadcast_limit(self.frame.sparkSession)
        return limit < self.size <= limit * _FILTER_REDUCTION_FACTOR

    def narrowed(self, df: DataFrame) -> "Measured":
        """Wrap a DataFrame no larger than this one, measuring it only if `fits` is false."""
        return Measured(df, self.size) if self.fits else materialize_with_size(df)


def materialize_with_size(df: DataFrame) -> Measured:
    """Materialize a DataFrame and estimate its size in the same pass."""
    rows, totals = materialize_with_totals(df, size=total_bytes(df))
    return Measured(rows, totals["size"])


def lookup(
    rows: DataFrame,
    table: DataFrame | Measured,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    rescan: bool = False,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to `table` with a broadcast join if it fits, falling back to `salted_join`.

    Salting samples `rows`, so they are materialized first. To skip that, pass a `sample`, or set
    `rescan` when the rows are cheap to recompute (e.g. a scan or an explode).
    """
    on = [on] if isinstance(on, str) else list(on)
    table = table if isinstance(table, Measured) else materialize_with_size(table)
    if table.fits:
        return rows.join(broadcast(table.frame), on, how)
    if sample is None and not rescan:
        rows = materialize(rows)
    return salted_join(rows, table.frame, on, how, sample)


def sparse_lookup(
    scan_df: DataFrame, table: Measured, on: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or semi `lookup` where few rows match and each has at most one match.

    If the table `needs_filter`, Spark's runtime filter drops most unmatched rows before the
    shuffle. Spark only applies it to file scans, so `on` must then derive from a scan's columns.
    Salting would hide that scan from the optimizer, so hot keys are joined separately instead.
    """
    if not table.needs_filter:
        return lookup(scan_df, table, on, how, rescan=True)
    hot_hashes = list(_compute_salts_from_sample(sample_rows(scan_df), [on]))
    # Spark only builds a runtime filter from a side that has a predicate, so always supply one.
    is_cold_key = (
        ~xxhash64(on).isin(hot_hashes) if hot_hashes else pmod(F.hash(on), 2) >= 0
    )
    joined = scan_df.filter(is_cold_key).join(
        table.frame.filter(is_cold_key).hint("merge"), on, how
    )
    if hot_hashes:
        joined = joined.union(
            lookup(scan_df, table.frame.filter(~is_cold_key), on, how, rescan=True)
        )
    with runtime_join_filters(scan_df.sparkSession):
        return write_scratch(joined)


def sample_rows(rows: DataFrame) -> DataFrame:
    """Sample rows for hot key detection."""
    # PySpark ignores the seed keyword unless fraction is also passed by keyword.
    return rows.sample(fraction=SAMPLE_FRACTION, seed=0)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str = "inner",
    left_sample: DataFrame | None = None,
    left_salts: Salts | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting hot keys to spread them across tasks.

    A key gets one salt per average-sized partition it fills on one side, and its rows on the other
    side are replicated once per salt. Only an inner join can replicate left rows, so other join
    types require few rows per key on the right. Pass `left_salts` to skip sampling the left side.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    if left_salts is None:
        left_salts = _compute_salts_from_sample(
            sample_rows(left) if left_sample is None else left_sample, on
        )
    right_salts = (
        _compute_salts_from_sample(sample_rows(right), on) if how == "inner" else {}
    )
    salt_cols = []
    if left_salts:
        left, right = _salt_join_sides(left, right, on, left_salts, "_left_salt")
        salt_cols.append("_left_salt")
    if right_salts:
        right, left = _salt_join_sides(right, left, on, right_salts, "_right_salt")
        salt_cols.append("_right_salt")
    return left.join(right.hint("merge"), on + salt_cols, how).drop(*salt_cols)


def self_join(rows: DataFrame, on: str) -> DataFrame:
    """Self-join a DataFrame with no hot keys, prefixing each side's columns with ``a_`` or ``b_``.

    Both sides reuse the same shuffle exchange.
    """
    return prefix_columns(rows, "a", on).join(
        prefix_columns(rows, "b", on).hint("merge"), on
    )


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Distribute distinct rows across all shuffle partitions before an expensive per-row step."""
    # Partitioning by the columns directly would let Spark reuse a possibly coalesced shuffle.
    return rows.repartition(
        shuffle_partitions(rows.sparkSession), xxhash64(*rows.columns)
    )


def compute_salts_from_counts(counts: DataFrame, on: list[str], n_rows: int) -> Salts:
    """Compute salts from each join key's ``count`` and the total row count `n_rows`."""
    n_partitions = shuffle_partitions(counts.sparkSession)
    hot_keys = counts.filter(col("count") > n_rows / n_partitions).select(
        xxhash64(*on), "count"
    )
    return _salts(dict(hot_keys.collect()), n_rows / n_partitions)


def _compute_salts_from_sample(sample: DataFrame, on: list[str]) -> Salts:
    n_partitions = shuffle_partitions(sample.sparkSession)
    counts_with_total = (
        sample.select(xxhash64(*on).alias("value")).rollup("value").count()
    )
    counts = dict(counts_with_total.orderBy(desc("count")).take(n_partitions + 1))
    return _salts(counts, counts.pop(None, 0) / n_partitions)


def _salts(counts: dict[int, int], share: float) -> Salts:
    """Compute salts for keys above the average partition size (fewer keys than partitions)."""
    return {
        key: math.ceil(count / share)
        for key, count in counts.items()
        if count > share + 1
    }


def _salt_join_sides(
    skewed: DataFrame, replicated: DataFrame, on: list[str], salts: Salts, alias: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each `skewed` row one of its key's salts, and copy each `replicated` row per salt.

    A salt depends only on the row and its partition ID, so task retries are deterministic while
    identical rows from different partitions still spread out.
    """
    salts_df = broadcast(
        create_small_df(skewed.sparkSession, salts.items(), "_value bigint, _salts int")
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_value", xxhash64(*on)).join(salts_df, "_value", "left")
        return joined.select(*df.columns, salt.alias(alias))

    n_salts = coalesce("_salts", lit(1))
    row_salt = pmod(F.hash(spark_partition_id(), *skewed.columns), n_salts)
    return with_salt(skewed, row_salt), with_salt(
        replicated, explode(sequence(lit(0), n_salts - 1))
    )
