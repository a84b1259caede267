"""Low-cost approximate aggregations using mergeable sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from namesieve.columns import KEY, SOURCE, TERM
from namesieve.functions.time import truncate_to_month
from namesieve.operators.keys import normalize_to_keys, get_pending_keys_by_source
from namesieve.sources.tables import Tables
from namesieve.workspace import materialize_with_totals

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# A sketch of this many items undercounts by less than 0.03% of the rows.
_TRACKED_KEYS = 10_000
_SKETCH_MERGERS = 256
FREQUENT_SHARE = 0.0015

# A proportion estimated from this many keys has a standard error of at most 0.003.
_SAMPLED_KEYS = 30_000

# The quantile rank error is at most 0.1% of a group's rows.
_QUANTILE_ACCURACY = 1000


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative distinct key counts by load month.

    Only one HyperLogLog sketch per month is shuffled; the cumulative count merges these sketches.
    """
    listings = normalize_to_keys(Tables(spark, data_dir).listings("loaded_at").dropna())
    monthly_sketches = listings.groupBy(
        truncate_to_month("loaded_at").alias("load_month")
    ).agg(
        count("*").alias("n_rows"), hll_sketch_agg(KEY, _HLL_PRECISION).alias("sketch")
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("load_month"))
    return monthly_sketches.select(
        "load_month",
        "n_rows",
        hll_sketch_estimate("sketch").alias("est_keys"),
        hll_sketch_estimate(cumulative_sketch).alias("est_keys_to_date"),
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that account for more than about 0.15% of all rows, with estimated row counts.

    Each task builds a fixed-size frequent-items sketch, and the sketches are merged in two stages.
    Keys with at least 0.2% of the rows are always reported, and keys with under 0.1% never are.
    """
    rows = normalize_to_keys(Tables(spark, data_dir).source_rows())
    max_items_tracked = lit(_TRACKED_KEYS)
    sketches = (
        rows.withColumn("merger", spark_partition_id() % _SKETCH_MERGERS)
        .groupBy("merger")
        .agg(
            call_function("approx_top_k_accumulate", KEY, max_items_tracked).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    top_keys = call_function(
        "approx_top_k_estimate", merged_sketch, lit(int(2 / FREQUENT_SHARE))
    )
    # Group by a constant so that empty sources produce no rows instead of an untyped sketch.
    summary = sketches.groupBy(lit("all")).agg(
        top_keys.alias("leaders"), F.sum("rows").alias("rows")
    )
    return (
        summary.select("rows", inline("leaders").alias(KEY, "est_rows"))
        .filter(col("est_rows") >= col("rows") * FREQUENT_SHARE)
        .drop("rows")
    )


def approx_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's pending keys and estimate their match rate from a sample.

    Keys are sampled by hash, so each has equal weight and the estimate is deterministic.
    """
    tables = Tables(spark, data_dir)
    sources = tables.sources()
    pending, pending_counts = materialize_with_totals(
        get_pending_keys_by_source(sources, tables.mapping()),
        **{source: count_if(col(SOURCE) == source) for source in sources},
    )
    count_by_source = map_from_arrays(
        lit(list(pending_counts)), lit(list(pending_counts.values()))
    )
    n_pending = count_by_source[col(SOURCE)].cast("bigint")
    sample = pending.filter(pmod(xxhash64(KEY), n_pending) < _SAMPLED_KEYS)
    match_rates = (
        tables.dictionary()
        .with_matched(sample)
        .groupBy(SOURCE)
        .agg(avg(col("matched").cast("double")).alias("est_match_rate"))
    )
    return (
        tables.source_list()
        .withColumn("n_pending", n_pending)
        .join(match_rates, SOURCE, "left")
    )


def approx_term_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of positive listing prices per term and category."""
    tables = Tables(spark, data_dir)
    priced_listings = (
        tables.listings("category", "price_cents")
        .drop(SOURCE)
        .filter(col("price_cents") > 0)
    )
    quartiles = percentile_approx("price_cents", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    return (
        tables.dictionary()
        .matches(normalize_to_keys(priced_listings))
        .groupBy(TERM, "category")
        .agg(
            count("*").alias("n_prices"),
            *[
                quartiles[index].alias(name)
                for index, name in enumerate(("p25", "p50", "p75"))
            ],
        )
    )
