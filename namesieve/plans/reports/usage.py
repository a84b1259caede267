"""Reports on master list match coverage and term usage by store and over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    contains,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    element_at,
    explode,
    grouping_id,
    lag,
    lit,
    month,
    posexplode,
    size,
    sort_array,
    to_date,
    try_divide,
    when,
    year,
)

from namesieve.columns import KEY, NAME, SOURCE, TERM
from namesieve.functions.hits import TERMS
from namesieve.functions.text import to_key
from namesieve.functions.time import truncate_to_month
from namesieve.operators.joins import lookup, materialize_with_size
from namesieve.operators.keys import normalize_to_keys
from namesieve.operators.ranking import top_per_group
from namesieve.sources.tables import Tables
from namesieve.workspace import materialize_with_totals, write_scratch

TOP_TERMS = 5

# A menu period ends when a store has not listed the term for more than this many days.
MAX_GAP_DAYS = 14


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row and key match coverage by category, by source and overall."""
    tables = Tables(spark, data_dir)
    per_key = (
        tables.source_rows("category")
        .groupBy(SOURCE, "category", to_key(NAME).alias(KEY))
        .agg(count("*").alias("rows"))
    )
    grain = element_at(lit(["category", "source", "all"]), bit_count(grouping_id()) + 1)
    # Pre-aggregate to one row per group and key to avoid distinct counts.
    grouping_sets = [[KEY, SOURCE, "category"], [KEY, SOURCE], [KEY]]
    per_group_and_key = (
        tables.dictionary()
        .with_matched(per_key)
        .groupingSets(grouping_sets, KEY, SOURCE, "category")
        .agg(
            grain.alias("grain"),
            F.sum("rows").alias("rows"),
            F.max("matched").alias("matched"),
        )
    )
    # The placeholder guarantees an overall row for empty input without affecting the counts.
    placeholder = spark.range(1).select(lit("all").alias("grain"))
    coverage = (
        per_group_and_key.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("grain", SOURCE, "category")
        .agg(
            F.sum("rows").alias("n_rows"),
            F.sum(when(col("matched"), col("rows"))).alias("n_matched_rows"),
            count_if(col(KEY) != "").alias("n_keys"),
            count_if("matched").alias("n_matched_keys"),
        )
    )
    return coverage.fillna(0).withColumn(
        "match_rate", try_divide("n_matched_rows", "n_rows")
    )


def term_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings, keys and stores per term, including unused terms."""
    tables = Tables(spark, data_dir)
    per_key_and_store = (
        normalize_to_keys(tables.listings("store_id", "seen_at"))
        .groupBy(KEY, "store_id")
        .agg(
            count("*").alias("rows"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
    )
    usage = (
        tables.dictionary()
        .matches(per_key_and_store)
        .groupBy(TERM)
        .agg(
            F.sum("rows").alias("n_rows"),
            count_distinct(KEY).alias("n_keys"),
            count_distinct("store_id").alias("n_stores"),
            F.sum(when(col(KEY) == col(TERM), col("rows"))).alias("n_exact_rows"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return tables.terms().join(usage, TERM, "left").fillna(0)


def term_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct listings per term and month, with the month-over-month change."""
    tables = Tables(spark, data_dir)
    listings = normalize_to_keys(
        tables.listings("listing_id", "seen_at").dropna()
    ).select(KEY, "listing_id", truncate_to_month("seen_at").alias("seen_month"))
    monthly_counts = (
        tables.dictionary()
        .matches(listings)
        .groupBy(TERM, "seen_month")
        .agg(count_distinct("listing_id").alias("n_listings"))
    )
    month_index = year("seen_month") * 12 + month("seen_month")
    prev_month_window = (
        Window.partitionBy(TERM).orderBy(month_index).rangeBetween(-1, -1)
    )
    prev_count = coalesce(F.sum("n_listings").over(prev_month_window), lit(0))
    return monthly_counts.withColumn("n_change", col("n_listings") - prev_count)


def top_terms_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top five terms by distinct listings, breaking ties by ascending term."""
    tables = Tables(spark, data_dir)
    listings = normalize_to_keys(
        tables.listings("listing_id", "store_id").drop(SOURCE).dropna()
    )
    counts = (
        tables.dictionary()
        .matches(listings)
        .groupBy("store_id", TERM)
        .agg(count_distinct("listing_id").alias("n_listings"))
    )
    top_terms = top_per_group(counts, "store_id", [desc("n_listings"), TERM], TOP_TERMS)
    return top_terms.select("store_id", "place", TERM, "n_listings")


def term_menu_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each store listed each term, with distinct listing counts.

    Sessionization runs on distinct days per store and term, so window partition size is bounded
    by the date range rather than the row count.
    """
    tables = Tables(spark, data_dir)
    listings = tables.listings("listing_id", "store_id", "seen_at").drop(SOURCE)
    matches = tables.dictionary().matches(
        normalize_to_keys(listings.dropna(subset=["store_id", "seen_at"]))
    )
    events = write_scratch(matches.drop(KEY).withColumn("day", to_date("seen_at")))
    day_window = Window.partitionBy("store_id", TERM).orderBy("day")
    days = (
        events.select("store_id", TERM, "day")
        .distinct()
        .withColumn("pause", datediff("day", lag("day").over(day_window)))
        .withColumn("period", count_if(col("pause") > MAX_GAP_DAYS).over(day_window))
    )
    sessionized = lookup(
        events, days.drop("pause"), ["store_id", TERM, "day"], "left", rescan=True
    )
    periods = sessionized.groupBy("store_id", TERM, "period").agg(
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        count_distinct("listing_id").alias("n_listings"),
    )
    return periods.drop("period")


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for term pairs where neither contains the other.

    Pairs are generated within each key, once per distinct term set, and weighted by key count.
    """
    tables = Tables(spark, data_dir)
    key_terms = tables.dictionary().with_terms(tables.keys())
    term_sets = key_terms.groupBy(sort_array(TERMS).alias(TERMS)).agg(
        count("*").alias("keys")
    )
    term_sets, totals = materialize_with_totals(term_sets, all_keys=F.sum("keys"))
    exploded = term_sets.select("*", posexplode(TERMS).alias("place", "term_a"))
    remaining_terms = F.slice(TERMS, col("place") + 2, size(TERMS))
    pairs = (
        exploded.withColumn("term_b", explode(remaining_terms))
        .filter(~contains("term_a", "term_b") & ~contains("term_b", "term_a"))
        .groupBy("term_a", "term_b")
        .agg(F.sum("keys").alias("n_keys"))
    )
    term_counts = materialize_with_size(
        exploded.groupBy("term_a").agg(F.sum("keys").cast("double").alias("keys"))
    )
    for side in ("a", "b"):
        side_counts = term_counts.narrowed(
            term_counts.frame.toDF(f"term_{side}", f"keys_{side}")
        )
        pairs = lookup(pairs, side_counts, f"term_{side}")
    lift = col("n_keys") * float(totals["all_keys"]) / (col("keys_a") * col("keys_b"))
    return pairs.select("term_a", "term_b", "n_keys", lift.alias("lift"))
