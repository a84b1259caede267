"""Maintain Parquet or catalog tables from the stream of store listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    lit,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from namesieve.columns import KEY, NAME, RAW_NAME, TERM
from namesieve.functions.text import to_key
from namesieve.operators.dictionary import Dictionary
from namesieve.operators.keys import normalize_to_keys
from namesieve.operators.ranking import first_per_group
from namesieve.sources.stored import open_table
from namesieve.sources.tables import RETAIL, RETAIL_HISTORICAL, Tables
from namesieve.sources.upserts import KeyedTable
from namesieve.streaming.batches import LISTING_SCHEMA, Schedule, replay_as_stream
from namesieve.workspace import new_scratch_path

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


def _latest_versions(listings: DataFrame) -> DataFrame:
    order_by = [
        desc_nulls_last(column) for column in ("loaded_at", "price_cents", RAW_NAME)
    ]
    return first_per_group(listings, "listing_id", order_by)


def live_listings_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the listings table, keyed by listing ID. Upserts keep the latest version."""
    schema = (
        f"listing_id bigint, {RAW_NAME} string, {TERM} string, price_cents bigint,"
        " loaded_at timestamp_ntz"
    )
    return KeyedTable(
        open_table(spark, location, schema), ["listing_id"], _latest_versions
    )


def start_tagging(
    listings: DataFrame, dictionary: Dictionary, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Upsert each listing with its longest term: '' if unmatched, null if it has no key."""

    def tag_batch(batch_df: DataFrame, batch_label: str) -> None:
        tagged = dictionary.with_longest(
            _latest_versions(batch_df).withColumn(KEY, to_key(RAW_NAME))
        )
        table.upsert(
            tagged.withColumn(TERM, when(col(KEY) != "", col(TERM))), batch_label
        )

    versions = listings.select(
        "listing_id", col(NAME).alias(RAW_NAME), "price_cents", "loaded_at"
    )
    return schedule.start(versions.dropna(subset="listing_id"), tag_batch)


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("seen_day", TERM).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_late").alias("n_late")
    )


def daily_counts_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the daily counts table, keyed by day and term. Upserts add to the stored counts."""
    schema = f"seen_day date, {TERM} string, n_rows bigint, n_late bigint"
    return KeyedTable(
        open_table(spark, location, schema), ["seen_day", TERM], _sum_daily_counts
    )


def start_counting(
    listings: DataFrame, dictionary: Dictionary, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Count listings by event date under each matching term, or under the no-match marker."""
    is_late = col("loaded_at") > col("seen_at") + expr(LATENESS_THRESHOLD)

    def upsert_counts(batch_df: DataFrame, batch_label: str) -> None:
        key_counts = batch_df.groupBy(KEY, to_date("seen_at").alias("seen_day")).agg(
            count("*").alias("n_rows"), count_if(is_late).alias("n_late")
        )
        table.upsert(_sum_daily_counts(dictionary.mapping(key_counts)), batch_label)

    events = listings.select(NAME, "seen_at", "loaded_at").dropna(subset="seen_at")
    return schedule.start(normalize_to_keys(events), upsert_counts)


def registry_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the registry table, with one row per key ever seen. Upserts replace the stored row."""
    schema = (
        f"{KEY} string, n_rows bigint, first_seen timestamp_ntz, last_seen timestamp_ntz,"
        " in_retail boolean"
    )
    return KeyedTable(open_table(spark, location, schema), [KEY])


def start_registering(
    current: DataFrame, archived: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Aggregate two listing streams by key in Spark's state store, and upsert the changed rows.

    Keys never expire, so a large deployment should use the RocksDB state store.
    """
    events = current.withColumn("in_retail", lit(True)).unionByName(
        archived.withColumn("in_retail", lit(False))
    )
    registry = (
        normalize_to_keys(events)
        .groupBy(KEY)
        .agg(
            count("*").alias("n_rows"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            bool_or("in_retail").alias("in_retail"),
        )
    )
    return schedule.start(registry, table.upsert)


def stream_tag_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the current listings and return each one's latest version and longest match."""
    tables = Tables(spark, data_dir)
    table = live_listings_table(spark, new_scratch_path(spark, "live-listings"))
    listings = replay_as_stream(tables, RETAIL, LISTING_SCHEMA)
    start_tagging(
        listings, tables.dictionary(), table, Schedule.once(spark)
    ).awaitTermination()
    return table.read()


def stream_daily_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the current listings into daily term counts of all rows and rows over a day late."""
    tables = Tables(spark, data_dir)
    table = daily_counts_table(spark, new_scratch_path(spark, "daily-counts"))
    listings = replay_as_stream(tables, RETAIL, LISTING_SCHEMA)
    start_counting(
        listings, tables.dictionary(), table, Schedule.once(spark)
    ).awaitTermination()
    return table.read()


def stream_key_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream current and archived listings into a key registry with first and last seen times."""
    tables = Tables(spark, data_dir)
    table = registry_table(spark, new_scratch_path(spark, "key-registry"))
    current = replay_as_stream(tables, RETAIL, LISTING_SCHEMA)
    archived = replay_as_stream(tables, RETAIL_HISTORICAL, LISTING_SCHEMA)
    start_registering(current, archived, table, Schedule.once(spark)).awaitTermination()
    return table.read()
