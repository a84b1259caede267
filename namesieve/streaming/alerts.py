"""Alert curators when an unmatched name appears in multiple stores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from namesieve.columns import KEY, NAME
from namesieve.functions.kernels import (
    distinct_in_batches,
    earliest_shops,
    track_spread,
)
from namesieve.operators.dictionary import Dictionary
from namesieve.operators.keys import normalize_to_keys
from namesieve.sources.stored import open_table
from namesieve.sources.tables import RETAIL, Tables
from namesieve.sources.upserts import KeyedTable
from namesieve.streaming.batches import LISTING_SCHEMA, Schedule, replay_as_stream
from namesieve.workspace import materialize, new_scratch_path

MIN_STORES_FOR_ALERT = 3

# Timestamps pass through Python as microseconds since this epoch to avoid time zone conversion.
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def alerts_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the alerts table: one row per key, with its store count and when that reached three."""
    schema = f"{KEY} string, n_stores bigint, reached_at timestamp_ntz"
    return KeyedTable(open_table(spark, location, schema), [KEY])


def start_alerting(
    listings: DataFrame, dictionary: Dictionary, alerts: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Insert an alert when an unmatched key reaches three stores, and update it in later batches.

    The state store holds one entry per (key, store) pair, plus each key's store count and three
    earliest stores. Entry size is bounded, even for a key sold in every store, and a micro-batch
    only accesses the entries for its own rows.
    """
    seen_micros = expr(f"(seen_at - {_EPOCH}) div INTERVAL 1 MICROSECOND").alias(
        "moment"
    )
    events = normalize_to_keys(listings.select(NAME, "store_id", seen_micros).dropna())
    stores = events.drop("moment")
    new_stores = stores.mapInArrow(distinct_in_batches, stores.schema).dropDuplicates()
    updates = events.withColumn("n_new", lit(0).cast("bigint")).unionByName(
        new_stores.withColumns({"moment": lit(2**63 - 1), "n_new": lit(1)})
    )
    store_counts = (
        updates.mapInPandas(
            partial(earliest_shops, KEY, MIN_STORES_FOR_ALERT), updates.schema
        )
        .groupBy(KEY)
        .applyInPandasWithState(
            lambda key, pdf_iter, state: track_spread(
                MIN_STORES_FOR_ALERT, key, pdf_iter, state
            ),
            "key string, n_stores bigint, moment bigint",
            "n_stores bigint, shops array<bigint>, moments array<bigint>",
            "update",
            "NoTimeout",
        )
        .where(col("n_stores") >= MIN_STORES_FOR_ALERT)
        .withColumnRenamed("key", KEY)
    )
    reached_at = expr(f"{_EPOCH} + moment * INTERVAL 1 MICROSECOND")

    def upsert_alerts(batch_df: DataFrame, batch_label: str) -> None:
        alerts.upsert(dictionary.unmatched(materialize(batch_df)), batch_label)

    return schedule.start(
        store_counts.withColumn("reached_at", reached_at), upsert_alerts
    )


def stream_unmatched_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the current listings and return the unmatched keys seen in at least three stores."""
    tables = Tables(spark, data_dir)
    alerts = alerts_table(spark, new_scratch_path(spark, "unmatched-alerts"))
    listings = replay_as_stream(tables, RETAIL, LISTING_SCHEMA)
    start_alerting(
        listings, tables.dictionary(), alerts, Schedule.once(spark)
    ).awaitTermination()
    return alerts.read()
