"""Data quality metrics and validation for each source."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    sqrt,
    when,
)

from namesieve.columns import KEY, NAME, RAW_NAME, SOURCE
from namesieve.functions.text import has_key, to_key
from namesieve.functions.time import truncate_to_month
from namesieve.operators.keys import reconcile_keys, union_source_rows
from namesieve.sources.stored import publish
from namesieve.sources.tables import PRODUCT, RETAIL, RETAIL_HISTORICAL, Tables

log = logging.getLogger(__name__)

DROP_Z_SCORE_THRESHOLD = 3

_ROW_ID_COLUMNS = {
    RETAIL: "listing_id",
    RETAIL_HISTORICAL: "listing_id",
    PRODUCT: "product_id",
}
_OVERLAP_FLAGS = {
    RETAIL: "in_retail",
    RETAIL_HISTORICAL: "in_historical",
    PRODUCT: "in_product",
}


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct names (including null) and distinct keys in each source."""
    tables = Tables(spark, data_dir)
    name_counts = tables.source_rows().groupBy(SOURCE, NAME).count()
    counts = name_counts.groupBy(SOURCE).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_names"),
        count_distinct(when(has_key(NAME), to_key(NAME))).alias("n_keys"),
    )
    return tables.source_list().join(counts, SOURCE, "left").fillna(0)


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and pending keys for each combination of sources that share a key."""
    tables = Tables(spark, data_dir)
    sources = tables.sources()
    flags = [
        (col("spellings")[index] > 0).alias(_OVERLAP_FLAGS[source])
        for index, source in enumerate(sources)
    ]
    keys = reconcile_keys(sources, tables.mapping()).filter("is_key")
    return keys.groupBy(*flags).agg(
        count("*").alias("n_keys"), count_if("is_pending").alias("n_pending")
    )


def validate_source_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine source rows whose name yields no key, and log the counts per source.

    Matching skips these rows; the quarantine table shows source owners what was skipped and why.
    """
    sources = {
        source: df.withColumn("row_id", col(_ROW_ID_COLUMNS[source]))
        for source, df in Tables(spark, data_dir).sources().items()
    }
    reason = (
        when(isnull(NAME), "null_name")
        .when(col(NAME) == "", "empty_name")
        .when(~has_key(NAME), "nothing_left")
    )
    validated = union_source_rows(sources, "row_id").select(
        SOURCE, "row_id", col(NAME).alias(RAW_NAME), reason.alias("reason")
    )
    status_filters = {"passed": isnull("reason"), "rejected": isnotnull("reason")}
    metrics = [
        count_if((col(SOURCE) == source) & condition).alias(f"{source}_{status}")
        for source in sources
        for status, condition in status_filters.items()
    ]
    observation = Observation()
    rejected = validated.observe(observation, *metrics).filter(
        status_filters["rejected"]
    )
    quarantine = publish(rejected, "name-quarantine", output)
    for source in sources:
        status_counts = [
            observation.get[f"{source}_{status}"] for status in status_filters
        ]
        log.info("%s: %d rows passed, %d rejected", source, *status_counts)
    return quarantine


def store_match_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's monthly listing match rate and flag significant drops.

    A drop usually means the store changed its naming format. ``is_drop`` is true when a load
    month's rate is more than three standard errors below the store's rate over all prior months.
    """
    tables = Tables(spark, data_dir)
    name_counts = (
        tables.listings("store_id", "loaded_at")
        .dropna(subset=["store_id", "loaded_at"])
        .groupBy("store_id", truncate_to_month("loaded_at").alias("load_month"), NAME)
        .count()
    )
    monthly_counts = (
        tables.dictionary()
        .with_matched(name_counts.withColumn(KEY, to_key(NAME)))
        .groupBy("store_id", "load_month")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(col("count") * col("matched").cast("int")).alias("n_matched_rows"),
        )
    )
    window = Window.partitionBy("store_id").orderBy("load_month")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    n_rows = col("n_rows")
    n_matched = col("n_matched_rows")
    prior_rows = F.sum(n_rows).over(window)
    prior_matched = F.sum(n_matched).over(window)
    rate = n_matched / n_rows
    prior_rate = prior_matched / prior_rows
    pooled_rate = (n_matched + prior_matched) / (n_rows + prior_rows)
    std_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_rows + 1 / prior_rows))
    is_drop = coalesce(
        prior_rate - rate > DROP_Z_SCORE_THRESHOLD * std_error, lit(False)
    )
    return monthly_counts.withColumns(
        {"match_rate": rate, "earlier_rate": prior_rate, "is_drop": is_drop}
    )
