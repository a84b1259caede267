"""Extract names from the source tables and normalize them to keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from namesieve.columns import KEY, NAME, RAW_NAME
from namesieve.functions.text import strip, to_key
from namesieve.operators.keys import (
    normalize_to_keys,
    get_distinct_raw_names,
    exclude_stored_keys,
)
from namesieve.operators.ranking import with_row_index
from namesieve.sources.stored import publish
from namesieve.sources.tables import Tables


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw names across all sources, including null and ''."""
    return Tables(spark, data_dir).source_rows().select(NAME).distinct()


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct non-empty keys in code point order, with a zero-based ``sort_pos``."""
    return with_row_index(Tables(spark, data_dir).keys(), [KEY], "sort_pos")


def pending_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unprocessed keys that the next run needs to match."""
    tables = Tables(spark, data_dir)
    return exclude_stored_keys(tables.keys(), tables.mapping())


def name_key_crosswalk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each name with its trimmed form and its key ('' if it has none).

    The mapping stores keys rather than names, so this table lets consumers join to it by raw name.
    """
    names = get_distinct_raw_names(Tables(spark, data_dir).source_rows())
    crosswalk = names.withColumns(
        {"trimmed_name": strip(RAW_NAME), KEY: to_key(RAW_NAME)}
    )
    return publish(crosswalk, "crosswalk", output)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List keys that have multiple spellings, with the most frequent one as the display name.

    Ties are broken by code point order.
    """
    source_df = Tables(spark, data_dir).source_rows()
    spellings = normalize_to_keys(
        source_df.groupBy(NAME).count().withColumn(RAW_NAME, col(NAME))
    )
    most_frequent = F.min(struct(-col("count"), RAW_NAME))
    variants = spellings.groupBy(KEY).agg(
        count("*").alias("n_spellings"),
        F.sum("count").alias("n_rows"),
        most_frequent[RAW_NAME].alias("usual_name"),
        F.max("count").alias("usual_rows"),
    )
    return variants.filter(col("n_spellings") > 1)
