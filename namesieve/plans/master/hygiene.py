"""Data quality checks for master list entries that degrade matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    isnotnull,
    isnull,
    length,
    lit,
    to_date,
    when,
)

from namesieve.columns import TERM
from namesieve.functions.text import has_key, is_key_form, to_key
from namesieve.operators.dictionary import get_first_listed_times
from namesieve.operators.edit_distance import MIN_FUZZY_LENGTH, find_edit_distance_pairs
from namesieve.operators.joins import lookup
from namesieve.operators.keys import get_first_arrivals
from namesieve.sources.tables import Tables


def validate_master_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entries that never match, match everything or produce duplicate matches.

    For an entry that is not normalised, ``suggested_term`` holds its normalised key and
    ``already_listed`` indicates whether that correction would duplicate another entry.
    """
    tables = Tables(spark, data_dir)
    problem = (
        when(isnull(TERM), "null_term")
        .when(col(TERM) == "", "empty_term")
        .when(~is_key_form(TERM), "unmatchable")
        .when(col("n_rows") > 1, "repeated")
    )
    suggestion = when(~is_key_form(TERM) & has_key(TERM), to_key(TERM))
    invalid_entries = (
        tables.master_list()
        .groupBy(TERM)
        .agg(count("*").alias("n_rows"))
        .withColumns({"problem": problem, "suggested_term": suggestion})
        .dropna(subset="problem")
    )
    listed_terms = tables.terms().toDF("suggested_term").withColumn("listed", lit(True))
    return lookup(invalid_entries, listed_terms, "suggested_term", "left").select(
        TERM,
        "problem",
        "n_rows",
        "suggested_term",
        isnotnull("listed").alias("already_listed"),
    )


def near_duplicate_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find term pairs with an edit distance of one or two, which suggests a misspelling."""
    terms = Tables(spark, data_dir).terms().filter(length(TERM) >= MIN_FUZZY_LENGTH)
    return find_edit_distance_pairs(terms, max_edits=2).toDF(
        "term_a", "term_b", "n_edits"
    )


def late_term_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms added to the master list after keys containing them had already arrived.

    Keys are matched only once, so these ``n_earlier_keys`` lack the term until the mapping is
    refreshed. ``days_late`` counts calendar days from the first key's arrival to ``listed_at``.
    """
    tables = Tables(spark, data_dir)
    matches = tables.dictionary().matches(get_first_arrivals(tables.arrivals()))
    timestamped_matches = lookup(
        matches, get_first_listed_times(tables.master_list()).dropna(), TERM
    )
    return (
        timestamped_matches.filter(col("arrived_at") < col("listed_at"))
        .groupBy(TERM, "listed_at")
        .agg(
            F.min("arrived_at").alias("first_arrival"),
            count("*").alias("n_earlier_keys"),
        )
        .withColumn(
            "days_late", date_diff(to_date("listed_at"), to_date("first_arrival"))
        )
    )
