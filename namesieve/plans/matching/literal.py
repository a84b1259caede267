"""Literal matching: a key matches every term that it contains as a substring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, explode, inline, size

from namesieve.columns import KEY, TERM
from namesieve.functions.hits import (
    HITS,
    TERMS,
    distinct_terms,
    is_outermost,
    longest_term,
    segment_key,
    term_start_offsets,
)
from namesieve.operators.dictionary import EntryList
from namesieve.operators.ranking import with_row_index
from namesieve.sources.tables import Tables


def contains_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each key to every master list row whose term it contains, keeping all list columns."""
    tables = Tables(spark, data_dir)
    return EntryList(tables.master_list()).matches(tables.keys())


def contains_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each key to its master list entries or the no-match marker, without storing the result."""
    tables = Tables(spark, data_dir)
    return tables.entries().mapping(tables.keys())


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that contain no master list entry, each with the no-match marker."""
    tables = Tables(spark, data_dir)
    return tables.entries().unmatched(tables.keys())


def sort_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each match a zero-based index, ordered by key and term, for pagination and export."""
    tables = Tables(spark, data_dir)
    pairs = tables.entries().matches(tables.keys())
    return with_row_index(pairs, [KEY, TERM], "sort_pos").select("sort_pos", KEY, TERM)


def match_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's first offset in its key and its occurrence count, including overlaps."""
    start_offsets = term_start_offsets(HITS, TERM)
    return (
        _keys_with_hits(spark, data_dir)
        .withColumn(TERM, explode(distinct_terms(HITS)))
        .select(
            KEY,
            TERM,
            array_min(start_offsets).cast("bigint").alias("pos"),
            size(start_offsets).cast("bigint").alias("n_occurrences"),
        )
    )


def longest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the longest term per key, breaking ties by earliest offset, to avoid join fan-out."""
    n_terms = size(distinct_terms(HITS)).cast("bigint")
    key_hits = _keys_with_hits(spark, data_dir)
    return key_hits.select(
        KEY, longest_term(HITS).alias(TERM), n_terms.alias("n_terms")
    )


def maximal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's outermost terms, dropping nested ones but keeping both strains of a cross."""
    tables = Tables(spark, data_dir)
    matches = (
        tables.dictionary().with_terms(tables.keys()).withColumn(TERM, explode(TERMS))
    )
    return matches.filter(is_outermost(TERM, TERMS)).select(KEY, TERM)


def segment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each key into non-overlapping terms and the remaining text, such as brand and size."""
    return _keys_with_hits(spark, data_dir).select(KEY, inline(segment_key(KEY, HITS)))


def _keys_with_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return tables.dictionary().with_hits(tables.keys())
