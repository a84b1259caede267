"""Term matching that respects word boundaries in the raw text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    contains,
    explode,
    least,
    length,
    lit,
    posexplode,
    replace,
    sequence,
    substring,
    when,
)

from namesieve.columns import KEY, TERM
from namesieve.functions.hits import (
    EDGES,
    HITS,
    is_word_boundary,
    filter_whole_word_hits,
    word_boundaries,
    word_start_offset,
)
from namesieve.functions.text import normalize_words, to_key, words
from namesieve.operators.dictionary import Dictionary
from namesieve.operators.joins import (
    Measured,
    sparse_lookup,
    repartition_evenly,
    total_bytes,
)
from namesieve.workspace import materialize, materialize_with_ids, write_scratch


def with_word_boundaries(df: DataFrame, text_col: str) -> DataFrame:
    """Add the raw text's normalized key and ``edges``, which marks word boundaries in the key."""
    return df.withColumn("_spaced", normalize_words(text_col)).select(
        *df.columns,
        replace("_spaced", lit(" ")).alias(KEY),
        word_boundaries("_spaced").alias(EDGES),
    )


def with_whole_word_hits(
    df: DataFrame, text_col: str, dictionary: Dictionary
) -> DataFrame:
    """Apply `with_word_boundaries` and add the whole-word hits found in the key.

    Searches the key and filters out partial-word hits instead of testing every word n-gram.
    """
    hits_df = dictionary.with_hits(with_word_boundaries(df, text_col))
    return hits_df.withColumn(HITS, filter_whole_word_hits(HITS, EDGES))


def find_rotated_word_matches(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Find (text, term) pairs that match only after moving an n-gram's last word to its front.

    `texts` must be a single column of distinct values. N-grams are capped at the maximum term
    length, so the number of candidates is linear rather than quadratic in the text length.
    """
    (text_col,) = texts.columns
    max_term_length, term_bytes = terms.agg(
        F.max(length(TERM)), total_bytes(terms)
    ).first()
    texts = materialize_with_ids(repartition_evenly(texts), "text_id")
    start, lookback = col("start"), col("reach")
    max_lookback = least(start, (max_term_length or 0) - length("word"))
    preceding_words = substring(KEY, start - lookback + 1, lookback).cast("string")
    candidates = (
        with_word_boundaries(texts, text_col)
        .withColumn(KEY, col(KEY).cast("binary"))
        .select(
            "text_id", KEY, EDGES, posexplode(words(text_col)).alias("place", "word")
        )
        .withColumn("start", word_start_offset(EDGES, col("place")))
        .withColumn(
            "reach", explode(when(max_lookback > 0, sequence(lit(1), max_lookback)))
        )
        .filter(is_word_boundary(EDGES, start - lookback))
        .select("text_id", concat("word", preceding_words).alias(TERM))
    )
    term_table = Measured(terms, term_bytes)
    if term_table.needs_filter:
        candidates = write_scratch(candidates)
        term_table = Measured(materialize(terms), term_bytes)
    matches = sparse_lookup(candidates, term_table, TERM, "left_semi").distinct()
    return (
        matches.join(texts, "text_id")
        .filter(~contains(to_key(text_col), TERM))
        .select(text_col, TERM)
    )
