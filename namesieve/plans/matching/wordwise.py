"""Word-level matching on raw names and descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    col,
    count,
    explode,
    get,
    length,
    posexplode,
    sort_array,
)

from namesieve.columns import NAME, NO_MATCH, RAW_NAME, TERM
from namesieve.functions.hits import (
    EDGES,
    HITS,
    distinct_terms,
    hit_end_offset,
    longest_term,
    filter_whole_word_hits,
    term_start_offsets,
    word_start_offset,
    count_words_before,
)
from namesieve.functions.text import CROSS_WORD, words
from namesieve.operators.keys import get_distinct_raw_names
from namesieve.operators.word_runs import (
    find_rotated_word_matches,
    with_whole_word_hits,
    with_word_boundaries,
)
from namesieve.sources.tables import PRODUCT, Tables


def match_whole_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match terms on word boundaries, so that 'Pink Ox-Tail' matches ox and oxtail but not ink.

    ``first_word`` and ``n_words`` give the word span of the term's first occurrence in the name.
    """
    tables = Tables(spark, data_dir)
    name_hits = with_whole_word_hits(
        get_distinct_raw_names(tables.source_rows()), RAW_NAME, tables.dictionary()
    )
    start = col("start")
    first_word = count_words_before(EDGES, start)
    n_words = count_words_before(EDGES, start + length(TERM)) - first_word
    return (
        name_hits.withColumn(TERM, explode(distinct_terms(HITS)))
        .withColumn("start", array_min(term_start_offsets(HITS, TERM)))
        .select(
            RAW_NAME, TERM, first_word.alias("first_word"), n_words.alias("n_words")
        )
    )


def match_swapped_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match names with inverted word order, such as 'Zumbrel, Velvet 1g'."""
    tables = Tables(spark, data_dir)
    return find_rotated_word_matches(
        get_distinct_raw_names(tables.source_rows()), tables.terms()
    )


def description_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count whole-word occurrences of each term in each product's distinct descriptions."""
    tables = Tables(spark, data_dir)
    descriptions = (
        tables.read(PRODUCT).select("product_id", "description").dropna().distinct()
    )
    mentioned_terms = filter_whole_word_hits(HITS, EDGES)["term"]
    mentions = tables.dictionary().exploded(
        with_word_boundaries(descriptions, "description"), mentioned_terms
    )
    return mentions.groupBy("product_id", TERM).agg(count("*").alias("n_mentions"))


def strain_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the strain crosses written as 'A x B' in names, with distinct name and row counts.

    The parents are the longest whole-word terms immediately before and after the x, treated as an
    unordered pair. Unlike `term_cooccurrence`, this avoids false positives from brands named after
    a strain.
    """
    tables = Tables(spark, data_dir)
    separators = (
        tables.source_rows()
        .groupBy(col(NAME).alias(RAW_NAME))
        .count()
        .select("*", posexplode(words(RAW_NAME)).alias("place", "word"))
        .filter(col("word") == CROSS_WORD)
    )
    name_hits = with_whole_word_hits(separators, RAW_NAME, tables.dictionary())
    separator_offset = word_start_offset(EDGES, col("place"))
    left_parent = longest_term(
        F.filter(HITS, lambda hit: hit_end_offset(hit) == separator_offset)
    )
    right_parent = longest_term(
        F.filter(HITS, lambda hit: hit.start == separator_offset + len(CROSS_WORD))
    )
    return (
        name_hits.withColumn("parents", sort_array(array(left_parent, right_parent)))
        .filter(~array_contains("parents", NO_MATCH))
        .select(RAW_NAME, "count", get("parents", 0), get("parents", 1))
        .toDF(RAW_NAME, "count", "term_a", "term_b")
        .distinct()
        .groupBy("term_a", "term_b")
        .agg(count("*").alias("n_names"), F.sum("count").alias("n_rows"))
    )
