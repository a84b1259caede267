"""Fuzzy matching: recover matches that literal matching misses due to malformed names or terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, contains, count, length, lit, struct

from namesieve.columns import KEY, RAW_NAME, TERM
from namesieve.frames import union_all
from namesieve.functions.text import (
    normalize_nfkd,
    has_key,
    is_ascii,
    is_key_form,
    to_key,
)
from namesieve.operators.dictionary import Dictionary
from namesieve.operators.edit_distance import MIN_FUZZY_LENGTH, find_one_edit_matches
from namesieve.operators.keys import get_distinct_raw_names
from namesieve.operators.nearest import best_terms
from namesieve.operators.ranking import first_per_group
from namesieve.operators.word_runs import find_rotated_word_matches
from namesieve.sources.tables import Tables
from namesieve.workspace import materialize

# Shorter keys are substrings of too many terms to identify which one was truncated.
MIN_TRUNCATED_LENGTH = 6

MIN_TRIGRAM_COVERAGE = 0.6

# All candidate rows for `nearest_terms`, queried from the relations in `namesieve.definitions`.
NEAREST_TERMS_SQL = """
WITH key_trigrams AS (
    SELECT DISTINCT strain, substr(strain, unnest(range(1, length(strain) - 1)), 3) AS trigram
    FROM unmatched
),
term_trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY master_strain) AS size
    FROM (
        SELECT DISTINCT master_strain,
               substr(master_strain, unnest(range(1, length(master_strain) - 1)), 3) AS trigram
        FROM terms
        WHERE length(master_strain) >= 8
    )
)
SELECT strain, master_strain, count(*) / size AS score
FROM key_trigrams JOIN term_trigrams USING (trigram)
GROUP BY strain, master_strain, size
HAVING score >= 0.6
QUALIFY score = max(score) OVER (PARTITION BY strain)
"""


def build_normalized_dictionary(master_list: DataFrame) -> Dictionary:
    """Build a dictionary of master list terms, normalised the same way as names."""
    return Dictionary(master_list.select(to_key(TERM).alias(TERM)))


def find_folded_matches(names: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return one row per name and term found in its ``folded_key`` but not in its regular key.

    Only non-ASCII names can gain matches, so only those are NFKD-normalised.
    """
    non_ascii_names = names.filter(~is_ascii(RAW_NAME))
    # Materialize first: folding and matching in one task would hold two Python workers at once.
    folded_names = materialize(
        non_ascii_names.withColumn("folded_key", to_key(normalize_nfkd(RAW_NAME)))
    )
    return dictionary.matches(folded_names, "folded_key").filter(
        ~contains(to_key(RAW_NAME), TERM)
    )


def find_typo_matches(keys: DataFrame, terms: DataFrame) -> DataFrame:
    """Pair each key with the sufficiently long, well-formed terms it would match after one edit."""
    meets_min_length = length(TERM) >= MIN_FUZZY_LENGTH
    return find_one_edit_matches(
        keys, terms.filter(is_key_form(TERM) & meets_min_length)
    )


def find_completions(keys: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each key contained in a term, with the shortest such term and the count ``n_terms``.

    This is the containment join with its sides swapped: the terms are searched for the keys.
    """
    full_terms = terms.withColumnRenamed(TERM, "full_term")
    max_term_length = full_terms.agg(F.max(length("full_term"))).scalar()
    candidate_keys = keys.filter(
        length(KEY).between(MIN_TRUNCATED_LENGTH, max_term_length)
    )
    matches = Dictionary(materialize(candidate_keys.toDF(TERM))).matches(
        full_terms, "full_term"
    )
    shortest_term = F.min(struct(length("full_term"), "full_term"))["full_term"]
    return matches.groupBy(col(TERM).alias(KEY)).agg(
        shortest_term.alias(TERM), count("*").alias("n_terms")
    )


def match_normalized_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mapping with terms normalised like names, so that an entry 'OG Kush' matches."""
    tables = Tables(spark, data_dir)
    return build_normalized_dictionary(tables.master_list()).mapping(tables.keys())


def match_folded_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches missed because key normalisation strips accented and full-width letters."""
    tables = Tables(spark, data_dir)
    matches = find_folded_matches(
        get_distinct_raw_names(tables.source_rows()), tables.dictionary()
    )
    return matches.select(RAW_NAME, TERM, "folded_key")


def match_with_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that a key would match after one character insertion, deletion or substitution."""
    tables = Tables(spark, data_dir)
    return find_typo_matches(tables.keys(), tables.terms())


def match_truncated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete truncated, unmatched keys with the shortest containing term and a candidate count."""
    tables = Tables(spark, data_dir)
    return find_completions(tables.unmatched_keys(), tables.terms())


def nearest_terms(
    spark: SparkSession, data_dir: str, min_score: float = MIN_TRIGRAM_COVERAGE
) -> DataFrame:
    """Suggest the term with the highest trigram coverage for each unmatched key.

    Coverage is the fraction of the term's trigrams found in the key. The search is exact for any
    master list size. Keys whose best score is below `min_score` are omitted.
    """
    tables = Tables(spark, data_dir)
    terms = tables.terms().filter(length(TERM) >= MIN_FUZZY_LENGTH)
    return best_terms(tables.unmatched_keys(), terms, min_score)


def recover_unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unmatched key one term, using the most reliable fuzzy ``method`` that matches.

    The methods, in priority order, are 'normalized_term', 'folded_accents', 'swapped_words', 'typo'
    and 'truncated', which applies only if exactly one term completes the key. Within a method the
    longest term is chosen, with ties broken lexicographically. Matches from all of a key's raw
    names are considered.
    """
    tables = Tables(spark, data_dir)
    dictionary = tables.dictionary()
    terms = tables.terms()
    names = get_distinct_raw_names(tables.source_rows()).filter(has_key(RAW_NAME))
    unmatched_names = materialize(
        dictionary.unmatched(names.withColumn(KEY, to_key(RAW_NAME)))
    )
    keys = unmatched_names.select(KEY).distinct()
    swapped_matches = find_rotated_word_matches(unmatched_names.select(RAW_NAME), terms)
    matches_by_method = {
        "normalized_term": build_normalized_dictionary(tables.master_list()).matches(
            keys
        ),
        "folded_accents": find_folded_matches(unmatched_names, dictionary),
        "swapped_words": swapped_matches.withColumn(KEY, to_key(RAW_NAME)),
        "typo": find_typo_matches(keys, terms),
        "truncated": find_completions(keys, terms).filter(col("n_terms") == 1),
    }
    candidates = union_all(
        pairs.select(
            KEY, TERM, lit(method).alias("method"), lit(priority).alias("risk")
        )
        for priority, (method, pairs) in enumerate(matches_by_method.items())
    )
    return first_per_group(candidates, KEY, ["risk", length(TERM).desc(), TERM]).drop(
        "risk"
    )
