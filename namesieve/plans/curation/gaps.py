"""Analyze unmatched keys to help curators find gaps in the master list."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    length,
    lit,
    replace,
)

from namesieve.columns import KEY, RAW_NAME, TERM
from namesieve.functions.hits import TERMS
from namesieve.functions.text import fingerprint, word_ngrams, normalize_words
from namesieve.operators.coverage import greedy_set_cover
from namesieve.operators.dictionary import Dictionary
from namesieve.operators.edit_distance import MIN_FUZZY_LENGTH, find_edit_distance_pairs
from namesieve.operators.graph import connected_components
from namesieve.operators.joins import lookup
from namesieve.operators.keys import count_rows_per_key, get_distinct_raw_names
from namesieve.operators.ranking import with_row_index
from namesieve.operators.trigrams import similar_pairs
from namesieve.plans.master.edits import UPSERT
from namesieve.sources.tables import Tables
from namesieve.workspace import materialize

MAX_PHRASE_WORDS = 3
MIN_PHRASE_LENGTH = 6
MIN_UNMATCHED_KEYS = 3
MIN_UNMATCHED_SHARE = 0.8

MIN_SIMILARITY = 0.7
MAX_TERM_ADDITIONS = 20


def unmatched_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all unmatched keys by row count, with their cumulative share of unmatched rows.

    The running total is computed over distinct row counts (at most sqrt(2N) for N rows). For keys
    with the same count, it is derived from the key's position.
    """
    tables = Tables(spark, data_dir)
    unmatched = tables.dictionary().unmatched(count_rows_per_key(tables.source_rows()))
    ranked = with_row_index(unmatched, [desc("n_rows"), KEY], "position")
    count_groups = ranked.groupBy("n_rows").agg(
        F.sum("n_rows").alias("rows"), F.max("position").alias("last")
    )
    count_groups = count_groups.withColumns(
        {
            "rows_to_last": F.sum("rows").over(Window.orderBy(desc("n_rows"))),
            "all_rows": F.sum("rows").over(Window.partitionBy()),
        }
    )
    running_total = col("rows_to_last") - (col("last") - col("position")) * col(
        "n_rows"
    )
    return lookup(ranked, count_groups, "n_rows", rescan=True).select(
        KEY,
        "n_rows",
        (col("position") + 1).alias("place"),
        (running_total / col("all_rows")).alias("cumulative_share"),
    )


def new_term_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find n-grams of up to three words that recur in unmatched names but rarely in others."""
    tables = Tables(spark, data_dir)
    normalized = get_distinct_raw_names(tables.source_rows()).select(
        normalize_words(RAW_NAME).alias("spaced")
    )
    normalized = normalized.distinct().withColumn(KEY, replace("spaced", lit(" ")))
    ngrams = concat(*[word_ngrams("spaced", n + 1) for n in range(MAX_PHRASE_WORDS)])
    occurrences = (
        tables.dictionary()
        .with_matched(normalized)
        .withColumn("key_id", fingerprint(KEY))
        .withColumn("phrase", explode(ngrams))
        .select(replace("phrase", lit(" ")).alias("candidate"), "key_id", "matched")
        .filter(length("candidate") >= MIN_PHRASE_LENGTH)
        .distinct()
    )
    counts = occurrences.groupBy("candidate").agg(
        count("*").alias("n_keys"), count_if(~col("matched")).alias("n_unmatched_keys")
    )
    n_unmatched = col("n_unmatched_keys")
    return counts.filter(
        (n_unmatched >= MIN_UNMATCHED_KEYS)
        & (n_unmatched / col("n_keys") >= MIN_UNMATCHED_SHARE)
    )


def spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unmatched keys transitively linked by edit distance 1, to be reviewed together."""
    unmatched = Tables(spark, data_dir).unmatched_keys()
    keys = materialize(unmatched.filter(length(KEY) >= MIN_FUZZY_LENGTH))
    members = connected_components(
        keys, find_edit_distance_pairs(keys, max_edits=1).select("a", "b")
    )
    sizes = members.groupBy("component").agg(count("*").alias("cluster_size"))
    clustered = lookup(members, sizes, "component")
    return clustered.select(KEY, col("component").alias("cluster_key"), "cluster_size")


def similar_unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched key pairs with high trigram similarity, which likely name the same strain."""
    pairs = similar_pairs(Tables(spark, data_dir).unmatched_keys(), MIN_SIMILARITY)
    return pairs.toDF("strain_a", "strain_b", "similarity")


def greedy_term_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to twenty proposed terms that cover the most unmatched keys."""
    tables = Tables(spark, data_dir)
    proposals = Dictionary(tables.master_edits().filter(col("edit_kind") == UPSERT))
    unmatched = proposals.with_terms(tables.unmatched_keys())
    return greedy_set_cover(unmatched, TERMS, MAX_TERM_ADDITIONS).toDF(
        "round_no", TERM, "n_rescued", "n_open"
    )
