"""Train a classifier to predict whether a literal match identifies the intended strain.

A term can be a substring of a longer strain name, a brand or an unrelated word. Its surrounding
characters and the other terms in the key are used to distinguish these cases.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    least,
    length,
    lit,
    substring,
    zeroifnull,
)

from namesieve.columns import KEY, TERM
from namesieve.functions.hits import (
    HITS,
    TERMS,
    distinct_terms,
    is_outermost,
    longest_term,
)
from namesieve.functions.text import find
from namesieve.learning.models import (
    Classifier,
    area_under_roc,
    names_with_reviewed,
    split_votes,
)
from namesieve.operators.dictionary import Dictionary
from namesieve.operators.joins import lookup, materialize_with_size
from namesieve.operators.keys import distinct_keys
from namesieve.sources.tables import Tables
from namesieve.workspace import materialize

log = logging.getLogger(__name__)


def score_matches(
    keys_df: DataFrame, dictionary: Dictionary, votes_df: DataFrame
) -> DataFrame:
    """Train on `votes_df` and return every match with its acceptance probability as ``score``."""
    features = _features()
    matches_df = materialize(
        dictionary.with_hits(keys_df)
        .select(
            KEY, distinct_terms(HITS).alias(TERMS), longest_term(HITS).alias("longest")
        )
        .withColumn(TERM, explode(TERMS))
        .withColumns(features)
        .select(KEY, TERM, *features)
    )
    train_df = materialize(matches_df.join(votes_df, [KEY, TERM]))
    accepted_votes = F.sum(col("weight") * col("label"))
    total_votes = F.sum("weight")
    term_stats = materialize_with_size(
        train_df.groupBy(TERM).agg(
            accepted_votes.alias("accepted"), total_votes.alias("cast")
        )
    )

    # Exclude each pair's own votes from its term stats to avoid target leakage; new matches have none.
    pair_window = Window.partitionBy(KEY, TERM)
    leave_one_out_log_odds = _smoothed_log_odds(
        col("accepted") - accepted_votes.over(pair_window),
        col("cast") - total_votes.over(pair_window),
    )
    train_df = lookup(train_df, term_stats, TERM, rescan=True).withColumn(
        "term_record", leave_one_out_log_odds
    )
    classifier = Classifier.fit(train_df, ["term_record", *features])
    matches_df = lookup(matches_df, term_stats, TERM, "left", rescan=True).withColumn(
        "term_record", _smoothed_log_odds(zeroifnull("accepted"), zeroifnull("cast"))
    )
    return classifier.with_probability(matches_df, "score").select(KEY, TERM, "score")


def learned_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every match by how likely curators are to accept it, and log the held-out AUC."""
    tables = Tables(spark, data_dir)
    train_df, holdout_df = split_votes(tables.verdicts())
    keys_df = distinct_keys(names_with_reviewed(tables))
    scores_df = materialize(score_matches(keys_df, tables.dictionary(), train_df))
    auc = area_under_roc(scores_df.join(holdout_df, [KEY, TERM]), "score")
    log.info("held-out area under the ROC curve: %s", auc)
    return scores_df


def _smoothed_log_odds(accepted_votes: Column, total_votes: Column) -> Column:
    """Target-encode a term as smoothed acceptance log-odds: one feature at any term cardinality."""
    return F.log((accepted_votes + 1) / (total_votes - accepted_votes + 1))


def _features() -> dict[str, Column]:
    padded_key = concat(lit("^^^^"), KEY, lit("$$$$"))
    start = find(KEY, TERM).cast("int") + 5
    end = start + length(TERM)
    return {
        "is_outermost": is_outermost(TERM, TERMS),
        "is_longest": col(TERM) == col("longest"),
        "term_length": least(length(TERM), lit(16)).cast("string"),
        "share_of_key": F.round(length(TERM) / length(KEY), 1),
        "two_before": substring(padded_key, start - 2, 2),
        "four_before": substring(padded_key, start - 4, 4),
        "one_after": substring(padded_key, end, 1),
        "two_after": substring(padded_key, end, 2),
        "four_after": substring(padded_key, end, 4),
    }
