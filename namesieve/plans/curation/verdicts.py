"""Sample matches for manual review, then analyze and apply the reviewers' verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    contains,
    count,
    count_if,
    isnull,
    least,
    sha2,
    try_divide,
    when,
)

from namesieve.columns import KEY, NO_MATCH, TERM
from namesieve.operators.joins import lookup
from namesieve.operators.keys import normalize_to_keys
from namesieve.operators.ranking import top_per_group
from namesieve.sources.stored import publish
from namesieve.sources.tables import Tables
from namesieve.workspace import materialize

SAMPLES_PER_TERM = 3


def apply_review_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a mapping where majority verdicts override literal matching to add or remove pairs.

    ``basis`` is 'review' for a pair with more accepts than rejects, 'match' for a literal match
    with no votes or a tie, and 'none' for the no-match sentinel of a key with no remaining term.
    """
    tables = Tables(spark, data_dir)
    keys = materialize(tables.keys())
    vote = when(col("accepted"), 1).otherwise(-1)
    net_votes = (
        normalize_to_keys(tables.verdicts())
        .groupBy(KEY, TERM)
        .agg(F.sum(vote).alias("balance"))
    )
    net_votes = lookup(
        net_votes.filter(col("balance") != 0), tables.terms(), TERM, "left_semi"
    )

    basis = when(isnull("balance"), "match").when(col("balance") > 0, "review")
    pairs = tables.dictionary().matches(keys).join(net_votes, [KEY, TERM], "full")
    valid_pairs = pairs.select(KEY, TERM, basis.alias("basis")).dropna(subset="basis")
    curated = keys.join(valid_pairs, KEY, "left").fillna(
        {TERM: NO_MATCH, "basis": "none"}
    )
    return publish(curated, "curated-mapping", output)


def term_review_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against verdicts to find terms that over- or under-match."""
    verdicts = normalize_to_keys(Tables(spark, data_dir).verdicts()).filter(
        col(TERM) != ""
    )
    is_hit = col("hit")
    is_accepted = col("accepted")
    counts = (
        verdicts.withColumn("hit", contains(KEY, TERM))
        .groupBy(TERM)
        .agg(
            count_if(is_hit & is_accepted).alias("n_true"),
            count_if(is_hit & ~is_accepted).alias("n_false"),
            count_if(~is_hit & is_accepted).alias("n_missed"),
        )
    )
    true_positives = col("n_true")
    return counts.withColumns(
        {
            "match_precision": try_divide(
                true_positives, true_positives + col("n_false")
            ),
            "match_recall": try_divide(
                true_positives, true_positives + col("n_missed")
            ),
        }
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to three unreviewed matches per term; ``n_open`` is the term's unreviewed total.

    Matches are ordered by the SHA-256 digest of 'term:key', so the sample is deterministic.
    """
    tables = Tables(spark, data_dir)
    reviewed = normalize_to_keys(tables.verdicts()).select(KEY, TERM).distinct()
    matches = tables.dictionary().matches(tables.keys())
    unreviewed = materialize(matches.join(reviewed, [KEY, TERM], "left_anti"))
    hashed = unreviewed.withColumn("lot", sha2(concat_ws(":", TERM, KEY), 256))
    sample = top_per_group(hashed, TERM, ["lot"], SAMPLES_PER_TERM)
    unreviewed_counts = unreviewed.groupBy(TERM).agg(count("*").alias("n_open"))
    return sample.join(unreviewed_counts, TERM).select(TERM, KEY, "n_open")


def disputed_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List (key, term) pairs that reviewers both accepted and rejected, for conflict resolution.

    The latest accept and reject timestamps distinguish a reversed decision from an ongoing dispute.
    """
    verdicts = normalize_to_keys(Tables(spark, data_dir).verdicts()).filter(
        col(TERM) != ""
    )
    is_accepted = col("accepted")
    reviewed_at = col("reviewed_at")
    verdict_stats = verdicts.groupBy(KEY, TERM).agg(
        count_if(is_accepted).alias("n_accepted"),
        count_if(~is_accepted).alias("n_rejected"),
        F.max(when(is_accepted, reviewed_at)).alias("last_accepted_at"),
        F.max(when(~is_accepted, reviewed_at)).alias("last_rejected_at"),
    )
    return verdict_stats.filter(least("n_accepted", "n_rejected") > 0)
