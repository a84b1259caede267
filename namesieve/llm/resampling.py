"""Select documents that resemble a target corpus using importance resampling (DSIR).

Both corpora are modelled as bags of hashed unigrams and bigrams, and documents are sampled without
replacement by adding Gumbel noise to their log weights (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023). Logarithms are stored as fixed-point integers scaled by
1000, so sums are independent of summation order and the sample is reproducible.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    desc,
    expr,
    floor,
    isnotnull,
    lit,
    log,
    sha2,
    substring,
    when,
)

from namesieve.frames import union_all
from namesieve.llm.documents import (
    DOC_ID,
    IDENTITY_COLUMNS,
    TEXT,
    apply_findings,
    identity_exprs,
)
from namesieve.llm.line_features import LineFeatures
from namesieve.operators.ranking import with_row_index
from namesieve.workspace import write_scratch_with_totals

N_BUCKETS = 10_000

_SCALE = 1000


def compute_bucket_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's scaled target/source log probability ratio, with add-one smoothing."""
    source, target = source + 1, target + 1
    ratios = target * float(source.sum()) / (source * float(target.sum()))
    return np.array(
        [math.floor(_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


class SourceCorpus:
    """A corpus whose line features are hashed and counted once, then reused across targets."""

    def __init__(
        self, docs: DataFrame, n_buckets: int = N_BUCKETS, keep: Sequence[str] = ()
    ):
        self._features = LineFeatures(docs, n_buckets, keep)
        self._keep = keep
        self._counts = self._features.bucket_counts()

    def weights(self, target: DataFrame) -> DataFrame:
        """Return `compute_importance_weights` for `target` without rereading the source texts."""
        target_features = LineFeatures(
            target.select(lit(0).alias(DOC_ID), TEXT), len(self._counts)
        )
        sums = self._features.sums(
            compute_bucket_log_ratios(self._counts, target_features.bucket_counts())
        )
        floored_mean = expr("(total - pmod(total, n_features)) div n_features")
        weight = when(col("n_features") > 0, floored_mean).otherwise(0)
        return sums.select(DOC_ID, *self._keep, "n_features", weight.alias("weight"))


def compute_importance_weights(
    docs: DataFrame,
    target: DataFrame,
    n_buckets: int = N_BUCKETS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``n_features`` and the importance ``weight`` for each row.

    The weight is the floored mean of `compute_bucket_log_ratios` over the row's features. Bucket
    counts cover the full text of every row in `docs` and `target`; the latter only needs a ``text``
    column. Duplicate rows are counted and returned individually, regardless of id. A null text or
    one without words has no features and weight 0. An empty target is treated as a uniform
    distribution. Other columns are ignored unless listed in `keep`. Empty input returns no rows.
    """
    return SourceCorpus(docs, n_buckets, keep).weights(target)


def resample(
    weights: DataFrame, share: float, seed: int, min_words: int = 0
) -> DataFrame:
    """Add a Gumbel-perturbed ``score`` and 1-based ``rank`` to `compute_importance_weights` output.

    Among rows with at least `min_words` words, the top-scoring fraction `share` is sampled, with
    the count rounded down; all other rows have a null rank. The noise depends only on `seed` and
    the id, with a null id treated as ''. Ties are broken by ascending id (nulls last), then by
    descending feature count. Rows that still tie get consecutive ranks.
    """
    if not 0 <= share <= 1:
        raise ValueError("the share to draw must be from 0 to 1")
    score = col("weight") + _gumbel_noise(seed)
    is_eligible = _has_min_words(min_words)
    scored, totals = write_scratch_with_totals(
        weights.drop("rank").withColumn("score", score), n_rows=count_if(is_eligible)
    )
    sample_size = math.floor(Fraction(str(share)) * totals["n_rows"])
    order = [desc("score"), asc_nulls_last(DOC_ID), desc("n_features")]
    indexed = with_row_index(scored.filter(is_eligible), order, "rank")
    ranked = indexed.withColumn(
        "rank", when(col("rank") < sample_size, col("rank") + 1)
    )
    return ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)


def sample_documents(
    docs: DataFrame,
    target: DataFrame,
    share: float,
    seed: int,
    min_words: int = 0,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Sample documents by importance weight using `resample`, preserving all columns.

    Rows with the same id and text all contribute to the weights, but are sampled as one document
    and kept or dropped together. Different texts with the same id, including null, are sampled
    separately. Null and empty texts are eligible only if `min_words` is 0. Empty input returns no
    rows.
    """
    return sample_mixture(docs, [(target, share)], seed, min_words, n_buckets)[0]


def sample_mixture(
    docs: DataFrame,
    targets: Sequence[tuple[DataFrame, float]],
    seed: int,
    min_words: int = 0,
    n_buckets: int = N_BUCKETS,
) -> list[DataFrame]:
    """Return disjoint samples, one per (target, share) pair; see `sample_documents`.

    Targets are sampled in order from the remaining documents, using consecutive seeds starting at
    `seed`. Each share is a fraction of all eligible documents, so shares must sum to at most 1. The
    corpus is hashed once for all targets. Returns an empty list if there are no targets.
    """
    shares = [Fraction(str(share)) for _, share in targets]
    if min(shares, default=0) < 0 or sum(shares) > 1:
        raise ValueError(
            "the shares to draw must be at least 0, and at most 1 together"
        )
    source = SourceCorpus(
        docs.select(DOC_ID, TEXT, *identity_exprs()), n_buckets, IDENTITY_COLUMNS
    )
    samples = []
    for (target, _), share in zip(targets, shares):
        weights, totals = write_scratch_with_totals(
            source.weights(target).filter(_has_min_words(min_words)).distinct(),
            n_rows=count("*"),
        )
        remaining = (
            weights.join(union_all(samples), IDENTITY_COLUMNS, "left_anti")
            if samples
            else weights
        )
        ranks = resample(remaining, 1, seed + len(samples)).select(
            *IDENTITY_COLUMNS, "rank"
        )
        samples.append(
            ranks.filter(col("rank") <= math.floor(share * totals["n_rows"]))
        )
    return [apply_findings(docs, sample, keep=isnotnull("rank")) for sample in samples]


def _has_min_words(min_words: int) -> Column:
    return col("n_features") >= 2 * min_words - 1


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), col(DOC_ID).cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-_SCALE * log(-log(uniform)))
