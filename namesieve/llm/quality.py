"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed text statistics. High-quality text clusters
tightly while low-quality text deviates in every direction, which per-class covariances capture but
a linear decision boundary cannot. Training aggregates the moments of all labelled documents in
Spark, and scoring requires no shuffle.
"""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_prepend, col, flatten, posexplode, transform

from namesieve.llm.batches import to_bytes_list, map_column
from namesieve.llm.documents import DOC_ID, LABEL, text_bytes, with_labels

# Size features are log-transformed, and ratio features are converted to log-odds.
SIZE_FEATURES = ("words", "bytes_per_word", "words_per_line")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "symbols",
    "sentence_marks",
    "short_words",
    "distinct_words",
    "commonest_word",
    "repeated_lines",
    "unfinished_lines",
    "compressed_size",
)
N_STATISTICS = len(SIZE_FEATURES) + len(RATIO_FEATURES)

# Smoothing added to p and 1 - p, so log-odds stay finite and a stray symbol creates no outlier.
_RATIO_FLOOR = 0.03
_MIN_VARIANCE = 1e-4


def _byte_complement(byte_values: bytes) -> bytes:
    return bytes(set(range(256)) - set(byte_values))


_CHAR_CLASS_COMPLEMENTS = [
    _byte_complement(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    _byte_complement(b"0123456789"),
    _byte_complement(b"!#$%&*+/<=>@[\\]^_`{|}~"),
    _byte_complement(b".,;:?"),
]
_TERMINAL_PUNCTUATION = (b".", b"!", b"?", b'"')


@dataclass(frozen=True)
class ClassDensity:
    """A class prior and Gaussian density with a precomputed inverse Cholesky factor."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray):
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), math.log(prior) - np.log(np.diag(factor)).sum()
        )

    def distances(self, features: np.ndarray) -> np.ndarray:
        """Return each row's squared Mahalanobis distance.

        The row's unnormalised log-density is `log_weight` minus half of this value.
        """
        whitened = np.einsum("ij,nj->ni", self.inverse_cholesky, features - self.mean)
        return np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Class densities for low-quality and high-quality documents."""

    poor: ClassDensity
    good: ClassDensity


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and transformed ``statistics`` vector.

    The vector holds `SIZE_FEATURES` followed by `RATIO_FEATURES`. Features are computed over the
    full text, regardless of length, and are always finite. A null text is treated as empty.
    Duplicate rows and null ids get no special handling, and other columns are ignored.
    """

    def extract_features(texts: pa.Array) -> list:
        compress = zstandard.ZstdCompressor(1).compress
        raw_stats = np.array(
            [
                _compute_raw_statistics(text, len(compress(text)))
                for text in to_bytes_list(texts)
            ]
        )
        sizes = raw_stats[:, : len(SIZE_FEATURES)]
        ratios = raw_stats[:, len(SIZE_FEATURES) :]
        log_odds = np.log((ratios + _RATIO_FLOOR) / (1 - ratios + _RATIO_FLOOR))
        return [list(np.hstack((np.log1p(sizes), log_odds)))]

    return map_column(docs, text_bytes(), extract_features, "statistics array<double>")


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    pooling: float = 0.02,
    shrinkage: float = 0.01,
) -> QualityModel:
    """Fit a quality model on the output of `compute_document_statistics`.

    Trains on all documents whose `label_column` in `labels` is 1 (good) or 0 (poor). Each class
    covariance is shrunk towards the pooled covariance by `pooling`, more so for small classes, and
    then towards a scaled identity matrix by `shrinkage`. An empty class uses the other class's
    distribution, so every score equals the smoothed fraction of good documents.
    """
    augmented_features = array_prepend("statistics", 1.0)
    outer_product = flatten(
        transform("point", lambda a: transform("point", lambda b: a * b))
    )
    examples = with_labels(
        statistics.select(DOC_ID, augmented_features.alias("point")),
        labels,
        label_column,
    )
    moment_sums = (
        examples.select(LABEL, posexplode(outer_product))
        .groupBy(LABEL, "pos")
        .sum("col")
    )
    moments = np.zeros((2, N_STATISTICS + 1, N_STATISTICS + 1))
    for label, flat_index, total in moment_sums.collect():
        moments[label].flat[flat_index] = total

    priors = (moments[:, 0, 0] + 1) / (moments[:, 0, 0].sum() + 2)
    moments[moments[:, 0, 0] == 0] = moments.sum(axis=0)
    counts = np.maximum(moments[:, 0, 0], 1)
    means = moments[:, 0, 1:] / counts[:, None]
    scatters = moments[:, 1:, 1:] - np.einsum("k,ki,kj->kij", counts, means, means)
    pooled_cov = scatters.sum(axis=0) / counts.sum()
    densities = []
    for prior, count, mean, scatter in zip(priors, counts, means, scatters):
        class_cov = (scatter + N_STATISTICS * pooled_cov) / (count + N_STATISTICS)
        blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
        ridge = shrinkage * np.trace(blended_cov) / N_STATISTICS + _MIN_VARIANCE
        covariance = (1 - shrinkage) * blended_cov + ridge * np.eye(N_STATISTICS)
        densities.append(ClassDensity.of(prior, mean, covariance))
    return QualityModel(*densities)


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``log_odds`` for each row of `compute_document_statistics`.

    The score is the probability that the document is good. Identical texts get identical scores,
    and empty input produces empty output.
    """

    def score_batch(vectors: pa.ListArray) -> list[np.ndarray]:
        features = np.asarray(vectors.flatten()).reshape(-1, N_STATISTICS)
        distance_diff = model.poor.distances(features) - model.good.distances(features)
        log_odds = model.good.log_weight - model.poor.log_weight + distance_diff / 2
        return [np.exp(-np.logaddexp(0, -log_odds)), log_odds]

    return map_column(
        statistics, col("statistics"), score_batch, "score double, log_odds double"
    )


def _compute_raw_statistics(text: bytes, compressed_size: int) -> list[float]:
    """Compute the untransformed `SIZE_FEATURES` and `RATIO_FEATURES` of a UTF-8 text."""
    word_counts = Counter(text.split())
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    total_words = word_counts.total()
    n_bytes = max(len(text), 1)
    n_words = max(total_words, 1)
    n_lines = max(len(lines), 1)
    return [
        total_words,
        len(text) / n_words,
        total_words / n_lines,
        *(
            len(text.translate(None, complement)) / n_bytes
            for complement in _CHAR_CLASS_COMPLEMENTS
        ),
        sum(count for word, count in word_counts.items() if len(word) <= 3) / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_bytes,
        sum(not line.endswith(_TERMINAL_PUNCTUATION) for line in lines) / n_lines,
        min(compressed_size / n_bytes, 1),
    ]
