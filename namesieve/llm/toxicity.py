"""Classify text as toxic or non-toxic by which of two zstandard dictionaries compresses it better.

Most words in a toxic document are non-toxic, so dictionaries trained on whole documents differ
mainly by chance, and that noise outweighs the few bytes saved on an insult. Two steps remove it:

- Words are hashed to eight-byte codes, so the compressor cannot match common syllables. Longer
  words also get codes for their stems, which their inflected forms share.
- Each dictionary is trained on its own class's documents, excluding words that the other class uses
  at a comparable rate. Discriminative words that the trainer omits are appended afterwards.

Each window of a text is compressed with both dictionaries and flagged if the toxic one saves at
least a threshold number of bytes. That threshold, and the logistic model that maps flagged and
total window counts to a probability, are calibrated on documents held out from a preliminary pair
of dictionaries. Scoring requires no shuffle.
"""

import functools
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    log,
    log1p,
    pmod,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from namesieve.llm.batches import to_bytes_list, map_column, slice_batches
from namesieve.llm.documents import (
    DOC_ID,
    LABEL,
    TEXT,
    bounded_sample,
    identity_exprs,
    safe_column_names,
    text_bytes,
    with_labels,
)
from namesieve.llm.zstd_dictionary import train_dictionary
from namesieve.workspace import write_scratch

THRESHOLD = 0.7

_CODE_BYTES = 8
_STEM_BYTES = np.array([5, 7], np.uint64)
_WINDOW_CODES = 48
_EXCERPT_CODES = 32
_DICTIONARY_SEGMENT = 64
_TRAINED_DICTIONARY_BYTES = 256 << 10

# Counting uses about 30 bytes of memory per byte of text.
_COUNT_BATCH_BYTES = 1 << 19

# A code is discriminative for a class if both its relative frequency ratio to the other class and
# its log-likelihood ratio against chance reach these thresholds. With more examples, more words are
# skewed by chance, so the evidence threshold also grows with the log of the example count.
_DISCRIMINATIVE_RATIO = 20
_DISCRIMINATIVE_EVIDENCE = 6
_EVIDENCE_PER_LOG = 1.3

# Candidate thresholds for calibration, in bytes saved per window. Each byte of distance from the
# gain of a single matching code adds 1 to the loss, so a few examples cannot move the choice far.
_GAIN_THRESHOLDS = np.arange(1, 17)
_SINGLE_CODE_GAIN = 5
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 50

# Lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

# Fibonacci hashing: 2^64 divided by the golden ratio spreads a stem over all bytes of its code.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Zstandard stores a block raw unless compression saves several bytes. These zeros ensure it does.
_PREFIX_PADDING = bytes(32)

# Zstandard cannot find matches that start in the last eight bytes of a dictionary.
_SUFFIX_PADDING = b"\xff" * _CODE_BYTES


@dataclass(frozen=True)
class ToxicityModel:
    """The non-toxic and toxic dictionaries, with their calibration parameters."""

    dictionaries: tuple[bytes, bytes]
    least_gain: int
    weights: tuple[float, float, float]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each UTF-8 text is toxic."""
        counts = [
            (np.count_nonzero(gains >= self.least_gain), len(gains))
            for gains in _compute_compression_gains(texts, self.dictionaries)
        ]
        n_flagged, n_windows = np.array(counts).T
        log_odds = (
            _build_design_matrix(np.log1p(n_flagged), np.log1p(n_windows))
            @ self.weights
        )
        # Clamp at the intercept so flagged windows never lower the score, however long the text.
        return _sigmoid(np.maximum(log_odds, self.weights[0])) * (n_windows > 0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    max_excerpts: int = 20_000,
    max_codes: int = 1 << 20,
) -> ToxicityModel:
    """Fit a model on the documents whose `label_col` in `labels` is 1 (toxic) or 0.

    Word counts use all labelled documents. Each dictionary is trained on at most `max_excerpts`
    256-byte excerpts, sampled deterministically by document, then extended to include every
    discriminative code. Exceeding `max_codes` for a class raises `ValueError`; no code is dropped.

    Duplicate rows each count, null and empty texts have no words, and null ids and other labels are
    ignored. If the input is empty or has no toxic documents, no text scores above 0.5.
    """
    rows = docs.select(
        DOC_ID, xxhash64(*identity_exprs()).alias("example"), text_bytes().alias(TEXT)
    )
    labelled = with_labels(rows, labels, label_col)
    # Split by text hash so duplicates cannot leak between the training and holdout sets.
    is_holdout = pmod(xxhash64(TEXT), 3) == 0
    examples = write_scratch(
        labelled.select("example", LABEL, is_holdout.alias("is_aside"), TEXT)
    )
    counts = write_scratch(_count_codes(examples))
    train = functools.partial(
        _train_dictionaries, max_excerpts=max_excerpts, max_codes=max_codes
    )
    calibration_dicts = train(
        examples.filter("not is_aside"), counts.filter("not is_aside")
    )
    return ToxicityModel(
        train(examples, counts),
        *_calibrate(examples.filter("is_aside"), calibration_dicts),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its text.

    Texts are never truncated. Null texts and texts without words score 0. Duplicate rows and null
    ids are scored normally, other columns are ignored, and empty input gives empty output. Flagged
    windows are discounted by text length, so a few insults in a very long text may go undetected.
    """
    return _with_scores(docs, model, [DOC_ID])


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose `score_toxicity` is below `threshold`, preserving all columns.

    Null and empty texts are kept, duplicates are treated alike, and empty input gives empty output.
    """
    scored = _with_scores(
        docs.toDF(*safe_column_names(docs)), model, safe_column_names(docs)
    )
    return scored.filter(col("score") < threshold).drop("score").toDF(*docs.columns)


def _with_scores(
    docs: DataFrame, model: ToxicityModel, keep_cols: list[str]
) -> DataFrame:
    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [model.probabilities(texts)]

    return map_column(docs, text_bytes(), score_batch, "score double", keep_cols)


def _encode_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the word codes in order and, for each code, a context hash of the two adjacent words.

    Each word gets one code per stem and one for the full word, omitting redundant ones.
    """
    words = text.translate(_NORMALIZATION_TABLE).split()
    word_hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), "<i8")
    prefixes = np.array(words, f"S{_CODE_BYTES}").view("<u8")[:, None]
    stems = (prefixes & (1 << 8 * _STEM_BYTES) - 1) * _HASH_MULTIPLIER
    codes = np.column_stack(((stems ^ stems >> 32).view("<i8"), word_hashes))
    is_distinct = np.column_stack((prefixes, prefixes >> 8 * _STEM_BYTES)) > 0
    padded = np.concatenate(([0], word_hashes, [0]))
    return codes[is_distinct], (padded[:-2] - padded[2:])[is_distinct.nonzero()[0]]


def _count_codes(examples: DataFrame) -> DataFrame:
    """Count each code's occurrences in non-toxic (``0``) and toxic (``1``) examples, per split.

    ``contexts`` counts toxic occurrences deduplicated by their adjacent words. Otherwise every rare
    word in a toxic text with a few duplicates would look like an insult. ``texts`` counts only the
    contexts that hold the code's first occurrence in an example.
    """
    key_schema = f"{LABEL} int, is_aside boolean, code long, neighbours long"
    contexts = (
        examples.mapInArrow(
            _count_codes_in_batches,
            f"{key_schema}, is_first_any boolean, count_all long",
        )
        .groupBy(LABEL, "is_aside", "code", "neighbours")
        .agg(
            bool_or("is_first_any").alias("is_first"), F.sum("count_all").alias("uses")
        )
    )
    is_toxic = col(LABEL) == 1
    return contexts.groupBy("code", "is_aside").agg(
        F.sum(when(~is_toxic, col("uses")).otherwise(0)).alias("0"),
        F.sum(when(is_toxic, col("uses")).otherwise(0)).alias("1"),
        count_if(is_toxic).alias("contexts"),
        count_if(is_toxic & col("is_first")).alias("texts"),
    )


def _count_codes_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _COUNT_BATCH_BYTES):
        occurrences = []
        for label, text in zip(batch[LABEL].to_pylist(), to_bytes_list(batch[TEXT])):
            codes, contexts = _encode_words(text)
            is_first = np.zeros(len(codes), bool)
            if label:
                is_first[np.unique(codes, return_index=True)[1]] = True
            occurrences.append(
                (
                    np.full(len(codes), len(occurrences)),
                    codes,
                    label * contexts,
                    is_first,
                )
            )
        row_indices, *columns = map(np.concatenate, zip(*occurrences))
        table = pa.table(batch.select([LABEL, "is_aside"]).take(row_indices))
        for name, column in zip(("code", "neighbours", "is_first"), columns):
            table = table.append_column(name, [column])
        groups = table.group_by(table.column_names[:-1], use_threads=False)
        yield from groups.aggregate(
            [("is_first", "any"), ([], "count_all")]
        ).to_batches()


def _train_dictionaries(
    examples: DataFrame, counts: DataFrame, max_excerpts: int, max_codes: int
) -> tuple[bytes, bytes]:
    """Train and return the (non-toxic, toxic) dictionaries."""
    n_examples = {0: 0, 1: 0} | dict(examples.groupBy(LABEL).count().collect())
    codes_by_label = _select_discriminative_codes(counts, n_examples, max_codes)

    def extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            excerpt_lists = []
            for label, text in zip(
                batch[LABEL].to_pylist(), to_bytes_list(batch[TEXT])
            ):
                codes = filter(
                    codes_by_label[label].__contains__, _encode_words(text)[0].tolist()
                )
                chunks = itertools.batched(dict.fromkeys(codes), _EXCERPT_CODES)
                excerpt_lists.append(
                    [np.array(chunk, "<i8").tobytes() for chunk in chunks]
                )
            column = pa.array(excerpt_lists, pa.list_(pa.binary()))
            yield batch.select(["example", LABEL]).append_column("excerpts", column)

    extracted = examples.mapInArrow(
        extract_excerpts, f"example long, {LABEL} int, excerpts array<binary>"
    )
    explode_expr = posexplode("excerpts").alias("number", "excerpt")
    excerpts = write_scratch(extracted.select("example", LABEL, explode_expr))

    def build_dictionary(label: int) -> bytes:
        sample_df = bounded_sample(excerpts.filter(col(LABEL) == label), max_excerpts)
        samples = sample_df.toArrow()["excerpt"].to_pylist()
        trained = train_dictionary(
            samples, _TRAINED_DICTIONARY_BYTES, _DICTIONARY_SEGMENT
        )
        return (
            trained
            + _find_missing_codes(trained, codes_by_label[label])
            + _SUFFIX_PADDING
        )

    return build_dictionary(0), build_dictionary(1)


def _find_missing_codes(dictionary: bytes, codes: set[int]) -> bytes:
    """Return the codes that do not appear at any byte offset in the dictionary."""
    present = np.ndarray(
        len(dictionary) - _CODE_BYTES + 1, "<i8", dictionary, strides=1
    )
    return np.setdiff1d(np.fromiter(codes, "<i8"), present).tobytes()


def _select_discriminative_codes(
    counts: DataFrame, n_examples: dict[int, int], max_codes: int
) -> tuple[set, set]:
    """Return the set of discriminative codes for each class."""
    sums = [F.sum(name).alias(name) for name in ("0", "1", "contexts", "texts")]
    class_totals = counts.agg(*sums).fillna(0).first()[:2]
    code_totals = counts.groupBy("code").agg(*sums)

    def select_codes(codes: DataFrame, label: int, class_count: Column) -> set:
        prior = (class_totals[label] + 1) / (sum(class_totals) + 2)
        other_count = col(str(1 - label))

        def llr_term(count: Column, expected_share: float) -> Column:
            return zeroifnull(
                count * log(count / (class_count + other_count) / expected_share)
            )

        llr = llr_term(class_count, prior) + llr_term(other_count, 1 - prior)
        is_overrepresented = (
            class_count / prior >= _DISCRIMINATIVE_RATIO * other_count / (1 - prior)
        )
        min_llr = max(
            _DISCRIMINATIVE_EVIDENCE, _EVIDENCE_PER_LOG * math.log1p(n_examples[label])
        )
        selected_df = codes.filter(is_overrepresented & (llr >= min_llr)).select("code")
        selected_codes = selected_df.limit(max_codes + 1).toArrow()["code"].to_pylist()
        if len(selected_codes) > max_codes:
            raise ValueError(
                f"more than {max_codes} codes tell of class {label}; raise max_codes"
            )
        return set(selected_codes)

    # A word found in only one toxic text, however often, is more likely its topic than an insult.
    multi_doc_codes = code_totals.filter(col("texts") > 1)
    return select_codes(code_totals, 0, col("0")), select_codes(
        multi_doc_codes, 1, col("contexts")
    )


def _compute_compression_gains(
    texts: pa.Array, dictionaries: tuple[bytes, bytes]
) -> Iterator[np.ndarray]:
    """Yield each text's per-window byte savings of the toxic over the non-toxic dictionary."""
    size_log = max(_TRAINED_DICTIONARY_BYTES, *map(len, dictionaries)).bit_length()
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        hash_log=size_log,
        search_log=4,
        window_log=size_log,
    )
    # Load the dictionaries as raw content so they differ in matches but not in entropy tables.
    compress_nontoxic, compress_toxic = (
        zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            ),
            compression_params=params,
        ).compress
        for content in dictionaries
    )
    step = _WINDOW_CODES * _CODE_BYTES
    for text in to_bytes_list(texts):
        encoded = _encode_words(text)[0].tobytes()
        windows = (
            _PREFIX_PADDING + encoded[start : start + step]
            for start in range(0, len(encoded), step)
        )
        yield np.array(
            [
                len(compress_nontoxic(window)) - len(compress_toxic(window))
                for window in windows
            ],
            int,
        )


def _calibrate(
    examples: DataFrame, dictionaries: tuple[bytes, bytes]
) -> tuple[int, tuple]:
    """Return the window gain threshold and logistic weights that best fit the labels.

    Counts are binned on a log scale, so the histogram collected to the driver has a bounded size.
    """

    def count_windows(texts: pa.Array) -> list:
        all_gains = list(_compute_compression_gains(texts, dictionaries))
        n_flagged = [
            (gains[:, None] >= _GAIN_THRESHOLDS).sum(axis=0) for gains in all_gains
        ]
        return [n_flagged, list(map(len, all_gains))]

    schema = "suspects array<long>, windows long"
    window_counts = map_column(examples, col(TEXT), count_windows, schema, keep=[LABEL])
    histogram = (
        window_counts.select(
            LABEL, "windows", posexplode("suspects").alias("choice", "suspects")
        )
        .groupBy(
            "choice", LABEL, F.round(log1p("suspects"), 1), F.round(log1p("windows"), 1)
        )
        .count()
    )
    bins = np.array(sorted(histogram.collect()), float).reshape(-1, 5)
    fits = [
        _fit_logistic(*bins[bins[:, 0] == idx, 1:].T)
        for idx in range(len(_GAIN_THRESHOLDS))
    ]
    best_idx = np.argmin(
        np.abs(_GAIN_THRESHOLDS - _SINGLE_CODE_GAIN) + [loss for loss, _ in fits]
    )
    return int(_GAIN_THRESHOLDS[best_idx]), fits[best_idx][1]


def _fit_logistic(
    labels: np.ndarray,
    log_flagged: np.ndarray,
    log_windows: np.ndarray,
    counts: np.ndarray,
) -> tuple[float, tuple]:
    """Fit a ridge logistic regression with Newton's method and return (loss, weights).

    Length may only lower the score. If small-sample noise makes its weight positive, refit without it.
    """
    design = _build_design_matrix(log_flagged, log_windows)
    weights = np.zeros(3)
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(design @ weights)
        gradient = design.T @ (counts * (predicted - labels)) + _RIDGE_PENALTY * weights
        hessian = design.T * (
            counts * predicted * (1 - predicted)
        ) @ design + _RIDGE_PENALTY * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    if weights[2] > 0:
        return _fit_logistic(labels, log_flagged, np.zeros_like(log_windows), counts)
    loss = counts @ np.logaddexp(0, (1 - 2 * labels) * (design @ weights))
    return loss, tuple(weights.tolist())


def _build_design_matrix(
    log_flagged: np.ndarray, log_windows: np.ndarray
) -> np.ndarray:
    """Build the features. Length only discounts flagged windows and never implies toxicity alone."""
    discount = log_windows * (log_flagged > 0)
    return np.column_stack((np.ones(len(discount)), log_flagged, discount))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
