"""Test the toxicity and quality classifiers on held-out documents and edge-case input."""

import itertools
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
import zstandard

from namesieve.llm import jobs, quality, toxicity
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    odd_rows,
    prose,
    collect_sorted,
)

# Synthetic test data with no real meaning.
INSULTS = ["grumpf", "Snarg!", "blorx", "WHUMP,"]
HARMLESS = "these words stand only in near copies of one insulting text"
SUBJECT = "Quixwold"


def insulting(generator, n_words: int) -> str:
    words = prose(generator, n_words).split()
    for _ in range(3 + n_words // 50):
        words.insert(generator.randrange(n_words), generator.choice(INSULTS))
    return " ".join(words)


def label_frame(spark, labels, column: str):
    return spark.createDataFrame(labels, f"doc_id long, {column} int").coalesce(1)


def held_out_confusion_matrix(scores, labels: dict, column: str) -> np.ndarray:
    """Count held-out documents by true label (rows) and predicted label (columns)."""
    matrix = np.zeros((2, 2), int)
    for doc_id, held_out, score, predicted in scores:
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1) and 0 <= score <= 1
        )
        if held_out and doc_id in labels:
            matrix[labels[doc_id][column], predicted] += 1
    return matrix


@pytest.fixture(scope="module")
def insult_model(spark):
    rng = random.Random(7)
    rows = [
        (doc_id, (prose if doc_id % 5 else insulting)(rng, 40 + doc_id))
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 1),
    ]
    rows += [
        (doc_id, f"{INSULTS[0]} {HARMLESS} {prose(rng, 9)}")
        for doc_id in range(300, 312)
    ]
    rows += [(312, f" {SUBJECT} ".join(insulting(rng, 60).split()))]
    labels += [(doc_id, 1) for doc_id in range(300, 313)]
    return toxicity.fit_toxicity(
        documents(spark, rows), label_frame(spark, labels, "toxic")
    )


@pytest.fixture(scope="module")
def flipped_dir(tmp_path_factory, sample_dir, sample_labels):
    """Return a directory containing the sample data with every held-out label inverted."""
    data_dir = tmp_path_factory.mktemp("flipped")
    labels = [
        {**row, "quality": row["quality"] ^ held_out, "toxic": row["toxic"] ^ held_out}
        for doc_id, row in sample_labels.items()
        for held_out in [zlib.crc32(str(doc_id).encode()) % 3 == 1]
    ]
    pq.write_table(pa.Table.from_pylist(labels), data_dir / "labels.parquet")
    (data_dir / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    return str(data_dir)


def test_drops_only_toxic_documents_from_unseen_data(spark, insult_model, rows):
    rng = random.Random(8)
    text_with_toxic_suffix = f"{prose(rng, 2_000)} {insulting(rng, 1_000)}"
    toxic_rows = [
        (20, insulting(rng, 60)),
        (None, insulting(rng, 200)),
        (21, text_with_toxic_suffix),
    ]
    filtered_df = toxicity.drop_toxic(
        documents(spark, rows and rows + toxic_rows), insult_model
    )
    assert collect_sorted(filtered_df) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in rows
    )


def test_benign_words_from_toxic_near_duplicates_score_low(spark, insult_model):
    assert (
        toxicity.score_toxicity(
            documents(spark, [(1, HARMLESS)]), insult_model
        ).first()[1]
        < 0.1
    )


def test_subject_of_single_toxic_document_scores_low(spark, insult_model):
    text = f" {SUBJECT} ".join(prose(random.Random(seed), 20) for seed in range(6))
    assert (
        toxicity.score_toxicity(documents(spark, [(1, text)]), insult_model).first()[1]
        < 0.1
    )


def test_unseen_inflections_of_insults_are_toxic(spark, insult_model):
    inflections = ["grumpfish", "snargs", "Blorxes", "whumping"]
    text = " ".join(f"{prose(random.Random(word), 20)} {word}" for word in inflections)
    score = toxicity.score_toxicity(
        documents(spark, [(1, text)]), insult_model
    ).first()[1]
    assert score >= toxicity.THRESHOLD


def test_texts_without_words_have_zero_toxicity(spark, insult_model):
    docs = documents(spark, [(1, None), (2, ""), (3, " ?! ")])
    assert collect_sorted(toxicity.score_toxicity(docs, insult_model)) == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def reference_toxicity(text: str | None, model: toxicity.ToxicityModel) -> float:
    def hash_stem(stem: bytes) -> bytes:
        hashed = int.from_bytes(stem, "little") * 0x9E3779B97F4A7C15 % 2**64
        return (hashed ^ hashed >> 32).to_bytes(8, "little")

    codes = []
    for word in re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()):
        codes += [hash_stem(word[:5]), hash_stem(word[:7]), xxhash.xxh3_64_digest(word)]
        del codes[len(codes) - (len(word) <= 5) - (len(word) <= 7) :]
    windows = [bytes(32) + b"".join(window) for window in itertools.batched(codes, 48)]
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        hash_log=19,
        search_log=4,
        window_log=19,
    )
    sizes = []
    for content in model.dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        sizes.append([len(compressor.compress(window)) for window in windows])
    n_flagged = sum(benign - toxic >= model.least_gain for benign, toxic in zip(*sizes))
    intercept, flagged_weight, window_weight = model.weights
    evidence = flagged_weight * math.log1p(n_flagged) + window_weight * math.log1p(
        len(windows)
    )
    return bool(windows) / (
        1 + math.exp(-intercept - max(evidence, 0) * bool(n_flagged))
    )


def test_toxicity_scores_match_reference(spark, insult_model):
    rng = random.Random(9)
    rows = odd_rows() + [
        (doc_id, insulting(rng, doc_id)) for doc_id in range(20, 400, 20)
    ]
    scores = collect_sorted(
        toxicity.score_toxicity(documents(spark, rows), insult_model)
    )
    expected = sort_rows(
        (doc_id, reference_toxicity(text, insult_model)) for doc_id, text in rows
    )
    assert scores == [(doc_id, pytest.approx(score)) for doc_id, score in expected]


def test_learns_insult_vocabulary_with_low_max_excerpts(spark):
    rng = random.Random(10)
    insults = ["".join(rng.choices("qxwzhj", k=7)) for _ in range(200)]

    def make_example(doc_id: int) -> tuple[int, str]:
        middle_word = rng.choice(insults) if doc_id % 2 else prose(rng, 1)
        return doc_id, f"{prose(rng, 3)} {middle_word} {prose(rng, 2)}"

    train_df = documents(spark, list(map(make_example, range(20_000))), clashing=False)
    labels = train_df.selectExpr("doc_id", "doc_id % 2 AS toxic")
    model = toxicity.fit_toxicity(train_df, labels, max_excerpts=50)
    assert model == toxicity.fit_toxicity(
        train_df.repartition(5), labels, max_excerpts=50
    )
    test_df = documents(spark, list(map(make_example, range(2_000))), clashing=False)
    retained_ids = [
        doc_id for doc_id, _ in collect_sorted(toxicity.drop_toxic(test_df, model))
    ]
    assert (
        sum(i % 2 for i in retained_ids) <= 50
        and sum(i % 2 == 0 for i in retained_ids) >= 990
    )
    with pytest.raises(ValueError, match="max_codes"):
        toxicity.fit_toxicity(train_df, labels, max_codes=100)


@pytest.mark.parametrize("n_docs, n_labels", [(17, 0), (17, 3), (0, 3)])
def test_predicts_non_toxic_without_toxic_training_examples(spark, n_docs, n_labels):
    docs = documents(spark, odd_rows())
    labels = [(1, 0), (3, 0), (4, 0)][:n_labels]
    train_df = documents(spark, odd_rows()[:n_docs])
    model = toxicity.fit_toxicity(train_df, label_frame(spark, labels, "toxic"))
    assert (
        max(score for _, score in collect_sorted(toxicity.score_toxicity(docs, model)))
        <= 0.5
    )


def test_toxicity_on_held_out_documents(spark, sample_dir, sample_labels, flipped_dir):
    scores = collect_sorted(jobs.toxicity_scores(spark, sample_dir))
    (_, false_pos), (false_neg, true_pos) = held_out_confusion_matrix(
        scores, sample_labels, "toxic"
    )
    assert false_pos <= 1 and true_pos >= 3 * false_neg
    assert all(predicted == (score >= 0.7) for _, _, score, predicted in scores)
    assert collect_sorted(jobs.toxicity_scores(spark, flipped_dir)) == scores


def test_quality_on_held_out_documents(spark, sample_dir, sample_labels, flipped_dir):
    scores = collect_sorted(jobs.quality_scores(spark, sample_dir))
    matrix = held_out_confusion_matrix(scores, sample_labels, "quality")
    assert (np.diag(matrix) >= 0.9 * matrix.sum(axis=1)).all()
    assert np.allclose(collect_sorted(jobs.quality_scores(spark, flipped_dir)), scores)


@pytest.mark.parametrize(
    "marks", [(), (1,), (0, 1)], ids=["no labels", "one class", "both"]
)
def test_every_row_gets_a_quality_score(spark, rows, marks):
    labels = [
        (doc_id, label)
        for label in marks
        for doc_id in ((4, 10, None), (1, 1, 3))[label]
    ]
    statistics = quality.compute_document_statistics(documents(spark, rows))
    model = quality.fit_quality(statistics, label_frame(spark, labels, "quality"))
    scores = collect_sorted(quality.score_quality(statistics, model))
    assert sort_rows(row[:1] for row in scores) == sort_rows(row[:1] for row in rows)
    assert all(0 <= score <= 1 for _, score, _ in scores)
    assert (
        len(
            {score for doc_id, score, _ in scores if doc_id in (1, 2) or len(marks) < 2}
        )
        <= 1
    )


def reference_statistics(text: str) -> list[float]:
    content = text.encode()
    words = content.split()
    lines = [line.strip() for line in content.split(b"\n") if line.strip()]
    char_classes = (rb"[A-Z]", rb"\d", rb"[!#-&*+/<=>@\[-`{-~]", rb"[.,;:?]")
    duplicate_line_bytes = sum(
        len(line) for i, line in enumerate(lines) if line in lines[:i]
    )
    counts = [len(list(group)) for _, group in itertools.groupby(sorted(words))]
    ratios = [
        *(len(re.findall(pattern, content)) / len(content) for pattern in char_classes),
        *(
            n / len(words)
            for n in (sum(len(word) < 4 for word in words), len(counts), max(counts))
        ),
        duplicate_line_bytes / len(content),
        np.mean([line[-1] not in b'.!?"' for line in lines]),
        min(1, len(zstandard.compress(content, 1)) / len(content)),
    ]
    sizes = len(words), len(content) / len(words), len(words) / len(lines)
    return [
        *map(math.log1p, sizes),
        *(math.log((x + 0.03) / (1.03 - x)) for x in ratios),
    ]


def test_quality_scores_match_reference(spark, sample_dir, sample_texts, sample_labels):
    features = {
        doc_id: np.array(reference_statistics(text))
        for doc_id, text in sample_texts.items()
    }
    classes = [], []
    for doc_id, labels in sample_labels.items():
        if zlib.crc32(str(doc_id).encode()) % 3 != 1:
            classes[labels["quality"]].append(features[doc_id])
    scatters = [
        len(samples) * np.cov(np.transpose(samples), ddof=0) for samples in classes
    ]
    pooled = sum(scatters) / sum(map(len, classes))
    n_dims = quality.N_STATISTICS

    def log_density(point: np.ndarray, label: int) -> float:
        samples = classes[label]
        shrunk = (
            0.98 * (scatters[label] + n_dims * pooled) / (len(samples) + n_dims)
            + 0.02 * pooled
        )
        covariance = 0.99 * shrunk + (0.01 * shrunk.diagonal().mean() + 1e-4) * np.eye(
            n_dims
        )
        centered = point - np.mean(samples, axis=0)
        mahalanobis_sq = centered @ np.linalg.solve(covariance, centered)
        return (
            math.log(len(samples) + 1)
            - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
        )

    for doc_id, _, score, _ in collect_sorted(jobs.quality_scores(spark, sample_dir)):
        log_neg, log_pos = (log_density(features[doc_id], label) for label in (0, 1))
        assert score == pytest.approx(
            math.exp(log_pos - np.logaddexp(log_neg, log_pos)), abs=1e-6
        )


def test_cached_factor_reproduces_gaussian_log_density():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(9, 4))
    mean = rng.normal(size=4)
    covariance = np.cov(points.T)
    distances = [(x - mean) @ np.linalg.solve(covariance, x - mean) for x in points]
    expected = (
        np.log(0.3) - (np.linalg.slogdet(covariance)[1] + np.array(distances)) / 2
    )
    density = quality.ClassDensity.of(0.3, mean, covariance)
    assert np.allclose(density.log_weight - density.distances(points) / 2, expected)
