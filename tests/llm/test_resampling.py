"""Counting features by distinct line yields the same weights and sample as counting by document."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pytest

from namesieve.llm import jobs
from namesieve.llm.line_features import LINE_BYTES, LineFeatures
from namesieve.llm.resampling import (
    sample_documents,
    sample_mixture,
    compute_importance_weights,
    resample,
)
from tests.llm.corpus import (
    generate_edge_case_texts,
    documents,
    sort_rows,
    prose,
    collect_sorted,
)


def split_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def hash_features(text: str | None, n_buckets: int) -> list[int]:
    words = split_words(text)
    features = words + list(map(" ".join, itertools.pairwise(words)))
    return [zlib.crc32(feature.encode()) % n_buckets for feature in features]


def scored_rows(rows, target, seed: int, n_buckets: int) -> Iterator[tuple]:
    source_counts = Counter(
        bucket for _, text in rows for bucket in hash_features(text, n_buckets)
    )
    target_counts = Counter(
        bucket for text in target for bucket in hash_features(text, n_buckets)
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    for id_, text in rows:
        buckets = hash_features(text, n_buckets)
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        digest = hashlib.sha256(
            f"{seed}:{'' if id_ is None else id_}".encode()
        ).hexdigest()[:8]
        noise = math.floor(-1000 * math.log(-math.log((int(digest, 16) + 0.5) / 2**32)))
        yield id_, len(buckets), weight, weight + noise


def rank_documents(rows, target, seed: int, min_words: int) -> list[tuple]:
    scores = {
        (id_, text or ""): row[3]
        for (id_, text), row in zip(rows, scored_rows(rows, target, seed, 10_000))
        if len(split_words(text)) >= min_words
    }
    return sorted(scores, key=scores.get, reverse=True)


def brute_force(
    rows, target, percent=25, seed=7, min_words=20, n_buckets=10_000
) -> list[tuple]:
    eligible, too_short = [], []
    for (_, text), row in zip(rows, scored_rows(rows, target, seed, n_buckets)):
        (eligible if len(split_words(text)) >= min_words else too_short).append(row)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0, -row[1]))
    ranks = range(1, len(eligible) * percent // 100 + 1)
    return sort_rows(
        (*row, rank) for row, rank in itertools.zip_longest(eligible + too_short, ranks)
    )


def test_job_matches_brute_force(spark, sample_dir, sample_texts, sample_sql):
    target = sample_sql("SELECT text FROM benchmark")["text"].to_pylist()
    result_df = jobs.benchmark_like_sample(spark, sample_dir)
    columns = "doc_id", "n_features", "weight", "score", "rank"
    assert result_df.dtypes == [(name, "bigint") for name in columns]
    assert collect_sorted(result_df) == brute_force(sample_texts.items(), target)


def test_edge_case_rows_match_brute_force(spark, rows, either_plan):
    target = [prose(random.Random(5), 300), None, "", "Two\nwords"]
    weights = compute_importance_weights(
        documents(spark, rows), documents(spark, list(enumerate(target)))
    )
    assert collect_sorted(resample(weights, 0.7, 3, 2)) == brute_force(
        rows, target, 70, 3, 2
    )


def test_empty_target_is_uniform_and_sample_fraction_is_exact(spark):
    rows = list(enumerate(generate_edge_case_texts(random.Random(6), 100)))
    weights = compute_importance_weights(
        documents(spark, rows), documents(spark, []), 70_000
    )
    assert collect_sorted(resample(weights, 0.29, 1)) == brute_force(
        rows, [], 29, 1, 0, 70_000
    )


def test_duplicate_line_is_stored_once_and_counted_per_occurrence(spark):
    texts = [f"All rights\n\n--\nreserved here!\r\nw{i % 7}" for i in range(300)]
    features = LineFeatures(documents(spark, list(enumerate(texts))), 97)
    expected = Counter(bucket for text in texts for bucket in hash_features(text, 97))
    assert features.bucket_counts().tolist() == [
        expected[bucket] for bucket in range(97)
    ]
    assert features._lines.count() == 2 + 7


def test_wrapping_long_lines_preserves_weights(spark):
    long_line = prose(random.Random(8), 150_000)
    padding = " " * (2 * LINE_BYTES)
    rows = list(
        enumerate(
            [
                long_line,
                f"a{padding}b\n{long_line}{padding}",
                "x" * LINE_BYTES + "y z",
                "short one",
            ]
        )
    )
    weights = compute_importance_weights(
        documents(spark, rows), documents(spark, rows[-1:])
    )
    assert collect_sorted(resample(weights, 0.5, 7)) == brute_force(
        rows, ["short one"], 50, 7, 0
    )
    lines_df = LineFeatures(documents(spark, rows[:1]), 97)._lines
    assert lines_df.count() == math.ceil(len(long_line.encode()) / LINE_BYTES)


@pytest.mark.parametrize("percent, min_words", [(60, 2), (100, 0)])
def test_sampling_preserves_columns_and_duplicates(spark, rows, percent, min_words):
    docs = documents(spark, rows)
    target = [prose(random.Random(5), 300)]
    sampled_df = sample_documents(
        docs, documents(spark, [(0, *target)]), percent / 100, 3, min_words
    )
    ranked = rank_documents(rows, target, 3, min_words)
    selected = ranked[: len(ranked) * percent // 100]
    assert sampled_df.columns == docs.columns
    assert collect_sorted(sampled_df) == [
        row for row in collect_sorted(docs) if (row[0], row[1] or "") in selected
    ]


def test_mixture_samples_each_target_fraction_without_replacement(spark, rows):
    docs = documents(spark, rows)
    target_specs = [([prose(random.Random(5), 300)], 30), ([], 45)]
    targets = [
        (documents(spark, list(enumerate(texts))), pct / 100)
        for texts, pct in target_specs
    ]
    mixture, already_sampled = sample_mixture(docs, targets, seed=3, min_words=2), []
    for seed, ((texts, percent), sampled_df) in enumerate(
        zip(target_specs, mixture, strict=True), 3
    ):
        ranked = rank_documents(rows, texts, seed, 2)
        selected = [doc for doc in ranked if doc not in already_sampled][
            : len(ranked) * percent // 100
        ]
        assert collect_sorted(sampled_df) == [
            row for row in collect_sorted(docs) if (row[0], row[1] or "") in selected
        ]
        assert bool(selected) == bool(rows)
        already_sampled += selected


def test_sampling_favors_documents_similar_to_target(spark):
    rng = random.Random(7)
    texts = [prose(rng, 40).replace("a", "ao"[i % 2]) for i in range(1_000)]
    target = [(0, prose(rng, 20_000).replace("a", "o"))]
    docs = documents(spark, list(enumerate(texts)))
    sampled_df = resample(
        compute_importance_weights(docs, documents(spark, target)), 0.1, 7
    ).dropna()
    assert sampled_df.filter("doc_id % 2 = 1").count() > 60


def test_rejects_invalid_parameters(spark):
    docs = documents(spark, [])
    with pytest.raises(ValueError, match="buckets"):
        compute_importance_weights(docs, docs, 0)
    with pytest.raises(ValueError, match="share"):
        resample(docs, 25, 7)
    with pytest.raises(ValueError, match="together"):
        sample_mixture(docs, [(docs, 0.6), (docs, 0.5)], 7)
