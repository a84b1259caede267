"""Test alignment groups and links against a brute-force reference that tokenizes whole texts."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from namesieve.llm import jobs
from namesieve.llm.alignment import Alignment, sum_by_group
from namesieve.llm.byte_bpe import read_ranks
from namesieve.llm.shared_cuts import find_overlapping_tokens, find_shared_boundaries
from tests.llm.corpus import (
    generate_edge_case_texts,
    documents,
    sort_rows,
    collect_sorted,
)


@pytest.fixture(scope="module")
def files():
    return jobs.get_tokenizer_path(jobs.BYTE_TOKENIZER), jobs.get_tokenizer_path(
        jobs.PIECE_MODEL
    )


@pytest.fixture(scope="module")
def tokenize(files):
    """Return a function that encodes a text into (id, bytes) tokens with each tokenizer."""
    tokenizer_a = Tokenizer.from_file(files[0])
    tokenizer_b = SentencePieceProcessor(model_file=files[1])
    tokenizer_a.encode_special_tokens = True
    ranks = read_ranks(jobs.get_tokenizer_path("byte_bpe_50k.tiktoken"))
    a_bytes = {rank: token for token, rank in ranks.items()}

    def decode_piece(id_: int) -> bytes:
        piece = tokenizer_b.id_to_piece(id_)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(id_)
            else piece.replace("▁", " ").encode()
        )

    def tokenize_with_both(text: str | None) -> tuple[list, list]:
        if not text:
            return [], []
        a_tokens = [
            (id_, a_bytes[id_])
            for id_ in tokenizer_a.encode(" " + text, add_special_tokens=False).ids
        ]
        b_tokens = [(id_, decode_piece(id_)) for id_ in tokenizer_b.encode(text)]
        decoded = {
            b"".join(content for _, content in tokens)
            for tokens in (a_tokens, b_tokens)
        }
        return (a_tokens, b_tokens) if decoded == {f" {text}".encode()} else ([], [])

    return tokenize_with_both


def token_end_offsets(tokens: list) -> list[int]:
    return list(itertools.accumulate(len(content) for _, content in tokens))


def group_ends(a: list, b: list) -> tuple[list[int], list[int], list[int]]:
    shared_offsets = set(token_end_offsets(a)) & set(token_end_offsets(b))
    end_indices = (
        [
            n
            for n, end in enumerate(token_end_offsets(tokens), 1)
            if end in shared_offsets
        ]
        for tokens in (a, b)
    )
    return *end_indices, sorted(shared_offsets)


def expected_links(a: list, b: list) -> list[tuple[int, int]]:
    byte_to_token = (
        [n for n, (_, content) in enumerate(tokens) for _ in content]
        for tokens in (a, b)
    )
    return [(a[i][0], b[j][0]) for i, j in set(zip(*byte_to_token))]


def format_groups(a: list, b: list) -> str:
    formatted_groups = (
        [
            ",".join(str(id_) for id_, _ in tokens[i:j])
            for i, j in itertools.pairwise([0, *ends])
        ]
        for tokens, ends in zip((a, b), group_ends(a, b))
    )
    return ";".join(map("|".join, zip(*formatted_groups)))


def brute_force(rows, tokenize) -> tuple[list[tuple], list[tuple]]:
    """Compute the expected report rows and link count rows."""
    docs = [
        (id_, a, b, expected_links(a, b))
        for id_, text in rows
        for a, b in [tokenize(text)]
    ]
    counts = Counter(pair for *_, links in docs for pair in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    best_links = {
        pair for pair, count in counts.items() if count == max_counts[pair[1]]
    }
    report = [
        (id_, len(a), len(b), len(group_ends(a, b)[0]), format_groups(a, b), len(links))
        + (sum(pair in best_links for pair in links), sum(map(counts.get, links)))
        for id_, a, b, links in docs
    ]
    return report, [
        (*pair, count, pair in best_links) for pair, count in counts.items()
    ]


def test_alignment_job_matches_brute_force(spark, sample_dir, sample_texts, tokenize):
    expected = [
        (*row[:4], *row[5:], row[4] and hashlib.sha256(row[4].encode()).hexdigest())
        for row in brute_force(sample_texts.items(), tokenize)[0]
    ]
    actual = jobs.token_alignment(spark, sample_dir)
    numeric_cols = "doc_id n_a n_b n_groups n_links n_best count_sum".split()
    assert actual.dtypes == [
        *((name, "bigint") for name in numeric_cols),
        ("groups_sha256", "string"),
    ]
    assert collect_sorted(actual) == sort_rows(expected)


def test_edge_cases_match_brute_force(spark, rows, files, tokenize, either_plan):
    report, counts = brute_force(rows, tokenize)
    alignment = Alignment(documents(spark, rows), *files)
    assert collect_sorted(alignment.report()) == sort_rows(report)
    assert collect_sorted(alignment.link_counts()) == sort_rows(counts)


def test_groups_end_at_shared_token_boundaries(spark, files, tokenize):
    rows = list(
        enumerate([None, "", *generate_edge_case_texts(random.Random(4), 5_000)])
    )
    expected = [
        (id_, [token for token, _ in a], [token for token, _ in b], *group_ends(a, b))
        for id_, text in rows
        for a, b in [tokenize(text)]
    ]
    assert collect_sorted(
        Alignment(documents(spark, rows), *files).groups()
    ) == sort_rows(expected)


def test_group_byte_lengths_match_across_tokenizers(spark, rows, files, tokenize):
    texts = [text for _, text in rows]
    tokenized = list(map(tokenize, texts))
    lengths = [
        (id_, *([len(content) for _, content in tokens] for tokens in token_lists))
        for id_, token_lists in enumerate(tokenized)
    ]
    lengths_df = spark.createDataFrame(
        lengths, "doc_id long, a array<int>, b array<int>"
    )
    groups = Alignment(documents(spark, list(enumerate(texts))), *files).groups()
    sums = (sum_by_group(col(side), col(f"{side}_ends")).alias(side) for side in "ab")
    group_sizes = (np.diff([0.0, *group_ends(a, b)[2]]).tolist() for a, b in tokenized)
    expected = [(id_, sizes, sizes) for id_, sizes in enumerate(group_sizes)]
    assert collect_sorted(
        groups.join(lengths_df, "doc_id").select("doc_id", *sums)
    ) == sort_rows(expected)


def test_sum_by_group_returns_null_for_missing_values(spark):
    arrays = [([1.0, 2.0, None],), ([1.0, 2.0],), (None,)]
    sums = sum_by_group(col("values"), lit([2, 3]))
    actual = (
        spark.createDataFrame(arrays, "values array<double>").select(sums).collect()
    )
    assert [row[0] for row in actual] == [[3.0, None], None, None]


def test_texts_that_do_not_round_trip_have_no_tokens(spark, files, either_plan):
    docs = documents(spark, [(1, "a▁b"), (2, None), (3, "")])
    expected = [(id_, 0, 0, 0, "", 0, 0, 0) for id_ in (1, 2, 3)]
    assert collect_sorted(Alignment(docs, *files).report()) == expected


def test_rejects_non_byte_level_tokenizer(spark, files):
    with pytest.raises(ValueError, match="byte-level"):
        Alignment(
            documents(spark, []), jobs.get_tokenizer_path(jobs.WORD_TOKENIZER), files[1]
        )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(["a", "a", "a", "b", "b", "ab", ""]), max_size=80))
def test_finds_all_shared_boundaries_and_overlaps(boundary_labels):
    boundaries = list(enumerate(["ab", *boundary_labels, "ab"]))
    a, b = (
        np.array([end for end, sides in boundaries if side in sides]) for side in "ab"
    )
    a_indices, b_indices = find_shared_boundaries(a, b, np.array([0, len(a) - 1]))
    assert a[a_indices].tolist() == b[b_indices].tolist() == sorted(set(a) & set(b))
    pairs = itertools.product(range(len(a) - 1), range(len(b) - 1))
    expected = [(i, j) for i, j in pairs if a[i] < b[j + 1] and b[j] < a[i + 1]]
    assert list(zip(*find_overlapping_tokens(a, b))) == expected


def test_long_span_without_shared_boundary_is_one_group():
    a = np.arange(0, 2_000_001, 2)
    b = np.r_[0, np.arange(1, 2_000_000, 2), 2_000_000]
    a_indices, b_indices = find_shared_boundaries(a, b, np.array([0, len(a) - 1]))
    assert (a_indices.tolist(), b_indices.tolist()) == (
        [0, len(a) - 1],
        [0, len(b) - 1],
    )
