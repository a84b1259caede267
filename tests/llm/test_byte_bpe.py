"""Test that byte-level BPE matches tiktoken's token IDs and decodes back to the original bytes."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from namesieve.llm import batches, jobs, pieces
from namesieve.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, Vocabulary, read_ranks
from namesieve.llm.perfect_hash import PerfectHash
from tests.llm.corpus import documents, sort_rows, collect_sorted

EDGE_CASE_CHARS = "aAesStl'.,!?;:1 \n\t\r\x1c\x85\xa0    　é中🙂́-"


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(jobs.get_tokenizer_path(jobs.BYTE_RANKS))


@pytest.fixture(scope="module")
def expected(ranks):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


def test_hash_is_minimal_and_perfect(ranks):
    tokens = list(ranks)
    assert sorted(PerfectHash(tokens).slots(tokens)) == list(range(len(tokens)))
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash([b"a", b"a"])


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=30), min_size=1, max_size=4))
def test_splitting_texts_preserves_token_ids(vocabulary, expected, texts):
    ids = vocabulary.encode(pa.array(texts, pa.binary()))
    assert ids.to_pylist() == list(map(expected, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_exact_token_match_is_used_even_if_unreachable_by_merges():
    vocabulary = Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    )
    assert vocabulary.encode(pa.array([b"abc", b"abcd"])).to_pylist() == [
        [256],
        list(b"abcd"),
    ]


def test_cache_eviction_preserves_token_ids(ranks, expected, monkeypatch):
    monkeypatch.setattr(pieces, "_MEMO_BYTES", 200)
    encode = Vocabulary(ranks).encode
    for text in ("one two three", "two three four", "one two three"):
        assert encode(pa.array([text], pa.binary())).to_pylist() == [expected(text)]


def test_batches_are_sliced_by_size_without_losing_rows():
    sizes = [0, 5, 3 * batches.SLICE_SIZE, 0, *[batches.SLICE_SIZE // 3] * 7]
    parts = list(
        batches.slice_batches([pa.record_batch({"text": list(map(bytes, sizes))})])
    )
    lengths = [np.diff(batches.flatten_binary_array(part["text"])[0]) for part in parts]
    assert list(np.concatenate(lengths)) == sizes
    assert all(sum(part[1:]) <= batches.SLICE_SIZE for part in lengths)


def test_encodes_and_decodes_every_row(spark, ranks, expected, rows):
    codec = ByteBpe(spark, ranks)
    encoded = codec.encode(documents(spark, rows))
    assert collect_sorted(encoded) == sort_rows(
        (doc_id, expected(text or "")) for doc_id, text in rows
    )
    expected_decoded = sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )
    assert collect_sorted(codec.decode(encoded)) == expected_decoded


def test_unknown_ids_decode_to_null(vocabulary, ranks):
    a = ranks[b"a"]
    ids = pa.array([[a], None, [a, 10**6], [-1], [None], [a, a]], pa.list_(pa.int32()))
    assert vocabulary.decode(ids).to_pylist() == [b"a", b"", None, None, None, b"aa"]


def test_rejects_vocabulary_with_missing_byte_tokens(spark):
    with pytest.raises(ValueError, match="256"):
        ByteBpe(spark, {b"a": 0})


def test_round_trip_job_returns_expected_digests(
    spark, sample_dir, sample_texts, expected
):
    def compute_digests(text: str) -> tuple:
        ids = expected(text)
        contents = ",".join(map(str, ids)), text
        return len(ids), *(
            hashlib.sha256(content.encode()).hexdigest() for content in contents
        )

    expected_rows = sort_rows(
        (doc_id, *compute_digests(text)) for doc_id, text in sample_texts.items()
    )
    assert collect_sorted(jobs.byte_bpe_round_trip(spark, sample_dir)) == expected_rows
