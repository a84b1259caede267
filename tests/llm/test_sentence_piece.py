"""Tokenizing by distinct word yields the same IDs and decoded text as the sentencepiece library."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from namesieve.llm import jobs, sentence_piece
from namesieve.llm.packing import (
    pack_numbers,
    pack_strings,
    unpack_numbers,
    unpack_strings,
)
from namesieve.llm.piece_model import SPACE_MARKER, PieceModel
from namesieve.llm.sentence_piece import SentencePiece, split_into_words
from tests.llm.corpus import (
    generate_edge_case_texts,
    documents,
    sort_rows,
    odd_rows,
    collect_sorted,
)


@pytest.fixture(scope="module")
def model_file():
    return jobs.get_tokenizer_path(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def model(library):
    return PieceModel(library.serialized_model_proto())


def encode_with_bos_eos(library, text: str | None) -> list[int]:
    return library.encode(text or "", add_bos=True, add_eos=True)


def test_job_matches_library(spark, sample_dir, sample_texts, library):
    def compute_count_and_digests(text: str) -> tuple:
        ids = encode_with_bos_eos(library, text)
        payloads = np.array(ids, "<u4").tobytes(), library.decode(ids).encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    result_df = jobs.sentence_piece_round_trip(spark, sample_dir)
    assert result_df.dtypes[:2] == [("doc_id", "bigint"), ("n_tokens", "bigint")]
    assert collect_sorted(result_df) == sort_rows(
        (id_, *compute_count_and_digests(text)) for id_, text in sample_texts.items()
    )


def test_encodes_and_decodes_edge_case_rows(spark, rows, model_file, library):
    tokenizer = SentencePiece(spark, model_file)
    encoded_df = tokenizer.encode(documents(spark, rows))
    assert collect_sorted(encoded_df) == sort_rows(
        (id_, encode_with_bos_eos(library, text)) for id_, text in rows
    )
    assert collect_sorted(tokenizer.decode(encoded_df)) == sort_rows(
        (id_, text or "") for id_, text in rows
    )


def test_token_ids_are_independent_of_block_and_shard_size(spark, model_file, library):
    rows = odd_rows() + list(
        enumerate(generate_edge_case_texts(random.Random(2), 3_000))
    )
    tokenizer = SentencePiece(
        spark, model_file, framed=False, block_bytes=4_000, shard_bytes=2_000
    )
    expected = sort_rows((id_, library.encode(text or "")) for id_, text in rows)
    assert collect_sorted(tokenizer.encode(documents(spark, rows))) == expected


def test_blocks_without_words_preserve_rows(spark, model_file):
    docs = documents(spark, [(1, None), (2, ""), (None, None)])
    bos_eos_bytes = np.array([1, 2], "<u4").tobytes()
    expected = sort_rows((id_, bos_eos_bytes, "") for id_ in (1, 2, None))
    assert collect_sorted(SentencePiece(spark, model_file).round_trip(docs)) == expected


def test_each_word_is_routed_to_one_shard_once_per_block(spark):
    rows = [(id_, f"the the w{id_ % 50} the") for id_ in range(2_000)]
    blocks = sentence_piece._build_blocks(documents(spark, rows), 5_000)
    requests = [
        (word, row.shard, row.asker)
        for row in sentence_piece._build_shard_requests(blocks, 7).collect()
        for word in unpack_strings(row.words).to_pylist()
    ]
    assert len(requests) == len(set(requests))
    assert len({(word, shard) for word, shard, _ in requests}) == 51
    assert Counter(word for word, *_ in requests)[b" the"] == blocks.count() > 5


def test_decoding_arbitrary_ids_matches_library(model, library):
    rng = random.Random(3)
    marker_id, word_id = map(library.piece_to_id, (SPACE_MARKER, SPACE_MARKER + "the"))
    for byte_ids in (range(3, 131), range(3, 259)):
        id_pool = [0, 1, 2, marker_id, word_id] * 20 + [
            *byte_ids,
            *range(259, 32_000, 300),
        ]
        sequences = [rng.choices(id_pool, k=rng.randint(1, 6)) for _ in range(3_000)]
        assert model.decode(pa.array(sequences)).to_pylist() == list(
            map(library.decode, sequences)
        )


@pytest.mark.parametrize("last, decoded", [(272, "the"), (3 + 0xFF, "�")])
def test_decode_handles_null_and_out_of_range_ids(spark, model_file, last, decoded):
    sequences = [None, [], [1, None], [-1], [32_000], [last]]
    encoded_df = spark.createDataFrame(
        enumerate(sequences), "doc_id long, ids array<int>"
    )
    expected = enumerate(["", "", None, None, None, decoded])
    assert collect_sorted(
        SentencePiece(spark, model_file).decode(encoded_df)
    ) == sort_rows(expected)


def test_rejects_model_with_cross_word_pieces(library):
    piece, cross_word_piece = (
        text.encode()
        for text in (SPACE_MARKER + "government", f"gov{SPACE_MARKER}ernment")
    )
    with pytest.raises(ValueError, match="across words"):
        PieceModel(library.serialized_model_proto().replace(piece, cross_word_piece))


def test_consecutive_space_markers_attach_to_next_word():
    words, word_counts = split_into_words(pa.array([b"  a b\n  ", b"", b" c"]))
    assert words.to_pylist() == [b"  a", b" b", b"\n", b"  ", b" c"]
    assert word_counts.tolist() == [4, 0, 1]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1)), st.lists(st.binary()))
def test_pack_unpack_round_trip(numbers, strings):
    assert unpack_numbers(pack_numbers(np.array(numbers, np.int64))).tolist() == numbers
    assert (
        unpack_strings(pack_strings(pa.array(strings, pa.binary()))).to_pylist()
        == strings
    )
