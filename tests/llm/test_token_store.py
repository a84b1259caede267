"""TokenStore returns the same token IDs as the tokenizers library, in document order."""

import hashlib
import itertools
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from namesieve.llm import jobs
from namesieve.llm.token_store import TokenStore
from tests.llm.corpus import documents, sort_rows, odd_rows, collect_sorted

WORDS = jobs.WORD_TOKENIZER


def make_encoder(path: str, eos_id: int):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "a store"


@pytest.fixture
def store(spark, folder):
    return TokenStore(spark, str(folder))


def test_stores_all_rows_in_doc_id_order(spark, store, rows):
    store.write(documents(spark, rows), jobs.get_tokenizer_path(WORDS), 2)
    stored = sorted(collect_sorted(store.read()), key=lambda row: row[1])
    encode = make_encoder(jobs.get_tokenizer_path(WORDS), 2)
    assert sort_rows((doc_id, ids) for doc_id, _, ids in stored) == sort_rows(
        (doc_id, encode(text)) for doc_id, text in rows
    )
    doc_ids = [doc_id for doc_id, _, _ in stored]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    end_offsets = itertools.accumulate(len(ids) for _, _, ids in stored)
    assert [start for _, start, _ in stored] == [0, *end_offsets][:-1]


@pytest.mark.parametrize(
    "add_prefix_space", [False, True], ids=["by pieces", "as a whole"]
)
def test_supports_byte_level_tokenizers_and_ids_above_uint16(
    spark, tmp_path, store, add_prefix_space
):
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=add_prefix_space
    )
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    store.write(documents(spark, odd_rows()), path, 70_000)
    encode = make_encoder(path, 70_000)
    expected = sort_rows((doc_id, encode(text)) for doc_id, text in odd_rows())
    assert collect_sorted(store.read().drop("start")) == expected


def test_supports_random_access_and_detects_corruption(
    spark, folder, store, sample_texts
):
    short_texts = {
        doc_id: text for doc_id, text in sample_texts.items() if len(text) < 1_000
    }
    docs = documents(spark, list(short_texts.items()))
    tokenizer_path = jobs.get_tokenizer_path(WORDS)
    store.write(docs, tokenizer_path, 2, dictionary_samples=100)
    encode = make_encoder(tokenizer_path, 2)
    (dict_path,) = folder.glob("*.zdict")
    assert hashlib.sha256(dict_path.read_bytes()).hexdigest() == dict_path.stem

    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dict_path.read_bytes())
    )
    bytes_saved = 0
    for entry in store.index().collect():
        frame = (folder / entry.shard).read_bytes()[entry.offset :][: entry.length]
        payload = np.array(encode(short_texts[entry.doc_id]), "<u2").tobytes()
        assert (decompressor.decompress(frame), entry.dictionary_sha256) == (
            payload,
            dict_path.stem,
        )
        bytes_saved += len(zstandard.compress(payload)) - len(frame)
    assert bytes_saved > 20 * len(short_texts)

    filtered_df = store.read(col("doc_id") % 7 == 0).drop("start")
    assert collect_sorted(filtered_df) == sort_rows(
        (doc_id, encode(short_texts[doc_id]))
        for doc_id in short_texts
        if doc_id % 7 == 0
    )
    with pytest.raises(FileExistsError):
        store.write(docs, tokenizer_path, 2)
    # Deliberately corrupt the compression dictionary.
    dict_path.write_bytes(dict_path.read_bytes() + b"x")
    with pytest.raises(Exception, match="does not have the hash"):
        store.read().collect()


def test_job_returns_offsets_and_checksums(spark, sample_dir, sample_texts):
    encode = make_encoder(jobs.get_tokenizer_path(WORDS), 2)
    expected = []
    start = 0
    for doc_id in sorted(sample_texts):
        ids = np.array(encode(sample_texts[doc_id]), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted(jobs.stored_token_ids(spark, sample_dir)) == sort_rows(
        expected
    )
