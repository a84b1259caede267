"""Distributed SentencePiece encoding, via a sharded table of distinct words, and decoding.

A *word* is a run of whitespace markers, or a line break, plus the text up to the next one. Pieces
never cross word boundaries, so a text's token ids are the concatenation of its words' ids, and each
distinct word only needs to be tokenized once:

1. Documents are grouped into *blocks* within their partitions. A block is dictionary-encoded: it
   stores its distinct words and a dictionary index (*slot*) for each word position.
2. Each block's distinct words are hash-partitioned into *shards*. A shard tokenizes each of its
   distinct words once for the whole corpus and emits a response for each requesting block.
3. Responses are shuffled to their blocks' buckets, where the slots map token ids back to positions.

Even the most frequent word therefore costs only one entry per block. Block and shard sizes are
bounded, and only the model is broadcast.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    when,
)
from pyspark.sql.types import StructType

from namesieve.llm.batches import (
    to_bytes_list,
    build_binary_array,
    flatten_binary_array,
    hash_values,
    map_column,
    lengths_to_offsets,
    cache_per_worker,
    slice_batches,
)
from namesieve.llm.documents import DOC_ID, TEXT, text_or_empty
from namesieve.llm.packing import (
    pack_numbers,
    pack_strings,
    unpack_numbers,
    unpack_strings,
)
from namesieve.llm.piece_model import SPACE_MARKER, PieceModel
from namesieve.settings import shuffle_partitions
from namesieve.workspace import new_scratch_path, write_bucketed

BLOCK_BYTES = 12 << 20
SHARD_BYTES = 2 << 20

_SPACE, _LINE_BREAK = b" \n"


class SentencePiece:
    """Encodes documents to the same token ids as the sentencepiece library, and decodes them.

    Each input row produces one output row, regardless of id. Other columns are ignored, and empty
    input returns no rows. If `framed` is set, BOS and EOS ids are added; a null or empty text has
    no other ids. Texts and words may be of any length. A task holds one block of about
    `block_bytes` of text, or one shard of about `shard_bytes` of compressed words. See `PieceModel`
    for supported models.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_file: str,
        *,
        framed: bool = True,
        block_bytes: int = BLOCK_BYTES,
        shard_bytes: int = SHARD_BYTES,
    ):
        serialized_model = Path(model_file).read_bytes()
        model = PieceModel(serialized_model)
        bos_eos_ids = (model.begin_id, model.end_id)
        self._frame = [
            id_.to_bytes(4, "little") if framed and id_ >= 0 else b""
            for id_ in bos_eos_ids
        ]
        self._model = cache_per_worker(
            spark, functools.partial(PieceModel, serialized_model)
        )
        self._block_bytes = block_bytes
        self._shard_bytes = shard_bytes

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the token ``ids`` for each row."""
        return self._encoded(
            docs, lambda packed: [_unpack_token_ids(packed)], "ids array<int>"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` text.

        A null array decodes to '', and an array containing a null or unknown id decodes to null. A
        literal whitespace marker in the original text decodes to a space.
        """
        get_model = self._model
        return map_column(
            encoded, col("ids"), lambda ids: [get_model().decode(ids)], "decoded string"
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``ids`` (packed 4-byte little-endian) and ``decoded`` in one pass."""
        get_model = self._model

        def with_decoded_text(packed: pa.BinaryArray) -> list[pa.Array]:
            batches = slice_batches(
                [pa.record_batch([_unpack_token_ids(packed)], ["ids"])]
            )
            return [
                packed,
                pa.chunked_array(
                    [get_model().decode(batch["ids"]) for batch in batches]
                ),
            ]

        return self._encoded(docs, with_decoded_text, "ids binary, decoded string")

    def _encoded(
        self, docs: DataFrame, postprocess: Callable, output_ddl: str
    ) -> DataFrame:
        """Return ``doc_id`` and the columns that `postprocess` builds from the packed token ids."""
        spark = docs.sparkSession
        writer = _build_blocks(docs, self._block_bytes).write.bucketBy(
            shuffle_partitions(spark), "block"
        )
        blocks = write_bucketed(spark, writer, new_scratch_path(spark, "word-blocks"))
        word_bytes = blocks.agg(F.sum("word_bytes")).first()[0] or 1
        n_shards = math.ceil(word_bytes / self._shard_bytes)
        responses = _encode_requests(
            _build_shard_requests(blocks, n_shards), self._model
        )
        schema = StructType([docs.schema[DOC_ID], *StructType.fromDDL(output_ddl)])
        (bos, eos), column_names = self._frame, schema.names

        def assemble_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            packed = pc.binary_join_element_wise(
                bos, _assemble_token_ids(block, block_responses), eos, b""
            )
            return pa.table(
                [block["doc_ids"][0].values, *postprocess(packed)], column_names
            )

        by_block = blocks.drop("words").groupBy("block")
        return by_block.cogroup(responses.groupBy("asker")).applyInArrow(
            assemble_block, schema
        )


def split_into_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the flattened words and per-text word counts. Markers must already be spaces."""
    offsets, data = flatten_binary_array(texts)
    is_space = data == _SPACE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] | (data[1:] == _LINE_BREAK)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return build_binary_array(word_offsets, data), np.diff(
        np.searchsorted(word_offsets, offsets)
    )


def _build_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Pack about `block_bytes` of a partition into each uniquely keyed row; see `_pack_block`."""

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, n_bytes = [], 0
        for batch in slice_batches(batches, max(1, block_bytes // 8)):
            buffered.append(batch)
            n_bytes += batch.nbytes
            if n_bytes >= block_bytes:
                yield _pack_block(buffered)
                buffered, n_bytes = [], 0
        if buffered:
            yield _pack_block(buffered)

    prefixed = concat(lit(" "), replace(TEXT, lit(SPACE_MARKER), lit(" ")))
    normalized = when(text_or_empty() != "", prefixed).otherwise("").cast("binary")
    id_type = docs.schema[DOC_ID].dataType.simpleString()
    schema = f"doc_ids array<{id_type}>, sizes binary, slots binary, counts binary, words binary"
    blocks = docs.select(DOC_ID, normalized.alias(TEXT)).mapInArrow(
        pack_partition, schema
    )
    block_id = monotonically_increasing_id()
    return blocks.withColumns({"block": block_id, "word_bytes": length("words")})


def _pack_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Dictionary-encode batches of documents into a single block row.

    The row holds ``doc_ids``, words per document (``sizes``), the distinct ``words`` with their
    ``counts``, and ``slots``. Words are sorted by hash so each shard gets a contiguous slice. Slots
    are assigned by descending word frequency, which compresses best.
    """
    words, sizes = zip(*(split_into_words(batch[TEXT]) for batch in batches))
    dict_encoded = pa.concat_arrays(words).dictionary_encode()
    word_indices = np.asarray(dict_encoded.indices)
    hash_order = np.argsort(hash_values(to_bytes_list(dict_encoded.dictionary)))
    counts = np.bincount(word_indices)[hash_order]
    slots = np.empty(len(counts), np.uint32)
    slots[hash_order[_argsort_by_frequency(counts)]] = np.arange(len(counts))
    doc_ids = pa.concat_arrays([batch[DOC_ID] for batch in batches])
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "sizes": [pack_numbers(np.concatenate(sizes))],
            "slots": [pack_numbers(slots[word_indices])],
            "counts": [pack_numbers(counts)],
            "words": [pack_strings(dict_encoded.dictionary.take(hash_order))],
        }
    )


def _build_shard_requests(blocks: DataFrame, n_shards: int) -> DataFrame:
    """Hash-partition each block's ``words``: one request per block (``asker``) and ``shard``."""

    def split_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, packed in itertools.chain.from_iterable(
            zip(*b.columns) for b in batches
        ):
            words = unpack_strings(packed.as_py())
            word_shards = (
                (hash_values(to_bytes_list(words)) >> 32) * n_shards >> 32
            ).astype(np.int64)
            shard_ids, starts, lengths = np.unique(
                word_shards, return_index=True, return_counts=True
            )
            word_slices = pa.array(
                map(pack_strings, map(words.slice, starts, lengths)), pa.binary()
            )
            columns = [pa.repeat(block_id, len(shard_ids)), shard_ids, word_slices]
            yield pa.record_batch(columns, ["asker", "shard", "words"])

    return blocks.select("block", "words").mapInArrow(
        split_by_shard, "asker long, shard long, words binary"
    )


def _encode_requests(
    requests: DataFrame, get_model: Callable[[], PieceModel]
) -> DataFrame:
    """Replace the ``words`` in each request with their token ``ids``."""

    def encode_shard(shard: pa.Table) -> pa.Table:
        request_words = [unpack_strings(packed.as_py()) for packed in shard["words"]]
        dict_encoded = pa.concat_arrays(request_words).dictionary_encode()
        ids_by_word = get_model().segment(dict_encoded.dictionary)
        bounds = itertools.pairwise(lengths_to_offsets(list(map(len, request_words))))
        ids = [
            pack_strings(ids_by_word.take(dict_encoded.indices[start:end]))
            for start, end in bounds
        ]
        return shard.drop_columns("words").append_column("ids", [ids])

    return requests.groupBy("shard").applyInArrow(
        encode_shard, "asker long, shard long, ids binary"
    )


def _assemble_token_ids(block: pa.Table, responses: pa.Table) -> pa.BinaryArray:
    """Assemble the packed token ids of each document in a block from the shard responses."""
    sizes, slots, counts = (
        unpack_numbers(block[name][0].as_py()) for name in ("sizes", "slots", "counts")
    )
    id_slices = map(unpack_strings, responses.sort_by("shard")["ids"].to_pylist())
    ids_in_hash_order = pa.concat_arrays([pa.array([], pa.binary()), *id_slices])
    offsets, data = flatten_binary_array(
        ids_in_hash_order.take(_argsort_by_frequency(counts)).take(slots)
    )
    return build_binary_array(offsets[lengths_to_offsets(sizes)], data)


def _argsort_by_frequency(counts: np.ndarray) -> np.ndarray:
    return np.argsort(-counts.astype(np.int64), kind="stable")


def _unpack_token_ids(packed: pa.BinaryArray) -> pa.ListArray:
    offsets, data = flatten_binary_array(packed)
    return pa.ListArray.from_arrays(offsets // 4, data.view("<i4"))
