"""Binary storage for token ids, with random access to individual documents.

A store is a directory with three parts:

``<sha256>.zdict``
    One zstandard dictionary, trained on serialized id arrays and named by its hash. It lets even
    short documents compress well.
``shards/*.zst``
    One zstandard frame per document, in ascending order of ``doc_id``. A frame holds the ids as
    little-endian unsigned integers of two bytes, or four if the vocabulary requires it.
``index``
    A Parquet table with each document's ``doc_id``, ``start`` (its global token offset),
    ``n_tokens``, ``shard``, ``offset``, ``length``, ``id_bytes`` and ``dictionary_sha256``.

The index is written last and references only shards from successful tasks, so orphaned files from
a lost executor are never read. Executors access the directory through ``pyarrow.fs``.
"""

import functools
import hashlib
import itertools
import operator
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from namesieve.llm.batches import (
    SLICE_SIZE,
    to_bytes_list,
    build_binary_array,
    map_column,
    cache_per_worker,
    slice_batches,
)
from namesieve.llm.documents import DOC_ID, TEXT, bounded_sample, text_bytes
from namesieve.llm.pieces import PieceEncoder
from namesieve.llm.zstd_dictionary import train_dictionary
from namesieve.operators.joins import lookup
from namesieve.settings import shuffle_partitions
from namesieve.sources.files import Folder
from namesieve.workspace import write_scratch

# Longer documents gain little from a dictionary, so they are excluded from its training.
_SHORT_TEXT_BYTES = 8 << 10
_DICTIONARY_SEGMENT = 256
_PIECES_PER_CALL = 256

# Covers every kind of boundary at which texts are split into pieces.
_PROBE_TEXT = (
    "It's  a test.\nOf 12 345,\n\n  naïve ΟΔΟΣ. e.g.x, y;z: why?! A ́b\t.\r\n) \n中 文 "
)

_FRAME_INDEX_SCHEMA = pa.schema(
    {
        DOC_ID: pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "shard": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


class TokenStore:
    """Reads and writes a token store in a directory accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        # Arrow treats a path without a scheme as local, regardless of Spark's default filesystem.
        folder = Folder(spark, path)
        self._uri = re.sub("^s3a:", "s3:", folder.uri)
        self._index_path = str(folder / "index")

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        eos_id: int,
        *,
        dictionary_bytes: int = 112 << 10,
        dictionary_samples: int = 2_000,
        level: int = 3,
    ) -> None:
        """Encode all texts with a ``tokenizers`` file, append `eos_id` to each and store them.

        The dictionary is trained on at most `dictionary_samples` documents of up to 8 KiB. Every
        row is stored, including duplicates, and other columns are ignored. A null or empty text
        encodes to just the EOS id. Rows are sorted by ``doc_id`` (nulls last), then by text hash.
        Empty input creates an empty store. An existing store is never overwritten. As in the
        ``tokenizers`` library, a special token appearing literally in a text gets that token's id.
        """
        fs, root = FileSystem.from_uri(self._uri)
        if fs.get_file_info(f"{root}/index").type != FileType.NotFound:
            raise FileExistsError(f"{self._uri} already holds a token store")
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        max_token_id = max(
            eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        id_bytes = 2 if max_token_id < 2**16 else 4
        serializer = cache_per_worker(
            self._spark,
            functools.partial(_Serializer, tokenizer_json, eos_id, id_bytes),
        )
        texts = docs.select(col(DOC_ID).cast("bigint"), text_bytes().alias(TEXT))

        short_texts = texts.where(F.length(TEXT) <= _SHORT_TEXT_BYTES)
        short_texts = bounded_sample(
            short_texts, dictionary_samples, among=texts.count()
        )
        samples = map_column(
            short_texts, col(TEXT), lambda batch: [serializer()(batch)], "ids binary"
        )
        samples = samples.toArrow()["ids"].to_pylist()
        dictionary = train_dictionary(samples, dictionary_bytes, _DICTIONARY_SEGMENT)
        digest = hashlib.sha256(dictionary).hexdigest()
        fs.create_dir(f"{root}/shards")
        with fs.open_output_stream(f"{root}/{digest}.zdict") as stream:
            stream.write(dictionary)

        order = [asc_nulls_last(DOC_ID), xxhash64(TEXT)]
        write_shard = functools.partial(
            _write_shard, self._uri, serializer, dictionary, level
        )
        sorted_texts = texts.repartitionByRange(*order).sortWithinPartitions(*order)
        frame_index = write_scratch(
            sorted_texts.mapInArrow(write_shard, from_arrow_schema(_FRAME_INDEX_SCHEMA))
        )
        metadata = {"id_bytes": lit(id_bytes), "dictionary_sha256": lit(digest)}
        _with_global_starts(frame_index).withColumns(metadata).write.parquet(
            self._index_path
        )

    def index(self) -> DataFrame:
        """Return the index table with each document's storage location."""
        return self._spark.read.parquet(self._index_path)

    def read(self, where: Column | None = None, *, packed: bool = False) -> DataFrame:
        """Read ``doc_id``, ``start`` and ``ids``, optionally filtering the `index` by `where`.

        Only the frames of matching documents are fetched. The ids are returned as an array or, if
        `packed`, as bytes holding little-endian unsigned 32-bit integers. A corrupt frame or a
        dictionary checksum mismatch fails the read.
        """
        entries = self.index() if where is None else self.index().where(where)
        entries = entries.repartitionByRange(shuffle_partitions(self._spark), "start")
        return entries.sortWithinPartitions("start").mapInArrow(
            functools.partial(_read_frames, self._uri, packed),
            f"{DOC_ID} bigint, start bigint, ids {'binary' if packed else 'array<int>'}",
        )


def _with_global_starts(frame_index: DataFrame) -> DataFrame:
    """Convert shard-local ``start`` offsets to global ones using a prefix sum of shard totals."""
    shard_totals = frame_index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_start = F.sum("total").over(Window.orderBy("shard")) - col("total")
    joined = lookup(
        frame_index,
        shard_totals.select("shard", shard_start.alias("before")),
        "shard",
        rescan=True,
    )
    return joined.withColumn("start", col("start") + col("before")).select(
        *frame_index.columns
    )


class _Serializer:
    """Encodes UTF-8 texts as packed token ids, piece by piece if the tokenizer supports it."""

    def __init__(self, tokenizer_json: str, eos_id: int, id_bytes: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_bytes = id_bytes
        self._end = eos_id.to_bytes(id_bytes, "little")
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [_PROBE_TEXT, " a ".join(["", *added_tokens, ""])], pa.binary()
        )
        encoders_by_speed = map(PieceEncoder, (self._encode_joined, self._encode_apart))
        compatible = (
            encoder
            for encoder in encoders_by_speed
            if encoder(probe) == self._encode_whole(probe)
        )
        self._encode = next(compatible, self._encode_whole)

    def __call__(self, texts: pa.Array) -> list[bytes]:
        ids = self._encode(texts)
        data = np.asarray(ids.values).astype(f"<u{self._id_bytes}")
        arrays = build_binary_array(np.asarray(ids.offsets) * self._id_bytes, data)
        return [payload + self._end for payload in to_bytes_list(arrays)]

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        decoded = (text.decode(errors="replace") for text in to_bytes_list(texts))
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_joined(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces joined by spaces.

        Twice as fast as `_encode_apart`, but requires a tokenizer that discards whitespace.
        """
        packed = []
        for chunk in itertools.batched(pieces, _PIECES_PER_CALL):
            words = [piece.decode(errors="replace") for piece in chunk]
            encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
            starts = np.fromiter(
                map(operator.itemgetter(0), encoding.offsets), np.int64
            )
            bounds = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
            offsets = np.searchsorted(starts, bounds)
            packed += to_bytes_list(
                build_binary_array(4 * offsets, np.array(encoding.ids, np.int32))
            )
        return packed

    def _encode_apart(self, pieces: list[bytes]) -> list[bytes]:
        packed = []
        for chunk in itertools.batched(pieces, _PIECES_PER_CALL):
            words = [piece.decode(errors="replace") for piece in chunk]
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            packed += to_bytes_list(
                build_binary_array(4 * offsets, np.array(encoding.ids, np.int32))
            )
        return packed


def _write_shard(
    uri: str,
    serializer: Callable[[], _Serializer],
    dictionary: bytes,
    level: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a shard file unique to this task attempt and yield its index entries."""
    slices = slice_batches(batches)
    if (first := next(slices, None)) is None:
        return
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    (packed_eos,) = serializer()(pa.array([b""]))
    fs, root = FileSystem.from_uri(uri)
    shard = f"shards/{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.zst"
    start = offset = 0
    with fs.open_output_stream(f"{root}/{shard}", None, SLICE_SIZE) as stream:
        for batch in itertools.chain([first], slices):
            entries = []
            for doc_id, payload in zip(
                batch[DOC_ID].to_pylist(), serializer()(batch[TEXT])
            ):
                n_tokens = len(payload) // len(packed_eos)
                length = stream.write(compressor.compress(payload))
                entries.append((doc_id, start, n_tokens, shard, offset, length))
                start, offset = start + n_tokens, offset + length
            yield pa.record_batch(list(zip(*entries)), schema=_FRAME_INDEX_SCHEMA)


def _read_frames(
    uri: str, packed: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)

    @functools.cache
    def get_decompressor(digest: str) -> zstandard.ZstdDecompressor:
        with fs.open_input_file(f"{root}/{digest}.zdict") as stream:
            dictionary = stream.read()
        if hashlib.sha256(dictionary).hexdigest() != digest:
            raise ValueError(
                f"the dictionary of {uri} does not have the hash in its index"
            )
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))

    for entries in itertools.chain.from_iterable(
        map(_split_contiguous_reads, filter(len, batches))
    ):
        (first,) = entries.slice(0, 1).to_pylist()
        bounds = np.append(0, np.cumsum(entries["length"]))
        with fs.open_input_file(f"{root}/{first['shard']}") as stream:
            frames = stream.read_at(bounds[-1], first["offset"])
        decompress = get_decompressor(first["dictionary_sha256"]).decompress
        payloads = [
            decompress(frames[begin:end]) for begin, end in itertools.pairwise(bounds)
        ]
        offsets = np.cumsum([0, *map(len, payloads)]) // first["id_bytes"]
        flat_ids = np.frombuffer(b"".join(payloads), f"<u{first['id_bytes']}").astype(
            "<i4"
        )
        ids = (
            build_binary_array(4 * offsets, flat_ids)
            if packed
            else pa.ListArray.from_arrays(offsets, flat_ids)
        )
        yield pa.record_batch(
            {DOC_ID: entries[DOC_ID], "start": entries["start"], "ids": ids}
        )


def _split_contiguous_reads(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split sorted index entries into contiguous, size-bounded ranges that each take one read."""
    start, n_tokens, offset = map(
        np.asarray, entries.select(["start", "n_tokens", "offset"])
    )
    is_contiguous = (start[1:] == (start + n_tokens)[:-1]) & (offset[1:] > 0)
    split_points = (
        np.flatnonzero(~is_contiguous | (np.diff(start // SLICE_SIZE) > 0)) + 1
    )
    for begin, end in itertools.pairwise([0, *split_points, len(entries)]):
        yield entries.slice(begin, end - begin)
