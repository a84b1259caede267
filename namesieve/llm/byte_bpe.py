"""Byte-level BPE encoding and decoding from a ranks file, with a fast path and a fallback.

Pre-tokens that exactly match a vocabulary entry are resolved with a minimal perfect hash. The rest
are merged over a linked list of their bytes, using a min-heap to pick the lowest-ranked pair.
No shuffle is needed, and only the vocabulary is broadcast.
"""

import base64
import functools
import itertools
from array import array
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from namesieve.llm.batches import (
    to_bytes_list,
    build_binary_array,
    flatten_binary_array,
    map_column,
    cache_per_worker,
)
from namesieve.llm.documents import text_bytes
from namesieve.llm.perfect_hash import PerfectHash
from namesieve.llm.pieces import PieceEncoder

# Pre-tokenization pattern used by the published 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ABSENT = -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class ByteBpe:
    """Encodes documents to token ids and decodes them, without special tokens.

    Rows are processed independently, regardless of id, and other columns are ignored. A null or empty
    text has no ids. Merging an n-byte pre-token is O(n log n), so texts may be of any length.
    Pairs with equal rank are merged left to right. Empty input gives empty output.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self._vocabulary = cache_per_worker(spark, functools.partial(Vocabulary, ranks))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each row and return its ``doc_id`` and token ``ids``."""
        get_vocabulary = self._vocabulary
        return map_column(
            docs,
            text_bytes(),
            lambda texts: [get_vocabulary().encode(texts)],
            "ids array<int>",
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each row's ``ids`` and return its ``doc_id`` and ``decoded`` bytes.

        A null array decodes to empty bytes. An array with a null or unknown id decodes to null.
        """
        get_vocabulary = self._vocabulary
        return map_column(
            encoded,
            col("ids"),
            lambda ids: [get_vocabulary().decode(ids)],
            "decoded binary",
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one pass, returning ``doc_id``, ``ids`` and ``decoded``."""
        get_vocabulary = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            ids = get_vocabulary().encode(texts)
            return [ids, get_vocabulary().decode(ids)]

        return map_column(
            docs, text_bytes(), encode_and_decode, "ids array<int>, decoded binary"
        )


class Vocabulary:
    """The lookup tables that a worker builds from the ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = list(ranks)
        self._hash = PerfectHash(tokens)
        tokens_by_slot = [
            tokens[index] for index in np.argsort(self._hash.slots(tokens))
        ]
        self._slot_tokens = pa.array(tokens_by_slot, pa.binary())
        self._slot_ids = pa.array(
            [array("i", [ranks[token]]).tobytes() for token in tokens_by_slot]
        )
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._merges = {
            (ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._id_tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self.encode = PieceEncoder(self._encode_pieces)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if any id is not in the vocabulary."""
        bounds = np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0)))
        flat_ids = np.asarray(ids.flatten().fill_null(_ABSENT))
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._id_tokens))
        tokens = self._id_tokens.take(pa.array(flat_ids, mask=is_unknown))
        cumulative_nulls = np.searchsorted(np.flatnonzero(tokens.is_null()), bounds)
        offsets, data = flatten_binary_array(tokens.fill_null(b""))
        return pc.if_else(
            np.diff(cumulative_nulls) == 0,
            build_binary_array(offsets[bounds], data),
            None,
        )

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        split_pieces = [
            self._split(piece.decode("utf-8", "surrogateescape")) for piece in pieces
        ]
        words = [
            word.encode("utf-8", "surrogateescape")
            for parts in split_pieces
            for word in parts
        ]
        slots = self._hash.slots(words)
        is_token = pc.equal(self._slot_tokens.take(slots), pa.array(words, pa.binary()))
        matched_ids = to_bytes_list(
            pc.if_else(is_token, self._slot_ids.take(slots), None)
        )
        packed_ids = (ids or self._merge(word) for word, ids in zip(words, matched_ids))
        return [
            b"".join(itertools.islice(packed_ids, len(parts))) for parts in split_pieces
        ]

    def _merge(self, word: bytes) -> bytes:
        get_rank = self._merges.get
        # One sentinel terminates both ends of the linked list, since index -1 wraps around to it.
        ids = [*map(self._byte_ids.__getitem__, word), _ABSENT]
        prev_links = list(range(-1, len(word)))
        next_links = list(range(1, len(word) + 1))
        pairs = enumerate(map(get_rank, itertools.pairwise(ids)))
        heap = [(rank, left) for left, rank in pairs if rank is not None]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_links[left]
            if get_rank((ids[left], ids[right])) != rank:
                continue
            ids[left], ids[right] = rank, _ABSENT
            prev_index = prev_links[left]
            next_index = next_links[right]
            next_links[left], prev_links[next_index] = next_index, left
            if (merge_rank := get_rank((ids[prev_index], rank))) is not None:
                heappush(heap, (merge_rank, prev_index))
            if (merge_rank := get_rank((rank, ids[next_index]))) is not None:
                heappush(heap, (merge_rank, left))
        return array("i", [token for token in ids if token != _ABSENT]).tobytes()
