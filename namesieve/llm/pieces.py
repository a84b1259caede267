"""Tokenize each distinct word of a batch once instead of at every occurrence."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from namesieve.llm.batches import (
    to_bytes_list,
    build_binary_array,
    flatten_binary_array,
    hash_values,
)

# Cache size limit, enough for about 1.5 million words.
_MEMO_BYTES = 48 << 20
_HASH_SLOTS = 1 << 22


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_SPACE_OR_NEWLINE = _byte_mask(b" \n")
_CONTROL_OR_SPACE = _byte_mask(bytes(range(33)))
_LETTER = _byte_mask(string.ascii_letters.encode())
_PUNCTUATION = _byte_mask(b".,!?;:")
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_BYTES = _byte_mask(b"\x80\x81\x9a\xc2")


def split_into_pieces(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Pre-tokenize UTF-8 texts, returning a flat array of pieces and each text's offset into it.

    Splits at the start of whitespace and between an ASCII letter and a punctuation mark.
    Tokenizers that pre-tokenize into words never merge bytes across these boundaries.
    """
    offsets, data = flatten_binary_array(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    space_indices = np.flatnonzero(_SPACE_OR_NEWLINE[data[2:]]) + 2
    after_space = (
        _CONTROL_OR_SPACE[data[space_indices - 1]]
        | _MULTIBYTE_SPACE_BYTES[data[space_indices - 2]]
    )
    is_boundary[space_indices[~after_space]] = True
    punctuation_indices = np.flatnonzero(_PUNCTUATION[data[1:]]) + 1
    is_boundary[punctuation_indices[_LETTER[data[punctuation_indices - 1]]]] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(boundaries, data), np.searchsorted(boundaries, offsets)


class PieceEncoder:
    """Encodes texts piece by piece, caching the results up to a fixed memory limit.

    `encode_pieces` returns each piece's token ids as packed int32 bytes. The cache stores them in
    flat arrays, which use a quarter of the memory of a dict of Python objects.
    """

    def __init__(self, encode_pieces: Callable[[list[bytes]], list[bytes]]):
        self._encode_pieces = encode_pieces
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each UTF-8 text."""
        if self._pieces.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        pieces, text_offsets = split_into_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        byte_offsets, data = flatten_binary_array(
            self._ids.take(cache_indices).take(dict_encoded.indices)
        )
        return pa.ListArray.from_arrays(
            byte_offsets[text_offsets] // 4, data.view(np.int32)
        )

    def _forget(self) -> None:
        self._pieces = self._ids = pa.array([b""])
        self._entry_by_hash = np.zeros(_HASH_SLOTS, np.int32)

    def _entries(self, pieces: pa.BinaryArray) -> np.ndarray:
        """Return each distinct piece's cache index, encoding it on a miss or hash collision."""
        slots = hash_values(to_bytes_list(pieces)) % _HASH_SLOTS
        cache_indices = self._entry_by_hash[slots]
        misses = np.flatnonzero(pc.not_equal(self._pieces.take(cache_indices), pieces))
        new_pieces = pieces.take(misses)
        ids = pa.array(self._encode_pieces(to_bytes_list(new_pieces)), pa.binary())
        cache_indices[misses] = len(self._pieces) + np.arange(len(new_pieces))
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._ids = pa.concat_arrays([self._ids, ids])
        self._entry_by_hash[slots[misses]] = cache_indices[misses]
        return cache_indices
