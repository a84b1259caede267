"""Tokenize the same texts with a byte-level BPE tokenizer (A) and a SentencePiece model (B)."""

import itertools
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from namesieve.llm.batches import (
    to_bytes_list,
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
)
from namesieve.llm.piece_model import PieceModel
from namesieve.llm.pieces import PieceEncoder

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))

# `PieceEncoder` also splits at this boundary, which is only safe if none of B's pieces spans it.
_LETTER_THEN_PUNCTUATION = re.compile(rb"[A-Za-z][.,!?;:]")

_WORDS_PER_CALL = 2048


class TokenBatch(NamedTuple):
    """One tokenizer's output for a batch: flat ids, per-text offsets and token end byte offsets."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray


class TokenizerVocabulary:
    """A tokenizer's vocabulary, stored as the bytes of each token id."""

    def __init__(self, surfaces: pa.BinaryArray):
        self.size = len(surfaces)
        self._surfaces = surfaces
        self._lengths = np.asarray(pc.binary_length(surfaces))
        self._type = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def spells(
        self, ids: np.ndarray, bounds: np.ndarray, texts: pa.Array
    ) -> np.ndarray:
        """Return whether each text's token ids decode back to that text."""
        offsets, data = flatten_binary_array(self._surfaces.take(ids))
        return np.asarray(pc.equal(build_binary_array(offsets[bounds], data), texts))

    def pack(self, ids: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
        """Serialize each text's token ids as uint16, or uint32 if the vocabulary requires it."""
        return build_binary_array(bounds * self._type.itemsize, ids.astype(self._type))

    def unpack(self, packed: pa.Array) -> TokenBatch:
        """Deserialize the output of `pack`."""
        offsets, data = flatten_binary_array(packed)
        ids = data.view(self._type).astype(np.int32)
        end_offsets = lengths_to_offsets(self._lengths[ids]).astype(np.int32)
        return TokenBatch(ids, offsets // self._type.itemsize, end_offsets)


class TokenizerPair:
    """Encodes texts with both tokenizers, caching the result per word as memory allows."""

    def __init__(self, a_json: str, b_model_bytes: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_str(a_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        splitter = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        is_standard = (
            isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        if not is_standard or not all(token.special for token in added_tokens.values()):
            raise ValueError(
                "A must be a byte-level tokenizer with the usual split into words"
            )
        self._model = PieceModel(b_model_bytes)
        if any(
            map(_LETTER_THEN_PUNCTUATION.search, to_bytes_list(self._model.surfaces))
        ):
            raise ValueError("B has pieces that join letters and punctuation")
        ids = range(max(tokenizer.get_vocab().values()) + 1)
        tokens = (
            "" if id_ in added_tokens else tokenizer.id_to_token(id_) or ""
            for id_ in ids
        )
        surfaces = [token.translate(_UNPRINTABLE).encode("latin-1") for token in tokens]
        self.a, self.b = TokenizerVocabulary(
            pa.array(surfaces, pa.binary())
        ), TokenizerVocabulary(self._model.surfaces)
        self._encode = PieceEncoder(self._encode_words)

    def encode(self, texts: pa.Array) -> list[pa.BinaryArray]:
        """Return each text's packed ids from A and B; both are empty unless both round-trip."""
        combined = self._encode(texts)
        ids = np.asarray(combined.values)
        bounds = np.asarray(combined.offsets)
        a_idx = np.flatnonzero(ids >= 0)
        b_idx = np.flatnonzero(ids < 0)
        a = (ids[a_idx], a_idx.searchsorted(bounds))
        b = (~ids[b_idx], b_idx.searchsorted(bounds))
        is_lossless = self.a.spells(*a, texts) & self.b.spells(*b, texts)
        return [
            pc.if_else(is_lossless, ids, b"")
            for ids in (self.a.pack(*a), self.b.pack(*b))
        ]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode each word as its A ids followed by the bitwise complements of its B ids."""
        packed = []
        for chunk in itertools.batched(words, _WORDS_PER_CALL):
            texts = [word.decode(errors="replace") for word in chunk]
            encoding = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            bounds = np.searchsorted(encoding.word_ids, np.arange(len(chunk) + 1))
            a_ids = build_binary_array(4 * bounds, np.array(encoding.ids, np.int32))
            offsets, data = flatten_binary_array(
                self._model.segment(pa.array(chunk, pa.binary()))
            )
            b_ids = build_binary_array(offsets, ~data)
            packed += to_bytes_list(pc.binary_join_element_wise(a_ids, b_ids, b""))
        return packed
