"""A SentencePiece model as tasks use it: on single words, and as a table of its pieces' bytes."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from namesieve.llm.batches import (
    to_bytes_list,
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
)

# Stands for a space in pieces. In a text, it is taken for one.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# The library puts a marker before whatever it encodes. A line break keeps the two apart.
_GUARD = b"\n"
_CROSSES_WORD_BOUNDARY = re.compile(rb"[^ ] |.\n|\n.", re.DOTALL)

# Any of the library's normalisations changes this.
_PROBE_TEXT = " A\N{FULLWIDTH LATIN CAPITAL LETTER A}  e\N{COMBINING ACUTE ACCENT}é\t "

_WORDS_PER_CALL = 1 << 14


class PieceModel:
    """A model with byte fallback that marks the spaces of a text and changes nothing else.

    None of its pieces may reach from a word into the markers before the next one, so that words
    can be segmented apart. Other models raise `ValueError`. `surfaces` holds the bytes of each id.
    """

    def __init__(self, content: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=content)
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        ids = range(processor.get_piece_size())
        surfaces = list(map(self._surface, ids))
        self._is_control = np.array(list(map(processor.is_control, ids)))
        is_byte = list(map(processor.is_byte, ids))
        if (
            processor.normalize(_PROBE_TEXT)
            != f" {_PROBE_TEXT}".replace(" ", SPACE_MARKER)
            or sum(is_byte) != 256
        ):
            raise ValueError(
                "the model must fall back to bytes and must not normalise its input"
            )
        pieces = (
            surface
            for id_, surface in zip(ids, surfaces)
            if not processor.is_unknown(id_)
        )
        if any(map(_CROSSES_WORD_BOUNDARY.search, pieces)):
            raise ValueError("the model has pieces that reach across words")
        self._n_guard_ids = len(processor.encode(_GUARD))
        self.surfaces = pa.array(surfaces, pa.binary())
        is_marked = (processor.id_to_piece(id_).startswith(SPACE_MARKER) for id_ in ids)
        opening = [surface[marked:] for surface, marked in zip(surfaces, is_marked)]
        self._plain_or_opening = pa.array(surfaces + opening, pa.binary())

    def segment(self, words: pa.Array) -> pa.BinaryArray:
        """The ids of each UTF-8 word, as the bytes of 32-bit integers. No marker is added."""
        parts = [pa.array([], pa.binary())]
        for start in range(0, len(words), _WORDS_PER_CALL):
            guarded = [
                _GUARD + word
                for word in to_bytes_list(words.slice(start, _WORDS_PER_CALL))
            ]
            found = self._processor.encode(guarded, num_threads=1)
            ids = [word_ids[self._n_guard_ids :] for word_ids in found]
            flat = np.fromiter(itertools.chain.from_iterable(ids), "<i4")
            parts.append(
                build_binary_array(4 * lengths_to_offsets(list(map(len, ids))), flat)
            )
        return pa.concat_arrays(parts)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The text of each list of ids, or null if one of them is not in the vocabulary."""
        bounds = lengths_to_offsets(pc.list_value_length(ids).fill_null(0))
        flat = np.array(ids.flatten().fill_null(-1), np.int32)
        unknown = np.flatnonzero((flat < 0) | (flat >= len(self.surfaces)))
        flat[unknown] = 0
        # The first visible piece of a text loses the marker that encoding has put before it.
        visible = np.append(np.flatnonzero(~self._is_control[flat]), len(flat))
        first = visible[np.searchsorted(visible, bounds[:-1])]
        flat[first[first < bounds[1:]]] += len(self.surfaces)
        offsets, data = flatten_binary_array(self._plain_or_opening.take(flat))
        is_known = np.diff(np.searchsorted(unknown, bounds)) == 0
        texts = pc.if_else(is_known, build_binary_array(offsets[bounds], data), None)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            # Byte pieces that spell no character, which encoding never gives, are replaced.
            rows = zip(ids.to_pylist(), is_known)
            texts = [
                self._processor.decode(row) if row and known else ""
                for row, known in rows
            ]
            return pa.array(texts, pa.string(), mask=~is_known)

    def _surface(self, id_: int) -> bytes:
        piece = self._processor.id_to_piece(id_)
        if self._processor.is_byte(id_):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        if self._processor.is_control(id_) or self._processor.is_unknown(id_):
            return self._processor.decode([id_]).encode()
        return piece.replace(SPACE_MARKER, " ").encode()
