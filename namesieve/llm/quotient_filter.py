"""A counting quotient filter with vectorised construction, merging and enumeration.

A fingerprint's high bits (the quotient) select a slot, which stores only the remainder. Remainders
with the same quotient form a sorted run, which earlier runs may shift to the right. The i-th run
belongs to the i-th occupied quotient, so fingerprints can be recovered in order and filters of any
size merge losslessly (Pandey et al., "A General-Purpose Counting Filter", 2017).
"""

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MAX_LOAD = 0.95

# Quotient bits, remainder bits and the number of slots.
_HEADER_FORMAT = "<BBI"


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A multiset of fingerprints of up to 63 bits. Counters are stored only for counts above 1."""

    quotient_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    repeated: np.ndarray
    remainders: np.ndarray
    counters: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int):
        """Build a filter from distinct, ascending fingerprints of width `fingerprint_bits`."""
        quotient_bits = min(
            int(len(fingerprints) / _MAX_LOAD).bit_length(), fingerprint_bits
        )
        remainder_bits = fingerprint_bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        ranks = np.arange(len(fingerprints))
        slots = np.maximum.accumulate(quotients - ranks) + ranks
        n_slots = max(1 << quotient_bits, slots.max(initial=0) + 1)
        occupied, run_ends, repeated = np.zeros((3, n_slots), bool)
        occupied[quotients] = True
        run_ends[slots] = np.diff(quotients, append=-1) != 0
        repeated[slots] = counts > 1
        remainders = np.zeros(n_slots, "<i8")
        remainders[slots] = fingerprints - (quotients << remainder_bits)
        flags = occupied, run_ends, repeated
        return cls(
            quotient_bits, remainder_bits, *flags, remainders, counts[counts > 1]
        )

    @classmethod
    def merged(cls, filters: Sequence["CountingQuotientFilter"]):
        """Merge one or more filters with the same fingerprint width, summing their counts."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.entries() for cqf in filters))
        )
        # The stable sort detects each filter's presorted run, so it only has to merge them.
        order = np.argsort(fingerprints, kind="stable")
        group_starts = np.flatnonzero(np.diff(fingerprints[order], prepend=-1))
        fingerprint_bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls.of(
            fingerprints[order[group_starts]],
            np.add.reduceat(counts[order], group_starts),
            fingerprint_bits,
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        quotients = np.flatnonzero(self.occupied)
        end_offsets = np.flatnonzero(self.run_ends) + 1
        run_lengths = np.minimum(
            end_offsets - quotients, np.diff(end_offsets, prepend=0)
        )
        slots = np.repeat(
            end_offsets - np.cumsum(run_lengths), run_lengths
        ) + np.arange(run_lengths.sum())
        counts = np.ones(len(slots), np.int64)
        counts[self.repeated[slots]] = self.counters
        return (
            np.repeat(quotients, run_lengths) << self.remainder_bits
            | self.remainders[slots],
            counts,
        )

    def to_bytes(self) -> bytes:
        """Serialise as a header, bit-packed slots (three flags and a remainder), and counters."""
        remainder_bytes = self.remainders.view(np.uint8).reshape(-1, 8)
        bit_matrix = np.unpackbits(remainder_bytes, axis=1, bitorder="little")[
            :, : self.remainder_bits
        ]
        table = np.column_stack(
            (self.occupied, self.run_ends, self.repeated, bit_matrix)
        )
        header = struct.pack(
            _HEADER_FORMAT, self.quotient_bits, self.remainder_bits, len(table)
        )
        return (
            header
            + np.packbits(table).tobytes()
            + self.counters.astype("<i8").tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes):
        """Deserialise a filter written by `to_bytes`."""
        quotient_bits, remainder_bits, n_slots = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        n_bits = n_slots * (3 + remainder_bits)
        table = np.unpackbits(body, count=n_bits).reshape(n_slots, -1)
        bit_matrix = np.zeros((n_slots, 64), np.uint8)
        bit_matrix[:, :remainder_bits] = table[:, 3:]
        remainders = np.packbits(bit_matrix, bitorder="little").view("<i8")
        counters = body[(n_bits + 7) // 8 :].view("<i8")
        flags = table[:, :3].T.astype(bool)
        return cls(quotient_bits, remainder_bits, *flags, remainders, counters)
