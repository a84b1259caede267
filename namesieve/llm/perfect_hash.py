"""A minimal perfect hash over byte strings, with vectorized construction and lookup.

Keys are hashed into a bit array with two positions per key. Collision-free keys are assigned at
that level, and colliding keys are retried at the next. A key's slot is the rank of its bit
(Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets", 2017).
"""

from collections.abc import Sequence

import numpy as np

from namesieve.llm.batches import hash_values

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1 without storing the keys."""

    def __init__(self, keys: Sequence[bytes]):
        hashes = hash_values(keys)
        if len(np.unique(hashes)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(hashes):
            positions = _bit_positions(hashes, len(self._levels), 2 * len(hashes))
            is_assigned = np.bincount(positions, minlength=2 * len(hashes)) == 1
            ranks = np.cumsum(is_assigned, dtype=np.int32) - 1 + len(keys) - len(hashes)
            self._levels.append((is_assigned, ranks))
            hashes = hashes[~is_assigned[positions]]

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return each key's slot. Unknown keys get arbitrary slots, so callers must verify matches."""
        hashes = hash_values(keys)
        slots = np.zeros(len(keys), np.int32)
        pending = np.arange(len(keys))
        for level, (is_assigned, ranks) in enumerate(self._levels):
            positions = _bit_positions(hashes[pending], level, len(is_assigned))
            is_hit = is_assigned[positions]
            slots[pending[is_hit]] = ranks[positions[is_hit]]
            pending = pending[~is_hit]
        return slots


def _bit_positions(hashes: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    mixed = hashes * np.uint64(pow(_GOLDEN_RATIO, level + 1, 2**64))
    return (mixed >> 32).astype(np.int64) % n_bits
