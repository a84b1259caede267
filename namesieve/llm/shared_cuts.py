"""Align two tokenizations of the same bytes.

Each tokenization is represented by its *ends*: 0, followed by its token end offsets in ascending
order. Both must have the same final offset. Concatenate texts to process them as a batch.
"""

import numpy as np


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of shared boundaries in `a_ends` and `b_ends`, using divide and conquer.

    `anchors` holds ascending indices into `a_ends` of boundaries known to be shared, including the
    first and last. Each interval between shared boundaries is split recursively at the shared
    boundary nearest its midpoint; an interval without one is a leaf. All intervals at the same
    depth are split in one vectorized step.
    """
    a_to_b = np.full(len(a_ends), -1, np.int32)
    a_to_b[anchors] = np.searchsorted(b_ends, a_ends[anchors])
    low = anchors[:-1].astype(np.int32)
    high = anchors[1:].astype(np.int32)
    while len(active := np.flatnonzero(high - low > 1)):
        low, high = low[active], high[active]
        pivots = _find_shared_boundary_near_middle(a_ends, b_ends, low, high, a_to_b)
        splittable = np.flatnonzero(pivots)
        low = low[splittable]
        pivots = pivots[splittable]
        high = high[splittable]
        low = np.column_stack((low, pivots)).ravel()
        high = np.column_stack((pivots, high)).ravel()
    a_indices = np.flatnonzero(a_to_b >= 0)
    return a_indices, a_to_b[a_indices]


def find_overlapping_tokens(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices of each pair with overlapping byte ranges, left to right.

    One pair ends at each boundary of either tokenization, so there are fewer pairs than tokens.
    """
    boundary_flags = np.zeros(a_ends[-1] + 1, np.uint8)
    boundary_flags[a_ends] = 1
    boundary_flags[b_ends] |= 2
    start_flags = boundary_flags[boundary_flags > 0][:-1]
    return (
        np.cumsum(start_flags & 1, dtype=np.int32) - 1,
        np.cumsum(start_flags >> 1, dtype=np.int32) - 1,
    )


def _find_shared_boundary_near_middle(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    a_to_b: np.ndarray,
) -> np.ndarray:
    """Return the index of a shared boundary strictly inside each interval, or 0 if there is none.

    Matches are recorded in `a_to_b` in place. Candidates are looked up in `b_ends` by binary
    search, working outward from the midpoint and doubling the search window each round.
    """
    middle = low + (high - low) // 2
    b_indices = np.searchsorted(b_ends, a_ends[middle])
    is_shared = b_ends[b_indices] == a_ends[middle]
    a_to_b[middle] = np.where(is_shared, b_indices, -1)
    pivots, n_probed = middle * is_shared, 1
    pending = np.flatnonzero(~is_shared)
    while len(pending := pending[high[pending] - low[pending] - 1 > n_probed]):
        attempts = np.arange(n_probed, 2 * n_probed, dtype=np.int32)
        deltas = (attempts + 1) // 2 * np.where(attempts % 2, 1, -1)
        probes = np.clip(
            middle[pending, None] + deltas,
            low[pending, None] + 1,
            high[pending, None] - 1,
        )
        b_indices = np.searchsorted(b_ends, a_ends[probes])
        is_shared = b_ends[b_indices] == a_ends[probes]
        has_match = is_shared.any(axis=1)
        nearest = np.flatnonzero(has_match), is_shared[has_match].argmax(axis=1)
        pivots[pending[has_match]] = probes[nearest]
        a_to_b[probes[nearest]] = b_indices[nearest]
        pending = pending[~has_match]
        n_probed = 2 * n_probed
    return pivots
