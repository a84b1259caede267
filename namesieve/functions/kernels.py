"""Arrow batch kernels for operations that built-in Spark expressions do not support.

The module is pickled by value with the job, so executors only need the third-party packages.
"""

import itertools
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An automaton uses 25 to 50 bytes per byte of term text, and every worker has its own copy.
_AUTOMATON_TEXT_BYTES = 1 << 18

# Chunk sizes that limit memory use when hashing the remaining terms and the texts being searched.
_TERMS_HASHED_TOGETHER = 1 << 12
_OFFSETS_HASHED_TOGETHER = 1 << 15

# Must be odd to have an inverse modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15

# Limits task memory in `collapse_links`: one million edges at Spark's default batch size.
_COLLAPSE_CHUNK_BATCHES = 100

# Limits task memory when aligning terms with keys.
_MAX_ALIGNMENT_CELLS = 1 << 22

# Edit operations of an alignment, in tie-breaking order.
DROP, INSERT, REPLACE, SWAP = range(4)

# Shared placeholder for keys with too few stores; a DataFrame per key would cost time and memory.
_NO_SHOPS = pd.DataFrame({"key": [""], "n_stores": 0, "moment": 0})


def index_terms(terms: pa.StringArray) -> dict:
    """Build the flat-array index used by `scan` from distinct, non-empty terms.

    The ``n_short`` shortest ``terms`` are matched by an automaton. Each remaining term uses at most
    32 bytes in two hash tables: one maps its ``width``-byte prefix to its length, the other maps
    its full text to its id. A shared prefix therefore costs one probe per length, not per term.
    """
    terms = terms.take(pc.sort_indices(pc.binary_length(terms)))
    lengths = np.asarray(pc.binary_length(terms))
    n_short = int(
        np.searchsorted(np.cumsum(lengths), _AUTOMATON_TEXT_BYTES, side="right")
    )
    index = {"terms": terms, "n_short": n_short}
    if n_short == len(terms):
        return index
    width = int(lengths[n_short])
    prefix_entries = []
    term_hashes = []
    for chunk_start in range(n_short, len(terms), _TERMS_HASHED_TOGETHER):
        chunk = slice(chunk_start, chunk_start + _TERMS_HASHED_TOGETHER)
        hash_substrings = _build_substring_hasher(
            b"".join(np.asarray(terms[chunk].cast(pa.binary())))
        )
        starts = np.cumsum(lengths[chunk]) - lengths[chunk]
        prefix_entries.append(
            hash_substrings(starts, width).astype(np.int64) << 32 | lengths[chunk]
        )
        term_hashes.append(hash_substrings(starts, lengths[chunk]))
    prefix_entries = np.asarray(pc.unique(np.concatenate(prefix_entries)))
    return index | {
        "width": width,
        "longest": int(lengths[-1]),
        "lengths": _build_hash_table(
            (prefix_entries >> 32).astype(np.uint32), prefix_entries % 2**32
        ),
        "numbers": _build_hash_table(
            np.concatenate(term_hashes), np.arange(n_short, len(terms))
        ),
    }


def build_automaton(terms: pa.StringArray):
    """Build a byte-level automaton that finds all terms in one pass (Aho-Corasick, 1975)."""
    import ahocorasick

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for term_id, term in enumerate(np.asarray(terms.cast(pa.binary()))):
        automaton.add_word(term.decode("latin-1"), term_id)
    automaton.make_automaton()
    return automaton


def scan(texts: pa.BinaryArray, index: dict) -> pa.ListArray:
    """Return (start, term) for every occurrence of the indexed terms in each non-null text.

    The first call builds the automaton for the short terms and caches it in the index.
    """
    if "automaton" not in index:
        index["automaton"] = build_automaton(index["terms"][: index["n_short"]])
    text_offsets = np.concatenate(
        ([0], np.cumsum(pc.binary_length(texts), dtype=np.int64))
    )
    # Scan the whole batch in one pass, then discard matches that cross a text boundary.
    content = b"".join(np.asarray(texts))
    short_matches = (
        index["automaton"].iter(content.decode("latin-1")) if index["n_short"] else ()
    )
    short_matches = np.fromiter(
        itertools.chain.from_iterable(short_matches), np.int64
    ).reshape(-1, 2)
    matches = np.concatenate([*_find_hashed_occurrences(content, index), short_matches])
    last_offset, term_id = matches[np.argsort(matches[:, 0], kind="stable")].T
    row_idx = np.searchsorted(text_offsets, last_offset, side="right") - 1
    term = index["terms"].take(term_id)
    start = (
        last_offset + 1 - np.asarray(pc.binary_length(term)) - text_offsets[row_idx]
    ).astype(np.int32)
    in_bounds = start >= 0
    hits = pa.StructArray.from_arrays([start, term], ["start", "term"]).filter(
        in_bounds
    )
    offsets = np.searchsorted(row_idx[in_bounds], np.arange(len(texts) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, hits)


def _find_hashed_occurrences(content: bytes, index: dict) -> Iterator[np.ndarray]:
    """Yield arrays of (last byte offset, term id) for occurrences of the hash-indexed terms."""
    if "numbers" not in index:
        return
    width = index["width"]
    chunk_size = max(_OFFSETS_HASHED_TOGETHER, index["longest"])
    for chunk_start in range(0, len(content) - width + 1, chunk_size):
        chunk = content[chunk_start : chunk_start + chunk_size + index["longest"]]
        hash_substrings = _build_substring_hasher(chunk)
        offsets = np.arange(min(chunk_size, len(chunk) - width + 1))
        start, length = _probe_hash_table(
            index["lengths"], hash_substrings(offsets, width)
        )
        in_bounds = start + length <= len(chunk)
        start, length = start[in_bounds], length[in_bounds]
        query_idx, term_id = _probe_hash_table(
            index["numbers"], hash_substrings(start, length)
        )
        start, end = start[query_idx], start[query_idx] + length[query_idx]
        # Compare the actual bytes to rule out hash collisions.
        candidates = pa.array(
            [chunk[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary()
        )
        is_equal = pc.equal(candidates, index["terms"].take(term_id).cast(pa.binary()))
        yield np.column_stack((chunk_start + end - 1, term_id))[np.asarray(is_equal)]


def _build_substring_hasher(
    content: bytes,
) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """Return a function mapping starts and lengths to 32-bit Rabin-Karp hashes, each in O(1)."""
    powers, inverses = (
        np.cumprod(np.full(len(content), pow(_HASH_BASE, exponent, 2**64), np.uint64))
        for exponent in (1, -1)
    )
    prefix_sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(np.frombuffer(content, np.uint8) * powers + powers, out=prefix_sums[1:])

    def hash_substrings(start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        polynomial = (prefix_sums[start + length] - prefix_sums[start]) * inverses[
            start
        ]
        return (polynomial * np.uint64(_HASH_BASE) >> 32).astype(np.uint32)

    return hash_substrings


def _build_hash_table(hashes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return (bucket offsets, hashes, values), with entries bucketed by their hash's high bits."""
    order = np.argsort(hashes)
    n_bits = len(hashes).bit_length()
    bucket_sizes = np.bincount((hashes >> 32 - n_bits) + 1, minlength=2**n_bits + 1)
    return (
        np.cumsum(bucket_sizes, dtype=np.int32),
        hashes[order],
        values[order].astype(np.int32),
    )


def _probe_hash_table(
    table: tuple[np.ndarray, ...], query_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query indices, values) for all matching entries in a `_build_hash_table` table."""
    bucket_offsets, hashes, values = table
    bucket = query_hashes >> 32 - len(hashes).bit_length()
    start = bucket_offsets[bucket]
    end = bucket_offsets[bucket + 1]
    query_idx = np.repeat(np.arange(len(query_hashes)), end - start)
    entry_idx = np.arange(len(query_idx)) + (end - np.cumsum(end - start))[query_idx]
    is_equal = hashes[entry_idx] == query_hashes[query_idx]
    return query_idx[is_equal], values[entry_idx[is_equal]]


def minhash_bands(keys: pa.BinaryArray, band_size: int, n_bands: int) -> pa.ListArray:
    """Compute one hash per MinHash band of each key's trigrams. Keys need at least 3 characters."""
    rng = np.random.default_rng(0)
    multipliers = rng.integers(2**64, size=(n_bands, band_size), dtype=np.uint64) | 1
    lengths = np.asarray(pc.binary_length(keys), np.int64)
    chars = np.frombuffer(b"".join(np.asarray(keys)), np.uint8).astype(np.uint64)
    ends = np.cumsum(lengths)
    starts = np.delete(np.arange(len(chars)), np.concatenate((ends - 1, ends - 2)))
    trigram_hashes = (
        chars[starts] << 16 | chars[starts + 1] << 8 | chars[starts + 2]
    ) * multipliers[0, 0]
    trigram_hashes ^= trigram_hashes >> 32
    key_offsets = np.cumsum(lengths - 2) - (lengths - 2)
    band_hashes = np.zeros((len(keys), n_bands), np.uint64)
    for band, row in np.ndindex(multipliers.shape):
        band_hashes[:, band] += np.minimum.reduceat(
            trigram_hashes * multipliers[band, row], key_offsets
        )
    offsets = np.arange(0, band_hashes.size + 1, n_bands, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, band_hashes.view(np.int64).ravel())


def collapse_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node to its connected component's minimum, per chunk of (high, low) edges."""
    for chunk in itertools.batched(batches, _COLLAPSE_CHUNK_BATCHES):
        edges = pa.Table.from_batches(chunk)
        nodes = (
            pa.chunked_array(edges["high"].chunks + edges["low"].chunks).unique().sort()
        )
        endpoints = np.stack(
            [np.asarray(pc.index_in(column, nodes)) for column in edges.columns]
        )
        parents = np.arange(len(nodes))
        while np.ptp(roots := parents[endpoints], axis=0).any():
            np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
            while (parents != parents[parents]).any():
                parents = parents[parents]
        star_edges = pa.record_batch([nodes, nodes.take(parents)], schema=edges.schema)
        yield star_edges.filter(parents != np.arange(len(nodes)))


def distinct_in_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch before streaming deduplication, which has no partial aggregation."""
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()


def earliest_shops(
    key: str, most: int, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Keep each key's earliest `most` stores per batch of (store_id, moment, n_new) rows.

    The sum of ``n_new`` per key is preserved.
    """
    for pdf in batches:
        n_new = pdf.groupby(key)["n_new"].transform("sum")
        earliest_pdf = (
            pdf.sort_values("moment")
            .drop_duplicates([key, "store_id"])
            .groupby(key)
            .head(most)
        )
        yield earliest_pdf.assign(
            n_new=n_new[earliest_pdf.index].mask(earliest_pdf.duplicated(key), 0)
        )


def track_spread(
    most: int, key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge `earliest_shops` into a key's state; emit its store count and when it reached `most`.

    Keys below the threshold emit a placeholder row for the caller to drop. Workers only flush state
    updates with a full batch of rows, so updates for keys without output would build up in memory.
    """
    n_stores, store_ids, timestamps = state.get if state.exists else (0, [], [])
    first_seen = dict(zip(store_ids, timestamps))
    for pdf in batches:
        for _, store_id, timestamp, n_new in pdf.to_numpy(object).tolist():
            first_seen[store_id] = min(timestamp, first_seen.get(store_id, timestamp))
            n_stores += n_new
    earliest_stores = sorted(first_seen, key=first_seen.get)[:most]
    state.update(
        (
            n_stores,
            earliest_stores,
            [first_seen[store_id] for store_id in earliest_stores],
        )
    )
    if n_stores >= most:
        yield pd.DataFrame(
            {
                "key": key,
                "n_stores": n_stores,
                "moment": first_seen[earliest_stores[-1]],
            }
        )
    else:
        yield _NO_SHOPS


def align(terms: pa.StringArray, keys: pa.StringArray) -> pa.ListArray:
    """Return the minimal edits (step, in_term, in_key) from each term to a substring of its key.

    An edit is a deletion, insertion, substitution or adjacent transposition ending at the one-based
    positions ``in_term`` and ``in_key``. Pairs of similar lengths are batched together.
    """
    lengths = np.stack([np.asarray(pc.utf8_length(column)) for column in (terms, keys)])
    widths = 2 ** np.ceil(np.log2(lengths + 2)).astype(np.int64)
    edit_chunks = [np.zeros((4, 0), np.int32)]
    for shape in np.unique(widths, axis=1).T:
        bucket = np.flatnonzero((widths.T == shape).all(axis=1))
        batch_size = max(_MAX_ALIGNMENT_CELLS // shape.prod(), 1)
        for pairs in np.split(bucket, range(batch_size, len(bucket), batch_size)):
            term_chars, key_chars = map(
                _to_padded_code_points, (terms.take(pairs), keys.take(pairs)), shape
            )
            for edits in _backtrace_edits(
                _compute_edit_costs(term_chars, key_chars),
                term_chars,
                key_chars,
                *lengths[:, pairs],
            ):
                edit_chunks.append(np.stack((pairs[edits[0]], *edits[1:])))
    pair_idx, *edits = np.concatenate(edit_chunks[::-1], axis=1).astype(np.int32)
    order = np.argsort(pair_idx, kind="stable")
    edits = pa.StructArray.from_arrays(edits, ["step", "in_term", "in_key"]).take(order)
    offsets = np.searchsorted(pair_idx[order], np.arange(len(terms) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, edits)


def _to_padded_code_points(texts: pa.StringArray, width: int) -> np.ndarray:
    """Convert texts to a zero-padded matrix of code points, with each text starting at column 1."""
    padded = np.asarray(texts).astype(f"U{width}").view(np.uint32).reshape(-1, width)
    return np.roll(padded, 1, axis=1)


def _compute_edit_costs(term_chars: np.ndarray, key_chars: np.ndarray) -> np.ndarray:
    """Compute the edit distance matrix for each (term, key) pair.

    ``costs[i, pair, j]`` is the minimum distance from the term's first i characters to a substring
    of the key ending at position j.
    """
    columns = np.arange(key_chars.shape[1], dtype=np.int32)
    costs = np.zeros((term_chars.shape[1], *key_chars.shape), np.int32)
    prev_equal = np.zeros(key_chars.shape, bool)
    for i in range(1, len(costs)):
        is_equal = key_chars == term_chars[:, i, None]
        row = costs[i - 1] + 1
        np.minimum(row[:, 1:], costs[i - 1, :, :-1] + ~is_equal[:, 1:], out=row[:, 1:])
        is_transposed = is_equal[:, 1:-1] & prev_equal[:, 2:]
        np.minimum(
            row[:, 2:], costs[i - 2, :, :-2] + 1, out=row[:, 2:], where=is_transposed
        )
        costs[i], prev_equal = (
            np.minimum.accumulate(row - columns, axis=1) + columns,
            is_equal,
        )
    return costs


def _backtrace_edits(
    costs: np.ndarray,
    term_chars: np.ndarray,
    key_chars: np.ndarray,
    i: np.ndarray,
    key_lengths: np.ndarray,
) -> Iterator[np.ndarray]:
    """Backtrace each pair from its lowest-cost end position, yielding (pair, step, i, j) edits."""
    pair_idx = np.arange(len(i))
    in_key = np.arange(key_chars.shape[1]) <= key_lengths[:, None]
    j = np.where(in_key, costs[i, pair_idx], len(costs)).argmin(axis=1)
    while (is_active := i > 0).any():
        pair_idx = pair_idx[is_active]
        i = i[is_active]
        j = j[is_active]
        current_cost = costs[i, pair_idx, j]
        is_mismatch = term_chars[pair_idx, i] != key_chars[pair_idx, j]
        step_conditions = [
            costs[i - 1, pair_idx, j] + 1 == current_cost,
            costs[i, pair_idx, j - 1] + 1 == current_cost,
            costs[i - 1, pair_idx, j - 1] + is_mismatch == current_cost,
        ]
        step = np.select(step_conditions, [DROP, INSERT, REPLACE], SWAP)
        yield np.stack((pair_idx, step, i, j))[:, (step != REPLACE) | is_mismatch]
        i = i - np.take([1, 0, 1, 2], step)
        j = j - np.take([0, 1, 1, 2], step)
