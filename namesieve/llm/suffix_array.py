"""Build a distributed suffix array over many sequences and find repeated substrings.

Sequences are stored as rows of ``position``, ``start``, ``end`` and ``name``. Positions are global,
each sequence occupies the half-open range [start, end), and a symbol is identified by a
non-negative integer name. Suffixes never cross sequence boundaries.

1. Prefix doubling (Manber and Myers, 1993). Pass k assigns an order-preserving name (rank) to the
   first 2^k symbols of each suffix by sorting the distinct rank pairs of their halves. A sequence
   leaves the loop once the prefix length covers it, so a few long ones do not slow down the rest.
2. Identical suffixes are deduplicated, so repeating a sequence adds no entries to the array.
3. The longest common prefix (LCP) of adjacent suffixes is computed by descending the rank tables.
4. Within an interval of the array whose LCPs are all at least n, every suffix but the earliest
   repeats n symbols. Fixed-size blocks resolve the intervals they fully contain. For intervals that
   cross a block boundary, the earliest suffixes are carried over to a pass with larger blocks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    expr,
    floor,
    get,
    isnotnull,
    lead,
    lit,
    monotonically_increasing_id,
    when,
    zip_with,
)

from namesieve.frames import prefix_columns, union_all
from namesieve.operators.joins import Measured, lookup, materialize_with_size
from namesieve.operators.ranking import with_row_index
from namesieve.workspace import write_scratch

BLOCK_SIZE = 1 << 16

_MERGE_FAN_IN = 256
_END_SENTINEL = -1
_UNLIMITED = np.iinfo(np.int64).max
_ENTRY_SCHEMA = "index long, position long, lcp long, length long, is_open boolean"


def rank_pairs(pairs: DataFrame) -> Measured:
    """Assign an order-preserving ``name`` to each of the distinct (``left``, ``right``) pairs."""
    ordered = pairs.repartitionByRange("left", "right").sortWithinPartitions(
        "left", "right"
    )
    return materialize_with_size(
        ordered.select("left", "right", monotonically_increasing_id().alias("name"))
    )


def build_suffix_array(sequences: DataFrame, max_length: int) -> DataFrame:
    """Build the array of distinct suffixes for sequences of at most `max_length` symbols.

    Each row holds the suffix's ``index`` in sort order, its earliest ``position``, and its ``lcp``
    with the preceding suffix.
    """
    suffixes, rank_tables = _double_prefixes(sequences, max_length)
    distinct = write_scratch(
        suffixes.groupBy("blocks").agg(F.min("position").alias("position"))
    )
    entries = write_scratch(with_row_index(distinct, ["blocks"], "index"))
    previous = entries.select(
        (col("index") + 1).alias("index"), col("blocks").alias("before")
    )
    return _compute_lcp(entries.join(previous, "index", "left"), rank_tables)


def find_longest_previous_factors(
    sequences: DataFrame, max_length: int, n_symbols: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Add the ``length`` of the longest substring at each position that also starts earlier."""
    entries = build_suffix_array(
        sequences.select("position", "start", "end", "name"), max_length
    )
    entries = entries.withColumn("length", lit(0).cast("long"))
    resolved = []
    while True:
        is_last_pass = block_size >= n_symbols
        blocks = entries.withColumn("block", floor(col("index") / block_size)).groupBy(
            "block"
        )
        entries = write_scratch(
            blocks.applyInArrow(
                lambda block: _resolve_lcp_intervals(block, is_last_pass), _ENTRY_SCHEMA
            )
        )
        resolved.append(entries.filter(~col("is_open")).select("position", "length"))
        if is_last_pass:
            break
        entries = entries.filter("is_open")
        block_size = block_size * _MERGE_FAN_IN
    # A position without an entry was deduplicated: its entire suffix occurs at an earlier position.
    length = coalesce("length", col("end") - col("position"))
    return sequences.join(union_all(resolved), "position", "left").withColumn(
        "length", length
    )


def _double_prefixes(
    sequences: DataFrame, max_length: int
) -> tuple[DataFrame, list[Measured]]:
    """Return each suffix's sort key and the rank tables for prefixes of 2, 4, 8, ... symbols.

    The key, ``blocks``, lists the ranks of consecutive segments of 1, 1, 2, 4, 8, ... symbols, so
    identical suffixes get the same key regardless of the pass in which their sequences finish.
    """
    active = sequences.withColumn("blocks", array("name"))
    sequence_window = Window.partitionBy("start").orderBy("position")
    finished, rank_tables, prefix_length = [], [], 1
    while True:
        extended_key = when(
            col("right") != _END_SENTINEL, array_append("blocks", col("right"))
        )
        active = write_scratch(
            active.select(
                "position", "start", "end", "blocks", col("name").alias("left")
            )
            .withColumn(
                "right",
                lead("left", prefix_length, _END_SENTINEL).over(sequence_window),
            )
            .withColumn("blocks", extended_key.otherwise(col("blocks")))
        )
        prefix_length *= 2
        is_covered = col("end") - col("start") <= prefix_length
        finished.append(active.filter(is_covered).select("position", "blocks"))
        if prefix_length >= max_length:
            return union_all(finished), rank_tables
        active = active.filter(~is_covered)
        rank_tables.append(rank_pairs(active.select("left", "right").distinct()))
        active = lookup(active, rank_tables[-1], ["left", "right"], "left", rescan=True)


def _compute_lcp(neighbours: DataFrame, rank_tables: list[Measured]) -> DataFrame:
    """Compute adjacent suffixes' LCPs by skipping equal blocks and bisecting the first mismatch."""
    mismatches = zip_with("blocks", "before", lambda a, b: ~a.eqNullSafe(b))
    n_shared = (coalesce(array_position(mismatches, True), lit(1)) - 1).cast("int")
    pairs = write_scratch(
        neighbours.withColumn("shared", n_shared).select(
            "index",
            "position",
            expr("shiftright(shiftleft(1L, shared), 1)").alias("lcp"),
            get("before", "shared").alias("a_name"),
            get("blocks", "shared").alias("b_name"),
        )
    )
    # The mismatched block is as long as all preceding ones combined. Length 1 needs no bisection.
    mismatch_length = when(isnotnull("a_name"), col("lcp")).otherwise(0)
    total_size = sum(table.size for table in rank_tables)
    active = pairs.limit(0)
    for level in reversed(range(len(rank_tables))):
        half_length = 1 << level
        active = active.unionByName(pairs.filter(mismatch_length == 2 * half_length))
        for side in "ab":
            half_ranks = Measured(
                prefix_columns(rank_tables[level].frame, side), total_size
            )
            active = lookup(active, half_ranks, f"{side}_name", "left")
        left_matches = col("a_left") == col("b_left")
        active = active.select(
            "index",
            "position",
            (col("lcp") + when(left_matches, half_length).otherwise(0)).alias("lcp"),
            when(left_matches, col("a_right")).otherwise(col("a_left")).alias("a_name"),
            when(left_matches, col("b_right")).otherwise(col("b_left")).alias("b_name"),
        )
    return active.unionByName(pairs.filter(mismatch_length <= 1)).drop(
        "a_name", "b_name"
    )


def _resolve_lcp_intervals(block: pa.Table, is_whole_array: bool) -> pa.Table:
    """Assign each entry the depth of the deepest LCP interval in which it is not the earliest.

    An entry stays unresolved (``is_open``) if an interval extending beyond the block could be
    deeper. Each unresolved entry's LCP is then recomputed relative to the previous unresolved one.
    """
    block = block.sort_by("index")
    positions = np.asarray(block["position"])
    lcps = np.asarray(block["lcp"]).copy()
    left, left_edge = _lcp_with_nearest_earlier(positions, lcps)
    next_lcps = np.append(lcps[1:], _UNLIMITED)
    right, right_edge = _lcp_with_nearest_earlier(positions[::-1], next_lcps[::-1])[
        :, ::-1
    ]
    lengths = np.maximum.reduce([np.asarray(block["length"]), left, right])
    is_open = (lengths < np.maximum(left_edge, right_edge)) & (not is_whole_array)
    if len(open_indices := np.flatnonzero(is_open)):
        lcps[open_indices] = np.minimum.reduceat(
            lcps, np.append(0, open_indices[:-1] + 1)
        )
    columns = {
        "position": positions,
        "lcp": lcps,
        "length": lengths,
        "is_open": is_open,
    }
    return pa.table({"index": block["index"], **columns})


def _lcp_with_nearest_earlier(positions: np.ndarray, lcps: np.ndarray) -> np.ndarray:
    """Return each entry's LCP with the nearest preceding entry that has a smaller position.

    Row 0 holds that LCP. If there is no such entry, row 1 holds the LCP up to the block's edge.
    """
    stack, results = [], []
    for position, lcp in zip(positions.tolist(), lcps.tolist()):
        while stack and stack[-1][0] > position:
            lcp = min(lcp, stack.pop()[1])
        results.append((lcp, 0) if stack else (0, lcp))
        stack.append((position, lcp))
    return np.array(results, np.int64).T
