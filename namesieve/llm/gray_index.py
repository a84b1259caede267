"""A hierarchical index for exact Hamming-distance search over 64-bit fingerprints.

Fingerprints are sorted by Gray code rank, so neighbours share most leading bits even where plain
binary order would carry. Consecutive fingerprints are grouped into tree nodes, and each node stores
masks of the bits that are one, and those that are zero, in all of its fingerprints. Node pairs are
traversed top-down and pruned as soon as those bits alone exceed the distance (based on Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

A distance d uses d + 1 trees, each over a different bit rotation. When split into d + 1 segments,
any two matching fingerprints have a rotation whose first j segments differ in fewer than j bits for
every j. Each tree can prune on this tighter bound, so a node has few candidates at any scale.

The upper levels are traversed with Spark joins. The levels within a leaf are traversed in one task.
"""

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
)

from namesieve.frames import prefix_columns
from namesieve.functions.kernels import collapse_links
from namesieve.operators.joins import repartition_evenly
from namesieve.operators.ranking import with_row_index
from namesieve.workspace import write_scratch_with_totals

LEAF_SIZE = 1024
_FAN_OUT = 16


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Return edges (``high``, ``low``) that connect fingerprints within `max_distance` bits.

    `fingerprints` must be materialized and have distinct ``fingerprint`` values. The matches
    between two leaves are reduced to a spanning forest, so a dense cluster yields few edges while
    the connected components stay exactly the same.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    ordered = with_row_index(
        _rotate_fingerprints(fingerprints, max_distance), ["tree", "gray_rank"], "place"
    )
    leaves, totals = write_scratch_with_totals(
        ordered.groupBy("tree", floor(col("place") / leaf_size).alias("node")).agg(
            bit_and("bits").alias("ones"),
            bitwise_not(bit_or("bits")).alias("zeros"),
            sort_array(collect_list(struct("place", "bits")))["bits"].alias("members"),
        ),
        last=F.max("node"),
    )
    pairs = repartition_evenly(
        _find_candidate_node_pairs(leaves.drop("members"), totals["last"], max_distance)
    )
    for side in "ab":
        members = prefix_columns(leaves.select("tree", "node", "members"), side, "tree")
        pairs = pairs.join(members, ["tree", f"{side}_node"])
    return pairs.mapInArrow(
        functools.partial(_find_leaf_edges, max_distance), "high long, low long"
    )


def _part_bits(max_distance: int) -> int:
    return 64 // (max_distance + 1)


def _prefix_distance_limits(max_distance: int) -> list[tuple[int, int]]:
    """Return (mask, maximum Hamming distance) pairs for bit prefixes of increasing length."""
    masks = [
        -1 << 64 - n_segments * _part_bits(max_distance)
        for n_segments in range(1, max_distance + 1)
    ]
    return [(mask, limit) for limit, mask in enumerate([*masks, -1])]


def _rotate_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the rotated ``bits`` and their ``gray_rank`` for each fingerprint and ``tree``."""
    shift = col("tree") * _part_bits(max_distance)
    bits = call_function("shiftleft", "fingerprint", shift).bitwiseOR(
        call_function("shiftrightunsigned", "fingerprint", 64 - shift)
    )
    df = fingerprints.withColumn("tree", explode(lit(list(range(max_distance + 1)))))
    df = df.select("tree", bits.alias("bits"), bits.alias("gray_rank"))
    for step in (1, 2, 4, 8, 16, 32):
        prefix_xor = col("gray_rank").bitwiseXOR(shiftrightunsigned("gray_rank", step))
        df = df.withColumn("gray_rank", prefix_xor)
    return df


def _find_candidate_node_pairs(
    nodes: DataFrame, last_node: int, max_distance: int
) -> DataFrame:
    """Return one level's node pairs that may contain a match, by expanding candidate parent pairs."""
    children = nodes.withColumn("parent", floor(col("node") / _FAN_OUT))
    if last_node < _FAN_OUT:
        pairs = children.select("tree", "parent", "parent").distinct()
    else:
        parents = children.groupBy("tree", col("parent").alias("node")).agg(
            bit_and("ones").alias("ones"), bit_and("zeros").alias("zeros")
        )
        pairs = _find_candidate_node_pairs(parents, last_node // _FAN_OUT, max_distance)
    pairs = pairs.toDF("tree", "a_parent", "b_parent")
    for side in "ab":
        pairs = pairs.join(
            prefix_columns(children, side, "tree"), ["tree", f"{side}_parent"]
        )
    diff_bits = expr("a_ones & b_zeros | a_zeros & b_ones")
    prefix_conditions = (
        bit_count(diff_bits.bitwiseAND(mask)) <= limit
        for mask, limit in _prefix_distance_limits(max_distance)
    )
    is_candidate = functools.reduce(
        Column.__and__, prefix_conditions, col("a_node") <= col("b_node")
    )
    return pairs.filter(is_candidate).select("tree", "a_node", "b_node")


def _find_leaf_edges(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree, a, b in zip(
            batch["tree"].to_pylist(), batch["a_members"], batch["b_members"]
        ):
            endpoints = _find_close_member_pairs(
                np.asarray(a.values), np.asarray(b.values), max_distance
            )
            shift = tree * _part_bits(max_distance)
            endpoints = endpoints[:, endpoints[0] != endpoints[1]].astype(np.uint64)
            high, low = (endpoints >> shift | endpoints << (64 - shift) % 64).astype(
                np.int64
            )
            if len(high):
                yield from collapse_links([pa.record_batch({"high": high, "low": low})])


def _find_close_member_pairs(
    a: np.ndarray, b: np.ndarray, max_distance: int
) -> np.ndarray:
    """Traverse the binary trees of two leaves in lockstep and return the pairs left after pruning."""
    depth = (max(len(a), len(b), 2) - 1).bit_length()
    i = j = np.zeros(1, np.int32)
    for (a_ones, a_zeros), (b_ones, b_zeros) in zip(
        _levels(a, depth), _levels(b, depth)
    ):
        i = (2 * i[:, None] + [0, 0, 1, 1]).ravel()
        j = (2 * j[:, None] + [0, 1, 0, 1]).ravel()
        in_bounds = (i < len(a_ones)) & (j < len(b_ones))
        i, j = i[in_bounds], j[in_bounds]
        diff_bits = a_ones[i] & b_zeros[j] | a_zeros[i] & b_ones[j]
        for mask, limit in _prefix_distance_limits(max_distance):
            within_limit = np.bitwise_count((diff_bits & mask).view(np.uint64)) <= limit
            i = i[within_limit]
            j = j[within_limit]
            diff_bits = diff_bits[within_limit]
    return np.stack((a[i], b[j]))


def _levels(members: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each level's node masks of shared one and zero bits, down to the individual members."""
    for height in reversed(range(depth)):
        node_starts = np.arange(0, len(members), 1 << height)
        yield np.bitwise_and.reduceat(members, node_starts), ~np.bitwise_or.reduceat(
            members, node_starts
        )
