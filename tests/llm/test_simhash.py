"""The Gray-order index finds the same connected components as all-pairs fingerprint comparison."""

import itertools
import random

import pytest
import xxhash

from namesieve.llm import jobs
from namesieve.llm.gray_index import find_hamming_edges
from namesieve.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    prose,
    collect_sorted,
)


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    majority_bits = (
        2 * column.count("1") > len(bit_strings) for column in zip(*bit_strings)
    )
    return to_signed_int64(
        sum(bit << 63 - position for position, bit in enumerate(majority_bits))
    )


def groups(vertices, edges) -> dict[int, frozenset]:
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def group_by_hamming_distance(values, distance: int) -> dict[int, frozenset]:
    pairs = itertools.combinations(set(values), 2)
    return groups(
        values, ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance)
    )


def brute_force(rows) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = group_by_hamming_distance([bits for _, bits in fingerprints], 2)
    rows_with_id = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    component_ids = {components[bits]: doc_id for doc_id, bits in rows_with_id}
    return [
        (doc_id, bits, component_ids.get(components[bits]))
        for doc_id, bits in fingerprints
    ]


@pytest.mark.parametrize(
    ("distance", "leaf_size"), [(0, 64), (2, 5), (2, 1024), (6, 32)]
)
def test_connected_components_match_brute_force(spark, distance, leaf_size):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    for _ in range(150):
        bits = rng.getrandbits(64)
        for _ in range(5):
            fingerprints.add(to_signed_int64(bits))
            for position in rng.sample(range(64), rng.randint(distance, distance + 1)):
                bits ^= 1 << position
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(1)
    edges = find_hamming_edges(df, distance, leaf_size).collect()
    assert groups(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_assigns_component_to_every_row(spark, rows):
    assert collect_sorted(find_near_duplicates(documents(spark, rows))) == sort_rows(
        brute_force(rows)
    )


def test_keeps_one_document_per_component_under_memory_limits(spark, nothing_fits):
    rng = random.Random(4)
    original = prose(rng, 300)
    suffixes = (prose(rng, i % 3) for i in range(300))
    rows = list(
        enumerate([*(f"{original} {suffix}" for suffix in suffixes), prose(rng, 50)])
    )
    retained_ids = {component for _, _, component in brute_force(rows)}
    assert len(retained_ids) < 30
    expected = sort_rows(
        (*rows[doc_id], *CONFLICTING_COLUMNS) for doc_id in retained_ids
    )
    assert (
        collect_sorted(drop_near_duplicates(documents(spark, rows + rows[:5])))
        == expected
    )


def test_job_returns_hex_fingerprints(spark, sample_dir, sample_texts):
    reference_rows = brute_force(sample_texts.items())
    expected = sort_rows(
        (doc_id, f"{bits % 2**64:016x}", component)
        for doc_id, bits, component in reference_rows
    )
    assert collect_sorted(jobs.near_copies(spark, sample_dir)) == expected
