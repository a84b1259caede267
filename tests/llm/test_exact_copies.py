"""Test that quotient filters preserve counts and hash collisions never merge distinct texts."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from namesieve.llm import jobs
from namesieve.llm.exact_copies import (
    find_exact_duplicates,
    find_duplicate_fingerprints,
)
from namesieve.llm.quotient_filter import CountingQuotientFilter
from namesieve.settings import BROADCAST_BYTES
from namesieve.workspace import write_scratch
from tests.llm.corpus import documents, sort_rows, odd_rows, collect_sorted
from tests.support import to_multiset, session_settings


def brute_force(rows) -> list[tuple]:
    ids_by_digest = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        ids_by_digest[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    return sort_rows(
        (doc_id, doc_ids[0], len(doc_ids), rank == 0, digest)
        for digest, doc_ids in ids_by_digest.items()
        for rank, doc_id in enumerate(doc_ids)
    )


@settings(deadline=None)
@given(st.data(), st.sampled_from([1, 4, 9, 40, 63]))
def test_merging_filters_sums_counts(data, bits):
    values = st.integers(0, 2**bits - 1) | st.integers(max(2**bits - 9, 0), 2**bits - 1)
    batches = data.draw(
        st.lists(st.lists(values, min_size=1, max_size=60), min_size=1, max_size=4)
    )
    serialized = [
        CountingQuotientFilter.of(
            *np.unique(batch, return_counts=True), bits
        ).to_bytes()
        for batch in batches
    ]
    merged = CountingQuotientFilter.merged(
        list(map(CountingQuotientFilter.from_bytes, serialized))
    )
    assert list(zip(*merged.entries())) == sorted(Counter(sum(batches, [])).items())


@pytest.mark.parametrize("shard_rows", [10, 1_000_000])
def test_returns_only_duplicate_fingerprints(spark, shard_rows):
    fingerprints = spark.range(0, 1_010, numPartitions=3).selectExpr(
        "id % 1000 * 7 AS fingerprint"
    )
    duplicates = find_duplicate_fingerprints(fingerprints, 20, shard_rows)
    assert to_multiset(duplicates) == to_multiset((7 * n, 2) for n in range(10))


def test_keeps_one_row_per_distinct_text(spark, rows):
    assert collect_sorted(find_exact_duplicates(documents(spark, rows))) == brute_force(
        rows
    )


@pytest.mark.parametrize("bits", [3, 48])
def test_handles_collisions_and_skew_without_broadcast(spark, nothing_fits, bits):
    rows = [(i, "hot" if i % 3 == 0 else f"text {i % 2_500}") for i in range(3_000)]
    assert collect_sorted(
        find_exact_duplicates(documents(spark, rows), bits)
    ) == brute_force(rows)


@pytest.mark.parametrize("bits", [12, 48])
def test_finds_duplicates_when_only_runtime_filter_fits_broadcast_limit(spark, bits):
    rows = [(i, "hot" if i % 3 == 0 else f"text {i % 2_500}") for i in range(3_000)]
    docs = write_scratch(documents(spark, rows + odd_rows()))
    with session_settings(spark, {BROADCAST_BYTES: "4000"}):
        assert collect_sorted(find_exact_duplicates(docs, bits)) == brute_force(
            rows + odd_rows()
        )


def test_job_matches_reference_sql(spark, sample_dir, sample_sql):
    expected = sample_sql(jobs.EXACT_COPIES_SQL)
    actual = jobs.exact_copies(spark, sample_dir)
    assert (actual.columns, to_multiset(actual)) == (
        expected.column_names,
        to_multiset(expected),
    )
