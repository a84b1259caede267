"""Test that results are unchanged when most terms overflow from the automaton into hash tables."""

import pytest

from namesieve.functions import kernels
from namesieve.jobs import discover_jobs
from tests.support import to_multiset, run_sql_definition

JOBS = [
    "stream_unmatched_alerts",
    "infer_terms_from_products",
    "strain_crosses",
    "term_monthly_trend",
    "publish_mapping_table",
    "stream_master_edits",
    "nested_terms",
    "stream_incremental_match",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition_with_hash_table_fallback(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(kernels, "_AUTOMATON_TEXT_BYTES", 8)
    job = discover_jobs()[name]
    assert to_multiset(job(spark, odd_dir)) == run_sql_definition(job, odd_dir)
