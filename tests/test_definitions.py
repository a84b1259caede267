"""Every job with a SQL definition returns the same rows and schema as that definition."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from namesieve.definitions import has_sql_definition, load_sql_definition
from namesieve.jobs import discover_jobs
from namesieve.operators import joins
from namesieve.settings import AUTOMATON_BYTES, BROADCAST_BYTES
from tests.odd_rows import make_edge_case_tables
from tests.support import (
    to_multiset,
    final_plan,
    run_sql,
    session_settings,
    write_tables,
)

JOBS = {name: job for name, job in discover_jobs().items() if has_sql_definition(job)}
MAX_CONCURRENT_JOBS = 5


def column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def check(spark, name: str, data_dir: str) -> int:
    expected = run_sql(data_dir, load_sql_definition(JOBS[name]))
    actual = JOBS[name](spark, data_dir).toArrow()
    assert column_types(actual) == column_types(expected)
    assert to_multiset(actual) == to_multiset(expected)
    return len(actual)


@pytest.fixture(scope="module")
def checks(request, spark) -> dict[tuple[str, str], Future]:
    """Run `check` for each selected job and dataset concurrently, as small jobs are mostly idle."""
    selected_tests = request.session.items
    cases = [
        test.callspec.params for test in selected_tests if "checks" in test.fixturenames
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(
                check, spark, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_job_matches_sql_definition(checks, name, tables):
    n_rows = checks[name, tables].result()
    assert n_rows > 0 or tables == "empty_dir"


@pytest.mark.parametrize(
    "name",
    [
        "contains_join",
        "unmatched_keys",
        "sort_pairs",
        "longest_match",
        "validate_master_list",
    ],
)
def test_handles_empty_terms_in_master_list(spark, tmp_path, name):
    tables = make_edge_case_tables()
    tables["master_strain_list"] += ["", ""]
    check(spark, name, write_tables(tmp_path, **tables))


def test_all_jobs_match_sql_definitions_under_memory_limits(
    spark, odd_dir, nothing_fits
):
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {name: pool.submit(check, spark, name, odd_dir) for name in JOBS}
    assert {
        name: error for name, future in futures.items() if (error := future.exception())
    } == {}


@pytest.mark.parametrize("name", ["contains_join", "match_swapped_words"])
def test_uses_bloom_filter_when_terms_exceed_broadcast_limit(
    spark, sample_dir, monkeypatch, name
):
    plans = []
    monkeypatch.setattr(
        joins, "write_scratch", lambda df: plans.append(final_plan(df)) or df
    )
    limits = {BROADCAST_BYTES: "10000", "spark.sql.autoBroadcastJoinThreshold": "1"}
    with session_settings(spark, {AUTOMATON_BYTES: "0", **limits}):
        check(spark, name, sample_dir)
    assert "might_contain" in plans[0]
