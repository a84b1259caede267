"""Fixtures for the corpus operators."""

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import odd_rows


@pytest.fixture(params=[odd_rows, list], ids=["odd rows", "no rows"])
def rows(request):
    """Run a test once with edge-case documents and once with empty input."""
    return request.param()


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_labels(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture
def sample_sql(sample_dir):
    """Yield a function that runs a SQL query against the sample tables in DuckDB."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        yield lambda query: connection.sql(query).to_arrow_table()
