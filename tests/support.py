"""Helpers for building tables and comparing results, plus pure-Python reference implementations."""

import itertools
import re
from collections import Counter
from contextlib import contextmanager, suppress
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error

from namesieve.definitions import shared_relations, load_sql_definition
from namesieve.sources import stored
from namesieve.sources.files import Folder

_TEXT = pa.string()
_ID = pa.int64()
_TIME = pa.timestamp("us")
_LISTING = {
    "listing_id": _ID,
    "strain": _TEXT,
    "store_id": _ID,
    "product_id": _ID,
    "category": _TEXT,
    "price_cents": _ID,
    "seen_at": _TIME,
    "loaded_at": _TIME,
}
SCHEMAS = {
    "retail": _LISTING,
    "retail_historical": _LISTING,
    "product": {
        "product_id": _ID,
        "strain": _TEXT,
        "brand": _TEXT,
        "category": _TEXT,
        "description": _TEXT,
        "updated_at": _TIME,
    },
    "master_strain_list": {
        "strain": _TEXT,
        "strain_type": _TEXT,
        "alias_of": _TEXT,
        "added_at": _TIME,
    },
    "strain_matches": {"strain": _TEXT, "master_strain": _TEXT},
    "master_strain_edits": {
        "edit_id": _ID,
        "strain": _TEXT,
        "edit_kind": _TEXT,
        "strain_type": _TEXT,
        "edited_at": _TIME,
    },
    "match_reviews": {
        "review_id": _ID,
        "strain": _TEXT,
        "master_strain": _TEXT,
        "accepted": pa.bool_(),
        "reviewed_at": _TIME,
    },
}


def write_rows(path: Path, table: str, rows) -> None:
    """Write one Parquet file. Each row is a dict, or a strain name with all other columns null."""
    records = [row if isinstance(row, dict) else {"strain": row} for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[table])), path)


def write_tables(folder: Path, **tables) -> str:
    """Write all tables to a directory. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        for table in SCHEMAS
    }


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(query).to_arrow_table()


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a query against the shared relations and return its rows."""
    return list(to_multiset(run_sql(data_dir, shared_relations() + query)).elements())


def run_sql_definition(job, data_dir: str) -> Counter:
    """Run a job's SQL definition and return its rows as a multiset."""
    return to_multiset(run_sql(data_dir, load_sql_definition(job)))


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, Arrow table or list of rows to a multiset of comparable tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_comparable, row)) for row in rows)


def _comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value


def texts(spark, column: str, values) -> DataFrame:
    """Create a DataFrame with a single string column."""
    return spark.createDataFrame(
        pa.table({column: pa.array(list(values), pa.string())})
    )


def inject_write_failure(df: DataFrame) -> DataFrame:
    """Append a row that raises an error, simulating a job that fails mid-write."""
    failing_df = df.sparkSession.range(1).select(
        *[
            raise_error("stopped").cast(field.dataType).alias(field.name)
            for field in df.schema
        ]
    )
    return df.unionByName(failing_df)


@contextmanager
def stopped_at_write(number: int):
    """Inject a failure into the n-th write to a stored table and assert that the block raises."""
    original_write = stored.write_aside
    call_counter = itertools.count(1)

    def fail_nth_write(df, *args):
        original_write(
            inject_write_failure(df) if next(call_counter) == number else df, *args
        )

    with patch.object(stored, "write_aside", fail_nth_write), pytest.raises(
        Exception, match="stopped"
    ):
        yield


@contextmanager
def stopped_at_rename(number: int):
    """Interrupt the block just before its n-th file or directory rename, if it is reached."""
    original_rename = Folder.rename
    call_counter = itertools.count(1)

    def fail_nth_rename(source, target):
        if next(call_counter) == number:
            raise InterruptedError
        original_rename(source, target)

    with patch.object(Folder, "rename", fail_nth_rename), suppress(InterruptedError):
        yield


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def normalize_name(name: str) -> str:
    return re.sub("[^a-z0-9]", "", name.lower())


def extract_trigrams(text: str) -> set[str]:
    return {text[start : start + 3] for start in range(len(text) - 2)}


def edit_distance(a: str, b: str, anywhere_in_b: bool = False) -> int:
    """Return the Levenshtein distance from `a` to `b`, or to the closest substring of `b`."""
    prev_row = [0 if anywhere_in_b else j for j in range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (x != y)))
        prev_row = row
    return min(prev_row) if anywhere_in_b else prev_row[-1]


def random_texts(
    rng, count: int, alphabet: str, min_length: int, max_length: int
) -> list[str]:
    """Generate distinct random strings. A small alphabet yields overlaps and near matches."""
    lengths = (rng.randint(min_length, max_length) for _ in range(count))
    return sorted({"".join(rng.choices(alphabet, k=length)) for length in lengths})
