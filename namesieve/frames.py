"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def prefix_columns(df: DataFrame, prefix: str, *exclude: str) -> DataFrame:
    """Rename columns not in `exclude` to ``<prefix>_<name>`` to avoid name collisions."""
    names = [name if name in exclude else f"{prefix}_{name}" for name in df.columns]
    return df.toDF(*names)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it requires no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(pa.table(dict(zip(schema.names, zip(*rows)))), schema)
