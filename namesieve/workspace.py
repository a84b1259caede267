"""Durable scratch space in the folder that the cluster shares, ``spark.checkpoint.dir``.

Intermediate results kept here survive the loss of any executor.
"""

import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SINGLE_PROCESS_MASTER = re.compile(r"local(\[.*\])?")

Totals = dict[str, int]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, setting it on first use.

    Falls back to a temporary directory only if none is configured and Spark runs in local mode.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if not configured_dir and not _SINGLE_PROCESS_MASTER.fullmatch(sc.master):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="namesieve-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that it is computed once and all consumers read the same rows."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_ids(frame: DataFrame, id_column: str) -> DataFrame:
    """Like `materialize`, adding a surrogate key that can be shuffled instead of the full row."""
    return materialize(frame.withColumn(id_column, monotonically_increasing_id()))


def materialize_with_totals(
    frame: DataFrame, **totals: Column
) -> tuple[DataFrame, Totals]:
    """Like `materialize`, also computing the given counts and sums in the same pass."""
    return _store_with_totals(materialize, frame, totals)


def write_scratch(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    Use this to truncate lineage in iterative jobs. A checkpoint would inherit the size estimate of
    its upstream joins, which is squared on every iteration until query planning stalls.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "scratch")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def write_scratch_with_totals(
    frame: DataFrame, **totals: Column
) -> tuple[DataFrame, Totals]:
    """Like `write_scratch`, also computing the given counts and sums in the same pass."""
    return _store_with_totals(write_scratch, frame, totals)


def write_bucketed(
    spark: SparkSession, writer: DataFrameWriter, path: str
) -> DataFrame:
    """Write bucketed Parquet to a new directory and read it back with its bucketing preserved.

    Spark only buckets catalog tables, so the path is an external table for the duration of the call.
    """
    table_name = f"namesieve_{uuid.uuid4().hex}"
    writer.saveAsTable(table_name, "parquet", path=path)
    bucketed_df = spark.table(table_name)
    spark.sql("DROP TABLE IDENTIFIER(?)", [table_name])
    return bucketed_df


def _store_with_totals(
    store_fn: Callable[[DataFrame], DataFrame],
    frame: DataFrame,
    totals: dict[str, Column],
) -> tuple[DataFrame, Totals]:
    # Observe the totals in the stage that writes the rows, so retried tasks are counted only once.
    observation = Observation()
    df = store_fn(
        frame.observe(observation, *[expr.alias(name) for name, expr in totals.items()])
    )
    return df, {name: value or 0 for name, value in observation.get.items()}
