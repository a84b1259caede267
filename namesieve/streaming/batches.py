"""Read Parquet files as a stream and process each micro-batch exactly once."""

import math
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from namesieve.sources.tables import Tables
from namesieve.workspace import new_scratch_path

LISTING_SCHEMA = (
    "listing_id bigint, strain string, store_id bigint, product_id bigint, category string,"
    " price_cents bigint, seen_at timestamp_ntz, loaded_at timestamp_ntz"
)
EDIT_SCHEMA = "edit_id bigint, strain string, edit_kind string, strain_type string, edited_at timestamp_ntz"

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    Without an interval such as '1 minute', the query processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    @classmethod
    def once(cls, spark: SparkSession) -> "Schedule":
        """Return a schedule for one run from the start, with a new checkpoint in scratch space."""
        return cls(new_scratch_path(spark, "stream-checkpoint"))

    def start(
        self, stream: DataFrame, handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Start a query that calls `handler` with each batch and a label stable across retries."""
        # The query ID is stored in the checkpoint, but is only available once the query starts.
        query_id: Future[str] = Future()
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(
                lambda df, batch_id: handler(df, f"{query_id.result()}-{batch_id}")
            )
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
        query_id.set_result(query.id)
        return query


def batch_number(batch_label: str) -> int:
    """Extract the micro-batch ID from a label. IDs start at 0 for each new checkpoint."""
    return int(batch_label.rpartition("-")[2])


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read existing and newly arriving Parquet files in a directory as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_as_stream(
    tables: Tables, table: str, schema: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored Parquet table as a stream of approximately `n_batches` micro-batches.

    A path-based table with enough files is streamed in place. Otherwise its rows are first copied,
    in order, into enough files in scratch space.
    """
    df = tables.read(table)
    path = tables.location(table)
    n_files = len(df.inputFiles())
    if n_files < n_batches or tables.in_catalog:
        path = new_scratch_path(tables.spark, f"{table}-replay")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            path
        )
        n_files = len(tables.spark.read.schema(schema).parquet(path).inputFiles())
    return read_parquet_stream(tables.spark, path, schema, max(n_files // n_batches, 1))
