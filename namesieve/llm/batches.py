"""Apply Python functions to texts in size-bounded Arrow batches."""

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from namesieve.llm.documents import DOC_ID

# A task's working memory scales with this size or the longest single text, whichever is larger.
SLICE_SIZE = 2 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already configures a size.

    Spark's default suits short rows, but uses hundreds of megabytes of off-heap memory on documents.
    The setting persists for the session, so only jobs should call this, not operators.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_SIZE * 7 // 8)


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so the last column holds about `size` bytes or items per slice."""
    for batch in filter(len, batches):
        column = batch.columns[-1]
        length_fn = (
            pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        )
        slice_ids = np.cumsum(length_fn(column).fill_null(0), dtype=np.int64) // size
        for start, end in itertools.pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(batch)]
        ):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def map_column(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    output_ddl: str,
    keep: Sequence[str] = (DOC_ID,),
) -> DataFrame:
    """Apply `compute` to `source` in batches and return the `keep` columns plus its output columns."""
    computed_schema = StructType.fromDDL(output_ddl)
    schema = StructType([df.schema[name] for name in keep] + computed_schema.fields)
    names = schema.names
    types = [to_arrow_type(field.dataType) for field in computed_schema]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            *passthrough, values = batch.columns
            yield pa.record_batch(
                [*passthrough, *map(pa.array, compute(values), types)], names
            )

    return df.select(*keep, source.alias("_source")).mapInArrow(process_batches, schema)


def cache_per_worker(spark: SparkSession, factory: Callable) -> Callable:
    """Return a getter that calls `factory` once per Python worker and caches the result across tasks."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hash_values(values: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths), dtype=np.int64, out=offsets[1:])
    return offsets


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated bytes of a binary array, which must not contain nulls."""
    values = values.cast(pa.binary())
    if not len(values):
        return np.zeros(1, np.int32), np.zeros(0, np.uint8)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array without copying `data`. Inverse of `flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
