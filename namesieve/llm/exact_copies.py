"""Find exact duplicate texts, shuffling only the likely duplicates.

Each input partition counts its text fingerprints in quotient filters, one per fingerprint shard,
and the filters are then merged by shard. A text whose fingerprint occurs once is unique. The rest
are compared byte by byte, so a hash collision costs time but never causes a false match.

All texts are shuffled only when there are too many duplicate fingerprints even for a runtime filter.
"""

import functools
import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from namesieve.llm.batches import to_bytes_list
from namesieve.llm.documents import DOC_ID, text_bytes
from namesieve.llm.quotient_filter import CountingQuotientFilter
from namesieve.operators.joins import (
    Measured,
    lookup,
    materialize_with_size,
    salted_join,
    sparse_lookup,
)
from namesieve.settings import shuffle_partitions
from namesieve.workspace import write_scratch

# Limits task memory while counting: one million fingerprints at Spark's default batch size.
_COUNT_CHUNK_BATCHES = 100

# Limits task memory while merging, which takes on the order of a hundred bytes per fingerprint.
SHARD_ROWS = 1_000_000


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 48) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts of any length are compared byte by byte, with null treated as ''. Exactly one row per
    group is kept: the one with the largest id. Null ids rank lowest and ties are broken
    arbitrarily. Other columns are ignored, and empty input produces empty output.
    """
    if not 1 <= fingerprint_bits <= 63:
        raise ValueError("fingerprints must have 1 to 63 bits")
    fingerprint = shiftrightunsigned(xxhash64(text_bytes()), 64 - fingerprint_bits)
    fingerprinted = docs.select(
        DOC_ID, text_bytes().alias("content"), fingerprint.alias("fingerprint")
    )
    duplicates = find_duplicate_fingerprints(
        fingerprinted.select("fingerprint"), fingerprint_bits
    )
    row_key = struct(DOC_ID, monotonically_increasing_id().alias("number"))
    routed = write_scratch(
        _route_by_fingerprint(fingerprinted, materialize_with_size(duplicates))
        .withColumn("row", row_key)
        .drop(DOC_ID)
    )
    candidates = routed.filter(isnotnull("content"))
    groups = candidates.groupBy("fingerprint", "content").agg(
        F.max("row").alias("keeper"), count("*").alias("group_size")
    )
    verified = salted_join(candidates, groups, ["fingerprint", "content"], "left")
    unique = routed.filter(isnull("content")).withColumns(
        {"keeper": col("row"), "group_size": lit(1)}
    )
    return verified.unionByName(unique).select(
        col("row")[DOC_ID].alias(DOC_ID),
        col("keeper")[DOC_ID].alias("keep_id"),
        "group_size",
        (col("row.number") == col("keeper.number")).alias("kept"),
        "text_sha256",
    )


def find_duplicate_fingerprints(
    fingerprints: DataFrame, bits: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return each duplicated ``fingerprint`` in a single-column DataFrame, with its ``count``.

    A fingerprint is shuffled out of a partition as one remainder and one counter, regardless of its
    frequency. The input is counted first so that no shard gets much more than `shard_rows` distinct
    fingerprints.
    """
    min_shards = math.ceil(fingerprints.count() / shard_rows)
    n_shards = max(min_shards, shuffle_partitions(fingerprints.sparkSession))
    count_partition = functools.partial(_count_partition, bits, n_shards)

    def merge_shard_filters(
        shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        acc = []
        for batch in batches:
            batch_filters = map(
                CountingQuotientFilter.from_bytes, to_bytes_list(batch["filter"])
            )
            acc = [CountingQuotientFilter.merged([*acc, *batch_filters])]
        values, counts = acc[0].entries()
        columns = {
            "fingerprint": values * n_shards + shard_key[0].as_py(),
            "count": counts,
        }
        yield pa.record_batch(columns).filter(counts > 1)

    filters = fingerprints.mapInArrow(count_partition, "shard bigint, filter binary")
    return filters.groupBy("shard").applyInArrow(
        merge_shard_filters, "fingerprint bigint, count bigint"
    )


def _route_by_fingerprint(df: DataFrame, duplicates: Measured) -> DataFrame:
    """Add ``text_sha256`` to each row, keeping the text only if its fingerprint is duplicated."""
    digest = sha2("content", 256).alias("text_sha256")
    if not duplicates.needs_filter:
        candidate_content = when(isnotnull("count"), col("content")).alias("content")
        joined = lookup(df, duplicates, "fingerprint", "left", rescan=True)
        return joined.select(DOC_ID, "fingerprint", digest, candidate_content)
    # Avoid an anti join: Spark would push it below the hash projection and shuffle the full texts.
    digests = df.select(DOC_ID, "fingerprint", digest)
    unique = lookup(digests, duplicates, "fingerprint", "left", rescan=True).filter(
        isnull("count")
    )
    candidates = sparse_lookup(df, duplicates, "fingerprint").select("*", digest)
    return candidates.unionByName(unique, allowMissingColumns=True).drop("count")


def _count_partition(
    bits: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bits_in_shard = ((2**bits - 1) // n_shards).bit_length()
    for chunk in itertools.batched(filter(len, batches), _COUNT_CHUNK_BATCHES):
        values, shards = np.divmod(
            np.concatenate([batch[0] for batch in chunk]), n_shards
        )
        order = np.argsort(shards)
        shards, shard_starts = np.unique(shards[order], return_index=True)
        filters = [
            CountingQuotientFilter.of(
                *np.unique(shard_values, return_counts=True), bits_in_shard
            )
            for shard_values in np.split(values[order], shard_starts[1:])
        ]
        yield pa.record_batch(
            {
                "shard": shards,
                "filter": [shard_filter.to_bytes() for shard_filter in filters],
            }
        )
