"""Cluster near-duplicates by the SimHash fingerprints of their word shingles (Charikar, 2002).

Only fingerprints are shuffled, never texts. Fingerprints are deduplicated before indexing, so a
group of duplicates costs the same regardless of size, and document pairs are never generated.
"""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct

from namesieve.llm.batches import to_bytes_list, map_column
from namesieve.llm.documents import (
    DOC_ID,
    IDENTITY_COLUMNS,
    apply_findings,
    identity_exprs,
    text_bytes,
)
from namesieve.llm.gray_index import find_hamming_edges
from namesieve.operators.graph import connected_components
from namesieve.operators.joins import lookup, materialize_with_size
from namesieve.workspace import write_scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_HASH_CHUNK_SIZE = 1 << 15


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed integer) and ``component_id`` for each row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and each
    connected component is labelled with its smallest id. Words are split on ASCII whitespace, with
    A-Z lowercased. All shingles contribute to the fingerprint regardless of text length; a text
    with too few words forms a single shingle, and tied bits are zero. Null texts and texts without
    words have fingerprint zero and are matched like any other. Duplicate rows get the same result,
    and ``component_id`` is null only if all ids in the component are null. Other columns are
    ignored, and empty input returns no rows.
    """
    rows = _with_components(docs, shingle_words, max_distance)
    component_ids = _min_per_duplicate_component(rows, col(DOC_ID), "component_id")
    return lookup(rows, component_ids, "component", "left", rescan=True).select(
        DOC_ID, "fingerprint", coalesce("component_id", DOC_ID).alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component found by `find_near_duplicates`.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by text hash, and
    arbitrarily among exact duplicates.
    """
    rows = _with_components(docs, shingle_words, max_distance)
    representatives = _min_per_duplicate_component(
        rows, struct(*IDENTITY_COLUMNS), "first"
    )
    member_counts = (
        lookup(rows, representatives, "component", rescan=True)
        .groupBy(
            *IDENTITY_COLUMNS,
            (struct(*IDENTITY_COLUMNS) == col("first")).alias("is_first")
        )
        .count()
    )
    duplicates = materialize_with_size(
        member_counts.filter(~col("is_first") | (col("count") > 1)).drop("count")
    )
    unique_docs = apply_findings(docs, duplicates, keep=isnull("is_first"))
    return unique_docs.union(
        apply_findings(docs, duplicates, keep=col("is_first"), once=True)
    )


def _min_per_duplicate_component(
    rows: DataFrame, value: Column, alias: str
) -> DataFrame:
    """Return the minimum `value` for each component with more than one row."""
    groups = rows.groupBy("component").agg(
        F.min(value).alias(alias), count("*").alias("size")
    )
    return groups.filter(col("size") > 1).drop("size")


def _with_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, identity, fingerprint and component (minimum connected fingerprint)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [_compute_simhash(text, shingle_words) for text in to_bytes_list(texts)]
        ]

    texts = docs.select(DOC_ID, *identity_exprs(), text_bytes().alias("content"))
    rows = write_scratch(
        map_column(
            texts,
            col("content"),
            compute_fingerprints,
            "fingerprint long",
            [DOC_ID, *IDENTITY_COLUMNS],
        )
    )
    vertices = write_scratch(rows.select("fingerprint").distinct())
    components = connected_components(
        vertices, find_hamming_edges(vertices, max_distance)
    )
    non_roots = components.filter(col("component") != col("fingerprint"))
    rows = lookup(rows, non_roots, "fingerprint", "left", rescan=True)
    return write_scratch(
        rows.withColumn("component", coalesce("component", "fingerprint"))
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_CHUNK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )
