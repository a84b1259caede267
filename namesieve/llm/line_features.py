"""Hashed unigram and bigram counts, computed once per distinct line in a corpus.

A *feature* is a unigram or a space-separated bigram, and its *bucket* is its CRC-32 modulo the
number of buckets. Line breaks separate words, so a text's features are those of its lines plus one
cross-line bigram (the ``seam`` column) between each non-empty line and the next. For the same
reason, a very long line can be wrapped at any word boundary without changing the counts.
"""

import hashlib
import itertools
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    inline,
    monotonically_increasing_id,
    zeroifnull,
)

from namesieve.frames import create_small_df
from namesieve.llm.batches import (
    to_bytes_list,
    build_binary_array,
    flatten_binary_array,
    map_column,
    lengths_to_offsets,
    slice_batches,
)
from namesieve.llm.documents import DOC_ID, text_bytes
from namesieve.operators.joins import salted_join
from namesieve.workspace import write_scratch

# Limits the size of the collected and broadcast data, which is one value per bucket.
MAX_BUCKETS = 1 << 20

# Longer lines are wrapped, because hashing a line takes about 20 times its size in memory.
LINE_BYTES = 1 << 18

# Lowercases A-Z and replaces non-alphanumeric ASCII characters, except newlines, with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or b == 10 or chr(b).isalnum() else 32 for b in range(256)
).lower()


class LineFeatures:
    """A corpus stored as distinct lines with their feature buckets, plus each line's occurrences.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null text
    has no words. Each row is a separate document, regardless of its id. To handle skew, such as one
    line making up a third of the corpus, counts are aggregated before the shuffle and the join on
    lines is salted.
    """

    def __init__(self, docs: DataFrame, n_buckets: int, keep: Sequence[str] = ()):
        if not 0 < n_buckets <= MAX_BUCKETS:
            raise ValueError(f"the number of buckets must be from 1 to {MAX_BUCKETS}")
        self._n_buckets = n_buckets
        self._type = np.min_scalar_type(n_buckets - 1)
        self._keep = [DOC_ID, *keep]
        self._lines = write_scratch(self._distinct_lines(docs))
        self._places = write_scratch(self._line_places(docs))

    def bucket_counts(self) -> np.ndarray:
        """Return the feature count per bucket across the whole corpus."""
        n_buckets = self._n_buckets
        bucket_dtype = self._type

        def count_buckets(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(n_buckets, np.int64)
            for batch in slice_batches(batches):
                offsets, buckets = _unpack_buckets(batch["buckets"], bucket_dtype)
                np.add.at(
                    counts,
                    buckets,
                    np.repeat(batch["count"].to_numpy(), np.diff(offsets)),
                )
            nonzero_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                [nonzero_buckets, counts[nonzero_buckets]], ["bucket", "count"]
            )

        lines = self._lines.select("count", "buckets")
        within_line_counts = lines.mapInArrow(count_buckets, "bucket long, count long")
        cross_line_counts = self._places.dropna(subset="seam").groupBy("seam").count()
        totals = (
            within_line_counts.union(cross_line_counts)
            .groupBy("bucket")
            .sum("count")
            .toArrow()
        )
        counts = np.zeros(n_buckets, np.int64)
        counts[totals[0].to_numpy()] = totals[1].to_numpy()
        return counts

    def sums(self, weights: np.ndarray) -> DataFrame:
        """Sum the per-bucket integer `weights` over each row's features.

        Returns the id, the `keep` columns, ``n_features`` and the sum as ``total``.
        """
        bucket_dtype = self._type
        spark = self._lines.sparkSession

        def sum_line_weights(packed: pa.Array) -> list[np.ndarray]:
            offsets, buckets = _unpack_buckets(packed, bucket_dtype)
            return [
                np.diff(offsets),
                np.diff(lengths_to_offsets(weights[buckets])[offsets]),
            ]

        line_sums = map_column(
            self._lines,
            col("buckets"),
            sum_line_weights,
            "size long, sum long",
            ["line"],
        )
        cross_line_weights = create_small_df(
            spark, enumerate(weights.tolist()), "seam long, seam_value long"
        )
        occurrences = salted_join(self._places, line_sums, ["line"], "left")
        doc_sums = (
            occurrences.join(broadcast(cross_line_weights), "seam", "left")
            .groupBy("row", *self._keep)
            .agg(
                (zeroifnull(F.sum("size")) + count("seam")).alias("n_features"),
                (zeroifnull(F.sum("sum")) + zeroifnull(F.sum("seam_value"))).alias(
                    "total"
                ),
            )
        )
        return doc_sums.drop("row")

    def _distinct_lines(self, docs: DataFrame) -> DataFrame:
        """Return each distinct line's ``count``, hash (``line``) and packed ``buckets``."""
        n_buckets = self._n_buckets
        bucket_dtype = self._type

        def split_lines(texts: pa.Array) -> list[list]:
            return [list(map(_normalize_lines, to_bytes_list(texts)))]

        def featurize_lines(texts: pa.Array) -> list:
            lines = to_bytes_list(texts)
            feature_hashes = list(map(_hash_line_features, lines))
            buckets = (
                np.fromiter(itertools.chain.from_iterable(feature_hashes), np.uint32)
                % n_buckets
            )
            offsets = (
                lengths_to_offsets(list(map(len, feature_hashes)))
                * bucket_dtype.itemsize
            )
            return [
                list(map(_hash_line, lines)),
                build_binary_array(offsets, buckets.astype(bucket_dtype)),
            ]

        lines = map_column(
            docs, text_bytes(), split_lines, "lines array<binary>", keep=()
        )
        line_counts = (
            lines.select(explode("lines").alias("content")).groupBy("content").count()
        )
        schema = "line binary, buckets binary"
        return map_column(
            line_counts, col("content"), featurize_lines, schema, ["count"]
        )

    def _line_places(self, docs: DataFrame) -> DataFrame:
        """Return each line occurrence's ``row``, hash and preceding cross-line bucket (``seam``).

        A row with no words is retained, with a null hash and bucket.
        """
        n_buckets = self._n_buckets

        def hash_lines_and_bigrams(texts: pa.Array) -> list[list]:
            lines_per_doc = list(map(_normalize_lines, to_bytes_list(texts)))
            cross_line_buckets = [
                [None] + [crc % n_buckets for crc in _hash_cross_line_bigrams(lines)]
                for lines in lines_per_doc
            ]
            return [
                [list(map(_hash_line, lines)) for lines in lines_per_doc],
                cross_line_buckets,
            ]

        schema = "line array<binary>, seam array<long>"
        hashed_docs = map_column(
            docs, text_bytes(), hash_lines_and_bigrams, schema, self._keep
        )
        indexed_docs = hashed_docs.withColumn("row", monotonically_increasing_id())
        return indexed_docs.select(
            "row", *self._keep, inline(arrays_zip("line", "seam"))
        )


def _normalize_lines(text: bytes) -> list[bytes]:
    lines = text.translate(_NORMALIZATION_TABLE).split(b"\n")
    if len(text) > LINE_BYTES:
        lines = itertools.chain.from_iterable(map(_wrap_line, lines))
    return list(filter(None, map(bytes.strip, lines)))


def _wrap_line(line: bytes) -> Iterator[bytes]:
    start = 0
    while (end := line.find(b" ", start + LINE_BYTES)) >= 0:
        yield line[start:end]
        start = end
    yield line[start:]


def _hash_line(line: bytes) -> bytes:
    return hashlib.sha256(line).digest()[:16]


def _hash_line_features(line: bytes) -> list[int]:
    """Return the CRC of each feature in a line. A bigram's CRC is seeded with its first word's."""
    words = line.split()
    unigram_hashes = list(map(zlib.crc32, words))
    prefix_hashes = map(zlib.crc32, itertools.repeat(b" "), unigram_hashes)
    return unigram_hashes + list(map(zlib.crc32, words[1:], prefix_hashes))


def _hash_cross_line_bigrams(lines: list[bytes]) -> Iterator[int]:
    for prev_line, next_line in itertools.pairwise(lines):
        yield zlib.crc32(
            prev_line.rpartition(b" ")[2] + b" " + next_line.partition(b" ")[0]
        )


def _unpack_buckets(
    packed: pa.Array, bucket_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    offsets, data = flatten_binary_array(packed)
    return offsets // bucket_dtype.itemsize, data.view(bucket_dtype)
