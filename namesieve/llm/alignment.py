"""Align the output of two tokenizers on the same texts and count token id co-occurrences.

Token boundaries shared by both tokenizers split a text into *groups*, the smallest spans that both
can represent; cross-vocabulary distillation compares these. A *link* is a pair of tokens, one from
A and one from B, whose byte ranges overlap. Corpus-wide link counts give the best matching A id for
each B id, which can be used to transfer embeddings, for example.

Texts are tokenized once and their ids are materialized. After that, only id pair counts are shuffled.
"""

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    array_size,
    arrays_zip,
    col,
    concat,
    element_at,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
    zip_with,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from namesieve.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    map_column,
    lengths_to_offsets,
    cache_per_worker,
    slice_batches,
)
from namesieve.llm.documents import DOC_ID, TEXT, text_or_empty
from namesieve.llm.shared_cuts import find_overlapping_tokens, find_shared_boundaries
from namesieve.llm.tokenizer_pair import TokenizerPair, TokenBatch
from namesieve.operators.joins import (
    Measured,
    lookup,
    materialize_with_size,
    sample_rows,
)
from namesieve.workspace import write_scratch

# Alignment uses on the order of 100 bytes per byte of packed ids, and is fastest within CPU cache.
_ALIGNMENT_BATCH_BYTES = 1 << 17

# Delimiter after each id in the ``groups`` string: empty for the last id, else one of three separators.
_ID_DELIMITERS = ("", ",", "|", ";")
_LAST, _NEXT_ID, _NEXT_SIDE, _NEXT_GROUP = range(len(_ID_DELIMITERS))

_GROUPS_SCHEMA = "n_a long, n_b long, n_groups long, groups string"
_LINKS_SCHEMA = "n_links long, n_best long, count_sum long"


class Alignment:
    """Token alignment of documents between a byte-level BPE (A) and a SentencePiece model (B).

    Both encode the full text with a leading space and no truncation. Special token strings are
    treated as plain text. A text has no tokens if it is null or empty, or if either tokenization
    fails to round-trip, e.g. when it contains B's whitespace marker. Every row is counted and gets
    its own result, regardless of its id. Other columns are ignored. Empty input gives empty output.
    """

    def __init__(self, docs: DataFrame, a_file: str, b_file: str):
        file_contents = (
            Path(a_file).read_text(encoding="utf-8"),
            Path(b_file).read_bytes(),
        )
        tokenizers = TokenizerPair(*file_contents)
        spark = docs.sparkSession
        self._n_ids = max(tokenizers.a.size, tokenizers.b.size)
        self._pair = get_tokenizers = cache_per_worker(
            spark, functools.partial(TokenizerPair, *file_contents)
        )
        get_id_strings = cache_per_worker(
            spark, functools.partial(_build_id_strings, self._n_ids)
        )
        self._describe = functools.partial(_format_groups, get_id_strings)
        prefixed_text = when(text_or_empty() != "", concat(lit(" "), TEXT)).otherwise(
            ""
        )
        tokens = map_column(
            docs,
            prefixed_text.cast("binary"),
            lambda texts: get_tokenizers().encode(texts),
            "a binary, b binary",
        )
        self._tokens = write_scratch(
            tokens.withColumn("row", monotonically_increasing_id())
        )

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``a_ids``, ``b_ids`` and group end offsets.

        ``a_ends`` and ``b_ends`` are token offsets. ``byte_ends`` is in bytes, including the leading space.
        """

        def compute_group_ends(a: TokenBatch, b: TokenBatch) -> list[pa.Array]:
            a_splits, b_splits = find_shared_boundaries(a.ends, b.ends, a.bounds)
            bounds = np.searchsorted(a_splits, a.bounds)
            lists = [(a.bounds, a.ids), (b.bounds, b.ids)]
            for splits in (a_splits, b_splits, a.ends[a_splits]):
                lists.append(
                    (
                        bounds,
                        splits[1:] - np.repeat(splits[bounds[:-1]], np.diff(bounds)),
                    )
                )
            return [
                pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                for offsets, values in lists
            ]

        names = ("a_ids", "b_ids", "a_ends", "b_ends", "byte_ends")
        return self._mapped(
            compute_group_ends,
            ", ".join(f"{name} array<int>" for name in names),
            [DOC_ID],
        )

    def link_counts(self) -> DataFrame:
        """Return each linked (``a_id``, ``b_id``) pair with its ``count`` across all documents.

        ``is_best`` flags the most frequent pair for each ``b_id``, including ties.
        """
        n_ids = self._n_ids

        def count_links(a: TokenBatch, b: TokenBatch) -> list[np.ndarray]:
            pairs, counts = np.unique(_encode_links(a, b, n_ids)[0], return_counts=True)
            return [*np.divmod(pairs, n_ids), counts]

        partial_counts = self._mapped(count_links, "a_id int, b_id int, count long")
        counts = partial_counts.groupBy("a_id", "b_id").agg(
            F.sum("count").alias("count")
        )
        max_count = F.max("count").over(Window.partitionBy("b_id"))
        return counts.withColumn("is_best", col("count") == max_count)

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, groups and link frequency statistics.

        ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are counts. ``groups`` formats the ids as
        ``a1,a2|b1;a3|b2,b3``. ``n_best`` counts links flagged ``is_best`` in `link_counts`, and
        ``count_sum`` sums the corpus counts of the row's links. Rows without tokens get zeros and ''.

        The counts are broadcast if their measured size allows, and are joined otherwise.
        """
        counts = materialize_with_size(self.link_counts())
        n_ids = self._n_ids
        format_groups = self._describe
        if not counts.fits:
            return self._report_by_join(counts)
        table = counts.frame.toArrow().sort_by(
            [("a_id", "ascending"), ("b_id", "ascending")]
        )
        a_ids, b_ids, n_links, is_best = (column.to_numpy() for column in table.columns)
        sc = self._tokens.sparkSession.sparkContext
        broadcast_counts = sc.broadcast(
            (a_ids.astype(np.int64) * n_ids + b_ids, is_best, n_links)
        )

        def build_report(a: TokenBatch, b: TokenBatch) -> list:
            sorted_pairs, *weights = broadcast_counts.value
            pairs, bounds = _encode_links(a, b, n_ids)
            encoded = pc.dictionary_encode(pairs)
            indices = np.searchsorted(sorted_pairs, encoded.dictionary)[
                np.asarray(encoded.indices)
            ]
            sums = (
                np.diff(lengths_to_offsets(weight[indices])[bounds])
                for weight in weights
            )
            return [*format_groups(a, b), np.diff(bounds), *sums]

        return self._mapped(
            build_report, f"{_GROUPS_SCHEMA}, {_LINKS_SCHEMA}", [DOC_ID]
        )

    def _report_by_join(self, counts: Measured) -> DataFrame:
        n_ids = self._n_ids

        def count_pairs_per_row(a: TokenBatch, b: TokenBatch) -> list[pa.Array]:
            pairs, bounds = _encode_links(a, b, n_ids)
            row_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            keys, occurrences = np.unique(
                row_indices * n_ids**2 + pairs, return_counts=True
            )
            offsets = np.searchsorted(keys, np.arange(len(bounds)) * n_ids**2)
            return [
                pa.ListArray.from_arrays(offsets, values)
                for values in (keys % n_ids**2, occurrences)
            ]

        def explode_pair_counts(tokens: DataFrame) -> DataFrame:
            output_ddl = "pair array<long>, uses array<long>"
            pair_counts = self._mapped(count_pairs_per_row, output_ddl, ["row"], tokens)
            return pair_counts.select("row", inline(arrays_zip("pair", "uses")))

        join_key = (col("a_id").cast("long") * n_ids + col("b_id")).alias("pair")
        table = Measured(counts.frame.select(join_key, "count", "is_best"), counts.size)
        sample = explode_pair_counts(sample_rows(self._tokens))
        occurrences = col("uses")
        sums = (
            lookup(explode_pair_counts(self._tokens), table, "pair", sample=sample)
            .groupBy("row")
            .agg(
                F.sum(occurrences).alias("n_links"),
                F.sum(occurrences * col("is_best").cast("int")).alias("n_best"),
                F.sum(occurrences * col("count")).alias("count_sum"),
            )
        )
        sum_columns = sums.columns[1:]
        tokens = self._tokens.join(sums, "row", "left").fillna(0, sum_columns)
        report_df = self._mapped(
            self._describe, _GROUPS_SCHEMA, [DOC_ID, *sum_columns], tokens
        )
        return report_df.select(*report_df.drop(*sum_columns).columns, *sum_columns)

    def _mapped(
        self,
        compute: Callable[[TokenBatch, TokenBatch], Sequence],
        output_ddl: str,
        keep: Sequence[str] = (),
        tokens: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `compute` to each token batch and return the `keep` columns plus its output columns."""
        tokens, get_tokenizers = self._tokens if tokens is None else tokens, self._pair
        computed_schema = StructType.fromDDL(output_ddl)
        schema = StructType(
            [tokens.schema[name] for name in keep] + computed_schema.fields
        )
        names = schema.names
        types = [to_arrow_type(field.dataType) for field in computed_schema]

        def process_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, _ALIGNMENT_BATCH_BYTES):
                *passthrough, a, b = batch.columns
                computed = compute(
                    get_tokenizers().a.unpack(a), get_tokenizers().b.unpack(b)
                )
                yield pa.record_batch(
                    [*passthrough, *map(pa.array, computed, types)], names
                )

        return tokens.select(*keep, "a", "b").mapInArrow(process_batches, schema)


def sum_by_group(values: Column, ends: Column) -> Column:
    """Sum an array of per-token values within each group from `Alignment.groups`.

    `ends` is the matching ``a_ends`` or ``b_ends`` column. Both yield the same number of sums, so two
    models' log-probabilities can be compared element-wise. A text without tokens has no sums, and a
    null value makes its group's sum null. Returns null if `values` is null or has the wrong length.
    """

    def sum_range(start: Column, end: Column) -> Column:
        # Inside a lambda, a slice would copy the whole array for every group.
        indices = sequence(start, end - 1)
        return aggregate(indices, lit(0.0), lambda acc, index: acc + values[index])

    bounds = array_prepend(ends, 0)
    sums = zip_with(F.slice(bounds, 1, array_size(ends)), ends, sum_range)
    return when(array_size(values) == element_at(bounds, -1), sums)


def _encode_links(
    a: TokenBatch, b: TokenBatch, n_ids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's id pair packed into one integer, and the offsets of each text's links."""
    a_indices, b_indices = find_overlapping_tokens(a.ends, b.ends)
    return a.ids[a_indices].astype(np.int64) * n_ids + b.ids[
        b_indices
    ], np.searchsorted(a_indices, a.bounds)


def _format_groups(
    decimals: Callable[[], pa.Array], a: TokenBatch, b: TokenBatch
) -> list:
    """Return each text's token counts, group count and formatted ``groups`` string."""
    a_splits, b_splits = find_shared_boundaries(a.ends, b.ends, a.bounds)
    ids = np.empty(len(a.ids) + len(b.ids), np.int32)
    ids[np.arange(len(a.ids)) + np.repeat(b_splits[:-1], np.diff(a_splits))] = a.ids
    ids[np.arange(len(b.ids)) + np.repeat(a_splits[1:], np.diff(b_splits))] = b.ids
    bounds = a.bounds + b.bounds
    delimiters = np.full(len(ids), _NEXT_ID, np.uint8)
    delimiters[a_splits[1:] + b_splits[:-1] - 1] = _NEXT_SIDE
    delimiters[a_splits[1:] + b_splits[1:] - 1] = _NEXT_GROUP
    delimiters[bounds[bounds > 0] - 1] = _LAST
    offsets, data = flatten_binary_array(
        decimals().take(ids * len(_ID_DELIMITERS) + delimiters)
    )
    n_groups = np.diff(np.searchsorted(a_splits, a.bounds))
    formatted = build_binary_array(offsets[bounds], data).view(pa.string())
    return [np.diff(a.bounds), np.diff(b.bounds), n_groups, formatted]


def _build_id_strings(n_ids: int) -> pa.StringArray:
    return pa.array(
        [f"{id_}{delimiter}" for id_ in range(n_ids) for delimiter in _ID_DELIMITERS]
    )
