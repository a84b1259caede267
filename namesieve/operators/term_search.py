"""Two exact multi-pattern search strategies that find every occurrence of each term in each text.

Neither compares every text with every term: the cost is proportional to the total text length plus
the number of occurrences. Both operate on UTF-8 bytes, where substring matching is equivalent to
matching on characters. `namesieve.operators.dictionary` selects the strategy.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from namesieve.columns import TERM
from namesieve.frames import union_all
from namesieve.functions.hits import HITS, HITS_TYPE
from namesieve.functions.kernels import index_terms, scan
from namesieve.functions.text import fingerprint
from namesieve.operators.joins import (
    Measured,
    min_row_bytes,
    lookup,
    salted_join,
    compute_salts_from_counts,
    sparse_lookup,
    repartition_evenly,
)
from namesieve.workspace import materialize_with_totals, write_scratch

# Minimum term length of each `JoinSearch` tier. Short terms are rare, so the tiers whose anchors
# match at most of a text's offsets stay small enough to broadcast.
_TIER_STARTS = (1, 4, 8, 64)


class AutomatonSearch:
    """Map-side term search that requires no shuffle.

    A size-bounded Aho-Corasick automaton matches the shortest terms, and compact hash tables match
    the rest. Both are broadcast to every Python worker, so the caller must check their size first.
    """

    def __init__(self, terms: DataFrame):
        # Broadcast only flat arrays. Each worker builds the automaton once and caches it.
        sc = terms.sparkSession.sparkContext
        broadcast_index = sc.broadcast(index_terms(terms.toArrow()[TERM].unique()))

        @arrow_udf(HITS_TYPE)
        def find_terms(texts: pa.Array) -> pa.Array:
            return scan(texts, broadcast_index.value)

        # Mark the UDF nondeterministic so the optimizer doesn't inline it into downstream filters.
        self._find_terms = find_terms.asNondeterministic()

    def with_hits(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add a column with the term hits found in `text_col`."""
        content = coalesce(text_col, lit("")).cast("binary")
        return df.withColumn(HITS, self._find_terms(content))


class JoinSearch:
    """Term search that uses only equi-joins and scales to any number of terms.

    Each text offset is joined to the terms' *anchors* (short byte prefixes). An anchor maps to the
    lengths of the terms with that prefix rather than to the terms themselves, and substrings of
    those lengths are then joined to the terms. This avoids join fan-out even when millions of terms
    and texts share a prefix.
    """

    def __init__(self, terms: DataFrame):
        terms = terms.distinct().select(col(TERM).cast("binary").alias("term"))
        length = F.length("term")
        tier = greatest(*[when(length >= start, start) for start in _TIER_STARTS])
        tier_aggs = {}
        for start in _TIER_STARTS:
            lengths = when(tier == start, length)
            tier_aggs[f"from{start}"] = array(
                F.min(lengths), F.max(lengths), count(lengths)
            )
        terms, totals = materialize_with_totals(terms, **tier_aggs)

        # Search the tiers that can be broadcast together in one pass, and the rest in a second.
        small_tiers, large_tiers = [], []
        for tier in (_Tier(*stats) for stats in totals.values() if stats[-1]):
            (
                small_tiers
                if _filter_terms_by_tier(terms, [*small_tiers, tier]).fits
                else large_tiers
            ).append(tier)
        self._passes = [
            _SearchPass(_filter_terms_by_tier(terms, tiers), tiers)
            for tiers in (small_tiers, large_tiers)
            if tiers
        ]

    def with_hits(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add a column with the term hits found in `text_col`.

        Only distinct texts are materialized and searched. The input is recomputed to join the hits
        back, and the exact count of each text determines which join keys need salting.
        """
        text_counts = df.groupBy(
            coalesce(text_col, lit("")).cast("binary").alias("content")
        ).count()
        texts, totals = materialize_with_totals(
            repartition_evenly(text_counts).withColumn(
                "_text_id", fingerprint("content")
            ),
            n_rows=F.sum("count"),
            n_repeated=count_if(col("count") > 1),
        )
        occurrences = union_all(
            search_pass.occurrences(texts) for search_pass in self._passes
        )
        hit = struct("start", col("term").cast("string").alias("term"))
        hits = occurrences.groupBy("_text_id").agg(collect_list(hit).alias(HITS))
        keyed_df = df.withColumn("_text_id", fingerprint(coalesce(text_col, lit(""))))
        on = ["_text_id"]
        salts = (
            compute_salts_from_counts(texts, on, totals["n_rows"])
            if totals["n_repeated"]
            else {}
        )
        joined = salted_join(keyed_df, hits, on, "left", left_salts=salts).drop(*on)
        return joined.withColumn(HITS, coalesce(HITS, array().cast(HITS_TYPE)))


class _Tier(NamedTuple):
    """A range of term lengths. The anchor width is the byte length of the shortest term."""

    shortest: int
    longest: int
    n_terms: int


def _anchor_width(tiers: list[_Tier]) -> Column:
    """Return a term's anchor width, or null if the term is not in any of the tiers."""
    length = F.length("term")
    return coalesce(*[when(length.between(low, high), low) for low, high, _ in tiers])


def _filter_terms_by_tier(terms: DataFrame, tiers: list[_Tier]) -> Measured:
    size = sum(tier.n_terms * (min_row_bytes(2) + tier.longest) for tier in tiers)
    return Measured(terms.filter(_anchor_width(tiers).isNotNull()), size)


class _SearchPass:
    """A single pass over all texts that searches for the terms in one or more tiers."""

    def __init__(self, terms: Measured, tiers: list[_Tier]):
        anchor = xxhash64(substring("term", 1, _anchor_width(tiers))).alias("anchor")
        anchors = terms.frame.groupBy(anchor).agg(
            collect_set(F.length("term")).alias("lengths")
        )
        self._terms = terms
        self._anchors = terms.narrowed(anchors)
        self._tiers = tiers

    def occurrences(self, texts: DataFrame) -> DataFrame:
        """Return (text id, start, term) for each term occurrence in the ``content`` column."""
        start_pos, (min_len, max_len) = col("start") + 1, (
            col("tier")[i] for i in range(2)
        )
        offsets = (
            texts.withColumn("start", explode(sequence(lit(0), F.length("content"))))
            .withColumn("tier", explode(lit([list(tier[:2]) for tier in self._tiers])))
            .filter(col("start") + min_len <= F.length("content"))
            .select(
                "_text_id",
                "content",
                "start",
                min_len.alias("width"),
                max_len.alias("reach"),
            )
        )
        if self._anchors.needs_filter:
            # Parquet dictionary-encodes the repeated text, so each offset takes only a few bytes.
            offsets = write_scratch(offsets)
        windows = offsets.select(
            "_text_id",
            "start",
            xxhash64(substring("content", start_pos, "width")).alias("anchor"),
            substring("content", start_pos, "reach").alias("window"),
        )
        candidates = (
            sparse_lookup(windows, self._anchors, "anchor")
            .withColumn("length", explode("lengths"))
            .filter(col("length") <= F.length("window"))
            .select("_text_id", "start", substring("window", 1, "length").alias("term"))
        )
        is_cheap_to_recompute = self._anchors.fits or self._anchors.needs_filter
        return lookup(
            candidates, self._terms, "term", "left_semi", rescan=is_cheap_to_recompute
        )


class EmptySearch:
    """No-op search for an empty term list."""

    def with_hits(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add an empty array of hits to each row."""
        return df.withColumn(HITS, array().cast(HITS_TYPE))
