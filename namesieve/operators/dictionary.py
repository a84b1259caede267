"""Substring join: match each text with every term it contains.

Matching is literal and one-way. It ignores word boundaries, does not support wildcards, and
includes terms nested inside other terms.
"""

from importlib.util import find_spec

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_and,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    octet_length,
    size,
    when,
)

from namesieve.columns import KEY, NO_MATCH, TERM
from namesieve.frames import create_small_df
from namesieve.functions.hits import (
    HITS,
    TERMS,
    distinct_terms,
    longest_term,
    terms_or_no_match,
)
from namesieve.operators.joins import Measured, lookup, total_bytes
from namesieve.operators.term_search import AutomatonSearch, EmptySearch, JoinSearch
from namesieve.settings import automaton_limit


def get_valid_terms(entries: DataFrame) -> DataFrame:
    """Return the distinct non-null, non-empty terms of a list, without normalizing them."""
    return entries.select(TERM).filter(col(TERM) != "").distinct()


def get_first_listed_times(entries: DataFrame) -> DataFrame:
    """Return each term's earliest ``added_at`` as ``listed_at``, or null if any value is null."""
    all_timestamped = bool_and(isnotnull("added_at"))
    return entries.groupBy(TERM).agg(
        when(all_timestamped, F.min("added_at")).alias("listed_at")
    )


def _total_term_bytes() -> Column:
    return coalesce(F.sum(octet_length(TERM)), lit(0))


class Dictionary:
    """Substring matcher for the distinct non-empty terms in a DataFrame's ``master_strain`` column.

    The total size of the terms is computed unless the caller passes `text_bytes`. If it is within
    `settings.automaton_limit` and ``pyahocorasick`` is installed, texts are scanned map-side;
    otherwise the search runs as joins, with identical results. Every method preserves the input's
    other columns and duplicate rows.
    """

    def __init__(self, entries: DataFrame, text_bytes: int | None = None):
        terms = entries.select(TERM).filter(col(TERM) != "")
        if text_bytes is None:
            text_bytes = terms.agg(_total_term_bytes()).first()[0]
        if not text_bytes:
            self.search = EmptySearch()
        elif text_bytes <= automaton_limit(terms.sparkSession) and find_spec(
            "ahocorasick"
        ):
            self.search = AutomatonSearch(terms)
        else:
            self.search = JoinSearch(terms)

    def with_hits(self, df: DataFrame, text: str = KEY) -> DataFrame:
        """Add ``hits``, every (start, term) occurrence in the row's text, in no fixed order."""
        return self.search.with_hits(df, text)

    def with_terms(self, df: DataFrame, text: str = KEY) -> DataFrame:
        """Add ``terms``, the array of distinct terms that the row's text contains."""
        return (
            self.with_hits(df, text).withColumn(TERMS, distinct_terms(HITS)).drop(HITS)
        )

    def with_longest(self, df: DataFrame, text: str = KEY) -> DataFrame:
        """Add the longest matching term (earliest on ties), or the no-match sentinel if none."""
        return self.with_hits(df, text).withColumn(TERM, longest_term(HITS)).drop(HITS)

    def with_matched(self, df: DataFrame, text: str = KEY) -> DataFrame:
        """Add ``matched``, whether the row's text contains any term."""
        return self.with_hits(df, text).withColumn("matched", size(HITS) > 0).drop(HITS)

    def matches(self, df: DataFrame, text: str = KEY) -> DataFrame:
        """Inner join: return each row once per term that its text contains."""
        return self.exploded(df, distinct_terms(HITS), text)

    def mapping(self, df: DataFrame, text: str = KEY) -> DataFrame:
        """Left join: like `matches`, with the no-match sentinel for unmatched rows."""
        return self.exploded(df, terms_or_no_match(col(HITS)["term"]), text)

    def exploded(self, df: DataFrame, terms: Column, text: str = KEY) -> DataFrame:
        """Explode each row on `terms`, an array expression over the row's ``hits``."""
        # Exploding a named column would make Spark evaluate it twice more for an inferred filter.
        return self.with_hits(df, text).withColumn(TERM, explode(terms)).drop(HITS)

    def unmatched(self, df: DataFrame, text: str = KEY) -> DataFrame:
        """Anti join: return the rows whose text contains no term."""
        return self.with_matched(df, text).filter(~col("matched")).drop("matched")


class EntryList:
    """Matches the raw *rows* of a master list against distinct keys.

    Unlike in a `Dictionary`, duplicate entries produce duplicate matches, an empty term matches
    every key, and the list's other columns are passed through. A null term matches nothing.
    """

    def __init__(self, entries: DataFrame):
        entries = entries.filter(isnotnull(TERM))
        size_bytes, text_bytes, n_empty = entries.agg(
            total_bytes(entries), _total_term_bytes(), count_if(col(TERM) == "")
        ).first()
        self._dictionary = Dictionary(entries, text_bytes)
        self._matches_everything = n_empty > 0
        if not self._matches_everything:
            # A sentinel row allows an inner join, whose partitions can be split on both sides.
            sentinel_df = create_small_df(
                entries.sparkSession, [(NO_MATCH,)], f"{TERM} string"
            )
            entries = entries.unionByName(sentinel_df, allowMissingColumns=True)
        self._entries = Measured(entries, size_bytes)

    def matches(self, keys: DataFrame) -> DataFrame:
        """Inner join: return one row per (key, entry) pair where the key contains the term."""
        return self._joined(keys, distinct_terms(HITS))

    def mapping(self, keys: DataFrame) -> DataFrame:
        """Left join: like `matches`, with the no-match sentinel for unmatched keys."""
        return self._joined(keys, terms_or_no_match(col(HITS)["term"]))

    def unmatched(self, keys: DataFrame) -> DataFrame:
        """Anti join: return the keys that contain no term, each with the no-match sentinel."""
        unmatched_df = (
            keys.limit(0)
            if self._matches_everything
            else self._dictionary.unmatched(keys)
        )
        return unmatched_df.select(KEY, lit(NO_MATCH).alias(TERM))

    def _joined(self, keys: DataFrame, terms: Column) -> DataFrame:
        if self._matches_everything:
            terms = array_append(distinct_terms(HITS), "")
        pairs = self._dictionary.exploded(keys.select(KEY), terms)
        return lookup(pairs, self._entries, TERM).select(
            KEY, *self._entries.frame.columns
        )
