"""Column expressions over a text's *hits*: an array of (start, term), one per term occurrence.

``start`` is a zero-based byte offset, which for keys equals the character offset. The array's size
is bounded by the length of its text, so none of these expressions needs a shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    call_function,
    coalesce,
    concat,
    exists,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from namesieve.columns import NO_MATCH
from namesieve.functions.text import ColumnOrName, as_column

# Column names for a text's hits, its distinct terms and its `word_boundaries` mask.
HITS = "hits"
TERMS = "terms"
EDGES = "edges"

HITS_TYPE = "array<struct<start:int,term:string>>"

_SEGMENTS_TYPE = "array<struct<pos:bigint,piece:string,is_term:boolean>>"


def distinct_terms(hits: ColumnOrName) -> Column:
    """Return the distinct matched terms."""
    return array_distinct(as_column(hits)["term"])


def terms_or_no_match(terms: ColumnOrName) -> Column:
    """Return the distinct terms, or an array containing only `NO_MATCH` if there are none."""
    return when(size(terms) > 0, array_distinct(terms)).otherwise(array(lit(NO_MATCH)))


def longest_term(hits: ColumnOrName) -> Column:
    """Return the longest term, breaking ties by earliest offset, or `NO_MATCH` if there is none."""
    sort_keys = transform(
        hits, lambda hit: struct(-length(hit.term), hit.start, hit.term.alias("term"))
    )
    return coalesce(array_min(sort_keys)["term"], lit(NO_MATCH))


def term_start_offsets(hits: ColumnOrName, term: ColumnOrName) -> Column:
    """Return the start offset of each occurrence of `term`."""
    return F.filter(hits, lambda hit: hit.term == as_column(term))["start"]


def hit_end_offset(hit: Column) -> Column:
    """Return the exclusive end offset of a hit."""
    return hit.start + octet_length(hit.term)


def encloses(outer: Column, inner: Column) -> Column:
    """Check whether the `inner` hit is contained in a longer `outer` hit."""
    is_contained = (outer.start <= inner.start) & (
        hit_end_offset(inner) <= hit_end_offset(outer)
    )
    return is_contained & (outer.term != inner.term)


def covers_offset(hits: ColumnOrName, offset: Column) -> Column:
    """Check whether an offset falls within any hit."""
    return exists(
        hits, lambda hit: (hit.start <= offset) & (offset < hit_end_offset(hit))
    )


def is_outermost(term: ColumnOrName, terms: ColumnOrName) -> Column:
    """Check that `term` is not a substring of any other term in `terms`."""
    term = as_column(term)
    return ~exists(terms, lambda other: (other != term) & other.contains(term))


def word_boundaries(normalized_text: ColumnOrName) -> Column:
    """Build a byte mask over the concatenated words, with '|' at each word start and at the end."""
    mask = regexp_replace(concat(lit(" "), normalized_text, lit(" .")), " .", "|")
    return mask.cast("binary")


def is_word_boundary(boundaries: ColumnOrName, offset: Column) -> Column:
    """Check whether an offset is marked in the `word_boundaries` mask."""
    return substring(boundaries, offset + 1, 1) == lit(b"|")


def filter_whole_word_hits(hits: ColumnOrName, boundaries: ColumnOrName) -> Column:
    """Keep hits that both start and end on a boundary in the `word_boundaries` mask."""
    return F.filter(
        hits,
        lambda hit: is_word_boundary(boundaries, hit.start)
        & is_word_boundary(boundaries, hit_end_offset(hit)),
    )


def word_start_offset(boundaries: ColumnOrName, word_index: Column) -> Column:
    """Return the start offset of the word at the given zero-based index."""
    mask = as_column(boundaries).cast("string")
    return length(call_function("substring_index", mask, lit("|"), word_index + 1))


def count_words_before(boundaries: ColumnOrName, offset: Column) -> Column:
    """Count the words that start before an offset."""
    return regexp_count(substring(boundaries, 1, offset).cast("string"), lit(r"\|"))


def segment_key(key: ColumnOrName, hits: ColumnOrName) -> Column:
    """Split a key into terms and unmatched gaps using greedy leftmost-longest matching.

    Returns an array of (pos, piece, is_term) whose pieces concatenate to the key.
    """

    def make_segment(pos: Column, text: Column, is_term: bool) -> Column:
        return struct(
            pos.cast("bigint").alias("pos"),
            text.alias("piece"),
            lit(is_term).alias("is_term"),
        )

    def make_gap(start: Column, end: Column) -> Column:
        return make_segment(start, substring(key, start + 1, end - start), False)

    def merge_hit(acc: Column, hit: Column) -> Column:
        new_segments = array(
            make_gap(acc.end, hit.start), make_segment(hit.start, hit.term, True)
        )
        next_acc = struct(
            hit_end_offset(hit).alias("end"),
            concat(acc.pieces, new_segments).alias("pieces"),
        )
        return when(hit.start >= acc.end, next_acc).otherwise(acc)

    def finalize(acc: Column) -> Column:
        segments = concat(acc.pieces, array(make_gap(acc.end, length(key))))
        return F.filter(segments, lambda segment: segment.piece != "")

    def to_sort_key(hit: Column) -> Column:
        return struct(
            hit.start.alias("start"), -length(hit.term), hit.term.alias("term")
        )

    initial_acc = struct(
        lit(0).alias("end"), array().cast(_SEGMENTS_TYPE).alias("pieces")
    )
    return aggregate(
        sort_array(transform(hits, to_sort_key)), initial_acc, merge_hit, finalize
    )
