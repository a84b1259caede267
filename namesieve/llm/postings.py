"""A positional inverted index, built and queried using only Spark built-in functions.

The index is a Parquet table with one posting (term, document, position) per word, plus small tables
of term counts and document lengths. Posting lists are fetched by joining on the term. As in a
search engine, the index is partitioned by document, so building it shuffles no postings and
frequent terms are spread across partitions. A search scans the postings twice: first for the
posting lists of each query's rarest terms, then for the words around the resulting candidates.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    asc,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    last,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from namesieve.llm.documents import (
    DOC_ID,
    IDENTITY_COLUMNS,
    identity_exprs,
    text_or_empty,
)
from namesieve.operators.joins import (
    Measured,
    lookup,
    materialize_with_size,
    salted_join,
    sparse_lookup,
)
from namesieve.workspace import write_scratch

QUERY_ID = "query_id"

# Matches runs of a-z, digits and non-ASCII characters. Expects A-Z to be lowercased already.
WORD_PATTERN = r"[a-z0-9\P{ASCII}]+"

_N_FULL_SCAN_LISTS = 2

# Postings near a candidate are fetched in blocks of 2**_BLOCK_BITS words.
_BLOCK_BITS = 6
_BLOCK_KEY = [*IDENTITY_COLUMNS, "block"]


def words(text: Column) -> Column:
    """Tokenize a non-null text into an ordered array of terms."""
    lowercased = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


class PositionalIndex:
    """An index directory containing `postings`, term `counts` and document `lengths`.

    Queries are DataFrames with a unique ``query_id`` and a ``terms`` array as produced by `words`.
    A query with no terms matches nothing. Each match has the ``query_id``, the document's identity
    columns, and the zero-based word positions ``start`` (inclusive) and ``end`` (exclusive).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.postings = spark.read.parquet(f"{path}/postings")
        self.counts = spark.read.parquet(f"{path}/counts")
        self.lengths = spark.read.parquet(f"{path}/lengths")

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PositionalIndex":
        """Index every word into a new directory. Null and empty texts produce no postings."""
        docs.select(*identity_exprs(), text_or_empty().alias("content")).select(
            *IDENTITY_COLUMNS,
            posexplode(words(col("content"))).alias("position", "term"),
        ).write.parquet(f"{path}/postings", compression="zstd")
        postings = docs.sparkSession.read.parquet(f"{path}/postings")
        postings.groupBy("term").count().write.parquet(f"{path}/counts")
        n_words = (F.max("position").cast("bigint") + 1).alias("n_words")
        postings.groupBy(*IDENTITY_COLUMNS).agg(n_words).write.parquet(
            f"{path}/lengths"
        )
        return cls(docs.sparkSession, path)

    def phrase_matches(self, queries: DataFrame) -> DataFrame:
        """Find every occurrence of each query's terms as an exact phrase."""
        terms = self._by_rarity(queries)
        required_postings = _required_phrase_postings(self._rarest_lists(terms), terms)
        return _find_complete_phrases(
            required_postings, self._in_blocks(required_postings)
        )

    def proximity_matches(self, queries: DataFrame, max_span: int) -> DataFrame:
        """Find every span of at most `max_span` words containing all query terms in any order.

        Only minimal spans are returned: shortening one at either end would drop a term.
        """
        return self.matches(queries, max_span)[1]

    def matches(self, queries: DataFrame, max_span: int) -> tuple[DataFrame, DataFrame]:
        """Return both `phrase_matches` and `proximity_matches`, sharing the two scans."""
        terms = self._by_rarity(queries)
        posting_lists = write_scratch(
            _filter_by_proximity(self._rarest_lists(terms), max_span)
        )
        required_postings = _required_phrase_postings(posting_lists, terms)
        anchor = col("position")
        block_ids = sequence(
            _block_id(anchor - max_span + 1), _block_id(anchor + max_span - 1)
        )
        anchors = posting_lists.filter(col("rarity") == 1).select(
            QUERY_ID,
            *IDENTITY_COLUMNS,
            anchor.alias("anchor"),
            explode(block_ids).alias("block"),
        )
        block_keys = required_postings.select(*_BLOCK_KEY).union(
            anchors.select(*_BLOCK_KEY)
        )
        nearby = write_scratch(self._in_blocks(block_keys))
        return _find_complete_phrases(required_postings, nearby), _find_minimal_spans(
            anchors, nearby, queries, max_span
        )

    def _by_rarity(self, queries: DataFrame) -> Measured:
        """Return each query's terms and their ``offset``, ranked by ascending corpus frequency."""
        terms = queries.select(
            QUERY_ID,
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "term"),
        )
        distinct_terms = materialize_with_size(terms.select("term").distinct())
        counts = lookup(self.counts, distinct_terms, "term", "left_semi", rescan=True)
        # Rank repeats of a term last, since they would fetch the same posting list again.
        occurrence = row_number().over(
            Window.partitionBy(QUERY_ID, "term").orderBy("offset")
        )
        rarity_window = Window.partitionBy(QUERY_ID).orderBy("use", "count", "offset")
        with_counts = lookup(terms, counts, "term", "left", rescan=True).repartition(
            QUERY_ID
        )
        ranked = with_counts.withColumn("use", occurrence).withColumn(
            "rarity", row_number().over(rarity_window)
        )
        return materialize_with_size(ranked.drop("count", "use"))

    def _rarest_lists(self, terms: Measured) -> DataFrame:
        """Join each query's rarest terms to their posting lists, one row per posting."""
        rarest_terms = terms.narrowed(
            terms.frame.filter(col("rarity") <= _N_FULL_SCAN_LISTS)
        )
        postings = self.postings
        if not rarest_terms.fits:
            # Pre-filter with a semi join, since even a large benchmark has few distinct terms.
            distinct_terms = materialize_with_size(
                rarest_terms.frame.select("term").distinct()
            )
            postings = write_scratch(
                sparse_lookup(postings, distinct_terms, "term", "left_semi")
            )
        return lookup(postings, rarest_terms, "term", rescan=True)

    def _in_blocks(self, block_keys: DataFrame) -> DataFrame:
        """Fetch the postings in the given document blocks. Hash collisions may add extra rows."""
        block_hash = xxhash64(*_BLOCK_KEY).alias("place")
        postings = self.postings.withColumn("block", _block_id("position")).select(
            "*", block_hash
        )
        required_hashes = materialize_with_size(
            block_keys.select(block_hash).distinct()
        )
        return sparse_lookup(postings, required_hashes, "place", "left_semi").drop(
            "place"
        )


def with_doc_ids(matches: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace the identity columns of each match with the indexed document's ``doc_id``."""
    doc_ids = docs.select(DOC_ID, *identity_exprs()).distinct()
    return lookup(matches, doc_ids, IDENTITY_COLUMNS).drop(*IDENTITY_COLUMNS)


def _block_id(position: Column | str) -> Column:
    return shiftright(position, _BLOCK_BITS)


def _filter_by_proximity(posting_lists: DataFrame, max_span: int) -> DataFrame:
    """Keep postings within phrase or proximity range of one in the query's other posting list."""
    distance_limit = greatest("length", lit(max_span))
    is_near = col("length") == 1
    for order in (asc("position"), desc("position")):
        running_window = Window.partitionBy(QUERY_ID, *IDENTITY_COLUMNS).orderBy(order)
        rarest_position, second_rarest_position = (
            last(when(col("rarity") == rarity, col("position")), True).over(
                running_window
            )
            for rarity in (1, 2)
        )
        is_near |= F.abs(rarest_position - second_rarest_position) < distance_limit
    return (
        posting_lists.drop("term")
        .withColumn("is_near", is_near)
        .filter("is_near")
        .drop("is_near")
    )


def _required_phrase_postings(posting_lists: DataFrame, terms: Measured) -> DataFrame:
    """Return the postings a phrase needs at each ``start`` where its posting lists intersect."""
    # Subtracting the term's query offset gives the same start for all postings of a match.
    starts = posting_lists.withColumn("start", col("position") - col("offset"))
    by_start = starts.filter(col("start") >= 0).groupBy(
        QUERY_ID, *IDENTITY_COLUMNS, "start", "length"
    )
    list_masks = by_start.agg(bit_or(expr("shiftleft(1, rarity)")).alias("lists"))
    intersection = list_masks.filter(
        bit_count("lists") == least("length", lit(_N_FULL_SCAN_LISTS))
    )
    candidates = write_scratch(
        intersection.select(QUERY_ID, *IDENTITY_COLUMNS, "start")
    )
    required_postings = lookup(candidates, terms, QUERY_ID, rescan=True)
    position = col("start") + col("offset")
    return required_postings.withColumns(
        {"position": position, "block": _block_id(position)}
    )


def _find_complete_phrases(
    required_postings: DataFrame, postings: DataFrame
) -> DataFrame:
    matched = salted_join(
        required_postings,
        postings,
        [*IDENTITY_COLUMNS, "position", "term"],
        "left_semi",
    )
    match_counts = matched.groupBy(
        QUERY_ID, *IDENTITY_COLUMNS, "start", "length"
    ).count()
    return match_counts.filter(col("count") == col("length")).select(
        QUERY_ID,
        *IDENTITY_COLUMNS,
        "start",
        (col("start") + col("length")).alias("end"),
    )


def _find_minimal_spans(
    anchors: DataFrame, postings: DataFrame, queries: DataFrame, max_span: int
) -> DataFrame:
    """Find minimal spans covering all query terms around each ``anchor`` (rarest-term posting)."""
    hit = struct("position", "term")
    block_hits = postings.groupBy(*_BLOCK_KEY).agg(collect_set(hit).alias("hits"))
    term_sets = queries.select(QUERY_ID, array_distinct("terms").alias("terms"))

    def is_nearby_query_term(hit: Column) -> Column:
        is_near = F.abs(hit["position"] - col("anchor")) < max_span
        return is_near & array_contains("terms", hit["term"])

    def find_next_position(term: Column) -> Column:
        next_hits = F.filter(
            "hits", lambda h: (h["term"] == term) & (h["position"] >= col("start"))
        )
        return coalesce(get(next_hits, 0)["position"], col("start") + max_span)

    # A span needs one hit per term, so the last size(terms) - 1 hits cannot start one.
    n_starts = size("hits") - size("terms") + 1
    return (
        salted_join(
            lookup(anchors, term_sets, QUERY_ID, rescan=True),
            block_hits,
            _BLOCK_KEY,
            "left",
        )
        .withColumn("hits", F.filter("hits", is_nearby_query_term))
        .groupBy(QUERY_ID, *IDENTITY_COLUMNS, "anchor", "terms")
        .agg(sort_array(flatten(collect_set("hits"))).alias("hits"))
        .filter(n_starts > 0)
        .withColumn(
            "start", explode(F.slice("hits.position", 1, greatest(n_starts, lit(0))))
        )
        .withColumn("end", array_max(transform("terms", find_next_position)) + 1)
        .groupBy(QUERY_ID, *IDENTITY_COLUMNS, "end")
        .agg(
            F.max(when(col("end") - col("start") <= max_span, col("start"))).alias(
                "start"
            )
        )
        .dropna(subset="start")
        .select(QUERY_ID, *IDENTITY_COLUMNS, "start", "end")
    )
