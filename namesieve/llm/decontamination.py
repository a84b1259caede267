"""Find the passages of benchmark items in training documents, with built-in functions alone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
)

from namesieve.llm.documents import (
    DOC_ID,
    IDENTITY_COLUMNS,
    apply_findings,
    identity_exprs,
    text_or_empty,
)
from namesieve.llm.postings import QUERY_ID, PositionalIndex, words
from namesieve.operators.joins import lookup, salted_join
from namesieve.workspace import new_scratch_path, write_scratch

WINDOW_WORDS = 10
SLACK_WORDS = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    index: PositionalIndex | None = None,
    slack: int = SLACK_WORDS,
) -> DataFrame:
    """Give each row its ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``n_near``.

    `benchmark` has ``item_id`` and ``text``. Any `window` consecutive words of an item are searched
    for, and a shorter item as a whole. ``n_hit`` counts the words inside any occurrence, ``spans``
    are the disjoint word ranges that they form, and ``item_ids`` the sorted items that occur.
    ``n_near`` also sees through reordered and inserted words: it counts those inside any minimal
    stretch, of at most `window` plus `slack` words, that has each distinct word of a window. An
    `index` of the documents is built unless one is given.

    Null and empty texts have no words, and texts may be of any length. Repeated items count once,
    and one with a null id hits words but is not listed. Repeated documents each get the same
    result. Other columns are ignored. With no items nothing is hit, and no documents give no rows.
    """
    index = index or _build_index(docs)
    windows = _extract_windows(benchmark, window)
    phrases, stretches = index.matches(
        windows.drop("item_id").distinct(), window + slack
    )
    matches = write_scratch(phrases)
    near = _merge_spans(stretches).select(
        *IDENTITY_COLUMNS, col("n_hit").alias("n_near")
    )
    items = (
        lookup(
            matches.select(QUERY_ID, *IDENTITY_COLUMNS).distinct(),
            windows.drop("terms"),
            QUERY_ID,
        )
        .groupBy(*IDENTITY_COLUMNS)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    found = index.lengths
    for part in (_merge_spans(matches), items, near):
        found = found.join(part, IDENTITY_COLUMNS, "left")
    rows = salted_join(
        write_scratch(docs.select(DOC_ID, *identity_exprs())),
        found,
        IDENTITY_COLUMNS,
        "left",
    )
    return rows.fillna(0, ["n_words", "n_hit", "n_near"]).select(
        DOC_ID,
        "n_words",
        "n_hit",
        *[coalesce(name, array()).alias(name) for name in ("spans", "item_ids")],
        "n_near",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """The rows, with all their columns, in which `find_contamination` would hit no word.

    Null and empty texts stay, repeated rows stay or go together, and no rows give no rows.
    """
    queries = _extract_windows(benchmark, window).drop("item_id").distinct()
    hits = _build_index(docs).phrase_matches(queries).groupBy(*IDENTITY_COLUMNS).count()
    return apply_findings(docs, hits, keep=isnull("count"))


def _build_index(docs: DataFrame) -> PositionalIndex:
    return PositionalIndex.build(docs, new_scratch_path(docs.sparkSession, "postings"))


def _extract_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Each item's distinct windows. Equal windows of different items have the same query id."""
    if size < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select("item_id", words(text_or_empty()).alias("words"))
    firsts = sequence(lit(1), greatest(F.size("words") - size + 1, lit(1)))
    terms = explode(transform(firsts, lambda first: F.slice("words", first, size)))
    windows = (
        items.filter(F.size("words") > 0)
        .select("item_id", terms.alias("terms"))
        .distinct()
    )
    query_id = substring(unhex(sha2(array_join("terms", " "), 256)), 1, 16)
    return write_scratch(windows.withColumn(QUERY_ID, query_id))


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjoining matches."""
    in_order = Window.partitionBy(*IDENTITY_COLUMNS).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = (
        matches.withColumn("opens", col("start") > reached)
        .withColumn("span", count_if("opens").over(in_order))
        .groupBy(*IDENTITY_COLUMNS, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return spans.groupBy(*IDENTITY_COLUMNS).agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
    )
