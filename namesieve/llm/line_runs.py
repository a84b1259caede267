"""Remove runs of lines that already occurred in the same document or an earlier one.

Lines are mapped to ids, and `namesieve.llm.suffix_array` finds the longest run starting at each
line that also starts at an earlier position. A unique line cannot be part of a repeat, so it only
separates sequences and is excluded from the suffix array. Texts are scanned twice: once to hash
them and once to rewrite them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    isnull,
    lag,
    length,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from namesieve.llm.documents import (
    DOC_ID,
    IDENTITY_COLUMNS,
    TEXT,
    apply_findings,
    identity_exprs,
    text_or_empty,
)
from namesieve.llm.suffix_array import (
    BLOCK_SIZE,
    find_longest_previous_factors,
    rank_pairs,
)
from namesieve.operators.joins import lookup
from namesieve.operators.ranking import with_row_index
from namesieve.workspace import write_scratch, write_scratch_with_totals


def find_repeated_lines(
    docs: DataFrame, min_chars: int = 0, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``doc_id``, the cleaned ``text``, ``n_removed_lines`` and ``removed`` for each row.

    A run of consecutive lines, even a single short line, is removed if the same run also starts at
    an earlier position, so only the first occurrence is kept. Runs shorter than `min_chars` are
    preserved, with each line ending counted as one character. ``removed`` holds the disjoint ranges
    of removed line numbers, zero-based and with an exclusive ``end``.

    Lines are split on line feeds and compared by 128-bit hashes of all their bytes. Blank lines are
    skipped in comparisons and removed only from inside a run. Documents are ordered by id, nulls
    last, with ties broken by text hash. Rows with the same id and text are one document and receive
    the same result. Null and empty texts are unchanged, and there is no limit on lines per text.
    Other columns are ignored, and empty input produces empty output.
    """
    df = docs.select(DOC_ID, TEXT, *identity_exprs())
    df = lookup(
        df,
        _find_removal_ranges(docs, min_chars, block_size),
        IDENTITY_COLUMNS,
        "left",
        rescan=True,
    )
    removed = coalesce("removed", array())
    n_removed = aggregate(
        removed, lit(0), lambda acc, run: acc + run["end"] - run["start"]
    )
    return df.select(
        DOC_ID,
        _cleaned_text().alias(TEXT),
        n_removed.cast("long").alias("n_removed_lines"),
        removed.alias("removed"),
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 0) -> DataFrame:
    """Remove repeated lines as in `find_repeated_lines`, preserving all input columns.

    A document is dropped if lines were removed from it and nothing but whitespace remains.
    """
    has_content = isnull("removed") | col(TEXT).rlike(r"\S")
    removal_ranges = _find_removal_ranges(docs, min_chars, BLOCK_SIZE)
    return apply_findings(docs, removal_ranges, keep=has_content, text=_cleaned_text())


def _find_removal_ranges(docs: DataFrame, min_chars: int, block_size: int) -> DataFrame:
    """Return the ``removed`` line ranges for each document that has any."""
    lines, totals = write_scratch_with_totals(
        _find_candidate_sequences(write_scratch(_lines(docs)), min_chars),
        longest=F.max(col("end") - col("start")),
        n_symbols=count("*"),
    )
    repeats = find_longest_previous_factors(
        lines, totals["longest"], totals["n_symbols"], block_size
    )
    last_lines = lines.select("position", "line", "through").toDF(
        "last", "last_line", "total"
    )
    runs = (
        repeats.filter(col("length") > 0)
        .withColumn("last", col("position") + col("length") - 1)
        .join(last_lines, "last")
        .filter(col("total") - col("through") + col("chars") >= min_chars)
    )
    # A run never ends before one that starts earlier, so merging only compares adjacent runs.
    doc_window = Window.partitionBy(*IDENTITY_COLUMNS).orderBy("line")
    ranges = (
        runs.withColumn("opens", col("line") > lag("last_line").over(doc_window) + 1)
        .withColumn("range", count_if("opens").over(doc_window))
        .groupBy(*IDENTITY_COLUMNS, "range")
        .agg(F.min("line").alias("start"), (F.max("last_line") + 1).alias("end"))
    )
    removed = sort_array(collect_list(struct("start", "end")))
    return ranges.groupBy(*IDENTITY_COLUMNS).agg(removed.alias("removed"))


def _lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank line's number, length, hash and ``ordinal`` among non-blank lines."""

    def build_line_metadata(content: Column, line_number: Column) -> Column:
        metadata = struct(
            line_number.alias("line"),
            (length(content) + 1).alias("chars"),
            xxhash64(content).alias("left"),
            xxhash64(lit(1), content).alias("right"),
        )
        return when(content.rlike(r"\S"), metadata)

    lines = array_compact(transform(split("content", "\n"), build_line_metadata))
    return (
        docs.select(*identity_exprs(), text_or_empty().alias("content"))
        .select(*IDENTITY_COLUMNS, posexplode(lines).alias("ordinal", "facts"))
        .select(*IDENTITY_COLUMNS, "ordinal", "facts.*")
    )


def _find_candidate_sequences(lines: DataFrame, min_chars: int) -> DataFrame:
    """Return the contiguous sequences of duplicate lines with at least `min_chars` characters."""
    duplicate_hashes = lines.groupBy("left", "right").count().filter(col("count") > 1)
    line_ids = rank_pairs(write_scratch(duplicate_hashes))
    lines_with_ids = (
        lookup(lines, line_ids, ["left", "right"], rescan=True)
        .drop("left", "right")
        .distinct()
    )
    doc_window = Window.partitionBy(*IDENTITY_COLUMNS).orderBy("ordinal")
    sequence_window = Window.partitionBy(*IDENTITY_COLUMNS, "stretch")
    sequences = (
        lines_with_ids.withColumns(
            {
                "stretch": col("ordinal") - row_number().over(doc_window),
                "through": F.sum("chars").over(doc_window),
            }
        )
        .withColumns(
            {
                "n_before": col("ordinal") - F.min("ordinal").over(sequence_window),
                "n_after": F.max("ordinal").over(sequence_window) - col("ordinal"),
                "stretch_chars": F.sum("chars").over(sequence_window),
            }
        )
        .filter(col("stretch_chars") >= min_chars)
        .drop("ordinal", "stretch", "stretch_chars")
    )
    indexed = with_row_index(
        write_scratch(sequences), [*IDENTITY_COLUMNS, "line"], "position"
    )
    bounds = {
        "start": expr("position - n_before"),
        "end": expr("position + n_after + 1"),
    }
    return indexed.withColumns(bounds).drop("n_before", "n_after")


def _cleaned_text() -> Column:
    """Return the text without the ``removed`` line ranges, or unchanged if ``removed`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = array_prepend("removed.end", 0)
        ends = array_append("removed.start", size(lines))
        remaining_slices = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return array_join(flatten(remaining_slices), "\n")

    # Wrap in a single-element array so the text is split once rather than once per range.
    cleaned = transform(array(split(TEXT, "\n")), join_remaining_lines)[0]
    return when(isnull("removed"), col(TEXT)).otherwise(cleaned)
