"""Shared helpers for the corpus operators: column names, document identity, labels and sampling.

Null text is treated as empty. Ids may be null or duplicated, so a document is identified by its id
and its text hash. Rows that match on both are the same document and receive the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, pmod, xxhash64

from namesieve.operators.joins import Measured, lookup

DOC_ID = "doc_id"
TEXT = "text"
LABEL = "label"

# These columns are never null. Sorting by them orders documents by id, with null ids last.
IDENTITY_COLUMNS = ["doc_order", "doc_hash"]

_MAX_ID = 2**63 - 1
_SAMPLE_HASH_RANGE = 2**48


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by ''."""
    return coalesce(col(TEXT), lit(""))


def text_bytes() -> Column:
    """Return `text_or_empty` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def identity_exprs() -> list[Column]:
    """Return the expressions that compute `IDENTITY_COLUMNS` from a row's id and text."""
    sort_key = coalesce(col(DOC_ID).cast("bigint"), lit(_MAX_ID))
    content_hash = xxhash64(isnull(DOC_ID), text_or_empty())
    return [
        column.alias(name)
        for column, name in zip((sort_key, content_hash), IDENTITY_COLUMNS)
    ]


def safe_column_names(docs: DataFrame) -> list[str]:
    """Return column names that avoid collisions, using placeholders for all but the id and text."""
    indexed_columns = enumerate(docs.columns)
    return [
        name if name in (DOC_ID, TEXT) else f"_column{index}"
        for index, name in indexed_columns
    ]


def apply_findings(
    docs: DataFrame,
    findings: DataFrame | Measured,
    keep: Column,
    text: Column | None = None,
    once: bool = False,
) -> DataFrame:
    """Filter and rewrite documents using `findings`, which must be unique on `IDENTITY_COLUMNS`.

    The `text` expression is applied first, then the `keep` filter. Both can reference the id, the
    text and the columns of `findings`, which are null for unmatched documents. If `once` is set,
    the result is deduplicated to one row per document. The output has exactly the columns of
    `docs`, regardless of their names.
    """
    df = docs.toDF(*safe_column_names(docs)).select("*", *identity_exprs())
    df = lookup(df, findings, IDENTITY_COLUMNS, "left", rescan=True)
    if text is not None:
        df = df.withColumn(TEXT, text)
    df = df.filter(keep).dropDuplicates(IDENTITY_COLUMNS) if once else df.filter(keep)
    return df.select(*safe_column_names(docs)).toDF(*docs.columns)


def with_labels(df: DataFrame, labels: DataFrame, label_column: str) -> DataFrame:
    """Return the rows labeled 0 or 1 in `label_column` of `labels`, with that value as ``label``.

    Null ids and other label values are ignored. An id with both labels resolves to 1.
    """
    labels_by_doc = labels.filter(col(label_column).isin(0, 1)).groupBy(DOC_ID)
    return lookup(
        df,
        labels_by_doc.agg(F.max(label_column).cast("int").alias(LABEL)),
        DOC_ID,
        rescan=True,
    )


def bounded_sample(df: DataFrame, max_rows: int, among: int | None = None) -> DataFrame:
    """Return a deterministic, hash-based sample of at most `max_rows` rows.

    Identical rows are sampled together or not at all, so duplicate values need a column that
    distinguishes their rows. Triggers a count unless `among` gives an upper bound on the row count.
    """
    sample_hash = pmod(xxhash64(*df.columns), lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, 1.25 * max_rows / max(among or df.count(), 1))
    return (
        df.filter(sample_hash < fraction * _SAMPLE_HASH_RANGE)
        .orderBy(sample_hash)
        .limit(max_rows)
    )
