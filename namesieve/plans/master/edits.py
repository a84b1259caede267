"""Apply and preview the log of upserts and deletes to the master list."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    when,
)

from namesieve.columns import KEY, TERM
from namesieve.operators.dictionary import Dictionary
from namesieve.operators.joins import lookup, materialize_with_size
from namesieve.operators.ranking import first_per_group
from namesieve.sources.stored import StoredTable, open_table, publish
from namesieve.sources.tables import Tables
from namesieve.workspace import new_scratch_path

UPSERT = "upsert"
DELETE = "delete"


def edit_rejection_reason() -> Column:
    """Return the reason an edit is rejected, or null if it is valid."""
    return (
        when(isnull(TERM) | (col(TERM) == ""), "no_term")
        .when(isnull("edited_at"), "no_time")
        .when(
            isnull("edit_kind") | ~col("edit_kind").isin(UPSERT, DELETE), "unknown_kind"
        )
    )


def get_latest_valid_edits(edits: DataFrame) -> DataFrame:
    """Return each term's latest valid edit by timestamp, then id, regardless of arrival order."""
    valid_edits = edits.filter(edit_rejection_reason().isNull())
    return first_per_group(valid_edits, TERM, [desc("edited_at"), desc("edit_id")])


def current_list_table(spark: SparkSession, path: str) -> StoredTable:
    """Open a master list table that holds exactly one row per term."""
    return open_table(
        spark, path, f"{TERM} string, strain_type string, changed_at timestamp_ntz"
    )


def merge_edits(
    store: StoredTable, edits: DataFrame, quarantine_path: str | None = None
) -> DataFrame:
    """Merge a full edit log into a `current_list_table`.

    Invalid edits are written to `quarantine_path` with their ``problem`` and returned.
    """
    invalid_edits = edits.withColumn("problem", edit_rejection_reason()).dropna(
        subset="problem"
    )
    quarantined = publish(invalid_edits.distinct(), "edit-quarantine", quarantine_path)
    latest_edits = get_latest_valid_edits(edits).withColumnRenamed(
        "edited_at", "changed_at"
    )
    unchanged_rows = store.read().join(latest_edits, TERM, "left_anti")
    upserted_rows = latest_edits.filter(col("edit_kind") == UPSERT).select(
        *unchanged_rows.columns
    )
    store.replace(unchanged_rows.unionByName(upserted_rows))
    return quarantined


def apply_master_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each term's latest entry to a table, merge in the edit log, and return the result."""
    tables = Tables(spark, data_dir)
    entries = tables.master_list().filter(col(TERM) != "")
    latest_first = [desc_nulls_last("added_at"), asc_nulls_last("strain_type")]
    latest_entries = first_per_group(entries, TERM, latest_first)
    store = current_list_table(spark, output or new_scratch_path(spark, "master-list"))
    store.replace(latest_entries.withColumnRenamed("added_at", "changed_at"))
    merge_edits(store, tables.master_edits(), f"{store.location}_quarantine")
    return store.read()


def master_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the edit log by counting the keys affected by each added or removed term.

    ``n_flipped`` counts the affected keys that are unmatched before the edits (for an added term)
    or after them (for a removed term).
    """
    tables = Tables(spark, data_dir)
    latest_edits = get_latest_valid_edits(tables.master_edits())
    is_listed_before = isnotnull("listed")
    is_listed_after = coalesce(col("edit_kind") == UPSERT, is_listed_before)
    terms = materialize_with_size(
        tables.terms()
        .withColumn("listed", lit(True))
        .join(latest_edits, TERM, "full")
        .filter(is_listed_before | is_listed_after)
        .select(TERM, is_listed_before.alias("is_old"), is_listed_after.alias("is_new"))
    )

    matches = lookup(Dictionary(terms.frame).matches(tables.keys()), terms, TERM)
    key_window = Window.partitionBy(KEY)
    match_state_changed = bool_or("is_old").over(key_window) != bool_or("is_new").over(
        key_window
    )
    term_changed = col("is_old") != col("is_new")
    counts = (
        matches.withColumn("flips", match_state_changed)
        .filter(term_changed)
        .groupBy(TERM)
        .agg(count("*").alias("n_keys"), count_if("flips").alias("n_flipped"))
    )
    change_kind = when(col("is_new"), "added").otherwise("removed")
    changes = terms.frame.filter(term_changed).select(
        TERM, change_kind.alias("change_kind")
    )
    return changes.join(counts, TERM, "left").fillna(0)
