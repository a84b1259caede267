"""Track the validity period of each mapping row so that historical reports can be reproduced."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, struct

from namesieve.columns import KEY, NO_MATCH, TERM
from namesieve.operators.dictionary import Dictionary
from namesieve.operators.joins import lookup, materialize_with_size
from namesieve.plans.master.edits import UPSERT, edit_rejection_reason
from namesieve.sources.stored import publish
from namesieve.sources.tables import Tables
from namesieve.workspace import materialize


def build_term_validity_periods(master_list: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the maximal ``[valid_from, valid_to)`` periods in which each term was listed.

    A null bound is open-ended. Each master list row is treated as an upsert at its ``added_at``.
    Timestamp ties are resolved by the highest edit id, and edits take precedence over list rows.
    """
    entries = master_list.filter(col(TERM) != "").select(
        TERM, col("added_at").alias("edited_at"), lit(UPSERT).alias("edit_kind")
    )
    changes = edits.filter(edit_rejection_reason().isNull()).unionByName(
        entries, allowMissingColumns=True
    )
    effective_changes = changes.groupBy(TERM, col("edited_at").alias("moment")).agg(
        F.max(struct("edit_id", "edit_kind"))["edit_kind"].alias("edit_kind")
    )
    return _collapse_to_periods(effective_changes, TERM, col("edit_kind") == UPSERT)


def build_mapping_history(keys: DataFrame, periods: DataFrame) -> DataFrame:
    """Return each key's terms with their validity periods, filling gaps with the no-match marker.

    `periods` is the output of `build_term_validity_periods`.
    """
    keys = materialize(keys)
    term_periods = materialize_with_size(periods)
    matches = materialize(
        lookup(Dictionary(term_periods.frame).matches(keys), term_periods, TERM)
    )
    deltas = (
        matches.select(KEY, col("valid_from").alias("moment"), lit(1).alias("step"))
        .union(matches.dropna(subset="valid_to").select(KEY, "valid_to", lit(-1)))
        .union(keys.select(KEY, lit(None), lit(0)))
    )
    net_deltas = deltas.groupBy(KEY, "moment").agg(F.sum("step").alias("step"))
    has_no_term = F.sum("step").over(Window.partitionBy(KEY).orderBy("moment")) == 0
    no_match_periods = _collapse_to_periods(net_deltas, KEY, has_no_term).withColumn(
        TERM, lit(NO_MATCH)
    )
    return matches.unionByName(no_match_periods).select(
        KEY, TERM, "valid_from", "valid_to"
    )


def mapping_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all mapping rows across master list changes, each with its validity period."""
    tables = Tables(spark, data_dir)
    periods = build_term_validity_periods(tables.master_list(), tables.master_edits())
    return publish(
        build_mapping_history(tables.keys(), periods), "mapping-history", output
    )


def _collapse_to_periods(
    timeline: DataFrame, partition_col: str, condition: Column
) -> DataFrame:
    """Return the maximal periods where `condition` is true, given its value as of each ``moment``."""
    time_window = Window.partitionBy(partition_col).orderBy("moment")
    return (
        timeline.withColumn("holds", condition)
        .withColumn("held", lag("holds", default=False).over(time_window))
        .filter("holds != held")
        .withColumn("valid_to", lead("moment").over(time_window))
        .filter("holds")
        .select(partition_col, col("moment").alias("valid_from"), "valid_to")
    )
