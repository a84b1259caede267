"""Tests for size-aware and salted joins."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from namesieve import settings
from namesieve.frames import prefix_columns
from namesieve.operators import joins
from namesieve.operators.joins import (
    lookup,
    materialize_with_size,
    salted_join,
    self_join,
    repartition_evenly,
)
from namesieve.workspace import write_scratch
from tests.support import to_multiset, final_plan, session_settings


@pytest.fixture
def skewed_rows(spark):
    """Return skewed data: a third of the rows are identical, and a tenth of the rest are null."""
    row_id = col("id")
    join_key = when(row_id % 3 == 0, 7).when(row_id % 10 != 0, row_id % 5000)
    return spark.range(120_000, numPartitions=40).select(join_key.alias("value"))


@pytest.fixture
def table(spark):
    """Return a lookup table covering most join keys, with two rows per key."""
    return spark.range(8000).select(col("id") % 4000, "id").toDF("value", "detail")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_does_not_change_the_result(skewed_rows, table, how):
    assert to_multiset(salted_join(skewed_rows, table, ["value"], how)) == to_multiset(
        skewed_rows.join(table, "value", how)
    )


@pytest.mark.parametrize(("how", "hot_side"), [("left", "left"), ("inner", "right")])
def test_salting_spreads_duplicate_rows_across_partitions(
    spark, skewed_rows, table, how, hot_side
):
    sides = (skewed_rows, table) if hot_side == "left" else (table, skewed_rows)
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "40",
    }
    with session_settings(spark, no_aqe_conf):
        joined_df = salted_join(*sides, ["value"], how)
        sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(sizes) < sum(sizes) / 8


def test_hot_key_on_both_sides_produces_each_pair_once(spark):
    row_id = col("id")
    df = spark.range(1500).withColumn(
        "value", when(row_id % 3 == 0, 0).otherwise(row_id % 400)
    )
    count_and_checksum = count("*"), bit_xor(xxhash64("a_id", "b_id"))
    sides = prefix_columns(df, "a", "value"), prefix_columns(df, "b", "value")
    salted_df = salted_join(*sides, ["value"]).agg(*count_and_checksum)
    assert "_right_salt" in final_plan(salted_df)
    assert salted_df.first() == self_join(df, "value").agg(*count_and_checksum).first()


def test_hot_key_sampling_is_deterministic(table):
    assert to_multiset(joins.sample_rows(table)) == to_multiset(
        joins.sample_rows(table)
    )


def test_repartition_is_preserved_after_shuffle_on_same_column(table):
    assert (
        repartition_evenly(table.select("value").distinct()).rdd.getNumPartitions() == 8
    )


def test_salted_join_rejects_full_outer_join(skewed_rows, table):
    with pytest.raises(ValueError, match="cannot be salted"):
        salted_join(skewed_rows, table, ["value"], "full")


def test_lookup_table_is_broadcast_only_within_threshold(spark, skewed_rows, table):
    sized_table = materialize_with_size(table)
    for threshold, is_shuffled in (
        (sized_table.size, False),
        (sized_table.size - 1, True),
    ):
        with session_settings(spark, {settings.BROADCAST_BYTES: str(threshold)}):
            plan = final_plan(
                lookup(skewed_rows, sized_table, "value").agg(F.sum("detail"))
            )
        assert ("SortMergeJoin" in plan) == is_shuffled


def test_measured_size_includes_strings_and_arrays(spark):
    text = repeat(lit("x"), 1000)
    df = spark.range(100).select(text.alias("text"), array(text, text).alias("texts"))
    assert 300_000 < materialize_with_size(df).size < 350_000
    assert materialize_with_size(df.filter(lit(False))).size == 0


@pytest.mark.parametrize(
    "hot_value", [None, 7, -7], ids=["even", "hot partner", "hot stranger"]
)
def test_sparse_lookup_uses_bloom_filter_when_too_large_to_broadcast(
    spark, monkeypatch, hot_value
):
    join_key = coalesce(when(col("id") % 3 == 0, hot_value), col("id")).alias("value")
    input_df = write_scratch(spark.range(30_000)).select(join_key, "id")
    plans = []
    sized_table = materialize_with_size(
        spark.range(1_000).selectExpr("id AS value", "-id AS detail")
    )
    monkeypatch.setattr(
        joins, "write_scratch", lambda df: plans.append(final_plan(df)) or df
    )
    threshold_keys = settings.BROADCAST_BYTES, "spark.sql.autoBroadcastJoinThreshold"
    with session_settings(
        spark, dict.fromkeys(threshold_keys, str(sized_table.size // 10))
    ):
        conf_before = spark.conf.getAll
        actual_df = joins.sparse_lookup(input_df, sized_table, "value")
        assert spark.conf.getAll == conf_before
    assert to_multiset(actual_df) == to_multiset(
        input_df.join(sized_table.frame, "value")
    )
    assert "might_contain" in plans[0]
