"""Tests for physical plan properties that determine whether jobs scale."""

import re

import pytest
from pyspark.sql.functions import xxhash64
from namesieve.operators.joins import self_join
from namesieve.plans.intake.quality import source_overlap
from namesieve.plans.matching.literal import (
    contains_left_join,
    longest_match,
    unmatched_keys,
)
from namesieve.plans.matching.wordwise import description_mentions
from namesieve.plans.reports.estimates import approx_term_prices
from namesieve.plans.reports.usage import term_usage
from tests.support import final_plan


@pytest.mark.parametrize("job", [contains_left_join, unmatched_keys])
def test_matching_avoids_cartesian_and_nested_loop_joins(
    spark, odd_dir, either_plan, job
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", final_plan(job(spark, odd_dir))
    )


@pytest.mark.parametrize("job", [longest_match, unmatched_keys])
def test_automaton_udf_runs_once_without_extra_shuffles(spark, odd_dir, job):
    plan = final_plan(job(spark, odd_dir))
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1
    assert plan.count("Exchange") == 2


def test_matching_prunes_unused_columns(spark, odd_dir):
    plan = final_plan(contains_left_join(spark, odd_dir))
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {"struct<strain:string>"}


def test_filters_are_pushed_down_to_parquet_scans(spark, odd_dir):
    assert (
        final_plan(approx_term_prices(spark, odd_dir)).count(
            "GreaterThan(price_cents,0)"
        )
        == 2
    )


@pytest.mark.parametrize("job", [source_overlap, term_usage, description_mentions])
def test_expensive_expressions_are_not_duplicated_in_filters(spark, odd_dir, job):
    filters = re.findall(r"\) Filter .*|- Filter .*", final_plan(job(spark, odd_dir)))
    assert filters
    assert not re.search(
        "regexp_replace|array_distinct|lambdafunction", "".join(filters)
    )


def test_self_join_reuses_shuffle_exchange(spark):
    df = spark.range(100).withColumn("signature", xxhash64("id"))
    assert "ReusedExchange" in final_plan(self_join(df, "signature"))
