"""Intermediate pipeline results, with one function per step in execution order.

A normal run fuses these steps into a few stages. Use these functions to find which step produced
an unexpected result for a name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import contains, count

from namesieve.columns import KEY, NAME, TERM
from namesieve.functions.text import find, keep_alnum, lower, strip, to_key
from namesieve.operators.keys import normalize_to_keys, get_pending_keys_by_source
from namesieve.plans.intake.names import pending_keys, union_sources
from namesieve.plans.mapping.runs import after_erased_keys
from namesieve.sources.stored import create_working_copy
from namesieve.sources.tables import RETAIL, Tables


def scan_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct names in the current listings, including null."""
    return Tables(spark, data_dir).read(RETAIL).select(NAME).distinct()


def str_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct name and its lowercase form."""
    return union_sources(spark, data_dir).withColumn("lowered", lower(NAME))


def str_keep_alnum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct name and its ASCII alphanumeric characters."""
    return union_sources(spark, data_dir).withColumn("alnum", keep_alnum(NAME))


def str_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct name and its whitespace-trimmed form."""
    return union_sources(spark, data_dir).withColumn("stripped", strip(NAME))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct normalized names before nulls and empty strings are dropped."""
    return union_sources(spark, data_dir).select(to_key(NAME).alias(KEY)).distinct()


def filter_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty keys, with one row per distinct raw spelling."""
    return normalize_to_keys(union_sources(spark, data_dir))


def sort_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all keys in ascending code point order."""
    return Tables(spark, data_dir).keys().orderBy(KEY)


def scan_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping's key column, including duplicates. A run reads only this column."""
    return Tables(spark, data_dir).mapping().select(KEY)


def anti_join_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys not yet in the mapping, with one row per source and key."""
    tables = Tables(spark, data_dir)
    return get_pending_keys_by_source(tables.sources(), tables.mapping())


def gate_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row indicating whether any keys are pending.

    A run reads the master list and writes output only if there are pending keys.
    """
    return pending_keys(spark, data_dir).agg((count("*") > 0).alias("has_work"))


def rename_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw master list terms in the ``master_strain`` column."""
    return Tables(spark, data_dir).master_list().select(TERM)


def str_find(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewed pair with the term's offset in the key, or -1 if not found."""
    return _decided_pairs(spark, data_dir).withColumn("pos", find(KEY, TERM))


def filter_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviewed pairs whose key contains the term."""
    return _decided_pairs(spark, data_dir).filter(contains(KEY, TERM))


def project_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key of each match that the next run would find."""
    return (
        Tables(spark, data_dir)
        .entries()
        .matches(pending_keys(spark, data_dir))
        .select(KEY)
    )


def add_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the no-match sentinel rows that the next run would add."""
    return Tables(spark, data_dir).entries().unmatched(pending_keys(spark, data_dir))


def union_all_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all match and sentinel rows that the next run would add."""
    return Tables(spark, data_dir).entries().mapping(pending_keys(spark, data_dir))


def union_by_name_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of a run that erases old results: null-padded old keys plus new rows."""
    return after_erased_keys(
        Tables(spark, data_dir).mapping(), union_all_results(spark, data_dir)
    )


def sink_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the mapping with its rows plus the next run's, and read it back."""
    table = create_working_copy(Tables(spark, data_dir).mapping())
    table.replace(table.read().unionByName(union_all_results(spark, data_dir)))
    return table.read()


def _decided_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        normalize_to_keys(Tables(spark, data_dir).verdicts())
        .select(KEY, TERM)
        .distinct()
    )
