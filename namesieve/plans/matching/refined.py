"""Refine literal matches using master list aliases and catalogue brands."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    coalesce,
    col,
    exists,
    explode,
    size,
)

from namesieve.columns import KEY, TERM
from namesieve.functions.hits import HITS, distinct_terms, encloses
from namesieve.operators.joins import lookup
from namesieve.plans.master.structure import resolve_aliases
from namesieve.sources.tables import Tables


def canonical_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mapping with aliases replaced by canonical terms, so that a strain has one name.

    A term with a dangling or cyclic alias chain is left unchanged.
    """
    tables = Tables(spark, data_dir)
    aliases = resolve_aliases(tables.master_list()).filter(col("n_hops") > 0)
    mapping = tables.dictionary().mapping(tables.keys())
    resolved = lookup(mapping, aliases.select(TERM, "canonical_term"), TERM, "left")
    return resolved.select(KEY, coalesce("canonical_term", TERM).alias(TERM)).distinct()


def brand_only_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find false positives where the term is only part of a brand, such as kush in 'Kush Farms'.

    A match is reported if every occurrence of the term is inside a longer catalogue brand.
    ``brand_key`` is the lexicographically smallest of the key's brands that contain the term.
    """
    tables = Tables(spark, data_dir)
    keys_with_brands = (
        tables.brand_dictionary()
        .with_hits(tables.keys())
        .withColumnRenamed(HITS, "brands")
    )
    key_hits = tables.dictionary().with_hits(
        keys_with_brands.filter(size("brands") > 0)
    )

    def is_outside_brands(hit: Column) -> Column:
        return ~exists("brands", lambda brand: encloses(brand, hit))

    def strictly_contains_term(brand: Column) -> Column:
        return brand.contains(col(TERM)) & (brand != col(TERM))

    valid_terms = distinct_terms(F.filter(HITS, is_outside_brands))
    false_positives = key_hits.withColumn(
        TERM, explode(array_except(distinct_terms(HITS), valid_terms))
    )
    brand_key = array_min(F.filter(distinct_terms("brands"), strictly_contains_term))
    return false_positives.select(KEY, TERM, brand_key.alias("brand_key"))
