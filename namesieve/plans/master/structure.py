"""Relationships between master list terms: nesting, aliases and families."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    explode,
    length,
    lit,
    nullif,
    struct,
    when,
)

from namesieve.columns import TERM
from namesieve.functions.hits import TERMS, is_outermost
from namesieve.operators.dictionary import Dictionary
from namesieve.operators.graph import RESOLVED, connected_components, resolve_pointers
from namesieve.operators.joins import lookup
from namesieve.sources.tables import Tables

# Shorter terms occur inside unrelated ones by chance and would merge all families into one.
MIN_FAMILY_WORD_LENGTH = 5


def nested_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the terms that are substrings of each term and therefore match whenever it does.

    ``is_direct`` is true unless a third term is nested between the two.
    """
    tables = Tables(spark, data_dir)
    matches = tables.dictionary().with_terms(
        tables.terms().toDF("outer_term"), "outer_term"
    )
    return (
        matches.withColumn(TERMS, array_remove(TERMS, col("outer_term")))
        .withColumn("inner_term", explode(TERMS))
        .select(
            "outer_term",
            "inner_term",
            is_outermost("inner_term", TERMS).alias("is_direct"),
        )
    )


def resolve_aliases(master_list: DataFrame) -> DataFrame:
    """Resolve each term's alias chain to a ``canonical_term``, with the chain length in ``n_hops``.

    A term with multiple alias targets uses the lexicographically smallest. The ``outcome`` is
    'resolved', 'dangling' (the chain reaches an unlisted term) or 'cycle'.
    """
    pointers = (
        master_list.filter(col(TERM) != "")
        .groupBy(col(TERM).alias("node"))
        .agg(F.min(nullif("alias_of", lit(""))).alias("target"))
    )
    is_resolved = col("outcome") == RESOLVED
    return resolve_pointers(pointers).select(
        col("node").alias(TERM),
        "outcome",
        when(is_resolved, col("target")).alias("canonical_term"),
        when(is_resolved, col("hops")).cast("int").alias("n_hops"),
    )


def resolve_term_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each term's alias chain to its canonical term, or report why it has none."""
    return resolve_aliases(Tables(spark, data_dir).master_list())


def term_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group terms connected by nesting or aliases, labelling each group with its shortest term."""
    tables = Tables(spark, data_dir)
    terms = tables.terms()
    entries = tables.master_list()
    family_dictionary = Dictionary(
        entries.filter(length(TERM) >= MIN_FAMILY_WORD_LENGTH)
    )
    nesting_edges = family_dictionary.matches(terms.toDF("other"), "other")
    aliases = (
        entries.filter(col(TERM) != "")
        .select("alias_of", TERM)
        .dropna()
        .toDF("other", TERM)
    )
    alias_edges = lookup(
        aliases, terms.toDF("other"), "other", "left_semi", rescan=True
    )

    members = connected_components(terms, nesting_edges.unionByName(alias_edges))
    families = members.groupBy("component").agg(
        F.min(struct(length(TERM), TERM))[TERM].alias("family_term"),
        count("*").alias("family_size"),
    )
    return lookup(members, families, "component").drop("component")
