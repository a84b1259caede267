"""Keep a stored mapping consistent as the master list and the sources change.

The main job matches each key once and never reprocesses it. These maintenance jobs detect and
repair erased results, apply master list changes, and archive keys absent from all sources.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    contains,
    count,
    isnull,
    lit,
    when,
)

from namesieve.columns import KEY, NO_MATCH, TERM
from namesieve.functions.text import is_key_form
from namesieve.operators.dictionary import Dictionary
from namesieve.operators.joins import lookup, materialize_with_size
from namesieve.operators.keys import distinct_keys, union_source_rows
from namesieve.sources.stored import StoredTable, mapping_table, create_working_copy
from namesieve.sources.tables import Tables, read_sources
from namesieve.sources.upserts import upsert_by_key
from namesieve.workspace import materialize, new_scratch_path


def repair_erased(store: StoredTable, dictionary: Dictionary) -> None:
    """Rematch stored keys whose results are all null, leaving all other rows unchanged."""
    stored = store.read().filter(col(KEY) != "")
    result_counts = stored.groupBy(KEY).agg(count(TERM).alias("n_results"))
    erased_keys = result_counts.filter(col("n_results") == 0).select(KEY)
    upsert_by_key(store, dictionary.mapping(erased_keys))


def refresh(store: StoredTable, dictionary: Dictionary) -> DataFrame:
    """Rematch every stored key, upsert the changes, and return the inserts and deletes.

    Only files containing a changed key are rewritten. Unchanged pairs keep their duplicates.
    """
    stored = store.read().filter(col(KEY) != "")
    expected = dictionary.mapping(stored.select(KEY).distinct())
    changes = materialize_with_size(
        stored.withColumn("wanted", lit(False))
        .unionByName(expected.withColumn("wanted", lit(True)))
        .groupBy(KEY, TERM)
        .agg(bool_and("wanted").alias("insert"), (~bool_or("wanted")).alias("delete"))
        .filter(col("insert") | col("delete"))
    )
    changed_keys = changes.narrowed(changes.frame.select(KEY).distinct())
    affected_rows = lookup(stored, changed_keys, KEY, "left_semi", rescan=True)
    # Drop null results explicitly: they are always deletes, but null join keys never match.
    retained_rows = lookup(affected_rows.dropna(), changes, [KEY, TERM], "left_anti")
    upsert_by_key(
        store,
        retained_rows.unionByName(
            changes.frame.filter(col("insert")).select(KEY, TERM)
        ),
    )
    change_kind = when(col("insert"), "insert").otherwise("delete")
    return changes.frame.select(KEY, TERM, change_kind.alias("change_kind"))


def prune(store: StoredTable, keys: DataFrame, archive: StoredTable) -> None:
    """Deduplicate the stored pairs and move those whose key is not in `keys` to the archive.

    The archive is written first and skips pairs it already contains, so an interrupted run causes
    no data loss or duplicates.
    """
    active_keys = keys.withColumn("on_sale", lit(True))
    pairs = materialize(lookup(store.read().distinct(), active_keys, KEY, "left"))
    archive.append(
        pairs.filter(isnull("on_sale")).select(KEY, TERM).subtract(archive.read())
    )
    store.replace(pairs.filter("on_sale"))


def run_prune(
    spark: SparkSession, sources: Sequence[str], mapping: str, archive: str
) -> None:
    """Run `prune` on the tables at the given locations."""
    keys = distinct_keys(union_source_rows(read_sources(spark, sources)))
    prune(mapping_table(spark, mapping), keys, mapping_table(spark, archive))


def repair_erased_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair erased results in a copy of the mapping and return the full copy."""
    tables = Tables(spark, data_dir)
    store = create_working_copy(tables.mapping())
    repair_erased(store, tables.dictionary())
    return store.read()


def refresh_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the mapping against the master list and return the changes."""
    tables = Tables(spark, data_dir)
    return refresh(create_working_copy(tables.mapping()), tables.dictionary())


def prune_departed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the mapping, archive keys absent from all sources, and return the remaining rows."""
    tables = Tables(spark, data_dir)
    store = create_working_copy(tables.mapping())
    prune(
        store,
        tables.keys(),
        mapping_table(spark, new_scratch_path(spark, "mapping-archive")),
    )
    return store.read()


def validate_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored pairs that are malformed, erased, conflicting, stale or duplicated.

    Each pair is labelled with the first ``problem`` that applies. Missing matches are not reported;
    `refresh_mapping` handles those.
    """
    tables = Tables(spark, data_dir)
    mapping = tables.mapping()
    is_match = col(TERM) != NO_MATCH
    conflicting_markers = mapping.filter(is_match).select(
        KEY, lit(NO_MATCH).alias(TERM), lit(True).alias("contradicted")
    )
    listed_terms = tables.terms().withColumn("listed", lit(True))
    pairs = mapping.groupBy(KEY, TERM).agg(count("*").alias("n_rows"))
    pairs = pairs.join(conflicting_markers.distinct(), [KEY, TERM], "left")
    problem = (
        when(~is_key_form(KEY), "bad_key")
        .when(isnull(TERM), "erased")
        .when(col("contradicted"), "marker_beside_term")
        .when(is_match & ~contains(KEY, TERM), "not_contained")
        .when(is_match & isnull("listed"), "unlisted_term")
        .when(col("n_rows") > 1, "repeated")
    )
    flagged_pairs = lookup(pairs, listed_terms, TERM, "left")
    return flagged_pairs.select(KEY, TERM, problem.alias("problem"), "n_rows").dropna(
        subset="problem"
    )
