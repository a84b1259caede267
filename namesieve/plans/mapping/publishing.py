"""Maintain the mapping as a standard table that other processes can read without this library."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from namesieve.columns import KEY
from namesieve.operators.dictionary import Dictionary
from namesieve.operators.joins import materialize_with_size
from namesieve.operators.keys import (
    distinct_keys,
    union_source_rows,
    exclude_stored_keys,
)
from namesieve.plans.mapping.upkeep import repair_erased
from namesieve.settings import shuffle_partitions
from namesieve.sources.stored import bucketed_copy, mapping_table
from namesieve.sources.tables import (
    MASTER_LIST,
    Tables,
    read_sources,
    read_table,
    select_terms,
)
from namesieve.sources.upserts import KeyedTable
from namesieve.workspace import new_scratch_path


def run_publish(
    spark: SparkSession, sources: Sequence[str], master_list: str, mapping: str
) -> None:
    """Append pending keys, repair erased results, and delete keys absent from all sources.

    `mapping` is a Parquet directory or a ``catalog:database.table``. Each of the three steps
    commits atomically, and only if it changes a row, so a run is safe to retry. The append writes
    only new rows, and the other steps rewrite only the affected files.
    """
    store = mapping_table(spark, mapping)
    keys = materialize_with_size(
        distinct_keys(union_source_rows(read_sources(spark, sources)))
    )
    dictionary = Dictionary(select_terms(read_table(spark, master_list)))
    pending = materialize_with_size(exclude_stored_keys(keys.frame, store.read()))
    if pending.size:
        store.append(dictionary.mapping(pending.frame))
    repair_erased(store, dictionary)
    KeyedTable(store, [KEY]).retain(keys)


def publish_mapping_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the mapping to a bucketed catalog table, update the copy, and read it back by name."""
    tables = Tables(spark, data_dir)
    table_name = f"strain_matches_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, "published")
    bucketed_table = bucketed_copy(
        tables.mapping(), table_name, shuffle_partitions(spark), path
    )
    run_publish(
        spark,
        tables.source_locations(),
        tables.location(MASTER_LIST),
        bucketed_table.location,
    )
    return spark.table(table_name)
