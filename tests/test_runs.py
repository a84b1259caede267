"""Tests for the main job and the mapping maintenance jobs across reruns and failures."""

import logging
from pathlib import Path

import pytest

from namesieve import Tables, mapping_table
from namesieve.plans.intake.names import pending_keys
from namesieve.plans.intake.quality import validate_source_names
from namesieve.plans.mapping import backfill, upkeep
from namesieve.plans.mapping.publishing import publish_mapping_table, run_publish
from namesieve.plans.master import edits
from namesieve.plans.matching.literal import contains_left_join
from namesieve.plans.reports.tagging import tag_listings
from namesieve.sources.stored import create_working_copy
from namesieve.sources.tables import MASTER_LIST, SOURCE_TABLES
from tests.support import (
    to_multiset,
    run_sql_definition,
    select,
    stopped_at_write,
    write_tables,
)

FIRST_DAY = {
    "retail": ["Blue Dream", "Blue Dream", "OG Kush #18", "***"],
    "retail_historical": [" BLUE-dream! ", "Piña Colada", "Sour Diesel"],
    "product": ["Kush Kush", "Mystery", ""],
    "master_strain_list": [
        "bluedream",
        "dream",
        "kush",
        "ogkush",
        "pinacolada",
        "Sour Diesel",
    ],
}
FIRST_MAPPING = [
    ("bluedream", "bluedream"),
    ("bluedream", "dream"),
    ("kushkush", "kush"),
    ("ogkush18", "kush"),
    ("ogkush18", "ogkush"),
    ("mystery", ""),
    ("piacolada", ""),
    ("sourdiesel", ""),
]
SECOND_DAY = FIRST_DAY | {
    "retail": [*FIRST_DAY["retail"], "Dream Queen", None],
    "master_strain_list": [*FIRST_DAY["master_strain_list"], "mystery"],
}
SECOND_MAPPING = [*FIRST_MAPPING, ("dreamqueen", "dream")]
ERASED_MAPPING = [*{(key, None) for key, _ in FIRST_MAPPING}, ("dreamqueen", "dream")]


@pytest.fixture
def locations(spark, tmp_path):
    """Return locations of the first day's sources, its master list and an unwritten mapping."""
    tables = Tables(spark, write_tables(tmp_path, **FIRST_DAY))
    return {
        "sources": [tables.location(source) for source in SOURCE_TABLES],
        "master_list": tables.location(MASTER_LIST),
        "mapping": str(tmp_path / "mapping"),
    }


def stored_rows(spark, locations):
    return to_multiset(mapping_table(spark, locations["mapping"]).read())


def test_publish_resumes_after_interrupted_writes_and_is_idempotent(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    tables.mapping().write.saveAsTable("published")
    locations = (
        tables.source_locations(),
        tables.location(MASTER_LIST),
        "catalog:published",
    )
    for write_number in (1, 2, 2):
        with stopped_at_write(write_number):
            run_publish(spark, *locations)
    run_publish(spark, *locations)
    assert to_multiset(spark.table("published")) == run_sql_definition(
        publish_mapping_table, odd_dir
    )
    files = spark.table("published").inputFiles()
    run_publish(spark, *locations)
    assert spark.table("published").inputFiles() == files


def test_logs_passed_and_rejected_row_counts_per_source(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "namesieve"):
        validate_source_names(spark, write_tables(tmp_path, **FIRST_DAY))
    assert caplog.messages == [
        "retail: 3 rows passed, 1 rejected",
        "retail_historical: 3 rows passed, 0 rejected",
        "product: 2 rows passed, 1 rejected",
    ]


def test_interrupted_backfill_resumes_with_missing_months(spark, sample_dir, tmp_path):
    output = tmp_path / "monthly"
    with stopped_at_write(2):
        backfill.backfill_monthly_runs(spark, sample_dir, output)
    completed_months_df = (
        backfill.monthly_mapping_table(spark, output).read().select("run_month")
    )
    assert completed_months_df.distinct().count() == 12
    expected = run_sql_definition(backfill.backfill_monthly_runs, sample_dir)
    assert (
        to_multiset(backfill.backfill_monthly_runs(spark, sample_dir, output))
        == expected
    )


def test_repair_is_idempotent(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    store = create_working_copy(tables.mapping())
    upkeep.repair_erased(store, tables.dictionary())
    first_run_rows = to_multiset(store.read())
    upkeep.repair_erased(store, tables.dictionary())
    assert to_multiset(store.read()) == first_run_rows


def test_refresh_applies_exactly_the_reported_changes(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    store = create_working_copy(tables.mapping())
    with stopped_at_write(1):
        upkeep.refresh(store, tables.dictionary())
    expected = to_multiset(tables.mapping())
    for key, term, change_kind in upkeep.refresh(store, tables.dictionary()).collect():
        expected[key, term] = int(change_kind == "insert")
    assert to_multiset(store.read()) == expected
    assert upkeep.refresh(store, tables.dictionary()).isEmpty()


def test_prune_retains_or_archives_every_pair_when_interrupted_between_writes(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    store = create_working_copy(tables.mapping())
    archive = mapping_table(spark, tmp_path / "archive")
    with stopped_at_write(2):
        upkeep.prune(store, tables.keys(), archive)
    assert to_multiset(store.read()) == to_multiset(tables.mapping())
    upkeep.prune(store, tables.keys(), archive)
    assert not archive.read().isEmpty()
    assert to_multiset(store.read()) + to_multiset(archive.read()) == to_multiset(
        tables.mapping().distinct()
    )


def test_merge_edits_is_idempotent_and_quarantines_invalid_edits(
    spark, odd_dir, tmp_path
):
    first_run_rows = to_multiset(
        edits.apply_master_edits(spark, odd_dir, tmp_path / "list")
    )
    store = edits.current_list_table(spark, tmp_path / "list")
    quarantined_df = edits.merge_edits(store, Tables(spark, odd_dir).master_edits())
    assert to_multiset(store.read()) == first_run_rows
    invalid_sql = """SELECT DISTINCT edit_id FROM master_strain_edits
        WHERE (strain <> '' AND edited_at IS NOT NULL AND edit_kind IN ('upsert', 'delete'))
            IS NOT TRUE"""
    assert to_multiset(quarantined_df.select("edit_id")) == to_multiset(
        select(odd_dir, invalid_sql)
    )
