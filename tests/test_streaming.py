"""Streaming jobs produce the same tables regardless of arrival order, batching and restarts."""

import gc
import random
import uuid
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest

from namesieve.functions.kernels import track_spread
from namesieve.operators.dictionary import Dictionary
from namesieve.sources.stored import mapping_table
from namesieve.sources.tables import Tables
from namesieve.streaming import alerts, listings, mapping
from namesieve.streaming.batches import (
    EDIT_SCHEMA,
    LISTING_SCHEMA,
    Schedule,
    batch_number,
    replay_as_stream,
    read_parquet_stream,
)
from tests.odd_rows import make_edge_case_tables
from tests.support import (
    to_multiset,
    run_sql_definition,
    session_settings,
    stopped_at_write,
    write_rows,
    write_tables,
)


@pytest.fixture
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "checkpoint"))


@pytest.fixture
def shuffled(spark, tmp_path):
    """Return a factory that streams an edge-case table in random order over three micro-batches."""

    def make_stream(table_name: str, schema: str = LISTING_SCHEMA):
        rows = make_edge_case_tables()[table_name]
        random.Random(9).shuffle(rows)
        for batch_id in range(3):
            write_rows(
                tmp_path / table_name / f"{batch_id}.parquet",
                table_name,
                rows[batch_id::3],
            )
        return read_parquet_stream(spark, str(tmp_path / table_name), schema, 1)

    return make_stream


class FailingSchedule(Schedule):
    """Fails after the second batch is written but before it is committed to the checkpoint."""

    def start(self, stream, process_batch):
        def process_then_fail(batch_df, batch_label):
            process_batch(batch_df, batch_label)
            assert batch_number(batch_label) == 0, "stopped"

        return super().start(stream, process_then_fail)


def run_with_restarts(start_query, *args):
    """Fail a query during its first write and after its second batch, then run it to completion."""
    *inputs, schedule = args
    with stopped_at_write(1):
        start_query(*args).awaitTermination()
    with pytest.raises(Exception, match="stopped"):
        start_query(*inputs, FailingSchedule(schedule.checkpoint)).awaitTermination()
    start_query(*args).awaitTermination()


def test_single_file_is_replayed_in_multiple_batches(tables, schedule):
    batches = []
    stream = replay_as_stream(tables, "retail", LISTING_SCHEMA)
    schedule.start(
        stream, lambda batch_df, batch_label: batches.append(to_multiset(batch_df))
    ).awaitTermination()
    assert len(batches) == 3
    assert sum(batches, to_multiset([])) == to_multiset(tables.read("retail"))


def test_matching_resumes_after_failure(
    spark, tmp_path, odd_dir, tables, shuffled, schedule
):
    table = mapping_table(spark, tmp_path / "table")
    table.replace(tables.mapping())
    run_with_restarts(
        mapping.start_matching, shuffled("retail"), tables.entries(), table, schedule
    )
    new_rows = run_sql_definition(mapping.stream_incremental_match, odd_dir)
    assert to_multiset(table.read()) == to_multiset(tables.mapping()) + new_rows


def test_subsequent_batch_does_not_read_mapping_table(
    spark, tmp_path, tables, schedule, monkeypatch
):
    table = mapping_table(spark, tmp_path / "table")
    table.replace(spark.range(5_000).selectExpr("id AS strain", "'' AS master_strain"))

    def ingest_and_count_input_rows(filename: str, *names: str) -> int:
        write_rows(tmp_path / "arrivals" / filename, "retail", names)
        stream = read_parquet_stream(
            spark, str(tmp_path / "arrivals"), LISTING_SCHEMA, 1
        )
        query = mapping.start_matching(stream, tables.entries(), table, schedule)
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    assert ingest_and_count_input_rows("a.parquet", "#1", "#5000") == 5_002
    monkeypatch.setattr(table, "read", None)
    assert ingest_and_count_input_rows("b.parquet", "#2", "#5000", "#5001") == 3
    assert to_multiset(spark.read.parquet(table.location)) == to_multiset(
        (str(key), "") for key in range(5_002)
    )


def test_searches_only_for_terms_missing_from_mapping(spark, tmp_path, monkeypatch):
    table = mapping_table(spark, tmp_path / "table")
    searched_terms = []
    table.replace(
        spark.createDataFrame([("ogkush", "kush"), ("haze", "")], table.schema)
    )

    def dictionary_spy(terms_df, size):
        searched_terms.extend(row.master_strain for row in terms_df.collect())
        return Dictionary(terms_df, size)

    def apply_edits(**listed_by_term: bool):
        decisions_df = spark.createDataFrame(
            listed_by_term.items(), "master_strain string, listed boolean"
        )
        mapping.apply_decisions(table, decisions_df)

    monkeypatch.setattr(mapping, "Dictionary", dictionary_spy)
    original_files = table.read().inputFiles()
    apply_edits(kush=True, og=False)
    assert (searched_terms, table.read().inputFiles()) == ([], original_files)
    apply_edits(kush=False, haze=True)
    assert (searched_terms, to_multiset(table.read())) == (
        ["haze"],
        to_multiset([("ogkush", ""), ("haze", "haze")]),
    )


def test_edit_stream_resumes_after_failure(
    spark, tmp_path, odd_dir, tables, shuffled, schedule
):
    table = mapping_table(spark, tmp_path / "table")
    table.replace(tables.dictionary().mapping(tables.keys()))
    edit_stream = shuffled("master_strain_edits", EDIT_SCHEMA)
    run_with_restarts(mapping.start_following_edits, edit_stream, table, schedule)
    assert to_multiset(table.read()) == run_sql_definition(
        mapping.stream_master_edits, odd_dir
    )


def test_tagging_resumes_after_failure(
    spark, tmp_path, odd_dir, tables, shuffled, schedule
):
    table = listings.live_listings_table(spark, tmp_path / "table")
    args = shuffled("retail"), tables.dictionary(), table, schedule
    run_with_restarts(listings.start_tagging, *args)
    assert to_multiset(table.read()) == run_sql_definition(
        listings.stream_tag_listings, odd_dir
    )


def test_counting_resumes_after_failure(
    spark, tmp_path, odd_dir, tables, shuffled, schedule
):
    table = listings.daily_counts_table(spark, tmp_path / "table")
    args = shuffled("retail"), tables.dictionary(), table, schedule
    run_with_restarts(listings.start_counting, *args)
    assert to_multiset(table.read()) == run_sql_definition(
        listings.stream_daily_term_counts, odd_dir
    )


def test_direct_parquet_read_returns_one_current_row_per_key_after_each_batch(
    spark, tmp_path, tables
):
    dictionary = tables.dictionary()
    rows = make_edge_case_tables()["retail"]
    random.Random(10).shuffle(rows)
    jobs = {
        listings.stream_tag_listings: (
            listings.live_listings_table,
            listings.start_tagging,
        ),
        listings.stream_daily_term_counts: (
            listings.daily_counts_table,
            listings.start_counting,
        ),
        alerts.stream_unmatched_alerts: (alerts.alerts_table, alerts.start_alerting),
        listings.stream_key_registry: (
            listings.registry_table,
            lambda df, _, *args: listings.start_registering(
                df, df.where("false"), *args
            ),
        ),
    }
    for batch_id, cumulative_rows in enumerate((rows[::2], rows)):
        write_rows(
            tmp_path / "arrivals" / f"{batch_id}.parquet", "retail", rows[batch_id::2]
        )
        snapshot = make_edge_case_tables() | {
            "retail": cumulative_rows,
            "retail_historical": [],
        }
        data_dir = write_tables(tmp_path / f"after-{batch_id}", **snapshot)
        for job, (open_table, start_query) in jobs.items():
            stream = read_parquet_stream(
                spark, str(tmp_path / "arrivals"), LISTING_SCHEMA, 1
            )
            path = tmp_path / job.__name__
            schedule = Schedule(f"{path}-checkpoint")
            start_query(
                stream, dictionary, open_table(spark, path), schedule
            ).awaitTermination()
            assert to_multiset(pq.read_table(path)) == run_sql_definition(job, data_dir)


def test_supports_catalog_table_as_sink(spark, odd_dir, tables, shuffled, schedule):
    table_name = f"counts{uuid.uuid4().hex}"
    table = listings.daily_counts_table(spark, f"catalog:{table_name}")
    args = shuffled("retail"), tables.dictionary(), table, schedule
    run_with_restarts(listings.start_counting, *args)
    expected = run_sql_definition(listings.stream_daily_term_counts, odd_dir)
    assert to_multiset(spark.newSession().table(table_name)) == expected


def test_batch_is_counted_once_across_equivalent_checkpoint_paths(
    spark, tmp_path, odd_dir, tables, shuffled, schedule
):
    table = listings.daily_counts_table(spark, tmp_path / "table")
    args = shuffled("retail"), tables.dictionary(), table
    failing_schedule = FailingSchedule(schedule.checkpoint)
    with pytest.raises(Exception, match="stopped"):
        listings.start_counting(*args, failing_schedule).awaitTermination()
    listings.start_counting(
        *args, Schedule(f"file:{schedule.checkpoint}/")
    ).awaitTermination()
    assert to_multiset(table.read()) == run_sql_definition(
        listings.stream_daily_term_counts, odd_dir
    )


def test_key_registry_resumes_after_failure(
    spark, tmp_path, odd_dir, shuffled, schedule
):
    table = listings.registry_table(spark, tmp_path / "table")
    streams = shuffled("retail"), shuffled("retail_historical")
    run_with_restarts(listings.start_registering, *streams, table, schedule)
    assert to_multiset(table.read()) == run_sql_definition(
        listings.stream_key_registry, odd_dir
    )


def test_alerting_resumes_after_failure(
    spark, tmp_path, odd_dir, tables, shuffled, schedule
):
    table = alerts.alerts_table(spark, tmp_path / "table")
    args = shuffled("retail"), tables.dictionary(), table, schedule
    run_with_restarts(alerts.start_alerting, *args)
    assert to_multiset(table.read()) == run_sql_definition(
        alerts.stream_unmatched_alerts, odd_dir
    )


def test_alert_fires_on_third_store_and_is_backdated_by_late_data(
    spark, tmp_path, tables, schedule
):
    table = alerts.alerts_table(spark, tmp_path / "table")

    def ingest_and_get_alerts(filename: str, *store_day_pairs: tuple[int, int]):
        rows = [
            {
                "strain": "Mystery",
                "store_id": store_id,
                "seen_at": datetime(2025, 1, day),
            }
            for store_id, day in store_day_pairs
        ]
        write_rows(tmp_path / "arrivals" / filename, "retail", rows)
        stream = read_parquet_stream(
            spark, str(tmp_path / "arrivals"), LISTING_SCHEMA, 1
        )
        query = alerts.start_alerting(stream, tables.dictionary(), table, schedule)
        query.awaitTermination()
        return [tuple(row) for row in table.read().collect()]

    assert ingest_and_get_alerts("a.parquet", (1, 10), (1, 11), (2, 12)) == []
    assert ingest_and_get_alerts("b.parquet", (3, 20)) == [
        ("mystery", 3, datetime(2025, 1, 20))
    ]
    assert ingest_and_get_alerts("c.parquet", (4, 1)) == [
        ("mystery", 4, datetime(2025, 1, 12))
    ]


def test_keys_below_store_threshold_do_not_accumulate_in_worker_memory(
    spark, tmp_path, tables, schedule, monkeypatch
):
    def track_spread_with_memory_check(limit, key, batches, state):
        if key[0].endswith("00"):
            gc.collect()
            n_frames = sum(type(obj) is pd.DataFrame for obj in gc.get_objects())
            if n_frames > 100:
                raise MemoryError(f"a worker holds {n_frames} frames")
        return track_spread(limit, key, batches, state)

    monkeypatch.setattr(alerts, "track_spread", track_spread_with_memory_check)
    seen_at = datetime(2025, 1, 1)
    name_store_pairs = [
        (f"Mystery {i}", store_id) for i in range(2_000) for store_id in (1, 2)
    ]
    name_store_pairs += [("Mystery", store_id) for store_id in (1, 2, 3)]
    rows = [
        {"strain": name, "store_id": store_id, "seen_at": seen_at}
        for name, store_id in name_store_pairs
    ]
    write_rows(tmp_path / "arrivals" / "a.parquet", "retail", rows)
    stream = read_parquet_stream(spark, str(tmp_path / "arrivals"), LISTING_SCHEMA, 1)
    table = alerts.alerts_table(spark, tmp_path / "table")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        alerts.start_alerting(
            stream, tables.dictionary(), table, schedule
        ).awaitTermination()
    assert to_multiset(table.read()) == to_multiset([("mystery", 3, seen_at)])
