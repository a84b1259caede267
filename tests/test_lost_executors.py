"""Test that jobs return the same rows and counts when shuffle output is lost mid-run."""

import threading
from contextlib import contextmanager

import pytest

from namesieve.jobs import discover_jobs
from tests.support import to_multiset, run_sql_definition, session_settings


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering all map output during each job's final stage."""
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()
    faulted_stages = set()

    def inject_faults():
        while not stop_event.wait(0.002):
            for job in filter(
                None, map(tracker.getJobInfo, tracker.getActiveJobsIds())
            ):
                stage = tracker.getStageInfo(max(job.stageIds, default=-1))
                if (
                    stage
                    and stage.numActiveTasks > 1
                    and stage.stageId not in faulted_stages
                ):
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )
                    faulted_stages.add(stage.stageId)

    # Use more tasks than cores so some have yet to fetch their input when the fault is injected.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(4 * spark.sparkContext.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    thread = threading.Thread(target=inject_faults)
    thread.start()
    try:
        with session_settings(spark, shuffle_conf):
            yield
    finally:
        stop_event.set()
        thread.join()
    assert any(
        stage and stage.currentAttemptId > 0
        for stage in map(tracker.getStageInfo, faulted_stages)
    )


@pytest.mark.parametrize("name", ["sort_pairs", "tag_listings", "term_families"])
def test_lost_shuffle_output_does_not_change_results(spark, sample_dir, name):
    job = discover_jobs()[name]
    with losing_shuffle_output(spark):
        rows = to_multiset(job(spark, sample_dir))
    assert rows == run_sql_definition(job, sample_dir)
