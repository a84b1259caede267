"""Test that corpus jobs return the same rows when shuffle output is lost mid-run."""

import pytest

from namesieve.llm import jobs
from tests.llm.corpus import collect_sorted
from tests.test_lost_executors import losing_shuffle_output


@pytest.mark.parametrize(
    "job",
    [
        jobs.stored_token_ids,
        jobs.exact_copies,
        jobs.repeated_lines,
        jobs.token_alignment,
        jobs.sentence_piece_round_trip,
        jobs.benchmark_like_sample,
    ],
)
def test_lost_shuffle_output_does_not_change_results(spark, sample_dir, job):
    with losing_shuffle_output(spark):
        rows = collect_sorted(job(spark, sample_dir))
    assert rows == collect_sorted(job(spark, sample_dir))
