"""CLI tests covering the full lifecycle of a mapping."""

import json

import pytest

from namesieve.cli import main
from namesieve.jobs import discover_jobs
from tests.support import to_multiset, write_rows, write_tables


@pytest.fixture
def data(spark, tmp_path):
    return write_tables(
        tmp_path / "data",
        retail=["OG Kush", "Blue Dream", "Dream Queen"],
        master_strain_list=["kush", "dream"],
        strain_matches=[
            "ogkush",
            "gone",
            {"strain": "dreamqueen", "master_strain": ""},
        ],
    )


def test_bucketed_table_can_be_used_as_mapping(spark, data):
    main(
        [
            "bucket",
            f"--mapping={data}/strain_matches.parquet",
            "--table=by_key",
            "--buckets=3",
        ]
    )
    input_args = (
        f"--source={data}/retail.parquet",
        f"--master={data}/master_strain_list.parquet",
    )
    main(["match", "--mapping=catalog:by_key", *input_args])
    expected = {"ogkush": None, "gone": None, "dreamqueen": "", "bluedream": "dream"}
    assert dict(spark.table("by_key").collect()) == expected


def test_mapping_lifecycle(spark, tmp_path, data, capsys):
    source_arg = f"--source={data}/retail.parquet"
    master_arg = f"--master={data}/master_strain_list.parquet"

    def run_and_read_mapping(command: str, *options: str) -> dict:
        main([command, f"--mapping={tmp_path}/mapping", *options])
        return dict(spark.read.parquet(f"{tmp_path}/mapping").collect())

    spark.read.parquet(f"{data}/strain_matches.parquet").write.parquet(
        f"{tmp_path}/mapping"
    )
    expected = {"ogkush": None, "gone": None, "dreamqueen": ""}
    expected["bluedream"] = "dream"
    assert run_and_read_mapping("match", source_arg, master_arg) == expected
    assert json.loads(capsys.readouterr().out)["pending_keys"] == 1
    del expected["gone"]
    assert (
        run_and_read_mapping("prune", source_arg, f"--archive={tmp_path}/archive")
        == expected
    )
    expected["ogkush"] = "kush"
    assert run_and_read_mapping("repair", master_arg) == expected
    expected["dreamqueen"] = "dream"
    assert run_and_read_mapping("refresh", master_arg) == expected
    write_rows(tmp_path / "arrivals" / "0.parquet", "retail", ["Mystery", "OG KUSH"])
    stream_args = f"--folder={tmp_path}/arrivals", f"--checkpoint={tmp_path}/checkpoint"
    assert run_and_read_mapping("follow", master_arg, *stream_args) == expected | {
        "mystery": ""
    }
    assert run_and_read_mapping("publish", source_arg, master_arg) == expected
    assert run_and_read_mapping("rebuild", source_arg, master_arg) == expected


@pytest.mark.parametrize("every, n_files", [(0, 3), (3, 1)])
def test_compacts_small_streaming_output_files(
    spark, tmp_path, data, capsys, every, n_files
):
    mapping_arg = f"--mapping={tmp_path}/mapping"
    for i in range(3):
        write_rows(tmp_path / "arrivals" / f"{i}.parquet", "retail", [f"Kush {i}"])
    stream_args = f"--folder={tmp_path}/arrivals", f"--checkpoint={tmp_path}/checkpoint"
    options = f"--master={data}/master_strain_list.parquet", f"--compact-every={every}"
    main(["follow", mapping_arg, *stream_args, *options, "--files-per-batch=1"])
    assert len(spark.read.parquet(f"{tmp_path}/mapping").inputFiles()) >= n_files
    main(["compact", mapping_arg])
    assert bool(json.loads(capsys.readouterr().out)["superseded_files"]) == (
        n_files > 1
    )
    mapping_df = spark.read.parquet(f"{tmp_path}/mapping")
    assert len(mapping_df.inputFiles()) == 1
    assert to_multiset(mapping_df) == to_multiset(
        (f"kush{i}", "kush") for i in range(3)
    )


def test_runs_job_by_name(spark, tmp_path, data):
    main(["run", "pending_keys", f"--data={data}", f"--output={tmp_path}/pending"])
    assert to_multiset(spark.read.parquet(f"{tmp_path}/pending")) == to_multiset(
        [("bluedream",)]
    )


def test_lists_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_jobs()
    )
