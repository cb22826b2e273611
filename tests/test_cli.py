"""Tests that the CLI exposes every job and forwards its arguments."""

from pathlib import Path

import pytest

from emberfit import cli
from emberfit.sources.saves import Saves
from tests.comparing import assert_same_rows


def test_every_job_prints_help(capsys):
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            cli.main([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in cli.discover_jobs() if f"| `{name}` |" not in guide] == []


def test_parses_list_arguments_and_writes_result(spark, awkward_dir, output_dir):
    args = ["--rates", "0.1", "2", "--batch-sizes", "30", "--last-step", "200"]
    cli.main(["linear_settings_sweep", awkward_dir, *args, "--result", output_dir])
    result = spark.read.parquet(output_dir).select(
        "learning_rate", "batch_size", "diverged"
    )
    assert_same_rows(result, [(0.1, 30, False), (2.0, 30, True)])


def test_parses_streaming_arguments_and_prints_result(
    spark, awkward_dir, output_dir, capsys
):
    cli.main(
        [
            "stream_examples",
            awkward_dir,
            "--output-dir",
            output_dir,
            "--files-per-batch",
            "1",
        ]
    )
    assert "completed_at" in capsys.readouterr().out
    assert Saves(spark, f"{output_dir}/batches", "load").numbers == [0]
