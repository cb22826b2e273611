"""Jobs resume a matching run in an existing output directory and reject a mismatched one."""

from functools import partial

import pytest

from emberfit.plans import classifier_training, line_training, parameters
from emberfit.sources.run_folders import DifferentRun
from emberfit.sources.saves import Saves
from tests import made_up
from tests.comparing import assert_same_rows, collect_rows
from tests.crashes import Crash, crash_before_commit

# Job name -> (job configured for a short run, last output written, setting that causes a run mismatch).
RUNS = {
    "apply_gradients": (parameters.apply_gradients, "adam", {"adam_rate": 0.5}),
    "replay_gradients": (parameters.replay_gradients, "checkpoints", {"rate": 0.5}),
    "fit_linear": (
        partial(line_training.fit_linear, last_step=40),
        "model",
        {"workers": 3},
    ),
    "fit_linear_sync": (
        partial(line_training.fit_linear_sync, last_step=40),
        "model",
        {"batch_size": 50},
    ),
    "fit_mlp": (
        partial(classifier_training.fit_mlp, hidden_units=5, last_step=40),
        "results",
        {"steps_per_turn": 9},
    ),
    "fit_mlp_sync": (
        partial(
            classifier_training.fit_mlp_sync,
            hidden_units=5,
            last_step=2,
            batches_per_epoch=2,
        ),
        "predictions",
        {"workers": 2},
    ),
}


@pytest.fixture(scope="module")
def changed_dir(tmp_path_factory) -> str:
    """Write the edge-case tables with the same row counts but different values."""
    tables = made_up.awkward_tables()
    overrides = {
        "gradient_pushes": [(*row[:-1], 1.0) for row in tables["gradient_pushes"]],
        "xy_examples": [(*row[:-1], 1.0) for row in tables["xy_examples"]],
        "digit_images": [(*row[:3], 1, row[4]) for row in tables["digit_images"]],
        "idx_files": [
            (*row[:-1], b"" if row[0] == "plain-labels.idx" else row[-1])
            for row in tables["idx_files"]
        ],
    }
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("changed"), **tables | overrides
    )


@pytest.mark.parametrize("name", RUNS)
def test_resumes_crashed_run_and_rejects_mismatched_runs(
    spark, awkward_dir, changed_dir, output_dir, name
):
    job, last_output, other_setting = RUNS[name]
    with crash_before_commit(f"/{last_output}/"), pytest.raises(Crash):
        job(spark, awkward_dir, output_dir)
    with pytest.raises(DifferentRun, match="input was"):
        job(spark, changed_dir, output_dir)
    assert_same_rows(
        job(spark, awkward_dir, output_dir), collect_rows(job(spark, awkward_dir))
    )
    assert len(Saves(spark, f"{output_dir}/{last_output}").numbers) == 1
    with pytest.raises(DifferentRun, match=f"{next(iter(other_setting))} was"):
        job(spark, awkward_dir, output_dir, **other_setting)


@pytest.mark.parametrize("name, last_step", [("fit_linear", 60), ("fit_mlp_sync", 4)])
def test_completed_run_resumes_with_higher_step_limit(
    spark, awkward_dir, output_dir, name, last_step
):
    job, last_output, _ = RUNS[name]
    job(spark, awkward_dir, output_dir)
    resumed_df = job(spark, awkward_dir, output_dir, last_step=last_step)
    assert_same_rows(
        resumed_df, collect_rows(job(spark, awkward_dir, last_step=last_step))
    )
    assert Saves(spark, f"{output_dir}/{last_output}").latest == last_step
    with pytest.raises(DifferentRun, match="job was"):
        line_training.fit_linear_sync(spark, awkward_dir, output_dir)
