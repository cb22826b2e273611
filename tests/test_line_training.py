"""Tests that the linear regression trainers match a step-by-step gradient descent reference implementation."""

from pathlib import Path

import numpy as np
import pytest

from emberfit.operators.batching import number_examples
from emberfit.operators.generation import random_line
from emberfit.operators.line_training import Batches, train_full_batch, train_async
from emberfit.plans import examples, line_scoring, line_training
from emberfit.sources.saves import Saves
from emberfit.sources.text_logs import parse_steps
from tests import by_hand, made_up
from tests.comparing import assert_same_rows, collect_rows, query_rows, read_text_lines
from tests.crashes import Crash, crash_before_commit


def shard_batches(data_dir: str, workers: int) -> dict[int, list[np.ndarray]]:
    shards = by_hand.split_into_shards(by_hand.load_valid_points(data_dir), workers)
    return {
        shard: by_hand.split_into_batches(points)
        for shard, points in shards.items()
        if len(points) >= 100
    }


def expected_stale_steps(
    shards: dict[int, list[np.ndarray]], last_step: int
) -> list[tuple]:
    steps = []
    params = np.array(by_hand.INITIAL_PARAMS)
    for iteration in range(last_step if shards else 0):
        stale_params = params
        for shard, batches in shards.items():
            loss, gradient = by_hand.linear_loss_and_gradient(
                stale_params, batches[iteration % len(batches)]
            )
            params = params - 0.1 * gradient
            steps.append((len(steps) + 1, shard, loss, *params.tolist()))
            if len(steps) == last_step:
                return steps
    return steps


def expected_synchronous_steps(
    shards: dict[int, list[np.ndarray]], last_step: int
) -> list[tuple]:
    iterations = range(last_step if shards else 0)
    global_batches = (
        np.vstack([batches[i % len(batches)] for batches in shards.values()])
        for i in iterations
    )
    return [
        (step, *values)
        for step, values in enumerate(by_hand.run_gradient_descent(global_batches), 1)
    ]


def write_linear_dataset(tmp_path, n_rows: int) -> str:
    rows = [(n * 3, 1, n % 17 / 17, n % 5 / 5) for n in range(n_rows)]
    return made_up.write_data_folder(tmp_path / "data", xy_examples=rows)


def test_first_steps_match_worked_example(spark):
    points = spark.createDataFrame(
        [(x, 0.68 * x + 1.2) for x in (0.0, 0.25, 0.5, 0.75)], "x double, y double"
    )
    expected = [
        (1, 1.609087500, 0.597875000, 0.253500000),
        (2, 0.955636097, 0.672455469, 0.448959375),
        (3, 0.568324159, 0.729113589, 0.599733340),
    ]
    assert_same_rows(train_full_batch(points, 0.1, 3), expected)


def test_async_training_with_stale_gradients(spark, data_dir):
    assert_same_rows(
        line_training.fit_linear(spark, data_dir),
        expected_stale_steps(shard_batches(data_dir, 2), 30_000),
    )


def test_async_training_writes_outputs_and_finishes_first_epoch_past_step_limit(
    spark, awkward_dir, output_dir
):
    shards = shard_batches(awkward_dir, 3)
    expected = expected_stale_steps(shards, 3 * max(map(len, shards.values())))
    assert_same_rows(
        line_training.fit_linear(
            spark, awkward_dir, output_dir, workers=3, last_step=4
        ),
        expected,
    )

    step, _, _, weight, bias = expected[-1]
    assert_same_rows(
        Saves(spark, f"{output_dir}/model").read_latest("line"), [(step, weight, bias)]
    )
    assert_same_rows(
        Saves(spark, f"{output_dir}/summary").read_latest("rows"),
        [("cost", 1, expected[0][2])],
    )
    verdict_counts = (
        Saves(spark, f"{output_dir}/quarantine")
        .read_latest("rows")
        .groupBy("verdict")
        .count()
    )
    assert_same_rows(verdict_counts, [("missing", 5), ("not_finite", 12)])

    log_df = spark.createDataFrame(
        enumerate(read_text_lines(f"{output_dir}/log"), 1),
        "line_no bigint, line string",
    )
    parsed_df = (
        parse_steps(log_df)
        .filter("kind = 'linear'")
        .select("line_no", "global_step", "loss", "weight", "bias")
    )
    assert_same_rows(
        parsed_df,
        [(step, step, *values) for step, _, *values in expected],
        tolerance=1e-6,
    )


@pytest.mark.parametrize(
    "n_rows, workers, last_step",
    [(99, 1, 5), (199, 2, 5), (250, 1, 5), (1399, 7, 1803)],
)
def test_drops_partial_batches_and_small_shards_and_stops_at_step_limit(
    spark, tmp_path, n_rows, workers, last_step
):
    data_dir = write_linear_dataset(tmp_path, n_rows)
    batches = Batches.of(
        number_examples(spark.read.parquet(f"{data_dir}/xy_examples.parquet")),
        workers,
        100,
    )
    assert_same_rows(
        train_async(batches, 0.1, last_step),
        expected_stale_steps(shard_batches(data_dir, workers), last_step),
    )


def test_seed_determines_initial_params(spark, tmp_path):
    data_dir = write_linear_dataset(tmp_path, 300)
    initial_params = random_line(spark, 3)
    assert -1 <= initial_params[0] < 1 and initial_params != by_hand.INITIAL_PARAMS
    steps = by_hand.run_gradient_descent(
        by_hand.split_into_batches(by_hand.load_valid_points(data_dir)),
        line=initial_params,
    )
    trace = line_training.fit_linear(spark, data_dir, workers=1, last_step=3, seed=3)
    assert_same_rows(
        trace, [(step, 0, *values) for step, values in enumerate(steps, 1)]
    )


def test_converges_just_below_learning_rate_limit_and_diverges_above(
    spark, awkward_dir
):
    limit = (
        line_scoring.rate_headroom(spark, awkward_dir)
        .filter("run_id = 1")
        .first()
        .sync_limit
    )
    points = by_hand.load_valid_points(awkward_dir, "dataset_id = 7")
    below, above = (
        by_hand.run_gradient_descent([points] * 1000, limit * factor)
        for factor in (0.99, 1.01)
    )
    assert below[-1][0] < below[0][0] < above[-1][0] / 1e6


def test_task_failure_propagates_to_caller(spark, tmp_path):
    table_path = Path(write_linear_dataset(tmp_path, 5000), "xy_examples.parquet")
    content = table_path.read_bytes()
    # Corrupt the data but keep the Parquet footer intact, so the read only fails inside the tasks.
    table_path.write_bytes(content[:4] + bytes(2000) + content[2004:])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        line_training.fit_linear(spark, str(table_path.parent))


@pytest.mark.parametrize(
    "n_rows, held", [(None, [100, 100]), (20_001, [10_001, 10_000])]
)
def test_recovers_true_params_from_synthetic_data(
    spark, empty_dir, output_dir, n_rows, held
):
    result = line_training.fit_generated_line(
        spark, empty_dir, output_dir, n_rows=n_rows
    )
    assert_same_rows(
        result, [(worker, held[worker], 15_000, 0.68, 1.2) for worker in (0, 1)]
    )
    assert_same_rows(
        Saves(spark, f"{output_dir}/model").read_latest("line"), [(30_000, 0.68, 1.2)]
    )
    assert len(read_text_lines(f"{output_dir}/log")) == 30_000


def test_synchronous_training(spark, data_dir, output_dir):
    shards = shard_batches(data_dir, 16)
    assert_same_rows(
        line_training.fit_linear_sync(spark, data_dir, output_dir),
        expected_synchronous_steps(shards, 2000),
    )
    assert Saves(spark, f"{output_dir}/model").latest == (2000 if shards else None)


def test_full_batch_training(spark, data_dir):
    points = by_hand.load_valid_points(data_dir)
    steps = by_hand.run_gradient_descent([points] * 2000 if len(points) else [])
    expected = [(step, *values) for step, values in enumerate(steps, 1)]
    assert_same_rows(line_training.fit_linear_full_batch(spark, data_dir), expected)


def expected_models_per_dataset(
    data_dir: str, batch_size: int, last_step: int
) -> list[tuple]:
    datasets = {
        dataset: by_hand.load_valid_points(
            data_dir,
            "dataset_id IS NULL" if dataset is None else f"dataset_id = {dataset}",
        )
        for (dataset,) in query_rows(
            data_dir, "SELECT DISTINCT dataset_id FROM xy_examples"
        )
    }
    expected = [
        (key, len(points), 0, None, None, None)
        for key, points in datasets.items()
        if 0 < len(points) < batch_size
    ]
    batches = {
        key: by_hand.split_into_batches(points, batch_size)
        for key, points in datasets.items()
        if len(points) >= batch_size
    }
    if batches:
        trajectories = by_hand.train_linear_models(
            list(batches.values()), [0.1], max(last_step, *map(len, batches.values()))
        )
        for (key, dataset_batches), trajectory in zip(batches.items(), trajectories):
            params = trajectory[max(last_step, len(dataset_batches)) - 1].tolist()
            expected.append(
                (
                    key,
                    len(datasets[key]),
                    len(dataset_batches),
                    *params,
                    by_hand.linear_loss_and_gradient(params, datasets[key])[0],
                )
            )
    return expected


def test_fits_one_model_per_dataset(spark, data_dir):
    assert_same_rows(
        line_training.fit_linear_per_dataset(spark, data_dir),
        expected_models_per_dataset(data_dir, 100, 30_000),
    )


def test_fits_one_model_per_dataset_with_more_batches_than_steps(spark, awkward_dir):
    result = line_training.fit_linear_per_dataset(
        spark, awkward_dir, batch_size=3, last_step=300
    )
    assert_same_rows(result, expected_models_per_dataset(awkward_dir, 3, 300))


def swept_settings(data_dir: str) -> list[tuple]:
    points = by_hand.load_valid_points(data_dir)
    validation, train = np.split(points, [len(points) // 12])
    rates, expected = [0.01, 0.1, 0.5, 1.5], []
    for batch_size in (50, 100, 1000):
        if len(train) < batch_size:
            expected += [(rate, batch_size, False, None, None, None) for rate in rates]
            continue
        trajectories = by_hand.train_linear_models(
            [by_hand.split_into_batches(train, batch_size)] * len(rates), rates, 30_000
        )
        for rate, trajectory in zip(rates, trajectories):
            if (np.abs(trajectory) > 1e12).any():
                expected.append((rate, batch_size, True, None, None, None))
            else:
                expected.append(
                    (
                        rate,
                        batch_size,
                        False,
                        *trajectory[-1].tolist(),
                        by_hand.linear_loss_and_gradient(trajectory[-1], validation)[0],
                    )
                )
    return expected


def test_hyperparameter_sweep(spark, data_dir):
    assert_same_rows(
        line_training.linear_settings_sweep(spark, data_dir), swept_settings(data_dir)
    )


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_worker_sweep(spark, data_dir):
    expected = []
    for workers in (2, 4, 8, 16):
        if not (shards := shard_batches(data_dir, workers)):
            continue
        points = np.vstack([batch for batches in shards.values() for batch in batches])
        runs = {
            "stale": expected_stale_steps(shards, 2000 * len(shards)),
            "sync": expected_synchronous_steps(shards, 2000),
        }
        for mode, steps in runs.items():
            params = steps[-1][-2:]
            if np.abs([step[-2:] for step in steps]).max() <= 1e12:
                expected.append(
                    (
                        workers,
                        mode,
                        False,
                        *params,
                        by_hand.linear_loss_and_gradient(params, points)[0],
                    )
                )
            else:
                expected.append((workers, mode, True, None, None, None))
    assert_same_rows(line_training.linear_worker_sweep(spark, data_dir), expected)


def test_fits_independent_model_per_shard(spark, data_dir):
    expected = []
    for shard, points in by_hand.split_into_shards(
        by_hand.load_valid_points(data_dir), 7
    ).items():
        _, weight, bias = by_hand.run_gradient_descent(
            by_hand.split_into_batches(points)
        )[-1]
        expected.append(
            (shard, len(points), len(points) // 100, weight, bias, "trained")
        )
    assert_same_rows(examples.map_shards(spark, data_dir), expected)


def test_fits_shard_model_across_multiple_blocks(spark, awkward_dir):
    points = by_hand.load_valid_points(awkward_dir)
    _, weight, bias = by_hand.run_gradient_descent(
        by_hand.split_into_batches(points, 2), rate=0.001
    )[-1]
    result = examples.map_shards(
        spark, awkward_dir, workers=1, rate=0.001, batch_size=2
    )
    assert_same_rows(
        result, [(0, len(points), len(points) // 2, weight, bias, "trained")]
    )


def test_omits_empty_shards_and_flags_small_shards(spark, tmp_path):
    result = examples.map_shards(spark, write_linear_dataset(tmp_path, 3))
    assert_same_rows(
        result, [(shard, 1, 0, 0.5, 0.0, "too_small") for shard in (0, 2, 4)]
    )


def expected_resumed_history(data_dir: str) -> list[tuple]:
    steps = by_hand.run_gradient_descent(
        by_hand.split_into_batches(by_hand.load_valid_points(data_dir))
    )
    return [
        (step, 1 if step <= len(steps) // 2 else 2, *values)
        for step, values in enumerate(steps, 1)
    ]


def test_resumed_training_matches_uninterrupted_run(spark, data_dir):
    assert_same_rows(
        line_training.resume_training(spark, data_dir),
        expected_resumed_history(data_dir),
    )


def test_resumed_training_with_single_batch(spark, tmp_path):
    data_dir = write_linear_dataset(tmp_path, 150)
    assert_same_rows(
        line_training.resume_training(spark, data_dir),
        expected_resumed_history(data_dir),
    )


def test_multi_worker_training_resumes_when_step_limit_is_raised(
    spark, awkward_dir, output_dir
):
    line_training.resume_training(
        spark, awkward_dir, output_dir, workers=3, last_step=39
    )
    history = line_training.resume_training(
        spark, awkward_dir, output_dir, workers=3, last_step=100, legs=1
    )
    steps = expected_stale_steps(shard_batches(awkward_dir, 3), 100)
    assert_same_rows(
        history,
        [(step, 1 + (step > 18) + (step > 39), *values) for step, _, *values in steps],
    )


def test_resumed_training_ignores_uncommitted_checkpoint(
    spark, awkward_dir, output_dir
):
    expected = expected_resumed_history(awkward_dir)
    with crash_before_commit(f"step={len(expected)}/"), pytest.raises(Crash):
        line_training.resume_training(spark, awkward_dir, output_dir)
    assert Saves(spark, f"{output_dir}/checkpoints").numbers == [len(expected) // 2]
    assert_same_rows(
        line_training.resume_training(spark, awkward_dir, output_dir), expected
    )
    assert_same_rows(
        line_training.resume_training(spark, awkward_dir, output_dir), expected
    )


def test_resumes_stopped_runs_to_completion(spark, data_dir, output_dir):
    latest_checkpoints = query_rows(
        data_dir,
        """SELECT run_id, dataset_id, coalesce(learning_rate, 0.1), coalesce(last_step, 30000), step, weight, bias
           FROM linear_checkpoints JOIN train_runs USING (run_id)
           WHERE is_committed AND isfinite(weight) AND isfinite(bias) AND dataset_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY step DESC, checkpoint_id DESC) = 1""",
    )
    expected = []
    for run, dataset, rate, last_step, step, *params in latest_checkpoints:
        points = by_hand.load_valid_points(data_dir, f"dataset_id = {dataset}")
        if step < last_step and len(points):
            _, *params = by_hand.run_gradient_descent(
                [points] * (last_step - step), rate, params
            )[-1]
            expected.append(
                (
                    run,
                    step,
                    last_step - step,
                    *(params if np.abs(params).max() <= 1e12 else (None, None)),
                )
            )

    assert_same_rows(
        line_training.resume_stopped_runs(spark, data_dir, output_dir), expected
    )
    saved = collect_rows(
        spark.read.parquet(f"{output_dir}/checkpoints").select("run_id", "step")
    )
    assert set(saved) == {
        (run, step + added_steps)
        for run, step, added_steps, weight, _ in expected
        if weight is not None
    }
