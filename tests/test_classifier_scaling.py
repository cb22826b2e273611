"""Test classifier accuracy across worker counts, stale-gradient updates and training directly on digit folders."""

import gzip
from collections import Counter
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from emberfit.network import Layout, adam_update, loss_and_gradient
from emberfit.operators import local_steps, stale_steps
from emberfit.operators.dealing import TrainingSet
from emberfit.operators.generation import random_network
from emberfit.operators.local_steps import RoundSettings
from emberfit.plans import classifier_training
from emberfit.sources.digit_folders import publish_scans
from emberfit.sources.models import restore_network
from emberfit.sources.saves import Saves
from emberfit.sources.tables import literal_table, read_table
from tests import by_hand, made_up
from tests.comparing import assert_same_rows, collect_rows
from tests.crashes import Crash, crash_before_commit
from tests.test_classifier_training import accuracy


@pytest.mark.parametrize("workers", [1, 8, 256, 5000])
def test_sync_interval_starts_short_and_grows_to_limit(workers):
    settings = RoundSettings(workers, steps_per_turn=250, first_turn_steps=1000)
    sync_steps = [0]
    while len(sync_steps) < 100:
        sync_steps.append(settings.turn_end(sync_steps[-1]))
    assert (
        sync_steps[1] < 1000 + workers
        and sync_steps[-1] - sync_steps[-2] == 250 * workers
    )
    assert all(step % workers == 0 for step in sync_steps)


def test_accuracy_is_maintained_across_worker_counts(
    spark, large_sample_dir, output_dir
):
    scores_df = classifier_training.mlp_worker_scaling(
        spark, large_sample_dir, output_dir
    )
    for workers, n_batches in [(8, 1250), (64, 157), (256, 40)]:
        rows = collect_rows(
            scores_df.filter(col("workers") == workers).select("label", "probs", "loss")
        )
        assert accuracy([row[:2] for row in rows]) >= 0.94
        results, checkpoints = (
            Saves(spark, f"{output_dir}/workers={workers}/{x}")
            for x in ("results", "checkpoints")
        )
        assert_same_rows(
            results.read_latest("workers"),
            [(worker, n_batches) for worker in range(workers)],
        )
        assert results.read_latest("report").first().validation_loss == pytest.approx(
            sum(row[2] for row in rows)
        )
        assert restore_network(checkpoints, Layout()).step == workers * n_batches


def test_fit_mlp_reaches_target_accuracy_with_many_workers(spark, large_sample_dir):
    scores_df = classifier_training.fit_mlp(spark, large_sample_dir, workers=256)
    assert accuracy(collect_rows(scores_df.select("label", "probs"))) >= 0.94


def test_every_worker_receives_batches_on_tiny_table(spark, tmp_path, output_dir):
    tiny_dir = made_up.write_data_folder(
        tmp_path, digit_images=[(n, 1, [n] * 784, n % 10, None) for n in range(12)]
    )
    scores_df = classifier_training.mlp_worker_scaling(
        spark, tiny_dir, output_dir, (40,), hidden_units=5, last_step=70
    )
    assert_same_rows(scores_df.select("workers", "image_id"), [(40, 0)])
    assert_same_rows(
        Saves(spark, f"{output_dir}/workers=40/results").read_latest("workers"),
        enumerate([2] * 40),
    )


@pytest.mark.parametrize(
    "n_examples, workers, steps_per_turn",
    [(120, 4, 3), (121, 4, 3), (97, 3, 50), (20, 1, 3)],
)
def test_epoch_covers_all_examples_with_minimal_equal_shards(
    spark, n_examples, workers, steps_per_turn
):
    settings = RoundSettings(workers, 5, steps_per_turn)
    layout = Layout(inputs=1, hidden=2)
    examples_df = spark.range(n_examples).selectExpr(
        "id", "array(float(id)) AS features", "int(id % 10) AS label"
    )
    original_take_turn = local_steps._take_turn
    batches = {worker: [] for worker in range(workers)}

    def record_batches(networks, rates, sharded_df, settings, select_batches):
        rows = sharded_df.collect()
        for worker, worker_batches in batches.items():
            shard = np.array(
                [row.features[0] for row in rows if row.worker == worker], int
            )
            worker_batches.extend(shard[select_batches(worker, len(shard))])
        return original_take_turn(networks, rates, sharded_df, settings, select_batches)

    def train(last_step: int) -> list[int]:
        initial_network = random_network(spark, layout, 0)
        training_set = TrainingSet(examples_df, ["id"], n_examples)
        results = local_steps.train_in_rounds(
            [initial_network], [0.01], training_set, settings, last_step
        )
        return [
            worker
            for result in results
            for worker in result.trace["worker"].to_pylist()
        ]

    batches_per_worker = -(-n_examples // (5 * workers))
    assert Counter(train(last_step=1)) == dict.fromkeys(
        range(workers), batches_per_worker
    )
    with mock.patch.object(local_steps, "_take_turn", record_batches):
        train(last_step=2 * batches_per_worker * workers)
    used_ids = np.array(list(batches.values()))
    assert used_ids.shape == (workers, 2 * batches_per_worker, 5)
    for epochs in (1, 2):
        assert (
            np.bincount(
                used_ids[:, : epochs * batches_per_worker].ravel(), minlength=n_examples
            ).min()
            == epochs
        )


def test_worker_scaling_returns_no_rows_for_empty_input(spark, empty_dir):
    assert classifier_training.mlp_worker_scaling(
        spark, empty_dir, worker_counts=(64,)
    ).isEmpty()


def test_fit_digit_folders_excludes_test_files_from_training(
    spark, sample_dir, tmp_path, output_dir
):
    labels = [label for _, label in by_hand.load_labelled_images(sample_dir).values()]
    publish_scans(
        read_table(spark, sample_dir, "digit_images"),
        f"{tmp_path}/digits",
        folder_images=1000,
    )
    expected, n_train = [], 0
    for folder, folder_labels in enumerate([labels[:1000], labels[1000:]]):
        n_train_val = len(folder_labels) - len(folder_labels) // 7
        splits = {
            "validation": folder_labels[: n_train_val // 12],
            "test": folder_labels[n_train_val:],
        }
        expected += [
            (str(folder), split, *image)
            for split, split_labels in splits.items()
            for image in enumerate(split_labels)
        ]
        n_train += n_train_val - n_train_val // 12

    # Simulate corruption: the test files are unreadable until the last checkpoint is saved.
    test_files = {path: path.read_bytes() for path in tmp_path.glob("digits/*/t10k-*")}
    for path in test_files:
        path.write_bytes(gzip.compress(b"not yet"))
    original_train = classifier_training._train_with_checkpoints

    def train_and_restore_files(*args):
        network = original_train(*args)
        for path, content in test_files.items():
            path.write_bytes(content)
        return network

    with mock.patch.object(
        classifier_training, "_train_with_checkpoints", train_and_restore_files
    ):
        scores_df = classifier_training.fit_digit_folders(
            spark, f"{tmp_path}/digits", output_dir
        )
    assert_same_rows(
        scores_df.drop("probs", "loss"), [(*image, n_train) for image in expected]
    )
    assert accuracy(collect_rows(scores_df.select("label", "probs"))) >= 0.88
    losses = dict(collect_rows(scores_df.groupBy("split").sum("loss")))
    report_df = (
        Saves(spark, f"{output_dir}/results")
        .read_latest("report")
        .select("step", "validation_loss", "test_loss")
    )
    assert_same_rows(report_df, [(10_000, losses["validation"], losses["test"])])


@pytest.mark.parametrize("workers", [2, 3])
def test_stale_steps_match_sequential_reference_after_crash_recovery(
    spark, awkward_dir, output_dir, monkeypatch, workers
):
    images = by_hand.load_labelled_images(awkward_dir)
    settings = {"workers": workers, "last_step": 23, "snapshot_every": 5}
    training_set = TrainingSet(
        literal_table(spark, [(n,) for n in images], "image_id bigint"),
        ["image_id"],
        len(images),
    )
    sampled_rows = sorted(
        collect_rows(
            stale_steps.sample_batches(
                training_set, stale_steps.StaleSettings(**settings)
            )
        )
    )
    state = random_network(spark, Layout(), 0).state.astype(np.float32)
    worker_params = dict.fromkeys(range(workers), (0, state[0].copy()))
    expected = []
    snapshots = {}
    for step in range(1, 24):
        worker, batch = (step - 1) % workers, [
            images[image_id]
            for image_id, batch_index in sampled_rows
            if batch_index == step - 1
        ]
        x, labels = np.array([x for x, _ in batch], np.float32), np.array(
            [label for _, label in batch]
        )
        assert len(batch) == 100
        last_sync_step, values = worker_params[worker]
        loss, gradient = loss_and_gradient(Layout(), values, x, labels)
        adam_update(state, gradient, 0.01, step)
        worker_params[worker] = step, state[0].copy()
        if step % 5 == 0:
            snapshots[step] = float(np.linalg.norm(state[0]))
        expected.append(
            (
                step,
                worker,
                (step - 1) // workers + 1,
                step - 1 - last_sync_step,
                loss,
                snapshots.get(step),
            )
        )

    monkeypatch.setattr(stale_steps, "LEG_EXAMPLES", 700)
    with crash_before_commit("leg=2/"), pytest.raises(Crash):
        classifier_training.mlp_step_trace(spark, awkward_dir, output_dir, **settings)
    assert_same_rows(
        classifier_training.mlp_step_trace(spark, awkward_dir, output_dir, **settings),
        expected,
        1e-3,
    )
    assert len(list(Path(output_dir).glob("checkpoints/leg=0/*/"))) == 1
    snapshots_df = stale_steps.read_snapshots(
        Saves(spark, f"{output_dir}/checkpoints", "leg")
    )
    assert_same_rows(
        snapshots_df.groupBy("step").agg(expr("sqrt(sum(value * value))")),
        snapshots.items(),
        1e-3,
    )


def test_full_stale_gradient_run_reduces_loss(spark, sample_dir):
    steps = sorted(collect_rows(classifier_training.mlp_step_trace(spark, sample_dir)))
    assert [step[:4] for step in steps] == [
        (n + 1, n % 2, n // 2 + 1, min(n, 1)) for n in range(10_000)
    ]
    assert [step[0] for step in steps if step[5]] == list(range(100, 10_001, 100))
    losses = np.array([step[4] for step in steps])
    assert 200 < losses[0] < 280 and losses[-1000:].mean() < min(
        30, losses[:100].mean() / 2
    )
