"""Tests for the MLP trainers: exact checks for deterministic updates, holdout accuracy for stochastic training."""

import json
import shutil
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from emberfit.network import Layout, Network, adam_update, loss_and_gradient
from emberfit.operators import dealing
from emberfit.operators.dealing import Deal, TrainingSet
from emberfit.operators.local_steps import (
    RoundSettings,
    train_one_epoch,
    train_in_rounds,
)
from emberfit.operators.lockstep import train_in_lockstep
from emberfit.plans import classifier_scoring, classifier_training
from emberfit.sources.models import ShapeMismatch, restore_network
from emberfit.sources.run_folders import DifferentRun
from emberfit.sources.saves import Saves
from emberfit.sources.text_logs import (
    parse_elapsed_seconds,
    parse_steps,
    parse_validation_loss,
)
from emberfit.streaming import scans
from tests import by_hand, made_up
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    query_rows,
    read_text_lines,
)
from tests.crashes import Crash, crash_before_commit

N_MARKED = 240


@pytest.fixture(scope="module")
def marked_examples(spark) -> TrainingSet:
    """Build examples with unique one-hot features, so the weights show which ones were used in training."""
    rows = [
        (n, features.tolist(), n % 3) for n, features in enumerate(np.eye(N_MARKED))
    ]
    df = spark.createDataFrame(rows, "id bigint, features array<float>, label int")
    return TrainingSet(df.cache(), ["id"], N_MARKED)


@pytest.fixture
def small_network() -> Network:
    layout = Layout(N_MARKED, 4, 3)
    state = np.zeros((3, layout.size))
    state[0] = np.random.default_rng(1).uniform(0.3, 0.9, layout.size)
    return Network(layout, state)


def count_inputs_seen(network: Network) -> int:
    return int(network.layout.matrices(network.state[2])[0].any(axis=1).sum())


def reference_gradient(
    network: Network, params: np.ndarray, rows: list[tuple]
) -> np.ndarray:
    _, features, labels = zip(*rows)
    return loss_and_gradient(
        network.layout, params, np.array(features), np.array(labels)
    )[1]


def accuracy(rows: list[tuple[int, list[float]]]) -> float:
    assert all(sum(probs) == pytest.approx(1) for _, probs in rows)
    return np.mean([np.argmax(probs) == label for label, probs in rows])


@pytest.mark.parametrize("mode", ["sync", "stale"])
def test_lockstep_training_matches_reference_loop(
    marked_examples, small_network, mode, monkeypatch
):
    monkeypatch.setattr(dealing, "CACHED_ROWS_PER_WORKER", 80)
    with Deal(marked_examples, workers=2, lots=3, seed=4) as sharded:
        chunks = [
            collect_rows(sharded.lot(chunk_id).select("worker", "features", "label"))
            for chunk_id in range(3)
        ]
        trained, losses = train_in_lockstep(small_network, sharded, 0.01, 7, mode)
    assert sum(map(len, chunks)) == N_MARKED

    state, step = small_network.state.copy(), 0
    for chunk in chunks * 3:
        batches = (
            [chunk]
            if mode == "sync"
            else [[row for row in chunk if row[0] == worker] for worker in (0, 1)]
        )
        for gradient in [
            reference_gradient(small_network, state[0], batch) for batch in batches
        ][: 7 - step]:
            step += 1
            adam_update(state, gradient, 0.01, step)
    assert trained.step == losses.count() == 7
    np.testing.assert_allclose(trained.state, state, atol=1e-12)


def test_tree_aggregated_gradients_match_single_worker(
    marked_examples, small_network, monkeypatch
):
    with Deal(marked_examples, workers=1, lots=1, seed=0) as sharded:
        single_worker, _ = train_in_lockstep(small_network, sharded, 0.01, 2)
    monkeypatch.setattr(dealing, "SUM_FAN_IN", 3)
    with Deal(marked_examples, workers=11, lots=1, seed=0) as sharded:
        multi_worker, _ = train_in_lockstep(small_network, sharded, 0.01, 2)
    np.testing.assert_allclose(multi_worker.state, single_worker.state, atol=1e-12)


def test_rounds_complete_full_epoch_beyond_step_limit(marked_examples, small_network):
    settings = RoundSettings(workers=3, batch_size=5, steps_per_turn=6)
    steps = []
    for result in train_in_rounds(
        [small_network], [0.001], marked_examples, settings, last_step=10
    ):
        steps += collect_rows(
            result.trace.select(["global_step", "worker", "local_step"])
        )
    assert count_inputs_seen(result.networks[0]) == N_MARKED
    assert sorted(steps) == [
        (n + 1, n % 3, n // 3 + 1) for n in range(result.networks[0].step)
    ]


def test_rounds_are_independent_of_partitioning_and_other_networks(
    marked_examples, small_network
):
    def train(examples, rates: list[float]) -> Network:
        settings = RoundSettings(workers=2, batch_size=40, steps_per_turn=5, seed=3)
        *_, last_round = train_in_rounds(
            [small_network] * len(rates), rates, examples, settings, last_step=15
        )
        return last_round.networks[-1]

    repartitioned = replace(marked_examples, rows=marked_examples.rows.repartition(5))
    baseline = train(marked_examples, [0.01])
    jointly_trained = train(repartitioned, [0.5, 0.01])
    assert baseline.step == 15
    np.testing.assert_allclose(baseline.state, jointly_trained.state, atol=1e-7)


def test_clearing_cache_between_rounds_does_not_change_model(
    spark, marked_examples, small_network
):
    def run_rounds():
        return train_in_rounds(
            [small_network],
            [0.01],
            marked_examples,
            RoundSettings(2, 40, 5),
            last_step=30,
        )

    *_, expected = run_rounds()
    for actual in run_rounds():
        spark.catalog.clearCache()
    np.testing.assert_array_equal(actual.networks[0].state, expected.networks[0].state)


@pytest.mark.parametrize("mode, pulls", [("average", (1, 1)), ("stale", (2, 1))])
def test_train_one_epoch_merges_local_worker_updates(
    marked_examples, small_network, mode, pulls
):
    settings = RoundSettings(workers=2, batch_size=50, mode=mode)
    with settings.deal(marked_examples) as sharded:
        chunk = collect_rows(sharded.lot(0).select("worker", "features", "label"))
    delta, n_steps = 0, 0
    for worker, weight in enumerate(pulls):
        shard = [row for row in chunk if row[0] == worker]
        state = small_network.state.copy()
        for t, start in enumerate(range(0, len(shard), 50), 1):
            adam_update(
                state,
                reference_gradient(small_network, state[0], shard[start : start + 50]),
                0.01,
                t,
            )
        delta += (state - small_network.state) * t * [[weight], [1], [1]]
        n_steps += t

    trained = train_one_epoch(small_network, 0.01, marked_examples, settings)
    assert trained.step == n_steps
    np.testing.assert_allclose(
        trained.state, small_network.state + delta / n_steps, atol=1e-4
    )


def test_fit_mlp_trains_from_files_and_resumes_after_crash(spark, sample_dir, tmp_path):
    _, records = by_hand.read_idx_files(sample_dir)
    labelled = sorted(
        (stem, record, label) for stem, record, label, _ in records if label < 10
    )
    baseline_dir = str(tmp_path / "straight")
    crashed_dir = str(tmp_path / "crashed")
    result = collect_rows(
        classifier_training.fit_mlp(spark, sample_dir, baseline_dir, workers=8)
    )
    assert sorted(row[:3] for row in result) == labelled[: len(labelled) // 12]
    assert accuracy([row[2:4] for row in result]) >= 0.9

    result_store = Saves(spark, f"{baseline_dir}/results")
    report = result_store.read_latest("report").first()
    assert (report.step, report.validation_loss) == (
        10_000,
        pytest.approx(sum(row[4] for row in result)),
    )
    lines = read_text_lines(result_store.path(10_000, "log"))
    assert (
        lines[0] == f"Traing begins @ {lines[1][:17]}"
        and lines[-3] == f"Training ends @ {lines[-4][:17]}"
    )
    log_df = spark.createDataFrame(enumerate(lines), "n bigint, line string")
    assert (
        parse_steps(log_df).filter("kind = 'classifier' AND global_step = n").count()
        == 10_000
    )
    summary_df = log_df.agg(
        F.max(parse_elapsed_seconds("line")), F.max(parse_validation_loss("line"))
    )
    assert_same_rows(
        summary_df, [(report.elapsed_s, report.validation_loss)], tolerance=1e-5
    )
    decoded_df = Saves(spark, f"{baseline_dir}/input", "load").read_latest("records")
    assert decoded_df.filter(
        "table = 'quarantine' AND verdict = 'bad_label'"
    ).count() == len(records) - len(labelled)

    with crash_before_commit("checkpoints/step=6000/"), pytest.raises(Crash):
        classifier_training.fit_mlp(spark, sample_dir, crashed_dir, workers=8)
    assert Saves(spark, f"{crashed_dir}/checkpoints").latest == 4000
    assert_same_rows(
        classifier_training.fit_mlp(spark, sample_dir, crashed_dir), result
    )
    checkpoints = Saves(spark, f"{crashed_dir}/checkpoints")
    durations = [
        seconds
        for (seconds,) in collect_rows(checkpoints.read("timing", "elapsed_s double"))
    ]
    assert len(durations) == 5
    resumed_report = (
        Saves(spark, f"{crashed_dir}/results").read_latest("report").first()
    )
    assert resumed_report.elapsed_s == pytest.approx(sum(durations))
    stored = json.loads(Path(checkpoints.path(10_000, "settings")).read_text())
    assert (stored["workers"], stored["batch_size"], stored["steps_per_turn"]) == (
        8,
        100,
        250,
    )
    with pytest.raises(DifferentRun, match="hidden_units was 100 and is now 50"):
        classifier_training.fit_mlp(spark, sample_dir, crashed_dir, hidden_units=50)
    with pytest.raises(ShapeMismatch):
        restore_network(checkpoints, Layout(hidden=50))


def test_fit_mlp_selects_holdout_by_file_stem_byte_order(spark, awkward_dir):
    _, records = by_hand.read_idx_files(awkward_dir)
    labelled = sorted(
        (stem, record, label) for stem, record, label, _ in records if label < 10
    )
    result = classifier_training.fit_mlp(
        spark, awkward_dir, hidden_units=5, last_step=10
    )
    assert_same_rows(
        result.select("stem", "record", "label"), labelled[: len(labelled) // 12]
    )


def test_stale_round_state_and_losses_match_reference_loop(
    marked_examples, small_network
):
    settings = RoundSettings(
        workers=2, batch_size=30, steps_per_turn=3, mode="stale", whole_epoch=False
    )
    rounds = list(
        train_in_rounds(
            [small_network], [0.05], marked_examples, settings, last_step=12
        )
    )
    with settings.deal_shares(marked_examples, last_step=12) as sharded:
        chunks = [
            collect_rows(sharded.lot(chunk_id).select("worker", "features", "label"))
            for chunk_id in range(2)
        ]

    # An epoch is four batches per worker: three in the first chunk and one in the second.
    schedule = [
        (chunks[0], range(0, 3)),
        (chunks[1], range(3, 4)),
        (chunks[0], range(4, 6)),
    ]
    global_state = small_network.state
    for result, (chunk, local_steps) in zip(rounds, schedule, strict=True):
        snapshot, losses = global_state, []
        for worker, weight in enumerate([1, 1 / 2]):
            shard, local_state = [
                row for row in chunk if row[0] == worker
            ], snapshot.copy()
            rng = np.random.default_rng([0, local_steps.start // 3, worker])
            order = np.concatenate([rng.permutation(len(shard)) for _ in range(9)])
            for batch_index, local_step in enumerate(local_steps):
                batch = [
                    shard[i] for i in order[30 * batch_index : 30 * batch_index + 30]
                ]
                _, x, labels = map(np.array, zip(*batch))
                loss, _ = loss_and_gradient(
                    small_network.layout, snapshot[0], x, labels
                )
                losses.append((2 * local_step + worker + 1, loss))
                adam_update(
                    local_state,
                    reference_gradient(small_network, local_state[0], batch),
                    0.05,
                    local_step + 1,
                )
            global_state = global_state + (local_state - snapshot) * [
                [weight],
                [1 / 2],
                [1 / 2],
            ]
        assert_same_rows(
            result.trace.select(["global_step", "loss"]), losses, tolerance=1e-4
        )
    np.testing.assert_allclose(rounds[-1].networks[0].state, global_state, atol=1e-3)


def test_momentum_matches_nesterov_update_and_is_resumable(
    marked_examples, small_network
):
    base_settings = RoundSettings(
        workers=2,
        batch_size=30,
        steps_per_turn=8,
        whole_epoch=False,
        first_turn_steps=4,
    )
    settings = replace(base_settings, momentum=0.5)
    rounds = list(
        train_in_rounds(
            [small_network], [0.01], marked_examples, settings, last_step=12
        )
    )
    network, velocity = small_network, 0
    for result in rounds:
        (averaged,) = train_in_rounds(
            [network], [0.01], marked_examples, base_settings, network.step + 4
        )
        delta = averaged.networks[0].values - network.values
        velocity = 0.5 * velocity + delta
        np.testing.assert_allclose(
            result.networks[0].values,
            network.values + delta + 0.5 * velocity,
            atol=1e-6,
        )
        (network,) = result.networks
    *_, resumed = train_in_rounds(
        rounds[0].networks, [0.01], marked_examples, settings, 12, rounds[0].velocities
    )
    assert len(rounds) == 3
    np.testing.assert_array_equal(resumed.networks[0].state, network.state)


def test_stale_mode_uses_two_workers_on_small_input(spark, tmp_path):
    data_dir = made_up.write_data_folder(
        tmp_path, digit_images=[(n, 1, [n] * 784, n % 10, None) for n in range(12)]
    )
    trace = classifier_training.mlp_step_trace(spark, data_dir, last_step=4)
    assert_same_rows(
        trace.select("global_step", "worker", "staleness"),
        [(1, 0, 0), (2, 1, 1), (3, 0, 1), (4, 1, 1)],
    )


@pytest.mark.parametrize(
    "job, settings",
    [
        (classifier_training.fit_mlp, {"hidden_units": 5, "last_step": 40}),
        (
            classifier_training.fit_mlp_sync,
            {"hidden_units": 5, "last_step": 2, "batch_size": 20},
        ),
        (
            classifier_training.mlp_settings_sweep,
            {"hidden_units": (5,), "rates": (0.01,), "last_step": 20},
        ),
        (classifier_training.mlp_step_trace, {"last_step": 60}),
        (scans.fit_mlp_stream, {}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_training_is_independent_of_parallelism(
    spark, awkward_dir, session_settings, monkeypatch, job, settings
):
    def train(cores: int, partitions: int):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        session_settings({"spark.sql.shuffle.partitions": str(partitions)})
        return job(spark, awkward_dir, **settings).toArrow()

    assert_same_rows(train(1, 1), collect_rows(train(640, 3)), tolerance=1e-5)


def test_persisted_chunks_avoid_shuffle_and_unused_chunks_are_skipped(
    marked_examples, monkeypatch
):
    def collect_chunk(sharded: Deal, chunk_id: int) -> list[tuple]:
        return sorted(
            collect_rows(sharded.lot(chunk_id).select("worker", "features")),
            key=lambda row: row[0],
        )

    with Deal(marked_examples, workers=2, lots=6, seed=4) as sharded:
        expected = [collect_chunk(sharded, chunk_id) for chunk_id in (0, 3)]
    monkeypatch.setattr(dealing, "CACHED_ROWS_PER_WORKER", 40)
    with Deal(marked_examples, workers=2, lots=6, seed=4, used_lots=4) as sharded:
        for chunk_id, expected_rows in zip((0, 3), expected):
            assert "Exchange" not in get_physical_plan(sharded.lot(chunk_id))
            assert collect_chunk(sharded, chunk_id) == expected_rows
        assert sharded.lots == 4


def test_accuracy_with_ten_thousand_images(spark, large_sample_dir):
    assert (
        accuracy(
            collect_rows(
                classifier_training.fit_mlp(spark, large_sample_dir).select(
                    "label", "probs"
                )
            )
        )
        >= 0.94
    )
    assert (
        accuracy(
            collect_rows(
                scans.fit_mlp_stream(spark, large_sample_dir).select("label", "probs")
            )
        )
        >= 0.9
    )
    assert all(
        row.accuracy >= 0.9
        for row in classifier_training.mlp_settings_sweep(
            spark, large_sample_dir
        ).collect()
    )
    labels_df = (
        spark.read.parquet(f"{large_sample_dir}/digit_images.parquet")
        .select("image_id", "label")
        .distinct()
    )
    validation_df = classifier_training.fit_mlp_sync(spark, large_sample_dir).filter(
        "split = 'validation'"
    )
    assert (
        accuracy(
            collect_rows(
                validation_df.join(labels_df, "image_id").select("label", "probs")
            )
        )
        >= 0.94
    )


def test_synchronous_training_scores_all_readable_images(spark, sample_dir, output_dir):
    labels = {
        image_id: label
        for image_id, (_, label) in by_hand.load_labelled_images(sample_dir).items()
    }
    holdout_ids = list(labels)[: len(labels) // 12]
    result = collect_rows(
        classifier_training.fit_mlp_sync(spark, sample_dir, output_dir)
    )
    splits = {
        image_id: split for image_id, split, *_ in result if split != "unlabelled"
    }
    assert splits == {
        image_id: "validation" if image_id in holdout_ids else "train"
        for image_id in labels
    }
    assert len(result) > len(labels)
    assert (
        accuracy(
            [
                (labels[image_id], probs)
                for image_id, _, probs, _ in result
                if image_id in holdout_ids
            ]
        )
        >= 0.88
    )

    checkpoints = Saves(spark, f"{output_dir}/checkpoints")
    losses = sorted(
        collect_rows(
            checkpoints.read("losses", "global_step bigint, n_rows bigint, loss double")
        )
    )
    assert len(losses) == 200
    assert len(labels) - len(holdout_ids) in np.cumsum(
        [n_rows for _, n_rows, _ in losses]
    )


@pytest.mark.parametrize(
    "job",
    [
        partial(classifier_training.fit_mlp_sync, batches_per_epoch=2),
        classifier_training.fit_mlp_vectors,
    ],
)
def test_lockstep_jobs_resume_after_crash(
    spark, awkward_dir, output_dir, monkeypatch, job
):
    uninterrupted = collect_rows(job(spark, awkward_dir, hidden_units=5, last_step=5))
    monkeypatch.setattr(classifier_training, "LOCKSTEP_SAVE_EVERY", 3)
    with crash_before_commit("step=5/"), pytest.raises(Crash):
        job(spark, awkward_dir, output_dir, hidden_units=5, last_step=5)
    assert Saves(spark, f"{output_dir}/checkpoints").numbers == [3]
    assert_same_rows(
        job(spark, awkward_dir, output_dir, hidden_units=5, last_step=5), uninterrupted
    )


def test_fit_mlp_vectors_quarantines_invalid_rows_and_overfits(
    spark, awkward_dir, output_dir
):
    result = classifier_training.fit_mlp_vectors(spark, awkward_dir, output_dir)
    by_split = {
        row[0]: row[1:]
        for row in collect_rows(result.groupBy("split").agg(count("*"), avg("loss")))
    }
    assert (by_split["train"][0], by_split["validation"][0]) == (56, 5)
    assert by_split["train"][1] < 0.2 < 1 < by_split["validation"][1]
    counts_df = (
        Saves(spark, f"{output_dir}/input", "load")
        .read_latest("quarantine")
        .groupBy("verdict")
        .count()
    )
    expected = {
        "unlabelled": 1,
        "bad_label": 2,
        "no_vector": 1,
        "wrong_width": 5,
        "bad_element": 4,
    }
    assert_same_rows(counts_df, expected.items())
    assert (
        restore_network(Saves(spark, f"{output_dir}/checkpoints"), Layout(64)).step
        == 200
    )


def test_extreme_feature_values_produce_valid_probabilities(spark, tmp_path):
    rows = [
        (n, [value] * 64, n % 10)
        for n, value in enumerate([3e38] * 10 + [-3e38, 0.5, 0.0])
    ]
    result = classifier_training.fit_mlp_vectors(
        spark, made_up.write_data_folder(tmp_path, embeddings=rows), last_step=3
    )
    assert [
        sum(probs) for (probs,) in collect_rows(result.select("probs"))
    ] == pytest.approx([1] * len(rows))


def test_sweep_saves_model_with_lowest_validation_loss(spark, sample_dir, output_dir):
    n_images = len(by_hand.load_labelled_images(sample_dir))
    report = classifier_training.mlp_settings_sweep(
        spark, sample_dir, output_dir
    ).collect()
    assert [row[:4] for row in report] == [
        (hidden, rate, n_images - n_images // 12, n_images // 12)
        for hidden in (25, 100)
        for rate in (0.001, 0.01)
    ]
    assert all(row.accuracy >= 0.85 and row.loss < row.n_validation for row in report)
    best = min(report, key=lambda row: row.loss)
    model_store = Saves(spark, f"{output_dir}/best")
    assert (
        [row for row in report if row.is_best]
        == [best]
        == model_store.read_latest("settings").collect()
    )

    curve = classifier_scoring.validation_curve(
        spark, sample_dir, model_dir=f"{output_dir}/best"
    )
    assert_same_rows(
        curve.filter("split = 'validation'").select("step", "loss"), [(500, best.loss)]
    )


def expected_resumed_parameters(data_dir: str) -> list[tuple]:
    step, tensors = by_hand.load_latest_network(data_dir)
    images = by_hand.load_labelled_images(data_dir).values()
    for t in range(step + 1, step + 4):
        gradient = by_hand.network_gradient(tensors, images)
        scale = 100 / max(len(images), 1)
        tensors = {
            name: np.stack(
                by_hand.apply_adam_update(*tensors[name], gradient[name] * scale, t)
            )
            for name in tensors
        }
    return [
        (name, i, j, step + 3, *tensors[name][:, i, j].tolist())
        for name, shape in by_hand.SHAPES.items()
        for i, j in np.ndindex(shape)
    ]


def test_resume_mlp_training_recovers_from_crash(spark, data_dir, output_dir):
    expected = expected_resumed_parameters(data_dir)
    with crash_before_commit(f"step={expected[0][3]}/"), pytest.raises(Crash):
        classifier_training.resume_mlp_training(spark, data_dir, output_dir)
    assert_same_rows(
        classifier_training.resume_mlp_training(spark, data_dir, output_dir), expected
    )


def test_resume_mlp_training_rejects_shape_mismatch(spark, awkward_dir, tmp_path):
    shutil.copy(Path(awkward_dir, "digit_images.parquet"), tmp_path)
    param_rows = query_rows(awkward_dir, "SELECT * FROM classifier_params")
    data_dir = made_up.write_data_folder(
        tmp_path, classifier_params=[*param_rows, (41, "sm_b", 0, 10, 0.0, 0.0, 0.0)]
    )
    with pytest.raises(ShapeMismatch, match="sm_b"):
        classifier_training.resume_mlp_training(spark, data_dir)


def test_trainers_handle_empty_input(spark, empty_dir):
    assert classifier_training.fit_mlp(spark, empty_dir).count() == 0
    assert classifier_training.mlp_step_trace(spark, empty_dir).count() == 0
    assert classifier_training.fit_mlp_sync(spark, empty_dir, last_step=2).count() == 0
    assert (
        classifier_training.fit_mlp_vectors(spark, empty_dir, last_step=2).count() == 0
    )
    report = classifier_training.mlp_settings_sweep(spark, empty_dir)
    assert_same_rows(
        report.filter("is_best").select("n_train", "n_validation", "loss", "accuracy"),
        [(0, 0, 0.0, None)],
    )
