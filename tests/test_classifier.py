"""Test the forward pass, gradients and optimizer against worked examples and per-image reference implementations."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from emberfit.functions import vectors
from emberfit.network import Layout, Network, adam_update, loss_and_gradient
from emberfit.operators import evaluation, optimizer, scoring
from emberfit.plans import classifier_scoring, classifier_scoring_sql, parameters
from emberfit.sources.saves import Saves
from tests import by_hand, made_up
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    query_rows,
)

HID_W = [[1, -1], [0.5, 2]]
HID_B = [0, 0.5]
SM_W = [[1, -1], [0, 1]]
SM_B = [0, 0]


@pytest.fixture
def tiny_network() -> Network:
    values = np.concatenate([np.ravel(tensor) for tensor in (HID_W, HID_B, SM_W, SM_B)])
    return Network(Layout(2, 2, 2), np.stack([values, 0 * values, 0 * values]))


@pytest.fixture
def tiny_examples(spark):
    """Return three examples. The third's probability is clipped, so it contributes loss but no gradient."""
    rows = [(0, [1.0, 0.0], 0), (1, [0.0, 1.0], 1), (2, [20.0, 0.0], 1)]
    return spark.createDataFrame(rows, "id int, features array<float>, label int")


def test_forward_pass_matches_worked_example(tiny_network, tiny_examples):
    scored_df = evaluation.score_examples(tiny_examples, tiny_network).selectExpr(
        "id", "predicted", "probs[0]", "loss"
    )
    expected = [
        (0, 0, 0.880797078, 0.126928011),
        (1, 1, 0.182425524, 0.201413278),
        (2, 0, 1.0, 23.025850930),
    ]
    assert_same_rows(scored_df, expected)


def test_fused_forward_pass_matches_column_functions(tiny_network, tiny_examples):
    unfused_df = (
        tiny_examples.withColumn(
            "hidden", vectors.relu(vectors.dense("features", HID_W, HID_B))
        )
        .withColumn("probs", vectors.softmax(vectors.dense("hidden", SM_W, SM_B)))
        .select(
            "id",
            "probs",
            vectors.clipped_log_loss("probs", vectors.one_hot("label", 2)),
        )
    )
    fused_df = evaluation.score_examples(tiny_examples, tiny_network).select(
        "id", "probs", "loss"
    )
    assert_same_rows(fused_df, collect_rows(unfused_df), tolerance=1e-12)


def test_gradient_matches_worked_example(tiny_network, tiny_examples):
    expected = {
        "hid_w": [[-0.238405844, 0], [0.364851048, -0.182425524]],
        "hid_b": [[0.126445204, -0.182425524]],
        "sm_w": [[-0.027990160, 0.027990160], [0.456063810, -0.456063810]],
        "sm_b": [[0.063222602, -0.063222602]],
    }
    rows = [
        (name, *index, grad)
        for name, matrix in expected.items()
        for index, grad in np.ndenumerate(matrix)
    ]
    assert_same_rows(scoring.summed_gradient(tiny_examples, tiny_network), rows)


def test_grouped_gradients_match_per_group_computation(tiny_network, tiny_examples):
    grouped_df = tiny_examples.withColumn(
        "part", expr("if(id = 1, NULL, 'even')")
    ).coalesce(1)
    expected = [
        (group, *row)
        for group in (None, "even")
        for row in collect_rows(
            scoring.summed_gradient(
                grouped_df.filter(col("part").eqNullSafe(group)), tiny_network
            )
        )
    ]
    assert_same_rows(
        scoring.summed_gradient(grouped_df, tiny_network, ["part"]), expected
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layout = Layout(5, 4, 3)
    values = rng.normal(size=layout.size)
    x = rng.normal(size=(9, 5))
    labels = rng.integers(0, 3, 9)

    def compute_loss(delta: np.ndarray) -> float:
        return loss_and_gradient(layout, values + delta, x, labels)[0]

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in np.eye(layout.size) * 1e-6
    ]
    assert loss_and_gradient(layout, values, x, labels)[1] == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_full_batch_gradient_matches_reference(spark, data_dir):
    _, tensors = by_hand.load_latest_network(data_dir)
    gradient = by_hand.network_gradient(
        tensors, by_hand.load_labelled_images(data_dir).values()
    )
    expected = [
        (name, *index, grad)
        for name in gradient
        for index, grad in np.ndenumerate(gradient[name])
    ]
    assert_same_rows(classifier_scoring.mlp_gradient(spark, data_dir), expected)


def test_gradient_noise_scale_matches_per_example_reference(spark, data_dir):
    images = by_hand.load_labelled_images(data_dir).values()
    expected = []
    for (step,) in (
        query_rows(data_dir, "SELECT DISTINCT step FROM classifier_params")
        if images
        else []
    ):
        _, tensors = by_hand.load_latest_network(data_dir, f"step = {step}")
        mean = mean_square = 0
        for image in images:
            gradient = np.concatenate(
                list(by_hand.network_gradient(tensors, [image]).values()), axis=None
            )
            mean += gradient / len(images)
            mean_square += gradient @ gradient / len(images)
        signal = mean @ mean
        expected.append(
            (
                step,
                len(images),
                signal**0.5,
                mean_square - signal,
                mean_square / signal - 1,
            )
        )
    assert_same_rows(classifier_scoring.gradient_noise_scale(spark, data_dir), expected)


def test_adam_first_moment_decays_to_zero_without_subnormals():
    state = np.float32([[1], [1], [1]])
    for t in range(1, 1000):
        adam_update(state, np.float32([0]), 0.01, t)
        assert state[1] == 0 or state[1] >= np.finfo(np.float32).tiny
    assert state[1] == 0


def test_first_adam_step_matches_in_numpy_and_spark(spark):
    gradients = [0.5, 1e-8, 0.0]
    expected = [0.990000006, 0.999693466, 1.0]
    state = np.array([[1.0] * 3, [0.0] * 3, [0.0] * 3])
    adam_update(state, np.array(gradients), 0.01, 1)
    assert state[0] == pytest.approx(expected, abs=1e-9)

    grads_df = spark.createDataFrame(
        [("w", 0, j, grad) for j, grad in enumerate(gradients)],
        ["name", "i", "j", "grad"],
    )
    params_df = grads_df.selectExpr("name", "i", "j", "1 AS value", "0 AS m", "0 AS v")
    updated_df = optimizer.apply_gradients(params_df, grads_df, "adam", 0.01, 1)
    assert_same_rows(
        updated_df, [("w", 0, j, *state[:, j]) for j in range(3)], tolerance=1e-15
    )
    with pytest.raises(ValueError, match="optimizer"):
        optimizer.apply_gradients(params_df, grads_df, "momentum", 0.01, 1)


def test_apply_gradients_keeps_earlier_commits_and_quarantines_invalid_rows(
    spark, awkward_dir, output_dir
):
    Saves(spark, f"{output_dir}/adam").commit(3, params=spark.range(1))
    parameters.apply_gradients(spark, awkward_dir, output_dir)
    assert Saves(spark, f"{output_dir}/adam").numbers == [3, 42]
    quarantine_df = Saves(spark, f"{output_dir}/quarantine").read_latest("gradients")
    assert_same_rows(
        quarantine_df.select("verdict").distinct(),
        [("missing",), ("not_finite",), ("unknown_parameter",)],
    )


def test_replay_matches_sequential_updates(spark, data_dir, output_dir):
    latest_params = query_rows(
        data_dir, "SELECT * FROM classifier_params QUALIFY step = max(step) OVER ()"
    )
    state = {tuple(row[1:4]): (0, *row[4:]) for row in latest_params}
    pushes = query_rows(
        data_dir,
        "SELECT DISTINCT dense_rank() OVER (ORDER BY pushed_at, push_id), grad, name, i, j "
        "FROM gradient_pushes ORDER BY 1",
    )
    t = latest_params[0][0]
    for push_rank, grad, *param_key in pushes:
        t = latest_params[0][0] + push_rank
        if grad is not None and np.isfinite(grad) and tuple(param_key) in state:
            n_updates, *adam_state = state[tuple(param_key)]
            state[tuple(param_key)] = (
                n_updates + 1,
                *by_hand.apply_adam_update(*adam_state, grad, t),
            )

    replayed_df = parameters.replay_gradients(spark, data_dir, output_dir)
    assert_same_rows(
        replayed_df, [(*param_key, *values) for param_key, values in state.items()]
    )
    assert Saves(spark, f"{output_dir}/checkpoints").latest == t


def test_validation_curve_scores_snapshots_in_multiple_passes(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(evaluation, "SNAPSHOTS_PER_PASS", 1)
    curve_df = classifier_scoring.validation_curve(spark, awkward_dir)
    assert_matches_sql(curve_df, awkward_dir, classifier_scoring_sql.SNAPSHOT_SCORES)


def test_stratified_sample_takes_ten_percent_and_estimates_loss(spark, data_dir):
    population = {
        row[0]: row[:3]
        for row in query_rows(data_dir, classifier_scoring_sql.IMAGE_LOSSES)
    }
    class_sizes = Counter(label for _, label, _ in population.values())
    sample_sizes = {label: -(-size // 10) for label, size in class_sizes.items()}

    sample = classifier_scoring.sampled_cross_entropy(spark, data_dir).toArrow()
    sampled_rows = [
        population[image_id] for image_id in set(sample["image_id"].to_pylist())
    ]
    assert Counter(label for _, label, _ in sampled_rows) == sample_sizes
    assert_same_rows(
        sample,
        [(*row, class_sizes[row[1]] / sample_sizes[row[1]]) for row in sampled_rows],
    )

    variance = sum(
        size**2
        / sample_sizes[label]
        * np.var([row[2] for row in population.values() if row[1] == label])
        for label, size in class_sizes.items()
    )
    estimate = sum(loss * weight for *_, loss, weight in collect_rows(sample))
    assert (
        abs(estimate - sum(loss for *_, loss in population.values()))
        <= 6 * variance**0.5
    )


def test_empty_parameter_table_yields_zero_weights_and_no_snapshots(spark, tmp_path):
    data_dir = made_up.write_data_folder(
        tmp_path, **made_up.awkward_tables() | {"classifier_params": []}
    )
    with pytest.warns(UserWarning, match="parameter table is empty"):
        predictions_df = classifier_scoring.mlp_predict(spark, data_dir).filter(
            "probs IS NOT NULL"
        )
        assert_same_rows(predictions_df.drop("image_id").distinct(), [([0.1] * 10, 0)])
        for job in (
            classifier_scoring.validation_curve,
            parameters.save_model,
            parameters.replay_gradients,
        ):
            assert job(spark, data_dir).isEmpty()


def test_rejects_network_too_large_to_broadcast():
    with pytest.raises(ValueError, match="too many to broadcast"):
        Layout(hidden=20_000)
