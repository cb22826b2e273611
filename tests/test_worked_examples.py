"""Test jobs against hand-calculated results on small tables. All data is synthetic."""

import math
from fractions import Fraction

import numpy as np
import pytest

from emberfit import cli
from emberfit.plans import line_scoring
from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import NAN, timestamp_at

LN2, LN3 = math.log(2), math.log(3)
INKED, BLANK = [255, 51, *[0] * 782], [0] * 784

TABLES = {
    # Dataset 1 has the least-squares fit y = x + 2, with two residuals of magnitude 1. Dataset 2 has a single x.
    "xy_examples": [
        *[(1, 1, 0, 1), (2, 1, 0, 3), (3, 1, 2, 4), (3, 1, 2, 4), (4, 1, NAN, 1)],
        *[(5, 2, 1, 5), (6, None, 1, None)],
    ],
    "train_runs": [
        (1, "linear", 1, 8, None, None, None, 2, timestamp_at(0)),
        (2, "classifier", None, 1, None, 50, None, None, timestamp_at(0)),
        (3, "classifier", None, 1, 0.5, None, 25, 8, timestamp_at(0)),
        (4, "linear", 2, 1, 0.6, None, None, None, timestamp_at(0)),
    ],
    "linear_checkpoints": [
        (10, 1, 5, 0, 0, True, timestamp_at(9)),
        (11, 1, 8, 1, 1, True, timestamp_at(3)),
        (12, 1, 9, 1, 2, False, timestamp_at(10)),
        (13, 4, 1, 2, 0, True, timestamp_at(0)),
    ],
    # Run 1 restarts at second 10. The only loss recorded for run 2 is NaN.
    "step_trace": [
        (1, 0, timestamp_at(0), 1, 40, 0.5, 0.25),
        (1, 1, timestamp_at(1), 2, 6, None, 0),
        (1, 0, timestamp_at(2), 3, 1, None, 0),
        (1, 0, timestamp_at(10), 1, 0.5, None, 0),
        (1, 1, timestamp_at(11), 2, None, None, 0),
        (2, 0, timestamp_at(0.25), 7, NAN, None, None),
    ],
    "log_lines": [
        (2, 0, 1, "step: 7, weight: -0.250000, biase: 0.500000, loss: inf"),
        (2, 0, 2, "Training elapsed time:4.000000 s"),
        (2, 0, 3, "After 5 training step(s), validation cross entropy = 30"),
        (2, 1, 1, "After 5 training step(s), validation cross entropy = 10"),
        (3, 0, 1, "After 5 training step(s), validation cross entropy = 20"),
    ],
    "feed_examples": [
        *[
            (1, 0, slot, 0, 1, 1, timestamp_at(0), timestamp_at(2))
            for slot in [*range(100), 0, 100]
        ],
        (1, 1, 0, 0, NAN, 1, timestamp_at(1), timestamp_at(8)),
    ],
    "digit_images": [(1, 7, INKED, 3, timestamp_at(0))] * 2
    + [(2, 7, BLANK, 3, timestamp_at(0)), (3, None, [1], 10, None)],
    # A first pixel at full intensity sets one hidden activation to 1, which gives class 3 a probability of 0.5.
    "classifier_params": [
        (4, "hid_w", 0, 0, 2, 0, 0),
        (4, "hid_b", 0, 0, -1, 0, 0),
        (4, "sm_w", 0, 3, 2 * LN3, 0, 0),
    ],
    "gradient_pushes": [
        (1, 0, timestamp_at(0), "hid_b", 0, 0, 1),
        (2, 0, timestamp_at(7200), "hid_b", 0, 0, 1),
        (3, 1, timestamp_at(7000), "hid_b", 0, 0, 256),
        (4, 2, timestamp_at(7200), "hid_b", 0, 0, -1),
        (4, 2, timestamp_at(7200), "other", 0, 0, 5),
        (5, 3, timestamp_at(3600), "hid_b", 0, 0, -1),
    ],
    "embeddings": [(1, [-LN3, 0.0], 0), (2, [], 0)],
}

# Job name -> (select expressions, expected rows, optional settings).
CASES = {
    "validate_examples": (
        "*",
        [
            (1, "ok", 3, 1),
            (1, "not_finite", 1, 0),
            (2, "ok", 1, 0),
            (None, "missing", 1, 0),
        ],
    ),
    "feed_health": ("*", [(1, 2, 1, 99, 1, 1, 1, 7.0)]),
    "affine_label": (
        "row_id, target",
        [(1, 1.2), (2, 1.2), (3, 2.56), (4, NAN), (5, 1.88), (6, 1.88)],
    ),
    "shard_rows": ("*", [(0, 2, 1, 2), (1, 1, 3, 3), (2, 1, 5, 5)], {"workers": 3}),
    "sequential_batches": (
        "*",
        [(1, 0, 0, 0), (2, 0, 0, 1), (3, 0, 0, 2), (5, 0, 1, 0)],
        {"workers": 1, "batch_size": 3},
    ),
    "full_batches": ("*", [(1, 1, 0), (2, 1, 0)], {"batch_size": 2}),
    "pack_columns": (
        "*",
        [(1, 0, [0, 0], [1, 3]), (1, 1, [2], [4]), (2, 0, [1], [5])],
        {"batch_size": 2},
    ),
    "stop_at_step": (
        "*",
        [(1, 0, 0, 1), (2, 1, 0, 3), (3, 0, 1, 2), (4, 1, 1, 5), (5, 0, 0, 1)],
        {"workers": 2, "batch_size": 1, "last_step": 5},
    ),
    "linear_predict": (
        "row_id, prediction",
        [(1, 0.0), (2, 0.0), (3, 0.0), (4, None), (5, 2.0), (6, None)],
    ),
    "mse_loss": ("*", [(1, 3, 2 / 3), (2, 1, 4.0)], {"weight": 1, "bias": 2}),
    "linear_gradient": ("*", [(1, 3, -4.0, -14 / 3), (2, 1, -9.0, -9.0)]),
    "checkpoint_loss_curve": (
        "*",
        [(10, 1, 5, 3, 26 / 3), (11, 1, 8, 3, 5 / 3), (13, 4, 1, 1, 9.0)],
    ),
    "least_squares_gap": (
        "*",
        [(1, 1.0, 2.0, 2 / 3, 5 / 3, 1.0), (4, 0.0, 5.0, 0.0, 9.0, 9.0)],
    ),
    "rate_headroom": (
        "run_id, sync_limit, verdict",
        [(1, 6 / (7 + 17**0.5), "sync_only"), (4, 0.5, "unstable")],
    ),
    "merge_checkpoints": ("run_id, checkpoint_id", [(1, 11), (4, 13)]),
    "validate_images": ("*", [(1, "ok", 2), (2, "ok", 1), (3, "wrong_length", 1)]),
    "image_features": ("*", [(1, [1, 0.2, *[0] * 782]), (2, BLANK), (3, None)]),
    "one_hot": (
        "*",
        [(1, np.eye(10)[3].tolist()), (2, np.eye(10)[3].tolist()), (3, None)],
    ),
    "holdout_split": ("*", [(1, "train", 0), (2, "train", 1)]),
    "dense_layer": ("*", [(1, [1, *[0] * 99]), (2, [-1, *[0] * 99]), (3, None)]),
    "relu": ("*", [(1, [0, 0]), (2, [])]),
    "softmax": ("*", [(1, [0.25, 0.75]), (2, None)]),
    "mlp_predict": (
        "image_id, probs[3], predicted",
        [(1, 0.5, 3), (2, 0.1, 0), (3, None, None)],
    ),
    "clipped_log_loss": ("*", [(1, 3, LN2, False), (2, 3, math.log(10), False)]),
    "cross_entropy": ("*", [(7, 2, math.log(20))]),
    "digit_confusion": (
        "sum(n_images), sum(share * predicted), count(*)",
        [(2, 1.5, 100)],
    ),
    "hardest_images": ("label, place, image_id", [(3, 1, 2)]),
    "validation_curve": (
        "max(step), sum(n_images), sum(loss), sum(n_correct)",
        [(4, 2, math.log(20), 1)],
    ),
    "hidden_unit_activity": (
        "count(*), sum(n_active), sum(mean_activation), max(max_activation)",
        [(100, 1, 0.5, 1.0)],
    ),
    "save_model": (
        "name, step, value",
        [("hid_w", 4, 2.0), ("hid_b", 4, -1.0), ("sm_w", 4, 2 * LN3)],
    ),
    "push_health": (
        "worker, rms_gradient, oldest_age_s, verdict",
        [
            (0, 1.0, 7200.0, "overdue"),
            (1, 256.0, 200.0, "outsized"),
            (2, 1.0, 0.0, "broken"),
            (3, 1.0, 3600.0, "ok"),
        ],
    ),
    "apply_gradients": (
        "sum(n_grads), min(value), max(m), max(v)",
        [(10, -1 - 5.12, 5.12, 51.2**2 / 1000)],
    ),
    "training_log": (
        "stamp, message",
        [
            (
                "Sun, 09 Mar 2025 01:58:00",
                "task: 0, step: 1, weight: 0.500000, biase: 0.250000, loss: 40.000000",
            )
        ],
    ),
    "classifier_log": (
        "line_no, line",
        [
            (1, "Traing begins @ 1741485480.250000"),
            (2, "1741485480.250000: Worker 0: training step 1 done (global step:7)"),
            (3, "Training ends @ 1741485480.250000"),
            (4, "Training elapsed time:0.000000 s"),
        ],
    ),
    "parse_training_logs": (
        "line_no, kind, global_step, weight, loss",
        [(1, "online", 7, -0.25, math.inf)],
    ),
    "number_steps": (
        "worker, local_step, run_step",
        [(0, 1, 1), (1, 1, 2), (0, 2, 3), (0, 3, 4), (1, 2, 5), (0, 1, 1)],
    ),
    "loss_summary": ("run_id, global_step, tag, value", [(1, 1, "cost", 0.5)]),
    "run_stats": (
        "run_id, worker, elapsed_s, steps_per_s",
        [(1, 0, 10.0, 0.2), (1, 1, 10.0, 0.1), (2, 0, 0.0, None)],
    ),
    "run_outcomes": (
        "run_id, step_limit, overshoot, outcome",
        [
            (1, 2, 1, "finished"),
            (2, 10_000, 0, "diverged"),
            (3, 8, None, "untraced"),
            (4, 30_000, None, "untraced"),
        ],
    ),
    "run_attempts": (
        "run_id, attempt, n_records, redone_steps, downtime_s",
        [(1, 1, 3, None, None), (1, 2, 2, 3, 8.0), (2, 1, 1, None, None)],
    ),
    "update_staleness": ("*", [(1, staleness, 1, 1 / 3) for staleness in range(3)]),
    "slow_workers": ("*", [(1, 0, 2, 5.0, 1.0), (1, 1, 1, 10.0, 2.0)]),
    "steps_to_converge": ("*", [(1, 40.0, 0.75, 3, timestamp_at(2))], {"width": 2}),
    "classifier_run_ranking": (
        "*",
        [(3, 1, 20.0, 20.0, 1, 25, 0.5), (2, 2, 10.0, 30.0, 2, 100, 0.01)],
    ),
    "classifier_throughput": ("*", [(2, 1, 100, 4.0, 2500.0, 125_000.0)]),
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    return made_up.write_data_folder(tmp_path_factory.mktemp("tiny"), **TABLES)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_calculated_result(spark, tiny_dir, name):
    select_exprs, expected, *settings = CASES[name]
    result = cli.discover_jobs()[name](spark, tiny_dir, **dict(*settings))
    assert_same_rows(
        result.selectExpr(*select_exprs.split(", ")), expected, tolerance=1e-6
    )


@pytest.mark.parametrize(
    "weight, far_x", [(0.5, 1e7), (1e6, 1.0)], ids=["outlier on the line", "steep line"]
)
def test_small_losses_with_large_inputs_match_exact_arithmetic(
    spark, tmp_path, weight, far_x
):
    rng = np.random.default_rng(0)
    xs = [*rng.random(1000, np.float32).tolist(), far_x]
    ys = [weight * x + 1.25 + rng.normal(0, 0.01) for x in xs]
    data_dir = made_up.write_data_folder(
        tmp_path,
        xy_examples=[(row_id, 1, x, y) for row_id, (x, y) in enumerate(zip(xs, ys))],
        train_runs=TABLES["train_runs"],
        linear_checkpoints=[(1, 1, 1, weight, 1.25, True, timestamp_at(0))],
    )
    x, y = (np.array([Fraction(value) for value in values]) for values in (xs, ys))
    checkpoint_mse = float(((Fraction(weight) * x + Fraction(1.25) - y) ** 2).mean())
    x, y = x - x.mean(), y - y.mean()
    best_mse = float(((x * (x @ y / (x @ x)) - y) ** 2).mean())
    assert_same_rows(
        line_scoring.checkpoint_loss_curve(spark, data_dir).select("mse"),
        [(checkpoint_mse,)],
        1e-11,
    )
    gap_df = line_scoring.least_squares_gap(spark, data_dir)
    assert_same_rows(
        gap_df.select("best_mse", "model_mse"), [(best_mse, checkpoint_mse)], 1e-11
    )
