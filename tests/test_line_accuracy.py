"""Numerical stability tests: small losses stay within 1e-9 of a row-by-row mean for steep slopes or large labels."""

import re
from fractions import Fraction

import numpy as np
import pytest

from emberfit.functions.lines import mse
from emberfit.operators.batching import number_examples, sequential_batches
from emberfit.operators.generation import affine_label, numbered_features
from emberfit.operators.line_moments import (
    group_moments,
    merge_moments,
    small_group_moments,
)
from emberfit.plans import line_training
from emberfit.sources.tables import literal_table, read_table
from emberfit.streaming import feeds
from tests import by_hand, made_up
from tests import test_line_training as lines
from tests import test_streaming as streams
from tests.comparing import assert_same_rows, get_physical_plan

SLOPE = 1e5


@pytest.fixture(scope="module")
def steep_dir(tmp_path_factory) -> str:
    """Write slightly noisy linear examples with a steep slope. The feed has three examples per minute."""
    rng = np.random.default_rng(0)
    xs = rng.random(9000, np.float32).tolist()
    points = [(x, SLOPE * x + 1 + rng.normal(0, 0.0015)) for x in xs]
    times = [made_up.timestamp_at(20 * n) for n in range(len(points))]
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("steep"),
        xy_examples=[(n, n % 2, *point) for n, point in enumerate(points)],
        feed_examples=[
            (1, *divmod(n, 100), 0, *point, times[n], times[n])
            for n, point in enumerate(points)
        ],
    )


def full_batch_steps(data_dir: str) -> list[tuple]:
    steps = by_hand.run_gradient_descent([by_hand.load_valid_points(data_dir)] * 2000)
    return [(step, *values) for step, values in enumerate(steps, 1)]


# Maps each trainer to its loss column and a step-by-step reference implementation.
TRAINERS = {
    line_training.fit_linear: (
        "loss",
        lambda path: lines.expected_stale_steps(lines.shard_batches(path, 2), 30_000),
    ),
    line_training.fit_linear_sync: (
        "loss",
        lambda path: lines.expected_synchronous_steps(
            lines.shard_batches(path, 16), 2000
        ),
    ),
    line_training.fit_linear_full_batch: ("loss", full_batch_steps),
    line_training.fit_linear_per_dataset: (
        "mse",
        lambda path: lines.expected_models_per_dataset(path, 100, 30_000),
    ),
    line_training.linear_settings_sweep: ("validation_mse", lines.swept_settings),
    feeds.stream_shared_line: ("loss", streams.minute_steps),
}


@pytest.mark.parametrize("job", TRAINERS, ids=lambda job: job.__name__)
def test_trainers_match_reference_for_steep_slope(spark, steep_dir, job):
    loss_col, compute_expected = TRAINERS[job]
    result = job(spark, steep_dir).toArrow()
    assert np.nanmin(result[loss_col].to_numpy()) < 1e-5
    assert_same_rows(result, compute_expected(steep_dir))


def test_resumed_training_matches_reference_for_steep_slope(spark, steep_dir):
    steps = lines.expected_stale_steps(lines.shard_batches(steep_dir, 1), 4000)
    history_df = line_training.resume_training(spark, steep_dir, last_step=4000)
    assert steps[-1][2] < 1e-5
    assert_same_rows(
        history_df, [(step, 1 + (step > 2000), *values) for step, _, *values in steps]
    )


@pytest.mark.parametrize(
    "weight, bias, far_x", [(SLOPE, 1, 1), (-3e6, 2e6, 1), (0.5, 1, 1e7)]
)
def test_merged_moments_of_uneven_groups_match_exact_mse(spark, weight, bias, far_x):
    rng = np.random.default_rng(1)
    # One group has a single example, one has a constant feature, and the rest increase in size.
    xs = [far_x, *[0.25] * 3, *rng.random(900, np.float32).tolist()]
    rows = [
        (int(n**0.5), x, weight * x + bias + rng.normal(0, 0.001))
        for n, x in enumerate(xs)
    ]
    exact = sum(
        (Fraction(weight) * Fraction(x) + Fraction(bias) - Fraction(y)) ** 2
        for _, x, y in rows
    ) / len(rows)
    examples_df = literal_table(spark, rows, "part int, x float, y double")
    for moments_df in (
        group_moments(examples_df, []),
        merge_moments(small_group_moments(examples_df, ["part"]), []),
    ):
        assert_same_rows(
            moments_df.select("n_rows", mse(weight, bias)),
            [(len(rows), float(exact))],
            tolerance=1e-12,
        )


def test_group_moments_does_not_reshuffle_examples(spark, steep_dir, session_settings):
    session_settings({"spark.sql.adaptive.enabled": "false"})
    stored_df = number_examples(read_table(spark, steep_dir, "xy_examples"))
    generated_df = affine_label(numbered_features(spark, 100_000, seed=0), (SLOPE, 1))
    for numbered_df, n_shuffles in [(stored_df, 1), (generated_df, 0)]:
        plan = get_physical_plan(
            group_moments(sequential_batches(numbered_df, 100), ["batch_id"])
        )
        assert (
            len(re.findall(r"\d\) Exchange\nInput \[\d+\]: .*\bx#", plan)) == n_shuffles
        )
