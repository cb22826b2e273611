"""Manage parameter tables: initialisation, checkpointing and applying pushed gradients."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from emberfit.network import Layout
from emberfit.operators import optimizer
from emberfit.operators.generation import init_classifier_params, init_linear_params
from emberfit.operators.validation import OK
from emberfit.settings import CLASSIFIER_LEARNING_RATE, LINEAR_LEARNING_RATE
from emberfit.sources.models import PARAMETER_KEY, STATE_COLUMNS, read_snapshots
from emberfit.sources.run_folders import open_run
from emberfit.sources.saves import Saves
from emberfit.sources.tables import read_table, stage_table
from emberfit.workspace import run_concurrently, new_scratch_path


def _latest_params(spark: SparkSession, data_dir: str) -> tuple[int, DataFrame]:
    snapshots = read_snapshots(spark, data_dir)
    return snapshots.latest, snapshots.entries(snapshots.latest)


def _checkpoint_params(params: DataFrame, checkpoints: Saves, step: int) -> DataFrame:
    return checkpoints.keep(
        step, "params", params.withColumn("step", lit(step).cast("bigint"))
    ).drop("step")


def init_params(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate reproducible initial parameters for the classifier and for one linear model per submitted run.

    Returns one row per parameter ``name, i, j``. Layer weights are normal with standard deviation 1/sqrt(fan_in),
    truncated at two standard deviations; a linear model's weight 'w' is uniform on [-1, 1); all biases are 0.
    """
    n_runs = read_table(spark, data_dir, "train_runs").count()
    return init_classifier_params(spark, Layout(), seed).union(
        init_linear_params(spark, n_runs, seed)
    )


def save_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save every classifier snapshot to the ``checkpoints`` directory, and restore the latest committed one.

    Returns its parameters and Adam moments, read back unchanged. Partially written checkpoints are never
    restored, and saving a step is idempotent.
    """
    checkpoint_dir = (
        f"{output_dir or new_scratch_path(spark, 'save_model')}/checkpoints"
    )
    snapshots = read_snapshots(spark, data_dir)
    checkpoints = Saves(spark, checkpoint_dir)
    for step in snapshots.steps or [0]:
        checkpoints.commit(
            step,
            params=snapshots.entries(step).select(
                *PARAMETER_KEY, "step", *STATE_COLUMNS
            ),
        )
    return Saves(spark, checkpoint_dir).read_latest("params")


def push_health(
    spark: SparkSession,
    data_dir: str,
    outsized_factor: float = 3.0,
    overdue_s: float = 3600.0,
) -> DataFrame:
    """Flag workers whose pending gradients are invalid, abnormally large or stale, before they are applied.

    Returns one row per worker: counts of distinct gradients, null or non-finite ones (``n_broken``) and ones for
    parameters missing from the latest snapshot (``n_unknown``), the RMS and maximum magnitude of the rest, and the
    first and last push times. ``is_outsized`` is true if that RMS exceeds ``outsized_factor`` times the geometric mean
    across workers. ``is_overdue`` is true if the worker's oldest push is more than ``overdue_s`` older than the latest
    push from any worker. The ``verdict`` is the first match among 'outsized', 'overdue', 'broken' and 'ok'.
    """
    _, params = _latest_params(spark, data_dir)
    validated = optimizer.validate_pushes(
        read_table(spark, data_dir, "gradient_pushes"), params
    )
    return optimizer.worker_health(validated, outsized_factor, overdue_s)


def apply_gradients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sgd_rate: float = LINEAR_LEARNING_RATE,
    adam_rate: float = CLASSIFIER_LEARNING_RATE,
) -> DataFrame:
    """Average the pending gradients and apply a single update, separately with SGD and with Adam.

    Returns one row per ``optimizer`` and parameter of the latest snapshot; parameters with ``n_grads`` 0 are unchanged.
    Each result is saved as the next step in the ``sgd`` or ``adam`` checkpoint directory, alongside any earlier steps.
    Gradients that are non-finite or reference unknown parameters are written to ``quarantine``. Raises an error if
    ``output_dir`` already contains this step from different parameters, pushes or learning rates.
    """
    step, params = _latest_params(spark, data_dir)
    pushes = read_table(spark, data_dir, "gradient_pushes")
    rates = {"sgd_rate": sgd_rate, "adam_rate": adam_rate}
    run = open_run(
        spark, output_dir, "apply_gradients", [params, pushes], rates, step + 1
    )
    validated = optimizer.validate_pushes(pushes, params)
    is_valid = col("verdict") == OK
    gradients, _ = run_concurrently(
        spark,
        partial(stage_table, optimizer.mean_gradients(validated.filter(is_valid))),
        partial(
            run.saves("quarantine").commit,
            step + 1,
            gradients=validated.filter(~is_valid),
        ),
    )

    def apply_update(name: str, rate: float) -> DataFrame:
        updated = optimizer.apply_gradients(params, gradients, name, rate, step + 1)
        saved = _checkpoint_params(updated, run.saves(name), step + 1)
        return saved.selectExpr(
            f"'{name}' AS optimizer",
            *PARAMETER_KEY,
            "zeroifnull(n_grads) AS n_grads",
            *STATE_COLUMNS,
        )

    sgd_params, adam_params = run_concurrently(
        spark,
        partial(apply_update, "sgd", sgd_rate),
        partial(apply_update, "adam", adam_rate),
    )
    return sgd_params.union(adam_params)


def replay_gradients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = CLASSIFIER_LEARNING_RATE,
) -> DataFrame:
    """Update the classifier by replaying every recorded gradient push, and save a new checkpoint.

    Pushes are applied chronologically, each as one Adam step on the parameters it has finite gradients for. Returns
    one row per parameter of the latest snapshot, with ``n_updates`` and its final value and moments. Raises an error
    if ``output_dir`` already contains this step from different parameters, pushes or a different learning rate.
    """
    step, params = _latest_params(spark, data_dir)
    pushes = read_table(spark, data_dir, "gradient_pushes")
    updated, new_step = optimizer.replay_gradients(params, pushes, step, rate)
    run = open_run(
        spark,
        output_dir,
        "replay_gradients",
        [params, pushes],
        {"rate": rate},
        new_step,
    )
    return _checkpoint_params(updated, run.saves("checkpoints"), new_step)
