"""Score and evaluate linear models: predictions, losses, gradients and checkpoints from previous runs.

Examples are deduplicated, and are *usable* if ``x`` and ``y`` are finite. A checkpoint is *valid* if it is
committed and its parameters are finite. A run's *current* model is its valid checkpoint with the highest step.
"""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds, zeroifnull

from emberfit.operators import line_models
from emberfit.operators.validation import usable_examples
from emberfit.settings import (
    INITIAL_LINEAR_PARAMS,
    TABLE_LINEAR_PARAMS,
    require_positive,
)
from emberfit.sources.keyed_tables import KeyedTable
from emberfit.sources.tables import read_table, write_table
from emberfit.workspace import new_scratch_path

_BY_DATASET = ["dataset_id"]


def _read_usable_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_examples(read_table(spark, data_dir, "xy_examples"))


def _read_scoring_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("linear_checkpoints", "train_runs", "xy_examples")
    ]


def linear_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each example with the latest model for its dataset, and write the ``predictions`` table.

    The model is the most recently saved valid checkpoint of any run on that dataset. Returns one row per example,
    with that ``checkpoint_id``; ``prediction`` is null if there is no model or ``x`` is not finite.
    """
    checkpoints, runs, examples = _read_scoring_tables(spark, data_dir)
    models = line_models.latest_dataset_models(checkpoints, runs)
    predictions = line_models.linear_predict(
        examples.drop("y").dropDuplicates(["row_id"]), models
    )
    return write_table(
        predictions.select("row_id", "checkpoint_id", "prediction"),
        f"{output_dir or new_scratch_path(spark, 'linear_predict')}/predictions",
    )


def mse_loss(
    spark: SparkSession,
    data_dir: str,
    weight: float = TABLE_LINEAR_PARAMS[0],
    bias: float = TABLE_LINEAR_PARAMS[1],
) -> DataFrame:
    """Compute the mean squared error of a single linear model on each dataset.

    Returns one row per dataset, with the usable row count ``n_rows`` and the ``mse``, including outliers.
    """
    return line_models.mse_loss(
        _read_usable_examples(spark, data_dir), (weight, bias), _BY_DATASET
    )


def linear_gradient(
    spark: SparkSession,
    data_dir: str,
    weight: float = INITIAL_LINEAR_PARAMS[0],
    bias: float = INITIAL_LINEAR_PARAMS[1],
) -> DataFrame:
    """Compute the gradient of each dataset's mean squared error at the given weight and bias.

    Returns one row per dataset. The mean of ``grad_weight`` and of ``grad_bias``, weighted by ``n_rows``, gives the
    gradient over the whole table.
    """
    return line_models.linear_gradient(
        _read_usable_examples(spark, data_dir), (weight, bias), _BY_DATASET
    )


def residual_quantiles(
    spark: SparkSession,
    data_dir: str,
    weight: float = TABLE_LINEAR_PARAMS[0],
    bias: float = TABLE_LINEAR_PARAMS[1],
) -> DataFrame:
    """Compute a linear model's approximate residual quantiles, showing typical and tail errors that a mean hides.

    Returns one row per dataset, with the exact ``n_rows`` and the ``p50, p90, p99`` of the absolute error.
    """
    return line_models.residual_quantiles(
        _read_usable_examples(spark, data_dir), (weight, bias), _BY_DATASET
    )


def checkpoint_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each checkpoint on its run's full dataset, giving a loss curve without mini-batch noise.

    Returns one row per valid checkpoint whose dataset has usable examples, with their ``n_rows`` and ``mse``.
    """
    return line_models.checkpoint_losses(*_read_scoring_tables(spark, data_dir))


def least_squares_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's current model with the least-squares optimum, to show what more training could gain.

    Returns one row per run with a model and data: the dataset's least-squares fit, its ``best_mse``, the run's
    ``model_mse`` and the difference ``excess_mse``. If ``x`` is constant, the least-squares fit has zero slope.
    """
    return line_models.least_squares_gap(*_read_scoring_tables(spark, data_dir))


def rate_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check from the data alone whether each run can converge at its learning rate, before using cluster time.

    Returns one row per run whose dataset has usable examples. Full-batch gradient descent converges below
    ``sync_limit`` if the workers average their gradients, and below ``stale_limit`` if they update asynchronously.
    The ``verdict`` is 'stable', 'sync_only' or 'unstable'. Small batches with outliers can diverge at lower rates.
    """
    _, runs, examples = _read_scoring_tables(spark, data_dir)
    return line_models.rate_headroom(runs, examples)


def merge_checkpoints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert each run's highest-step valid checkpoint into the ``models`` table, and return the table.

    Checkpoints are split into ``loads`` time windows and upserted in order. Rerun with the same ``output_dir``
    as more arrive: duplicates and late-arriving older checkpoints never overwrite a newer one.
    """
    require_positive(loads=loads)
    path = f"{output_dir or new_scratch_path(spark, 'merge_checkpoints')}/models"
    models = KeyedTable(
        spark, path, line_models.MODEL_SCHEMA, line_models.furthest_models
    )
    checkpoints = read_table(spark, data_dir, "linear_checkpoints")
    saved_ts = unix_seconds("saved_at")
    min_ts, max_ts = checkpoints.agg(
        zeroifnull(F.min(saved_ts)), zeroifnull(F.max(saved_ts))
    ).first()
    boundaries = [min_ts + (max_ts + 1 - min_ts) * i // loads for i in range(loads + 1)]
    for start, end in itertools.pairwise(boundaries):
        models.upsert(
            line_models.current_models(
                checkpoints.filter((saved_ts >= start) & (saved_ts < end))
            )
        )
    return models.read()
