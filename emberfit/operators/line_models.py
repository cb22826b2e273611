"""Score examples with linear models, and select and evaluate checkpoints from earlier runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, try_divide, when

from emberfit.functions.lines import (
    Line,
    moments,
    mse,
    predict_linear,
    max_stable_learning_rate,
)
from emberfit.functions.numeric import is_finite
from emberfit.operators.joins import join_lookup
from emberfit.operators.many_lines import continue_full_batch
from emberfit.operators.summaries import keep_highest, tail_quantiles
from emberfit.operators.validation import is_valid_checkpoint, usable_examples
from emberfit.settings import LINEAR_LEARNING_RATE, LINEAR_STEPS

MODEL_SCHEMA = "run_id bigint, checkpoint_id bigint, step bigint, weight float, bias float, saved_at timestamp"


def _prediction_error(line: Line) -> Column:
    return predict_linear("x", *line) - col("y")


def mse_loss(examples: DataFrame, line: Line, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` and the model's mean squared error ``mse`` per group, with no factor of one half."""
    error = _prediction_error(line)
    return examples.groupBy(*by).agg(
        count("*").alias("n_rows"), avg(error * error).alias("mse")
    )


def linear_gradient(
    examples: DataFrame, line: Line, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and the gradient of ``mse_loss`` (``grad_weight``, ``grad_bias``) per group."""
    error = _prediction_error(line)
    return examples.groupBy(*by).agg(
        count("*").alias("n_rows"),
        (2 * avg(error * col("x"))).alias("grad_weight"),
        (2 * avg(error)).alias("grad_bias"),
    )


def residual_quantiles(
    examples: DataFrame, line: Line, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and approximate quantiles ``p50, p90, p99`` of the model's absolute error per group."""
    return tail_quantiles(examples, by, F.abs(_prediction_error(line)), "n_rows")


def furthest_models(models: DataFrame) -> DataFrame:
    """Return the row with the highest ``step`` per run, breaking ties by the highest ``checkpoint_id``."""
    return keep_highest(models, ["run_id"], ["step", "checkpoint_id"])


def current_models(checkpoints: DataFrame) -> DataFrame:
    """Return each run's valid checkpoint with the highest step, in ``MODEL_SCHEMA``."""
    valid = checkpoints.filter(is_valid_checkpoint())
    return furthest_models(
        valid.select("run_id", "checkpoint_id", "step", "weight", "bias", "saved_at")
    )


def _get_run_datasets(runs: DataFrame) -> DataFrame:
    return runs.filter("dataset_id IS NOT NULL").select("run_id", "dataset_id")


def latest_dataset_models(checkpoints: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each dataset's latest valid checkpoint across all runs: ``dataset_id, checkpoint_id, weight, bias``."""
    order_cols = ["saved_at", "checkpoint_id"]
    valid = checkpoints.filter(is_valid_checkpoint()).select(
        "run_id", *order_cols, "weight", "bias"
    )
    per_run = keep_highest(valid, ["run_id"], order_cols).join(
        _get_run_datasets(runs), "run_id"
    )
    per_dataset = keep_highest(per_run.drop("run_id"), ["dataset_id"], order_cols)
    return per_dataset.select("dataset_id", "checkpoint_id", "weight", "bias")


def linear_predict(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Left join examples to models on ``dataset_id`` and add ``prediction``, which is null unless ``x`` is finite."""
    prediction = when(is_finite("x"), predict_linear("x", col("weight"), col("bias")))
    return join_lookup(examples, models, ["dataset_id"], "left").withColumn(
        "prediction", prediction
    )


def dataset_moments(examples: DataFrame) -> DataFrame:
    """Compute the moments of usable examples and an ``x_varies`` flag for each non-null ``dataset_id``."""
    usable = usable_examples(examples.filter("dataset_id IS NOT NULL"))
    return usable.groupBy("dataset_id").agg(
        *moments(), expr("min(x) < max(x) AS x_varies")
    )


def _least_squares_fit() -> tuple[Column, Column]:
    weight = expr("if(x_varies, slope, 0D)")
    return weight, col("mean_y") - weight * col("mean_x")


def _residual_moments(examples: DataFrame) -> DataFrame:
    """Return each dataset's least-squares ``best_weight`` and ``best_bias``, and the moments of its residuals.

    Computing a small loss from the moments of ``y`` itself suffers catastrophic cancellation if the slope is steep
    or ``x`` has outliers. After this second pass, the loss is a sum of small terms.
    """
    weight, bias = _least_squares_fit()
    best_fits = dataset_moments(examples).select(
        "dataset_id", weight.alias("best_weight"), bias.alias("best_bias")
    )
    joined = join_lookup(usable_examples(examples), best_fits, ["dataset_id"])
    residuals = joined.withColumn(
        "y", col("y") - predict_linear("x", col("best_weight"), col("best_bias"))
    )
    return residuals.groupBy(*best_fits.columns).agg(*moments())


def _checkpoint_mse() -> Column:
    """Compute the MSE of ``weight`` and ``bias`` from the residual moments in the same row."""
    return mse(expr("double(weight) - best_weight"), expr("double(bias) - best_bias"))


def checkpoint_losses(
    checkpoints: DataFrame, runs: DataFrame, examples: DataFrame
) -> DataFrame:
    """Compute every valid checkpoint's ``mse`` on its run's full dataset.

    Checkpoints are joined to the dataset's moments rather than its rows, so the cost is O(checkpoints + rows)
    instead of O(checkpoints * rows).
    """
    valid = checkpoints.filter(is_valid_checkpoint()).dropDuplicates(["checkpoint_id"])
    with_dataset = join_lookup(valid, _get_run_datasets(runs), ["run_id"])
    return join_lookup(
        with_dataset, _residual_moments(examples), ["dataset_id"]
    ).select(
        "checkpoint_id", "run_id", "step", "n_rows", _checkpoint_mse().alias("mse")
    )


def least_squares_gap(
    checkpoints: DataFrame, runs: DataFrame, examples: DataFrame
) -> DataFrame:
    """Return the least-squares fit for each run's dataset, and the current model's excess MSE over that fit."""
    models = current_models(checkpoints).join(_get_run_datasets(runs), "run_id")
    losses = mse(0.0, 0.0).alias("best_mse"), _checkpoint_mse().alias("model_mse")
    return (
        join_lookup(models, _residual_moments(examples), ["dataset_id"])
        .select("run_id", "best_weight", "best_bias", *losses)
        .withColumn("excess_mse", expr("greatest(model_mse - best_mse, 0D)"))
    )


def _with_default_settings(runs: DataFrame) -> DataFrame:
    """Select the runs that have a ``dataset_id`` and fill null settings with defaults."""
    return runs.filter("dataset_id IS NOT NULL").select(
        "run_id",
        "dataset_id",
        "workers",
        coalesce("learning_rate", lit(LINEAR_LEARNING_RATE)).alias("learning_rate"),
        coalesce("last_step", lit(LINEAR_STEPS)).alias("last_step"),
    )


def finish_stopped_runs(
    checkpoints: DataFrame, runs: DataFrame, examples: DataFrame
) -> DataFrame:
    """Resume each unfinished run from its current model, using full-batch gradient descent up to its step limit.

    Returns ``run_id, from_step, steps_added, weight, bias``; the last two are null for a run that diverges.
    """
    stopped = (
        current_models(checkpoints)
        .join(_with_default_settings(runs), "run_id")
        .filter("step < last_step")
    )
    resumable = join_lookup(
        stopped, dataset_moments(examples), ["dataset_id"]
    ).selectExpr("*", "step AS from_step", "last_step - step AS steps_added")
    finished = continue_full_batch(resumable, "learning_rate", "steps_added")
    return finished.select("run_id", "from_step", "steps_added", "weight", "bias")


def rate_headroom(runs: DataFrame, examples: DataFrame) -> DataFrame:
    """Compare each run's learning rate with the stability limits for its dataset, and add a ``verdict``.

    Stale gradients within a round are summed rather than averaged, which divides the limit by the worker count.
    """
    rate = col("learning_rate")
    stability = when(rate < col("stale_limit"), "stable").when(
        rate < col("sync_limit"), "sync_only"
    )
    return (
        join_lookup(
            _with_default_settings(runs), dataset_moments(examples), ["dataset_id"]
        )
        .select(
            "run_id", "workers", rate, max_stable_learning_rate().alias("sync_limit")
        )
        .withColumn("stale_limit", try_divide("sync_limit", "workers"))
        .withColumn("verdict", stability.otherwise("unstable"))
    )
