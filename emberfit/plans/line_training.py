"""Train linear models on the example table: asynchronous, synchronous, per-dataset, sweep and resumable jobs.

Trainers deduplicate the examples with finite ``x`` and ``y``, batch them in ``row_id`` order and drop partial
batches. They start from ``settings.INITIAL_LINEAR_PARAMS``. In a trace, ``loss`` is the batch's mean squared
error before the step, and ``weight`` and ``bias`` are the parameters after it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, current_timestamp, lit

from emberfit.functions.text import format_utc_timestamp
from emberfit.operators import line_training, many_lines
from emberfit.operators.batching import number_examples, shard_rows
from emberfit.operators.generation import affine_label, numbered_features, random_line
from emberfit.operators.history import cost_points
from emberfit.operators.line_models import finish_stopped_runs
from emberfit.operators.line_training import Batches
from emberfit.operators.ordering import distinct_in_spans
from emberfit.operators.validation import is_usable, unusable_examples
from emberfit.settings import (
    BATCH_SIZE,
    LINEAR_LEARNING_RATE,
    LINEAR_STEPS,
    INITIAL_LINEAR_PARAMS,
    TABLE_LINEAR_PARAMS,
    WORKERS,
    require_positive,
)
from emberfit.sources.run_folders import RunFolder, open_run
from emberfit.sources.saves import Saves
from emberfit.sources.tables import (
    literal_table,
    read_checked_table,
    read_table,
    write_table,
)
from emberfit.sources.text_logs import format_info_line, format_task_message, write_log
from emberfit.workspace import run_concurrently, new_scratch_path, materialize

# Large-batch training needs far fewer steps.
LARGE_STEPS = 2_000

_ATTEMPT_SCHEMA = "step bigint, weight double, bias double, attempt int"
_HISTORY_SCHEMA = (
    "global_step bigint, attempt int, loss double, weight double, bias double"
)


def _line_at_step(trace: DataFrame, step: int) -> DataFrame:
    return trace.filter(f"global_step = {step}").selectExpr(
        "global_step AS step", "weight", "bias"
    )


def _save_final_line(
    trace: DataFrame, batches: Batches, last_step: int, run: RunFolder
) -> None:
    if batches.counts:
        run.saves("model").commit(last_step, line=_line_at_step(trace, last_step))


def _write_step_log(trace: DataFrame, last_step: int, run: RunFolder) -> None:
    log_line = format_info_line(
        format_utc_timestamp(current_timestamp()),
        lit("emberfit"),
        format_task_message(),
    )
    run.saves("log").commit(
        last_step, text=partial(write_log, trace, log_line, ["global_step"])
    )


def fit_linear(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workers: int = WORKERS,
    rate: float = LINEAR_LEARNING_RATE,
    batch_size: int = BATCH_SIZE,
    last_step: int = LINEAR_STEPS,
    seed: int | None = None,
) -> DataFrame:
    """Train a shared linear model with one shard per worker, and return the per-step trace.

    Workers read the same parameters and then apply their gradients sequentially, as in asynchronous SGD. Training
    continues past ``last_step`` if needed to use every batch. With a ``seed``, the weight is randomly initialised.
    Writes ``quarantine`` (unusable rows with their rejection reason), ``trace``, the text ``log``, the loss
    ``summary`` and the final ``model``. Permanent task failures propagate to the caller.

    Rerunning with the same ``output_dir`` writes any missing outputs, or continues to a higher step limit. It
    raises an error if the examples or other settings have changed.
    """
    examples = read_checked_table(spark, data_dir, "xy_examples")
    settings = {
        "workers": workers,
        "rate": rate,
        "batch_size": batch_size,
        "seed": seed,
    }
    run = open_run(spark, output_dir, "fit_linear", [examples], settings)
    batches, _ = run_concurrently(
        spark,
        lambda: Batches.of(number_examples(examples), workers, batch_size),
        partial(run.saves("quarantine").commit, 0, rows=unusable_examples(examples)),
    )
    last_step = max(last_step, batches.steps_per_pass)
    initial_params = INITIAL_LINEAR_PARAMS if seed is None else random_line(spark, seed)
    trace = run.saves("trace").keep(
        last_step,
        "rows",
        line_training.train_async(batches, rate, last_step, initial_params),
    )
    run_concurrently(
        spark,
        partial(_write_step_log, trace, last_step, run),
        partial(
            run.saves("summary").commit,
            last_step,
            rows=cost_points(trace).select("tag", "global_step", "value"),
        ),
        partial(_save_final_line, trace, batches, last_step, run),
    )
    return trace


def fit_generated_line(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_rows: int | None = None,
    workers: int = WORKERS,
    seed: int = 0,
    weight: float = TABLE_LINEAR_PARAMS[0],
    bias: float = TABLE_LINEAR_PARAMS[1],
) -> DataFrame:
    """Fit a randomly initialised model to synthetic data with known parameters, as an end-to-end cluster test.

    ``n_rows`` defaults to the size of the example table, with a minimum of one batch per worker. Returns each
    worker's row and step counts with the final shared parameters, and writes the text ``log`` and the ``model``.
    """
    if n_rows is None:
        n_rows = read_table(spark, data_dir, "xy_examples").count()
    n_rows = max(n_rows, workers * BATCH_SIZE)
    settings = {
        "n_rows": n_rows,
        "workers": workers,
        "seed": seed,
        "weight": weight,
        "bias": bias,
    }
    run = open_run(spark, output_dir, "fit_generated_line", [], settings)
    numbered = affine_label(numbered_features(spark, n_rows, seed), (weight, bias))

    batches = Batches.of(numbered, workers, BATCH_SIZE)
    last_step = max(LINEAR_STEPS, batches.steps_per_pass)
    trace = materialize(
        line_training.train_async(
            batches, LINEAR_LEARNING_RATE, last_step, random_line(spark, seed)
        )
    )
    model, *_ = run_concurrently(
        spark,
        _line_at_step(trace, last_step).first,
        partial(_write_step_log, trace, last_step, run),
        partial(_save_final_line, trace, batches, last_step, run),
    )
    row_counts = (
        shard_rows(numbered, workers)
        .filter("position = 0")
        .selectExpr("shard AS worker", "size AS n_rows")
    )
    step_counts = trace.groupBy("worker").agg(count("*").alias("steps"))
    return row_counts.join(step_counts, "worker").withColumns(
        {"weight": lit(model.weight), "bias": lit(model.bias)}
    )


def fit_linear_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workers: int = 16,
    rate: float = LINEAR_LEARNING_RATE,
    batch_size: int = BATCH_SIZE,
    last_step: int = LARGE_STEPS,
) -> DataFrame:
    """Train a linear model synchronously, averaging all workers' gradients at each step, and save the ``model``.

    Unlike ``fit_linear``, this stays stable for any number of workers. Returns one row per step, for ``last_step``
    steps or more if needed to use every batch. An existing ``output_dir`` is handled as in ``fit_linear``.
    """
    examples = read_table(spark, data_dir, "xy_examples")
    settings = {"workers": workers, "rate": rate, "batch_size": batch_size}
    run = open_run(spark, output_dir, "fit_linear_sync", [examples], settings)
    batches = Batches.of(number_examples(examples), workers, batch_size)
    last_step = max(last_step, batches.turns_per_pass)
    trace = materialize(line_training.train_sync(batches, rate, last_step))
    _save_final_line(trace, batches, last_step, run)
    return trace


def fit_linear_full_batch(
    spark: SparkSession,
    data_dir: str,
    rate: float = LINEAR_LEARNING_RATE,
    last_step: int = LARGE_STEPS,
) -> DataFrame:
    """Train a linear model with full-batch gradient descent, giving a loss curve without mini-batch noise.

    Returns one row per step. The table is aggregated only once, regardless of the number of steps.
    """
    examples = distinct_in_spans(
        read_table(spark, data_dir, "xy_examples").drop("dataset_id"), "row_id"
    )
    return line_training.train_full_batch(examples.filter(is_usable()), rate, last_step)


def fit_linear_per_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = LINEAR_LEARNING_RATE,
    batch_size: int = BATCH_SIZE,
    last_step: int = LINEAR_STEPS,
) -> DataFrame:
    """Train one linear model per dataset, even if dataset sizes are skewed, and write the ``models`` table.

    Each dataset cycles through its batches for ``last_step`` steps or one epoch, whichever is longer. Returns one row
    per dataset: ``n_rows``, ``n_batches``, the final parameters and their ``mse`` on all its rows. Datasets without
    a full batch get no model.
    """
    numbered = number_examples(
        read_table(spark, data_dir, "xy_examples"), ["dataset_id"]
    )
    models = many_lines.train_per_group(
        numbered, "dataset_id", rate, batch_size, last_step
    )
    return write_table(
        models,
        f"{output_dir or new_scratch_path(spark, 'fit_linear_per_dataset')}/models",
    )


def linear_settings_sweep(
    spark: SparkSession,
    data_dir: str,
    rates: tuple[float, ...] = (0.01, 0.1, 0.5, 1.5),
    batch_sizes: tuple[int, ...] = (50, 100, 1000),
    last_step: int = LINEAR_STEPS,
) -> DataFrame:
    """Grid-search learning rates and batch sizes on a validation set, and flag the combinations that diverge.

    The first twelfth of the examples is held out. Returns one row per combination, with the final parameters and
    ``validation_mse``. These are null if there is no full batch, or if a parameter ever exceeded 1e12 (``diverged``).
    """
    numbered = number_examples(read_table(spark, data_dir, "xy_examples"))
    return many_lines.sweep_settings(numbered, rates, batch_sizes, last_step)


def linear_worker_sweep(
    spark: SparkSession,
    data_dir: str,
    worker_counts: tuple[int, ...] = (2, 4, 8, 16),
    rate: float = LINEAR_LEARNING_RATE,
    batch_size: int = BATCH_SIZE,
    turns: int = LARGE_STEPS,
) -> DataFrame:
    """Sweep worker counts to find where asynchronous training diverges and synchronous training is required.

    Returns one row per ``workers`` count and ``mode`` ('stale' or 'sync'): whether the model ``diverged``, and if
    not, its final parameters and its ``mse`` on all batches.
    """
    numbered = number_examples(read_table(spark, data_dir, "xy_examples"))
    return many_lines.sweep_workers(numbered, worker_counts, rate, batch_size, turns)


def _train_next_segment(
    batches: Batches, folder: str, rate: float, last_step: int, legs: int
) -> bool:
    """Train the next segment using only checkpointed state. Return False if the run was already complete."""
    spark = batches.rows.sparkSession
    checkpoints = Saves(spark, folder)
    if checkpoints.latest is None:
        start_state = literal_table(
            spark, [(0, *INITIAL_LINEAR_PARAMS, 0)], _ATTEMPT_SCHEMA
        )
    elif checkpoints.latest < last_step:
        start_state = checkpoints.read("line", _ATTEMPT_SCHEMA, [checkpoints.latest])
    else:
        return False
    step, *params, previous_attempts = start_state.first()

    # Align segments to round boundaries, where no worker has a pending gradient.
    steps_per_round = max(len(batches.counts), 1)
    boundaries = [
        last_step * segment // legs // steps_per_round * steps_per_round
        for segment in range(1, legs)
    ]
    end_step = min(
        (end for end in boundaries if end >= step and end not in checkpoints),
        default=last_step,
    )

    trace = materialize(
        line_training.train_async(
            batches, rate, end_step, tuple(params), from_step=step
        )
    )
    attempt = lit(previous_attempts + 1)
    end_state = _line_at_step(trace, end_step) if end_step > step else start_state
    checkpoints.commit(
        end_step,
        line=end_state.withColumn("attempt", attempt),
        history=trace.withColumn("attempt", attempt),
    )
    return True


def resume_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workers: int = 1,
    rate: float = LINEAR_LEARNING_RATE,
    batch_size: int = BATCH_SIZE,
    last_step: int | None = None,
    legs: int = 2,
) -> DataFrame:
    """Train the shared linear model in ``legs`` checkpointed segments, and return the saved history.

    ``last_step`` is absolute and defaults to one epoch. Each segment restores the latest committed checkpoint,
    or initialises the model if there is none, and commits its parameters and history atomically. The job can
    therefore be killed at any time and restarted with the same ``output_dir``: no step is lost or duplicated,
    and the results match an uninterrupted run.
    """
    require_positive(legs=legs)
    examples = read_table(spark, data_dir, "xy_examples")
    settings = {"workers": workers, "rate": rate, "batch_size": batch_size}
    checkpoint_dir = f"{open_run(spark, output_dir, 'resume_training', [examples], settings).path}/checkpoints"
    batches = Batches.of(number_examples(examples), workers, batch_size)
    if last_step is None or not batches.counts:
        last_step = batches.steps_per_pass
    while _train_next_segment(batches, checkpoint_dir, rate, last_step, legs):
        pass
    return Saves(spark, checkpoint_dir).read("history", _HISTORY_SCHEMA)


def resume_stopped_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Finish all runs that stopped before their step limit, and write new ``checkpoints`` for the stable ones.

    Each run resumes from its highest-step valid checkpoint, using full-batch gradient descent at its own learning
    rate. Returns one row per resumed run: ``from_step``, ``steps_added`` and the final parameters (null if diverged).
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("linear_checkpoints", "train_runs", "xy_examples")
    )
    finished_runs = materialize(finish_stopped_runs(*tables))
    checkpoints = finished_runs.filter("weight IS NOT NULL").selectExpr(
        "run_id",
        "from_step + steps_added AS step",
        "weight",
        "bias",
        "true AS is_committed",
        "current_timestamp() AS saved_at",
    )
    write_table(
        checkpoints,
        f"{output_dir or new_scratch_path(spark, 'resume_stopped_runs')}/checkpoints",
    )
    return finished_runs
