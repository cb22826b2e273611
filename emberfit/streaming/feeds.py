"""Online regression on streams with late, duplicate, out-of-order or missing examples."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, desc, expr, inline, lit, transform

from emberfit.functions.draws import uniform, uniform_float
from emberfit.functions.lines import MOMENTS, Line, predict_linear
from emberfit.functions.numeric import is_finite
from emberfit.operators.generation import affine_label
from emberfit.operators.history import cost_points
from emberfit.operators.line_moments import (
    group_moments,
    merge_small_group_moments,
    small_group_moments,
)
from emberfit.operators.line_training import (
    run_gradient_descent,
    run_async_gradient_descent,
)
from emberfit.operators.ordering import distinct_in_spans, number_rows, with_position
from emberfit.operators.summaries import keep_highest
from emberfit.operators.validation import is_usable
from emberfit.settings import (
    BATCH_SIZE,
    FEED_LINEAR_PARAMS,
    LINEAR_LEARNING_RATE,
    ONLINE_STEPS,
    INITIAL_LINEAR_PARAMS,
)
from emberfit.sources.run_logs import RunLogs
from emberfit.streaming.gathering import assemble_batches
from emberfit.streaming.runner import (
    LiveTable,
    StreamOptions,
    deduplicate_stream,
    open_stream_run,
    read_stream,
    run_stream,
)
from emberfit.workspace import cached, run_concurrently, materialize

RUN_MODEL_SCHEMA = "run_id bigint, global_step bigint, weight double, bias double"
COST_SCHEMA = "run_id bigint, global_step bigint, tag string, value double"

_BATCH_KEY = ["run_id", "batch_no"]
_LABELLED_SCHEMA = "run_id bigint, batch_no bigint, xs array<float>, ys array<double>, completed_at timestamp"
_RESULT_COLUMNS = ["loss", "weight", "bias"]
_STEP_FIELDS = ", ".join(f"{name} double" for name in (*MOMENTS, *_RESULT_COLUMNS))


def generate_random_feed(
    spark: SparkSession,
    batches_per_trigger: int,
    line: Line = FEED_LINEAR_PARAMS,
    seed: int = 0,
) -> DataFrame:
    """Generate an unbounded stream for run 0: batches of uniform features, labelled by the linear model ``line``."""
    counter_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=batches_per_trigger * BATCH_SIZE
    )
    features_df = counter_df.withColumn("x", uniform_float(seed, "value")).selectExpr(
        "0L AS run_id",
        f"value div {BATCH_SIZE} AS batch_no",
        f"int(value % {BATCH_SIZE}) AS slot",
        "x",
        "timestamp AS drawn_at",
    )
    return affine_label(features_df, line)


def stream_examples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weight: float = FEED_LINEAR_PARAMS[0],
    bias: float = FEED_LINEAR_PARAMS[1],
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Group features into batches, label them with a linear model and append each to ``batches`` exactly once.

    A batch is complete when all 100 slots have a finite ``x``; incomplete batches stay buffered across restarts.
    Returns one row per complete batch: ``xs`` in slot order, their labels ``ys``, and the latest arrival time.
    Invalid rows are written to ``quarantine``.
    """
    run = open_stream_run(
        spark, output_dir, "stream_examples", data_dir, {"weight": weight, "bias": bias}
    )
    batch_store = run.saves("batches", "load")

    def write_labelled_batches(batches_df: DataFrame, micro_batch_id: int) -> None:
        ys = transform("slots.x", lambda x: predict_linear(x, weight, bias))
        columns = {
            "xs": col("slots.x"),
            "ys": ys,
            "completed_at": array_max("slots.arrived_at"),
        }
        batch_store.commit(
            micro_batch_id, rows=batches_df.withColumns(columns).drop("slots")
        )

    feed_df = read_stream(spark, data_dir, "feed_examples", options)
    assemble_batches(
        feed_df,
        is_finite("x"),
        ["x", "arrived_at"],
        write_labelled_batches,
        run.path,
        options,
    )
    return batch_store.read("rows", _LABELLED_SCHEMA)


def recompute_run_steps(
    steps: DataFrame, incoming_df: DataFrame, last_step: int, train: Callable
) -> DataFrame:
    """Return the steps added or changed by merging the batches in ``incoming_df`` into their runs' existing ``steps``.

    A run trains on its first ``last_step`` complete batches by batch number, so a late batch shifts all subsequent
    ones to later steps. Each step stores its batch's moments, so recomputing it needs no raw examples. ``train``
    adds the result columns to batches that already have a ``global_step``.
    """
    batches_df = distinct_in_spans(
        materialize(incoming_df.union(steps.select(*incoming_df.columns))),
        "batch_no",
        ["run_id"],
    )
    selected_df = with_position(batches_df, ["run_id"], ["batch_no"]).filter(
        col("position") < last_step
    )
    trained_df = train(
        selected_df.selectExpr(*incoming_df.columns, "position + 1 AS global_step")
    )
    first_new_df = incoming_df.groupBy("run_id").agg(
        F.min("batch_no").alias("first_new")
    )
    return (
        trained_df.join(first_new_df, "run_id")
        .filter("batch_no >= first_new")
        .drop("first_new")
    )


def _initial_weight(seed: int | None) -> Column:
    return (
        lit(INITIAL_LINEAR_PARAMS[0])
        if seed is None
        else 2 * uniform(seed, "run_id") - 1
    )


def train_runs_online(
    feed_df: DataFrame,
    output_dir: str | None,
    rate: float,
    last_step: int,
    options: StreamOptions,
    seed: int | None = None,
    stale: bool = False,
    data_dir: str | None = None,
) -> DataFrame:
    """Train as in ``fit_linear_stream`` on any stream with the columns ``run_id, batch_no, slot, x, y, drawn_at``.

    With ``stale``, train as in ``fit_online_workers``, which also requires a ``worker`` column. If the stream is read
    from a ``data_dir``, pass it to prevent ``output_dir`` from being reused with a different source.
    """
    spark = feed_df.sparkSession
    settings = {"rate": rate, "last_step": last_step, "seed": seed, "stale": stale}
    run = open_stream_run(spark, output_dir, "train_runs_online", data_dir, settings)
    step_key = ["run_id", "global_step"]
    step_schema = f"run_id bigint, global_step bigint, batch_no bigint, worker int, {_STEP_FIELDS}"
    steps_table = LiveTable(spark, f"{run.path}/steps", step_schema, step_key)
    summary_table = LiveTable(spark, f"{run.path}/summary", COST_SCHEMA, step_key)
    models_table = LiveTable(spark, f"{run.path}/models", RUN_MODEL_SCHEMA, ["run_id"])
    logs = RunLogs(spark, f"{run.path}/log")

    def train(batches_df: DataFrame) -> DataFrame:
        initial_params = _initial_weight(seed), INITIAL_LINEAR_PARAMS[1]
        if stale:
            return run_async_gradient_descent(
                batches_df, "run_id", "global_step", rate, initial_params
            )
        return run_gradient_descent(
            batches_df, ["run_id"], "global_step", last_step + 1, rate, initial_params
        )

    def process_micro_batch(batches_df: DataFrame, micro_batch_id: int) -> None:
        if micro_batch_id in steps_table:
            return
        worker = expr("slots[0].worker" if stale else "0").alias("drawer")
        moments_df = small_group_moments(
            batches_df.select(*_BATCH_KEY, worker, inline("slots")),
            [*_BATCH_KEY, "drawer"],
        )
        incoming_df = materialize(
            moments_df.selectExpr(*_BATCH_KEY, "drawer AS worker", *MOMENTS)
        )
        existing_df = steps_table.read_matching(incoming_df.select("run_id"))
        updates_df = materialize(
            recompute_run_steps(existing_df, incoming_df, last_step, train)
        )
        models_df = keep_highest(
            updates_df.select(*step_key, "weight", "bias"), ["run_id"], ["global_step"]
        )
        run_concurrently(
            spark,
            partial(models_table.upsert, models_df, micro_batch_id),
            partial(
                summary_table.upsert,
                cost_points(updates_df, every=1).select(*step_key, "tag", "value"),
                micro_batch_id,
            ),
            partial(logs.update, updates_df, existing_df),
        )
        # Upsert the steps last, because a retried micro-batch recomputes everything from the previously stored steps.
        steps_table.upsert(updates_df, micro_batch_id)

    assemble_batches(
        feed_df,
        is_usable(),
        ["x", "y", "worker"] if stale else ["x", "y"],
        process_micro_batch,
        run.path,
        options,
    )
    worker_columns = (
        ["worker", _initial_weight(seed).alias("start_weight")] if stale else []
    )
    return steps_table.read().select(
        *step_key, "batch_no", *worker_columns, *_RESULT_COLUMNS
    )


def fit_linear_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = LINEAR_LEARNING_RATE,
    last_step: int = ONLINE_STEPS,
    seed: int | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Fit one linear model per run on its complete batches, in batch order, for up to ``last_step`` steps.

    A batch is complete when all 100 slots have a finite example. With a ``seed``, each run starts from a random
    weight. Persists and returns ``steps``, with one row per run and step. Also writes each run's latest model to
    ``models``, its losses tagged 'cost' to ``summary``, invalid rows to ``quarantine``, and a text ``log`` per run
    with one line per step. When a late batch changes a step, its log line is updated too.
    """
    feed_df = read_stream(spark, data_dir, "feed_examples", options)
    return train_runs_online(
        feed_df, output_dir, rate, last_step, options, seed, data_dir=data_dir
    )


def fit_online_workers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = LINEAR_LEARNING_RATE,
    last_step: int = ONLINE_STEPS,
    seed: int = 0,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Fit each run's linear model with asynchronous workers, from a random ``start_weight`` in [-1, 1).

    A batch is assigned to the ``worker`` of its first slot. That worker computes the loss and gradient with the stale
    parameters from its own previous step, and applies the update to the current parameters. Batching, steps and
    outputs are the same as in ``fit_linear_stream``.
    """
    feed_df = read_stream(spark, data_dir, "feed_examples", options)
    return train_runs_online(
        feed_df,
        output_dir,
        rate,
        last_step,
        options,
        seed,
        stale=True,
        data_dir=data_dir,
    )


def recompute_minute_steps(
    steps: DataFrame,
    incoming_df: DataFrame,
    rate: float,
    start: Line = INITIAL_LINEAR_PARAMS,
) -> DataFrame | None:
    """Recompute the steps from the earliest ``minute`` in the incoming moments onward. Return None for empty input."""
    first_minute = incoming_df.agg(F.min("minute")).first()[0]
    if first_minute is None:
        return None
    prev_step = (
        steps.filter(col("minute") < first_minute).orderBy(desc("minute")).first()
    )
    step_offset, params = (
        (prev_step.global_step, (prev_step.weight, prev_step.bias))
        if prev_step
        else (0, start)
    )
    moments_df = (
        steps.filter(col("minute") >= first_minute)
        .select(*incoming_df.columns)
        .union(incoming_df)
    )
    minutes_df, n_minutes = number_rows(
        merge_small_group_moments(moments_df, ["minute"]), ["minute"]
    )
    trained_df = run_gradient_descent(
        minutes_df, [], "position", n_minutes, rate, params
    )
    return trained_df.withColumn(
        "global_step", col("position") + (step_offset + 1)
    ).select(*steps.columns)


def stream_shared_line(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = LINEAR_LEARNING_RATE,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Fit one linear model across all feeds, with one step per non-empty minute and no step limit.

    Each step's loss is computed before training on that minute, so it is out-of-sample. Persists ``steps``
    and the latest parameters in ``model``. Late rows trigger recomputation from their minute onward.
    """
    run = open_stream_run(
        spark, output_dir, "stream_shared_line", data_dir, {"rate": rate}
    )
    steps_table = LiveTable(
        spark,
        f"{run.path}/steps",
        f"minute bigint, global_step bigint, n_rows bigint, {_STEP_FIELDS}",
        ["minute"],
    )
    model_store = run.saves("model", "load")

    def process_micro_batch(examples_df: DataFrame, micro_batch_id: int) -> None:
        incoming_df = group_moments(
            examples_df.withColumn(
                "minute", expr("floor(unix_seconds(drawn_at) / 60)")
            ),
            ["minute"],
        )
        updates_df = recompute_minute_steps(
            steps_table.read(), materialize(incoming_df), rate
        )
        if updates_df is not None:
            with cached(updates_df):
                model_df = keep_highest(
                    updates_df.select("global_step", "weight", "bias"),
                    [],
                    ["global_step"],
                )
                model_store.commit(micro_batch_id, line=model_df)
                steps_table.upsert(updates_df, micro_batch_id)

    feed_df = (
        read_stream(spark, data_dir, "feed_examples", options)
        .filter(is_usable())
        .drop("worker", "arrived_at")
    )
    run_stream(
        deduplicate_stream(feed_df, [*_BATCH_KEY, "slot"], "drawn_at", options),
        process_micro_batch,
        steps_table,
        run.path,
        options,
    )
    return steps_table.read().selectExpr(
        "timestamp_seconds(minute * 60) AS minute_start",
        "global_step",
        "n_rows",
        *_RESULT_COLUMNS,
    )
