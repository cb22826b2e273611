"""Reports over step traces: ``run_id, worker, ts, global_step, loss, weight, bias``, one record per step.

Records with the same run, worker and timestamp are duplicates. A run is ordered by timestamp and then worker,
because ``global_step`` is a shared counter that workers read and update concurrently. The table may be heavily
skewed towards one run, so order-dependent operations use the spans of ``operators.ordering``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    least,
    lit,
    min_by,
    when,
)

from emberfit.functions.numeric import is_finite, seconds_between
from emberfit.operators.joins import join_lookup
from emberfit.operators.ordering import (
    distinct_in_spans,
    exact_median,
    with_moving_mean,
    with_position,
    with_previous,
    with_running_total,
)
from emberfit.operators.summaries import keep_highest, tail_quantiles
from emberfit.settings import (
    CLASSIFIER_STEPS,
    LINEAR_STEPS,
    ONLINE_STEPS,
    require_positive,
)

RECORD_KEY = ["run_id", "worker", "ts"]
_RUN_KEY = ["run_id"]
_WORKER_KEY = ["run_id", "worker"]
_RUN_ORDER = ["ts", "worker"]

SUMMARY_EVERY = 100


def _deduplicate_records(trace: DataFrame, *value_cols: str) -> DataFrame:
    return distinct_in_spans(trace.select(*RECORD_KEY, *value_cols), "ts", _RUN_KEY)


def number_steps(trace: DataFrame) -> DataFrame:
    """Assign 1-based row numbers per worker (``local_step``) and per run (``run_step``)."""
    numbered_by_run = with_position(
        _deduplicate_records(trace), _RUN_KEY, _RUN_ORDER, "in_run"
    )
    numbered_by_worker = with_position(
        numbered_by_run, _WORKER_KEY, ["ts"], "in_worker"
    )
    return numbered_by_worker.selectExpr(
        *RECORD_KEY, "in_worker + 1 AS local_step", "in_run + 1 AS run_step"
    )


def worker_steps(trace: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the given runs' records with ``local_step`` and each worker's ``n_steps`` and ``first_ts``."""
    records = _deduplicate_records(
        join_lookup(trace, runs.select(*_RUN_KEY), _RUN_KEY), "global_step"
    )
    numbered = with_position(
        records, _WORKER_KEY, ["ts"], "local_step", size="n_steps", firsts=["ts"]
    )
    return numbered.withColumn("local_step", col("local_step") + 1)


def cost_points(steps: DataFrame, every: int = SUMMARY_EVERY) -> DataFrame:
    """Sample non-null losses at steps 1, 1 + every and so on, with ``tag`` 'cost' and the loss as ``value``."""
    require_positive(every=every)
    sampled = steps.filter(
        f"loss IS NOT NULL AND global_step > 0 AND global_step % {every} = 1 % {every}"
    )
    return sampled.withColumn("tag", lit("cost")).withColumnRenamed("loss", "value")


def loss_summary(trace: DataFrame, every: int = SUMMARY_EVERY) -> DataFrame:
    """Return each run's ``cost_points``, keeping the latest record for each step."""
    points = cost_points(trace, every).select(
        "run_id", "global_step", "tag", "ts", "worker", "value"
    )
    return keep_highest(points, ["run_id", "global_step", "tag"], _RUN_ORDER).drop(
        "worker"
    )


def run_stats(trace: DataFrame) -> DataFrame:
    """Return ``steps, began_at, ended_at, elapsed_s`` and ``steps_per_s`` per run and worker."""
    return (
        trace.select(*RECORD_KEY)
        .distinct()
        .groupBy(*_WORKER_KEY)
        .agg(
            count("*").alias("steps"),
            F.min("ts").alias("began_at"),
            F.max("ts").alias("ended_at"),
        )
        .withColumn("elapsed_s", seconds_between("began_at", "ended_at"))
        .withColumn("steps_per_s", expr("try_divide(steps - 1, elapsed_s)"))
    )


def run_outcomes(runs: DataFrame, trace: DataFrame) -> DataFrame:
    """Classify each submitted run as 'untraced', 'diverged', 'finished' or 'stopped', and report its progress."""
    progress = trace.groupBy("run_id").agg(
        F.max("global_step").alias("reached"),
        expr(
            "max_by(loss, struct(ts, worker)) FILTER (WHERE loss IS NOT NULL) AS last_loss"
        ),
    )
    kind = col("kind")
    max_step = col("reached")
    step_limit = col("step_limit")
    default_limit = (
        when(kind == "classifier", CLASSIFIER_STEPS)
        .when(kind == "online", ONLINE_STEPS)
        .otherwise(LINEAR_STEPS)
    )
    outcome = (
        when(max_step.isNull(), "untraced")
        .when(~is_finite("last_loss"), "diverged")
        .when(max_step >= step_limit, "finished")
        .otherwise("stopped")
    )
    limits = runs.select(
        "run_id", coalesce("last_step", default_limit).alias("step_limit")
    )
    return limits.join(progress, "run_id", "left").select(
        "run_id",
        "step_limit",
        "reached",
        (max_step - least(max_step, step_limit)).alias("overshoot"),
        "last_loss",
        outcome.alias("outcome"),
    )


def run_attempts(trace: DataFrame) -> DataFrame:
    """Split runs into attempts where ``global_step`` decreases, and report the steps and time lost per restart."""
    records = with_previous(
        _deduplicate_records(trace, "global_step"),
        _RUN_KEY,
        _RUN_ORDER,
        ["ts", "global_step"],
    )
    flagged = records.withColumn(
        "restarts", expr("(global_step < previous_global_step) <=> true")
    )
    with_restart_count = with_running_total(
        flagged, _RUN_KEY, _RUN_ORDER, "restarts", "earlier_restarts"
    )
    return with_restart_count.groupBy(
        "run_id", expr("earlier_restarts + bigint(restarts) + 1 AS attempt")
    ).agg(
        count("*").alias("n_records"),
        F.min("ts").alias("began_at"),
        # The counter never decreases within an attempt, so its min and max are its first and last values.
        F.min("global_step").alias("first_step"),
        F.max("global_step").alias("final_step"),
        expr(
            "max(previous_global_step - global_step + 1) FILTER (WHERE restarts) AS redone_steps"
        ),
        F.max(when(col("restarts"), seconds_between("previous_ts", "ts"))).alias(
            "downtime_s"
        ),
    )


def update_staleness(trace: DataFrame) -> DataFrame:
    """Return each run's histogram of ``staleness``: the number of other updates since a worker's previous one."""
    numbered = with_position(_deduplicate_records(trace), _RUN_KEY, _RUN_ORDER)
    updates = with_previous(numbered, _WORKER_KEY, ["position"], ["position"])
    counts = (
        updates.filter("previous_position IS NOT NULL")
        .groupBy("run_id", expr("position - previous_position - 1 AS staleness"))
        .agg(count("*").alias("n_updates"))
    )
    # The window is small: a worker's staleness values sum to less than the run length n, so O(sqrt(n)) are distinct.
    return counts.withColumn(
        "share",
        col("n_updates") / F.sum("n_updates").over(Window.partitionBy("run_id")),
    )


def step_gaps(trace: DataFrame) -> DataFrame:
    """Return the seconds between each worker's consecutive records as ``run_id, worker, ts, gap_s``."""
    records = with_previous(_deduplicate_records(trace), _WORKER_KEY, ["ts"], ["ts"])
    return records.filter("previous_ts IS NOT NULL").select(
        *RECORD_KEY, seconds_between("previous_ts", "ts").alias("gap_s")
    )


def slow_workers(trace: DataFrame) -> DataFrame:
    """Return each worker's exact median step time and its ``slowdown`` relative to the run's fastest worker."""
    medians = exact_median(step_gaps(trace), _WORKER_KEY, "gap_s")
    fastest_median = F.min("median").over(Window.partitionBy("run_id"))
    return medians.select(
        *_WORKER_KEY,
        col("n_rows").alias("n_gaps"),
        col("median").alias("median_gap_s"),
        (col("median") / fastest_median).alias("slowdown"),
    )


def step_time_quantiles(runs: DataFrame, trace: DataFrame) -> DataFrame:
    """Return approximate step time quantiles across all runs, grouped by ``kind`` and number of ``workers``."""
    gaps = join_lookup(
        step_gaps(trace), runs.select("run_id", "kind", "workers"), _RUN_KEY
    )
    return tail_quantiles(gaps, ["kind", "workers"], col("gap_s"), "n_gaps")


def steps_to_converge(
    trace: DataFrame, width: int = 20, factor: float = 10.0
) -> DataFrame:
    """Find when each run's ``width``-record moving average loss first fell to 1/``factor`` of its initial loss."""
    require_positive(width=width, factor=factor)
    records = _deduplicate_records(trace, "global_step", "loss").filter(
        is_finite("loss")
    )
    numbered = with_position(records, _RUN_KEY, _RUN_ORDER, firsts=["loss"])
    smoothed = with_moving_mean(numbered, _RUN_KEY, "loss", width, "smoothed")
    first_loss = col("first_loss").cast("double")
    converged_position = when(col("smoothed") <= first_loss / factor, col("position"))
    return smoothed.groupBy("run_id").agg(
        first(first_loss).alias("first_loss"),
        F.min("smoothed").alias("best_smoothed"),
        min_by("global_step", converged_position).alias("converged_step"),
        min_by("ts", converged_position).alias("converged_at"),
    )
