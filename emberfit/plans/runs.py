"""Jobs that analyze past training runs from their step traces and text logs.

Duplicate records and log lines count once. A run's records are ordered by timestamp, then by worker.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_micros

from emberfit.functions.text import format_utc_timestamp
from emberfit.operators import history, log_reports
from emberfit.sources import text_logs
from emberfit.sources.tables import (
    read_table,
    stage_table,
    write_partitioned_by_table,
    write_table,
)
from emberfit.workspace import new_scratch_path

_LINE_KEY = ["run_id", "worker", "line_no"]


def _read_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "step_trace")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_runs")


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def training_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the steps of linear model runs to a human-readable ``log``, sorted by run, worker and timestamp.

    Returns one row per record after step 0 with a non-null weight, bias and loss: its UTC ``stamp`` and its
    ``message``, with values rounded exactly to six decimal places.
    """
    steps = _read_trace(spark, data_dir).filter(
        "global_step > 0 AND weight IS NOT NULL AND bias IS NOT NULL AND loss IS NOT NULL"
    )
    records = steps.dropDuplicates(history.RECORD_KEY)
    timestamp = format_utc_timestamp("ts")
    message = text_logs.format_task_message()
    text_logs.write_log(
        records,
        text_logs.format_info_line(timestamp, expr("concat('run-', run_id)"), message),
        history.RECORD_KEY,
        f"{output_dir or new_scratch_path(spark, 'training_log')}/log",
    )
    return records.select(
        *history.RECORD_KEY, timestamp.alias("stamp"), message.alias("message")
    )


def classifier_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the text ``log`` of every classifier worker, sorted by run, worker and line number.

    Returns one row per log line: the worker's start time, each step, its end time and its elapsed time. A restart
    does not start a new log, so step numbering continues and the elapsed time includes downtime.
    """
    steps = history.worker_steps(
        _read_trace(spark, data_dir),
        _runs(spark, data_dir).filter("kind = 'classifier'"),
    )
    elapsed_us = unix_micros("ts") - unix_micros("first_ts")
    lines = text_logs.with_classifier_lines(
        steps, col("local_step"), col("n_steps"), elapsed_us
    )
    lines = stage_table(lines.select(*_LINE_KEY, "line"))
    text_logs.write_log(
        lines,
        col("line"),
        _LINE_KEY,
        f"{output_dir or new_scratch_path(spark, 'classifier_log')}/log",
    )
    return lines


def parse_training_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse text logs into typed step records, so that runs with only logs can also be analyzed.

    Returns one row per step line, with its ``kind``: 'linear', 'online' or 'classifier'. Fields missing from a line's
    format are null. Steps are written to the ``lines/table=steps`` partition, and all other lines to
    ``lines/table=unmatched``.
    """
    parsed = text_logs.parse_steps(
        _read_log_lines(spark, data_dir).dropDuplicates(_LINE_KEY)
    )
    stored = write_partitioned_by_table(
        parsed.withColumn("line", expr("if(kind IS NULL, line, NULL)")),
        f"{output_dir or new_scratch_path(spark, 'parse_training_logs')}/lines",
        expr("if(kind IS NULL, 'unmatched', 'steps')"),
    )
    return stored.filter(col("table") == "steps").drop("line", "table")


def number_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the recorded steps per worker and per run, independently of the worker-reported step counter.

    Returns one row per record. ``local_step`` and ``run_step`` start at 1, have no gaps or ties, and continue across
    restarts.
    """
    return history.number_steps(_read_trace(spark, data_dir))


def loss_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: int = history.SUMMARY_EVERY,
) -> DataFrame:
    """Downsample each run's loss to a series tagged 'cost' for plotting, and write it to ``summary``.

    Returns one row per run for steps 1, 1 + ``every`` and so on. If a step was reported twice, the latest loss is used.
    """
    summary = history.loss_summary(_read_trace(spark, data_dir), every)
    return write_table(
        summary, f"{output_dir or new_scratch_path(spark, 'loss_summary')}/summary"
    )


def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each worker's start time, end time, elapsed time and throughput in every run.

    Returns one row per run and worker. Elapsed time includes downtime, and ``steps_per_s`` is null for a worker with
    a single record.
    """
    return history.run_stats(_read_trace(spark, data_dir))


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each submitted run's outcome and report how far it exceeded its step limit.

    Returns one row per run: its ``step_limit`` (the default for its kind if unset), the step it ``reached``, the
    ``overshoot`` and its ``last_loss``. The ``outcome`` is the first match among 'untraced', 'diverged' (the last
    loss is not finite), 'finished' and 'stopped'.
    """
    return history.run_outcomes(_runs(spark, data_dir), _read_trace(spark, data_dir))


def run_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each run into attempts wherever the step counter decreases, and report the cost of each restart.

    Returns one row per run and 1-based ``attempt``. Attempts after the first include the ``redone_steps`` and the
    ``downtime_s`` since the previous attempt.
    """
    return history.run_attempts(_read_trace(spark, data_dir))


def update_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gradient staleness: how many steps other workers completed while a worker computed its update.

    Stale updates destabilize training. Returns one row per run and ``staleness``, with ``n_updates`` and their
    ``share`` of the run's updates. Each worker's first record is excluded.
    """
    return history.update_staleness(_read_trace(spark, data_dir))


def slow_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify straggler workers in each run.

    Returns one row per run and worker with at least two records: the exact ``median_gap_s`` between its records, and
    its ``slowdown``, the ratio of that median to the smallest median in the run.
    """
    return history.slow_workers(_read_trace(spark, data_dir))


def step_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate step time quantiles by model kind and worker count, for cluster sizing.

    A step time is the interval between a worker's consecutive records. Returns the exact ``n_gaps``, and
    ``p50, p90, p99`` in seconds.
    """
    return history.step_time_quantiles(
        _runs(spark, data_dir), _read_trace(spark, data_dir)
    )


def steps_to_converge(
    spark: SparkSession, data_dir: str, width: int = 20, factor: float = 10.0
) -> DataFrame:
    """Find when each run's smoothed loss first decreased by ``factor``, for choosing step limits.

    Finite losses are smoothed with a moving average over ``width`` records. Returns one row per run: its
    ``first_loss``, its ``best_smoothed`` loss, and the step and time at which it first reached the threshold, if any.
    """
    return history.steps_to_converge(_read_trace(spark, data_dir), width, factor)


def classifier_run_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank classifier runs by logged validation cross-entropy, to compare hyperparameters.

    Uses each worker's last finite result. Returns one row per known run: its ``best`` and ``worst`` worker results,
    its hyperparameters, and its rank (``place``) by the worst result. Ties share a rank.
    """
    return log_reports.rank_classifier_runs(
        _read_log_lines(spark, data_dir), _runs(spark, data_dir)
    )


def classifier_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute steps and images per second from the training times in classifier logs, to compare runs.

    Returns one row per known run that logged an elapsed time, using the time of its slowest worker.
    """
    return log_reports.classifier_throughput(
        _read_log_lines(spark, data_dir), _runs(spark, data_dir)
    )
