"""Streaming metrics for training runs, computed from the step records reported by workers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    size,
    struct,
    when,
    window,
)

from emberfit.functions.numeric import is_finite
from emberfit.operators.history import RECORD_KEY
from emberfit.streaming.runner import (
    LiveTable,
    StreamOptions,
    deduplicate_stream,
    open_stream_run,
    read_stream,
    run_stream,
)


def summarize_run_progress(records: DataFrame) -> DataFrame:
    """Summarize deduplicated records per run: counts, the latest record and the time of the first non-finite loss."""
    progress = records.groupBy("run_id").agg(
        count("*").alias("n_records"),
        size(collect_set("worker")).cast("bigint").alias("n_workers"),
        F.max("global_step").alias("max_step"),
        F.max(struct("ts", "worker", "global_step", "loss", "weight", "bias")).alias(
            "latest"
        ),
        F.min(when(~is_finite("loss"), col("ts"))).alias("diverged_at"),
    )
    return progress.selectExpr(
        "run_id",
        "n_records",
        "n_workers",
        "max_step",
        "latest.ts AS latest_ts",
        "latest.global_step AS latest_step",
        "latest.loss",
        "latest.weight",
        "latest.bias",
        "diverged_at",
    )


def aggregate_loss_windows(records: DataFrame, length: str, slide: str) -> DataFrame:
    """Aggregate deduplicated records into counts and the mean finite loss per run and sliding window."""
    is_finite_loss = is_finite("loss")
    windows = records.groupBy("run_id", window("ts", length, slide)).agg(
        count("*").alias("n_records"),
        count_if(~is_finite_loss).alias("n_not_finite"),
        avg(when(is_finite_loss, col("loss"))).alias("mean_loss"),
    )
    return windows.selectExpr(
        "run_id",
        "window.start AS window_start",
        "n_records",
        "n_not_finite",
        "mean_loss",
    )


def _read_deduplicated_trace(
    spark: SparkSession, data_dir: str, options: StreamOptions
) -> DataFrame:
    return deduplicate_stream(
        read_stream(spark, data_dir, "step_trace", options), RECORD_KEY, "ts", options
    )


def _maintain_live_table(
    summary: DataFrame,
    keys: list[str],
    output_dir: str,
    name: str,
    options: StreamOptions,
) -> DataFrame:
    table = LiveTable(
        summary.sparkSession, f"{output_dir}/{name}", summary.schema.toDDL(), keys
    )
    run_stream(summary, table.upsert, table, output_dir, options)
    return table.read()


def stream_run_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the ``runs`` table with each run's latest step, loss, weight and bias, upserting changed runs.

    Returns one row per run, including record and worker counts. ``diverged_at`` is the time of the first
    non-finite loss, so that diverged runs can be stopped.
    """
    run = open_stream_run(spark, output_dir, "stream_run_progress", data_dir)
    return _maintain_live_table(
        summarize_run_progress(_read_deduplicated_trace(spark, data_dir, options)),
        ["run_id"],
        run.path,
        "runs",
        options,
    )


def stream_loss_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: str = "5 minutes",
    slide: str = "1 minute",
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the ``windows`` table with each run's throughput and mean loss, to detect stalls and divergence early.

    Returns one row per run and sliding window, including open windows: ``n_records``, the number of non-finite
    losses, and the ``mean_loss`` over the finite ones.
    """
    run = open_stream_run(
        spark,
        output_dir,
        "stream_loss_windows",
        data_dir,
        {"length": length, "slide": slide},
    )
    windows = aggregate_loss_windows(
        _read_deduplicated_trace(spark, data_dir, options), length, slide
    )
    return _maintain_live_table(
        windows, ["run_id", "window_start"], run.path, "windows", options
    )
