"""Reports over the closing lines of classifier logs: ``run_id, worker, line_no, line``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, max_by

from emberfit.operators.joins import join_lookup
from emberfit.operators.ordering import number_rows
from emberfit.settings import (
    BATCH_SIZE,
    CLASSIFIER_LEARNING_RATE,
    CLASSIFIER_STEPS,
    HIDDEN_UNITS,
)
from emberfit.sources.text_logs import parse_elapsed_seconds, parse_validation_loss


def _aggregate_latest_reports(logs_df: DataFrame, metric: Column) -> DataFrame:
    """Aggregate each worker's latest non-null ``metric`` into ``n_workers, lowest, highest`` per run."""
    return (
        logs_df.withColumn("report", metric)
        .filter("report IS NOT NULL")
        .groupBy("run_id", "worker")
        .agg(max_by("report", "line_no").alias("report"))
        .groupBy("run_id")
        .agg(
            count("*").alias("n_workers"),
            F.min("report").alias("lowest"),
            F.max("report").alias("highest"),
        )
    )


def _setting_or_default(name: str, default: float) -> Column:
    return coalesce(name, lit(default)).alias(name)


def rank_classifier_runs(logs_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Rank the runs in ``runs_df`` by their workers' ``worst`` validation cross-entropy. Ties share a ``place``."""
    settings_df = runs_df.select(
        "run_id",
        _setting_or_default("hidden_units", HIDDEN_UNITS),
        _setting_or_default("learning_rate", CLASSIFIER_LEARNING_RATE),
    )
    losses_df = _aggregate_latest_reports(logs_df, parse_validation_loss("line"))
    matched_df = losses_df.withColumnsRenamed(
        {"lowest": "best", "highest": "worst"}
    ).join(settings_df, "run_id")
    numbered_df, _ = number_rows(matched_df, ["worst", "run_id"])
    ranks_df = numbered_df.groupBy("worst").agg(expr("min(position) + 1 AS place"))
    return join_lookup(numbered_df, ranks_df, ["worst"]).select(
        "run_id", "n_workers", "best", "worst", "place", "hidden_units", "learning_rate"
    )


def classifier_throughput(logs_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Compute the training throughput of each run in ``runs_df`` from its slowest worker's final elapsed time."""
    settings_df = runs_df.select(
        "run_id",
        _setting_or_default("hidden_units", HIDDEN_UNITS),
        _setting_or_default("batch_size", BATCH_SIZE),
        _setting_or_default("last_step", CLASSIFIER_STEPS),
    )
    return (
        _aggregate_latest_reports(logs_df, parse_elapsed_seconds("line"))
        .join(settings_df, "run_id")
        .selectExpr(
            "run_id",
            "n_workers",
            "hidden_units",
            "highest AS elapsed_s",
            "try_divide(last_step, highest) AS steps_per_s",
            "try_divide(last_step, highest) * batch_size AS images_per_s",
        )
    )
