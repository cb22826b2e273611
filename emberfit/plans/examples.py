"""Prepare regression examples: validation, generation, sharding and batching.

An example is *usable* if its ``x`` and ``y`` are finite. Examples are deduplicated and ordered by ``row_id``, and
those with a null ``dataset_id`` are treated as a separate dataset.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from emberfit.operators import batching, feed_reports, generation, shards
from emberfit.operators.line_training import Batches
from emberfit.operators.many_lines import train_per_shard
from emberfit.operators.ordering import SPAN, span_partitions
from emberfit.operators.validation import (
    clean_or_quarantine,
    deduplicate_with_counts,
    example_status,
)
from emberfit.settings import (
    BATCH_SIZE,
    LINEAR_LEARNING_RATE,
    LINEAR_STEPS,
    TABLE_LINEAR_PARAMS,
    WORKERS,
)
from emberfit.sources.run_folders import open_run
from emberfit.sources.tables import (
    read_checked_table,
    read_table,
    write_partitioned_by_table,
    write_table,
)
from emberfit.workspace import new_scratch_path

SHARDS = 7


def _numbered(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    return batching.number_examples(read_table(spark, data_dir, "xy_examples"), by)


def validate_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split raw examples into clean and quarantine tables, and return counts by dataset and ``verdict``.

    Run this before training, since a single NaN would corrupt a whole run. The ``verdict`` is 'missing', 'not_finite'
    or 'ok'; ``n_rows`` counts distinct rows and ``n_repeats`` their duplicates. The rows are written to
    ``examples/table=clean`` and ``examples/table=quarantine``. A schema mismatch raises an error.
    """
    deduplicated = deduplicate_with_counts(
        read_checked_table(spark, data_dir, "xy_examples"), "row_id"
    )
    path = f"{output_dir or new_scratch_path(spark, 'validate_examples')}/examples"
    stored = write_partitioned_by_table(
        deduplicated.withColumn("verdict", example_status()),
        path,
        clean_or_quarantine(),
    )
    return stored.groupBy("dataset_id", "verdict").agg(
        count("*").alias("n_rows"), F.sum(col("n_copies") - 1).alias("n_repeats")
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed completeness and latency, showing why online runs trained on fewer batches than they sampled.

    Returns one row per run, with counts of received and complete batches, slots that are missing or have no finite
    example, duplicate deliveries, and rows with an out-of-range slot (``stray_rows``). ``worst_delay_s`` is the maximum
    delay from sampling to arrival, and so the minimum ``lateness`` to configure when streaming this feed.
    """
    return feed_reports.feed_health(read_table(spark, data_dir, "feed_examples"))


def uniform_features(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate uniform random features for trial runs, matching the row count of the example table.

    Returns one row per zero-based ``row_id``, with ``x`` in [0, 1). Each ``x`` depends only on the seed and row id.
    """
    return generation.uniform_features(
        spark, read_table(spark, data_dir, "xy_examples").count(), seed
    )


def affine_label(
    spark: SparkSession,
    data_dir: str,
    weight: float = TABLE_LINEAR_PARAMS[0],
    bias: float = TABLE_LINEAR_PARAMS[1],
) -> DataFrame:
    """Compute ``target = weight * x + bias`` for each example, giving training a known ground truth.

    Returns one row per ``row_id``. The existing label is ignored, and a null or non-finite ``x`` propagates.
    """
    features = (
        read_table(spark, data_dir, "xy_examples")
        .select("row_id", "x")
        .dropDuplicates(["row_id"])
    )
    return generation.affine_label(features, (weight, bias), "target")


def shard_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workers: int = SHARDS,
) -> DataFrame:
    """Write the usable examples to ``shards/shard=N``, so each worker can read only its own partition.

    Shards are contiguous ranges whose sizes differ by at most one. Returns one row per non-empty shard, with
    ``n_rows``, ``first_id`` and ``last_id`` computed from the written files.
    """
    sharded = batching.shard_rows(_numbered(spark, data_dir), workers).drop(
        "size", SPAN
    )
    stored = write_table(
        sharded,
        f"{output_dir or new_scratch_path(spark, 'shard_rows')}/shards",
        ["shard"],
    )
    return stored.groupBy("shard").agg(
        count("*").alias("n_rows"),
        F.min("row_id").alias("first_id"),
        F.max("row_id").alias("last_id"),
    )


def sequential_batches(
    spark: SparkSession,
    data_dir: str,
    workers: int = WORKERS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Assign each usable example a shard, a batch within the shard and a slot within the batch.

    This is the order in which the linear trainers consume examples. All three indices are zero-based, and each
    shard's final partial batch is kept.
    """
    sharded = batching.shard_rows(_numbered(spark, data_dir), workers)
    return batching.sequential_batches(sharded, batch_size).select(
        "row_id", "shard", "batch_id", "slot"
    )


def full_batches(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Batch each dataset and drop its final partial batch, since trainers only use full batches.

    Returns one row per remaining example, with its ``batch_id`` within the dataset.
    """
    batched = batching.full_batches(
        _numbered(spark, data_dir, "dataset_id"), batch_size
    )
    return batched.select("row_id", "dataset_id", "batch_id")


def pack_columns(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Pack each dataset's batches into the aligned feature and label arrays that trainers expect.

    Returns one row per dataset and ``batch_id``, including partial batches, with ``xs`` and ``ys`` in example order.
    """
    batched = batching.sequential_batches(
        _numbered(spark, data_dir, "dataset_id"), batch_size
    )
    return batching.pack_columns(batched, ["dataset_id"])


def stop_at_step(
    spark: SparkSession,
    data_dir: str,
    workers: int = SHARDS,
    batch_size: int = BATCH_SIZE,
    last_step: int = LINEAR_STEPS,
) -> DataFrame:
    """Return the shard and batch scheduled for each step, up to a global step limit.

    This maps trace steps to their examples. Shards with a full batch are scheduled round-robin, each cycling
    through its batches. Returns one row per ``global_step``; ``first_id`` is the batch's lowest id.
    """
    batches = Batches.of(_numbered(spark, data_dir), workers, batch_size)
    return batches.scheduled(last_step).select(
        "global_step", "shard", "batch_id", "first_id"
    )


def map_shards(
    spark: SparkSession,
    data_dir: str,
    workers: int = SHARDS,
    rate: float = LINEAR_LEARNING_RATE,
    batch_size: int = BATCH_SIZE,
    *,
    routine: shards.ShardFunction | None = None,
    schema: str = "status string",
    combine: shards.ShardFunction | None = None,
    block_schema: str | None = None,
    block_rows: int = 100_000,
    stepper: shards.FoldFunction | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a trainer on every shard and return one status row per shard.

    ``routine`` receives the shard index and its rows in id order, and returns a row matching ``schema``; its
    exceptions propagate to the caller. By default, each shard trains an independent linear model for one epoch and
    reports ``n_rows, steps, weight, bias`` and a ``status`` of 'trained' or 'too_small'.

    Each shard runs in its own task. For parallelisable work, also pass ``combine``: ``routine`` then maps each block of
    ``block_rows`` rows to a row of ``block_schema``, and ``combine`` receives each shard's partial results in order.

    For long sequential work, pass a fold function as ``stepper`` instead. It receives each block and the state row from
    the previous block, and each state is saved in ``checkpoints``. A failed task then recomputes only its block, and a
    rerun with the same ``output_dir`` and ``stepper`` resumes mid-shard. Each block triggers a Spark job, so size
    ``block_rows`` for a few minutes of work.
    """
    numbered = _numbered(spark, data_dir)
    sharded = batching.shard_rows(numbered, workers).drop(SPAN)
    n_tasks = span_partitions(numbered)
    if stepper:
        settings = {"workers": workers, "block_rows": block_rows, "schema": schema}
        run = open_run(
            spark,
            output_dir,
            "map_shards",
            [read_table(spark, data_dir, "xy_examples")],
            settings,
        )
        blocks = shards.with_blocks(sharded, block_rows)
        return shards.fold_shards(
            blocks, stepper, schema, run.saves("checkpoints", "block"), tasks=workers
        )
    if routine and combine:
        return shards.map_shards_in_blocks(
            sharded,
            block_rows,
            routine,
            block_schema or schema,
            combine,
            schema,
            n_tasks,
        )
    if routine:
        return shards.map_shards(sharded, routine, schema, tasks=workers)
    return train_per_shard(sharded, rate, batch_size, tasks=n_tasks)
