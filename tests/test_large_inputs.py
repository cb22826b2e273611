"""Tests that data collected to the driver and rows per task stay bounded as the input grows."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, spark_partition_id

from emberfit.network import Layout
from emberfit.operators import batching
from emberfit.operators.joins import join_to_first_rows
from emberfit.plans import classifier_training, examples, line_training
from emberfit.streaming import scans
from tests import made_up
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows

N_SCANS = 48
N_EXAMPLES = 504_000
MAX_ROWS_PER_TASK = 500_000


@pytest.fixture(scope="module")
def scans_dir(tmp_path_factory) -> str:
    """Write synthetic images of random noise and return the data directory."""
    pixels = np.random.default_rng(0).integers(0, 256, (N_SCANS, 784)).tolist()
    rows = [(n, 0, image, n % 10, None) for n, image in enumerate(pixels)]
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("scans"), digit_images=rows
    )


@pytest.fixture
def fetched_bytes(spark, monkeypatch) -> list[int]:
    """Record the size in bytes of each table collected to the driver with toArrow during a test."""
    dataframe_cls, sizes = type(spark.range(0)), []
    to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes


@pytest.fixture(scope="module")
def line_dir(spark, tmp_path_factory) -> str:
    """Write more examples than the per-task row limit, all on the line y = 2x + 1."""
    data_dir = str(tmp_path_factory.mktemp("line"))
    features_df = spark.range(N_EXAMPLES).selectExpr(
        "id AS row_id", "0L AS dataset_id", "float(id % 100 / 100) AS x"
    )
    features_df.selectExpr("*", "2D * x + 1 AS y").write.parquet(
        f"{data_dir}/xy_examples.parquet"
    )
    return data_dir


@pytest.fixture
def task_rows(session_settings, monkeypatch) -> list[int]:
    """Record how many rows each task sorts, with the session set to a single shuffle partition."""
    session_settings({"spark.sql.shuffle.partitions": "1"})
    distinct_in_spans = batching.distinct_in_spans
    sizes = []

    def distinct_in_spans_spy(*args):
        partitioned_df = distinct_in_spans(*args)
        sizes.extend(
            size
            for _, size in partitioned_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        return partitioned_df

    monkeypatch.setattr(batching, "distinct_in_spans", distinct_in_spans_spy)
    return sizes


def network_byte_budget(layout: Layout) -> int:
    """Return the byte limit for a network's initial parameter table plus one copy of its trained state."""
    return 64 * layout.size


def test_single_row_joins_to_each_partition_without_broadcast_or_shuffle(spark):
    single_row_df = spark.range(1, numPartitions=1).select(lit("shared").alias("text"))
    joined_df = join_to_first_rows(spark.range(9, numPartitions=3), single_row_df)
    assert collect_rows(joined_df) == [
        (n, None if n % 3 else "shared") for n in range(9)
    ]
    assert "Exchange" not in get_physical_plan(joined_df)


def test_sweep_collects_networks_only_after_last_round(spark, scans_dir, fetched_bytes):
    settings = {
        "hidden_units": (25,),
        "rates": (0.01,),
        "last_step": 8,
        "batch_size": 6,
        "steps_per_turn": 1,
    }
    (report,) = classifier_training.mlp_settings_sweep(
        spark, scans_dir, workers=2, **settings
    ).collect()
    assert (report.n_train, report.n_validation) == (44, 4)
    assert sum(fetched_bytes) < network_byte_budget(Layout(hidden=25))


def test_worker_sweep_limits_rows_per_task(spark, line_dir, task_rows):
    result = line_training.linear_worker_sweep(spark, line_dir, worker_counts=(2,))
    assert_same_rows(
        result, [(2, mode, False, 2.0, 1.0, 0.0) for mode in ("stale", "sync")]
    )
    assert max(task_rows) <= MAX_ROWS_PER_TASK


def test_stream_collects_network_once_per_micro_batch(spark, scans_dir, fetched_bytes):
    scored_df = scans.fit_mlp_stream(
        spark, scans_dir, workers=2, batch_size=6, steps_per_turn=2
    )
    assert_same_rows(
        scored_df.select("image_id", "n_trained"),
        [(n, 44) for n in range(0, N_SCANS, 13)],
    )
    assert sum(fetched_bytes) < network_byte_budget(Layout())


def test_sharding_limits_rows_per_task(spark, line_dir, task_rows):
    half = N_EXAMPLES // 2
    shards_df = examples.shard_rows(spark, line_dir, workers=2)
    assert_same_rows(
        shards_df, [(0, half, 0, half - 1), (1, half, half, N_EXAMPLES - 1)]
    )
    assert max(task_rows) <= MAX_ROWS_PER_TASK


def test_per_dataset_training_limits_rows_per_task(spark, line_dir, task_rows):
    models_df = line_training.fit_linear_per_dataset(spark, line_dir)
    assert_same_rows(models_df, [(0, N_EXAMPLES, N_EXAMPLES // 100, 2.0, 1.0, 0.0)])
    assert max(task_rows) <= MAX_ROWS_PER_TASK


def test_shared_model_training_limits_rows_per_task(spark, line_dir, task_rows):
    last_step_df = line_training.fit_linear(spark, line_dir, last_step=1).filter(
        f"global_step >= {N_EXAMPLES // 100}"
    )
    assert_same_rows(last_step_df.select("weight", "bias"), [(2.0, 1.0)])
    assert max(task_rows) <= MAX_ROWS_PER_TASK


def test_synchronous_training_limits_rows_per_task(spark, line_dir, task_rows):
    last_step_df = line_training.fit_linear_sync(spark, line_dir).filter(
        f"global_step >= {line_training.LARGE_STEPS}"
    )
    assert_same_rows(last_step_df.select("weight", "bias"), [(2.0, 1.0)])
    assert max(task_rows) <= MAX_ROWS_PER_TASK


def test_resumed_training_limits_rows_per_task(spark, line_dir, task_rows):
    last_step_df = line_training.resume_training(spark, line_dir).filter(
        f"global_step >= {N_EXAMPLES // 100}"
    )
    assert_same_rows(last_step_df.select("attempt", "weight", "bias"), [(2, 2.0, 1.0)])
    assert max(task_rows) <= MAX_ROWS_PER_TASK


def test_step_schedule_limits_rows_per_task(spark, line_dir, task_rows):
    steps_df = examples.stop_at_step(spark, line_dir, workers=2, last_step=3)
    assert_same_rows(
        steps_df, [(1, 0, 0, 0), (2, 1, 0, N_EXAMPLES // 2), (3, 0, 1, 100)]
    )
    assert max(task_rows) <= MAX_ROWS_PER_TASK


def test_hyperparameter_sweep_limits_rows_per_task(spark, line_dir, task_rows):
    result = line_training.linear_settings_sweep(
        spark, line_dir, rates=(0.1,), batch_sizes=(100,), last_step=1
    )
    assert_same_rows(result, [(0.1, 100, False, 2.0, 1.0, 0.0)])
    assert max(task_rows) <= MAX_ROWS_PER_TASK


def test_map_shards_distributes_blocks_across_tasks(spark, line_dir, task_rows):
    def count_block(shard, batches):
        return {
            "task": TaskContext.get().partitionId(),
            "n_rows": sum(map(len, batches)),
        }

    def count_by_task(shard, batches):
        tasks, sizes = zip(
            *(
                (block["task"], block["n_rows"])
                for batch in batches
                for block in batch.to_pylist()
            )
        )
        return {"n_rows": sum(sizes), "largest": int(np.bincount(tasks, sizes).max())}

    schemas = {
        "block_schema": "task int, n_rows bigint",
        "schema": "n_rows bigint, largest bigint",
    }
    (shard,) = examples.map_shards(
        spark, line_dir, 1, routine=count_block, combine=count_by_task, **schemas
    ).collect()
    assert shard.n_rows == N_EXAMPLES
    assert max(shard.largest, *task_rows) <= MAX_ROWS_PER_TASK


def test_batching_limits_rows_per_task(spark, line_dir, task_rows):
    batched_df = examples.sequential_batches(spark, line_dir)
    assert (
        batched_df.filter(
            f"row_id = shard * {N_EXAMPLES // 2} + batch_id * 100 + slot"
        ).count()
        == N_EXAMPLES
    )
    assert max(task_rows) <= MAX_ROWS_PER_TASK
