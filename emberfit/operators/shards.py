"""Operators that apply a user-defined Python function to each shard."""

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberfit.functions.numeric import integer_divide
from emberfit.settings import require_positive
from emberfit.sources.saves import Saves
from emberfit.sources.tables import stage_table
from emberfit.workspace import get_shuffle_partitions

# Takes a shard ID and its ordered rows as record batches. Returns one row, keyed by column name.
ShardFunction = Callable[[int, Iterator[pa.RecordBatch]], Mapping[str, Any]]

# Takes a shard ID, the state returned for the shard's previous block (if any), and the next block's rows.
FoldFunction = Callable[
    [int, Mapping[str, Any] | None, Iterator[pa.RecordBatch]], Mapping[str, Any]
]

_STATE = "_state"


def map_shards(
    sharded: DataFrame,
    routine: ShardFunction,
    schema: str,
    order: str = "position",
    tasks: int | None = None,
) -> DataFrame:
    """Call ``routine`` once per non-empty shard and return ``shard`` plus the columns of ``schema``.

    Rows are streamed, so a shard need not fit in memory, but a single task reads all of it. For shards too large
    for that, see ``map_shards_in_blocks`` and ``fold_shards``. An exception in ``routine`` fails the job with its
    traceback. Tasks may be retried, so ``routine`` must be idempotent.

    Shards are assigned round-robin to ``tasks`` partitions, which defaults to the shuffle partition count.
    """
    partitioned = sharded.repartitionById(
        tasks or get_shuffle_partitions(sharded.sparkSession), "shard"
    )
    return _map_groups(partitioned, ["shard"], [order], routine, schema)


def with_blocks(sharded: DataFrame, block_rows: int) -> DataFrame:
    """Add ``block``, the 0-based index of each chunk of ``block_rows`` consecutive rows in a shard."""
    require_positive(block_rows=block_rows)
    return sharded.withColumn("block", integer_divide("position", block_rows))


def map_shards_in_blocks(
    sharded: DataFrame,
    block_rows: int,
    routine: ShardFunction,
    block_schema: str,
    combine: ShardFunction,
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Run a splittable ``map_shards`` computation, parallelizing each shard across multiple tasks.

    ``routine`` runs on each block of ``block_rows`` consecutive rows in a shard and returns a row of
    ``block_schema``. ``combine`` then receives the shard's block results in order and returns a row of ``schema``.

    A task sorts all its blocks together, so set ``tasks`` according to the size of the table. If omitted,
    the task count is at most the shuffle partition count.
    """
    blocks = with_blocks(sharded, block_rows)
    keys = ["block", "shard"]
    partitioned = (
        blocks.repartition(tasks, *keys) if tasks else blocks.repartition(*keys)
    )
    block_results = _map_groups(partitioned, keys, ["position"], routine, block_schema)
    return map_shards(block_results, combine, schema, order="block")


def fold_shards(
    blocks: DataFrame,
    stepper: FoldFunction,
    schema: str,
    store: Saves,
    order: str = "position",
    tasks: int | None = None,
) -> DataFrame:
    """Fold ``stepper`` over each shard in ``block`` order, and return ``shard`` and the final state.

    Use this when each row depends on all preceding rows. The state is a row of ``schema``. Each Spark job processes
    one block of all shards in parallel and commits their ``states`` under the block number. A failed task therefore
    recomputes only one block, and a job restarted with the same ``store`` resumes mid-shard. The input is first staged
    partitioned by block, so each job reads only its own partition.
    """
    state_schema = StructType([blocks.schema["shard"], *StructType.fromDDL(schema)])

    def fold_block(shard: int, batches: Iterator[pa.RecordBatch]) -> Mapping[str, Any]:
        head = next(batches)
        state = head[_STATE][0].as_py()
        remaining_batches = itertools.chain(
            [head if state is None else head[1:]], batches
        )
        data_batches = (
            batch.drop_columns(_STATE) for batch in remaining_batches if len(batch)
        )
        first_batch = next(data_batches, None)
        return (
            state
            if first_batch is None
            else stepper(shard, state, itertools.chain([first_batch], data_batches))
        )

    last_committed_block = -1 if store.latest is None else store.latest
    staged = stage_table(
        blocks.where(col("block") > last_committed_block), partition_by=["block"]
    )
    for block in sorted(staged.agg(collect_set("block")).first()[0]):
        states = store.read_latest("states", state_schema)
        state_rows = states.select("shard", struct(*states.columns[1:]).alias(_STATE))
        combined = staged.where(col("block") == block).unionByName(
            state_rows, allowMissingColumns=True
        )
        partitioned = combined.repartitionById(
            tasks or get_shuffle_partitions(blocks.sparkSession), "shard"
        )
        store.commit(
            block,
            states=_map_groups(
                partitioned,
                ["shard"],
                [col(_STATE).isNull(), order],
                fold_block,
                schema,
            ),
        )
    return store.read_latest("states", state_schema)


def _map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    routine: ShardFunction,
    schema: str,
) -> DataFrame:
    result_schema = StructType(
        [*(rows.schema[key] for key in keys), *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(result_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_batch, group_batches in consecutive_groups(batches, keys):
            key = key_batch.to_pylist()[0]
            yield pa.RecordBatch.from_pylist(
                [{**routine(key["shard"], group_batches), **key}], arrow_schema
            )

    return rows.sortWithinPartitions(*keys, *order).mapInArrow(
        map_partition, result_schema
    )


def consecutive_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows with equal keys into (one-row key batch, data batches) pairs. Runs inside a task."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            run_ends = {
                end
                for key in keys
                for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
            }
            for start, stop in itertools.pairwise(sorted({0, *run_ends, len(batch)})):
                yield batch.slice(start, stop - start)

    return itertools.groupby(
        split_by_key(), lambda batch: batch.slice(0, 1).select(list(keys))
    )
