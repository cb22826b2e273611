"""Shard training examples across workers and aggregate the vectors they return, for the network trainers."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

from emberfit.functions.draws import random_bits
from emberfit.operators.joins import join_lookup
from emberfit.operators.ordering import number_rows
from emberfit.settings import require_positive
from emberfit.sources.tables import stage_table
from emberfit.workspace import materialize

# Maximum number of vectors summed by a single task or by the driver.
SUM_FAN_IN = 32

# About 200 MB of packed images.
CACHED_ROWS_PER_WORKER = 250_000

# A file with a single row group is read by a single task.
_SINGLE_ROW_GROUP_OPTIONS = {"parquet.block.size": 2**31 - 1, "maxRecordsPerFile": 0}


@dataclass(frozen=True)
class TrainingSet:
    """Training examples (``features`` and ``label``) with their key columns and row count."""

    rows: DataFrame
    key: Sequence[str]
    size: int


@dataclass(frozen=True)
class BatchAllocation:
    """Batch counts for each worker: ``per_epoch`` in total, and ``per_lot`` in every lot but the last."""

    per_epoch: int
    per_lot: int

    @property
    def lots(self) -> int:
        """The number of lots in an epoch."""
        return -(-self.per_epoch // self.per_lot)


def _assign_shards_by_hash(examples: DataFrame, workers: int, lots: int) -> DataFrame:
    return examples.selectExpr(
        "*",
        f"pmod(shiftright(draw, 32), {lots}) AS lot",
        f"pmod(draw, {workers}) AS worker",
    )


def _assign_shards_by_range(
    examples: DataFrame, workers: int, shares: BatchAllocation
) -> DataFrame:
    """Split examples in ``draw`` order into batches that differ in size by at most one, and assign those to shards.

    Only the ``draw`` column is sorted. Each shard is a range of its values, looked up with the leading bits of
    ``draw`` as the join key.
    """
    numbered, n_rows = number_rows(examples.select("draw"), ["draw"])
    base_size, remainder = divmod(n_rows, workers * shares.per_epoch)
    batch = f"greatest(position div {base_size + 1}, (position - {remainder}) div {base_size})"
    lot = f"({batch} div {workers * shares.per_lot})"
    batch_in_lot = f"({batch} % {workers * shares.per_lot})"
    worker = f"{batch_in_lot} div least({shares.per_lot}, {shares.per_epoch} - {lot} * {shares.per_lot})"
    bucket = shiftright("draw", 64 - (workers * shares.lots).bit_length()).alias("cell")
    shards = numbered.groupBy(
        bucket, expr(f"{lot} AS lot"), expr(f"{worker} AS worker")
    )
    ranges = shards.agg(F.min("draw").alias("lowest"), F.max("draw").alias("highest"))
    return join_lookup(examples.select("*", bucket), ranges, ["cell"]).filter(
        "draw BETWEEN lowest AND highest"
    )


class Deal:
    """A training set randomly partitioned into ``lots``, each of which is sharded across ``workers``.

    A lot is the data processed in one Spark job, with one shard per worker. Rows are assigned by a hash of the
    key, so shards are roughly balanced for any data and reproducible after executor loss. With ``shares``, shard
    sizes are exact, which requires at least as many examples as batches.

    Consecutive lots form a cache block (``shelf``), and one block is cached at a time. With multiple blocks, each
    worker's part of each is staged to a file in the shared directory and later read in place. Either way the
    examples are shuffled once, and only those in the first ``used_lots`` if a run ends early. Set ``lasting`` when
    the data is reused by hundreds of jobs: if there is only one block, its lineage is truncated to speed up planning.
    """

    def __init__(
        self,
        train: TrainingSet,
        workers: int,
        lots: int,
        seed: int,
        lasting: bool = False,
        used_lots: int | None = None,
        shares: BatchAllocation | None = None,
    ):
        require_positive(workers=workers, lots=lots)
        self.spark = train.rows.sparkSession
        self.workers = workers
        self.lots = min(used_lots or lots, lots)
        self._shelf_lots = max(
            1,
            min(
                self.lots, CACHED_ROWS_PER_WORKER * workers * lots // max(train.size, 1)
            ),
        )
        self._cached: dict[int, DataFrame] = {}
        n_blocks = -(-self.lots // self._shelf_lots)
        examples = train.rows.select(
            random_bits(seed, *train.key).alias("draw"), "features", "label"
        )
        sharded = (
            _assign_shards_by_range(examples, workers, shares)
            if shares
            else _assign_shards_by_hash(examples, workers, lots)
        )
        used_shards = sharded.filter(f"lot < {self.lots}").selectExpr(
            *examples.columns,
            "int(worker) AS worker",
            # Spark recompiles a filter for each numeric literal, but reuses the generated code for string literals.
            "string(lot) AS lot",
            f"int(lot div {self._shelf_lots}) AS shelf",
        )
        partitioned = used_shards.repartitionById(
            n_blocks * workers, expr(f"shelf * {workers} + worker")
        )
        self._hands = partitioned.sortWithinPartitions("shelf", "lot", "draw").drop(
            "draw"
        )
        if n_blocks > 1:
            self._hands = stage_table(
                self._hands, partition_by=["shelf"], **_SINGLE_ROW_GROUP_OPTIONS
            )
        elif lasting:
            self._hands = materialize(self._hands)

    def __enter__(self) -> "Deal":
        return self

    def __exit__(self, *error) -> None:
        self._release()

    def largest_hand(self) -> int:
        """Return the row count of the largest shard across all lots and workers."""
        shards = self._hands if self.lots > self._shelf_lots else self._shelf(0)
        return (
            shards.groupBy("lot", "worker").count().agg(F.max("count")).first()[0] or 0
        )

    def lot(self, number: int) -> DataFrame:
        """Return a lot's ``worker, features, label``, with each shard in one partition. Lot numbers wrap around."""
        lot = number % self.lots
        block = self._shelf(lot // self._shelf_lots)
        return block.filter(f"lot = '{lot}'") if self._shelf_lots > 1 else block

    def _shelf(self, number: int) -> DataFrame:
        if number not in self._cached:
            self._release()
            self._cached[number] = (
                self._hands.filter(f"shelf = {number}").drop("shelf").persist()
            )
        return self._cached[number]

    def _release(self) -> None:
        while self._cached:
            self._cached.popitem()[1].unpersist()


def vector_column(vector: np.ndarray) -> pa.Array:
    """Serialize a vector as a single binary value, the format that ``sum_vectors`` expects."""
    return pa.array([vector.tobytes()], pa.binary())


def _read_vectors(table: pa.Table, dtype: np.dtype) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(value.as_buffer(), dtype)
        for value in table["vector"]
        if value.is_valid
    )


def collect_vectors(partials: DataFrame, dtype: np.dtype) -> dict[int, np.ndarray]:
    """Collect ``vector`` to the driver and sum it per ``worker``. Intended for a small number of workers."""
    table, vectors = partials.toArrow(), {}
    for worker, vector in zip(table["worker"].to_pylist(), _read_vectors(table, dtype)):
        vectors[worker] = vectors.get(worker, 0) + vector
    return vectors


def add_vectors(table: pa.Table, zero: np.ndarray) -> np.ndarray:
    """Sum the non-null values of ``vector`` in row order."""
    return sum(_read_vectors(table, zero.dtype), zero)


def tree_reduce_vectors(
    partials: DataFrame, workers: int, dtype: np.dtype
) -> DataFrame:
    """Sum ``vector`` across workers by tree reduction, until at most ``SUM_FAN_IN`` non-null vectors remain."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Store the partition's vector sum in its first row, and set the other vectors to null."""
        if record_batches := list(batches):
            table = pa.Table.from_batches(record_batches)
            vectors = [
                vector_column(sum(_read_vectors(table, dtype))),
                pa.nulls(len(table) - 1, pa.binary()),
            ]
            yield from table.set_column(
                table.column_names.index("vector"), "vector", vectors
            ).to_batches()

    group_size = 1
    while workers > group_size * SUM_FAN_IN:
        group_size *= SUM_FAN_IN
        partitioned = partials.repartitionById(
            -(-workers // group_size), expr(f"int(worker div {group_size})")
        )
        partials = partitioned.sortWithinPartitions("worker").mapInArrow(
            sum_partition, partials.schema
        )
    return partials


def sum_vectors(partials: DataFrame, workers: int, zero: np.ndarray) -> np.ndarray:
    """Return the sum of all workers' vectors, using a tree reduction so that no process receives thousands."""
    return add_vectors(
        tree_reduce_vectors(partials, workers, zero.dtype).toArrow().sort_by("worker"),
        zero,
    )
