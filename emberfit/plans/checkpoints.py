"""Jobs that load linear model checkpoints into a checkpoint store and prune it."""

from pyspark.sql import DataFrame, SparkSession

from emberfit.sources.checkpoint_store import CheckpointStore
from emberfit.sources.tables import read_table
from emberfit.workspace import new_scratch_path

CHECKPOINTS_TO_KEEP = 5


def store_checkpoints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the linear model checkpoints of all runs to the store at ``output_dir`` and return its manifest.

    Returns one row per stored checkpoint. ``is_restorable`` is true if it was committed and has a finite weight and
    bias. Checkpoints already in the store are skipped, so the job can be rerun incrementally as more arrive.
    """
    store = CheckpointStore(
        spark, output_dir or new_scratch_path(spark, "store_checkpoints")
    )
    store.add(read_table(spark, data_dir, "linear_checkpoints"))
    return store.manifest().drop("pack")


def prune_checkpoints(
    spark: SparkSession, data_dir: str, keep: int = CHECKPOINTS_TO_KEEP
) -> DataFrame:
    """Prune the store at ``data_dir``, retaining the latest ``keep`` valid checkpoints of each run.

    Returns one row per original checkpoint, with a ``verdict`` of 'unfinished', 'broken', 'superseded', 'expired' or
    'kept', and a per-run ``is_latest`` flag. ``weight`` and ``bias`` are read back from the pruned store, so they are
    null for removed checkpoints. Pruning is idempotent, and an interrupted job leaves the store unchanged.
    """
    store = CheckpointStore(spark, data_dir)
    if not store.packs:
        raise FileNotFoundError(f"{data_dir} is no checkpoint store")
    status_df = store.prune(keep).select(
        "checkpoint_id", "run_id", "step", "verdict", "is_latest"
    )
    retained_df = (
        CheckpointStore(spark, data_dir)
        .saves()
        .select("checkpoint_id", "weight", "bias")
    )
    return status_df.join(retained_df, "checkpoint_id", "left")
