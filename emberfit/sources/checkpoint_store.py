"""A store for the linear model checkpoints of many runs that remains safe to restore from during pruning.

Checkpoints are stored in *packs*, each sorted by run and with its own manifest. A *generation* adds one pack and lists
all active packs. Pruning copies the retained checkpoints into a new generation, so the rest are removed from the store
atomically when that generation commits. Files are never deleted: ``retired_folders`` lists the folders that a cleanup
job may remove.
"""

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when

from emberfit.operators.summaries import keep_highest
from emberfit.operators.validation import is_valid_checkpoint
from emberfit.settings import require_positive
from emberfit.sources.saves import Saves
from emberfit.sources.tables import SCHEMAS
from emberfit.workspace import materialize

KEPT = "kept"

_ID = "checkpoint_id"
_CHECKPOINT_SCHEMA = SCHEMAS["linear_checkpoints"]
_MANIFEST_SCHEMA = "run_id bigint, step bigint, checkpoint_id bigint, is_restorable boolean, pack bigint"


def add_retention_verdicts(checkpoints: DataFrame, keep: int) -> DataFrame:
    """Add a retention ``verdict`` to deduplicated checkpoints, and flag each run's last retained one as ``is_latest``.

    The verdict is the first match among 'unfinished' (uncommitted), 'broken' (non-finite parameters), 'superseded' (by
    a valid checkpoint of the same step with a higher id), 'expired' (its run has ``keep`` higher steps) and 'kept'.
    """
    require_positive(keep=keep)
    latest_per_step = (
        checkpoints.filter(is_valid_checkpoint())
        .groupBy("run_id", "step")
        .agg(F.max(_ID).alias(_ID))
    )
    # Spark applies this limit in every task before the shuffle, so a run with many checkpoints does not cause skew.
    recency_rank = row_number().over(Window.partitionBy("run_id").orderBy(desc("step")))
    retained = latest_per_step.select(_ID, recency_rank.alias("age")).filter(
        col("age") <= keep
    )
    verdict = (
        when(~col("is_committed").eqNullSafe(True), "unfinished")
        .when(~is_valid_checkpoint().eqNullSafe(True), "broken")
        .when(col("has_won").isNull(), "superseded")
        .when(col("age").isNull(), "expired")
        .otherwise(KEPT)
    )
    ranked = checkpoints.join(
        latest_per_step.selectExpr(_ID, "true AS has_won"), _ID, "left"
    ).join(retained, _ID, "left")
    return ranked.select(
        *checkpoints.columns,
        verdict.alias("verdict"),
        col("age").eqNullSafe(1).alias("is_latest"),
    )


class CheckpointStore:
    """A checkpoint store in a folder, as of its latest committed generation. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._generations = Saves(spark, folder, "generation")

    @property
    def packs(self) -> list[int]:
        """The generation numbers of the active packs."""
        return self._generations.latest_note or []

    def saves(self) -> DataFrame:
        """Return all checkpoints in the store, with the ``linear_checkpoints`` schema."""
        return self._generations.read("saves", _CHECKPOINT_SCHEMA, self.packs)

    def manifest(self) -> DataFrame:
        """Return the run, step, id, ``is_restorable`` flag and ``pack`` of every checkpoint in the store."""
        return self._generations.read("manifest", _MANIFEST_SCHEMA, self.packs)

    def add(self, checkpoints: DataFrame) -> None:
        """Deduplicate checkpoints by id and append those not already stored, including incomplete ones."""
        new_checkpoints = materialize(
            checkpoints.dropDuplicates([_ID]).join(self.manifest(), _ID, "left_anti")
        )
        if not (self.packs and new_checkpoints.isEmpty()):
            self._commit(new_checkpoints, beside=self.packs)

    def prune(self, keep: int) -> DataFrame:
        """Retain only each run's latest ``keep`` valid checkpoints.

        Returns the result of ``add_retention_verdicts`` for all checkpoints present before pruning.
        """
        with_verdicts = materialize(add_retention_verdicts(self.saves(), keep))
        is_retained = col("verdict") == KEPT
        if not with_verdicts.filter(~is_retained).isEmpty():
            self._commit(
                with_verdicts.filter(is_retained).drop("verdict", "is_latest"),
                beside=[],
            )
        return with_verdicts

    def restore(self, run_id: int) -> Row | None:
        """Return a run's latest valid checkpoint, or None. Uses the manifest to read only the pack containing it."""
        entries = self.manifest().filter(
            (col("run_id") == run_id) & col("is_restorable")
        )
        if entry := keep_highest(entries, ["run_id"], ["step", _ID]).first():
            pack = self._generations.read("saves", _CHECKPOINT_SCHEMA, [entry.pack])
            return pack.filter(
                (col("run_id") == run_id) & (col(_ID) == entry[_ID])
            ).first()
        return None

    def retired_folders(self) -> list[str]:
        """Return the folders of packs that are no longer active."""
        retired = set(self._generations.numbers) - set(self.packs)
        return [
            f"{self._folder}/generation={generation}" for generation in sorted(retired)
        ]

    def _commit(self, checkpoints: DataFrame, beside: list[int]) -> None:
        generation = max(self.packs, default=-1) + 1
        pack = checkpoints.orderBy("run_id", "step", _ID)
        is_restorable = is_valid_checkpoint().eqNullSafe(True).alias("is_restorable")
        manifest = pack.select(
            "run_id",
            "step",
            _ID,
            is_restorable,
            lit(generation).cast("bigint").alias("pack"),
        )
        self._generations.commit_noted(
            generation,
            {"saves": pack, "manifest": manifest},
            lambda _: [*beside, generation],
        )
