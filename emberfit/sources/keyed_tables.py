"""Merge-on-read tables whose upsert cost scales with the size of the changes rather than the size of the table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from emberfit.sources import files
from emberfit.sources.saves import Saves

# A segment is compacted with all newer segments once their combined size, including its own, reaches this multiple
# of its size.
TIER_RATIO = 4


def _find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the oldest segment due for compaction, or the number of segments if none is due."""
    return next(
        (
            index
            for index, size in enumerate(sizes)
            if sum(sizes[index:]) >= TIER_RATIO * size
        ),
        len(sizes),
    )


class KeyedTable:
    """A persisted table with one row per key.

    ``merge`` reduces rows with the table's schema to one per key; its result must not depend on how the rows were
    split into loads. An upsert writes only the changed keys as a new *segment*, applying size-tiered compaction to the
    most recent segments once they reach ``TIER_RATIO``. Over n loads, a row is therefore rewritten about log n times,
    and a read merges about log n segments. Upserts are atomic: an interrupted one leaves the table unchanged.

    A merged row matching ``is_deleted`` is a tombstone: it hides its key and is dropped once no older segment remains.
    Files are sorted by ``sort_by``, so that reads filtered by key can skip most pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        sort_by: Sequence[str] = (),
        is_deleted: Column | None = None,
    ):
        self._loads = Saves(spark, folder, "load")
        self._schema = schema
        self._merge = merge
        self._sort_by = sort_by
        self._is_deleted = is_deleted
        if self._loads.latest is not None and not self._loads.latest_note:
            raise ValueError(
                f"{folder} has no manifest to tell which of its loads make up the table"
            )

    def __contains__(self, load_id: int) -> bool:
        return load_id in self._loads

    @property
    def segments(self) -> dict[int, int]:
        """The size in bytes of each active segment by load id, oldest first. All other loads may be expired."""
        return dict(self._loads.latest_note or [])

    def upsert(self, changes: DataFrame, load_id: int | None = None) -> None:
        """Upsert ``changes``, which must have one row per key.

        Pass increasing load ids to make retries idempotent: an already committed ``load_id`` is skipped.
        """
        latest_id = self._loads.latest
        if load_id is None:
            load_id = 0 if latest_id is None else latest_id + 1
        if load_id in self:
            return
        if latest_id is not None and load_id < latest_id:
            raise ValueError(
                f"load {load_id} comes after load {latest_id}; load numbers must rise"
            )
        segments = list(self.segments.items())
        n_retained = _find_compaction_start([size for _, size in segments])
        if ids_to_compact := [segment_id for segment_id, _ in segments[n_retained:]]:
            changes = self._merge(
                self._loads.read("rows", self._schema, ids_to_compact).unionByName(
                    changes
                )
            )
        rows = changes if n_retained else self._present(changes)
        self._loads.commit_noted(
            load_id,
            {
                "rows": (
                    rows.sortWithinPartitions(*self._sort_by) if self._sort_by else rows
                )
            },
            lambda folder: [
                *segments[:n_retained],
                (load_id, files.get_total_bytes(rows.sparkSession, folder)),
            ],
        )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the table as of the latest committed load.

        ``key_filter`` restricts rows to a subset of keys. It runs before the merge, so only matching rows are shuffled.
        """
        rows = self._loads.read("rows", self._schema, self.segments)
        if key_filter and self.segments:
            rows = key_filter(rows)
        return self._present(self._merge(rows)) if len(self.segments) > 1 else rows

    def _present(self, rows: DataFrame) -> DataFrame:
        return rows if self._is_deleted is None else rows.filter(~self._is_deleted)
