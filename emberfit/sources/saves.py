"""Atomic, numbered commits for checkpoints, streaming output and table loads.

A commit is stored in ``<folder>/<label>=<number>/<attempt>/`` with one subfolder per table. It becomes visible once
a ``_SUCCESS`` marker is written next to its tables. Every attempt uses a new folder, so partial output from a failed
attempt never blocks a retry, and nothing is ever deleted, renamed or overwritten.

Just before the marker is written, an entry is appended to the folder's *manifest*, recording this commit and the
highest-numbered completed commit so far. Entries are numbered consecutively, so an exponential search finds the last
entry, and therefore the latest commit, with only a few existence checks.
"""

import bisect
import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberfit.sources import files
from emberfit.sources.tables import empty_table
from emberfit.workspace import run_concurrently

_SUCCESS_MARKER = "_SUCCESS"

# A DataFrame to store as Parquet, or a function that writes to the path it is given.
Content = DataFrame | Callable[[str], object]


class _Commit(NamedTuple):
    number: int
    attempt: str
    note: Any = None


class Saves:
    """Tracks the completed commits found on opening a folder and those made since. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str, label: str = "step"):
        self.spark = spark
        self._folder = folder
        self._label = label
        self._attempts: dict[int, str] = {}
        self._latest: _Commit | None = None
        self._n_entries, self._knows_all = 0, False
        self._read_manifest()
        if not self._n_entries:
            # The folder is new, or its commits were copied without their manifest.
            self._list()

    def __contains__(self, number: int) -> bool:
        if self._latest is None or number > self._latest.number:
            return False
        if number not in self._attempts and not self._knows_all:
            self._list(number)
        return number in self._attempts

    @property
    def numbers(self) -> list[int]:
        """The completed commit numbers, ascending. Unlike other lookups, this requires a full folder listing."""
        if not self._knows_all:
            self._list()
        return sorted(self._attempts)

    @property
    def latest(self) -> int | None:
        """The highest completed commit number, or None if there are no commits."""
        return self._latest and self._latest.number

    @property
    def latest_note(self) -> Any:
        """The metadata that ``commit_noted`` stored with the latest commit, if any."""
        return self._latest and self._latest.note

    def path(self, number: int, table: str) -> str:
        """Return the path of a table in a completed commit."""
        if number not in self:
            raise FileNotFoundError(
                f"{self._folder} has no complete save of {self._label} {number}"
            )
        return f"{self._location(number, self._attempts[number])}/{table}"

    def commit(self, number: int, **tables: Content) -> None:
        """Write the tables as one atomic commit. Do nothing if ``number`` is already committed.

        Skipping is only correct when retrying the same work, which ``run_folders.open_run`` enforces.
        """
        self.commit_noted(number, tables, lambda folder: None)

    def commit_noted(
        self,
        number: int,
        tables: Mapping[str, Content],
        metadata_fn: Callable[[str], Any],
    ) -> None:
        """Like ``commit``, but also store the small JSON result of ``metadata_fn(commit_dir)`` in the manifest."""
        self._read_manifest()
        if number in self:
            return
        attempt_id = uuid.uuid4().hex
        commit_dir = self._location(number, attempt_id)
        writes = [
            partial(
                content.write.parquet if isinstance(content, DataFrame) else content,
                f"{commit_dir}/{name}",
            )
            for name, content in tables.items()
        ]
        run_concurrently(self.spark, *writes)
        commit = _Commit(number, attempt_id, metadata_fn(commit_dir))
        files.write_text(
            self.spark,
            self._entry(self._n_entries),
            json.dumps({"save": commit, "latest": self._latest}),
        )
        files.create_marker(self.spark, f"{commit_dir}/{_SUCCESS_MARKER}")
        self._n_entries += 1
        self._found(commit)

    def keep(self, number: int, table: str, rows: DataFrame) -> DataFrame:
        """Commit a single table and read it back."""
        self.commit(number, **{table: rows})
        return self.read(table, rows.schema, [number])

    def read(
        self, table: str, schema: str | StructType, numbers: Iterable[int] | None = None
    ) -> DataFrame:
        """Read a table from the given commits, defaulting to all of them."""
        paths = [
            self.path(number, table)
            for number in (self.numbers if numbers is None else numbers)
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def read_latest(
        self, table: str, schema: str | StructType | None = None
    ) -> DataFrame:
        """Read a table from the latest commit. With no commits, return an empty table given ``schema``, else raise."""
        if schema is not None:
            return self.read(
                table, schema, [] if self.latest is None else [self.latest]
            )
        if self.latest is None:
            raise FileNotFoundError(
                f"no complete save matches {self._folder}/{self._label}=*"
            )
        return self.spark.read.parquet(self.path(self.latest, table))

    def _location(self, number: int, attempt_id: str) -> str:
        return f"{self._folder}/{self._label}={number}/{attempt_id}"

    def _entry(self, index: int) -> str:
        return f"{self._folder}/_manifest/{self._label}-{index}.json"

    def _found(self, commit: _Commit) -> None:
        self._attempts.setdefault(commit.number, commit.attempt)
        if self._latest is None or commit.number > self._latest.number:
            self._latest = commit

    def _list(self, number: int | str = "*") -> None:
        for marker in files.glob_paths(
            self.spark, self._folder, f"{self._label}={number}/*/{_SUCCESS_MARKER}"
        ):
            partition_dir, attempt_id, _ = marker.split("/")[-3:]
            self._found(_Commit(int(partition_dir.partition("=")[2]), attempt_id))
        self._knows_all |= number == "*"

    def _count_entries(self) -> int:
        """Count manifest entries with an exponential search past the known ones, followed by a binary search."""

        def is_missing(index: int) -> bool:
            return not files.exists(self.spark, self._entry(index))

        count, stride = self._n_entries, 1
        while not is_missing(count + stride - 1):
            count, stride = count + stride, 2 * stride
        return count + bisect.bisect_left(
            range(count, count + stride - 1), True, key=is_missing
        )

    def _read_manifest(self) -> None:
        """Refresh the latest commit from the last new manifest entry, skipping entries truncated by a crash."""
        previous_count, self._n_entries = self._n_entries, self._count_entries()
        for index in reversed(range(previous_count, self._n_entries)):
            with suppress(json.JSONDecodeError):
                entry = json.loads(files.read_text(self.spark, self._entry(index)))
                commit, self._knows_all = _Commit(*entry["save"]), False
                if entry["latest"]:
                    self._found(_Commit(*entry["latest"]))
                if files.exists(
                    self.spark,
                    f"{self._location(commit.number, commit.attempt)}/{_SUCCESS_MARKER}",
                ):
                    self._found(commit)
                return
