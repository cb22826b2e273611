"""List, read and write files of any size on executors, using any file system that Arrow can access.

Spark's built-in file sources skip empty files and names that start with a dot or an underscore, and its
sinks control the output file names and formats.
"""

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod

from emberfit.sources import files
from emberfit.sources.tables import literal_table
from emberfit.workspace import materialize, get_shuffle_partitions

_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
    }
)
_ENTRY_SCHEMA = "file_path string, modified_at timestamp, size bigint"
_BUFFER_BYTES = 4 << 20


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and root path for a folder qualified by ``files.qualify_path``."""
    filesystem, root = fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", folder), safe=":/@")
    )
    return filesystem, root.rstrip("/")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, with their relative ``file_path``, ``modified_at``, ``size`` and qualified ``folder``.

    Subfolders at the same depth are listed in parallel.
    """
    folder = files.qualify_path(spark, folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """List the direct children of each folder. Subfolders have a null size."""
        filesystem, root = _resolve_filesystem(folder)
        for batch in batches:
            for path in batch["file_path"].to_pylist():
                entries = filesystem.get_file_info(
                    fs.FileSelector(f"{root}/{path}".rstrip("/"))
                )
                paths = [entry.path[len(root) + 1 :] for entry in entries]
                yield pa.record_batch(
                    [paths, [e.mtime for e in entries], [e.size for e in entries]],
                    _ENTRY_ARROW_SCHEMA,
                )

    folders_df = literal_table(spark, [("",)], "file_path string")
    n_folders = 1
    level_dfs = []
    while n_folders:
        partitioned_df = folders_df.repartition(
            min(n_folders, get_shuffle_partitions(spark)), "file_path"
        )
        level_dfs.append(
            materialize(partitioned_df.mapInArrow(list_entries, _ENTRY_SCHEMA))
        )
        folders_df = level_dfs[-1].filter("size IS NULL").select("file_path")
        n_folders = folders_df.count()
    return (
        reduce(DataFrame.union, level_dfs)
        .filter("size IS NOT NULL")
        .withColumn("folder", lit(folder))
    )


def distribute_files(files_df: DataFrame, split_bytes: int | None = None) -> DataFrame:
    """Repartition the output of ``list_files`` across the tasks that will read the files.

    With ``split_bytes``, each file gets one row per byte range of that size, starting at ``split_start``, and its
    splits are distributed across partitions.
    """
    partition_id = pmod(F.hash("file_path"), 1 << 30)
    if split_bytes:
        offsets = expr(f"sequence(0L, greatest(size - 1, 0), {split_bytes})")
        files_df = files_df.withColumn("split_start", explode(offsets))
        partition_id += expr(f"int(split_start div {split_bytes})")
    return files_df.repartitionById(
        get_shuffle_partitions(files_df.sparkSession), partition_id
    )


class FileReader:
    """Opens listed files within a task, caching one file system connection per folder."""

    def __init__(self):
        self._systems: dict[str, tuple[fs.FileSystem, str]] = {}

    def open(self, folder: str, file_path: str) -> BinaryIO:
        """Open a buffered, seekable stream without loading the whole file into memory."""
        if folder not in self._systems:
            self._systems[folder] = _resolve_filesystem(folder)
        filesystem, root = self._systems[folder]
        return io.BufferedReader(
            filesystem.open_input_file(f"{root}/{file_path}"), _BUFFER_BYTES
        )


def write_file_atomically(folder: str, name: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically from a task. ``folder`` must be qualified by ``files.qualify_path``.

    A retried task overwrites the file, so it must write the same bytes.
    """
    filesystem, root = _resolve_filesystem(folder)
    filesystem.create_dir(root)
    temp_path = f"{root}/_{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file:
        file.writelines(chunks)
    filesystem.move(temp_path, f"{root}/{name}")
