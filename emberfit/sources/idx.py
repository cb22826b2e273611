"""Read labelled images from paired IDX files, ``STEM-images.idx`` and ``STEM-labels.idx``, optionally gzipped.

For other naming conventions, pass a different pattern as a job's ``file_names``.

Raw files are never loaded fully into memory. Uncompressed files are read in byte ranges, by multiple tasks if they are
large. Gzip is not splittable, so each gzipped file is streamed by one task. In both cases records are chunked into
blocks of bounded size as they are read, so pairing and decoding are distributed regardless of file size.
"""

import gzip
import io
import itertools
import struct
import sys
import warnings
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    when,
)

from emberfit.functions.images import IMAGE_SIDE, IMAGE_SIZE
from emberfit.packing import cut_bytes, concat_bytes
from emberfit.sources import files, raw_files
from emberfit.sources.tables import read_table, table_path
from emberfit.workspace import get_shuffle_partitions


class _Format(NamedTuple):
    magic: int
    dimensions: tuple[int, ...]
    record_bytes: int


# A header consists of big-endian 32-bit integers: the magic number, the record count, then the record dimensions.
_FORMATS = {
    "images": _Format(2051, (IMAGE_SIDE, IMAGE_SIDE), IMAGE_SIZE),
    "labels": _Format(2049, (), 1),
}
_GZIP_MAGIC = b"\x1f\x8b"

# These patterns match the full path and capture the stem and role. Each (stem, role) pair must be unique.
FILE_NAME_PATTERN = r"(.*)-(images|labels)\.idx"
UBYTE_FILE_NAME_PATTERN = r"(.*)-(images|labels)-idx[13]-ubyte(?:\.gz)?"

BLOCK_RECORDS = 1024
SPLIT_BYTES = 64 << 20
_READ_BYTES = 1 << 20
_BLOCKS_PER_BATCH = 64
_BLOCKS_PER_DECODE = 16

_BLOCK_FIELDS = [
    pa.field("problem", pa.string()),
    pa.field("n_records", pa.int64()),
    pa.field("block", pa.int32()),
    pa.field("data", pa.binary()),
]


def has_file_table(spark: SparkSession, data_dir: str) -> bool:
    """Return whether a data folder stores its image files in the ``idx_files`` table rather than as raw files."""
    return files.exists(spark, table_path(data_dir, "idx_files"))


def _anchor_path_pattern(file_names: str) -> str:
    return rf"(?s)\A(?:{file_names})\z"


def list_raw_files(spark: SparkSession, data_dir: str, file_names: str) -> DataFrame:
    """List all files under a folder, warning if files exist but none match ``file_names``."""
    listing = raw_files.list_files(spark, data_dir)
    matches_pattern = col("file_path").rlike(_anchor_path_pattern(file_names))
    has_match, example_path = listing.agg(
        bool_or(matches_pattern), F.min("file_path")
    ).first()
    if example_path is not None and not has_match:
        warnings.warn(
            f"no file in {data_dir} matches {file_names}; for names like {example_path} give another pattern as "
            f"file_names, such as {UBYTE_FILE_NAME_PATTERN}",
            stacklevel=2,
        )
    return listing


def read_idx_files(
    spark: SparkSession, data_dir: str, file_names: str = FILE_NAME_PATTERN
) -> DataFrame:
    """Return the input for ``read_file_blocks``: the ``idx_files`` table if present, else a recursive file listing."""
    if has_file_table(spark, data_dir):
        return read_table(spark, data_dir, "idx_files")
    return list_raw_files(spark, data_dir, file_names)


def build_header(role: str, n_records: int) -> bytes:
    """Build the IDX header for an 'images' or 'labels' file."""
    layout = _FORMATS[role]
    return struct.pack(
        f">{2 + len(layout.dimensions)}I", layout.magic, n_records, *layout.dimensions
    )


def _read_count(stream: BinaryIO, layout: _Format) -> int | None:
    """Consume the header and return its record count, or None if the header is invalid."""
    header_struct = struct.Struct(f">{2 + len(layout.dimensions)}I")
    header = stream.read(header_struct.size)
    if len(header) < header_struct.size:
        return None
    magic, count, *dimensions = header_struct.unpack(header)
    return (
        count
        if (magic, tuple(dimensions)) == (layout.magic, layout.dimensions)
        else None
    )


def _check_body_length(
    count: int | None, body_bytes: int, layout: _Format
) -> str | None:
    if count is None:
        return "bad_header"
    return None if body_bytes == count * layout.record_bytes else "bad_length"


def _read_uncompressed_blocks(
    file: BinaryIO, layout: _Format, split: range
) -> Iterator[tuple]:
    """Validate the file length and yield the blocks that start within ``split``, a byte range after the header."""
    count = _read_count(file, layout)
    header_bytes = file.tell()
    error = _check_body_length(count, file.seek(0, io.SEEK_END) - header_bytes, layout)
    if not error and count and split:
        block_bytes = BLOCK_RECORDS * layout.record_bytes
        start, end = (
            -(-min(offset, count * layout.record_bytes) // block_bytes)
            for offset in (split.start, split.stop)
        )
        for block_index in range(start, end):
            file.seek(header_bytes + block_index * block_bytes)
            yield None, count, block_index, file.read(block_bytes)
    elif split.start == 0:
        yield error, None if error else count, 0, b""


def _read_gzip_blocks(
    file: BinaryIO, layout: _Format, with_data: bool
) -> Iterator[tuple]:
    """Yield all blocks of a gzipped file.

    Corruption may only be detected at EOF, so the file is decompressed once for validation before yielding any block.
    """
    stream = gzip.GzipFile(fileobj=file, mode="rb")
    try:
        count, header_bytes = _read_count(stream, layout), stream.tell()
        error = _check_body_length(
            count, sum(map(len, iter(partial(stream.read, _READ_BYTES), b""))), layout
        )
    except (gzip.BadGzipFile, EOFError, zlib.error):
        count, error = None, "unreadable"
    if error or not (count and with_data):
        yield error, None if error else count, 0, b""
        return
    stream.seek(header_bytes)
    for block_index in range(-(-count // BLOCK_RECORDS)):
        yield None, count, block_index, stream.read(BLOCK_RECORDS * layout.record_bytes)


def _read_split(
    role: str | None, open_file: Callable[[], BinaryIO | None], split: range
) -> Iterator[tuple]:
    """Yield ``_BLOCK_FIELDS`` rows for one file split. Only the first split reports file-level errors."""
    try:
        file = role and open_file()
    except (FileNotFoundError, PermissionError):
        file = None
    if file is None:
        if split.start == 0:
            yield "unreadable" if role else "other_name", None, 0, b""
        return
    with file:
        is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        file.seek(0)
        if not is_gzipped:
            yield from _read_uncompressed_blocks(file, _FORMATS[role], split)
        elif split.start == 0:
            yield from _read_gzip_blocks(file, _FORMATS[role], with_data=bool(split))


def read_file_blocks(
    idx_files: DataFrame, file_names: str = FILE_NAME_PATTERN, with_data: bool = True
) -> DataFrame:
    """Validate each file and chunk its records into blocks. Accepts a table with ``content``, or a file listing.

    Returns ``file_path, modified_at, stem, role, problem, n_records, block, data``. Every file has a block 0,
    which is empty if the file has a ``problem``, has no records, or ``with_data`` is False.
    """
    metadata_columns = ["file_path", "modified_at", "stem", "role"]
    is_listing = "content" not in idx_files.columns
    split_bytes = (SPLIT_BYTES if is_listing else sys.maxsize) if with_data else 0

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = raw_files.FileReader()

        def open_file(file: pa.StructScalar) -> BinaryIO | None:
            if is_listing:
                return reader.open(file["folder"].as_py(), file["file_path"].as_py())
            return (
                io.BytesIO(file["content"].as_py())
                if file["content"].is_valid
                else None
            )

        for batch in batches:
            splits = [
                range(start, start + split_bytes)
                for start in batch["split_start"].to_pylist()
            ]
            blocks = (
                (row_index, *block)
                for row_index, (file, split) in enumerate(
                    zip(batch.to_struct_array(), splits)
                )
                for block in _read_split(
                    file["role"].as_py(), partial(open_file, file), split
                )
            )
            while chunk := list(itertools.islice(blocks, _BLOCKS_PER_BATCH)):
                row_indices, *columns = zip(*chunk)
                result = batch.select(metadata_columns).take(list(row_indices))
                for field, values in zip(_BLOCK_FIELDS, columns):
                    result = result.append_column(field, pa.array(values, field.type))
                yield result

    def extract_path_group(group: int) -> Column:
        path = col("file_path")
        pattern = _anchor_path_pattern(file_names)
        return when(path.rlike(pattern), regexp_extract(path, pattern, group))

    input_files = idx_files.withColumns(
        {
            "stem": extract_path_group(1),
            "role": extract_path_group(2),
            "split_start": lit(0),
        }
    )
    return (
        raw_files.distribute_files(input_files, split_bytes)
        if is_listing
        else input_files
    ).mapInArrow(
        read_partition,
        "file_path string, modified_at timestamp, stem string, role string, "
        "problem string, n_records bigint, block int, data binary",
    )


def audit_files(blocks: DataFrame) -> DataFrame:
    """Return one row per file with its ``file_path``, validation ``status`` and, if well-formed, ``n_records``.

    The status is the first match among 'other_name', 'unreadable', 'bad_header', 'bad_length',
    'no_partner' (the other file with the same stem is missing or malformed), 'count_mismatch' and 'ok'.
    """
    pair_window = Window.partitionBy(coalesce("stem", "file_path"))
    pair_status = (
        when(F.count("n_records").over(pair_window) < 2, "no_partner")
        .when(
            F.min("n_records").over(pair_window)
            != F.max("n_records").over(pair_window),
            "count_mismatch",
        )
        .otherwise("ok")
    )
    return blocks.filter("block = 0").select(
        "file_path", coalesce("problem", pair_status).alias("status"), "n_records"
    )


def rejected_files(blocks: DataFrame) -> DataFrame:
    """Return the ``audit_files`` rows for files that failed validation."""
    return audit_files(blocks).filter("status != 'ok'")


def pair_blocks(blocks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Match the image and label blocks of well-formed file pairs with equal record counts.

    Returns ``stem, block, images, labels``, plus any ``extra_aggs`` computed over each pair of blocks.
    """
    return (
        blocks.filter("problem IS NULL")
        # Blocks expand when decoded, so set the partition count to stop AQE from coalescing by their encoded size.
        .repartition(get_shuffle_partitions(blocks.sparkSession), "stem", "block")
        .groupBy("stem", "block", "n_records")
        .agg(
            expr("first(data) FILTER (WHERE role = 'images') AS images"),
            expr("first(data) FILTER (WHERE role = 'labels') AS labels"),
            *extra_aggs,
        )
        .filter("images IS NOT NULL AND labels IS NOT NULL")
        .drop("n_records")
    )


def decode_records(paired_blocks: DataFrame) -> DataFrame:
    """Decode paired blocks into one row per image: the passthrough columns, then ``record, label, pixels``.

    ``pixels`` stays packed as the 784 raw bytes from the file.
    """
    block_columns = ["block", "images", "labels"]

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCKS_PER_DECODE):
                chunk = batch.slice(start, _BLOCKS_PER_DECODE)
                counts = pc.binary_length(chunk["labels"]).to_numpy()
                row_indices = np.repeat(np.arange(len(counts)), counts)
                offsets = chunk["block"].to_numpy() * np.int64(BLOCK_RECORDS) - (
                    counts.cumsum() - counts
                )
                yield (
                    chunk.drop_columns(block_columns)
                    .take(row_indices)
                    .append_column(
                        "record",
                        pa.array(
                            offsets[row_indices] + np.arange(len(row_indices)),
                            pa.int32(),
                        ),
                    )
                    .append_column(
                        "label", pa.array(concat_bytes(chunk["labels"]), pa.int32())
                    )
                    .append_column(
                        "pixels",
                        cut_bytes(
                            concat_bytes(chunk["images"]),
                            np.full(len(row_indices), IMAGE_SIZE),
                        ),
                    )
                )

    passthrough_schema = paired_blocks.drop(*block_columns).schema.toDDL()
    return paired_blocks.mapInArrow(
        decode_partition, f"{passthrough_schema}, record int, label int, pixels binary"
    )
