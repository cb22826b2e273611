"""Read web archives (WARC, ISO 28500) into a DataFrame of records."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, try_to_timestamp
from pyspark.sql.pandas.types import from_arrow_schema

from emberfit.sources import raw_files

# Maps output column names to WARC header fields.
_FIELDS = {
    "record_id": "warc-record-id",
    "type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "profile": "warc-profile",
    "refers_to": "warc-refers-to",
    "truncated": "warc-truncated",
}

_RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64()}
    | dict.fromkeys(_FIELDS, pa.string())
    | {
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b"
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 4 << 20
_RECORD_OVERHEAD_BYTES = 1024

# Spark rows are limited to just under 2 GB.
_LARGEST_RECORD_BYTES = 2**31 - 2 * _BATCH_BYTES


def _parse_headers(lines: Iterable[bytes]) -> list[tuple[str, str]]:
    """Parse (lowercase name, value) pairs up to the first blank line. Indented lines continue the previous value."""
    headers = []
    for line in lines:
        text = line.decode(errors="replace")
        if not text.strip():
            break
        if text[0] in " \t" and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {text.strip()}"
        elif ":" in text:
            name, value = text.split(":", 1)
            headers.append((name.strip().lower(), value.strip()))
    return headers


def _read_record(stream: BinaryIO) -> dict:
    """Read one record from a stream positioned just after the WARC version line."""
    warc_headers = dict(_parse_headers(stream))
    record = {column: warc_headers.get(name) for column, name in _FIELDS.items()}
    if not re.fullmatch(
        "[0-9]{1,18}", content_length := warc_headers.get("content-length", "")
    ):
        return record | {"error": "no usable length"}
    if int(content_length) > _LARGEST_RECORD_BYTES:
        stream.seek(int(content_length), io.SEEK_CUR)
        return record | {"error": "too large for a row"}
    block = stream.read(int(content_length))
    if len(block) < int(content_length):
        return record | {"error": "cut short"}
    if not (status_match := _STATUS_LINE.match(block)):
        return record | {"payload": block}
    head, *body = _BLANK_LINE.split(block, 1)
    http_headers = _parse_headers(head.split(b"\n")[1:])
    return record | {
        "status": int(status_match[1]),
        "headers": http_headers,
        "payload": b"".join(body),
    }


def _iter_records(file: BinaryIO) -> Iterator[dict]:
    is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(0)
    stream = gzip.GzipFile(fileobj=file, mode="rb") if is_gzipped else file
    offset, is_resyncing = 0, False
    try:
        while line := stream.readline(_BATCH_BYTES):
            if line.startswith(b"WARC/"):
                record = _read_record(stream)
                is_resyncing = "error" in record
                yield record | {"offset": offset}
            elif line.strip() and not is_resyncing:
                is_resyncing = True
                yield {"offset": offset, "error": "not a record"}
            offset = stream.tell()
    except (gzip.BadGzipFile, EOFError, zlib.error):
        yield {"offset": offset, "error": "broken gzip"}


def _parse_archives(
    archives: DataFrame, open_archive: Callable[[pa.StructScalar], BinaryIO]
) -> DataFrame:
    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for archive in (row for batch in batches for row in batch.to_struct_array()):
            with open_archive(archive) as file:
                path = archive["path"].as_py()
                for record in _iter_records(file):
                    buffer.append(record | {"path": path})
                    buffered_bytes += (
                        len(record.get("payload", b"")) + _RECORD_OVERHEAD_BYTES
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    return archives.mapInArrow(
        parse_batches, from_arrow_schema(_RECORD_SCHEMA)
    ).withColumn("date", try_to_timestamp("date"))


def parse_records(archives: DataFrame) -> DataFrame:
    """Parse plain or gzipped archives, given as ``path`` and ``content`` columns, into one row per record.

    Each row has the ``path`` and uncompressed ``offset``; the WARC fields ``record_id``, ``type``, ``url``,
    ``date``, ``profile``, ``refers_to`` and ``truncated``; and the ``payload``. For HTTP responses, the payload is the
    body and ``status`` and ``headers`` are populated; otherwise it is the whole content block. Missing fields and
    unparseable dates are null. Payloads may be empty and are never truncated. Corrupt data and records over Spark's
    2 GB row limit produce a row with ``error`` set, and parsing resumes at the next record. Null or empty content
    produces no rows.
    """
    return _parse_archives(
        archives.select("path", "content"),
        lambda archive: io.BytesIO(archive["content"].as_py() or b""),
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``folder``, including hidden files, as in ``parse_records``.

    Tasks stream the files and buffer only a few records at a time, so archives can be arbitrarily large.
    """
    warc_files = raw_files.list_files(spark, folder).where(
        col("file_path").rlike(r"\.warc(\.gz)?\z")
    )
    archives = raw_files.distribute_files(
        warc_files.withColumn("path", concat_ws("/", "folder", "file_path"))
    )
    reader = raw_files.FileReader()
    return _parse_archives(
        archives,
        lambda file: reader.open(file["folder"].as_py(), file["file_path"].as_py()),
    )
