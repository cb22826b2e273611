"""Locate tokenizer files and broadcast them to the executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

_MAX_FILE_BYTES = 64 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder) / name)


def broadcast_tokenizer_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file, so that the file only needs to exist on the driver."""
    if (size := Path(path).stat().st_size) > _MAX_FILE_BYTES:
        raise ValueError(f"{path} has {size} bytes, too many for a tokenizer")
    return spark.sparkContext.broadcast(Path(path).read_bytes())
