"""Read and write digit folders in the MNIST layout: gzipped image and label files for the train and test sets."""

import gzip
import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, substring_index

from emberfit.functions.numeric import integer_divide
from emberfit.operators.ordering import distinct_in_spans, with_position
from emberfit.operators.shards import map_shards
from emberfit.operators.validation import is_labelled_image
from emberfit.packing import concat_bytes, pack_pixels
from emberfit.settings import VALIDATION_ONE_IN, require_positive
from emberfit.sources import files, idx, raw_files
from emberfit.workspace import cached, force_evaluation, materialize

IMAGES_PER_FOLDER = 70_000
TEST_ONE_IN = 7

_FILE_NAME_PATTERN = r"((?:.*/)?(?:train|t10k))-(images|labels)-idx[13]-ubyte\.gz"


def write_digit_folders(
    indexed_images: DataFrame, root: str, folder_images: int = IMAGES_PER_FOLDER
) -> None:
    """Write rows of ``position, label`` and packed ``pixels`` to new folders ``root/0``, ``root/1`` and so on.

    The last seventh of each folder's images forms its test set. Each folder is written by a single task.
    """
    require_positive(folder_images=folder_images)
    if files.exists(indexed_images.sparkSession, root):
        raise FileExistsError(root)
    root = files.qualify_path(indexed_images.sparkSession, root)

    def write_folder(shard_id: int, batches: Iterator[pa.RecordBatch]) -> dict:
        images = pa.Table.from_batches(batches)
        n_train = len(images) - len(images) // TEST_ONE_IN
        for stem, split in (("train", images[:n_train]), ("t10k", images[n_train:])):
            pixels = concat_bytes(split["pixels"].combine_chunks())
            labels = split["label"].to_numpy().astype(np.uint8)
            for role, n_dims, body in (("images", 3, pixels), ("labels", 1, labels)):
                content = gzip.compress(
                    idx.build_header(role, len(split)) + body.tobytes(),
                    compresslevel=3,
                    mtime=0,
                )
                raw_files.write_file_atomically(
                    f"{root}/{shard_id}",
                    f"{stem}-{role}-idx{n_dims}-ubyte.gz",
                    [content],
                )
        return {"n_images": len(images)}

    shard_col = integer_divide("position", folder_images).cast("int").alias("shard")
    force_evaluation(
        map_shards(
            indexed_images.select(shard_col, "position", "label", "pixels"),
            write_folder,
            "n_images int",
        )
    )


def publish_scans(
    scans: DataFrame, root: str, folder_images: int = IMAGES_PER_FOLDER
) -> bool:
    """Deduplicate labelled scans and write them in id order with ``write_digit_folders``.

    Returns False without creating a folder if there are no labelled scans.
    """
    labelled = scans.filter(is_labelled_image())
    with cached(
        labelled.select("image_id", "label", pack_pixels("pixels").alias("pixels"))
    ) as packed:
        if packed.isEmpty():
            return False
        write_digit_folders(
            with_position(distinct_in_spans(packed, "image_id"), [], ["image_id"]),
            root,
            folder_images,
        )
    return True


def load_digit_folders(
    spark: SparkSession, root: str, only: str | None = None
) -> DataFrame:
    """Load images from all digit folders at or under ``root`` as ``folder, split, position, label, pixels``.

    ``folder`` is relative to ``root``, and pixels are packed. The first twelfth of each training file is the
    'validation' split and the rest is 'train'; the test files are 'test'. Raises ``FileNotFoundError`` if ``root`` has
    no files with MNIST names. Rejected files are counted in a warning. Set ``only`` to 'train' or 't10k' to open only
    files with that prefix.
    """
    listing = raw_files.list_files(spark, root)
    if listing.filter(
        col("file_path").rlike(rf"(?s)\A{_FILE_NAME_PATTERN}\z")
    ).isEmpty():
        raise FileNotFoundError(
            f"{root} has no file named like train-images-idx3-ubyte.gz"
        )
    if only:
        listing = listing.filter(
            substring_index("file_path", "/", -1).startswith(f"{only}-")
        )
    blocks = materialize(idx.read_file_blocks(listing, _FILE_NAME_PATTERN))
    status_counts = (
        idx.audit_files(blocks)
        .groupBy("status")
        .agg(F.count("*"), F.min("file_path"))
        .collect()
    )
    if rejected := [
        f"{count} as {status}, such as {path}"
        for status, count, path in status_counts
        if status != "ok"
    ]:
        warnings.warn(
            f"files in {root} were left out: {'; '.join(rejected)}", stacklevel=2
        )

    records = idx.decode_records(
        idx.pair_blocks(
            blocks, integer_divide(F.max("n_records"), VALIDATION_ONE_IN).alias("held")
        )
    )
    split_expr = "CASE WHEN endswith(stem, 't10k') THEN 'test' WHEN record < held THEN 'validation' ELSE 'train' END"
    return records.withColumn("split", expr(split_expr)).selectExpr(
        "regexp_replace(stem, '/?[^/]*$', '') AS folder",
        "split",
        "int(record - if(split = 'train', held, 0)) AS position",
        "label",
        "pixels",
    )
