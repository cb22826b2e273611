"""Prepare digit images: decoding, validation, features, targets, splits and epochs.

An image is *readable* if it has exactly 784 pixels from 0 to 255, and *labelled* if it also has a label from 0 to 9.
Images are deduplicated with the pixels included in the grouping keys, which lets Spark use hash aggregation;
selecting one array per id would force a sort-based aggregation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from emberfit.functions import images as image_columns
from emberfit.functions import vectors
from emberfit.operators import batching
from emberfit.operators.validation import (
    clean_or_quarantine,
    image_status,
    is_labelled_image,
)
from emberfit.packing import unpack_pixels
from emberfit.settings import BATCH_SIZE, WORKERS
from emberfit.sources import digit_folders, idx
from emberfit.sources.tables import (
    empty_table,
    read_checked_table,
    read_table,
    write_partitioned_by_table,
    write_table,
    write_tables,
)
from emberfit.workspace import cached, new_scratch_path


def read_idx_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_names: str = idx.FILE_NAME_PATTERN,
) -> DataFrame:
    """Decode paired IDX image and label files into the ``images`` table; list other files in ``rejected_files``.

    Returns one row per ``stem`` and ``record`` of each well-formed pair with matching counts, with ``pixels`` and
    ``label``, even if out of range. The written table stores pixels as 784 bytes, a format that trainers accept and
    that is much cheaper to write. ``data_dir`` contains either the ``idx_files`` table or the raw files.
    """
    idx_files = idx.read_idx_files(spark, data_dir, file_names)
    with cached(idx.read_file_blocks(idx_files, file_names), eagerly=True) as blocks:
        images, _ = write_tables(
            output_dir or new_scratch_path(spark, "read_idx_dataset"),
            images=idx.decode_records(idx.pair_blocks(blocks)),
            rejected_files=idx.rejected_files(blocks),
        )
    return images.withColumn("pixels", unpack_pixels("pixels"))


def idx_file_audit(
    spark: SparkSession, data_dir: str, file_names: str = idx.FILE_NAME_PATTERN
) -> DataFrame:
    """Report whether each image or label file can be loaded for training, and if not, why.

    The ``status`` is the first match among 'other_name', 'unreadable', 'bad_header', 'bad_length',
    'no_partner', 'count_mismatch' and 'ok'. Well-formed files also report ``n_records``.
    """
    return idx.audit_files(
        idx.read_file_blocks(
            idx.read_idx_files(spark, data_dir, file_names), file_names, with_data=False
        )
    )


def validate_images(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split images into clean and quarantine tables, and return each image's status and occurrence count.

    The ``verdict`` is the first match among 'no_pixels', 'wrong_length', 'bad_pixel', 'unlabelled', 'bad_label'
    and 'ok'. The images are written to ``images/table=clean`` and ``images/table=quarantine``.
    """
    images = read_checked_table(spark, data_dir, "digit_images")
    deduplicated = images.groupBy(*images.columns).agg(count("*").alias("n_copies"))
    path = f"{output_dir or new_scratch_path(spark, 'validate_images')}/images"
    stored = write_partitioned_by_table(
        deduplicated.withColumn("verdict", image_status()), path, clean_or_quarantine()
    )
    return stored.select("image_id", "verdict", "n_copies")


def image_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each image into the classifier's input feature vector.

    Returns one row per image. ``features`` holds the pixels divided by 255, or null if the image is unreadable.
    """
    images = (
        read_table(spark, data_dir, "digit_images")
        .select("image_id", "pixels")
        .distinct()
    )
    return images.select(
        "image_id", image_columns.image_features("pixels").alias("features")
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each image's label, for use with a loss over class probabilities.

    Returns one row per image. ``target`` has ten elements, with 1 at the label's index, or is null for invalid labels.
    """
    labels = (
        read_table(spark, data_dir, "digit_images")
        .select("image_id", "label")
        .distinct()
    )
    return labels.select("image_id", vectors.one_hot("label").alias("target"))


def holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hold out the first twelfth of the labelled images, so models are evaluated on unseen data.

    Returns one row per image, with its ``split`` ('validation' or 'train') and its ``position`` within the split in
    id order. Both splits are written to ``images/split=NAME`` with their pixels and labels.
    """
    labelled = read_table(spark, data_dir, "digit_images").filter(is_labelled_image())
    with cached(labelled.select("image_id", "pixels", "label").distinct()) as images:
        holdout = batching.HoldoutSplit(images, ["image_id"])
        write_table(
            images.withColumn("split", holdout.split()),
            f"{output_dir or new_scratch_path(spark, 'holdout_split')}/images",
            partition_by=["split"],
        )
    return holdout.positions()


def export_digit_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder_images: int = digit_folders.IMAGES_PER_FOLDER,
) -> DataFrame:
    """Export the labelled images in the standard four-file MNIST layout, for use by external tools.

    Images fill ``folders/0``, ``folders/1`` and so on in id order. The result is read back from the files: one row
    per image, with its ``folder``, its ``split`` ('validation', 'train' or 'test') and its ``position`` in that split.
    """
    root = f"{output_dir or new_scratch_path(spark, 'export_digit_folders')}/folders"
    if not digit_folders.publish_scans(
        read_table(spark, data_dir, "digit_images"), root, folder_images
    ):
        return empty_table(
            spark,
            "folder int, split string, position int, label int, pixels array<int>",
        )
    exported = digit_folders.load_digit_folders(spark, root)
    return exported.withColumns(
        {"folder": col("folder").cast("int"), "pixels": unpack_pixels("pixels")}
    )


def epoch_batches(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 3,
    batch_size: int = BATCH_SIZE,
    workers: int = WORKERS,
    seed: int = 0,
) -> DataFrame:
    """Assign the labelled images to batches and workers, reshuffling them for each epoch.

    Returns one row per ``epoch`` and image, with its ``position``, ``batch_id`` and ``worker``. Batches can cross
    epoch boundaries, so only the final batch can be partial.
    """
    image_ids = (
        read_table(spark, data_dir, "digit_images")
        .filter(is_labelled_image())
        .select("image_id")
        .distinct()
    )
    return batching.epoch_batches(
        image_ids, "image_id", epochs, batch_size, workers, seed
    )
