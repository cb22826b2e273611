"""Validation rules for examples, images, vectors and checkpoints, and row deduplication.

Rows with the same id are exact duplicates. Deduplication always uses an aggregation, which combines duplicates
map-side before the shuffle, so a row that was delivered a billion times does not overload one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, first, size, when

from emberfit.functions.images import IMAGE_SIZE, is_valid_image, pixels_in_range
from emberfit.functions.numeric import is_finite
from emberfit.functions.vectors import all_finite, is_valid_label
from emberfit.packing import pack_pixels

OK = "ok"


def is_usable() -> Column:
    """Return whether a regression example has a finite ``x`` and ``y``."""
    return is_finite("x") & is_finite("y")


def usable_examples(examples: DataFrame) -> DataFrame:
    """Return the valid regression examples, deduplicated by ``row_id``."""
    return examples.filter(is_usable()).dropDuplicates(["row_id"])


def example_status() -> Column:
    """Return the validation status of a regression example: 'missing', 'not_finite' or 'ok'."""
    is_missing = col("x").isNull() | col("y").isNull()
    return when(is_missing, "missing").when(is_usable(), OK).otherwise("not_finite")


def unusable_examples(examples: DataFrame) -> DataFrame:
    """Return the invalid regression examples, deduplicated by ``row_id``, with their status in ``verdict``."""
    invalid_df = examples.filter(~is_usable().eqNullSafe(True)).dropDuplicates(
        ["row_id"]
    )
    return invalid_df.withColumn("verdict", example_status())


def label_status() -> Column:
    """Return the validation status of ``label``: 'unlabelled', 'bad_label' or 'ok'."""
    return (
        when(col("label").isNull(), "unlabelled")
        .when(is_valid_label("label"), OK)
        .otherwise("bad_label")
    )


def is_labelled_image() -> Column:
    """Return whether an image has valid pixels and a valid class label."""
    return is_valid_label("label") & is_valid_image("pixels")


def packed_examples(images: DataFrame) -> DataFrame:
    """Return distinct ``image_id, label, features`` rows. Pixels must be valid or null and are packed for shuffling."""
    return images.select(
        "image_id", "label", pack_pixels("pixels").alias("features")
    ).distinct()


def image_status() -> Column:
    """Return the first matching status: 'no_pixels', 'wrong_length', 'bad_pixel', 'unlabelled', 'bad_label', 'ok'."""
    return (
        when(col("pixels").isNull(), "no_pixels")
        .when(size("pixels") != IMAGE_SIZE, "wrong_length")
        .when(~pixels_in_range("pixels"), "bad_pixel")
        .otherwise(label_status())
    )


def vector_status(vector_col: str, width: int) -> Column:
    """Return the first matching status: 'no_vector', 'wrong_width', 'bad_element', 'unlabelled', 'bad_label', 'ok'."""
    return (
        when(col(vector_col).isNull(), "no_vector")
        .when(size(vector_col) != width, "wrong_width")
        .when(~all_finite(vector_col), "bad_element")
        .otherwise(label_status())
    )


def deduplicate_with_counts(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, adding the number of occurrences as ``n_copies``."""
    first_values = [
        first(column).alias(column) for column in rows.columns if column != key
    ]
    return rows.groupBy(key).agg(*first_values, count("*").alias("n_copies"))


def clean_or_quarantine() -> Column:
    """Return a row's target table, 'clean' or 'quarantine', based on its ``verdict``."""
    return when(col("verdict") == OK, "clean").otherwise("quarantine")


def is_valid_checkpoint() -> Column:
    """Return whether a linear model checkpoint is committed and has a finite weight and bias."""
    return col("is_committed") & is_finite("weight") & is_finite("bias")
