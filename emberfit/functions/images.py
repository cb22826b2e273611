"""Validation and conversion of scanned images: 28 x 28 pixels, row-major, from 0 (background) to 255 (foreground)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    lit,
    size,
    transform,
    when,
)

from emberfit.functions.numeric import ColumnOrName, array_literal, as_column

IMAGE_SIDE = 28
IMAGE_SIZE = IMAGE_SIDE * IMAGE_SIDE
MAX_PIXEL_VALUE = 255


def pixels_in_range(pixels: ColumnOrName) -> Column:
    """Check that the array is non-empty and every pixel is a number from 0 to 255. Never returns null."""
    # array_contains returns null for an absent value if and only if the array contains a null. Unlike a lambda
    # over the elements, these three array scans support codegen.
    no_nulls = array_contains(pixels, lit(-1).cast("smallint")).isNotNull()
    return (
        (array_min(pixels) >= 0) & (array_max(pixels) <= MAX_PIXEL_VALUE) & no_nulls
    ).eqNullSafe(True)


def is_valid_image(pixels: ColumnOrName) -> Column:
    """Check that the image has the size and pixel range the classifier expects. Never returns null."""
    return (size(pixels) == IMAGE_SIZE) & pixels_in_range(pixels)


def valid_pixels_or_null(pixels: ColumnOrName) -> Column:
    """Return the pixels if the image is valid, otherwise null."""
    return when(is_valid_image(pixels), as_column(pixels))


def image_features(pixels: ColumnOrName) -> Column:
    """Normalize pixels to floats in [0, 1]; null for an invalid image."""
    lookup_table = array_literal(
        [pixel / MAX_PIXEL_VALUE for pixel in range(MAX_PIXEL_VALUE + 1)], "float"
    )
    return transform(valid_pixels_or_null(pixels), lambda pixel: lookup_table[pixel])
