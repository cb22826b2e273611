"""Binary packing of vectors: pixels as bytes, other features as 32-bit floats.

Spark stores arrays and transfers them to Python element by element, whereas a binary value is copied whole.
Vectors are therefore packed before they are shuffled, stored or read repeatedly.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from emberfit.functions.images import IMAGE_SIZE
from emberfit.functions.numeric import ColumnOrName


def cut_bytes(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split the bytes of ``data`` into consecutive binary values of the given sizes. Runs inside a task."""
    offsets = np.append(0, sizes.cumsum()).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def concat_bytes(packed: pa.Array) -> np.ndarray:
    """Concatenate the bytes of all non-null values. Runs inside a task."""
    non_null = packed.drop_null()
    (joined,) = pc.binary_join(
        pa.ListArray.from_arrays([0, len(non_null)], non_null),
        pa.scalar(b"", packed.type),
    )
    return np.frombuffer(joined.as_buffer(), np.uint8)


def _pack_vectors(vectors: ColumnOrName, dtype: type) -> Column:
    @arrow_udf("binary")
    def pack(batch: pa.Array) -> pa.Array:
        data = batch.flatten().to_numpy().astype(dtype)
        sizes = batch.value_lengths().fill_null(0).to_numpy() * data.itemsize
        return pc.if_else(batch.is_valid(), cut_bytes(data, sizes), None)

    return pack(vectors)


def pack_pixels(pixels: ColumnOrName) -> Column:
    """Pack pixel values from 0 to 255 into one byte each. Null input returns null."""
    return _pack_vectors(pixels, np.uint8)


def pack_floats(vector: ColumnOrName) -> Column:
    """Pack a vector as 32-bit floats. Elements must be non-null; a null vector returns null."""
    return _pack_vectors(vector, np.float32)


def unpack_pixels(packed: ColumnOrName) -> Column:
    """Unpack images into integer arrays. The column must not contain nulls."""

    @arrow_udf("array<int>")
    def unpack(images: pa.Array) -> pa.Array:
        offsets = np.arange(len(images) + 1, dtype=np.int32) * IMAGE_SIZE
        return pa.ListArray.from_arrays(offsets, concat_bytes(images).astype(np.int32))

    return unpack(packed)


def sum_pixels(packed: ColumnOrName) -> Column:
    """Sum the pixel values of each packed image. The column must not contain nulls."""

    @arrow_udf("int")
    def sum_per_image(images: pa.Array) -> pa.Array:
        return pa.array(
            concat_bytes(images).reshape(-1, IMAGE_SIZE).sum(axis=1, dtype=np.int32)
        )

    return sum_per_image(packed)
