"""Tests that packing arrays into binary vectors is lossless."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import isnull

from emberfit import packing
from emberfit.network import feature_matrix
from tests.comparing import assert_same_rows


def test_pixel_packing_round_trips(spark):
    images = np.random.default_rng(0).integers(0, 256, (200, 784))
    images[0], images[1] = 0, 255
    df = spark.createDataFrame(
        enumerate(images.tolist()), "id int, pixels array<smallint>"
    ).coalesce(1)
    packed_df = df.withColumn("pixels", packing.pack_pixels("pixels")).repartition(1)
    unpacked_df = packed_df.select(
        "id", packing.unpack_pixels("pixels"), packing.sum_pixels("pixels")
    )
    assert_same_rows(
        unpacked_df, [(n, image, sum(image)) for n, image in enumerate(images.tolist())]
    )


def test_packing_preserves_null_and_empty_vectors(spark):
    vectors = [None, [1.5, -2.0], [], None, [3.0]]
    df = spark.createDataFrame(
        enumerate(vectors), "id int, vector array<float>"
    ).coalesce(1)
    expected = [
        (n, None if vector is None else np.float32(vector).tobytes())
        for n, vector in enumerate(vectors)
    ]
    assert_same_rows(df.select("id", packing.pack_floats("vector")), expected)
    nulls = df.filter(isnull("vector")).select(packing.pack_floats("vector"))
    assert_same_rows(nulls, [(None,), (None,)])


@pytest.mark.parametrize("dtype", [np.uint8, np.float32])
@pytest.mark.parametrize("start", [0, 2, 4])
def test_packed_and_unpacked_features_produce_same_matrix(dtype, start):
    rows = [np.array([0, 51, 255], dtype), None, np.array([7, 8, 9], dtype), None]
    packed = pa.array(
        [None if row is None else row.tobytes() for row in rows], pa.binary()
    )
    np.testing.assert_array_equal(
        feature_matrix(packed[start:], 3, np.float64),
        feature_matrix(pa.array(rows)[start:], 3, np.float64),
    )
