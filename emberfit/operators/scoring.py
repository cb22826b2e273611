"""Batch scoring of a table with a network. The model is broadcast, and each Arrow batch is one matrix product.

A ``features`` column holds pixels or floats, as an array or packed, with one value per network input.
Invalid vectors must be set to null beforehand, as ``functions.images.valid_pixels_or_null`` does.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, arrow_udf, expr, lit, posexplode
from pyspark.sql.types import ArrayType, DoubleType

from emberfit.functions.numeric import ColumnOrName
from emberfit.network import (
    Layout,
    Network,
    backward,
    feature_matrix,
    first_layer,
    loss_and_gradient,
    probabilities,
)
from emberfit.operators.shards import consecutive_groups
from emberfit.sources.models import parameter_key_columns


def _layer_column(
    spark: SparkSession,
    network: Network,
    features: ColumnOrName,
    layer_fn: Callable[[Layout, np.ndarray, np.ndarray], np.ndarray],
) -> Column:
    layout = network.layout
    broadcast_params = spark.sparkContext.broadcast(network.values.astype(np.float64))

    @arrow_udf("array<double>")
    def apply_network(vectors: pa.Array) -> pa.Array:
        outputs = layer_fn(
            layout,
            broadcast_params.value,
            feature_matrix(vectors, layout.inputs, np.float64),
        )
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        offsets = pa.array(
            np.append(0, is_valid.cumsum()) * outputs.shape[1], pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, outputs.ravel(), mask=vectors.is_null()
        )

    return apply_network(features)


def hidden_inputs(
    spark: SparkSession, network: Network, features: ColumnOrName
) -> Column:
    """Compute the first dense layer, ``features * hid_w + hid_b``, in float64; null for null features."""
    return _layer_column(spark, network, features, first_layer)


def class_probabilities(
    spark: SparkSession, network: Network, features: ColumnOrName
) -> Column:
    """Run the full forward pass (dense, ReLU, dense, softmax) in float64; null for null features."""
    return _layer_column(spark, network, features, probabilities)


def summed_gradient(
    examples: DataFrame, network: Network, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the gradient of the summed cross-entropy over ``features, label`` as ``*keys, name, i, j, grad``.

    Each task pre-aggregates its examples, so only one gradient per task and group is shuffled. Without
    ``keys``, the result has a row for every parameter even if there are no examples.
    """
    spark = examples.sparkSession
    layout = network.layout
    broadcast_params = spark.sparkContext.broadcast(network.values.astype(np.float64))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key_batch, group_batches in consecutive_groups(batches, keys):
            _, _, gradient = total_loss_and_gradient(
                layout, broadcast_params.value, group_batches
            )
            yield key_batch.append_column("gradient", pa.array([gradient]))

    rows = examples.select(*keys, "features", "label")
    schema = rows.select(*keys).schema.add("gradient", ArrayType(DoubleType()))
    if keys:
        partial_sums = rows.sortWithinPartitions(*keys).mapInArrow(
            aggregate_partition, schema
        )
    else:
        zero_gradient = spark.range(1, numPartitions=1).select(
            array_repeat(lit(0.0), layout.size)
        )
        partial_sums = rows.mapInArrow(aggregate_partition, schema).union(zero_gradient)
    sums = (
        partial_sums.select(*keys, posexplode("gradient"))
        .groupBy(*keys, "pos")
        .agg(F.sum("col").alias("grad"))
    )
    return sums.select(*keys, *parameter_key_columns(layout, "pos"), "grad")


def total_loss_and_gradient(
    layout: Layout, params: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> tuple[int, float, np.ndarray]:
    """Return the row count, summed loss and summed gradient of ``features, label`` batches. Runs inside a task."""
    n_rows = 0
    total_loss = 0.0
    total_gradient = np.zeros_like(params)
    for batch in batches:
        x = feature_matrix(batch["features"], layout.inputs, params.dtype)
        loss, gradient = loss_and_gradient(layout, params, x, batch["label"].to_numpy())
        n_rows += len(batch)
        total_loss += loss
        total_gradient += gradient
    return n_rows, total_loss, total_gradient


def unit_activity(examples: DataFrame, networks: Sequence[Network]) -> DataFrame:
    """Compute hidden unit activation statistics over ``features`` for all networks in a single pass.

    Returns ``step, unit, n_active, mean_activation, max_activation``. The mean includes zero activations.
    """
    step_layouts = [(network.step, network.layout) for network in networks]
    broadcast_params = examples.sparkSession.sparkContext.broadcast(
        [network.values.astype(np.float64) for network in networks]
    )

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (step, layout), params in zip(step_layouts, broadcast_params.value):
                x = feature_matrix(batch["features"], layout.inputs, np.float64)
                activations = np.maximum(first_layer(layout, params, x), 0)
                yield pa.record_batch(
                    {
                        "step": np.full(layout.hidden, step),
                        "unit": np.arange(layout.hidden, dtype=np.int32),
                        "n_rows": np.full(layout.hidden, len(activations)),
                        "n_active": np.count_nonzero(activations, axis=0),
                        "total": activations.sum(axis=0),
                        "highest": activations.max(axis=0, initial=0),
                    }
                )

    batch_stats = examples.select("features").mapInArrow(
        summarize,
        "step bigint, unit int, n_rows bigint, n_active bigint, total double, highest double",
    )
    return batch_stats.groupBy("step", "unit").agg(
        F.sum("n_active").alias("n_active"),
        (F.sum("total") / F.sum("n_rows")).alias("mean_activation"),
        F.max("highest").alias("max_activation"),
    )


def gradient_noise(examples: DataFrame, networks: Sequence[Network]) -> DataFrame:
    """Compute the variance of per-example gradients for all networks in a single pass.

    Returns ``step, n_images``, ``gradient_norm`` (L2 norm of the mean gradient), ``gradient_variance`` summed over
    the parameters, and ``noise_scale``: the batch size at which noise and signal are equal (McCandlish et al., 2018).
    """
    steps = [network.step for network in networks]
    layouts = [network.layout for network in networks]
    broadcast_params = examples.sparkSession.sparkContext.broadcast(
        [network.values.astype(np.float64) for network in networks]
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_rows = 0
        squared_norm_sums = np.zeros(len(steps))
        gradient_sums = [np.zeros(layout.size) for layout in layouts]
        for batch in batches:
            n_rows += len(batch)
            for index, (layout, params) in enumerate(
                zip(layouts, broadcast_params.value)
            ):
                x = feature_matrix(batch["features"], layout.inputs, np.float64)
                result = backward(layout, params, x, batch["label"].to_numpy())
                squared_norm_sums[index] += result.squared_lengths().sum()
                gradient_sums[index] += result.gradient()
        if n_rows:
            yield pa.record_batch(
                {
                    "step": steps,
                    "n": [n_rows] * len(steps),
                    "squares": squared_norm_sums,
                    "sums": gradient_sums,
                }
            )

    return (
        examples.select("features", "label")
        .mapInArrow(
            aggregate_partition,
            "step bigint, n bigint, squares double, sums array<double>",
        )
        .select("step", "n", "squares", posexplode("sums"))
        .groupBy("step", "pos")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(squares) / sum(n) AS square"),
            expr("sum(col) / sum(n) AS mean"),
        )
        .groupBy("step")
        .agg(
            expr("max(n) AS n_images"),
            expr("sqrt(sum(mean * mean)) AS gradient_norm"),
            expr("greatest(max(square) - sum(mean * mean), 0D) AS gradient_variance"),
        )
        .withColumn(
            "noise_scale",
            expr("try_divide(gradient_variance, gradient_norm * gradient_norm)"),
        )
    )
