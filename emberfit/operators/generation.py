"""Generate reproducible random training features and initial parameter values."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from emberfit.functions.draws import truncated_normal, uniform, uniform_float
from emberfit.functions.lines import Line, predict_linear
from emberfit.network import Layout, Network
from emberfit.operators.ordering import SPAN
from emberfit.sources.models import assemble_network, parameter_key_columns

_SPAN_ROWS = 8192


def uniform_features(spark: SparkSession, n_rows: int, seed: int) -> DataFrame:
    """Generate a 0-based ``row_id`` and ``x`` uniform on [0, 1). ``x`` depends only on the seed and the row ID."""
    return spark.range(n_rows).select(
        col("id").alias("row_id"), uniform_float(seed, "id").alias("x")
    )


def numbered_features(spark: SparkSession, n_rows: int, seed: int) -> DataFrame:
    """Generate ``uniform_features`` with ``position`` and ``size``, span by span to avoid a shuffle."""
    spans = spark.range(0, n_rows, _SPAN_ROWS).toDF(SPAN)
    rows = spans.selectExpr(
        SPAN,
        f"explode(sequence({SPAN}, least({SPAN} + {_SPAN_ROWS}, {n_rows}) - 1)) AS row_id",
    )
    features = rows.withColumn("x", uniform_float(seed, "row_id"))
    return features.selectExpr("*", "row_id AS position", f"{n_rows}L AS size")


def affine_label(features: DataFrame, line: Line, label_col: str = "y") -> DataFrame:
    """Add a noise-free label by applying a known linear model to ``x``."""
    return features.withColumn(label_col, predict_linear("x", *line))


def init_classifier_params(spark: SparkSession, layout: Layout, seed: int) -> DataFrame:
    """Return initial ``name, i, j, value`` rows: truncated normal weights (stddev 1/sqrt(fan-in)) and zero biases."""
    name = col("name")
    sample = truncated_normal(seed, "name", "i", "j")
    value = (
        when(name == "hid_w", sample / math.sqrt(layout.inputs))
        .when(name == "sm_w", sample / math.sqrt(layout.hidden))
        .otherwise(0.0)
    )
    return (
        spark.range(layout.size)
        .select(*parameter_key_columns(layout, "id"))
        .withColumn("value", value)
    )


def random_network(spark: SparkSession, layout: Layout, seed: int) -> Network:
    """Create an untrained network initialized by ``init_classifier_params``."""
    params = init_classifier_params(spark, layout, seed).selectExpr(
        "*", "0D AS m", "0D AS v"
    )
    return assemble_network(params.toArrow(), layout, step=0)


def init_linear_params(spark: SparkSession, n_models: int, seed: int) -> DataFrame:
    """Return initial ``name, i, j, value`` rows for each linear model ``i``: 'w' uniform on [-1, 1) and 'b' zero."""
    params = spark.range(n_models).selectExpr(
        "explode(array('w', 'b')) AS name", "int(id) AS i", "0 AS j"
    )
    weight = 2 * uniform(seed, "name", "i") - 1
    return params.withColumn("value", when(col("name") == "w", weight).otherwise(0.0))


def random_line(spark: SparkSession, seed: int) -> Line:
    """Return the initial weight and bias for a single linear model."""
    params = dict(init_linear_params(spark, 1, seed).select("name", "value").collect())
    return params["w"], params["b"]
