"""Evaluate a network on images with columns ``image_id, pixels, label``."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
)

from emberfit.functions.images import valid_pixels_or_null
from emberfit.functions.numeric import ColumnOrName
from emberfit.functions.vectors import CLASSES, label_loss, argmax_class
from emberfit.network import Network
from emberfit.operators.batching import HoldoutSplit
from emberfit.operators.scoring import class_probabilities
from emberfit.operators.validation import is_labelled_image
from emberfit.sources.models import Snapshots
from emberfit.workspace import run_concurrently, materialize

# Limits the broadcast size of each pass over the images, regardless of the number of snapshots.
SNAPSHOTS_PER_PASS = 16


def with_prediction_and_loss(scored: DataFrame) -> DataFrame:
    """Add the ``predicted`` class and ``loss`` from ``probs``. The loss is null if the label is not a valid class."""
    return scored.withColumns(
        {"predicted": argmax_class("probs"), "loss": label_loss("probs", "label")}
    )


def score_examples(
    examples: DataFrame, network: Network, features: ColumnOrName = "features"
) -> DataFrame:
    """Add ``probs``, ``predicted`` and ``loss`` without a shuffle. Supports batch and streaming DataFrames."""
    probs = class_probabilities(examples.sparkSession, network, features)
    return with_prediction_and_loss(examples.withColumn("probs", probs))


def classify(images: DataFrame, network: Network) -> DataFrame:
    """Apply ``score_examples`` to raw images. All three added columns are null if the pixels are invalid."""
    return score_examples(images, network, valid_pixels_or_null("pixels"))


def score_labelled_images(images: DataFrame, network: Network) -> DataFrame:
    """Score the valid labelled images, drop ``pixels`` and deduplicate by ``image_id``.

    Deduplication runs last because scoring duplicates is far cheaper than shuffling all the pixels.
    """
    scored = score_examples(images.filter(is_labelled_image()), network, "pixels")
    return scored.drop("pixels").dropDuplicates(["image_id"])


def cross_entropy(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_images`` and the total ``loss`` for each group of scored images."""
    return scores.groupBy(*by).agg(
        count("*").alias("n_images"), F.sum("loss").alias("loss")
    )


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Return ``n_images`` and its ``share`` of the label's total for every ``label, predicted`` pair."""
    cells = scores.sparkSession.range(CLASSES * CLASSES, numPartitions=1).selectExpr(
        f"int(id div {CLASSES}) AS label",
        f"int(id % {CLASSES}) AS predicted",
        "0 AS n_images",
    )
    counts = (
        cells.union(scores.selectExpr("label", "predicted", "1"))
        .groupBy("label", "predicted")
        .agg(F.sum("n_images").alias("n_images"))
    )
    label_total = F.sum("n_images").over(Window.partitionBy("label"))
    return counts.withColumn("share", try_divide("n_images", label_total))


def top_misclassifications(scores: DataFrame, per_label: int) -> DataFrame:
    """Return each label's highest-loss misclassified images, with their 1-based rank in ``place``."""
    # Spark also applies the row number limit within each task, so only each task's top rows are shuffled.
    rank = row_number().over(
        Window.partitionBy("label").orderBy(desc("loss"), "image_id")
    )
    ranked = scores.filter("predicted != label").withColumn("place", rank)
    return ranked.filter(col("place") <= per_label).select(
        "label", "place", "image_id", "predicted", "loss"
    )


def map_snapshots(
    snapshots: Snapshots, report: Callable[[list[Network]], DataFrame]
) -> DataFrame:
    """Run ``report`` on all snapshots in batches and union the results."""
    if not snapshots.steps:
        return report([snapshots.network()]).limit(0)
    results = []
    for start in range(0, len(snapshots.steps), SNAPSHOTS_PER_PASS):
        loaders = [
            partial(snapshots.network, step)
            for step in snapshots.steps[start : start + SNAPSHOTS_PER_PASS]
        ]
        results.append(
            report(run_concurrently(snapshots.params.sparkSession, *loaders))
        )
    return reduce(DataFrame.union, results)


def validation_curve(images: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Score every snapshot on both splits: ``step, split, n_images, loss, n_correct, is_best``."""
    spark = images.sparkSession

    def evaluate_by_split(networks: list[Network]) -> DataFrame:
        probs = {
            f"probs_{network.step}": class_probabilities(spark, network, "pixels")
            for network in networks
        }
        outcomes = [
            struct(
                lit(network.step).cast("bigint").alias("step"),
                label_loss(column, "label").alias("loss"),
                (argmax_class(column) == col("label")).alias("correct"),
            )
            for network, column in zip(networks, probs)
        ]
        scored = images.filter(is_labelled_image()).withColumns(probs)
        projected = scored.select("image_id", array(*outcomes).alias("outcomes"))
        per_image = materialize(projected.dropDuplicates(["image_id"]))
        return (
            per_image.select(
                HoldoutSplit(per_image, ["image_id"]).split().alias("split"),
                inline("outcomes"),
            )
            .groupBy("step", "split")
            .agg(
                count("*").alias("n_images"),
                F.sum("loss").alias("loss"),
                count_if("correct").alias("n_correct"),
            )
        )

    # Round the mean loss so that identical snapshots tie regardless of floating-point summation order.
    rank = row_number().over(
        Window.partitionBy("split").orderBy(expr("round(loss / n_images, 12)"), "step")
    )
    return map_snapshots(snapshots, evaluate_by_split).withColumn("is_best", rank == 1)
