"""Inference and evaluation jobs for a stored classifier. Jobs use the latest snapshot unless stated otherwise.

The classifier is loaded from the ``classifier_params`` table, or from a training job's checkpoint directory if
``model_dir`` is set. An image is *valid* if it has exactly 784 pixels from 0 to 255, and *labelled* if it also has a
label from 0 to 9. Duplicates count once. An image's *loss* is the negative log of its label's probability, with the
probability clipped to at least 1e-10.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from emberfit.functions import vectors
from emberfit.functions.images import is_valid_image, valid_pixels_or_null
from emberfit.network import Network
from emberfit.operators import evaluation, scoring
from emberfit.operators.batching import stratified_sample
from emberfit.operators.validation import is_labelled_image, packed_examples
from emberfit.sources.models import read_snapshots
from emberfit.sources.tables import read_table, write_table
from emberfit.workspace import new_scratch_path


def _images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "digit_images")


def _load_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> Network:
    return read_snapshots(spark, data_dir, model_dir).network()


def _scores(spark: SparkSession, data_dir: str, model_dir: str | None) -> DataFrame:
    return evaluation.score_labelled_images(
        _images(spark, data_dir), _load_classifier(spark, data_dir, model_dir)
    )


def dense_layer(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Project every image through the first layer to produce compact features for other models.

    Returns one row per image. ``z`` holds each hidden unit's pre-activation, and is null for invalid images.
    """
    examples = packed_examples(
        _images(spark, data_dir).withColumn("pixels", valid_pixels_or_null("pixels"))
    )
    z = scoring.hidden_inputs(
        spark, _load_classifier(spark, data_dir, model_dir), "features"
    )
    return examples.select("image_id", z.alias("z"))


def relu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ReLU to every vector in the embedding table.

    Negative elements become 0 in ``activations``. Null and NaN elements are preserved, so bad input remains visible.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    return embeddings.select("vec_id", vectors.relu("embedding").alias("activations"))


def softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply softmax to every vector in the embedding table, treating its elements as logits.

    Numerically stable for logits of any magnitude. ``probs`` is null unless the vector is non-empty and fully finite.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    return embeddings.select("vec_id", vectors.softmax("embedding").alias("probs"))


def mlp_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify every image, labelled or not, and write the ``predictions`` table.

    Returns one row per image with the ten ``probs`` and the ``predicted`` class (the lowest on ties). Both are null
    for invalid images.
    """
    classified_df = evaluation.classify(
        _images(spark, data_dir), _load_classifier(spark, data_dir, model_dir)
    )
    predictions = classified_df.select("image_id", "probs", "predicted").dropDuplicates(
        ["image_id"]
    )
    return write_table(
        predictions,
        f"{output_dir or new_scratch_path(spark, 'mlp_predict')}/predictions",
    )


def clipped_log_loss(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the loss of each labelled image, to find misclassified or mislabelled images.

    ``clipped`` flags images whose label's probability is below the floor. These contribute no gradient in training.
    """
    is_clipped = get("probs", col("label")) < vectors.PROBABILITY_FLOOR
    return _scores(spark, data_dir, model_dir).select(
        "image_id", "label", "loss", is_clipped.alias("clipped")
    )


def cross_entropy(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Sum the loss per writer, to see whose handwriting the classifier fails on.

    Returns one row per writer, with unknown writers grouped together. ``n_images`` counts labelled images, and the
    losses sum to the total loss of the table.
    """
    return evaluation.cross_entropy(_scores(spark, data_dir, model_dir), ["writer_id"])


def sampled_cross_entropy(
    spark: SparkSession,
    data_dir: str,
    one_in: int = 10,
    seed: int = 0,
    model_dir: str | None = None,
) -> DataFrame:
    """Estimate the total loss of all labelled images cheaply by scoring a stratified random sample.

    Samples one in ``one_in`` images per class, rounded up. Returns one row per sampled image with its ``loss`` and
    its sampling weight ``factor``. The estimate is the sum of ``factor * loss``.
    """
    labelled_df = (
        _images(spark, data_dir)
        .filter(is_labelled_image())
        .select("image_id", "label", "pixels")
    )
    probs = scoring.class_probabilities(
        spark, _load_classifier(spark, data_dir, model_dir), "pixels"
    )
    sampled_df = stratified_sample(labelled_df, "image_id", one_in, seed).withColumn(
        "probs", probs
    )
    return sampled_df.select(
        "image_id",
        "label",
        vectors.label_loss("probs", "label").alias("loss"),
        "factor",
    )


def mlp_gradient(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the full-batch gradient of the loss summed over all labelled images.

    Returns one row per parameter ``name, i, j``, including zeros. Gradients are additive across disjoint image tables.
    """
    examples = packed_examples(_images(spark, data_dir).filter(is_labelled_image()))
    return scoring.summed_gradient(
        examples, _load_classifier(spark, data_dir, model_dir)
    )


def digit_confusion(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the classifier's confusion matrix.

    Returns one row for each of the 100 pairs of ``label`` and ``predicted`` class, with ``n_images`` and their
    ``share`` of that label's images.
    """
    return evaluation.confusion_matrix(_scores(spark, data_dir, model_dir))


def hardest_images(
    spark: SparkSession,
    data_dir: str,
    per_label: int = 10,
    model_dir: str | None = None,
) -> DataFrame:
    """List the highest-loss misclassified images per class. These dominate the loss and are often mislabelled.

    Returns up to ``per_label`` rows per label. ``place`` is the 1-based rank by descending loss, then by id.
    """
    return evaluation.top_misclassifications(
        _scores(spark, data_dir, model_dir), per_label
    )


def validation_curve(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate every snapshot on the training and validation sets, for model selection.

    The first twelfth of the labelled images is the validation set. Returns one row per ``step`` and ``split`` with
    ``n_images``, total ``loss``, ``n_correct`` and ``is_best``, which flags the split's earliest step with the lowest
    loss.
    """
    return evaluation.validation_curve(
        _images(spark, data_dir), read_snapshots(spark, data_dir, model_dir)
    )


def hidden_unit_activity(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Find dead and highly active hidden units in every snapshot, to tune the layer size and learning rate.

    Returns one row per ``step`` and ``unit`` with the number of valid images that activate it, and its mean and
    maximum activation.
    """
    examples = packed_examples(
        _images(spark, data_dir).filter(is_valid_image("pixels"))
    )
    snapshots = read_snapshots(spark, data_dir, model_dir)
    return evaluation.map_snapshots(snapshots, partial(scoring.unit_activity, examples))


def gradient_noise_scale(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure the gradient noise scale of every snapshot, to choose the number of workers per step.

    Returns one row per snapshot ``step``, computed over all labelled images: the ``gradient_norm`` of the mean
    gradient, the ``gradient_variance`` around it, and ``noise_scale``, the variance divided by the squared norm. Up to
    that many images per step, adding workers reduces the steps needed; beyond it their gradients are mostly redundant.
    """
    examples = packed_examples(_images(spark, data_dir).filter(is_labelled_image()))
    snapshots = read_snapshots(spark, data_dir, model_dir)
    return evaluation.map_snapshots(
        snapshots, partial(scoring.gradient_noise, examples)
    )
