"""Streaming image jobs: IDX file pair ingestion, scan classification and online classifier training."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from emberfit.functions.text import utc_date
from emberfit.functions.vectors import is_valid_label
from emberfit.network import Layout
from emberfit.operators.dealing import TrainingSet
from emberfit.operators.evaluation import classify, score_examples
from emberfit.operators.generation import random_network
from emberfit.operators.local_steps import RoundSettings, train_one_epoch
from emberfit.operators.validation import image_status, is_labelled_image
from emberfit.packing import pack_pixels, sum_pixels
from emberfit.settings import CLASSIFIER_LEARNING_RATE
from emberfit.sources import idx
from emberfit.sources.keyed_tables import KeyedTable
from emberfit.sources.models import network_to_df, read_snapshots, restore_network
from emberfit.sources.saves import Saves
from emberfit.sources.tables import literal_table
from emberfit.streaming.runner import (
    StreamOptions,
    deduplicate_stream,
    open_stream_run,
    read_stream,
    run_stream,
)
from emberfit.workspace import cached, materialize

_INGESTED_SCHEMA = (
    "stem string, ready_at timestamp, record int, label int, pixels binary, ink int"
)

_INITIAL_ROUND_STEPS = 100

_DAILY_KEY = ["scan_date", "predicted"]
_DAILY_SCHEMA = "scan_date date, predicted int, n_images bigint, n_labelled bigint, n_correct bigint, loss double"


def _ingest(
    idx_files: DataFrame, file_names: str, ingest_store: Saves, number: int
) -> None:
    """Pair a micro-batch's files with each other and with earlier unmatched files, then commit the result.

    An unmatched file is stored once, in its micro-batch's ``waiting`` table. Each commit lists the files that are
    still unmatched and their locations in ``pending``, so their blocks are only reread when the matching file arrives.
    """

    def get_valid_stems(blocks: DataFrame) -> DataFrame:
        return blocks.filter("block = 0 AND problem IS NULL").select("stem")

    with cached(
        idx.read_file_blocks(idx_files, file_names), eagerly=True
    ) as new_blocks:
        pending = ingest_store.read_latest("pending", "stem string, load bigint")
        matched = pending.join(get_valid_stems(new_blocks), "stem", "left_semi")
        load_ids = [row.load for row in matched.select("load").distinct().collect()]
        blocks = new_blocks.unionByName(
            ingest_store.read("waiting", new_blocks.schema, load_ids).join(
                matched, "stem", "left_semi"
            )
        )
        unmatched = (
            get_valid_stems(blocks)
            .groupBy("stem")
            .count()
            .filter("count = 1")
            .selectExpr("stem", f"{number}L AS load")
        )
        records = idx.decode_records(
            idx.pair_blocks(blocks, F.max("modified_at").alias("ready_at"))
        )
        ingest_store.commit(
            number,
            images=records.filter(is_valid_label("label")).withColumn(
                "ink", sum_pixels("pixels")
            ),
            quarantine=idx.rejected_files(blocks)
            .filter("status != 'no_partner'")
            .drop("n_records"),
            waiting=new_blocks.filter("problem IS NULL").join(
                unmatched, "stem", "left_semi"
            ),
            pending=pending.join(
                get_valid_stems(new_blocks), "stem", "left_anti"
            ).union(unmatched),
            files=new_blocks.filter("block = 0").select("file_path"),
        )


def stream_idx_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_names: str = idx.FILE_NAME_PATTERN,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append the labelled images of each file pair to ``ingested`` once both files have arrived.

    Malformed files are recorded alongside them in ``quarantine``. Returns ingestion totals by stem and label.
    ``data_dir`` contains either the ``idx_files`` table or raw files. Raw files must be written atomically; each
    micro-batch lists the directory and processes all new files, including hidden and empty ones.
    """
    run = open_stream_run(
        spark, output_dir, "stream_idx_ingest", data_dir, {"file_names": file_names}
    )
    ingest_store = run.saves("ingested", "load")

    def ingest_micro_batch(micro_batch_df: DataFrame, number: int) -> None:
        _ingest(micro_batch_df, file_names, ingest_store, number)

    def ingest_new_files(_: DataFrame, number: int) -> None:
        processed_files = ingest_store.read("files", "file_path string")
        new_files = materialize(
            idx.list_raw_files(spark, data_dir, file_names).join(
                processed_files, "file_path", "left_anti"
            )
        )
        if not new_files.isEmpty():
            ingest_micro_batch(new_files, number)

    if idx.has_file_table(spark, data_dir):
        run_stream(
            read_stream(spark, data_dir, "idx_files", options),
            ingest_micro_batch,
            ingest_store,
            run.path,
            options,
        )
    else:
        trigger_stream = spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        run_stream(trigger_stream, ingest_new_files, ingest_store, run.path, options)
    return (
        ingest_store.read("images", _INGESTED_SCHEMA)
        .groupBy("stem", "label")
        .agg(
            count("*").alias("n_images"),
            F.sum("ink").alias("pixel_sum"),
            F.max("ready_at").alias("ready_at"),
        )
    )


def _merge_daily_metrics(tallies: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(column).alias(column)
        for column in tallies.columns
        if column not in _DAILY_KEY
    ]
    return tallies.groupBy(*_DAILY_KEY).agg(*sum_exprs)


def aggregate_daily_metrics(predictions: DataFrame) -> DataFrame:
    """Compute total, labelled and correct image counts and the summed loss per UTC date and predicted class."""
    return _merge_daily_metrics(
        predictions.select(
            utc_date("scanned_at").alias("scan_date"),
            "predicted",
            expr("1 AS n_images"),
            expr("int(loss IS NOT NULL) AS n_labelled"),
            expr("int(label <=> predicted) AS n_correct"),
            expr("zeroifnull(loss) AS loss"),
        )
    )


def stream_score_digits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Classify incoming scans with the saved classifier and maintain the ``daily`` metrics table.

    Returns one row per UTC date and predicted class, with total, labelled and correct scan counts and the summed loss.
    Each scan is appended to ``scans`` exactly once, under ``predictions``, or under ``quarantine`` if unreadable.
    """
    run = open_stream_run(
        spark, output_dir, "stream_score_digits", data_dir, {"model_dir": model_dir}
    )
    scan_store = run.saves("scans", "load")
    daily_metrics = KeyedTable(
        spark, f"{run.path}/daily", _DAILY_SCHEMA, _merge_daily_metrics
    )

    def write_micro_batch(micro_batch_df: DataFrame, number: int) -> None:
        scored = materialize(micro_batch_df)
        predictions = scored.filter("probs IS NOT NULL").drop("pixels")
        unreadable = scored.filter("probs IS NULL").select(
            *images.columns, image_status().alias("verdict")
        )
        daily_metrics.upsert(aggregate_daily_metrics(predictions), number)
        scan_store.commit(number, predictions=predictions, quarantine=unreadable)

    images = read_stream(spark, data_dir, "digit_images", options)
    classified = classify(images, read_snapshots(spark, data_dir, model_dir).network())
    pruned = classified.withColumn("pixels", expr("if(probs IS NULL, pixels, NULL)"))
    run_stream(
        deduplicate_stream(pruned, ["image_id"], "scanned_at", options),
        write_micro_batch,
        scan_store,
        run.path,
        options,
    )
    return daily_metrics.read()


def fit_mlp_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hold_out_every: int = 13,
    rate: float = CLASSIFIER_LEARNING_RATE,
    workers: int = 3,
    batch_size: int = 32,
    steps_per_turn: int = 100,
    seed: int = 0,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Train the classifier online in a single pass over incoming labelled scans, then score the holdout set.

    Returns one row per holdout scan, with the final model's ``probs`` and ``n_trained``, its training image count.
    An unbounded stream has no first twelfth to hold out, so the holdout set is the scans whose ID is a multiple of
    ``hold_out_every``. Each micro-batch saves parameters, optimizer state, step and settings in ``checkpoints``.

    Each micro-batch is split across the ``workers``. Their model replicas are averaged at the end of the micro-batch
    and roughly every ``steps_per_turn`` steps (initially every 100 steps summed over all workers). The default
    ``batch_size`` is small because single-pass training learns more from small batches.
    """
    settings = RoundSettings(
        workers,
        batch_size,
        steps_per_turn,
        seed=seed,
        first_turn_steps=_INITIAL_ROUND_STEPS,
    )
    run_settings = asdict(settings) | {"rate": rate, "hold_out_every": hold_out_every}
    run = open_stream_run(spark, output_dir, "fit_mlp_stream", data_dir, run_settings)
    checkpoints = run.saves("checkpoints", "load")
    network = restore_network(checkpoints, Layout()) or random_network(
        spark, Layout(), seed
    )
    n_trained = (
        0
        if checkpoints.latest is None
        else checkpoints.read_latest("progress").first().n_trained
    )
    is_holdout = col("image_id") % hold_out_every == 0

    def train_on_micro_batch(micro_batch_df: DataFrame, number: int) -> None:
        nonlocal network, n_trained
        images = materialize(micro_batch_df)
        examples = images.filter(~is_holdout)
        training_set = TrainingSet(examples, ["image_id"], examples.count())
        network = train_one_epoch(network, rate, training_set, settings)
        n_trained += training_set.size
        checkpoints.commit(
            number,
            params=network_to_df(spark, network),
            progress=literal_table(spark, [(n_trained,)], "n_trained bigint"),
            held_out=images.filter(is_holdout),
            settings=run.write_record,
        )

    labelled = read_stream(spark, data_dir, "digit_images", options).filter(
        is_labelled_image()
    )
    packed = labelled.select(
        "image_id", "label", "scanned_at", pack_pixels("pixels").alias("features")
    )
    run_stream(
        deduplicate_stream(packed, ["image_id"], "scanned_at", options),
        train_on_micro_batch,
        checkpoints,
        run.path,
        options,
    )
    scored = score_examples(checkpoints.read("held_out", packed.schema), network)
    return scored.select(
        "image_id", "label", "probs", lit(n_trained).cast("bigint").alias("n_trained")
    )
