"""Classifier training jobs for raw files, images and embeddings, plus scaling, sweep, tracing and resume jobs."""

import itertools
import logging
import time
from collections import deque
from collections.abc import Iterable
from contextlib import closing
from dataclasses import asdict
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from emberfit.functions.images import is_valid_image
from emberfit.functions.vectors import is_valid_label
from emberfit.network import Layout, Network
from emberfit.operators import local_steps, lockstep
from emberfit.operators.batching import HoldoutSplit
from emberfit.operators.dealing import Deal, TrainingSet
from emberfit.operators.evaluation import (
    cross_entropy,
    score_examples,
    with_prediction_and_loss,
)
from emberfit.operators.generation import random_network
from emberfit.operators.local_steps import (
    STEPS_PER_ROUND,
    TRACE_SCHEMA,
    RoundState,
    RoundSettings,
    train_in_rounds,
)
from emberfit.operators.scoring import class_probabilities
from emberfit.operators.stale_steps import StaleSettings, train_stale_steps
from emberfit.operators.validation import (
    OK,
    clean_or_quarantine,
    is_labelled_image,
    label_status,
    packed_examples,
    vector_status,
)
from emberfit.packing import pack_floats
from emberfit.settings import (
    BATCH_SIZE,
    CLASSIFIER_LEARNING_RATE,
    CLASSIFIER_STEPS,
    HIDDEN_UNITS,
    WORKERS,
    require_positive,
)
from emberfit.sources import idx
from emberfit.sources.digit_folders import load_digit_folders
from emberfit.sources.models import read_snapshots, restore_network, save_network
from emberfit.sources.run_folders import RunFolder, open_run
from emberfit.sources.saves import Saves
from emberfit.sources.tables import (
    literal_table,
    read_table,
    stage_table,
    write_partitioned_by_table,
    write_table,
)
from emberfit.sources.text_logs import write_classifier_log
from emberfit.workspace import cached, run_concurrently, new_scratch_path, materialize

_log = logging.getLogger(__name__)

LOCKSTEP_STEPS = 200
LOCKSTEP_SAVE_EVERY = 100

# Round-based runs checkpoint after each round that crosses a multiple of this many steps, and after the final round.
ROUNDS_SAVE_EVERY = 2000

# Sweep runs are short, so their initial rounds are shorter too.
SWEEP_FIRST_ROUND_STEPS = 100

_TIMING_SCHEMA = "elapsed_s double"


def _stage_images(spark: SparkSession, data_dir: str, wanted: Column) -> DataFrame:
    """Stage the deduplicated images matching ``wanted`` as an ``image_id, label, features`` table."""
    return stage_table(
        packed_examples(read_table(spark, data_dir, "digit_images").filter(wanted))
    )


def _split_examples(examples: DataFrame, *key: str) -> tuple[DataFrame, TrainingSet]:
    """Return the examples with a ``split`` column ('unlabelled' without a valid label), and the training set."""
    holdout = HoldoutSplit(examples.filter(is_valid_label("label")), key)
    examples = examples.withColumn(
        "split", when(is_valid_label("label"), holdout.split()).otherwise("unlabelled")
    )
    return examples, TrainingSet(
        examples.filter("split = 'train'"), key, holdout.n_train
    )


def _load_labelled_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    examples = _stage_images(spark, data_dir, is_labelled_image())
    return TrainingSet(examples, ["image_id"], examples.count())


def _make_round_settings(
    workers: int, batch_size: int, steps_per_turn: int, seed: int
) -> RoundSettings:
    """Build the round settings for a long run, with the same first round and momentum for any worker count."""
    defaults = {
        "first_turn_steps": local_steps.FIRST_ROUND_STEPS,
        "momentum": local_steps.BLOCK_MOMENTUM,
    }
    return RoundSettings(workers, batch_size, steps_per_turn, seed=seed, **defaults)


def _train_with_checkpoints(
    run: RunFolder,
    layout: Layout,
    train: TrainingSet,
    settings: RoundSettings,
    rate: float,
    last_step: int,
) -> Network:
    """Train from the latest checkpoint or from scratch. Each segment of rounds is saved while the next one trains."""
    spark = run.spark
    checkpoints = run.saves("checkpoints")
    network = restore_network(checkpoints, layout)
    velocities = None
    if network:
        velocities = list(
            checkpoints.read_latest("velocity").toArrow()["velocity"].to_numpy()
        )
    else:
        network = random_network(spark, layout, settings.seed)

    def train_segment(from_step: int) -> tuple[list[RoundState], float]:
        start_time, segment = time.monotonic(), []
        for state in rounds:
            segment.append(state)
            if state.step // ROUNDS_SAVE_EVERY > from_step // ROUNDS_SAVE_EVERY:
                break
        return segment, time.monotonic() - start_time

    def save_checkpoint(segment: list[RoundState], elapsed_s: float) -> None:
        save_network(
            checkpoints,
            segment[-1].networks[0],
            velocity=spark.createDataFrame(
                pa.table({"velocity": segment[-1].velocities})
            ),
            trace=spark.createDataFrame(
                pa.concat_tables(state.trace for state in segment).combine_chunks()
            ).coalesce(1),
            timing=literal_table(spark, [(elapsed_s,)], _TIMING_SCHEMA),
            settings=run.write_record,
        )

    with closing(
        train_in_rounds([network], [rate], train, settings, last_step, velocities)
    ) as rounds:
        segment, elapsed_s = train_segment(network.step)
        while segment:
            (network,) = segment[-1].networks
            actions = partial(train_segment, network.step), partial(
                save_checkpoint, segment, elapsed_s
            )
            (segment, elapsed_s), _ = run_concurrently(spark, *actions)
    return network


def _evaluate_and_save_results(
    run: RunFolder, network: Network, held_out: DataFrame, *columns: str
) -> DataFrame:
    """Score held-out images, which must have a ``split`` column, write the run's ``results`` and return the scores."""
    spark = run.spark
    checkpoints = run.saves("checkpoints")
    scored_df, (elapsed_s,) = run_concurrently(
        spark,
        partial(materialize, score_examples(held_out, network).drop("features")),
        checkpoints.read("timing", _TIMING_SCHEMA)
        .agg(zeroifnull(F.sum("elapsed_s")))
        .first,
    )
    losses = {"validation": 0.0} | {
        row.split: row.loss for row in cross_entropy(scored_df, ["split"]).collect()
    }
    loss_summary = "; ".join(
        f"{split} cross-entropy {loss:g}" for split, loss in losses.items()
    )
    _log.info(
        "%d workers reached step %d in %.1f s; %s",
        run.record["workers"],
        network.step,
        elapsed_s,
        loss_summary,
    )
    report_schema = ", ".join(
        ["step bigint", _TIMING_SCHEMA, *(f"{split}_loss double" for split in losses)]
    )
    scores = scored_df.select(*columns, "probs", "loss")
    trace = checkpoints.read("trace", TRACE_SCHEMA)
    run.saves("results").commit(
        network.step,
        validation=scores,
        report=literal_table(
            spark, [(network.step, elapsed_s, *losses.values())], report_schema
        ),
        workers=trace.groupBy("worker").agg(count("*").alias("n_batches")),
        log=partial(
            write_classifier_log, trace, network.step, elapsed_s, losses["validation"]
        ),
    )
    return scores


def _train_in_legs(
    run: RunFolder,
    start: Network,
    shards: Deal,
    rate: float,
    save_steps: Iterable[int],
    **kwargs: str | int,
) -> Network:
    """Train in lockstep, saving a checkpoint and the losses since the last one at each absolute step in ``save_steps``.

    Each segment restores its state solely from the run's latest complete checkpoint, or ``start`` if there is none.
    """
    network = start
    for step in save_steps:
        checkpoints = run.saves("checkpoints")
        restored = restore_network(checkpoints, start.layout) or start
        network, losses = lockstep.train_in_lockstep(
            restored.cast(start.state.dtype), shards, rate, step, **kwargs
        )
        save_network(checkpoints, network, losses=losses, settings=run.write_record)
    return network


def _checkpoint_steps(last_step: int) -> list[int]:
    return [*range(LOCKSTEP_SAVE_EVERY, last_step, LOCKSTEP_SAVE_EVERY), last_step]


def _load_or_decode_images(file_blocks: DataFrame, input_store: Saves) -> DataFrame:
    """Return the labelled images from the raw files, persisting them so that a resumed run can skip decoding."""
    if input_store.latest is None:
        with cached(file_blocks, eagerly=True) as blocks:
            records = idx.decode_records(idx.pair_blocks(blocks))
            validated_df = records.withColumnRenamed("pixels", "features").withColumn(
                "verdict", label_status()
            )
            input_store.commit(
                0,
                records=lambda path: write_partitioned_by_table(
                    validated_df, path, clean_or_quarantine()
                ),
                rejected_files=idx.rejected_files(blocks),
            )
    stored_df = input_store.read(
        "records", "stem string, record int, label int, features binary, table string"
    )
    return stored_df.filter(col("table") == "clean").drop("table")


def fit_mlp(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hidden_units: int = HIDDEN_UNITS,
    last_step: int = CLASSIFIER_STEPS,
    batch_size: int = BATCH_SIZE,
    rate: float = CLASSIFIER_LEARNING_RATE,
    workers: int = 8,
    steps_per_turn: int = STEPS_PER_ROUND,
    seed: int = 0,
    file_names: str = idx.FILE_NAME_PATTERN,
) -> DataFrame:
    """Train the classifier on raw image and label files, and score the held-out twelfth of the images.

    Each of the ``workers`` is a task that trains a local model replica on batches of ``batch_size`` images. After each
    round, the replicas' mean update is applied to the global model with momentum. Rounds initially span 1,000 steps
    across all workers, and eventually ``steps_per_turn`` per worker. For large tables, use one worker per cluster core.

    Returns one row per held-out image (the first by stem and record) with its ``label``, ten ``probs`` and ``loss``.
    Writes ``input`` (decoded images, and rejected files and records with the reason), ``checkpoints``
    (parameters, optimizer state, settings and the per-step trace) and ``results`` (validation scores, a report
    and the text log). Rerunning with the same ``output_dir`` resumes from the latest checkpoint, optionally to a higher
    ``last_step``, and reports the total time of all attempts. A rerun with different files or settings is rejected.
    """
    blocks = idx.read_file_blocks(
        idx.read_idx_files(spark, data_dir, file_names), file_names
    )
    settings = _make_round_settings(workers, batch_size, steps_per_turn, seed)
    config = asdict(settings) | {
        "hidden_units": hidden_units,
        "rate": rate,
        "file_names": file_names,
    }
    run = open_run(spark, output_dir, "fit_mlp", [blocks.drop("modified_at")], config)
    images, train = _split_examples(
        _load_or_decode_images(blocks, run.saves("input", "load")), "stem", "record"
    )
    network = _train_with_checkpoints(
        run, Layout(hidden=hidden_units), train, settings, rate, last_step
    )
    return _evaluate_and_save_results(
        run, network, images.filter("split = 'validation'"), "stem", "record", "label"
    )


def fit_digit_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hidden_units: int = HIDDEN_UNITS,
    last_step: int = CLASSIFIER_STEPS,
    batch_size: int = BATCH_SIZE,
    rate: float = CLASSIFIER_LEARNING_RATE,
    workers: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Train the classifier directly on MNIST-style four-file folders, and score their held-out images.

    ``data_dir`` is one such folder or contains any number of them. The first twelfth of each folder's training records
    is used for validation, and its test files are not opened until training has ended. Records whose label is not a
    digit are excluded from training and have a null loss.

    Returns one row per validation or test image with its ``folder``, ``split``, ``position``, ``label``, the training
    set size ``n_train``, ten ``probs`` and ``loss``. Training, ``checkpoints``, ``results`` and reuse of an
    ``output_dir`` work as in ``fit_mlp``. The report has the total loss of each split.
    """

    def load_images(file_prefix: str) -> DataFrame:
        return load_digit_folders(spark, data_dir, only=file_prefix).withColumnRenamed(
            "pixels", "features"
        )

    images = stage_table(load_images("train"))
    settings = _make_round_settings(workers, batch_size, STEPS_PER_ROUND, seed)
    config = asdict(settings) | {"hidden_units": hidden_units, "rate": rate}
    run = open_run(spark, output_dir, "fit_digit_folders", [images], config)
    examples = images.filter((col("split") == "train") & is_valid_label("label"))
    train = TrainingSet(examples, ["folder", "position"], examples.count())
    network = _train_with_checkpoints(
        run, Layout(hidden=hidden_units), train, settings, rate, last_step
    )

    held_out = (
        images.filter("split = 'validation'")
        .union(load_images("t10k"))
        .selectExpr("*", f"{train.size}L AS n_train")
    )
    return _evaluate_and_save_results(
        run, network, held_out, "folder", "split", "position", "label", "n_train"
    )


def mlp_worker_scaling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    worker_counts: tuple[int, ...] = (8, 64, 256),
    hidden_units: int = HIDDEN_UNITS,
    last_step: int = CLASSIFIER_STEPS,
    batch_size: int = BATCH_SIZE,
    rate: float = CLASSIFIER_LEARNING_RATE,
    seed: int = 0,
) -> DataFrame:
    """Train a new classifier for each worker count, to measure how scaling out affects training time and loss.

    Each run trains as in ``fit_mlp`` for ``last_step`` batches, rounded up to a multiple of the worker count, or longer
    if needed for every worker to use all its images. Runs execute sequentially so that their timings are comparable.
    Returns one row per ``workers`` value and image in the held-out twelfth, with ``probs`` and ``loss``.

    Each run is resumable and stored under ``workers=N``. Its ``results`` contain the elapsed time, the total validation
    loss and the number of batches that each worker trained on.
    """
    images, train = _split_examples(
        _stage_images(spark, data_dir, is_labelled_image()), "image_id"
    )

    def train_and_evaluate(workers: int) -> DataFrame:
        settings = _make_round_settings(workers, batch_size, STEPS_PER_ROUND, seed)
        config = asdict(settings) | {"hidden_units": hidden_units, "rate": rate}
        run = open_run(
            spark,
            output_dir and f"{output_dir}/workers={workers}",
            "mlp_worker_scaling",
            [images],
            config,
        )
        rounded_steps = -(-last_step // workers) * workers
        network = _train_with_checkpoints(
            run, Layout(hidden=hidden_units), train, settings, rate, rounded_steps
        )
        held_out = images.filter("split = 'validation'").withColumn(
            "workers", lit(workers)
        )
        return _evaluate_and_save_results(
            run, network, held_out, "workers", "image_id", "label"
        )

    return reduce(DataFrame.union, map(train_and_evaluate, sorted(set(worker_counts))))


def mlp_step_trace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workers: int = WORKERS,
    last_step: int = CLASSIFIER_STEPS,
    batch_size: int = BATCH_SIZE,
    rate: float = CLASSIFIER_LEARNING_RATE,
    snapshot_every: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Record the per-step learning curve of a shared classifier trained with stale gradients.

    The ``workers`` run round-robin. Each step applies an Adam update to the shared parameters using one batch's
    gradient, computed at the parameters from that worker's previous step. All labelled images are used and reshuffled
    every epoch. Training runs for ``last_step`` steps or one epoch, whichever is longer.

    Returns one row per step with its worker, ``staleness``, the batch ``loss`` at the stale parameters and, every
    ``snapshot_every`` steps, the L2 norm of the shared parameters as ``snapshot_norm``. The trace, snapshots and
    optimizer state are written to ``checkpoints``, from which an interrupted run resumes.
    """
    require_positive(batch_size=batch_size)
    train = _load_labelled_training_set(spark, data_dir)
    last_step = max(last_step, -(-train.size // batch_size))
    settings = StaleSettings(last_step, workers, batch_size, rate, snapshot_every, seed)
    run = open_run(spark, output_dir, "mlp_step_trace", [train.rows], asdict(settings))
    return train_stale_steps(
        random_network(spark, Layout(), seed),
        train,
        settings,
        run.saves("checkpoints", "leg"),
    )


def fit_mlp_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hidden_units: int = HIDDEN_UNITS,
    last_step: int = LOCKSTEP_STEPS,
    rate: float = CLASSIFIER_LEARNING_RATE,
    workers: int = 4,
    batches_per_epoch: int = 20,
    batch_size: int | None = None,
    mode: str = "sync",
    seed: int = 0,
) -> DataFrame:
    """Train the classifier synchronously, then classify every valid image, including unlabelled ones.

    Each of the ``workers`` is a task whose images are split into ``batches_per_epoch`` batches, so the number of Spark
    jobs is independent of table size. If a mean ``batch_size`` is given, it determines the batch count instead.
    Training continues past ``last_step`` if needed to use every batch. For comparison with asynchronous training,
    ``mode`` 'stale' applies each worker's gradient as a separate step.

    Returns one row per image with its ``split`` ('train', 'validation' or 'unlabelled'), ``probs`` and ``predicted``
    class. Writes ``predictions`` and ``checkpoints`` (parameters, optimizer state, settings and per-step loss). An
    interrupted run resumes from its checkpoints, optionally to a higher ``last_step``. A rerun with different images
    or settings is rejected.
    """
    require_positive(
        workers=workers, batch_size=1 if batch_size is None else batch_size
    )
    valid_df = _stage_images(spark, data_dir, is_valid_image("pixels"))
    images, train = _split_examples(valid_df, "image_id")
    n_batches = (
        max(1, -(-train.size // (workers * batch_size)))
        if batch_size
        else batches_per_epoch
    )
    config = {
        "workers": workers,
        "batches_per_epoch": n_batches,
        "batch_size": batch_size,
        "mode": mode,
        "seed": seed,
    }
    run = open_run(
        spark,
        output_dir,
        "fit_mlp_sync",
        [valid_df],
        config | {"hidden_units": hidden_units, "rate": rate},
    )

    save_steps = _checkpoint_steps(
        max(last_step, n_batches if mode == "sync" else n_batches * workers)
    )
    initial_network = random_network(spark, Layout(hidden=hidden_units), seed).cast(
        np.float32
    )
    with Deal(train, workers, n_batches, seed, lasting=True) as shards:
        network = _train_in_legs(
            run,
            initial_network,
            shards,
            rate,
            save_steps,
            mode=mode,
            per_rows=BATCH_SIZE,
        )
    predictions = score_examples(images, network).select(
        "image_id", "split", "probs", "predicted"
    )
    return run.saves("predictions").keep(network.step, "rows", predictions)


def fit_mlp_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = 64,
    hidden_units: int = HIDDEN_UNITS,
    last_step: int = LOCKSTEP_STEPS,
    rate: float = CLASSIFIER_LEARNING_RATE,
    seed: int = 0,
) -> DataFrame:
    """Train the classifier on the embedding table with full-batch steps, and score both splits.

    Returns one row per vector with its ``split``, ``probs`` and ``loss``; a gap between the splits shows overfitting.
    Quarantines invalid rows in ``input`` and writes ``checkpoints``, from which an interrupted run resumes.
    """
    validated_df = read_table(spark, data_dir, "embeddings").withColumn(
        "verdict", vector_status("embedding", width)
    )
    settings = {
        "width": width,
        "hidden_units": hidden_units,
        "rate": rate,
        "seed": seed,
    }
    run = open_run(spark, output_dir, "fit_mlp_vectors", [validated_df], settings)
    run.saves("input", "load").commit(
        0, quarantine=validated_df.filter(col("verdict") != OK)
    )
    clean_df = validated_df.filter(col("verdict") == OK).select(
        "vec_id", "label", pack_floats("embedding").alias("features")
    )
    vectors, train = _split_examples(clean_df, "vec_id")

    # Unlike pixels, these features are unbounded, so the network stays in double precision.
    initial_network = random_network(spark, Layout(width, hidden_units), seed)
    with lockstep.shard_full_batch(train) as shards:
        network = _train_in_legs(
            run, initial_network, shards, rate, _checkpoint_steps(last_step)
        )
    return score_examples(vectors, network).select(
        "vec_id", "split", "label", "probs", "loss"
    )


def mlp_settings_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hidden_units: tuple[int, ...] = (25, 100),
    rates: tuple[float, ...] = (0.001, 0.01),
    last_step: int = 500,
    workers: int = 4,
    batch_size: int = BATCH_SIZE,
    steps_per_turn: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Run a grid search over hidden sizes and learning rates, training all models in the same passes over the images.

    Returns one row per configuration with its total ``loss`` and ``accuracy`` on the held-out twelfth, and ``is_best``.
    Writes each configuration's validation ``predictions``, and the model with the lowest loss as ``best``.
    ``workers``, ``batch_size`` and ``steps_per_turn`` work as in ``fit_mlp``, and are stored with that model.
    """
    output_dir = output_dir or new_scratch_path(spark, "mlp_settings_sweep")
    images, train = _split_examples(
        _stage_images(spark, data_dir, is_labelled_image()), "image_id"
    )

    grid = list(itertools.product(hidden_units, map(float, rates)))
    initial_networks = {
        hidden: random_network(spark, Layout(hidden=hidden), seed)
        for hidden in hidden_units
    }
    networks = [initial_networks[hidden] for hidden, _ in grid]
    settings = RoundSettings(
        workers,
        batch_size,
        steps_per_turn,
        seed=seed,
        first_turn_steps=SWEEP_FIRST_ROUND_STEPS,
    )
    last_round = deque(
        train_in_rounds(
            networks, [rate for _, rate in grid], train, settings, last_step
        ),
        maxlen=1,
    )

    trained = dict(zip(grid, last_round[0].networks if last_round else networks))
    scored_df = _score_with_networks(images.filter("split = 'validation'"), trained)
    return _save_best_network(
        write_table(scored_df, f"{output_dir}/predictions"),
        trained,
        settings,
        train.size,
        output_dir,
    )


def _score_with_networks(
    images: DataFrame, networks: dict[tuple[int, float], Network]
) -> DataFrame:
    """Score the images with every network in a single pass, returning one row per image and configuration."""
    score_structs = [
        struct(
            lit(hidden).alias("hidden_units"),
            lit(rate).alias("learning_rate"),
            class_probabilities(images.sparkSession, network, "features").alias(
                "probs"
            ),
        )
        for (hidden, rate), network in networks.items()
    ]
    return with_prediction_and_loss(
        images.select("image_id", "label", inline(array(*score_structs)))
    )


def _save_best_network(
    predictions: DataFrame,
    networks: dict[tuple[int, float], Network],
    turns: RoundSettings,
    n_train: int,
    folder: str,
) -> DataFrame:
    """Summarize each configuration's validation predictions, and save the network with the lowest loss."""
    spark = predictions.sparkSession
    summary_df = predictions.groupBy("hidden_units", "learning_rate").agg(
        count("*"), F.sum("loss"), expr("avg(int(predicted = label))")
    )
    metrics_by_config = dict.fromkeys(networks, (0, 0.0, None)) | {
        row[:2]: row[2:] for row in summary_df.collect()
    }
    best_config = min(
        metrics_by_config, key=lambda config: metrics_by_config[config][1]
    )
    report = literal_table(
        spark,
        [
            (*config, n_train, *metrics, config == best_config)
            for config, metrics in metrics_by_config.items()
        ],
        "hidden_units int, learning_rate double, n_train bigint, n_validation bigint, "
        "loss double, accuracy double, is_best boolean",
    )
    run = RunFolder(spark, folder, asdict(turns))
    save_network(
        run.saves("best"),
        networks[best_config],
        settings=report.filter("is_best"),
        turns=run.write_record,
    )
    return report


def resume_mlp_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    legs: tuple[int, ...] = (1, 2),
    rate: float = CLASSIFIER_LEARNING_RATE,
) -> DataFrame:
    """Resume training the stored classifier with full-batch steps on all labelled images, and return its parameters.

    ``legs`` gives the number of steps in each segment between ``checkpoints``. Each segment restores its state solely
    from the latest complete checkpoint, so a job that is killed and restarted produces identical results. The
    gradient is scaled to that of one batch, which is what the stored Adam moments expect.
    """
    snapshots = read_snapshots(spark, data_dir)
    train = _load_labelled_training_set(spark, data_dir)
    initial_network = snapshots.network()
    run = open_run(
        spark,
        output_dir,
        "resume_mlp_training",
        [snapshots.params, train.rows],
        {"rate": rate},
    )
    with lockstep.shard_full_batch(train) as shards:
        save_steps = [
            initial_network.step + steps for steps in itertools.accumulate(legs)
        ]
        _train_in_legs(
            run, initial_network, shards, rate, save_steps, per_rows=BATCH_SIZE
        )
    return run.saves("checkpoints").read_latest("params")
