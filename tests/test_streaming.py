"""Streaming results match the full-table result, whether input arrives at once or incrementally with a crash."""

import itertools
import re
from collections import defaultdict
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from emberfit.operators.generation import affine_label, uniform_features
from emberfit.sources import idx, run_logs
from emberfit.sources.run_folders import DifferentRun
from emberfit.sources.saves import Saves
from emberfit.sources.tables import literal_table
from emberfit.streaming import feeds, progress, results_sql, scans
from emberfit.streaming.gathering import CompletedBatchStore
from emberfit.streaming.runner import LiveTable, StreamOptions
from tests import by_hand, made_up
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    query_rows,
    read_text_lines,
)
from tests.crashes import Crash, crash_after_commit, crash_before_commit


def write_input_file(rows, input_dir: Path, name: str) -> None:
    input_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, input_dir / f"{name}.parquet")


@pytest.fixture(params=["sample at once", "awkward in pieces", "empty at once"])
def follow(request, spark, tmp_path, output_dir):
    """Provide a function that runs a streaming job and returns its result and the full input directory.

    The "in pieces" case splits the table into three files. The second micro-batch crashes just before
    committing the ``crash_at`` output, and the job is restarted once the third file has arrived.
    """
    full_data_dir = request.getfixturevalue(request.param.split()[0] + "_dir")

    def run_job(job, table_name: str, crash_at: str):
        if request.param.endswith("at once"):
            return job(spark, full_data_dir, output_dir), full_data_dir
        rows = pq.read_table(Path(full_data_dir, f"{table_name}.parquet"))
        chunks = [
            rows.take(indices) for indices in np.array_split(np.arange(len(rows)), 3)
        ]
        input_dir = tmp_path / "landing" / f"{table_name}.parquet"
        write_input_file(chunks[0], input_dir, "first")
        write_input_file(chunks[1], input_dir, "second")
        write_input_file(
            pq.read_table(Path(full_data_dir, "classifier_params.parquet")),
            input_dir.parent,
            "classifier_params",
        )
        with crash_before_commit(f"{crash_at}/load=1/"), pytest.raises(
            StreamingQueryException, match="made-up"
        ):
            job(
                spark,
                str(input_dir.parent),
                output_dir,
                options=StreamOptions(files_per_batch=1),
            )
        write_input_file(chunks[2], input_dir, "third")
        write_input_file(
            chunks[0] if table_name != "idx_files" else rows.slice(0, 0),
            input_dir,
            "delivered again",
        )
        return job(spark, str(input_dir.parent), output_dir), full_data_dir

    return run_job


def test_complete_batches(follow):
    assert_matches_sql(
        *follow(feeds.stream_examples, "feed_examples", "batches"),
        results_sql.COMPLETE_BATCHES,
    )


def test_run_progress(follow):
    assert_matches_sql(
        *follow(progress.stream_run_progress, "step_trace", "runs"),
        results_sql.RUN_PROGRESS,
    )


def test_loss_windows(follow):
    assert_matches_sql(
        *follow(progress.stream_loss_windows, "step_trace", "windows"),
        results_sql.LOSS_WINDOWS,
    )


def test_scans_are_scored_or_quarantined_once(spark, follow, output_dir):
    result, data_dir = follow(scans.stream_score_digits, "digit_images", "scans")
    assert_matches_sql(result, data_dir, results_sql.DAILY_TALLIES)
    store = Saves(spark, f"{output_dir}/scans", "load")
    ids_df = store.read("predictions", "image_id bigint").union(
        store.read("quarantine", "image_id bigint")
    )
    assert_matches_sql(ids_df, data_dir, "SELECT DISTINCT image_id FROM digit_images")


def query_complete_batches(data_dir: str) -> list[tuple]:
    return query_rows(
        data_dir,
        """SELECT run_id, batch_no, list([x, y]), arg_min(worker, slot)
           FROM (SELECT DISTINCT * FROM feed_examples WHERE slot BETWEEN 0 AND 99 AND isfinite(x) AND isfinite(y))
           GROUP BY ALL HAVING count(*) = 100 ORDER BY ALL""",
    )


def expected_online_steps(data_dir: str, last_step: int = 100) -> list[tuple]:
    expected = []
    for run_id, run_batches in itertools.groupby(
        query_complete_batches(data_dir), key=lambda batch: batch[0]
    ):
        _, batch_numbers, points, _ = zip(*list(run_batches)[:last_step])
        steps = by_hand.run_gradient_descent(map(np.array, points))
        expected += [
            (run_id, i + 1, batch_numbers[i], *step) for i, step in enumerate(steps)
        ]
    return expected


def log_lines(steps: list[tuple]) -> list[str]:
    """Format steps as log lines, rounding values to float32 as the logs do."""
    template = "run: {}, step: {}, weight: {:.6f}, biase: {:.6f}, loss: {:.6f}"
    return [
        template.format(run_id, step, *np.float32([weight, bias, loss]))
        for run_id, step, *_, loss, weight, bias in steps
    ]


def test_fits_one_linear_model_per_run(spark, follow, output_dir):
    result, data_dir = follow(feeds.fit_linear_stream, "feed_examples", "steps")
    expected = expected_online_steps(data_dir)
    assert_same_rows(result, expected)
    final_models = {
        run_id: (run_id, step, weight, bias)
        for run_id, step, _, _, weight, bias in expected
    }
    models = LiveTable(
        spark, f"{output_dir}/models", feeds.RUN_MODEL_SCHEMA, ["run_id"]
    )
    assert_same_rows(models.read(), final_models.values())
    assert sorted(read_text_lines(f"{output_dir}/log")) == sorted(log_lines(expected))


def test_workers_compute_gradients_from_last_seen_parameters(spark, follow, output_dir):
    result, data_dir = follow(feeds.fit_online_workers, "feed_examples", "gathered")
    initial_weights = dict(collect_rows(result.select("run_id", "start_weight")))
    assert len(set(initial_weights.values())) == len(initial_weights) and all(
        -1 <= weight < 1 for weight in initial_weights.values()
    )
    expected = []
    for run_id, run_batches in itertools.groupby(
        query_complete_batches(data_dir), key=lambda batch: batch[0]
    ):
        initial_params = params = np.array([initial_weights[run_id], 0])
        worker_params = {}
        for step, (_, batch_no, points, worker) in enumerate(
            itertools.islice(run_batches, 100), 1
        ):
            loss, gradient = by_hand.linear_loss_and_gradient(
                worker_params.get(worker, initial_params), np.array(points)
            )
            params = worker_params[worker] = params - 0.1 * gradient
            expected.append(
                (
                    run_id,
                    step,
                    batch_no,
                    worker,
                    initial_weights[run_id],
                    loss,
                    *params.tolist(),
                )
            )
    assert_same_rows(result, expected)
    assert sorted(read_text_lines(f"{output_dir}/log")) == sorted(log_lines(expected))
    summary = LiveTable(
        spark, f"{output_dir}/summary", feeds.COST_SCHEMA, ["run_id", "global_step"]
    )
    assert_same_rows(summary.read(), [(*row[:2], "cost", row[5]) for row in expected])
    with pytest.raises(DifferentRun, match="seed"):
        feeds.fit_online_workers(spark, data_dir, output_dir, seed=1)


def test_completed_batches_are_stored_as_ranges_and_all_rows_are_accounted_for(
    spark, awkward_dir, output_dir
):
    n_completed = feeds.stream_examples(spark, awkward_dir, output_dir).count()
    pending_df = Saves(spark, f"{output_dir}/gathered", "load").read_latest("rows")
    assert_same_rows(
        pending_df.selectExpr("run_id", "batch_no", "size(slots)"),
        [(1, 2, 99), (1, 7, 99), (-9, 3, 99)],
    )
    expected_ranges = [
        (1, 0, 1),
        (1, 3, 6),
        (1, 8, 105),
        (2, 0, 0),
        (2, 5, 5),
        (2, 2**40, 2**40),
    ]
    assert_same_rows(
        CompletedBatchStore(spark, f"{output_dir}/finished").read().drop("page"),
        expected_ranges,
    )
    verdict_counts_df = (
        Saves(spark, f"{output_dir}/quarantine", "load")
        .read_latest("rows")
        .groupBy("verdict")
        .count()
    )
    assert_same_rows(
        verdict_counts_df,
        [("no_such_slot", 2 * (n_completed + pending_df.count())), ("not_finite", 1)],
    )


def test_ranges_merge_when_gaps_are_filled(spark, output_dir):
    def make_batches(*batch_numbers: int):
        return literal_table(
            spark,
            [(1, batch_no) for batch_no in batch_numbers],
            "run_id bigint, batch_no bigint",
        )

    store = CompletedBatchStore(spark, output_dir)
    store.add(make_batches(-(2**63), -1, *range(0, 3000, 2), 2**63 - 1), 0)
    assert_same_rows(
        store.among(make_batches(-2, -1, 7, 8, 8, 2**63 - 1)),
        [(1, -1), (1, 8), (1, 2**63 - 1)],
    )
    store.add(make_batches(*range(1, 3000, 2)), 1)
    merged_ranges_df = (
        store.read().filter("first BETWEEN 0 AND 3000").select("first", "last")
    )
    assert_same_rows(merged_ranges_df, [(0, 1023), (1024, 2047), (2048, 2999)])


def test_pending_batch_is_emitted_once_and_evicted_from_state_after_crash(
    spark, tmp_path, output_dir
):
    def ingest_rows(name: str, rows: list[tuple]):
        chunk_dir = made_up.write_data_folder(tmp_path / name, feed_examples=rows)
        write_input_file(
            pq.read_table(f"{chunk_dir}/feed_examples.parquet"),
            tmp_path / "feed_examples.parquet",
            name,
        )
        return feeds.stream_examples(spark, str(tmp_path), output_dir)

    assert ingest_rows("half", make_feed_rows(0)[:50]).isEmpty()
    with crash_before_commit("gathered/load=1/"), pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        ingest_rows("rest", make_feed_rows(0)[50:])
    assert_same_rows(
        ingest_rows("again", make_feed_rows(0, 1)).select("batch_no"), [(0,), (1,)]
    )
    schema = "run_id bigint, batch_no bigint, slots array<struct<slot: int>>"
    is_tombstone = col("slots").isNull()
    assert (
        LiveTable(
            spark,
            f"{output_dir}/gathered",
            schema,
            ["run_id", "batch_no"],
            is_tombstone,
        )
        .read()
        .isEmpty()
    )


def test_step_numbering_windows_are_partitioned_by_span(spark):
    new_batches_df = spark.range(3000).selectExpr("1L AS run_id", "3 * id AS batch_no")
    steps_df = feeds.recompute_run_steps(
        new_batches_df.limit(0), new_batches_df, 30_000, train=lambda batches: batches
    )
    window_specs = re.findall(
        r"windowspecdefinition\((.*?)specified", get_physical_plan(steps_df)
    )
    window_specs = [spec for spec in window_specs if "batch_no" in spec]
    assert window_specs and all(spec.startswith("span") for spec in window_specs)
    assert_same_rows(steps_df, [(1, 3 * n, n + 1) for n in range(3000)])


def test_run_id_filter_is_pushed_down_to_live_table_scan(spark, output_dir):
    table = LiveTable(
        spark,
        output_dir,
        "run_id bigint, global_step bigint",
        ["run_id", "global_step"],
    )
    table.upsert(
        spark.range(100).selectExpr("id % 10 AS run_id", "id AS global_step"), 0
    )
    matched_df = table.read_matching(spark.range(3, 8, 4).toDF("run_id"))
    assert re.search(
        r"PushedFilters: .*In\(run_id, \[(3,7|7,3)\]\)", get_physical_plan(matched_df)
    )
    assert_same_rows(matched_df, [(n % 10, n) for n in range(100) if n % 10 in (3, 7)])


def test_seed_determines_initial_weight_of_each_run(spark, tmp_path):
    data_dir = made_up.write_data_folder(tmp_path, feed_examples=make_feed_rows(0, 1))
    single_worker_df = feeds.fit_online_workers(spark, data_dir, seed=5).drop(
        "worker", "start_weight"
    )
    assert_same_rows(
        feeds.fit_linear_stream(spark, data_dir, seed=5), collect_rows(single_worker_df)
    )


def test_training_on_random_feed_matches_static_table(spark, output_dir):
    points = np.array(
        sorted(
            collect_rows(affine_label(uniform_features(spark, 700, seed=0), (0.1, 0.3)))
        )
    )[:, 1:]
    for _ in range(2):
        result = feeds.train_runs_online(
            feeds.generate_random_feed(spark, 4), output_dir, 0.1, 7, StreamOptions()
        )
    steps = by_hand.run_gradient_descent(by_hand.split_into_batches(points))
    assert_same_rows(result, [(0, i + 1, i, *step) for i, step in enumerate(steps)])


def minute_steps(data_dir: str) -> list[tuple]:
    minute_batches = query_rows(
        data_dir,
        """SELECT date_trunc('minute', drawn_at), list([x, y])
           FROM (SELECT DISTINCT * FROM feed_examples WHERE isfinite(x) AND isfinite(y))
           GROUP BY ALL ORDER BY 1""",
    )
    steps = by_hand.run_gradient_descent(
        np.array(points) for _, points in minute_batches
    )
    return [
        (minute, i + 1, len(points), *steps[i])
        for i, (minute, points) in enumerate(minute_batches)
    ]


def test_shared_linear_model_trains_on_all_feeds(spark, follow, output_dir):
    result, data_dir = follow(feeds.stream_shared_line, "feed_examples", "steps")
    expected = minute_steps(data_dir)
    assert_same_rows(result, expected)
    for _, step, _, _, weight, bias in expected[-1:]:
        assert_same_rows(
            Saves(spark, f"{output_dir}/model", "load").read_latest("line"),
            [(step, weight, bias)],
        )


def make_feed_rows(*batch_numbers: int) -> list[tuple]:
    """Build complete batches for a single run, with event times one hour apart per batch number."""
    return [
        (
            1,
            batch_no,
            slot,
            0,
            (slot + batch_no) % 9 / 9,
            batch_no / 4,
            *[made_up.timestamp_at(3600 * batch_no)] * 2,
        )
        for batch_no in batch_numbers
        for slot in range(100)
    ]


def run_on_arrivals(spark, job, tmp_path: Path, arrivals: list[list[int]], **settings):
    for i, batch_numbers in enumerate(arrivals):
        chunk_dir = made_up.write_data_folder(
            tmp_path / f"piece {i}", feed_examples=make_feed_rows(*batch_numbers)
        )
        write_input_file(
            pq.read_table(f"{chunk_dir}/feed_examples.parquet"),
            tmp_path / "feed_examples.parquet",
            str(i),
        )
        result = job(spark, str(tmp_path), str(tmp_path / "output"), **settings)
    return result


def test_late_batch_recomputes_steps_only_from_its_position(spark, tmp_path):
    result = run_on_arrivals(
        spark, feeds.fit_linear_stream, tmp_path, [[0, 2, 3, 4], [1, 5]], last_step=3
    )
    full_data_dir = made_up.write_data_folder(
        tmp_path / "whole", feed_examples=make_feed_rows(*range(6))
    )
    assert_same_rows(result, expected_online_steps(full_data_dir, last_step=3))
    assert read_text_lines(tmp_path / "output" / "log") == log_lines(
        expected_online_steps(full_data_dir, last_step=3)
    )
    recomputed_df = Saves(spark, f"{tmp_path}/output/steps", "load").read_latest("rows")
    assert_same_rows(recomputed_df.select("global_step"), [(2,), (3,)])


def test_only_changed_log_pages_are_rewritten(spark, output_dir, monkeypatch):
    monkeypatch.setattr(run_logs, "PAGE_STEPS", 3)
    schema = (
        "run_id bigint, global_step bigint, loss double, weight double, bias double"
    )
    initial_steps = [
        (run_id, step, 0.5, 0.25, 0.0) for run_id in (1, 2) for step in range(1, 8)
    ]
    updated_steps = [(1, step, 0.125, 1.0, 1.0) for step in range(6, 11)]
    logs = run_logs.RunLogs(spark, output_dir)
    logs.update(
        literal_table(spark, initial_steps, schema), literal_table(spark, [], schema)
    )
    initial_mtimes = {
        page: page.stat().st_mtime_ns for page in Path(output_dir).rglob("part-*")
    }
    run_logs.RunLogs(spark, output_dir).update(
        *(literal_table(spark, rows, schema) for rows in (updated_steps, initial_steps))
    )
    assert read_text_lines(output_dir) == log_lines(
        [*initial_steps[:5], *updated_steps, *initial_steps[7:]]
    )
    assert (
        sum(page.stat().st_mtime_ns != mtime for page, mtime in initial_mtimes.items())
        == 2
    )


def test_rejects_log_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone's own")
    with pytest.raises(FileExistsError):
        run_logs.RunLogs(spark, str(tmp_path))


@pytest.mark.parametrize(
    "job, other_setting",
    [
        (feeds.stream_examples, {"weight": 0.5}),
        (feeds.fit_linear_stream, {"rate": 0.01}),
        (feeds.stream_shared_line, {"rate": 0.01}),
        (progress.stream_run_progress, {}),
        (progress.stream_loss_windows, {"slide": "2 minutes"}),
        (scans.stream_idx_ingest, {"file_names": idx.UBYTE_FILE_NAME_PATTERN}),
        (scans.stream_score_digits, {"model_dir": "elsewhere"}),
        (scans.fit_mlp_stream, {"workers": 5}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_rejects_output_directory_with_different_source_or_setting(
    spark, empty_dir, awkward_dir, output_dir, job, other_setting
):
    with crash_after_commit("/run/"), pytest.raises(Crash):
        job(spark, empty_dir, output_dir)
    with pytest.raises(DifferentRun, match="source was"):
        job(spark, awkward_dir, output_dir)
    for name in other_setting:
        with pytest.raises(DifferentRun, match=f"run: {name} was"):
            job(spark, f"{empty_dir}/", output_dir, **other_setting)


def test_shared_model_applies_late_minute_in_event_time_order(spark, tmp_path):
    result = run_on_arrivals(
        spark, feeds.stream_shared_line, tmp_path, [[0, 1, 90], [30, 91]]
    )
    full_data_dir = made_up.write_data_folder(
        tmp_path / "whole", feed_examples=make_feed_rows(0, 1, 30, 90, 91)
    )
    assert_same_rows(result, minute_steps(full_data_dir))


@pytest.mark.parametrize(
    "job, output",
    [
        (feeds.stream_examples, "batches"),
        (feeds.stream_examples, "finished"),
        (feeds.fit_linear_stream, "steps"),
        (feeds.stream_shared_line, "steps"),
    ],
)
def test_replaying_committed_micro_batch_still_updates_state(
    spark, tmp_path, job, output
):
    with crash_after_commit(f"{output}/load=0/"), pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        run_on_arrivals(spark, job, tmp_path, [[0, 1]])
    full_data_dir = made_up.write_data_folder(
        tmp_path / "whole", feed_examples=make_feed_rows(0, 1, 2)
    )
    write_input_file(
        pq.read_table(f"{full_data_dir}/feed_examples.parquet"),
        tmp_path / "feed_examples.parquet",
        "delivered again",
    )
    assert_same_rows(
        job(spark, str(tmp_path), str(tmp_path / "output")),
        collect_rows(job(spark, full_data_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [feeds.stream_examples, feeds.stream_shared_line],
    ids=lambda job: job.__name__,
)
def test_drops_only_rows_beyond_allowed_lateness(spark, tmp_path, job):
    result = run_on_arrivals(
        spark,
        job,
        tmp_path,
        [[0, 9], [0, 1, 8, 9]],
        options=StreamOptions(lateness="3 hours"),
    )
    assert result.count() == len([0, 8, 9])
    if job is feeds.stream_examples:
        quarantine_df = Saves(
            spark, f"{tmp_path}/output/quarantine", "load"
        ).read_latest("rows")
        n_late = quarantine_df.filter("verdict = 'late'").count()
    else:
        n_late = (
            Saves(spark, f"{tmp_path}/output/late_rows", "load")
            .read_latest("count")
            .first()
            .n_rows
        )
    assert n_late == len(make_feed_rows(0, 1))


def test_batch_with_mixed_event_times_completes_within_allowed_lateness(
    spark, tmp_path
):
    rows = [
        (
            1,
            0,
            slot,
            0,
            0.5,
            0.5,
            made_up.timestamp_at(slot),
            made_up.timestamp_at(slot),
        )
        for slot in range(100)
    ]
    data_dir = made_up.write_data_folder(tmp_path, feed_examples=rows)
    assert (
        feeds.stream_examples(
            spark, data_dir, options=StreamOptions(lateness="1 hour")
        ).count()
        == 1
    )


def expected_ingestion_summary(data_dir: str) -> list[tuple]:
    mtimes = dict(query_rows(data_dir, "SELECT file_path, modified_at FROM idx_files"))
    pixel_sums = defaultdict(list)
    for stem, _, label, pixels in by_hand.read_idx_files(data_dir)[1]:
        pixel_sums[stem, label].append(sum(pixels))
    return [
        (
            stem,
            label,
            len(sums),
            sum(sums),
            max(mtimes[f"{stem}-images.idx"], mtimes[f"{stem}-labels.idx"]),
        )
        for (stem, label), sums in pixel_sums.items()
        if label < 10
    ]


def test_idx_files_stay_pending_until_paired(spark, follow, output_dir):
    result, data_dir = follow(scans.stream_idx_ingest, "idx_files", "ingested")
    assert_same_rows(result, expected_ingestion_summary(data_dir))
    quarantine_df = Saves(spark, f"{output_dir}/ingested", "load").read(
        "quarantine", "file_path string, status string"
    )
    statuses, _ = by_hand.read_idx_files(data_dir)
    assert_same_rows(
        quarantine_df,
        [row[:2] for row in statuses if row[1] not in ("ok", "no_partner")],
    )


def test_file_pairing_uses_aggregation_instead_of_grouped_map(
    spark, awkward_dir, output_dir
):
    store = Saves(spark, output_dir, "load")
    with mock.patch.object(store, "commit") as mock_commit:
        scans._ingest(
            spark.read.parquet(f"{awkward_dir}/idx_files.parquet"),
            idx.FILE_NAME_PATTERN,
            store,
            0,
        )
    plan = get_physical_plan(mock_commit.call_args.kwargs["images"])
    assert "partial_max(modified_at" in plan
    assert not re.search("FlatMap(Co)?Groups|WithState|BatchEvalPython", plan)


def test_raw_files_are_ingested_from_directory(spark, tmp_path, output_dir):
    input_dir = tmp_path / "raw" / "east wing"
    input_dir.mkdir(parents=True)
    (input_dir / "a-images.idx").write_bytes(
        made_up.encode_image_file(np.ones((3, 784)))
    )
    assert (
        scans.stream_idx_ingest(spark, str(input_dir.parent), output_dir).count() == 0
    )
    (input_dir / "a-labels.idx").write_bytes(made_up.encode_label_file([4, 255, 4]))
    result = scans.stream_idx_ingest(spark, str(input_dir.parent), output_dir)
    assert_same_rows(result.drop("ready_at"), [("east wing/a", 4, 2, 2 * 784)])


def test_hidden_and_empty_files_are_ingested_or_quarantined_once(
    spark, tmp_path, output_dir
):
    input_dir = made_up.write_hidden_files(tmp_path / "raw")
    for _ in range(2):
        assert_same_rows(
            scans.stream_idx_ingest(spark, input_dir, output_dir).drop("ready_at"),
            [("_b", 4, 1, 784)],
        )
    quarantine_df = Saves(spark, f"{output_dir}/ingested", "load").read(
        "quarantine", "file_path string, status string"
    )
    assert_same_rows(
        quarantine_df, [(".c/d-images.idx", "bad_header"), (".e", "other_name")]
    )


def test_online_classifier_trains_on_each_scan_once(follow):
    result, data_dir = follow(scans.fit_mlp_stream, "digit_images", "checkpoints")
    images = by_hand.load_labelled_images(data_dir)
    holdout_labels = {
        image_id: label for image_id, (_, label) in images.items() if image_id % 13 == 0
    }
    n_trained = len(images) - len(holdout_labels)
    assert_same_rows(
        result.drop("probs"), [(*image, n_trained) for image in holdout_labels.items()]
    )
    if n_trained >= 1000:
        assert (
            np.mean(
                [
                    np.argmax(probs) == label
                    for _, label, probs, _ in collect_rows(result)
                ]
            )
            >= 0.75
        )
