"""Tests for data preparation: persisted outputs, file decoding, random sampling and user-defined shard functions."""

import functools
import gzip
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import DataFrameWriter

from emberfit.operators import batching, generation
from emberfit.operators.shards import fold_shards, map_shards, with_blocks
from emberfit.plans import examples, examples_sql, images, images_sql, parameters
from emberfit.sources import idx
from emberfit.sources.digit_folders import load_digit_folders
from emberfit.sources.saves import Saves
from emberfit.sources.tables import SchemaMismatch, read_table
from tests import by_hand, made_up
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    query_rows,
)


def assert_uniform(samples: np.ndarray) -> None:
    assert 0 <= samples.min() and samples.max() < 1
    assert np.abs(
        np.sort(samples) - np.linspace(0, 1, len(samples))
    ).max() < 2.5 / math.sqrt(len(samples))


def assert_uncorrelated(first, second) -> None:
    assert abs(np.corrcoef(first, second)[0, 1]) < 4 / math.sqrt(len(first))


def test_clean_and_quarantine_tables_cover_each_row_once(
    spark, awkward_dir, output_dir
):
    examples.validate_examples(spark, awkward_dir, output_dir)
    clean_df, quarantine_df = (
        spark.read.parquet(f"{output_dir}/examples/table={name}").drop(
            "verdict", "n_copies"
        )
        for name in ("clean", "quarantine")
    )
    assert_matches_sql(
        clean_df, awkward_dir, f"WITH {examples_sql.USABLE_CTE} SELECT * FROM usable"
    )
    assert_matches_sql(
        clean_df.union(quarantine_df), awkward_dir, "SELECT DISTINCT * FROM xy_examples"
    )


def test_missing_or_mistyped_columns_raise_schema_mismatch(spark, tmp_path):
    pq.write_table(
        pa.table({"row_id": [1], "x": ["0.5"], "y": [1.0]}),
        tmp_path / "xy_examples.parquet",
    )
    with pytest.raises(
        SchemaMismatch,
        match="dataset_id should be bigint but is missing; x should be float",
    ):
        examples.validate_examples(spark, str(tmp_path))


def test_image_validation_preserves_pixels(spark, awkward_dir, output_dir):
    images.validate_images(spark, awkward_dir, output_dir)
    clean_df = spark.read.parquet(f"{output_dir}/images/table=clean").drop(
        "verdict", "n_copies"
    )
    assert_matches_sql(
        clean_df,
        awkward_dir,
        f"WITH {images_sql.SCANS_CTE} SELECT * EXCLUDE readable FROM labelled",
    )


def test_shard_partition_can_be_read_independently(spark, awkward_dir, output_dir):
    examples.shard_rows(spark, awkward_dir, output_dir)
    shard_df = (
        spark.read.parquet(f"{output_dir}/shards/shard=3")
        .orderBy("position")
        .select("x", "y")
    )
    np.testing.assert_array_equal(
        collect_rows(shard_df),
        by_hand.split_into_shards(by_hand.load_valid_points(awkward_dir), 7)[3],
    )


def test_split_partition_can_be_read_independently(spark, awkward_dir, output_dir):
    images.holdout_split(spark, awkward_dir, output_dir)
    assert_matches_sql(
        spark.read.parquet(f"{output_dir}/images/split=validation"),
        awkward_dir,
        f"""WITH {images_sql.SCANS_CTE}, {images_sql.SPLITS_CTE}
            SELECT image_id, pixels, label FROM labelled JOIN splits USING (image_id) WHERE split = 'validation'""",
    )


def test_file_audit(spark, data_dir):
    assert_same_rows(
        images.idx_file_audit(spark, data_dir), by_hand.read_idx_files(data_dir)[0]
    )


def test_decodes_file_pairs_and_lists_rejected_files(spark, data_dir, output_dir):
    statuses, records = by_hand.read_idx_files(data_dir)
    assert_same_rows(images.read_idx_dataset(spark, data_dir, output_dir), records)
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/rejected_files"),
        [row for row in statuses if row[1] != "ok"],
    )


def test_raw_file_source_matches_table_source(spark, sample_dir, tmp_path):
    folder = tmp_path / "raw files"
    for path, content in query_rows(
        sample_dir, "SELECT file_path, content FROM idx_files WHERE content IS NOT NULL"
    ):
        Path(folder, path).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, path).write_bytes(content)
    assert_same_rows(
        images.read_idx_dataset(spark, str(folder)),
        by_hand.read_idx_files(sample_dir)[1],
    )


def test_edge_case_raw_files_in_small_splits_match_table_source(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(idx, "SPLIT_BYTES", 1000)
    contents = dict(
        query_rows(
            awkward_dir,
            "SELECT file_path, content FROM idx_files WHERE content IS NOT NULL",
        )
    )
    for path, content in contents.items():
        Path(tmp_path, path).parent.mkdir(parents=True, exist_ok=True)
        Path(tmp_path, path).write_bytes(content)
    statuses, records = by_hand.read_idx_files(awkward_dir)
    assert_same_rows(
        images.idx_file_audit(spark, str(tmp_path)),
        [row for row in statuses if row[0] in contents],
    )
    assert_same_rows(images.read_idx_dataset(spark, str(tmp_path)), records)


def test_uncompressed_file_is_split_across_tasks_but_gzip_is_not(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(idx, "SPLIT_BYTES", 1 << 20)
    pixels = np.random.default_rng(0).integers(0, 256, (5000, 784), np.uint8)
    (tmp_path / "plain-images.idx").write_bytes(made_up.encode_image_file(pixels))
    (tmp_path / "packed-images.idx").write_bytes(
        gzip.compress(made_up.encode_image_file(pixels), 1)
    )
    blocks = idx.read_file_blocks(idx.read_idx_files(spark, str(tmp_path)))
    rows = sorted(
        collect_rows(blocks.selectExpr("stem", "block", "data", "spark_partition_id()"))
    )
    for stem, n_tasks in [("plain", 4), ("packed", 1)]:
        _, block_ids, data, partition_ids = zip(
            *(row for row in rows if row[0] == stem)
        )
        assert (block_ids, b"".join(data), len(set(partition_ids))) == (
            (0, 1, 2, 3, 4),
            pixels.tobytes(),
            n_tasks,
        )


def test_reads_entire_file_larger_than_2gb(spark, tmp_path):
    count = 2**31 // 784 + 2000
    # Use a sparse file: every image but the last is all zeros and takes no disk space.
    with open(tmp_path / "large-images.idx", "wb") as file:
        file.write(idx.build_header("images", count))
        file.seek((count - 1) * 784, 1)
        file.write(b"\7" * 784)
    (tmp_path / "large-labels.idx").write_bytes(made_up.encode_label_file(bytes(count)))
    assert_same_rows(
        images.idx_file_audit(spark, str(tmp_path)).drop("file_path"),
        [("ok", count)] * 2,
    )
    blocks = idx.read_file_blocks(idx.read_idx_files(spark, str(tmp_path))).where(
        "role = 'images'"
    )
    totals = blocks.selectExpr(
        "sum(length(data))", "max_by(ascii(substring(data, -1)), block)"
    )
    assert_same_rows(totals, [(count * 784, 7)])


def test_non_default_file_names_require_explicit_pattern(spark, tmp_path):
    (tmp_path / "train-images-idx3-ubyte.gz").write_bytes(
        gzip.compress(made_up.encode_image_file(np.full((2, 784), 200)))
    )
    (tmp_path / "train-labels-idx1-ubyte").write_bytes(
        made_up.encode_label_file([7, 1])
    )
    with pytest.warns(UserWarning, match="names like train-images-idx3-ubyte.gz"):
        assert images.read_idx_dataset(spark, str(tmp_path)).isEmpty()
    decoded_df = images.read_idx_dataset(
        spark, str(tmp_path), file_names=idx.UBYTE_FILE_NAME_PATTERN
    )
    assert_same_rows(
        decoded_df, [("train", 0, 7, [200] * 784), ("train", 1, 1, [200] * 784)]
    )


def test_hidden_and_empty_raw_files_are_read_or_rejected(spark, tmp_path):
    folder = made_up.write_hidden_files(tmp_path / "raw")
    statuses = {
        "_b-images.idx": "ok",
        "_b-labels.idx": "ok",
        ".c/d-images.idx": "bad_header",
        ".e": "other_name",
    }
    assert_same_rows(
        images.idx_file_audit(spark, folder).drop("n_records"), statuses.items()
    )
    assert_same_rows(images.read_idx_dataset(spark, folder), [("_b", 0, 4, [1] * 784)])


def test_digit_folders_contain_each_labelled_image_once(spark, data_dir, output_dir):
    labelled = by_hand.load_labelled_images(data_dir).values()
    records = [
        (label, (pixels * 255).round().astype(int).tolist())
        for pixels, label in labelled
    ]
    expected = []
    for folder, offset in enumerate(range(0, len(records), 150)):
        chunk = records[offset : offset + 150]
        n_train = len(chunk) - len(chunk) // 7
        splits = {
            "validation": chunk[: n_train // 12],
            "train": chunk[n_train // 12 : n_train],
            "test": chunk[n_train:],
        }
        expected += [
            (folder, split, position, *record)
            for split, part in splits.items()
            for position, record in enumerate(part)
        ]
    assert_same_rows(
        images.export_digit_folders(spark, data_dir, output_dir, folder_images=150),
        expected,
    )

    for folder in Path(output_dir).glob("folders/*"):
        contents = {
            file.name: gzip.decompress(file.read_bytes()) for file in folder.iterdir()
        }
        for stem, split_names in (
            ("train", ("validation", "train")),
            ("t10k", ("test",)),
        ):
            rows = [
                row
                for row in expected
                if str(row[0]) == folder.name and row[1] in split_names
            ]
            assert contents.pop(
                f"{stem}-labels-idx1-ubyte.gz"
            ) == made_up.encode_label_file([row[3] for row in rows])
            pixels = np.array([row[4] for row in rows])
            assert contents.pop(
                f"{stem}-images-idx3-ubyte.gz"
            ) == made_up.encode_image_file(pixels)
        assert not contents


def test_digit_folders_with_missing_files_are_reported(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no file named like"):
        load_digit_folders(spark, str(tmp_path))
    (tmp_path / "t10k-images-idx3-ubyte.gz").write_bytes(
        gzip.compress(made_up.encode_image_file(np.ones((1, 784))))
    )
    for stem in ("t10k", "train"):
        (tmp_path / f"{stem}-labels-idx1-ubyte.gz").write_bytes(
            gzip.compress(made_up.encode_label_file([3]))
        )
    with pytest.warns(UserWarning, match="1 as no_partner"):
        assert_same_rows(
            load_digit_folders(spark, str(tmp_path)), [("", "test", 0, 3, b"\1" * 784)]
        )


@pytest.mark.parametrize(
    "job", [images.image_features, images.validate_images, images.holdout_split]
)
def test_image_deduplication_avoids_sort_aggregate(
    spark, awkward_dir, monkeypatch, job
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    plans.append(get_physical_plan(job(spark, awkward_dir)))
    assert "HashAggregate" in plans[0] and not any(
        "SortAggregate" in plan for plan in plans
    )


def test_uniform_features(spark, sample_dir):
    row_ids, x = np.array(
        sorted(collect_rows(examples.uniform_features(spark, sample_dir)))
    ).T
    np.testing.assert_array_equal(
        row_ids, np.arange(read_table(spark, sample_dir, "xy_examples").count())
    )
    assert_uniform(x)
    assert_uncorrelated(x[1:], x[:-1])
    assert_same_rows(
        generation.uniform_features(spark, 777, seed=0),
        enumerate(x[:777].tolist()),
        tolerance=0,
    )
    assert_uncorrelated(
        x[:777],
        [
            x
            for _, x in sorted(
                collect_rows(generation.uniform_features(spark, 777, seed=1))
            )
        ],
    )


def test_parameter_initialization(spark, sample_dir):
    n_runs = read_table(spark, sample_dir, "train_runs").count()
    params_by_name = (
        parameters.init_params(spark, sample_dir).toArrow().to_pandas().groupby("name")
    )
    tensors = {
        name: rows.pivot(index="i", columns="j", values="value").to_numpy()
        for name, rows in params_by_name
    }
    assert {
        name: tensor.shape for name, tensor in tensors.items()
    } == by_hand.SHAPES | {"w": (n_runs, 1), "b": (n_runs, 1)}
    assert not any(tensors[name].any() for name in ("hid_b", "sm_b", "b"))
    assert_uniform((tensors["w"].ravel() + 1) / 2)
    for name, stddev in [("hid_w", 1 / 28), ("sm_w", 1 / 10)]:
        erf_values = np.vectorize(math.erf)(
            tensors[name].ravel() / stddev / math.sqrt(2)
        )
        assert_uniform((erf_values / math.erf(math.sqrt(2)) + 1) / 2)


def test_each_epoch_is_an_independent_permutation(spark, data_dir):
    ids = list(by_hand.load_labelled_images(data_dir))
    rows = sorted(collect_rows(images.epoch_batches(spark, data_dir)))
    n = len(ids)
    assert [row[:2] for row in rows] == [
        (epoch, image_id) for epoch in range(3) for image_id in ids
    ]
    assert all(
        batch == (epoch * n + position) // 100 and worker == batch % 2
        for epoch, _, position, batch, worker in rows
    )
    permutations = [range(n)]
    for epoch in range(3 if n else 0):
        positions = [row[2] for row in rows if row[0] == epoch]
        assert sorted(positions) == list(range(n))
        for previous in permutations:
            assert_uncorrelated(previous, positions)
        permutations.append(positions)


def test_shuffles_and_samples_do_not_depend_on_order_or_partitioning(spark):
    df = spark.range(500).selectExpr("id", "int(id % 3) AS label")
    reordered_df = df.orderBy("id", ascending=False).repartition(3)
    for sampler in (
        lambda df: batching.epoch_batches(
            df, "id", epochs=2, batch_size=7, workers=3, seed=1
        ),
        lambda df: batching.stratified_sample(df, "id", one_in=4, seed=1),
    ):
        assert_same_rows(sampler(reordered_df), collect_rows(sampler(df)))


@pytest.fixture
def sharded(spark):
    return batching.shard_rows(
        spark.range(1000).selectExpr("999 - id AS position", "1000 AS size", "id"), 20
    )


def test_shard_function_receives_rows_in_order(sharded):
    def list_ids(shard, batches):
        return {
            "told": shard,
            "ids": [value for batch in batches for value in batch["id"].to_pylist()],
        }

    expected = [
        (shard, shard, list(range(999 - 50 * shard, 949 - 50 * shard, -1)))
        for shard in range(20)
    ]
    assert_same_rows(
        map_shards(sharded, list_ids, "told int, ids array<bigint>"), expected
    )


def test_shard_function_can_leave_input_unconsumed(sharded):
    statuses = map_shards(
        sharded, lambda shard, batches: {"status": "skipped"}, "status string"
    )
    assert_same_rows(statuses, [(shard, "skipped") for shard in range(20)])


def test_each_shard_runs_in_its_own_task(spark, awkward_dir, session_settings):
    def get_partition_id(shard, batches):
        return {"task": TaskContext.get().partitionId()}

    session_settings({"spark.sql.shuffle.partitions": "2"})
    tasks = examples.map_shards(
        spark, awkward_dir, routine=get_partition_id, schema="task int"
    )
    assert_same_rows(tasks, [(shard, shard) for shard in range(7)])


def test_map_shards_accepts_block_function_and_combiner(spark, awkward_dir):
    def count_rows(shard, batches):
        return {"n": sum(map(len, batches))}

    def combine(shard, batches):
        return {"sizes": [n for batch in batches for n in batch["n"].to_pylist()]}

    block_options = {
        "routine": count_rows,
        "block_schema": "n int",
        "block_rows": 200,
        "combine": combine,
    }
    shards = by_hand.split_into_shards(by_hand.load_valid_points(awkward_dir), 7)
    expected = [
        (shard, [200, 200, len(points) - 400]) for shard, points in shards.items()
    ]
    assert_same_rows(
        examples.map_shards(
            spark, awkward_dir, schema="sizes array<int>", **block_options
        ),
        expected,
    )


def test_fold_shards_carries_state_across_blocks_of_uneven_shards(spark, output_dir):
    def append_ids(shard, state, batches):
        return {
            "ids": (state["ids"] if state else [])
            + [n for batch in batches for n in batch["id"].to_pylist()]
        }

    df = spark.range(700).selectExpr(
        "int(id < 650) AS shard", "id % 650 AS position", "id"
    )
    result = fold_shards(
        with_blocks(df, 300), append_ids, "ids array<bigint>", Saves(spark, output_dir)
    )
    assert_same_rows(result, [(1, list(range(650))), (0, list(range(650, 700)))])
    empty_store = Saves(spark, f"{output_dir}-2")
    assert fold_shards(
        with_blocks(df.limit(0), 300), append_ids, "ids array<bigint>", empty_store
    ).isEmpty()


def test_stateful_fold_resumes_mid_shard_after_task_failure(
    spark, awkward_dir, tmp_path, output_dir
):
    def checksum(xs, initial: int = 0) -> int:
        return functools.reduce(
            lambda acc, x: (31 * acc + int(x * 1000)) % 1_000_003, xs, initial
        )

    def update_checksum(shard, state, batches):
        table = pa.Table.from_batches(batches)
        with open(tmp_path / f"{shard}-{table['block'][0]}.calls", "a") as call_log:
            call_log.write("x")
            if (shard, table["block"][0].as_py(), call_log.tell()) == (3, 2, 1):
                raise ArithmeticError("made-up failure")
        return {
            "total": checksum(table["x"].to_pylist(), state["total"] if state else 0)
        }

    job = functools.partial(
        examples.map_shards, stepper=update_checksum, schema="total int", block_rows=200
    )
    with pytest.raises(Exception, match="made-up failure"):
        job(spark, awkward_dir, output_dir=output_dir)
    shards = by_hand.split_into_shards(by_hand.load_valid_points(awkward_dir), 7)
    expected = [(shard, checksum(points[:, 0])) for shard, points in shards.items()]
    assert_same_rows(job(spark, awkward_dir, output_dir=output_dir), expected)
    assert [path.read_text() for path in sorted(tmp_path.glob("3-*.calls"))] == [
        "x",
        "x",
        "xx",
    ]


def test_shard_function_error_propagates_to_caller(spark, awkward_dir):
    def fail(shard, batches):
        raise ArithmeticError("made-up failure")

    with pytest.raises(PythonException, match="ArithmeticError: made-up failure"):
        examples.map_shards(spark, awkward_dir, routine=fail).collect()
