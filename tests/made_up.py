"""Synthetic test data. All rows, log lines and corrupt files here are generated for the tests."""

import gzip
import math
import struct
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from emberfit.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
NULL_AND_NON_FINITE = [None, NAN, INF, -INF]

# Read as a local time in New York, this falls just before the hour that daylight saving skips.
START = datetime(2025, 3, 9, 1, 58, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<smallint>": pa.list_(pa.int16()),
    "array<float>": pa.list_(pa.float32()),
}


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=float(seconds))


def write_data_folder(folder: Path, **tables: list[tuple]) -> str:
    """Write each table's rows to a Parquet file in `folder` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        fields = [field.split() for field in SCHEMAS[name].split(", ")]
        columns = {
            column: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
            for index, (column, data_type) in enumerate(fields)
        }
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def encode_image_file(
    pixels: np.ndarray, magic: int = 2051, side: int = 28, count: int | None = None
) -> bytes:
    header = struct.pack(
        ">4I", magic, len(pixels) if count is None else count, side, side
    )
    return header + pixels.astype(np.uint8).tobytes()


def encode_label_file(labels, magic: int = 2049) -> bytes:
    return struct.pack(">2I", magic, len(labels)) + bytes(list(labels))


def write_hidden_files(folder: Path) -> str:
    """Write hidden files that Spark's file listing skips: a valid pair, an empty image file and an unrelated file."""
    contents = {
        "_b-images.idx": encode_image_file(np.ones((1, 784))),
        "_b-labels.idx": encode_label_file([4]),
    }
    for path, content in (contents | {".c/d-images.idx": b"", ".e": b"stray"}).items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def _shuffle_with_duplicates(rng, rows: list[tuple]) -> list[tuple]:
    """Return the rows shuffled, with duplicates and one hot row that makes up a third of the table."""
    rows = rows + rows[::7]
    rows += [rows[len(rows) // 3]] * (len(rows) // 2)
    return [rows[index] for index in rng.permutation(len(rows))]


def _make_ids(rng, n: int) -> list[int]:
    """Generate unique IDs: the int64 bounds, a consecutive range that collides as doubles, and random values."""
    random_ids = rng.integers(-(2**62), 2**61, n - n // 3 - 2).tolist()
    ids = [-(2**63), 2**63 - 1, *range(2**62, 2**62 + n // 3), *random_ids]
    return [ids[index] for index in rng.permutation(n)]


def _make_xy_examples(rng) -> list[tuple]:
    points = []
    for dataset, size in {7: 1530, None: 240, -3: 1, 2**40: 99, 5: 100, 6: 799}.items():
        weight, bias = rng.uniform(-1, 1, 2)
        points += [
            (dataset, x, weight * x + bias + rng.normal(0, 0.05))
            for x in rng.random(size)
        ]
    points += [(8, 0.3, y) for y in rng.normal(2, 0.1, 210)]
    points += [(7, 3.0, -40.0), (7, -0.0, 0.0), (9, None, NAN)]
    points += [
        (dataset, invalid, 1.0)
        for invalid in NULL_AND_NON_FINITE
        for dataset in (7, None, 9)
    ]
    points += [(7, 0.5, invalid) for invalid in NULL_AND_NON_FINITE]
    return _shuffle_with_duplicates(
        rng,
        [
            (row_id, *point)
            for row_id, point in zip(_make_ids(rng, len(points)), points)
        ],
    )


def _make_feed_examples(rng) -> list[tuple]:
    rows = []
    for run, batch_numbers in {1: range(106), 2: [0, 5, 2**40], -9: [3]}.items():
        for index, batch in enumerate(batch_numbers):
            for slot in range(-1, 101):
                x = rng.random()
                y = 0.1 * x + 0.3 + rng.normal(0, 0.01)
                if run == 1 and slot == 50:
                    x, y = {2: (NAN, y), 4: (x, None), 9: (x, INF)}.get(batch, (x, y))
                if (run, batch, slot) not in [(1, 7, 99), (-9, 3, 0)]:
                    event_time = index * 200 + run
                    rows.append(
                        (
                            run,
                            batch,
                            slot,
                            index % 3,
                            x,
                            y,
                            timestamp_at(event_time),
                            timestamp_at(event_time + rng.random() * 9e4),
                        )
                    )
    return _shuffle_with_duplicates(rng, rows)


def _make_digit_images(rng) -> list[tuple]:
    def make_sparse_pixels() -> list[int]:
        return (rng.integers(0, 256, 784) * (rng.random(784) < 0.2)).tolist()

    base_pixels = make_sparse_pixels()
    images = [(make_sparse_pixels(), int(label)) for label in rng.integers(0, 9, 150)]
    images += [([0] * 784, 3), ([255] * 784, 4), (base_pixels, 1), (base_pixels, 1)]
    images += [(make_sparse_pixels(), label) for label in (None, -1, 10, 2**31 - 2)]
    invalid_pixels = [
        None,
        [],
        base_pixels[:783],
        [*base_pixels, 0],
        [None] * 784,
        *([*base_pixels[1:], invalid] for invalid in (None, -1, 256)),
    ]
    images += [(pixels, label) for pixels in invalid_pixels for label in (2, None)]
    rows = [
        (
            image_id,
            [None, 1, 1, 2**50][n % 4],
            pixels,
            label,
            timestamp_at(n * 1500) if n % 11 else None,
        )
        for n, (image_id, (pixels, label)) in enumerate(
            zip(_make_ids(rng, len(images)), images)
        )
    ]
    return _shuffle_with_duplicates(rng, rows)


def _make_idx_files(rng) -> list[tuple]:
    def make_images(n: int, **header) -> bytes:
        return encode_image_file(rng.integers(0, 256, (n, 784)), **header)

    def make_labels(n: int) -> bytes:
        return encode_label_file(rng.choice([*range(10), 255], n))

    compressed = gzip.compress(make_images(3))
    uncompressed = make_images(2)
    pairs = {
        "plain": (make_images(5), make_labels(5)),
        "dépôt/east wing/long": (gzip.compress(make_images(2100)), make_labels(2100)),
        "Zulu": (make_images(14), gzip.compress(make_labels(14))),
        "": (make_images(1), make_labels(1)),
        "twice-images.idx": (make_images(2), make_labels(2)),
        "two members": (
            gzip.compress(uncompressed[:900]) + gzip.compress(uncompressed[900:]),
            make_labels(2),
        ),
        "no records": (make_images(0), make_labels(0)),
        "unequal": (make_images(1030), make_labels(3)),
        "null": (None, make_labels(2)),
        "empty": (make_images(2), b""),
        "cut gzip": (compressed[:-5], make_labels(3)),
        "bad checksum": (compressed[:-8] + bytes(8), make_labels(3)),
        "gzip then junk": (compressed + b"junk", make_labels(3)),
        "cut": (make_images(2)[:-1], make_labels(2)),
        "overlong": (make_images(2), make_labels(2) + b"\0"),
        "swapped": (make_labels(20), make_images(20)),
        "other size": (make_images(2, side=14), make_labels(2)),
        "boastful": (make_images(1, count=2**32 - 1), make_labels(1)),
    }
    contents = {
        f"{stem}-{file_type}.idx": content
        for stem, pair in pairs.items()
        for file_type, content in zip(("images", "labels"), pair)
    }
    contents |= {
        name: make_images(5)
        for name in ("alone-images.idx", "plain", "plain-IMAGES.idx", "a-images.idx\n")
    }
    paths = list(contents)
    return [
        (paths[index], timestamp_at(rng.random() * 9e5), contents[paths[index]])
        for index in rng.permutation(len(paths))
    ]


def _make_classifier_params(rng) -> list[tuple]:
    """Generate two sparse snapshots; the later one has weights large enough to trigger loss clipping."""
    shapes = {
        "hid_w": (784, 100, 0.05),
        "hid_b": (1, 100, 0.8),
        "sm_w": (100, 10, 0.8),
        "sm_b": (1, 10, 1),
    }
    return [
        (
            step,
            name,
            i,
            j,
            rng.normal(0, scale),
            rng.normal(0, 0.1),
            rng.random() * (j % 2),
        )
        for step, scale in [(0, 0.2), (41, 1.2)]
        for name, (rows, columns, density) in shapes.items()
        for i, j in np.argwhere(rng.random((rows, columns)) < density).tolist()
        if j != 13
    ]


def _make_gradient_pushes(rng) -> list[tuple]:
    rows = []
    for n, push_id in enumerate(_make_ids(rng, 600)):
        param_keys = [("sm_b", 0, 0), ("sm_w", n % 100, n % 7), ("hid_w", n, n % 100)]
        param_keys += [
            [("SM_B", 0, 0), ("sm_b", 0, 10), ("aux", 0, 0), ("sm_b", -1, 0)][n % 4]
        ]
        for index, param_key in enumerate(param_keys):
            grad = (
                [*NULL_AND_NON_FINITE, 0.0, 1e-30][n % 6]
                if n % 25 == 0
                else rng.normal()
            )
            # A third of the pushes share a timestamp, and a few are split across two timestamps.
            time = 0 if n % 3 == 0 else n + (index % 2 if n % 50 == 1 else 0)
            rows.append((push_id, n % 8, timestamp_at(time), *param_key, grad))
    return _shuffle_with_duplicates(rng, rows)


def _make_train_runs() -> list[tuple]:
    run_configs = [
        (1, "linear", 7, 4, None, None, None, None),
        (2, "linear", 7, 2, 1.5, 100, None, 900),
        (3, "linear", 8, 1, 0.3, 100, None, 5000),
        (4, "linear", None, 2, 0.1, 100, None, 30),
        (5, "linear", 9, 2, 0.1, 100, None, 700),
        (6, "online", -3, 3, 0.0, None, None, None),
        (7, "Classifier", 6, 2, 0.03, 50, 25, None),
        (8, "classifier", None, 2, None, None, None, None),
        (9, "classifier", 5, 16, 0.001, 500, 200, 20),
        (10, "linear", 2**40, 1, 0.9, 100, None, 45),
        (2**62, "online", 404, 1, None, None, None, 0),
    ]
    return [(*config, timestamp_at(-n)) for n, config in enumerate(run_configs)]


def _make_linear_checkpoints(rng) -> list[tuple]:
    checkpoints = [
        (run, step, *rng.normal(0.5, 0.3, 2), True, timestamp_at(step // 20))
        for run in [*range(1, 11), 77, 2**62]
        for step in ([*range(0, 900, 10), 890] if run == 1 else [10, 20, 20])
    ]
    checkpoints += [
        (1, 1000, 0.1, 0.1, flag, timestamp_at(999)) for flag in (False, None)
    ]
    checkpoints += [
        (2, 800, *params, True, timestamp_at(999))
        for invalid in NULL_AND_NON_FINITE
        for params in [(invalid, 0.1), (0.1, invalid)]
    ]
    checkpoints += [
        (7, 5, 3e35, -1e30, True, timestamp_at(0)),
        (11, 5, 0.1, 0.1, False, timestamp_at(0)),
    ]
    return _shuffle_with_duplicates(
        rng,
        [
            (key, *checkpoint)
            for key, checkpoint in zip(_make_ids(rng, len(checkpoints)), checkpoints)
        ],
    )


def _make_step_trace(rng) -> list[tuple]:
    format_edge_cases = [
        -0.0,
        -1e-9,
        1 / 128,
        3 / 128,
        0.9999995,
        1e12,
        123456789e9,
        -3.4e38,
        2.0**100,
        *NULL_AND_NON_FINITE,
    ]
    records = {}
    for run, workers, n_steps in [
        (1, 4, 6000),
        (2, 2, 300),
        (3, 1, 60),
        (4, 2, 40),
        (8, 2, 19),
        (77, 1, 1),
    ]:
        time, step = 0.0, -1
        for n in range(n_steps):
            worker = int(rng.integers(workers))
            time += rng.choice([0, 0.25, 0.25, rng.random() * 3, 400 * (n % 500 == 0)])
            step = max(step + int(rng.choice([1, 0, -30], p=[0.93, 0.06, 0.01])), 0)
            values = [0.98 ** min(n, 300) + rng.random() / 20, *rng.normal(size=2)]
            if run == 2 and n > 150:
                values = [
                    format_edge_cases[(n + offset) % len(format_edge_cases)]
                    for offset in (0, 1, 3)
                ]
            if run == 8:
                values = [NAN if n == 17 else None, None, None]
            records[run, worker, timestamp_at(time)] = (step, *values)
    return _shuffle_with_duplicates(
        rng, [(*key, *values) for key, values in records.items()]
    )


def _make_log_lines(rng) -> list[tuple]:
    online_line = "step: 7, weight: -0.250000, biase: 0.500000, loss: 0.031000"
    result_prefix = "After 50 training step(s), validation cross entropy = "
    edge_case_lines = [
        online_line,
        f" \t{online_line}\r\n",
        f"{online_line}\u2028",
        f"\u00a0{online_line}",
        online_line + online_line,
        online_line[:-1],
        online_line.upper(),
        online_line.replace("7", "７"),
        online_line.replace("7", "9" * 18),
        online_line.replace("7", "9" * 19),
        online_line.replace("0.031000", "0,031000"),
        "step: 007, weight: nan, biase: -inf, loss: inf",
        "step: 1, weight: -nan, biase: -0.000000, loss: 1.000000",
        f"step: 1, weight: {'9' * 60}.000000, biase: -0.000000, loss: 1.000000",
        *(
            f"{timestamp} trainer;ü$1.py[line:52] INFO task: 1, {online_line}"
            for timestamp in [
                "Sun, 09 Mar 2025 02:30:00",
                "Mon, 29 Feb 2024 23:59:59",
                "Sat, 29 Feb 2025 09:05:00",
                "Sat, 01 Mar 2025 24:00:00",
                "Sat, 01 Mar 2025 09:05:60",
                "Sat, 01 MAR 2025 09:05:00",
                "Sam, 01 Mar 2025 09:05:00",
                "Sat, 1 Mar 2025 09:05:00",
            ]
        ),
        "1740819900.250001: Worker 1: training step 4 done (global step:7)",
        "174081990.250000: Worker 1: training step 4 done (global step:7)",
        None,
        "",
        " " * 70_000 + "dump",
    ]
    logs = {
        (1, 0): edge_case_lines,
        (7, 0): [
            result_prefix + "1",
            result_prefix + "4321.5\n",
            result_prefix + "nan",
            "Training elapsed time:41.500000 s",
        ],
        (7, 1): [result_prefix + "1.5e+02", "Training elapsed time:50.000000 s"],
        (8, 0): [
            result_prefix + "4321.50",
            result_prefix + "1e5",
            result_prefix + "-3",
            "Training elapsed time:0.000000 s",
        ],
        (9, 3): [
            result_prefix + "5e+04",
            result_prefix + "2.",
            "Training elapsed time:2.5 s",
        ],
        (2, 0): [result_prefix + "inf"],
        (77, 0): [result_prefix + "0.5"],
    }
    rows = [
        (*log_key, n + 1, line)
        for log_key, lines in logs.items()
        for n, line in enumerate(lines)
    ]
    return _shuffle_with_duplicates(rng, rows)


def _make_embeddings(rng) -> list[tuple]:
    vectors = [
        (rng.uniform(-1, 1, 64).tolist(), int(label))
        for label in rng.integers(0, 10, 60)
    ]
    valid_vector = vectors[0][0]
    vectors += [(valid_vector, label) for label in (5, None, 10, -1)]
    vectors += [
        (edge_case, 1)
        for edge_case in (
            None,
            [],
            [-0.0],
            [1000.0, 1000.0],
            [3e38, -3e38],
            [*valid_vector, 0.5],
        )
    ]
    vectors += [([*valid_vector[1:], invalid], 1) for invalid in NULL_AND_NON_FINITE]
    return [
        (key, *vector) for key, vector in zip(_make_ids(rng, len(vectors)), vectors)
    ]


@cache
def awkward_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(5)
    return {
        "xy_examples": _make_xy_examples(rng),
        "feed_examples": _make_feed_examples(rng),
        "digit_images": _make_digit_images(rng),
        "idx_files": _make_idx_files(rng),
        "classifier_params": _make_classifier_params(rng),
        "gradient_pushes": _make_gradient_pushes(rng),
        "train_runs": _make_train_runs(),
        "linear_checkpoints": _make_linear_checkpoints(rng),
        "step_trace": _make_step_trace(rng),
        "log_lines": _make_log_lines(rng),
        "embeddings": _make_embeddings(rng),
    }
