"""Naive reference implementations that work one step and one row at a time and share no code with the library."""

import gzip
import math
import struct
import zlib

import numpy as np

from tests.comparing import query_rows

INITIAL_PARAMS = (0.5, 0.0)
SHAPES = {"hid_w": (784, 100), "hid_b": (1, 100), "sm_w": (100, 10), "sm_b": (1, 10)}


def load_valid_points(data_dir: str, condition: str = "true") -> np.ndarray:
    """Load the distinct valid examples as (x, y) rows, ordered by ID."""
    rows = query_rows(
        data_dir,
        f"SELECT DISTINCT x, y, row_id FROM xy_examples WHERE isfinite(x) AND isfinite(y) AND {condition} "
        "ORDER BY row_id",
    )
    return np.array([row[:2] for row in rows]).reshape(-1, 2)


def split_into_shards(points: np.ndarray, n_workers: int) -> dict[int, np.ndarray]:
    shard_ids = np.arange(len(points)) * n_workers // max(len(points), 1)
    return {
        int(shard_id): points[shard_ids == shard_id]
        for shard_id in np.unique(shard_ids)
    }


def split_into_batches(points: np.ndarray, batch_size: int = 100) -> list[np.ndarray]:
    return [
        points[start : start + batch_size]
        for start in range(0, len(points) - batch_size + 1, batch_size)
    ]


def linear_loss_and_gradient(line, points: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean squared error and its gradient."""
    x, y = points.T
    error = line[0] * x + line[1] - y
    return float(error @ error) / len(x), np.array([error @ x, error.sum()]) * 2 / len(
        x
    )


def run_gradient_descent(
    batches, rate: float = 0.1, line=INITIAL_PARAMS
) -> list[tuple[float, float, float]]:
    """Take one step per batch and return each step's pre-update loss and post-update weight and bias."""
    history = []
    with np.errstate(all="ignore"):
        for batch in batches:
            loss, gradient = linear_loss_and_gradient(line, batch)
            line = line - rate * gradient
            history.append((loss, *line.tolist()))
    return history


def train_linear_models(
    batches_per_model: list[list[np.ndarray]], learning_rates: list[float], n_steps: int
) -> np.ndarray:
    """Train several linear models, each cycling through its own batches. Return (weight, bias) by model and step."""
    batch_counts = np.array([len(batches) for batches in batches_per_model])
    all_x, all_y = np.moveaxis(np.concatenate(batches_per_model), -1, 0).copy()
    weight, bias = (np.full((len(batch_counts), 1), value) for value in INITIAL_PARAMS)
    step_scale = 2 * np.reshape(learning_rates, (-1, 1)) / all_x.shape[1]
    history = []
    with np.errstate(all="ignore"):
        for batch_indices in (
            batch_counts.cumsum()
            - batch_counts
            + np.arange(n_steps)[:, None] % batch_counts
        ):
            x = all_x[batch_indices]
            error = weight * x + bias - all_y[batch_indices]
            weight = weight - step_scale * (error * x).sum(axis=1, keepdims=True)
            bias = bias - step_scale * error.sum(axis=1, keepdims=True)
            history.append((weight, bias))
    return np.array(history)[..., 0].transpose(2, 0, 1)


def load_latest_network(
    data_dir: str, condition: str = "true"
) -> tuple[int, dict[str, np.ndarray]]:
    """Return the latest step and, per tensor, its values and Adam moments m and v stacked along the first axis."""
    rows = query_rows(
        data_dir,
        f"SELECT * FROM classifier_params WHERE {condition} QUALIFY step = max(step) OVER ()",
    )
    tensors = {name: np.zeros((3, *shape)) for name, shape in SHAPES.items()}
    for _, name, i, j, *param_state in rows:
        tensors[name][:, i, j] = param_state
    return rows[0][0], tensors


def load_labelled_images(data_dir: str) -> dict[int, tuple[np.ndarray, int]]:
    """Load the normalized pixels and label of each readable, labelled image, ordered by ID."""
    return {
        image_id: (np.array(pixels) / 255, label)
        for image_id, pixels, label in query_rows(
            data_dir, "SELECT image_id, pixels, label FROM digit_images ORDER BY 1"
        )
        if label in range(10)
        and len(pixels or []) == 784
        and set(pixels) <= set(range(256))
    }


def network_gradient(tensors: dict[str, np.ndarray], images) -> dict[str, np.ndarray]:
    hid_w, hid_b, sm_w, sm_b = (tensors[name][0] for name in SHAPES)
    gradient = {name: np.zeros(shape) for name, shape in SHAPES.items()}
    for x, label in images:
        z = x @ hid_w + hid_b[0]
        logits = np.maximum(z, 0) @ sm_w + sm_b[0]
        probs = np.exp(logits - np.logaddexp.reduce(logits))
        if probs[label] >= 1e-10:
            grad_logits = probs - np.eye(10)[label]
            grad_z = np.where(z > 0, sm_w @ grad_logits, 0)
            gradient["sm_b"] += grad_logits
            gradient["sm_w"] += np.outer(np.maximum(z, 0), grad_logits)
            gradient["hid_b"] += grad_z
            gradient["hid_w"] += np.outer(x, grad_z)
    return gradient


def apply_adam_update(value, m, v, gradient, t: int, rate: float = 0.01) -> tuple:
    m = 0.9 * m + 0.1 * gradient
    v = 0.999 * v + 0.001 * gradient**2
    return (
        value - rate * math.sqrt(1 - 0.999**t) / (1 - 0.9**t) * m / (v**0.5 + 1e-8),
        m,
        v,
    )


def _parse_idx_file(path: str, content: bytes | None) -> str | tuple[int, bytes]:
    """Return an IDX file's record count and payload, or an error status if the file itself is invalid."""
    if not path.endswith(("-images.idx", "-labels.idx")):
        return "other_name"
    try:
        content = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    except (TypeError, OSError, EOFError, zlib.error):
        return "unreadable"
    n_records = int.from_bytes(content[4:8])
    is_image_file = path.endswith("-images.idx")
    header = (
        struct.pack(">4I", 2051, n_records, 28, 28)
        if is_image_file
        else struct.pack(">2I", 2049, n_records)
    )
    if not content.startswith(header):
        return "bad_header"
    payload = content[len(header) :]
    return (
        (n_records, payload)
        if len(payload) == n_records * (784 if is_image_file else 1)
        else "bad_length"
    )


def read_idx_files(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Return file statuses as (file_path, status, n_records) and decoded records as (stem, record, label, pixels)."""
    files = query_rows(data_dir, "SELECT file_path, content FROM idx_files")
    parsed_by_path = {path: _parse_idx_file(path, content) for path, content in files}
    statuses, records = [], []
    for path, parsed in parsed_by_path.items():
        if isinstance(parsed, str):
            statuses.append((path, parsed, None))
            continue
        stem, is_image_file = path[:-11], path.endswith("-images.idx")
        counterpart = parsed_by_path.get(
            stem + ("-labels.idx" if is_image_file else "-images.idx"), "absent"
        )
        status = (
            "no_partner"
            if isinstance(counterpart, str)
            else "ok" if counterpart[0] == parsed[0] else "count_mismatch"
        )
        statuses.append((path, status, parsed[0]))
        if status == "ok" and is_image_file:
            records += [
                (stem, k, label, list(parsed[1][k * 784 : (k + 1) * 784]))
                for k, label in enumerate(counterpart[1])
            ]
    return statuses, records
