"""The fill-in-the-middle (FIM) transform for training left-to-right models (Bavarian et al., 2022), and its inverse.

Each text is split into prefix, middle and suffix, and the middle is moved to the end. The work is vectorised per batch:
one scan of the bytes finds the split points. All bytes in a part shift by the same amount, so the cumulative sum of a
difference array, holding the change in shift at each split point, gives every byte's output position. A single scatter
then rearranges the batch, and a gather from the same positions inverts it. No shuffle is needed.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    conv,
    lit,
    sha2,
    substring,
    when,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from emberfit.llm import arrays, corpus

FORMS = ("plain", "psm", "spm")
UNITS = ("token", "character", "line")

_PLAIN, _PSM, _SPM = range(len(FORMS))
_PREFIX, _MIDDLE, _SUFFIX = range(3)

# Output order of the parts, indexed by form.
_PART_ORDER = np.array(
    [
        (_PREFIX, _MIDDLE, _SUFFIX),
        (_PREFIX, _SUFFIX, _MIDDLE),
        (_SUFFIX, _PREFIX, _MIDDLE),
    ]
)

_SLICE_BYTES = 1 << 20
_EXAMPLES_SCHEMA = "doc_id bigint, n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output binary"


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede each part. None may overlap another or itself, or a split could create a false one."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self):
        is_nested = any(
            inner in outer for inner, outer in itertools.permutations(self.by_part, 2)
        )
        suffixes = tuple(
            sentinel[start:]
            for sentinel in self.by_part
            for start in range(1, len(sentinel))
        )
        if is_nested or any(sentinel.startswith(suffixes) for sentinel in self.by_part):
            raise ValueError(
                f"sentinels must be distinct and must not overlap, got {self.by_part}"
            )

    @property
    def by_part(self) -> tuple[str, str, str]:
        """The prefix, middle and suffix sentinels, in that order."""
        return self.prefix, self.middle, self.suffix

    def sizes(self, forms: np.ndarray) -> np.ndarray:
        """Return the byte length of the sentinel before each part, for texts of the given forms."""
        return np.outer(
            forms != _PLAIN, [len(sentinel.encode()) for sentinel in self.by_part]
        )


@dataclass(frozen=True)
class InfillingConfig:
    """Split granularity and sampling rates for the FIM transform.

    Split points fall between units: a 'character', a 'line' including its line feed, or a 'token', which is a run of
    the letters A-Z and a-z or any other single character. ``percent`` of the texts are transformed, and ``spm_percent``
    of those put the suffix first. Change ``seed`` to get different split points, for example in each epoch.
    """

    unit: str = "token"
    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    sentinels: Sentinels = Sentinels()

    def __post_init__(self):
        if self.unit not in UNITS or not (
            0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100
        ):
            raise ValueError(
                f"unit must be one of {UNITS}, and percentages from 0 to 100"
            )


def _unit_starts(
    data: np.ndarray, offsets: np.ndarray, is_continuation: np.ndarray, unit: str
) -> np.ndarray:
    """Return the starting byte offset of every unit, followed by the end offset of the last one."""
    is_start = np.append(~is_continuation, True)
    if unit == "token":
        is_letter = (data | 0x20) - ord("a") < 26
        is_start[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    elif unit == "line":
        is_start[1:] = data == ord("\n")
    is_start[offsets] = True
    return np.flatnonzero(is_start)


def _output_starts(
    sizes: np.ndarray, forms: np.ndarray, sentinels: Sentinels
) -> tuple[np.ndarray, np.ndarray]:
    """Given the part sizes, return each part's start in the output buffer and the offsets of the output rows."""
    order = _PART_ORDER[forms]
    boundaries = arrays.lengths_to_offsets(
        np.take_along_axis(sizes + sentinels.sizes(forms), order, axis=1).ravel()
    )
    ends = np.empty_like(sizes)
    np.put_along_axis(ends, order, boundaries[1:].reshape(sizes.shape), axis=1)
    return ends - sizes, boundaries[:: sizes.shape[1]]


def _output_byte_positions(sizes: np.ndarray, output_starts: np.ndarray) -> np.ndarray:
    """Return the output position of every input byte."""
    part_offsets = arrays.lengths_to_offsets(sizes.ravel())
    shifts = output_starts.ravel() - part_offsets[:-1]
    # Each byte's position is the previous byte's plus one, plus the change in shift at any split points between them.
    differences = np.ones(part_offsets[-1] + 1, np.int64)
    np.add.at(differences, part_offsets[:-1], np.diff(shifts, prepend=1))
    return np.cumsum(differences, out=differences)[:-1]


def _rearrange_batch(batch: pa.RecordBatch, config: InfillingConfig) -> pa.RecordBatch:
    data, offsets = arrays.flat_bytes(batch["text"])
    forms = batch["form"].to_numpy()
    is_continuation = data & 0xC0 == 0x80
    unit_starts = _unit_starts(data, offsets, is_continuation, config.unit)
    first_units = np.searchsorted(unit_starts, offsets)
    n_units = np.diff(first_units)
    split_units = np.sort(
        batch["draws"].flatten().to_numpy().reshape(-1, 2) % (n_units[:, None] + 1)
    )
    part_offsets = np.column_stack(
        [offsets[:-1], unit_starts[first_units[:-1, None] + split_units], offsets[1:]]
    )

    sizes = np.diff(part_offsets)
    starts, output_offsets = _output_starts(sizes, forms, config.sentinels)
    output = np.empty(output_offsets[-1], np.uint8)
    output[_output_byte_positions(sizes, starts)] = data
    for part, sentinel in enumerate(map(str.encode, config.sentinels.by_part)):
        output[starts[forms != _PLAIN, part, None] + np.arange(-len(sentinel), 0)] = (
            list(sentinel)
        )

    char_counts = np.diff(
        part_offsets - np.searchsorted(np.flatnonzero(is_continuation), part_offsets)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_units": n_units,
            "form": pa.array(FORMS).take(forms),
            "prefix_chars": pa.array(char_counts[:, _PREFIX], mask=forms == _PLAIN),
            "middle_chars": pa.array(char_counts[:, _MIDDLE], mask=forms == _PLAIN),
            "output": arrays.binary_column(output, output_offsets),
        }
    )


def _restore_texts(
    outputs: pa.Array, form_names: pa.Array, sentinels: Sentinels
) -> pa.Array:
    form_indices = pc.index_in(form_names, pa.array(FORMS))
    forms = form_indices.fill_null(_PLAIN).to_numpy()
    filled = outputs.fill_null("")
    data, offsets = arrays.flat_bytes(filled)
    sentinel_starts = np.column_stack(
        [pc.find_substring(filled, sentinel) for sentinel in sentinels.by_part]
    ).astype(np.int64)
    sentinel_starts[forms == _PLAIN] = 0

    order = _PART_ORDER[forms]
    ends = np.empty_like(sentinel_starts)
    next_starts = np.column_stack(
        [np.take_along_axis(sentinel_starts, order[:, 1:], axis=1), np.diff(offsets)]
    )
    np.put_along_axis(ends, order, next_starts, axis=1)
    starts = sentinel_starts + sentinels.sizes(forms)
    is_valid = (sentinel_starts.min(axis=1) == 0) & (ends >= starts).all(axis=1)
    is_valid &= pc.and_(form_indices.is_valid(), outputs.is_valid()).to_numpy(False)

    sizes = (ends - starts) * is_valid[:, None]
    restored = data[_output_byte_positions(sizes, offsets[:-1, None] + starts)]
    return pc.if_else(
        is_valid,
        arrays.binary_column(restored, arrays.lengths_to_offsets(sizes.sum(axis=1))),
        None,
    )


def _choose_form(config: InfillingConfig, fim_draw: Column, spm_draw: Column) -> Column:
    is_plain = (col("text") == "") | (fim_draw % 100 >= config.percent)
    for sentinel in config.sentinels.by_part:
        is_plain |= col("text").contains(sentinel)
    return (
        when(is_plain, _PLAIN)
        .when(spm_draw % 100 < config.spm_percent, _SPM)
        .otherwise(_PSM)
    )


def apply_fim(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM per row, returning ``doc_id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    Form 'psm' is prefix, suffix, middle and 'spm' is suffix, prefix, middle. Each part follows its sentinel and may be
    empty. A 'plain' text is unchanged and has null lengths. Texts that are empty or contain a sentinel are always
    plain, and null is treated as empty. The two split points and the form derive from the first four 32-bit words of
    the SHA-256 of 'seed:doc_id', so the output is deterministic across duplicate rows and task retries. A null id is
    hashed as 'seed:'. Long texts are not truncated, and an empty input returns no rows.
    """
    digest = sha2(concat_ws("", lit(f"{config.seed}:"), "doc_id"), 256)
    draws = [
        conv(substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)
    ]
    hashed = corpus.texts(docs).withColumn("digest", digest)
    form = _choose_form(config, *draws[2:])
    with_draws = hashed.select(
        "doc_id", "text", array(*draws[:2]).alias("draws"), form.alias("form")
    )

    def rearrange_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _rearrange_batch(batch, config)
            for batch in arrays.split_batches(batches, limit=_SLICE_BYTES)
        )

    return with_draws.mapInArrow(rearrange_batches, _EXAMPLES_SCHEMA).withColumn(
        "output", col("output").cast("string")
    )


def invert_fim(examples: DataFrame, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """Add or replace ``text`` with each row's original text, reconstructed from ``output`` and ``form`` alone.

    The result is null if either input is null, the form is unknown, or the form's sentinels are missing or out of
    order, as can happen in model-generated output. Other columns pass through unchanged.
    """
    df = examples.drop("text")

    def restore_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "output", _SLICE_BYTES):
            yield batch.append_column(
                "text", _restore_texts(batch["output"], batch["form"], sentinels)
            )

    # Spark resolves the columns it passes to Python by name, which fails for names that contain a dot.
    safe_names = [
        name if name in ("output", "form") else f"_{i}"
        for i, name in enumerate(df.columns)
    ]
    renamed = df.toDF(*safe_names)
    restored = renamed.mapInArrow(
        restore_batches,
        StructType([*renamed.schema, StructField("text", BinaryType())]),
    )
    return restored.withColumn("text", col("text").cast("string")).toDF(
        *df.columns, "text"
    )
