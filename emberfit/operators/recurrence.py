"""Long affine recurrences, evaluated with a parallel prefix scan (Blelloch, 1990).

A sequence consists of the rows with the same ``keys``, ordered by ``index``. Each row holds an affine map in its
``move`` column. Adjacent maps are composed in blocks, recursively (up-sweep); start points are then
propagated back down (down-sweep). No task ever groups more than ``FAN_IN`` rows of a sequence together, and three
levels cover sixteen million steps.

Indexes are unique within a sequence and lie in ``[0, length)``. They may have gaps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    collect_list,
    explode,
    inline,
    sort_array,
    struct,
)

from emberfit.functions.affine import compose_maps, path
from emberfit.functions.numeric import integer_divide

FAN_IN = 256


def _group_into_blocks(steps: DataFrame, keys: Sequence[str], index: str) -> DataFrame:
    value_columns = [column for column in steps.columns if column not in (*keys, index)]
    sorted_steps = sort_array(collect_list(struct(index, *value_columns)))
    return steps.groupBy(*keys, integer_divide(index, FAN_IN).alias(index)).agg(
        sorted_steps.alias("steps")
    )


def _compose_block_transforms(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("move", compose_maps("steps.move")).drop("steps")


def compose_transforms(
    steps: DataFrame, keys: Sequence[str], index: str, length: int
) -> DataFrame:
    """Return one row per sequence, with its keys and the composition of all its steps as ``move``."""
    transforms = _compose_block_transforms(
        _group_into_blocks(steps.select(*keys, index, "move"), keys, index)
    )
    if length <= FAN_IN:
        return transforms.drop(index)
    return compose_transforms(transforms, keys, index, -(-length // FAN_IN))


def with_start_points(
    steps: DataFrame, keys: Sequence[str], index: str, length: int, origin: Column
) -> DataFrame:
    """Add ``start``: the result of applying the sequence's preceding steps to ``origin`` (an exclusive scan).

    ``origin`` is a point that may depend on the keys.
    """
    blocks = _group_into_blocks(steps, keys, index)
    if length <= FAN_IN:
        blocks = blocks.withColumn("start", origin)
    else:
        block_starts = with_start_points(
            _compose_block_transforms(blocks), keys, index, -(-length // FAN_IN), origin
        )
        join_key = struct(*keys, index).alias("address")
        blocks = blocks.select("*", join_key).join(
            block_starts.select(join_key, "start"), "address"
        )
    # Use a generator expression so Spark does not re-extract ``steps.move`` for every element of the path.
    blocks = blocks.withColumn("moves", explode(array("steps.move")))
    steps_with_starts = arrays_zip("steps", path("start", "moves").alias("start"))
    return blocks.select(*keys, inline(steps_with_starts)).select(
        *keys, "steps.*", "start"
    )
