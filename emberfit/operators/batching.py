"""Assign shards, mini-batches, epochs and the validation split. All are columns, not physical partitions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from emberfit.functions.draws import uniform
from emberfit.functions.numeric import array_literal, integer_divide
from emberfit.functions.vectors import is_valid_label
from emberfit.operators.ordering import (
    distinct_in_spans,
    number_rows,
    with_draw_spans,
    with_position,
)
from emberfit.operators.validation import is_usable
from emberfit.settings import VALIDATION_ONE_IN, require_positive
from emberfit.sources.tables import empty_table
from emberfit.workspace import materialize

_SAMPLE_MARGIN = 2


def number_examples(examples: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return distinct valid examples, bucketed into spans, with per-group ``position`` (from 0, by ``row_id``) and ``size``."""
    valid_df = distinct_in_spans(
        examples.select("row_id", *group_cols, "x", "y"), "row_id", group_cols
    ).filter(is_usable())
    return with_position(valid_df, group_cols, ["row_id"], size="size")


def shard_rows(numbered_df: DataFrame, workers: int | str) -> DataFrame:
    """Add ``shard``, splitting rows into contiguous, near-equal ranges. ``position`` and ``size`` become per-shard.

    ``workers`` is the number of shards, or the name of a column that holds it.
    """
    if isinstance(workers, int):
        require_positive(workers=workers)

    def shard_start_sql(shard: str) -> str:
        return f"(({shard}) * size + {workers} - 1) div {workers}"

    return numbered_df.withColumn(
        "shard", expr(f"int(position * {workers} div size)")
    ).withColumns(
        {
            "position": expr(f"position - {shard_start_sql('shard')}"),
            "size": expr(
                f"{shard_start_sql('shard + 1')} - {shard_start_sql('shard')}"
            ),
        }
    )


def sequential_batches(numbered_df: DataFrame, batch_size: int) -> DataFrame:
    """Assign rows to consecutive batches, adding ``batch_id`` and ``slot`` (the row's index within its batch)."""
    require_positive(batch_size=batch_size)
    return numbered_df.selectExpr(
        "*",
        f"position div {batch_size} AS batch_id",
        f"int(position % {batch_size}) AS slot",
    )


def full_batches(numbered_df: DataFrame, batch_size: int) -> DataFrame:
    """Apply ``sequential_batches`` and drop each group's last batch if it is incomplete."""
    return sequential_batches(numbered_df, batch_size).filter(
        f"batch_id < size div {batch_size}"
    )


def pack_columns(batched_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate to one row per batch, collecting ``x`` and ``y`` into the aligned arrays ``xs`` and ``ys``."""
    sorted_examples = sort_array(collect_list(struct("slot", "x", "y")))
    packed_df = batched_df.groupBy(*group_cols, "batch_id").agg(
        sorted_examples.alias("examples")
    )
    return packed_df.selectExpr(
        *group_cols, "batch_id", "examples.x AS xs", "examples.y AS ys"
    )


def epoch_batches(
    rows: DataFrame, key: str, epochs: int, batch_size: int, workers: int, seed: int
) -> DataFrame:
    """Repeat distinct rows once per ``epoch``, with a new random ``position`` in each.

    Batches can cross epoch boundaries and are assigned to workers round-robin.
    """
    require_positive(epochs=epochs, batch_size=batch_size, workers=workers)
    repeated_df = rows.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
    randomized_df = with_draw_spans(
        repeated_df.withColumn("draw", uniform(seed, "epoch", key))
    )
    return (
        with_position(randomized_df, ["epoch"], ["draw", key], size="size")
        .withColumn("batch_id", expr(f"(epoch * size + position) div {batch_size}"))
        .withColumn("worker", expr(f"int(batch_id % {workers})"))
        .select("epoch", *rows.columns, "position", "batch_id", "worker")
    )


class HoldoutSplit:
    """Split distinct rows into 'validation' (the first twelfth by ``order``) and 'train'.

    Only the keys are ranked, so wide rows can then be split without a join or a shuffle.
    """

    def __init__(self, rows: DataFrame, order: Sequence[str]):
        self._order = order
        self._numbered, n_rows = number_rows(rows.select(*order), order)
        self.n_validation = n_rows // VALIDATION_ONE_IN
        self.n_train = n_rows - self.n_validation

    def positions(self) -> DataFrame:
        """Return each key with its ``split`` and its ``position`` within that split."""
        is_validation = f"position < {self.n_validation}"
        return self._numbered.selectExpr(
            *self._order,
            f"if({is_validation}, 'validation', 'train') AS split",
            f"position - if({is_validation}, 0, {self.n_validation}) AS position",
        )

    def split(self) -> Column:
        """Return a column that assigns each row's split by comparing its key with the first training key."""
        if not self.n_validation:
            return lit("train")
        boundary_df = self._numbered.filter(f"position = {self.n_validation}").select(
            *self._order
        )
        (first_train_row,) = boundary_df.collect()
        boundary = [
            lit(first_train_row[field.name]).cast(field.dataType).alias(field.name)
            for field in boundary_df.schema
        ]
        return when(struct(*self._order) < struct(*boundary), "validation").otherwise(
            "train"
        )


def stratified_sample(rows: DataFrame, key: str, one_in: int, seed: int) -> DataFrame:
    """Uniformly sample exactly ceil(n / one_in) of the n distinct keys in each class.

    ``factor`` is the sampling weight: the number of rows with the same ``label`` that a sampled row represents. The keys
    with the lowest random draws are selected. A single scan materializes all keys, but keeps the other columns only for
    twice the target fraction. The input is rescanned only if that yields too few rows, as it can for a small class.
    """
    require_positive(one_in=one_in)
    draw_threshold = _SAMPLE_MARGIN / one_in
    randomized_df = rows.filter(is_valid_label("label")).withColumn(
        "draw", uniform(seed, key)
    )
    masked_cols = {
        name: expr(f"if(draw < {draw_threshold}D, {name}, NULL)")
        for name in set(rows.columns) - {key, "label"}
    }
    deduplicated_df = materialize(
        randomized_df.withColumns(masked_cols).dropDuplicates([key])
    )

    ranked_df = with_position(
        with_draw_spans(deduplicated_df.select("label", "draw", key)),
        ["label"],
        ["draw", key],
        size="size",
    )
    cutoffs_df = materialize(
        ranked_df.filter(f"position = (size - 1) div {one_in}").selectExpr(
            "label",
            f"struct(draw, {key}) AS last_in",
            "size / (position + 1) AS factor",
        )
    )
    candidates_df = (
        deduplicated_df
        if cutoffs_df.filter(col("last_in.draw") >= draw_threshold).isEmpty()
        else randomized_df
    )
    # The cutoffs have one row per class, so they are safe to broadcast.
    sampled_df = candidates_df.join(broadcast(cutoffs_df), "label").filter(
        f"struct(draw, {key}) <= last_in"
    )
    return sampled_df.select(*rows.columns, "factor").dropDuplicates([key])


def step_schedule(
    spark: SparkSession,
    batch_counts: Mapping[int, int],
    last_step: int,
    from_step: int = 0,
) -> DataFrame:
    """Build the training schedule for the steps after ``from_step``: ``global_step, turn, shard, batch_id``.

    ``batch_counts`` maps each non-empty shard to its number of batches. Shards run round-robin in shard order,
    each training on its next batch once per turn and wrapping around after its last batch.
    """
    shards = sorted(batch_counts)
    if not shards:
        return empty_table(
            spark, "global_step bigint, turn bigint, shard int, batch_id bigint"
        )
    shard_index = expr(f"int(id % {len(shards)})")
    turn = integer_divide("id", len(shards))
    return spark.range(from_step, max(from_step, last_step)).select(
        expr("id + 1 AS global_step"),
        turn.alias("turn"),
        array_literal(shards, "int")[shard_index].alias("shard"),
        (
            turn
            % array_literal([batch_counts[shard] for shard in shards], "bigint")[
                shard_index
            ]
        ).alias("batch_id"),
    )
