"""Convert networks to and from parameter tables (``name, i, j, step, value, m, v``) and checkpoints."""

import warnings
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, collect_set, expr, lit, posexplode

from emberfit.network import Layout, Network
from emberfit.sources.saves import Content, Saves
from emberfit.sources.tables import read_table

PARAMETER_KEY = ["name", "i", "j"]
STATE_COLUMNS = ["value", "m", "v"]


class ShapeMismatch(ValueError):
    """Raised when stored parameters do not match the network layout."""


def parameter_key_columns(layout: Layout, index: str) -> list[Column]:
    """Return the ``name, i, j`` columns for an index into the flattened parameter vector."""

    def build_case_expr(template: str) -> str:
        cases = (
            f"WHEN {index} < {tensor.stop} THEN {template.format(**tensor._asdict())}"
            for tensor in layout.tensors
        )
        return f"CASE {' '.join(cases)} END"

    return [
        expr(build_case_expr("'{name}'")).alias("name"),
        expr(build_case_expr(f"int(({index} - {{start}}) div {{columns}})")).alias("i"),
        expr(build_case_expr(f"int(({index} - {{start}}) % {{columns}})")).alias("j"),
    ]


def network_to_df(spark: SparkSession, network: Network) -> DataFrame:
    """Convert a network to a parameter table, preserving its float or double precision."""
    vectors_df = spark.createDataFrame(
        pa.table({name: [vector] for name, vector in zip(STATE_COLUMNS, network.state)})
    )
    return vectors_df.select(posexplode(arrays_zip(*STATE_COLUMNS))).select(
        *parameter_key_columns(network.layout, "pos"),
        lit(network.step).cast("bigint").alias("step"),
        "col.*",
    )


def _collect_network(
    params_df: DataFrame, layout: Layout, step: int, whole: bool = False
) -> Network:
    # Collecting one row more than the layout size is enough to detect an oversized table.
    table = (
        params_df.select(*PARAMETER_KEY, *STATE_COLUMNS)
        .coalesce(1)
        .limit(layout.size + 1)
        .toArrow()
    )
    if len(table) > layout.size or (whole and len(table) < layout.size):
        raise ShapeMismatch(
            f"step {step} does not hold the {layout.size} parameters of {layout}"
        )
    return assemble_network(table, layout, step)


def assemble_network(table: pa.Table, layout: Layout, step: int) -> Network:
    """Build a double-precision network from one step's parameter rows. Missing parameters default to 0."""
    i = table["i"].to_numpy()
    j = table["j"].to_numpy()
    flat_indices = np.full(len(table), -1)
    for tensor in layout.tensors:
        name_mask = pc.equal(table["name"], tensor.name).to_numpy()
        valid_mask = (
            name_mask & (i >= 0) & (i < tensor.rows) & (j >= 0) & (j < tensor.columns)
        )
        flat_indices[valid_mask] = (
            tensor.start + i[valid_mask] * tensor.columns + j[valid_mask]
        )
    if (flat_indices < 0).any():
        invalid_key = (
            table.select(PARAMETER_KEY).slice(flat_indices.argmin(), 1).to_pylist()[0]
        )
        raise ShapeMismatch(
            f"step {step} holds {invalid_key}, which is no parameter of {layout}"
        )
    state = np.zeros((len(STATE_COLUMNS), layout.size))
    state[:, flat_indices] = [table[name].to_numpy() for name in STATE_COLUMNS]
    return Network(layout, state, step)


@dataclass(frozen=True)
class Snapshots:
    """A parameter table with snapshots of one network at one or more steps."""

    params: DataFrame
    layout: Layout = Layout()

    @cached_property
    def steps(self) -> list[int]:
        """The distinct steps, in ascending order."""
        steps = sorted(self.params.agg(collect_set("step")).first()[0])
        if not steps:
            warnings.warn(
                "the parameter table is empty, so every parameter counts as 0",
                stacklevel=2,
            )
        return steps

    @property
    def latest(self) -> int:
        """The highest step, or 0 for an empty table."""
        return max(self.steps, default=0)

    def entries(self, step: int) -> DataFrame:
        """Return the parameter rows for ``step``."""
        return self.params.filter(col("step") == step)

    def network(self, step: int | None = None) -> Network:
        """Load the network at ``step``, defaulting to the latest."""
        step = self.latest if step is None else step
        return _collect_network(self.entries(step), self.layout, step)


def read_snapshots(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> Snapshots:
    """Read snapshots from the checkpoints in ``model_dir`` if given, otherwise from ``classifier_params``."""
    if model_dir is None:
        return Snapshots(read_table(spark, data_dir, "classifier_params"))
    checkpoints = Saves(spark, model_dir)
    latest_df = checkpoints.read_latest("params")
    n_inputs, n_hidden = (
        latest_df.filter("name = 'hid_w'")
        .selectExpr("max(i) + 1", "max(j) + 1")
        .first()
    )
    return Snapshots(
        checkpoints.read("params", latest_df.schema), Layout(n_inputs, n_hidden)
    )


def save_network(checkpoints: Saves, network: Network, **extra_tables: Content) -> None:
    """Save parameters, optimizer state and step, along with any extra tables, as one checkpoint."""
    checkpoints.commit(
        network.step, params=network_to_df(checkpoints.spark, network), **extra_tables
    )


def restore_network(checkpoints: Saves, layout: Layout) -> Network | None:
    """Restore the latest committed checkpoint and validate its shapes. Return None if there is no checkpoint."""
    if checkpoints.latest is None:
        return None
    params_df = checkpoints.read_latest("params")
    return _collect_network(params_df, layout, params_df.first()["step"], whole=True)
