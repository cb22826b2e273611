"""Declared schemas for the input tables, and helpers for reading and writing Parquet tables."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberfit.workspace import run_concurrently, new_scratch_path

SCHEMAS = {
    "xy_examples": "row_id bigint, dataset_id bigint, x float, y double",
    "feed_examples": (
        "run_id bigint, batch_no bigint, slot int, worker int, x float, y float, "
        "drawn_at timestamp, arrived_at timestamp"
    ),
    "digit_images": (
        "image_id bigint, writer_id bigint, pixels array<smallint>, label int, scanned_at timestamp"
    ),
    "idx_files": "file_path string, modified_at timestamp, content binary",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "classifier_params": "step bigint, name string, i int, j int, value float, m float, v float",
    "gradient_pushes": (
        "push_id bigint, worker int, pushed_at timestamp, name string, i int, j int, grad float"
    ),
    "train_runs": (
        "run_id bigint, kind string, dataset_id bigint, workers int, learning_rate double, "
        "batch_size int, hidden_units int, last_step bigint, submitted_at timestamp"
    ),
    "linear_checkpoints": (
        "checkpoint_id bigint, run_id bigint, step bigint, weight float, bias float, "
        "is_committed boolean, saved_at timestamp"
    ),
    "step_trace": (
        "run_id bigint, worker int, ts timestamp, global_step bigint, loss float, weight float, bias float"
    ),
    "log_lines": "run_id bigint, worker int, line_no bigint, line string",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``. It may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but validate the schema first. A missing column would otherwise be read as all nulls."""
    require_columns(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name])
    return read_table(spark, data_dir, name)


def require_columns(rows: DataFrame, schema: str) -> None:
    """Raise ``SchemaMismatch`` unless ``rows`` has every column of ``schema`` with exactly the declared type."""
    actual_types = dict(rows.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(schema)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatch("; ".join(errors))


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: int
) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the path already exists."""
    rows.write.options(**options).parquet(
        path, mode="errorifexists", partitionBy=list(partition_by)
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_tables(folder: str, **tables: DataFrame) -> list[DataFrame]:
    """Write tables concurrently, each to a subfolder named after its keyword, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        *[partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()],
    )


def write_partitioned_by_table(
    rows: DataFrame, folder: str, table_name: Column
) -> DataFrame:
    """In a single pass, write each row to the partition ``folder/table=NAME`` given by ``table_name``."""
    return write_table(
        rows.withColumn("table", table_name), folder, partition_by=["table"]
    )


def stage_table(
    rows: DataFrame, partition_by: Sequence[str] = (), **options: int
) -> DataFrame:
    """Truncate lineage by staging a table in the shared folder. Unlike a checkpoint, it supports pruned reads."""
    return write_table(
        rows, new_scratch_path(rows.sparkSession, "staged"), partition_by, **options
    )


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as settings. Using Arrow avoids a Python task."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return literal_table(spark, [], schema)
