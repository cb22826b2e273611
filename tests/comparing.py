"""Helpers for comparing Spark results with DuckDB results or with expected rows computed by a test."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from emberfit.sources.tables import SCHEMAS


def query_arrow_table(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            if (path := Path(data_dir, f"{table_name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def query_rows(data_dir: str, query: str) -> list[tuple]:
    return collect_rows(query_arrow_table(data_dir, query))


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list | tuple) and expected is not None:
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return False


def _sort_key(row: tuple) -> list[str]:
    """Build a sort key with exact values first, since floating-point rounding could change the row order."""
    exact_values = [
        str(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if value is not None and not isinstance(value, float | list)
    ]
    return [
        *exact_values,
        "",
        *(f"{value:.6g}" for value in row if isinstance(value, float)),
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within an absolute or relative tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {str(actual_row)[:400]}, expected {str(expected_row)[:400]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame, data_dir: str, query: str, tolerance: float = 1e-9
) -> None:
    expected = query_arrow_table(data_dir, query)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, collect_rows(expected), tolerance)


def assert_quantiles_close(
    actual: DataFrame, sorted_values: dict[tuple, list[float]]
) -> None:
    """Assert that ``*key, count, p50, p90, p99`` rows have exact counts and quantiles within 0.5% rank error."""
    rows = collect_rows(actual)
    assert len(rows) == len(sorted_values)
    for *key, n, p50, p90, p99 in rows:
        values = sorted_values[tuple(key)]
        assert n == len(values) and p50 <= p90 <= p99
        for quantile, estimate in [(0.5, p50), (0.9, p90), (0.99, p99)]:
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert (
                values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9
            )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def read_text_lines(folder: str | Path) -> list[str]:
    """Recursively read the lines of all text part files under ``folder``, in path order."""
    return [
        line
        for part_file in sorted(Path(folder).rglob("part-*.txt"))
        for line in part_file.read_text().splitlines()
    ]
