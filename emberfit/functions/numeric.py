"""Small numeric helpers shared by the other column functions."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, from_json, lit, unix_micros

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, null for null. Uses plain comparisons for Parquet predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Exact for any ``bigint``."""
    return call_function("div", as_column(dividend), lit(divisor))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build a constant array, passed to Spark as a single JSON literal regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
