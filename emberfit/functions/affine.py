"""2D affine maps represented as struct columns.

A map ``struct<pp, pq, p0, qp, qq, q0>`` transforms a point ``struct<p, q>`` to::

    p' = pp * p + pq * q + p0
    q' = qp * p + qq * q + q0

A linear regression gradient step is an affine map of (weight, bias), and Adam's update is an affine map of its two
moments. Composition is associative, which lets Spark process a long sequence of steps in parallel.

Expressions are built as SQL strings: every string argument is a SQL expression, usually just a column name.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import expr, lit, struct

_FIELDS = ("pp", "pq", "p0", "qp", "qq", "q0")
_COMPOSE_CHUNK_SIZE = 16

IDENTITY = "named_struct('pp', 1D, 'pq', 0D, 'p0', 0D, 'qp', 0D, 'qq', 1D, 'q0', 0D)"


def _compose_sql(first: str, second: str) -> str:
    return f"""named_struct(
        'pp', {second}.pp * {first}.pp + {second}.pq * {first}.qp,
        'pq', {second}.pp * {first}.pq + {second}.pq * {first}.qq,
        'p0', {second}.pp * {first}.p0 + {second}.pq * {first}.q0 + {second}.p0,
        'qp', {second}.qp * {first}.pp + {second}.qq * {first}.qp,
        'qq', {second}.qp * {first}.pq + {second}.qq * {first}.qq,
        'q0', {second}.qp * {first}.p0 + {second}.qq * {first}.q0 + {second}.q0)"""


def _apply_map_sql(start: str, affine: str) -> str:
    return f"""named_struct(
        'p', {affine}.pp * {start}.p + {affine}.pq * {start}.q + {affine}.p0,
        'q', {affine}.qp * {start}.p + {affine}.qq * {start}.q + {affine}.q0)"""


def point(p: Column | float, q: Column | float) -> Column:
    """Build a point struct from its two coordinates."""
    return struct(lit(p).cast("double").alias("p"), lit(q).cast("double").alias("q"))


def affine_map(**coefficients: str) -> Column:
    """Build an affine map from named coefficients; omitted ones default to 0."""
    fields = ", ".join(
        f"'{name}', double({coefficients.get(name, 0)})" for name in _FIELDS
    )
    return expr(f"named_struct({fields})")


def apply_map(start: str, affine: str) -> Column:
    """Apply the map ``affine`` to the point ``start``."""
    return expr(_apply_map_sql(start, affine))


def compose_maps(maps: str) -> Column:
    """Compose an array of maps into a single map that applies them in order."""
    return expr(
        f"aggregate({maps}, {IDENTITY}, (so_far, next) -> {_compose_sql('so_far', 'next')})"
    )


def sum_displacements(affine: str, window: WindowSpec) -> Column:
    """Return the map whose displacement is the sum of the displacements of all maps in the window."""
    identity = {name: int(name in ("pp", "qq")) for name in _FIELDS}
    fields = [
        (expr(f"sum({affine}.{name} - {v})").over(window) + v).alias(name)
        for name, v in identity.items()
    ]
    return struct(*fields)


def affine_power(affine: str, exponent: str) -> Column:
    """Raise a map to the power ``exponent`` using exponentiation by squaring, in O(log exponent) steps."""
    squared = f"array({_compose_sql('so_far', 'so_far')})"
    return expr(
        f"""aggregate(split(bin({exponent}), ''), {IDENTITY}, (so_far, digit) ->
            transform({squared}, twice -> if(digit = '1', {_compose_sql("twice", affine)}, twice))[0])"""
    )


def path(start: str, maps: str) -> Column:
    """Apply an array of maps in order from ``start`` and return each map's input point (an exclusive scan).

    Appending copies the array, so points are accumulated in small chunks and appended one chunk at a time.
    """
    step_sql = f"(points, next) -> concat(points, array({_apply_map_sql('element_at(points, -1)', 'next')}))"
    chunk_sql = f"aggregate(slice({maps}, place, {_COMPOSE_CHUNK_SIZE}), slice(so_far, -1, 1), {step_sql})"
    scan_sql = f"""aggregate(sequence(1, size({maps}), {_COMPOSE_CHUNK_SIZE}), array({start}),
        (so_far, place) -> concat(so_far, slice({chunk_sql}, 2, {_COMPOSE_CHUNK_SIZE})))"""
    return expr(f"slice({scan_sql}, 1, size({maps}))")
