"""The linear model ``weight * x + bias`` with mean squared error loss.

The five ``MOMENTS`` are sufficient statistics for this loss: the two means, the variance of ``x``, and the ``slope``
and mean squared ``residual`` of the least-squares fit. After one aggregation, the loss and gradient for any
parameters cost a few multiplications instead of another scan. In this form the loss is a sum of three squares, so
small losses stay accurate even with steep slopes or large labels.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hypot

from emberfit.functions.affine import affine_map
from emberfit.functions.numeric import ColumnOrName, as_column

Line = tuple[float, float]
Parameter = Column | float

MOMENTS = ("mean_x", "mean_y", "var_x", "slope", "residual")


def predict_linear(x: ColumnOrName, weight: Parameter, bias: Parameter) -> Column:
    """Compute ``weight * x + bias`` in double precision."""
    return as_column(x).cast("double") * weight + bias


def moments() -> list[Column]:
    """Return single-pass aggregate expressions for the row count ``n_rows`` and the moments of ``x, y``.

    ``residual`` is accurate only if the slope explains little of ``y``; ``operators.line_moments`` ensures this.
    """
    slope = "zeroifnull(try_divide(covar_pop(x, y), var_pop(x)))"
    return [
        expr("count(*) AS n_rows"),
        expr("avg(x) AS mean_x"),
        expr("avg(y) AS mean_y"),
        expr("var_pop(x) AS var_x"),
        expr(f"{slope} AS slope"),
        expr(f"greatest(var_pop(y) - {slope} * covar_pop(x, y), 0D) AS residual"),
    ]


def _mean_error(weight: Parameter, bias: Parameter) -> Column:
    return predict_linear("mean_x", weight, bias) - col("mean_y")


def mse(weight: Parameter, bias: Parameter) -> Column:
    """Compute the model's mean squared error from a row of moments. The result is never negative."""
    mean_error = _mean_error(weight, bias)
    slope_error = weight - col("slope")
    return (
        mean_error * mean_error
        + col("var_x") * slope_error * slope_error
        + col("residual")
    )


def max_stable_learning_rate() -> Column:
    """Compute from a row of moments the rate at which descent stops converging: 2 / largest Hessian eigenvalue."""
    mean_x = col("mean_x")
    mean_square = col("var_x") + mean_x * mean_x
    return 2 / (mean_square + 1 + hypot(mean_square - 1, 2 * mean_x))


def gradient_step_map(learning_rate: float | str) -> Column:
    """Express one gradient step on a row of moments as an affine map of (weight, bias).

    ``learning_rate`` is a number or a column name.
    """
    scale = f"2 * double({learning_rate})"
    return affine_map(
        pp=f"1 - {scale} * (var_x + mean_x * mean_x)",
        pq=f"-{scale} * mean_x",
        p0=f"{scale} * (var_x * slope + mean_x * mean_y)",
        qp=f"-{scale} * mean_x",
        qq=f"1 - {scale}",
        q0=f"{scale} * mean_y",
    )
