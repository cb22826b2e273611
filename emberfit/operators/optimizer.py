"""Updates of a parameter table ``name, i, j, value, m, v`` from a table of gradients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    ln,
    max_by,
    sqrt,
    when,
)

from emberfit.functions import affine
from emberfit.functions.numeric import is_finite, seconds_between
from emberfit.operators.joins import join_lookup
from emberfit.operators.ordering import distinct_in_spans, number_rows, with_position
from emberfit.operators.recurrence import with_start_points
from emberfit.operators.validation import OK
from emberfit.settings import ADAM_BETA1, ADAM_BETA2, ADAM_EPSILON
from emberfit.sources.models import PARAMETER_KEY, STATE_COLUMNS
from emberfit.workspace import materialize

_PUSH_ORDER = ["pushed_at", "push_id"]


def _cast_state_to_double(params: DataFrame) -> DataFrame:
    return params.select(
        *PARAMETER_KEY, *[col(name).cast("double") for name in STATE_COLUMNS]
    )


def _moment_affine_map(grad: str) -> Column:
    """What one gradient does to Adam's moments, as an affine map of the point (m, v)."""
    return affine.affine_map(
        pp=f"{ADAM_BETA1}D",
        p0=f"{1 - ADAM_BETA1}D * {grad}",
        qq=f"{ADAM_BETA2}D",
        q0=f"{1 - ADAM_BETA2}D * {grad} * {grad}",
    )


def _adam_delta(m: Column, v: Column, rate: float, t: Column) -> Column:
    corrected_rate = rate * sqrt(1 - F.pow(ADAM_BETA2, t)) / (1 - F.pow(ADAM_BETA1, t))
    return -corrected_rate * m / (sqrt(v) + ADAM_EPSILON)


def validate_pushes(pushes: DataFrame, params: DataFrame) -> DataFrame:
    """The distinct pushed gradients with a ``verdict``: 'missing', 'not_finite', 'unknown_parameter', 'ok'."""
    known = params.select(*PARAMETER_KEY, lit(True).alias("is_known"))
    verdict = (
        when(col("grad").isNull(), "missing")
        .when(~is_finite("grad"), "not_finite")
        .when(col("is_known"), OK)
        .otherwise("unknown_parameter")
    )
    judged = join_lookup(pushes, known, PARAMETER_KEY, "left").select(
        *pushes.columns, verdict.alias("verdict")
    )
    # With the verdict among the keys, a filter on it is applied before the shuffle.
    return judged.dropDuplicates(["push_id", *PARAMETER_KEY, "verdict"])


def worker_health(
    judged: DataFrame, outsized_factor: float, overdue_s: float
) -> DataFrame:
    """Per worker of ``judge_pushes``: how many gradients it sent, how large and how old they are, and a verdict."""
    size = f"if(verdict = '{OK}', abs(double(grad)), NULL)"
    workers = materialize(
        judged.groupBy("worker").agg(
            expr("count(*) AS n_gradients"),
            expr("count_if(verdict IN ('missing', 'not_finite')) AS n_broken"),
            expr("count_if(verdict = 'unknown_parameter') AS n_unknown"),
            expr(f"sqrt(avg({size} * {size})) AS rms_gradient"),
            expr(f"max({size}) AS largest_gradient"),
            expr("min(pushed_at) AS first_pushed_at"),
            expr("max(pushed_at) AS last_pushed_at"),
        )
    )
    usual_size = workers.agg(exp(avg(ln("rms_gradient")))).scalar()
    age = seconds_between(
        "first_pushed_at", workers.agg(F.max("last_pushed_at")).scalar()
    )
    outsized = (col("rms_gradient") > outsized_factor * usual_size).eqNullSafe(True)
    verdict = (
        when(col("is_outsized"), "outsized")
        .when(col("is_overdue"), "overdue")
        .when(expr("n_broken + n_unknown > 0"), "broken")
        .otherwise(OK)
    )
    marked = workers.withColumns(
        {"oldest_age_s": age, "is_outsized": outsized, "is_overdue": age > overdue_s}
    )
    return marked.withColumn("verdict", verdict)


def mean_gradients(gradients: DataFrame) -> DataFrame:
    """Per parameter, the mean ``grad`` and ``n_grads``, the number that went into it."""
    return gradients.groupBy(*PARAMETER_KEY).agg(
        count("*").alias("n_grads"), avg("grad").alias("grad")
    )


def apply_gradients(
    params: DataFrame, gradients: DataFrame, optimizer: str, rate: float, t: int
) -> DataFrame:
    """Make update number ``t`` (from 1) by 'sgd' or 'adam', given at most one ``grad`` per parameter.

    A parameter without a gradient stays as it is, moments included. Other gradient columns are passed on.
    """
    value, grad = col("value"), col("grad")
    joined = _cast_state_to_double(params).join(gradients, PARAMETER_KEY, "left")
    if optimizer == "sgd":
        prepared, updates = joined, {"value": value - rate * grad}
    elif optimizer == "adam":
        moments = {
            "start": affine.point(col("m"), col("v")),
            "move": _moment_affine_map("grad"),
        }
        end = affine.apply_map("start", "move")
        change = _adam_delta(end["p"], end["q"], rate, lit(t))
        prepared, updates = joined.withColumns(moments), {
            "value": value + change,
            "m": end["p"],
            "v": end["q"],
        }
    else:
        raise ValueError(f"optimizer must be 'sgd' or 'adam', got {optimizer!r}")
    updated = prepared.withColumns(
        {name: coalesce(update, name) for name, update in updates.items()}
    )
    return updated.select(*joined.columns).drop("grad")


def replay_gradients(
    params: DataFrame, pushes: DataFrame, step: int, rate: float
) -> tuple[DataFrame, int]:
    """Apply every push by Adam, one after another in order of time, to the parameters after ``step`` updates.

    Returns ``name, i, j, n_updates, value, m, v`` and the step reached. The moments follow a linear
    recurrence that does not involve the values, so a parallel scan finds them at every update, even for a
    parameter that is in every push. The changes to a value then just add up.
    """
    numbered, n_pushes = number_rows(
        pushes.select(*_PUSH_ORDER).distinct(), _PUSH_ORDER
    )
    start = _cast_state_to_double(params)
    finite = pushes.filter(is_finite("grad")).dropDuplicates(
        ["push_id", *PARAMETER_KEY]
    )
    # With unknown parameters gone, a push has at most one row per parameter, so no push is a hot key.
    known = join_lookup(finite, start.drop("value"), PARAMETER_KEY).join(
        numbered, _PUSH_ORDER
    )
    chain = [*PARAMETER_KEY, "m", "v"]
    updates = materialize(
        known.select(*chain, "grad", (col("position") + (step + 1)).alias("t"))
    )
    # Counting within each parameter fills the scan's blocks, however few of the pushes that parameter is in.
    placed = with_position(
        distinct_in_spans(updates, "t", PARAMETER_KEY), PARAMETER_KEY, ["t"]
    )
    longest = (
        updates.groupBy(*PARAMETER_KEY).count().agg(F.max("count")).first()[0] or 0
    )
    moves = placed.select(
        *chain, "position", "t", _moment_affine_map("grad").alias("move")
    )

    walked = with_start_points(
        moves, chain, "position", longest, affine.point(col("m"), col("v"))
    )
    end = affine.apply_map("start", "move")
    change = _adam_delta(end["p"], end["q"], rate, col("t"))
    replayed = walked.groupBy(*PARAMETER_KEY).agg(
        count("*").alias("n_updates"),
        F.sum(change).alias("change"),
        max_by(end["p"], "position").alias("last_m"),
        max_by(end["q"], "position").alias("last_v"),
    )
    updated = start.join(replayed, PARAMETER_KEY, "left").selectExpr(
        *PARAMETER_KEY,
        "zeroifnull(n_updates) AS n_updates",
        "value + zeroifnull(change) AS value",
        "coalesce(last_m, m) AS m",
        "coalesce(last_v, v) AS v",
    )
    return updated, step + n_pushes
