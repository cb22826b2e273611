"""Format training step records as text log lines, and parse log lines back into records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    timestamp_micros,
    unix_micros,
    when,
)

from emberfit.functions.numeric import ColumnOrName, as_column, integer_divide
from emberfit.functions.text import (
    TIMESTAMP_PATTERN,
    parse_utc_timestamp,
    format_six_decimals,
)
from emberfit.sources.tables import literal_table

# Log line formats written by the trainers. The misspelling 'biase' matches the logs.
_COUNT_PATTERN = "[0-9]{1,18}"
_FIXED_POINT_PATTERN = r"nan|-?inf|-?[0-9]+\.[0-9]{6}"
_ONLINE_STEP_PATTERN = f"step: ({_COUNT_PATTERN}), weight: ({_FIXED_POINT_PATTERN}), biase: ({_FIXED_POINT_PATTERN}), loss: ({_FIXED_POINT_PATTERN})"
_LINEAR_STEP_PATTERN = (
    f"({TIMESTAMP_PATTERN}) [^ ]+ INFO task: {_COUNT_PATTERN}, {_ONLINE_STEP_PATTERN}"
)
_CLASSIFIER_STEP_PATTERN = rf"([0-9]{{10}})\.([0-9]{{6}}): Worker {_COUNT_PATTERN}: training step ({_COUNT_PATTERN}) done \(global step:({_COUNT_PATTERN})\)"
_ELAPSED_TIME_PATTERN = r"Training elapsed time:([0-9]+\.[0-9]{6}) s"
_VALIDATION_RESULT_PATTERN = r"After [0-9]+ training step\(s\), validation cross entropy = ([0-9]+(?:\.[0-9]+)?(?:e[+-][0-9]{2})?)"


def format_step_message() -> Column:
    """Format a step's log message from the columns ``global_step, weight, bias, loss``."""
    return concat(
        lit("step: "),
        col("global_step").cast("string"),
        lit(", weight: "),
        format_six_decimals("weight"),
        lit(", biase: "),
        format_six_decimals("bias"),
        lit(", loss: "),
        format_six_decimals("loss"),
    )


def format_task_message() -> Column:
    """Prefix the output of ``format_step_message`` with the ``worker`` that ran the step."""
    return concat(
        lit("task: "), col("worker").cast("string"), lit(", "), format_step_message()
    )


def format_info_line(
    timestamp: ColumnOrName, source: Column, message: ColumnOrName
) -> Column:
    """Format a complete log line at INFO level."""
    return concat_ws(" ", timestamp, source, lit("INFO"), message)


def _format_seconds(micros: Column) -> Column:
    seconds = integer_divide(F.abs(micros), 1_000_000)
    fraction = F.abs(micros) % 1_000_000
    return format_string(
        "%s%d.%06d", when(micros < 0, "-").otherwise(""), seconds, fraction
    )


def format_classifier_line() -> Column:
    """Format a classifier step's log line from the columns ``ts, worker, local_step, global_step``."""
    timestamp = _format_seconds(unix_micros("ts"))
    template = "%s: Worker %d: training step %d done (global step:%d)"
    return format_string(template, timestamp, "worker", "local_step", "global_step")


def with_classifier_lines(
    steps: DataFrame, position: Column, n_steps: Column, elapsed_us: Column
) -> DataFrame:
    """Add ``line_no`` and ``line`` to each step, given its 1-based ``position`` in the log.

    The first step also emits the header line, and the last step emits the two footer lines.
    """
    timestamp = _format_seconds(unix_micros("ts"))
    is_last = position == n_steps
    # The misspelling 'Traing' matches the logs.
    lines = array(
        when(position == 1, concat(lit("Traing begins @ "), timestamp)),
        format_classifier_line(),
        when(is_last, concat(lit("Training ends @ "), timestamp)),
        when(
            is_last,
            format_string("Training elapsed time:%s s", _format_seconds(elapsed_us)),
        ),
    )
    exploded_df = steps.select("*", posexplode(lines).alias("line_no", "line")).filter(
        "line IS NOT NULL"
    )
    return exploded_df.withColumn("line_no", position + col("line_no"))


def write_log(steps: DataFrame, line: Column, order: Sequence[str], path: str) -> None:
    """Write one line per step. Lines are globally sorted by ``order`` when the files are read in name order."""
    steps.orderBy(*order).select(line).write.text(path)


def write_classifier_log(
    trace: DataFrame, last_step: int, elapsed_s: float, loss: float, path: str
) -> None:
    """Write a classifier log: start time, steps, end time, elapsed time and the validation loss used to rank runs."""
    steps_df = with_classifier_lines(
        trace, col("global_step"), lit(last_step), lit(round(elapsed_s * 1e6))
    )
    loss_row = (
        last_step + 4,
        f"After {last_step} training step(s), validation cross entropy = {loss:g}",
    )
    lines_df = steps_df.select("line_no", "line").union(
        literal_table(trace.sparkSession, [loss_row], "n bigint, line string")
    )
    write_log(lines_df, col("line"), ["line_no"], path)


def _anchor_line_pattern(pattern: str) -> str:
    return rf"\A[ \t\r\n]*+(?:{pattern})[ \t\r\n]*+\z"


def _try_cast_double(text: Column) -> Column:
    return text.try_cast("double")


def parse_steps(lines_df: DataFrame) -> DataFrame:
    """Parse the ``line`` column and add ``kind, ts, global_step, local_step, weight, bias, loss``.

    ``kind`` is 'classifier', 'online' or 'linear' if the entire line matches a step format, ignoring leading and
    trailing whitespace, and null otherwise. Fields that the format does not include are null.
    """
    line = col("line")

    def normalize_line(pattern: str, replacement: str) -> Column:
        return when(
            line.rlike(_anchor_line_pattern(pattern)),
            regexp_replace(line, _anchor_line_pattern(pattern), replacement),
        )

    # Normalize every format to the same seven fields in one replacement; extracting would run the regex per field.
    normalized_line = coalesce(
        normalize_line(_CLASSIFIER_STEP_PATTERN, "classifier;$1$2;$4;$3;;;"),
        normalize_line(_ONLINE_STEP_PATTERN, "online;;$1;;$2;$3;$4"),
        normalize_line(_LINEAR_STEP_PATTERN, "linear;$1;$2;;$3;$4;$5"),
    )
    kind, timestamp, global_step, local_step, weight, bias, loss = (
        expr(f"nullif(fields[{index}], '')") for index in range(7)
    )
    parsed_columns = {
        "kind": kind,
        "ts": when(
            kind == "classifier", timestamp_micros(timestamp.cast("bigint"))
        ).when(kind == "linear", parse_utc_timestamp(timestamp)),
        "global_step": global_step.cast("bigint"),
        "local_step": local_step.cast("bigint"),
        "weight": _try_cast_double(weight),
        "bias": _try_cast_double(bias),
        "loss": _try_cast_double(loss),
    }
    return (
        lines_df.withColumn("fields", split(normalized_line, ";"))
        .withColumns(parsed_columns)
        .withColumn("kind", expr("if(kind = 'linear' AND ts IS NULL, NULL, kind)"))
        .drop("fields")
    )


def _extract_number(line: ColumnOrName, substring: str, pattern: str) -> Column:
    line = as_column(line)
    return when(
        line.contains(substring),
        _try_cast_double(regexp_extract(line, _anchor_line_pattern(pattern), 1)),
    )


def parse_validation_loss(line: ColumnOrName) -> Column:
    """Parse the validation cross-entropy from a classifier's last log line. Return null for any other line."""
    return _extract_number(line, "validation cross entropy", _VALIDATION_RESULT_PATTERN)


def parse_elapsed_seconds(line: ColumnOrName) -> Column:
    """Parse the training duration from a classifier's elapsed time line. Return null for any other line."""
    return _extract_number(line, "elapsed time", _ELAPSED_TIME_PATTERN)
