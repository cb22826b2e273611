"""Number and timestamp formats used in training logs, independent of locale and session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    date_from_unix_date,
    expr,
    find_in_set,
    floor,
    lit,
    lpad,
    pmod,
    substring,
    try_make_timestamp,
    unix_seconds,
)

from emberfit.functions.numeric import ColumnOrName, integer_divide

_WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_SECONDS_PER_DAY = 86_400

# Matches timestamps such as 'Sat, 01 Mar 2025 09:05:00'.
TIMESTAMP_PATTERN = f"(?:{_WEEKDAYS}), [0-9]{{2}} (?:{_MONTHS}) [0-9]{{4}} [0-2][0-9]:[0-5][0-9]:[0-5][0-9]"


def _exact_digits_sql(number: str) -> str:
    """Build SQL for the exact decimal digits of an integer between 10 and the largest float.

    Casting would round to 17 digits, and the largest floats have 39, one more than the maximum decimal precision.
    The number is therefore split into three 44-bit parts, and its tens and units are summed separately.
    """
    parts = {
        scale: f"floor(whole / {scale}D % {2**44}D)" for scale in (2**88, 2**44, 1)
    }
    tens = " + ".join(f"{part} * {scale // 10}BD" for scale, part in parts.items())
    units = " + ".join(f"{part} * {scale % 10}" for scale, part in parts.items())
    # The lambda keeps this rare case out of the generated code, which would grow too long for the JVM to compile.
    return f"transform(array({number}), whole -> concat({tens} + ({units}) div 10, ({units}) % 10))[0]"


def format_six_decimals(column: str) -> Column:
    """Format a 32-bit float exactly like C's ``%f``, rounding half to even and preserving signed zero.

    ``format_string`` rounds half up from an already rounded value, so it can differ in the last digit.
    """
    value = f"double(float({column}))"
    magnitude = f"abs({value})"
    # A float's 24 significant bits plus the 14 of 10^6 fit in a double, so this product is exact.
    millionths = f"bigint(rint({magnitude} * 1e6))"
    return expr(f"""concat(
            if({value} < 0 OR ({value} = 0 AND string({value}) = '-0.0'), '-', ''),
            CASE WHEN {magnitude} < 1e12
                     THEN concat({millionths} div 1000000, '.', lpad({millionths} % 1000000, 6, '0'))
                 WHEN {magnitude} < double('inf') THEN concat({_exact_digits_sql(magnitude)}, '.000000')
                 WHEN {magnitude} = double('inf') THEN 'inf'
                 WHEN isnan({magnitude}) THEN 'nan' END)""")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp in UTC, truncated to seconds.

    The time is computed arithmetically because ``date_format`` uses the session time zone, which cannot
    represent the hour skipped by daylight saving time.
    """
    second_of_day = pmod(unix_seconds(timestamp), lit(_SECONDS_PER_DAY))
    time_parts = (
        integer_divide(second_of_day, 3600),
        integer_divide(second_of_day, 60) % 60,
        second_of_day % 60,
    )
    return concat(
        date_format(utc_date(timestamp), "EEE, dd MMM yyyy "),
        concat_ws(":", *[lpad(part.cast("string"), 2, "0") for part in time_parts]),
    )


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse a string matching ``TIMESTAMP_PATTERN`` as UTC; null if the date or time is invalid."""

    def parse_int(start: int, length: int) -> Column:
        return substring(text, start, length).try_cast("int")

    month = find_in_set(substring(text, 9, 3), lit(_MONTHS.replace("|", ",")))
    return try_make_timestamp(
        parse_int(13, 4),
        month,
        parse_int(6, 2),
        parse_int(18, 2),
        parse_int(21, 2),
        parse_int(24, 2),
        lit("UTC"),
    )
