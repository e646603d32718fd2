"""UTC timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# A shift of 2000 years preserves both calendar dates and weekdays.
_WINDOW_SHIFT = 730_485 * DAY

_ISO_MINUTE = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_SECOND = r":\d\d(?:\.\d+)?"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def floor_divide(dividend: Column | str, divisor: int) -> Column:
    """Perform integer floor division, exact for all 64-bit values."""
    dividend = F.col(dividend) if isinstance(dividend, str) else dividend
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the epoch-aligned period that contains `timestamp`."""
    return floor_divide(F.unix_micros(timestamp), period_micros)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period_micros)))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def to_window_time(timestamp: Column | str) -> Column:
    """Shift a timestamp forward by 2000 years.

    Spark's watermark starts at 1970, so earlier events would otherwise be dropped as late.
    """
    return add_micros(timestamp, _WINDOW_SHIFT)


def from_window_time(timestamp: Column | str) -> Column:
    return add_micros(timestamp, -_WINDOW_SHIFT)


def window_bounds(window_col: str = "window") -> list[Column]:
    """Return the unshifted `window_start` and `window_end` of a window over shifted timestamps."""
    return [
        from_window_time(f"{window_col}.{bound}").alias(f"window_{bound}")
        for bound in ("start", "end")
    ]


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / SECOND


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp like 2025-11-01T08:05:09.120000Z, omitting a zero fractional part."""
    micros = F.unix_micros(timestamp)

    def format_component(unit: int, parent_unit: int, width: int) -> Column:
        value = F.call_function("div", F.pmod(micros, F.lit(parent_unit)), F.lit(unit))
        return F.lpad(value.cast("string"), width, "0")

    time_parts = (
        format_component(HOUR, DAY, 2),
        format_component(MINUTE, HOUR, 2),
        format_component(SECOND, MINUTE, 2),
    )
    fraction = F.when(micros % SECOND != 0, format_component(1, SECOND, 6))
    time_of_day = F.concat_ws(".", F.concat_ws(":", *time_parts), fraction)
    return F.concat(
        utc_date(timestamp).cast("string"), F.lit("T"), time_of_day, F.lit("Z")
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, defaulting to UTC; return null for invalid input.

    A plain cast would also accept a bare year or time of day, and would default to the session
    time zone. The basic format (no separators) and decimal commas are also supported.
    """
    extended = F.regexp_replace(
        text, r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)", "$1-$2-$3T$4:$5"
    )
    extended = F.when(extended == text, text).otherwise(
        F.regexp_replace(extended, rf"^{_ISO_MINUTE}(?=\d)", "$0:")
    )
    with_dot = F.replace(extended, F.lit(","), F.lit("."))
    with_seconds = F.regexp_replace(
        with_dot, rf"^{_ISO_MINUTE}(?={_ISO_ZONE}?\z)", "$0:00"
    )
    with_zone = F.regexp_replace(with_seconds, rf"^{_ISO_MINUTE}{_ISO_SECOND}\z", "$0Z")
    full_pattern = rf"^{_ISO_MINUTE}{_ISO_SECOND}{_ISO_ZONE}\z"
    normalized = F.regexp_extract(with_zone, full_pattern, 0)
    return (
        F.when(text.rlike(full_pattern), text)
        .otherwise(normalized)
        .try_cast("timestamp")
    )
