"""Arithmetic on epoch timestamps.

Event times are kept as the integers that producers emit. Hours and days are UTC regardless of the
session time zone, and timestamps before 1970 are assigned to the correct period.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    format_string,
    greatest,
    least,
    lit,
    pmod,
    unix_seconds,
    when,
)

from tillstream.functions.columns import to_column

MINUTE = 60
HOUR = 3600
DAY = 86400
MILLIS_PER_SECOND = 1000

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
CALENDAR_START = -62135596800
CALENDAR_END = 253402300799

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def saturating_add(time: Column | str, seconds: int) -> Column:
    """Add `seconds` to `time`, clamping to the bigint range on overflow.

    Comparisons remain exact when the result is used as an inclusive bound.
    """
    time = to_column(time)
    if seconds >= 0:
        return when(time > LONG_MAX - seconds, LONG_MAX).otherwise(time + seconds)
    return when(time < LONG_MIN - seconds, LONG_MIN).otherwise(time + seconds)


def floor_to(time: Column | str, step: int) -> Column:
    """Round `time` down to the start of its epoch-aligned period of length `step`.

    The start of the earliest period is clamped to the minimum bigint.
    """
    time = to_column(time)
    would_underflow = time < LONG_MIN + -LONG_MIN % step
    return when(would_underflow, LONG_MIN).otherwise(time - pmod(time, lit(step)))


def period_end(time: Column | str, step: int) -> Column:
    """Return the exclusive end of the epoch-aligned period of length `step` containing `time`."""
    time = to_column(time)
    return time + (step - pmod(time, lit(step)))


def period_index(time: Column | str, step: int) -> Column:
    """Return the index of the epoch-aligned period containing `time`: floor(time / step)."""
    time = to_column(time)
    return call_function("div", time, lit(step)) - (time % step < 0).cast("bigint")


def hour_end(seconds: Column | str = "event_time") -> Column:
    """Return the exclusive end of the UTC hour, aliased to `window_end` for hourly results."""
    return period_end(seconds, HOUR).alias("window_end")


def to_utc_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date, or null if outside the supported date range."""
    return date_from_unix_date(period_index(seconds, DAY).try_cast("int"))


def event_day(seconds: Column | str = "event_time") -> Column:
    """Return the UTC date of the event time reported by the producer."""
    return to_utc_date(seconds).alias("event_day")


def arrival_day() -> Column:
    """Return the UTC date of the ingestion time recorded by the collector."""
    return to_utc_date(unix_seconds("arrived_at")).alias("arrival_day")


def clamp_to_calendar(seconds: Column | str) -> Column:
    """Clamp epoch seconds to the years 1 to 9999 to guard against invalid timestamps."""
    return least(greatest(to_column(seconds), lit(CALENDAR_START)), lit(CALENDAR_END))


def format_utc(seconds: Column | str) -> Column:
    """Format epoch seconds as `yyyy-MM-dd HH:mm:ss` in UTC."""
    second_of_day = pmod(to_column(seconds), lit(DAY))
    return format_string(
        "%s %02d:%02d:%02d",
        to_utc_date(seconds).cast("string"),
        floor(second_of_day / HOUR),
        floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    )
