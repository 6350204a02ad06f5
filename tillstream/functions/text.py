"""Strict parsers for raw text. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    find_in_set,
    lit,
    substring,
    unix_date,
    when,
)

from tillstream.functions.time import DAY, HOUR, MINUTE

# Padding is ASCII 0x00-0x20 (control characters and space). Non-breaking spaces are excluded.
PADDING = "".join(map(chr, range(0x21)))
PADDED_INTEGER = r"[\x00-\x20]*+[+-]?[0-9]++[\x00-\x20]*+"

# Month abbreviations used in web server logs, regardless of locale.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
LOG_TIME_PATTERN = (
    rf"\A\[[0-9]{{2}}/({'|'.join(MONTHS)})/(?!0000)[0-9]{{4}}"
    r":([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r" [+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)\]\z"
)


def trim_padding(text: Column) -> Column:
    """Strip leading and trailing padding from `text`."""
    return btrim(text, lit(PADDING))


def parse_integer(
    text: Column, data_type: str, pattern: str = PADDED_INTEGER
) -> Column:
    """Parse `text` as `int` or `bigint` if it fully matches `pattern` and does not overflow."""
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_log_time(text: Column) -> Column:
    """Parse an access log timestamp such as `[01/Mar/2025:09:14:07 +0800]` into epoch seconds.

    Avoids Spark's datetime pattern parser because session settings change what it accepts.
    """

    def parse_field(position: int) -> Column:
        return substring(text, position, 2).cast("int")

    month = find_in_set(substring(text, 5, 3), lit(",".join(MONTHS))).cast("string")
    date = concat_ws("-", substring(text, 9, 4), month, substring(text, 2, 2))
    midnight = unix_date(date.try_cast("date")).cast("bigint") * DAY
    local_seconds = (
        midnight + parse_field(14) * HOUR + parse_field(17) * MINUTE + parse_field(20)
    )
    sign = when(substring(text, 23, 1) == "-", -1).otherwise(1)
    utc_offset = sign * (parse_field(24) * HOUR + parse_field(26) * MINUTE)
    return when(text.rlike(LOG_TIME_PATTERN), local_seconds - utc_offset)
