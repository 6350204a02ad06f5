"""Batch and streaming parsers for the comma-separated feeds and the web server log.

Parsers never drop lines. They add the typed fields and a `status`, which is 'ok' or the reason
the line is invalid; the fields of invalid lines are null.
"""

from collections import ChainMap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    size,
    split,
    struct,
    when,
)

from tillstream.functions.columns import all_of, all_not_null, alias_columns
from tillstream.functions.text import parse_integer, parse_log_time, trim_padding
from tillstream.sources.tables import LOG_FIELDS

OK = "ok"

# Each feed has the same fields as its corresponding record log, in the same order.
FEED_FIELDS = {
    "behavior": LOG_FIELDS["user_behavior"],
    "ad_click": LOG_FIELDS["ad_click_log"],
    "login": LOG_FIELDS["login_log"],
    "order": LOG_FIELDS["order_log"],
    "receipt": LOG_FIELDS["receipt_log"],
}

REQUEST_FIELDS = ("ip", "event_time", "path", "http_status", "bytes_sent", "referrer")
REQUEST_TOKENS = 12


def is_valid_line() -> Column:
    """Return a predicate matching successfully parsed lines."""
    return col("status") == OK


def parse_feed(lines: DataFrame, feed: str, text: str = "line") -> DataFrame:
    """Parse the comma-separated column `text` into the fields of `feed`.

    Quotes are ordinary characters, padding is trimmed, empty strings stay '' and extra fields are
    ignored. Invalid lines have the status 'too_few_fields' or 'bad_number'.
    """
    return _parse_delimited(lines, text, f"'{feed}'", {feed: FEED_FIELDS[feed]})


def parse_feeds(lines: DataFrame) -> DataFrame:
    """Parse each line using the schema named in its `feed` column. Other feeds' fields are null.

    Lines from an unrecognised feed have the status 'unknown_feed'.
    """
    return _parse_delimited(lines, "line", "feed", FEED_FIELDS)


def parse_requests(lines: DataFrame, byte_digits: int = 18) -> DataFrame:
    """Parse access log lines into `REQUEST_FIELDS`, splitting on single spaces.

    Text is neither decoded nor repaired, and the referrer keeps its quotes. A malformed status code
    or byte count (limited to `byte_digits` digits) becomes null without invalidating the line.
    Invalid lines have the status 'too_few_tokens' or 'bad_time'.
    """

    def get_token(position: int) -> Column:
        return get("_parts", position)

    fields = {
        "ip": get_token(0),
        "event_time": parse_log_time(concat_ws(" ", get_token(3), get_token(4))),
        "path": get_token(6),
        "http_status": parse_integer(get_token(8), "int", "[0-9]{3}"),
        "bytes_sent": parse_integer(
            get_token(9), "bigint", f"[0-9]{{1,{byte_digits}}}"
        ),
        "referrer": get_token(11),
    }
    status = (
        when(size("_parts") < REQUEST_TOKENS, "too_few_tokens")
        .when(all_not_null("event_time"), OK)
        .otherwise("bad_time")
    )
    return _parse(lines, split("line", " ", REQUEST_TOKENS + 1), fields, status)


def _parse_delimited(
    lines: DataFrame, text: str, feed_expr: str, schemas: dict[str, dict[str, str]]
) -> DataFrame:
    """Parse each line using the schema selected by the SQL expression `feed_expr`."""

    def lookup_by_feed(values: dict[str, int]) -> Column:
        cases = " ".join(
            f"WHEN '{name}' THEN {value}" for name, value in values.items()
        )
        return expr(f"CASE {feed_expr} {cases} END")

    fields, numeric_checks = {}, []
    for field, data_type in ChainMap(*schemas.values()).items():
        position = lookup_by_feed(
            {
                name: list(schema).index(field)
                for name, schema in schemas.items()
                if field in schema
            }
        )
        token = get("_parts", position)
        if data_type == "string":
            fields[field] = trim_padding(token)
        else:
            fields[field] = parse_integer(token, data_type)
            numeric_checks.append(position.isNull() | isnotnull(field))
    field_count = lookup_by_feed(
        {name: len(schema) for name, schema in schemas.items()}
    )
    status = (
        when(field_count.isNull(), "unknown_feed")
        .when(size("_parts") < field_count, "too_few_fields")
        .when(all_of(numeric_checks), OK)
        .otherwise("bad_number")
    )
    tokens = split(coalesce(text, lit("")), ",", max(map(len, schemas.values())) + 1)
    return _parse(lines, tokens, fields, status)


def _parse(
    lines: DataFrame, tokens: Column, fields: dict[str, Column], status: Column
) -> DataFrame:
    typed_df = lines.withColumn("_parts", tokens).select("*", *alias_columns(**fields))
    # The generator blocks predicate pushdown. Without it, each downstream filter on a field would
    # be pushed down with its own copy of the parsing expression, splitting each line repeatedly.
    record = inline(array(struct(status.alias("status"), *fields)))
    return typed_df.select(*lines.columns, record).selectExpr(
        *lines.columns,
        "status",
        *[f"IF(status = '{OK}', {name}, NULL) AS {name}" for name in fields],
    )
