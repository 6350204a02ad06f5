"""DuckDB SQL for parsing the raw inputs and for epoch arithmetic, shared by the plans' SQL."""

from tillstream.sources.parsing import FEED_FIELDS


def floor_to(time_expr: str, step: int) -> str:
    return f"(({time_expr}) - (({time_expr}) % {step} + {step}) % {step})"


def period_end(time_expr: str, step: int) -> str:
    return f"({floor_to(time_expr, step)} + {step})"


def utc_day(seconds: str) -> str:
    return f"(DATE '1970-01-01' + ({floor_to(seconds, 86400)} // 86400)::INT)"


def explode_window_ends(size: int, slide: int, time_expr: str = "event_time") -> str:
    """Return SQL that explodes a row into one row per sliding window containing it."""
    first_end = period_end(time_expr, slide)
    return f"unnest(range({first_end}, {first_end} + {size}, {slide})) AS window_end"


def _records(relation: str, feed: str, text_col: str = "line") -> str:
    """Return a subquery that adds the parsed fields of `feed` and a `status` to `relation`."""
    schema = FEED_FIELDS[feed]
    fields = [
        (
            f"part[{position}] AS {name}"
            if data_type == "string"
            else f"""CASE WHEN regexp_full_match(part[{position}], '[+-]?[0-9]+')
                 THEN try_cast(part[{position}] AS {data_type}) END AS {name}"""
        )
        for position, (name, data_type) in enumerate(schema.items(), start=1)
    ]
    has_bad_number = " OR ".join(
        f"{name} IS NULL" for name, data_type in schema.items() if data_type != "string"
    )
    return rf"""(
        SELECT * EXCLUDE (part),
               CASE WHEN coalesce(len(part), 0) < {len(schema)} THEN 'too_few_fields'
                    WHEN {has_bad_number} THEN 'bad_number' ELSE 'ok' END AS status
        FROM (SELECT *, {", ".join(fields)}
              FROM (SELECT *, [regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                               FOR field IN string_split({text_col}, ',')] AS part
                    FROM {relation})))"""


HOUR_END = period_end("event_time", 3600)
EVENT_DAY = utc_day("event_time")
ARRIVAL_SECOND = f"({floor_to('epoch_us(arrived_at)', 1_000_000)} // 1000000)"
ARRIVAL_DAY = utc_day(ARRIVAL_SECOND)

PARSED_FEEDS = {
    feed: _records(f"(SELECT * FROM feed_lines WHERE feed = '{feed}')", feed)
    for feed in FEED_FIELDS
}
FEED_RECORDS = {
    feed: f"(SELECT * EXCLUDE (status) FROM {parsed} WHERE status = 'ok')"
    for feed, parsed in PARSED_FEEDS.items()
}

MESSAGES = "(SELECT DISTINCT * FROM behavior_topic)"
TOPIC_RECORDS = (
    f"(SELECT * FROM {_records(MESSAGES, 'behavior', 'payload')} WHERE status = 'ok')"
)

PARSED_REQUESTS = r"""(
    WITH tokens AS (SELECT seq, string_split(line, ' ') AS token FROM access_log),
    times AS (
        SELECT *, try_strptime(token[4], '[%d/%b/%Y:%H:%M:%S') AS local_time,
               try_cast(token[5][2:3] AS INT) * 60 + try_cast(token[5][4:5] AS INT) AS minutes
        FROM tokens),
    checked AS (
        SELECT *, CASE WHEN len(token) < 12 THEN 'too_few_tokens'
                       WHEN strftime(local_time, '[%d/%b/%Y:%H:%M:%S') = token[4]
                            AND year(local_time) > 0 AND minutes <= 18 * 60
                            AND regexp_full_match(token[5], '[+-][0-9][0-9][0-5][0-9]\]')
                       THEN 'ok' ELSE 'bad_time' END AS status
        FROM times)
    SELECT seq, status, token[1] AS ip,
           epoch(local_time)::BIGINT - if(token[5][1] = '-', -60, 60) * minutes AS event_time,
           token[7] AS path,
           if(regexp_full_match(token[9], '[0-9]{3}'), try_cast(token[9] AS INT), NULL)
               AS http_status,
           if(regexp_full_match(token[10], '[0-9]{1,18}'), try_cast(token[10] AS BIGINT), NULL)
               AS bytes_sent,
           token[12] AS referrer, length(token[10]) AS byte_digits
    FROM checked WHERE status = 'ok'
    UNION ALL BY NAME
    SELECT seq, status FROM checked WHERE status <> 'ok')"""
REQUESTS = f"(SELECT * FROM {PARSED_REQUESTS} WHERE status = 'ok')"

VIEWS = "(SELECT * FROM user_behavior WHERE behavior = 'pv' AND event_time IS NOT NULL)"
