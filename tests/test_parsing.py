"""Tests for the parsers, using synthetic lines that are mostly malformed on purpose."""

from tillstream.sources.parsing import parse_feed, parse_requests

BEHAVIOR_LINES = {
    "1,2,3,pv,4": ("ok", 1, 2, 3, "pv", 4),
    " 1\t,\x002 ,3, PV ,4\r": ("ok", 1, 2, 3, "PV", 4),
    "+01,-2,3,,-4,extra,fields": ("ok", 1, -2, 3, "", -4),
    '1,2,3,"pv",4': ("ok", 1, 2, 3, '"pv"', 4),
    f"{2**63 - 1},{-(2**63)},{2**31 - 1},pv,4": (
        "ok",
        2**63 - 1,
        -(2**63),
        2**31 - 1,
        "pv",
        4,
    ),
    f"{'0' * 30}1,2,3,pv\xa0,4": ("ok", 1, 2, 3, "pv\xa0", 4),
    None: "too_few_fields",
    "": "too_few_fields",
    "1,2,3,pv": "too_few_fields",
    "1;2;3;pv;4": "too_few_fields",
    "1,2,3,pv,": "bad_number",
    "1,2,3,pv,+": "bad_number",
    "1,2,3,pv,4.0": "bad_number",
    "1,2,3,pv,4 4": "bad_number",
    "1,2,3,pv,4\xa0": "bad_number",
    "1,2,3,pv,4\x7f": "bad_number",
    "1,2,3,pv,٤": "bad_number",
    "\ufeff1,2,3,pv,4": "bad_number",
    f"{2**63},2,3,pv,4": "bad_number",
    f"1,2,{2**31},pv,4": "bad_number",
    "user_id,item_id,category_id,behavior,event_time": "bad_number",
}

LOG_TIMES = {
    "[01/Mar/2025:00:00:00 +0000]": 1740787200,
    "[01/Mar/2025:12:30:00 +0800]": 1740787200 + 4 * 3600 + 1800,
    "[28/Feb/2025:20:30:01 -0330]": 1740787201,
    "[01/Mar/2025:18:00:00 +1800]": 1740787200,
    "[29/Feb/2024:23:59:59 +0000]": 1709251199,
    "[31/Dec/1969:23:59:59 +0000]": -1,
    "[29/Feb/2025:00:00:00 +0000]": None,
    "[00/Mar/2025:00:00:00 +0000]": None,
    "[1/Mar/2025:00:00:00 +0000]": None,
    "[01/mar/2025:00:00:00 +0000]": None,
    "[01/Mar/2025:24:00:00 +0000]": None,
    "[01/Mar/2025:00:00:60 +0000]": None,
    "[01/Mar/2025:00:00:00 +1801]": None,
    "[01/Mar/2025:00:00:00 +0060]": None,
    "[01/Mar/2025:00:00:00 +0000]\n": None,
    "[01/Mar/2025:xx:00:00 +0000]": None,
    "[01/Mar/2025:00:00:00]": None,
}


def request(time="[01/Mar/2025:00:00:00 +0000]", status="200", size="5"):
    return f'10.0.0.1 - - {time} "GET /é?q=1 HTTP/1.1" {status} {size} "host" "-" - "agent" "-"'


def parse_and_index_lines(spark, parse, lines):
    rows = parse(
        spark.createDataFrame([(line,) for line in lines], "line string")
    ).collect()
    return {row.line: row for row in rows}


def test_feed_lines_are_parsed_or_rejected_with_reason(spark):
    rows = parse_and_index_lines(
        spark, lambda lines: parse_feed(lines, "behavior"), BEHAVIOR_LINES
    )
    for line, expected in BEHAVIOR_LINES.items():
        if isinstance(expected, str):
            expected = (expected, None, None, None, None, None)
        assert rows[line][1:] == expected, repr(line)


def test_only_valid_timestamps_in_exact_format_are_accepted(spark):
    rows = parse_and_index_lines(spark, parse_requests, map(request, LOG_TIMES))
    for time, epoch_seconds in LOG_TIMES.items():
        row = rows[request(time)]
        assert row.event_time == epoch_seconds, time
        assert row.status == ("bad_time" if epoch_seconds is None else "ok"), time


def test_request_fields(spark):
    lines = [request(size=str(2**40)), request(status="2000", size="-"), request()[:70]]
    valid_row, invalid_numbers_row, truncated_row = map(
        parse_and_index_lines(spark, parse_requests, lines).get, lines
    )
    assert valid_row[1:] == ("ok", "10.0.0.1", 1740787200, "/é?q=1", 200, 2**40, '"-"')
    assert (
        invalid_numbers_row.status,
        invalid_numbers_row.http_status,
        invalid_numbers_row.bytes_sent,
    ) == ("ok", None, None)
    assert truncated_row[1:] == ("too_few_tokens", *[None] * 6)
