"""DuckDB SQL equivalents of the ingestion job outputs."""

from tillstream.sources.sql import MESSAGES, PARSED_FEEDS, PARSED_REQUESTS

FEED_LINES_WITH_STATUS = f"""
WITH parsed AS ({" UNION ALL BY NAME ".join(PARSED_FEEDS.values())})
SELECT seq, feed, status, user_id, item_id, category_id, behavior, ad_id, province, city, ip,
       event_type, order_id, tx_id, pay_channel, event_time
FROM parsed WHERE status = 'ok'
UNION ALL BY NAME
SELECT seq, feed, status FROM parsed WHERE status <> 'ok'
UNION ALL BY NAME
SELECT seq, feed, 'unknown_feed' AS status FROM feed_lines ANTI JOIN parsed USING (seq)
"""

REQUEST_LINES_WITH_STATUS = f"SELECT * EXCLUDE (byte_digits) FROM {PARSED_REQUESTS}"

PAYLOAD_COUNTS = """
SELECT line AS payload, count(*) AS copies FROM feed_lines WHERE feed = 'behavior' GROUP BY line
"""

SHARD_SUMMARY = f"""
SELECT shard, count(*) AS messages, count(*) - count(payload) AS null_payloads,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets
FROM {MESSAGES} GROUP BY shard
"""

DISTINCT_EVENTS = """
SELECT DISTINCT user_id, item_id, category_id, behavior, event_time
FROM user_behavior WHERE event_time IS NOT NULL
"""

FILE_METRICS = f"""
SELECT feed_lines.feed, file_name, count(*) AS total_lines,
       count(*) FILTER (status <> 'ok') AS rejected_lines,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM feed_lines JOIN ({FEED_LINES_WITH_STATUS}) USING (seq) GROUP BY ALL
"""
