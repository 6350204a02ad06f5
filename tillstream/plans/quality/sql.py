"""DuckDB SQL for the data quality checks."""

from tillstream.sources.sql import ARRIVAL_DAY, ARRIVAL_SECOND
from tillstream.sources.tables import LOG_FIELDS

TIMESTAMPED_ROWS = """(
    SELECT * FROM (
        SELECT 'user_behavior' AS log_name, seq, arrived_at, event_time * 1000 AS time_ms
        FROM user_behavior
        UNION ALL SELECT 'ad_click_log', seq, arrived_at, event_time * 1000 FROM ad_click_log
        UNION ALL SELECT 'login_log', seq, arrived_at, event_time * 1000 FROM login_log
        UNION ALL SELECT 'order_log', seq, arrived_at, event_time * 1000 FROM order_log
        UNION ALL SELECT 'receipt_log', seq, arrived_at, event_time * 1000 FROM receipt_log
        UNION ALL SELECT 'marketing_log', seq, arrived_at, event_time FROM marketing_log)
    WHERE time_ms IS NOT NULL)"""

_LATENESS = f"""(
    SELECT *, max(time_ms) OVER (PARTITION BY log_name ORDER BY seq) - time_ms AS lateness
    FROM {TIMESTAMPED_ROWS})"""

LATE_ROWS = f"""
SELECT log_name, {ARRIVAL_DAY} AS arrival_day, count(*) AS total_rows,
       count(*) FILTER (lateness > if(log_name = 'login_log', 5000, 0)) AS late_rows,
       max(lateness) AS max_lateness_ms
FROM {_LATENESS} GROUP BY 1, 2
"""

WATERMARK_LOSSES = f"""
SELECT log_name, count(*) AS total_rows, wait_seconds,
       count(*) FILTER (lateness > wait_seconds * 1000) AS lost_rows,
       lost_rows / total_rows AS lost_share
FROM (SELECT *, unnest([0, 1, 5, 60, 900, 3600, 21600, 86400]) AS wait_seconds FROM {_LATENESS})
GROUP BY log_name, wait_seconds
"""

_ARRIVALS = " UNION ".join(
    f"SELECT '{name}' AS log_name, {ARRIVAL_SECOND} AS moment FROM {name}"
    for name in LOG_FIELDS
)

LOG_SILENCES = f"""
SELECT log_name, moment AS silent_from,
       lead(moment) OVER (PARTITION BY log_name ORDER BY moment) AS silent_until,
       silent_until - silent_from AS silent_seconds
FROM ({_ARRIVALS}) QUALIFY silent_seconds > 3600
"""


def _quality_checks_sql(
    log_name: str, fields: str, unknown_label: str = "false"
) -> str:
    incomplete = " OR ".join(f"{field} IS NULL" for field in fields.split(","))
    return f"""
    SELECT '{log_name}' AS log_name, arrived_at, {incomplete} AS incomplete,
           {unknown_label} AS unknown_label, seq > min(seq) OVER (PARTITION BY {fields}) AS resent
    FROM {log_name}"""


_CHECKED_LOGS = [
    _quality_checks_sql(
        "user_behavior",
        "user_id, item_id, category_id, behavior, event_time",
        "behavior NOT IN ('pv', 'cart', 'fav', 'buy')",
    ),
    _quality_checks_sql("ad_click_log", "user_id, ad_id, province, city, event_time"),
    _quality_checks_sql(
        "login_log",
        "user_id, ip, event_type, event_time",
        "event_type NOT IN ('success', 'fail')",
    ),
    _quality_checks_sql(
        "order_log",
        "order_id, event_type, tx_id, event_time",
        "event_type NOT IN ('create', 'pay')",
    ),
    _quality_checks_sql("receipt_log", "tx_id, pay_channel, event_time"),
    _quality_checks_sql(
        "marketing_log",
        "user_id, behavior, channel, event_time",
        "behavior NOT IN ('CLICK', 'DOWNLOAD', 'INSTALL', 'UNINSTALL')",
    ),
]

LOG_QUALITY = f"""
SELECT log_name, {ARRIVAL_DAY} AS arrival_day, count(*) AS total_rows,
       count(*) FILTER (incomplete) AS incomplete_rows,
       count(*) FILTER (unknown_label) AS unknown_label_rows,
       count(*) FILTER (resent) AS resent_rows
FROM ({" UNION ALL ".join(_CHECKED_LOGS)})
GROUP BY 1, 2
"""
