"""DuckDB SQL equivalents of the click limit jobs and ad reports."""

from tillstream.sources.sql import (
    ARRIVAL_DAY,
    ARRIVAL_SECOND,
    EVENT_DAY,
    FEED_RECORDS,
    HOUR_END,
    VIEWS,
    period_end,
    explode_window_ends,
)


def _numbered_clicks_sql(clicks: str) -> str:
    return f"""(
    SELECT *, {EVENT_DAY} AS event_day,
           row_number() OVER (PARTITION BY user_id, ad_id, {EVENT_DAY} ORDER BY event_time, seq)
               AS click_no
    FROM {clicks} WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND event_time IS NOT NULL)"""


NUMBERED_CLICKS = _numbered_clicks_sql("ad_click_log")

PROVINCE_CLICKS = f"""
SELECT window_end, province, count(*) AS all_clicks,
       count(*) FILTER (click_no <= 100) AS passed_clicks
FROM (SELECT province, click_no, {explode_window_ends(3600, 5)} FROM {_numbered_clicks_sql(FEED_RECORDS["ad_click"])})
GROUP BY window_end, province
"""

BLACKLIST_WARNINGS = f"""
SELECT user_id, ad_id, event_day, event_time AS warning_time,
       'Click over 100 time today.' AS message
FROM {NUMBERED_CLICKS} WHERE click_no = 101
"""

ARRIVAL_DAY_WARNINGS = f"""
SELECT user_id, ad_id, {ARRIVAL_DAY} AS arrival_day, list(seq ORDER BY seq)[101] AS warning_seq,
       count(*) - 100 AS blocked_clicks, {period_end(ARRIVAL_SECOND, 86400)} AS reset_time
FROM ad_click_log WHERE user_id IS NOT NULL AND ad_id IS NOT NULL
GROUP BY user_id, ad_id, arrival_day, reset_time HAVING count(*) > 100
"""

PASSED_CLICKS = f"""
SELECT seq, user_id, ad_id, province, city, event_time, click_no::INT AS click_no
FROM {NUMBERED_CLICKS} WHERE click_no <= 100
"""

BLOCKED_CLICKS_BY_CITY = f"""
SELECT event_day, province, city, count(*) AS all_clicks,
       count(*) FILTER (click_no > 100) AS blocked_clicks,
       count(DISTINCT user_id) FILTER (click_no > 100) AS blocked_users,
       blocked_clicks / all_clicks AS blocked_share
FROM {NUMBERED_CLICKS} GROUP BY event_day, province, city
"""

ROLLING_DAY_OFFENDERS = f"""
SELECT user_id, ad_id, min(event_time) + 1 AS first_window_end, max(clicks) AS peak_clicks,
       max(click_no) <= 100 AS evaded
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, ad_id ORDER BY event_time
                               RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW) AS clicks
      FROM {NUMBERED_CLICKS})
WHERE clicks > 100 GROUP BY user_id, ad_id
"""

AD_CONVERSION = f"""
WITH passed AS ({PASSED_CLICKS}),
credits AS (
    SELECT passed.seq, buy.seq AS buy_seq
    FROM user_behavior buy JOIN passed
      ON passed.user_id = buy.user_id AND buy.event_time - passed.event_time BETWEEN 0 AND 3600
    WHERE buy.behavior = 'buy'
    QUALIFY row_number() OVER (
        PARTITION BY buy.seq ORDER BY passed.event_time DESC, passed.seq DESC) = 1)
SELECT ad_id, count(DISTINCT seq) AS passed_clicks, count(buy_seq) AS buys,
       count(DISTINCT seq) FILTER (buy_seq IS NOT NULL) AS converting_clicks,
       converting_clicks / passed_clicks AS conversion
FROM passed LEFT JOIN credits USING (seq) GROUP BY ad_id
"""

CLEAN_TRAFFIC = f"""
WITH blacklist AS (
    SELECT DISTINCT user_id, event_day, true AS listed FROM {NUMBERED_CLICKS} WHERE click_no > 100)
SELECT {HOUR_END} AS window_end, count(*) AS views, count(DISTINCT user_id) AS visitors,
       count(*) FILTER (listed IS NULL) AS clean_views,
       count(DISTINCT user_id) FILTER (listed IS NULL) AS clean_visitors
FROM (SELECT *, {EVENT_DAY} AS event_day FROM {VIEWS})
LEFT JOIN blacklist USING (user_id, event_day)
GROUP BY 1
"""
