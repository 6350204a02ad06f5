"""DuckDB SQL queries for exact traffic metrics."""

from tillstream.sources.sql import (
    ARRIVAL_DAY,
    EVENT_DAY,
    FEED_RECORDS,
    HOUR_END,
    VIEWS,
    utc_day,
    explode_window_ends,
)

_USER_VIEWS = (
    f"(SELECT *, {HOUR_END} AS window_end FROM {VIEWS} WHERE user_id IS NOT NULL)"
)
_USER_DAYS = f"""(
    SELECT *, min(event_day) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, {EVENT_DAY} AS event_day FROM {_USER_VIEWS}))"""

HOURLY_PAGE_VIEWS = f"""
SELECT {HOUR_END} AS window_end, count(*) AS views
FROM {FEED_RECORDS["behavior"]} WHERE behavior = 'pv' GROUP BY ALL
"""

HOURLY_VISITORS = f"""
SELECT {HOUR_END} AS window_end, count(DISTINCT user_id) AS visitors
FROM {FEED_RECORDS["behavior"]} WHERE behavior = 'pv' GROUP BY ALL
"""

MERGED_HOURLY_TRAFFIC = f"""
SELECT {HOUR_END} AS window_end, count(*) AS views, count(DISTINCT user_id) AS visitors,
       count(DISTINCT {ARRIVAL_DAY})::INT AS loads, max({ARRIVAL_DAY}) AS last_load
FROM {VIEWS} GROUP BY ALL
"""

SESSIONS = """
WITH pauses AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM user_behavior WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events, count(*) FILTER (behavior = 'pv') AS views,
       count(*) FILTER (behavior = 'buy') AS buys
FROM (SELECT *, sum(if(pause > 1800, 1, 0)) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
      FROM pauses)
GROUP BY user_id, visit
"""

DAILY_VISITS = f"""
SELECT {utc_day("session_start")} AS event_day, count(*) AS visits,
       avg(session_end - session_start) AS mean_seconds, avg((events = 1)::INT) AS bounce_rate,
       avg((buys > 0)::INT) AS buying_rate
FROM ({SESSIONS}) GROUP BY 1
"""

RUNNING_VISITORS = f"""
SELECT seq, window_end,
       count(DISTINCT user_id) OVER (PARTITION BY window_end ORDER BY event_time, seq)
           AS visitors_so_far
FROM {_USER_VIEWS}
"""

SLIDING_VISITORS = f"""
SELECT window_end, count(*) AS views, count(DISTINCT user_id) AS visitors
FROM (SELECT user_id, {explode_window_ends(3600, 300)} FROM {VIEWS}) GROUP BY window_end
"""

ADDITIVE_HASH_LOSS = f"""
SELECT window_end, count(DISTINCT slot) AS bitmap_visitors, count(DISTINCT user_id) AS visitors,
       (visitors - bitmap_visitors) / visitors AS lost_share
FROM (SELECT *, list_sum([61 + ascii(symbol) FOR symbol IN string_split(user_id::VARCHAR, '')])
                % (1 << 29) AS slot
      FROM {_USER_VIEWS})
GROUP BY window_end
"""

VISITOR_ROLLUP = f"""
WITH visits AS {_USER_DAYS}
SELECT calendar.event_day,
       count(*) FILTER (visits.event_day = calendar.event_day) AS visitors,
       count(*) FILTER (first_day = calendar.event_day) AS new_visitors,
       count(DISTINCT user_id) FILTER (visits.event_day > calendar.event_day - 7) AS visitors_7d,
       count(DISTINCT user_id) AS visitors_to_date
FROM (SELECT DISTINCT event_day FROM visits) calendar
JOIN visits ON visits.event_day <= calendar.event_day
GROUP BY calendar.event_day
"""

VISITOR_RETENTION = f"""
WITH visits AS {_USER_DAYS},
cohorts AS (SELECT first_day, count(DISTINCT user_id) AS cohort_size FROM visits GROUP BY ALL)
SELECT first_day AS cohort_day, (event_day - first_day)::INT AS days_later, count(*) AS visitors,
       cohort_size, count(*) / cohort_size AS retention
FROM visits JOIN cohorts USING (first_day) GROUP BY first_day, event_day, cohort_size
"""

# Exact baselines for the sketch-based estimates.

EXACT_CATEGORY_VISITORS = f"""
SELECT window_end, category_id, count(*) AS views, count(DISTINCT user_id) AS visitors
FROM (SELECT user_id, category_id, {explode_window_ends(3600, 300)} FROM {VIEWS})
WHERE user_id IS NOT NULL AND category_id IS NOT NULL GROUP BY window_end, category_id
"""

EXACT_VISITOR_LEVELS = f"""
SELECT CASE WHEN event_day IS NULL THEN if(category_id IS NULL, 'all', 'category')
            ELSE if(category_id IS NULL, 'day', 'category_day') END AS level, *
FROM (SELECT event_day, category_id, count(*) AS views, count(DISTINCT user_id) AS visitors
      FROM (SELECT *, {EVENT_DAY} AS event_day FROM {_USER_VIEWS} WHERE category_id IS NOT NULL)
      GROUP BY CUBE (event_day, category_id))
"""
