"""The item rankings and reports as DuckDB SQL."""

from tillstream.sources.sql import HOUR_END, TOPIC_RECORDS, VIEWS, explode_window_ends


def _top_three_sql(key_column: str, views: str) -> str:
    return f"""
    SELECT window_end,
           row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, {key_column})::INT
               AS rank,
           {key_column}, count(*) AS views
    FROM (SELECT {key_column}, {explode_window_ends(3600, 300)} FROM {views})
    GROUP BY window_end, {key_column} QUALIFY rank <= 3"""


_ITEM_VIEWS = f"(SELECT * FROM {VIEWS} WHERE item_id IS NOT NULL)"
_TOPIC_VIEWS = f"(SELECT * FROM {TOPIC_RECORDS} WHERE behavior = 'pv')"

HOT_ITEMS = _top_three_sql("item_id", _TOPIC_VIEWS)

HOT_CATEGORIES = _top_three_sql("category_id", _TOPIC_VIEWS)

HOT_ITEMS_FROM_LATEST = f"""
WITH arrivals AS (SELECT shard, msg_offset, epoch_us(arrived_at) AS moment FROM behavior_topic),
joined AS (
    SELECT shard, max(msg_offset) AS end_offset FROM arrivals
    WHERE moment < (SELECT min(moment) + (max(moment) - min(moment) + 1) // 2 FROM arrivals)
    GROUP BY shard),
newer AS (
    SELECT * FROM {_TOPIC_VIEWS} LEFT JOIN joined USING (shard)
    WHERE end_offset IS NULL OR msg_offset > end_offset)
{_top_three_sql("item_id", "newer")}
"""

SLIDING_VIEW_COUNTS = f"""
SELECT window_end, item_id, count(*) AS views
FROM (SELECT item_id, {explode_window_ends(3600, 300)} FROM {_ITEM_VIEWS}) GROUP BY ALL
"""

HOT_ITEM_REPORTS = f"""
SELECT window_end,
       concat_ws(chr(10),
           'Time: ' || strftime(make_timestamp(window_end * 1000000), '%Y-%m-%d %H:%M:%S'),
           string_agg('NO.' || rank || ': item=' || item_id || ' views=' || views, chr(10)
                      ORDER BY rank),
           repeat('=', 48)) AS report
FROM ({_top_three_sql("item_id", _ITEM_VIEWS)}) GROUP BY window_end
"""

HOT_ITEM_STREAKS = f"""
WITH entries AS (
    SELECT *, lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end)
              IS DISTINCT FROM window_end - 300 AS enters
    FROM ({_top_three_sql("item_id", _ITEM_VIEWS)}))
SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       count(*) AS windows, min(rank) AS best_rank, max(views) AS peak_views
FROM (SELECT *, sum(enters::INT) OVER (PARTITION BY item_id ORDER BY window_end) AS streak
      FROM entries)
GROUP BY item_id, streak
"""

MEAN_VIEW_TIMES = f"""
SELECT window_end, item_id, count(*) AS views,
       (sum(event_time) // count(*))::BIGINT AS mean_time_whole,
       avg(event_time - (window_end - 3600)) AS mean_offset
FROM (SELECT *, {HOUR_END} AS window_end FROM {_ITEM_VIEWS}) GROUP BY window_end, item_id
"""

TOP_ITEMS_PER_CATEGORY = f"""
SELECT window_end, category_id,
       row_number() OVER (category_hour ORDER BY views DESC, item_id)::INT AS rank,
       item_id, views, views / sum(views) OVER category_hour AS share
FROM (SELECT {HOUR_END} AS window_end, category_id, item_id, count(*) AS views
      FROM {_ITEM_VIEWS} WHERE category_id IS NOT NULL GROUP BY ALL)
WINDOW category_hour AS (PARTITION BY window_end, category_id)
QUALIFY rank <= 3
"""

TRENDING_ITEMS = f"""
WITH hourly AS (
    SELECT {HOUR_END} AS window_end, item_id, count(*) AS views FROM {_ITEM_VIEWS} GROUP BY ALL),
gains AS (
    SELECT this.*, coalesce(earlier.views, 0) AS previous_views,
           this.views - coalesce(earlier.views, 0) AS gain
    FROM hourly this LEFT JOIN hourly earlier
    ON earlier.item_id = this.item_id AND earlier.window_end = this.window_end - 3600)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id)::INT AS rank,
       item_id, views, previous_views, gain
FROM gains WHERE gain > 0 QUALIFY rank <= 3
"""
