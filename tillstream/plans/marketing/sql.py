"""The app promotion counts and reports as DuckDB SQL."""

from tillstream.sources.sql import period_end, explode_window_ends

_PROMOTIONS = """(
    SELECT * FROM marketing_log
    WHERE event_time IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL')"""
_WINDOWED = f"(SELECT channel, behavior, {explode_window_ends(3_600_000, 10_000)} FROM {_PROMOTIONS})"

PROMOTIONS_BY_CHANNEL = f"""
SELECT window_end - 3600000 AS window_start, window_end, channel, behavior, count(*) AS events
FROM {_WINDOWED} GROUP BY window_end, channel, behavior
"""

PROMOTION_TOTALS = f"""
SELECT window_end - 3600000 AS window_start, window_end, 'app marketing' AS channel,
       'total' AS behavior, count(*) AS events
FROM {_WINDOWED} GROUP BY window_end
"""

PROMOTION_ROLLUP = f"""
WITH hourly AS (SELECT *, {period_end("event_time", 3_600_000)} AS window_end FROM {_PROMOTIONS})
SELECT window_end, 'detail' AS level, channel, behavior, count(*) AS events,
       count(DISTINCT user_id) AS devices
FROM hourly GROUP BY window_end, channel, behavior
UNION ALL
SELECT window_end, 'channel', channel, NULL, count(*), count(DISTINCT user_id)
FROM hourly GROUP BY window_end, channel
UNION ALL
SELECT window_end, 'total', 'app marketing', 'total', count(*), count(DISTINCT user_id)
FROM hourly GROUP BY window_end
"""

CHANNEL_CONVERSION = """
WITH journeys AS (
    SELECT channel, string_agg(behavior[1], '' ORDER BY event_time, seq) AS steps
    FROM marketing_log
    WHERE user_id IS NOT NULL AND channel IS NOT NULL AND event_time IS NOT NULL
      AND behavior IN ('CLICK', 'DOWNLOAD', 'INSTALL', 'UNINSTALL')
    GROUP BY channel, user_id)
SELECT channel, count(*) AS clicked, count(*) FILTER (steps LIKE '%C%D%') AS downloaded,
       count(*) FILTER (steps LIKE '%C%D%I%') AS installed,
       count(*) FILTER (steps LIKE '%C%D%I%U%') AS uninstalled,
       installed / clicked AS install_rate
FROM journeys WHERE steps LIKE '%C%' GROUP BY channel
"""

INSTALL_ATTRIBUTION = """
SELECT setup.seq AS install_seq, setup.user_id, click.seq AS click_seq,
       click.channel AS click_channel, setup.event_time - click.event_time AS lag_ms
FROM marketing_log setup
LEFT JOIN (SELECT * FROM marketing_log WHERE behavior = 'CLICK') click
  ON click.user_id = setup.user_id
 AND click.event_time BETWEEN setup.event_time - 3600000 AND setup.event_time
WHERE setup.behavior = 'INSTALL' AND setup.user_id IS NOT NULL AND setup.event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY setup.seq ORDER BY click.event_time DESC, click.seq DESC) = 1
"""
