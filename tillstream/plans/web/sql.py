"""DuckDB SQL queries for URL rankings and web reports."""

from tillstream.sources.sql import HOUR_END, REQUESTS, explode_window_ends

_WINDOWED = f"""(
    SELECT path, referrer AS url, http_status, clock, {explode_window_ends(600, 5)}
    FROM (SELECT *, max(event_time) OVER (ORDER BY seq) AS clock FROM {REQUESTS}))"""

HOT_URLS = f"""
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, url)::INT AS rank,
       url, count(*) AS hits
FROM {_WINDOWED} WHERE clock < window_end + 61 GROUP BY window_end, url QUALIFY rank <= 5
"""

SERVER_ERROR_ALERTS = f"""
WITH spikes AS (
    SELECT window_end, count(*) AS requests,
           count(*) FILTER (http_status BETWEEN 500 AND 599) AS errors,
           window_end - 5 * row_number() OVER (ORDER BY window_end) AS run
    FROM {_WINDOWED} WHERE clock < window_end + 61
    GROUP BY window_end HAVING errors >= 2 AND 10 * errors >= requests)
SELECT * EXCLUDE (run), min(window_end) OVER (PARTITION BY run) AS alert_since FROM spikes
"""

HOT_PATHS = f"""
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, path)::INT AS rank,
       path, count(*) AS hits
FROM {_WINDOWED} GROUP BY window_end, path QUALIFY rank <= 5
"""

LATE_URL_HITS = f"""
SELECT window_end, url, count(*) FILTER (clock <= window_end) AS on_time_hits,
       count(*) FILTER (clock BETWEEN window_end + 1 AND window_end + 60) AS late_hits,
       count(*) FILTER (clock > window_end + 60) AS dropped_hits
FROM {_WINDOWED} GROUP BY window_end, url HAVING max(clock) > window_end
"""

SECTION_TRAFFIC = f"""
SELECT {HOUR_END} AS window_end,
       if(path LIKE '/%', '/' || split_part(split_part(path, '?', 1), '/', 2), 'other') AS section,
       count(*) AS requests, count(*) FILTER (http_status BETWEEN 400 AND 599) AS errors,
       coalesce(sum(bytes_sent) FILTER (byte_digits <= 12), 0)::BIGINT AS bytes_sent,
       count(DISTINCT ip) AS addresses
FROM {REQUESTS} GROUP BY 1, 2
"""

PAGE_RANKS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT split_part(referrer[22:-2], '?', 1) AS origin, split_part(path, '?', 1) AS goal
    FROM {REQUESTS} WHERE path LIKE '/%' AND referrer LIKE '"https://shop.example/%"'),
site AS MATERIALIZED (
    SELECT page, sum(outgoing) AS degree, count(*) OVER () AS n
    FROM (SELECT origin AS page, 1 AS outgoing FROM links UNION ALL SELECT goal, 0 FROM links)
    GROUP BY page),
scores AS (
    SELECT 0 AS iteration, page, degree, 1::DOUBLE / n AS score FROM site
    UNION ALL
    SELECT iteration + 1, page, site.degree,
           0.15::DOUBLE / n + 0.85 * (
               coalesce(received, 0) + sum(if(site.degree = 0, score, 0)) OVER () / n)
    FROM scores JOIN site USING (page)
    LEFT JOIN (SELECT goal AS page, sum(score / degree) AS received
               FROM links JOIN scores ON scores.page = origin GROUP BY goal) USING (page)
    WHERE iteration < 20)
SELECT page, score FROM scores WHERE iteration = 20
"""
