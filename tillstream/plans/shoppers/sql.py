"""DuckDB SQL for the shopping patterns and reports."""

from tillstream.sources.sql import TOPIC_RECORDS

_EVENTS = """(
    SELECT * FROM user_behavior
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_time IS NOT NULL)"""

DIRECT_BUYS = f"""
SELECT user_id, item_id, lag(seq) OVER in_time AS view_seq,
       lag(event_time) OVER in_time AS view_time, seq AS buy_seq, event_time AS buy_time
FROM {_EVENTS} WINDOW in_time AS (PARTITION BY user_id, item_id ORDER BY event_time, seq)
QUALIFY behavior = 'buy' AND lag(behavior) OVER in_time = 'pv' AND buy_time - view_time < 900
"""

CART_OUTCOMES = f"""
SELECT cart.user_id, cart.item_id, cart.seq AS cart_seq, cart.event_time AS cart_time,
       if(count(buy.seq) = 0, 'timeout', 'bought') AS status, min(buy.event_time) AS buy_time
FROM {_EVENTS} cart LEFT JOIN (SELECT * FROM {_EVENTS} WHERE behavior = 'buy') buy
  ON buy.user_id = cart.user_id AND buy.item_id = cart.item_id
 AND (buy.event_time, buy.seq) > (cart.event_time, cart.seq)
 AND buy.event_time < cart.event_time + 900
WHERE cart.behavior = 'cart' GROUP BY 1, 2, 3, 4
"""

PURCHASE_FUNNEL = """
WITH journeys AS (
    SELECT category_id, string_agg(behavior[1], '' ORDER BY event_time, seq) AS steps
    FROM user_behavior
    WHERE user_id IS NOT NULL AND category_id IS NOT NULL AND event_time IS NOT NULL
      AND behavior IN ('pv', 'cart', 'fav', 'buy')
    GROUP BY category_id, user_id)
SELECT category_id, count(*) AS viewers,
       count(*) FILTER (regexp_matches(steps, 'p.*[cf]')) AS interested,
       count(*) FILTER (regexp_matches(steps, 'p.*[cf].*b')) AS buyers,
       buyers / viewers AS conversion
FROM journeys WHERE contains(steps, 'p') GROUP BY category_id
"""

BOUGHT_TOGETHER = """
WITH bought AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy')
SELECT own.item_id,
       row_number() OVER (PARTITION BY own.item_id ORDER BY count(*) DESC, other.item_id)::INT
           AS rank,
       other.item_id AS other_item_id, count(*) AS shared_buyers
FROM bought own JOIN bought other ON other.user_id = own.user_id AND other.item_id <> own.item_id
GROUP BY own.item_id, other.item_id QUALIFY rank <= 3
"""

PROFILES = f"""
WITH records AS (
    SELECT user_id, category_id, behavior, event_time FROM user_behavior
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    UNION ALL
    SELECT user_id, category_id, behavior, event_time FROM {TOPIC_RECORDS}),
favourites AS (
    SELECT user_id, category_id AS top_category_id FROM records
    WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY user_id, category_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) = 1)
SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys,
       top_category_id
FROM records LEFT JOIN favourites USING (user_id) GROUP BY user_id, top_category_id
"""
