"""DuckDB SQL for the alert feed and the cross-log reports."""

from tillstream.plans.ads.sql import NUMBERED_CLICKS
from tillstream.plans.logins.sql import CONSECUTIVE_FAILS
from tillstream.plans.payments.sql import UNMATCHED_RECORDS
from tillstream.sources.sql import ARRIVAL_SECOND, EVENT_DAY, HOUR_END, period_end

ALERTS = f"""
SELECT 'login_fail' AS kind, seq, event_time FROM {CONSECUTIVE_FAILS}
UNION ALL
SELECT 'click_limit', seq, event_time FROM {NUMBERED_CLICKS} WHERE click_no = 101
UNION ALL
SELECT 'unmatched_' || side, seq, event_time FROM {UNMATCHED_RECORDS}
UNION ALL
SELECT 'order_timeout', seq, event_time
FROM (SELECT * FROM order_log
      WHERE event_type = 'create' AND order_id IS NOT NULL AND event_time IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, seq) = 1) made
WHERE NOT EXISTS (
    SELECT * FROM order_log pay
    WHERE pay.order_id = made.order_id AND pay.event_type = 'pay'
      AND pay.event_time < made.event_time + 900)
"""

HOURLY_OVERVIEW = f"""
SELECT {HOUR_END} AS window_end, count(*) FILTER (behavior = 'pv') AS views,
       count(DISTINCT user_id) FILTER (behavior = 'pv') AS visitors,
       count(*) FILTER (origin = 'click') AS ad_clicks,
       count(*) FILTER (origin = 'login' AND event_type = 'fail') AS login_fails,
       count(DISTINCT order_id) FILTER (event_type = 'create') AS orders_created,
       count(DISTINCT order_id) FILTER (event_type = 'pay') AS orders_paid,
       count(*) FILTER (origin = 'receipt') AS receipts
FROM (SELECT *, 'behavior' AS origin FROM user_behavior
      UNION ALL BY NAME SELECT *, 'click' AS origin FROM ad_click_log
      UNION ALL BY NAME SELECT *, 'login' AS origin FROM login_log
      UNION ALL BY NAME SELECT *, 'order' AS origin FROM order_log
      UNION ALL BY NAME SELECT *, 'receipt' AS origin FROM receipt_log)
WHERE event_time IS NOT NULL GROUP BY 1
"""

DAILY_USER_RISK = f"""
SELECT user_id, {EVENT_DAY} AS event_day, count(*) FILTER (signal = 'pair') AS fail_pairs,
       count(DISTINCT ad_id) AS blocked_ads, count(ad_id) AS blocked_clicks,
       count(*) FILTER (signal = 'buy') AS buys
FROM (SELECT user_id, event_time, 'pair' AS signal FROM {CONSECUTIVE_FAILS}
      UNION ALL BY NAME
      SELECT user_id, event_time, ad_id FROM {NUMBERED_CLICKS} WHERE click_no > 100
      UNION ALL BY NAME
      SELECT user_id, event_time, 'buy' AS signal FROM user_behavior WHERE behavior = 'buy')
GROUP BY 1, 2 HAVING fail_pairs > 0 OR blocked_ads > 0
"""

_TIMED_EVENT_CTES = f"""
orders AS MATERIALIZED (
    SELECT *, {ARRIVAL_SECOND} AS came FROM order_log
    WHERE order_id IS NOT NULL AND event_time IS NOT NULL),
sides AS MATERIALIZED (
    SELECT *, {ARRIVAL_SECOND} AS came
    FROM (SELECT 'pay' AS side, tx_id, event_time, arrived_at FROM order_log
          UNION ALL
          SELECT 'receipt', tx_id, event_time, arrived_at FROM receipt_log)
    WHERE tx_id <> '' AND event_time IS NOT NULL)"""

HOURLY_UNFINISHED = f"""
WITH {_TIMED_EVENT_CTES},
hours AS MATERIALIZED (
    SELECT hour_end,
           (SELECT max(event_time) FROM orders WHERE came < hour_end) AS order_clock,
           (SELECT max(event_time) FROM sides WHERE side = 'pay' AND came < hour_end) AS pay_clock,
           (SELECT max(event_time) FROM sides WHERE side <> 'pay' AND came < hour_end)
               AS other_clock
    FROM (SELECT DISTINCT {period_end(ARRIVAL_SECOND, 3600)} AS hour_end
          FROM (SELECT arrived_at FROM order_log UNION SELECT arrived_at FROM receipt_log
                UNION SELECT arrived_at FROM ad_click_log))),
entries AS (
    SELECT hour_end, 'order' AS kind, came, order_clock < event_time + 900 AND NOT EXISTS (
        SELECT 1 FROM orders pay
        WHERE pay.order_id = own.order_id AND pay.event_type = 'pay' AND pay.came < hour_end
          AND pay.event_time - own.event_time BETWEEN 0 AND 899) AS is_held
    FROM hours JOIN orders own ON came < hour_end WHERE event_type = 'create'
    UNION ALL
    SELECT hour_end, side, came,
           (pay_clock > event_time + 5 AND other_clock > event_time + 5) IS NOT TRUE
           AND NOT EXISTS (
        SELECT 1 FROM sides other
        WHERE other.tx_id = own.tx_id AND other.side <> own.side AND other.came < hour_end
          AND abs(other.event_time - own.event_time) <= 5)
    FROM hours JOIN sides own ON came < hour_end
    UNION ALL
    SELECT hour_end, 'click_count', came, hour_end < midnight
    FROM hours JOIN (
        SELECT {period_end(ARRIVAL_SECOND, 86400)} AS midnight, min({ARRIVAL_SECOND}) AS came
        FROM ad_click_log WHERE user_id IS NOT NULL AND ad_id IS NOT NULL
        GROUP BY user_id, ad_id, midnight) ON came < hour_end
    UNION ALL
    SELECT hour_end, unnest(['order', 'pay', 'receipt', 'click_count']), NULL, NULL FROM hours)
SELECT hour_end, kind, count(*) FILTER (came >= hour_end - 3600) AS opened,
       count(*) FILTER (is_held) AS held
FROM entries GROUP BY hour_end, kind
"""


def _evaluate_alerts_sql(
    relation: str, logs: list[str], delay: int, condition: str, kind: str
) -> str:
    """Build SQL evaluating `condition` per row and wait time, on arrived rows and on all rows."""
    deadline_passed_times = ", ".join(
        f"""coalesce((SELECT min(arrived_at) FROM {log} tick
                      WHERE tick.event_time > own.event_time + wait_seconds + {delay}),
                     'infinity')""" for log in logs
    )
    return f"""
    SELECT {kind} AS kind, event_time, wait_seconds,
           {condition.format(known="other.arrived_at <= own.judged")} AS raised,
           {condition.format(known="true")} AS stands
    FROM (SELECT *, greatest(arrived_at, {deadline_passed_times}) AS judged
          FROM (SELECT *, unnest([0, 5, 60, 900, 3600]) AS wait_seconds FROM {relation}) own) own"""


_IS_KNOWN_EARLIER = (
    "{known} AND (other.event_time, other.seq) < (own.event_time, own.seq)"
)
_FOLLOWS_FAIL = f"""(
    SELECT arg_max(other.event_type IS NOT DISTINCT FROM 'fail', (other.event_time, other.seq))
    FROM logins other
    WHERE other.user_id = own.user_id AND other.event_time > own.event_time - 2 AND {_IS_KNOWN_EARLIER})"""
_IS_101ST = f"""100 = (
    SELECT count(*) FROM {NUMBERED_CLICKS} other
    WHERE other.user_id = own.user_id AND other.ad_id = own.ad_id
      AND other.event_day = own.event_day AND {_IS_KNOWN_EARLIER})"""
_TIMES_OUT = f"""NOT EXISTS (
    SELECT 1 FROM orders other WHERE other.order_id = own.order_id AND (
        other.event_type = 'create' AND {_IS_KNOWN_EARLIER}
        OR other.event_type = 'pay' AND {{known}} AND other.event_time < own.event_time + 900))"""
_HAS_NO_MATCH = """NOT EXISTS (
    SELECT 1 FROM sides other WHERE other.tx_id = own.tx_id AND other.side <> own.side
      AND {known} AND abs(other.event_time - own.event_time) <= 5)"""
_TRANSACTION_LOGS = [
    f"(SELECT * FROM sides WHERE side = '{side}')" for side in ("pay", "receipt")
]

WITHDRAWN_ALERTS = f"""
WITH {_TIMED_EVENT_CTES},
logins AS MATERIALIZED (
    SELECT * FROM login_log WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
verdicts AS (
    {_evaluate_alerts_sql("logins WHERE event_type = 'fail'", ["logins"], 0, _FOLLOWS_FAIL, "'login_fail'")}
    UNION ALL
    {_evaluate_alerts_sql(NUMBERED_CLICKS, [NUMBERED_CLICKS], 0, _IS_101ST, "'click_limit'")}
    UNION ALL
    {_evaluate_alerts_sql("orders WHERE event_type = 'create'", ["orders"], 900, _TIMES_OUT, "'order_timeout'")}
    UNION ALL
    {_evaluate_alerts_sql("sides", _TRANSACTION_LOGS, 5, _HAS_NO_MATCH, "'unmatched_' || side")})
SELECT kind, {EVENT_DAY} AS event_day, wait_seconds, count(*) AS raised,
       count(*) FILTER (stands IS NOT TRUE) AS withdrawn
FROM verdicts WHERE verdicts.raised GROUP BY 1, 2, 3
"""
