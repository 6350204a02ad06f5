"""DuckDB SQL for the order outcomes and reports."""

from tillstream.sources.sql import FEED_RECORDS, floor_to, period_end


def _order_outcomes_sql(relation: str) -> str:
    return f"""(
    SELECT order_id, min(event_time) FILTER (event_type = 'create') AS create_time,
           min(event_time) FILTER (event_type = 'pay') AS pay_time,
           CASE WHEN pay_time IS NULL THEN 'order timeout'
                WHEN create_time IS NULL THEN 'already payed but not found create log'
                WHEN pay_time < create_time + 900 THEN 'payed successfully'
                ELSE 'payed but already timeout' END AS result
    FROM {relation}
    WHERE order_id IS NOT NULL AND event_time IS NOT NULL AND event_type IN ('create', 'pay')
    GROUP BY order_id)"""


LOGGED_ORDERS = _order_outcomes_sql("order_log")
FIRST_PAYMENTS = """(
    SELECT order_id, first(tx_id ORDER BY event_time, seq) AS tx_id FROM order_log
    WHERE event_type = 'pay' AND event_time IS NOT NULL GROUP BY order_id)"""

ORDER_OUTCOMES = f"SELECT * FROM {_order_outcomes_sql(FEED_RECORDS['order'])}"

DEADLINE_OUTCOMES = f"""
SELECT order_id, create_time + 900 AS deadline,
       CASE WHEN create_time IS NULL THEN 'already payed but not found create log'
            WHEN pay_time <= create_time + 900 THEN 'order payed successfully'
            ELSE 'order timeout' END AS result
FROM ({ORDER_OUTCOMES})
"""

CREATE_THEN_PAY = f"""
WITH records AS {FEED_RECORDS["order"]}
SELECT made.order_id, made.seq AS create_seq, made.event_time AS create_time,
       min(pay.event_time) AS pay_time,
       if(pay_time IS NULL, 'timeout', 'payed successfully') AS result
FROM records made LEFT JOIN (SELECT * FROM records WHERE event_type = 'pay') pay
  ON pay.order_id = made.order_id AND (pay.event_time, pay.seq) > (made.event_time, made.seq)
 AND pay.event_time < made.event_time + 900
WHERE made.event_type = 'create' GROUP BY 1, 2, 3
"""

ORDER_STATES = f"""
SELECT order_id, create_time, pay_time, tx_id, last_event_type, last_event_time, events
FROM (SELECT order_id, last(event_type ORDER BY event_time, seq) AS last_event_type,
             max(event_time) AS last_event_time, count(*) AS events
      FROM order_log WHERE order_id IS NOT NULL AND event_time IS NOT NULL GROUP BY order_id)
LEFT JOIN {LOGGED_ORDERS} USING (order_id) LEFT JOIN {FIRST_PAYMENTS} USING (order_id)
"""

HOURLY_TIMEOUT_RATE = f"""
SELECT {period_end("create_time", 3600)} AS window_end, count(*) AS created,
       count(*) FILTER (pay_time < create_time + 900) AS paid_in_time,
       count(*) FILTER (pay_time >= create_time + 900) AS paid_late,
       count(*) FILTER (pay_time IS NULL) AS unpaid, (paid_late + unpaid) / created AS timeout_rate
FROM {LOGGED_ORDERS} WHERE create_time IS NOT NULL GROUP BY 1
"""

OPEN_ORDERS = f"""
SELECT check_time, count(*) AS open_orders, check_time - min(create_time) AS longest_wait_seconds
FROM (SELECT *, {floor_to("create_time", 60)} + unnest(range(0, 1020, 60)) AS check_time
      FROM {LOGGED_ORDERS})
WHERE check_time >= create_time AND check_time < create_time + 900
  AND (pay_time IS NULL OR check_time < pay_time)
GROUP BY check_time
"""
