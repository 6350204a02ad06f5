"""DuckDB SQL for reconciliation and the payment reports."""

from tillstream.plans.orders.sql import FIRST_PAYMENTS, LOGGED_ORDERS
from tillstream.sources.sql import ARRIVAL_SECOND, EVENT_DAY, FEED_RECORDS, period_end

_TRANSACTION_CTES = f"""
pays AS (
    SELECT tx_id, seq AS pay_seq, order_id, event_type, event_time AS pay_time
    FROM {FEED_RECORDS["order"]} WHERE tx_id <> ''),
receipts AS (
    SELECT tx_id, seq AS receipt_seq, pay_channel, event_time AS receipt_time
    FROM {FEED_RECORDS["receipt"]})"""
_JOIN_CONDITION = (
    "pays.tx_id = receipts.tx_id AND receipt_time BETWEEN pay_time - 5 AND pay_time + 5"
)

MATCHING_PAIRS = f"""
WITH {_TRANSACTION_CTES}
SELECT pays.*, receipt_seq, pay_channel, receipt_time FROM pays JOIN receipts ON {_JOIN_CONDITION}
"""

RECONCILIATION = f"""
WITH {_TRANSACTION_CTES}
SELECT CASE WHEN receipt_seq IS NULL THEN 'unmatched_pay'
            WHEN pay_seq IS NULL THEN 'unmatched_receipt' ELSE 'matched' END AS status,
       coalesce(pays.tx_id, receipts.tx_id) AS tx_id, pay_seq, order_id, pay_time, receipt_seq,
       pay_channel, receipt_time
FROM pays FULL JOIN receipts ON {_JOIN_CONDITION}
"""

UNMATCHED_RECORDS = """(
    WITH records AS (
        SELECT * FROM (SELECT 'pay' AS side, seq, tx_id, event_time FROM order_log
                       UNION ALL SELECT 'receipt', seq, tx_id, event_time FROM receipt_log)
        WHERE tx_id <> '' AND event_time IS NOT NULL)
    SELECT own.*, other.seq AS nearest_seq, other.event_time - own.event_time AS gap_seconds
    FROM records own LEFT JOIN records other ON other.tx_id = own.tx_id AND other.side <> own.side
    QUALIFY row_number() OVER (
                PARTITION BY own.side, own.seq ORDER BY abs(gap_seconds), other.seq) = 1
        AND coalesce(abs(gap_seconds) > 5, true))"""

UNMATCHED_REASONS = f"""
SELECT side, seq, tx_id, if(nearest_seq IS NULL, 'no_counterpart', 'outside_interval') AS reason,
       nearest_seq, gap_seconds
FROM {UNMATCHED_RECORDS}
"""

CHANNEL_SETTLEMENT = f"""
SELECT {EVENT_DAY} AS event_day, pay_channel, count(*) AS receipts, count(delay) AS matched,
       count(delay) / count(*) AS match_rate, avg(delay) AS mean_lag_seconds
FROM (SELECT *, event_time - (
          SELECT min(pay.event_time) FROM order_log pay
          WHERE pay.tx_id = receipt.tx_id AND pay.tx_id <> ''
            AND abs(pay.event_time - receipt.event_time) <= 5) AS delay
      FROM receipt_log receipt WHERE event_time IS NOT NULL)
GROUP BY 1, 2
"""

ORDER_AUDIT = f"""
SELECT order_id, create_time, pay_time, result, pay.tx_id, receipt.seq IS NOT NULL AS settled,
       pay_channel, receipt.event_time AS receipt_time
FROM {LOGGED_ORDERS} LEFT JOIN {FIRST_PAYMENTS} pay USING (order_id)
LEFT JOIN (SELECT * FROM receipt_log WHERE tx_id <> '') receipt
  ON receipt.tx_id = pay.tx_id AND receipt.event_time BETWEEN pay_time - 5 AND pay_time + 5
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY receipt.event_time, receipt.seq) = 1
"""

FEED_PROGRESS = f"""
WITH arrivals AS (
    SELECT side, {period_end(ARRIVAL_SECOND, 3600)} AS hour_end, max(event_time) AS latest
    FROM (SELECT 'pay' AS side, event_time, arrived_at FROM order_log WHERE tx_id <> ''
          UNION ALL SELECT 'receipt', event_time, arrived_at FROM receipt_log)
    WHERE event_time IS NOT NULL GROUP BY 1, 2)
SELECT this.hour_end, max(earlier.latest) FILTER (earlier.side = 'pay') AS pay_clock,
       max(earlier.latest) FILTER (earlier.side = 'receipt') AS receipt_clock,
       if(pay_clock IS NULL OR receipt_clock IS NULL, NULL, least(pay_clock, receipt_clock))
           AS joint_clock,
       this.hour_end - joint_clock AS behind_seconds
FROM arrivals this JOIN arrivals earlier ON earlier.hour_end <= this.hour_end
GROUP BY this.hour_end
"""

DUPLICATE_PAYMENTS = """
SELECT order_id, tx_id, count(*) AS pay_rows,
       count(*) OVER (PARTITION BY order_id) AS transactions_of_order,
       count(*) OVER (PARTITION BY tx_id) AS orders_of_transaction
FROM order_log WHERE event_type = 'pay' AND order_id IS NOT NULL AND tx_id <> ''
GROUP BY order_id, tx_id QUALIFY transactions_of_order > 1 OR orders_of_transaction > 1
"""
