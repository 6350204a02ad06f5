"""Batch reconciliation of the order history with the receipt history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, unix_seconds

from tillstream.functions.time import HOUR, event_day, period_end
from tillstream.operators.asof import asof_join
from tillstream.operators.joins import null_safe_join, union_all
from tillstream.operators.matching import match_one_to_one
from tillstream.plans.orders.rules import (
    first_event,
    load_order_events,
    milestones,
    outcome,
)
from tillstream.plans.payments.rules import (
    HAS_TRANSACTION,
    IS_PAY,
    TOLERANCE,
    both_sides,
    unmatched,
)
from tillstream.sinks.tables import overwrite_table
from tillstream.sources.tables import load
from tillstream.workspace import materialize, new_scratch_path


def tx_match_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each payment to the first available receipt, using each receipt at most once."""
    matches = match_one_to_one(
        _records(spark, data_dir), ["tx_id"], expr(IS_PAY), TOLERANCE
    )
    return matches.toDF("pay", "receipt").selectExpr(
        """CASE WHEN receipt IS NULL THEN 'unmatched_pay'
                WHEN pay IS NULL THEN 'unmatched_receipt'
                ELSE 'matched' END AS status""",
        "coalesce(pay.tx_id, receipt.tx_id) AS tx_id",
        "pay.seq AS pay_seq",
        "pay.order_id AS order_id",
        "receipt.seq AS receipt_seq",
        "receipt.event_time - pay.event_time AS lag_seconds",
    )


def unmatched_tx_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unmatched payments and receipts: no counterpart, or outside the time tolerance."""
    return unmatched(_records(spark, data_dir)).selectExpr(
        "side",
        "seq",
        "tx_id",
        "IF(nearest_seq IS NULL, 'no_counterpart', 'outside_interval') AS reason",
        "nearest_seq",
        "gap_seconds",
    )


def pay_channel_settlement_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the receipt match rate and mean lag from the earliest match, per day and channel."""
    receipts = load(spark, data_dir, "receipt_log", "event_time")
    payments = _load_transactions(spark, data_dir, "order_log").select(
        "tx_id", "seq", "event_time"
    )
    return (
        asof_join(
            receipts, payments, ["tx_id"], "pay", TOLERANCE, TOLERANCE, earliest=True
        )
        .groupBy(event_day(), "pay_channel")
        .agg(
            expr("count(*) AS receipts"),
            expr("count(pay) AS matched"),
            expr("count(pay) / count(*) AS match_rate"),
            expr("avg(event_time - pay.event_time) AS mean_lag_seconds"),
        )
    )


def order_to_receipt_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Trace every order from its creation through its first payment to the provider's receipt.

    Overwrites two tables in `output`: `audit`, and `unsettled` for paid orders without a receipt.
    """
    output = output or new_scratch_path(spark, "order-audit")
    orders = materialize(
        load_order_events(spark, data_dir)
        .filter("event_type IN ('create', 'pay')")
        .groupBy("order_id")
        .agg(*milestones(), first_event("pay", "tx_id").alias("pay"))
        .select("order_id", "create_time", "pay_time", "pay.*"),
        "orders",
    )
    receipts = _load_transactions(spark, data_dir, "receipt_log").drop("arrived_at")
    paid = orders.filter("pay_time IS NOT NULL")
    unpaid = orders.filter("pay_time IS NULL")
    paid = asof_join(
        paid, receipts, ["tx_id"], "receipt", TOLERANCE, TOLERANCE, earliest=True
    )
    audit = union_all([paid, unpaid]).select(
        "order_id",
        "create_time",
        "pay_time",
        outcome().alias("result"),
        "tx_id",
        isnotnull("receipt").alias("settled"),
        "receipt.pay_channel",
        col("receipt.event_time").alias("receipt_time"),
    )
    audit = overwrite_table(audit, f"{output}/audit")
    overwrite_table(
        audit.filter("pay_time IS NOT NULL AND NOT settled"), f"{output}/unsettled"
    )
    return audit


def reconcile_feed_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reconciliation's event-time progress per arrival hour, limited by the slower feed."""
    records = both_sides(
        _load_transactions(spark, data_dir, "order_log"),
        load(spark, data_dir, "receipt_log", "event_time"),
    )
    hourly = records.groupBy(
        period_end(unix_seconds("arrived_at"), HOUR).alias("hour_end")
    ).agg(
        expr(f"max(event_time) FILTER (WHERE {IS_PAY}) AS pay_clock"),
        expr(f"max(event_time) FILTER (WHERE NOT {IS_PAY}) AS receipt_clock"),
    )
    # An unpartitioned window is safe here: the input has only one row per hour.
    running_window = Window.orderBy("hour_end")
    min_clock_sql = """CASE WHEN pay_clock <= receipt_clock THEN pay_clock
                     WHEN pay_clock > receipt_clock THEN receipt_clock END"""
    return (
        hourly.withColumns(
            {name: F.max(name).over(running_window) for name in hourly.columns[1:]}
        )
        .withColumn("joint_clock", expr(min_clock_sql))
        .withColumn("behind_seconds", expr("hour_end - joint_clock"))
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders paid by multiple transactions, and transactions linked to multiple orders.

    A resent payment (same order and transaction) does not count as a duplicate.
    """
    payments = load(spark, data_dir, "order_log", "order_id").filter(
        "event_type = 'pay'"
    )
    pairs = payments.filter(HAS_TRANSACTION).groupBy("order_id", "tx_id")
    result = pairs = materialize(pairs.agg(count("*").alias("pay_rows")), "claims")
    for key, name in (
        ("order_id", "transactions_of_order"),
        ("tx_id", "orders_of_transaction"),
    ):
        duplicates = (
            pairs.groupBy(key).agg(count("*").alias(name)).filter(f"{name} > 1")
        )
        result = null_safe_join(result, duplicates, [key], "left").fillna(1, name)
    return result.filter("transactions_of_order > 1 OR orders_of_transaction > 1")


def _load_transactions(spark: SparkSession, data_dir: str, log_name: str) -> DataFrame:
    return load(spark, data_dir, log_name, "event_time").filter(HAS_TRANSACTION)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = [
        _load_transactions(spark, data_dir, name)
        for name in ("order_log", "receipt_log")
    ]
    return both_sides(*logs).select("side", "tx_id", "seq", "event_time", "order_id")
