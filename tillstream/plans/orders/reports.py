"""Batch reports on order payment latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, least, lit, sequence

from tillstream.functions.time import MINUTE, event_day, floor_to, period_end
from tillstream.operators.quantiles import percentile_rows
from tillstream.plans.orders.rules import PAY_LIMIT, load_order_events, milestones

LATENCY_PERCENTILES = (50, 90, 99)


def open_orders_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of orders awaiting payment and the longest wait at each minute boundary."""
    create_time = col("create_time")
    close_time = least("pay_time", create_time + PAY_LIMIT)
    # Pre-aggregate orders that are open over the same minutes before exploding the intervals.
    open_intervals = (
        _load_created_orders(spark, data_dir)
        .groupBy(
            period_end(create_time - 1, MINUTE).alias("first_check"),
            floor_to(close_time - 1, MINUTE).alias("last_check"),
        )
        .agg(count("*").alias("orders"), F.min(create_time).alias("oldest"))
        .filter("first_check <= last_check")
    )
    check_times = explode(sequence("first_check", "last_check", lit(MINUTE)))
    return (
        open_intervals.withColumn("check_time", check_times)
        .groupBy("check_time")
        .agg(
            F.sum("orders").alias("open_orders"),
            expr("max(check_time - oldest) AS longest_wait_seconds"),
        )
    )


def pay_latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment latency percentiles by order creation day."""
    paid_orders = _load_created_orders(spark, data_dir).filter("pay_time IS NOT NULL")
    latencies = paid_orders.select(
        event_day("create_time"), expr("pay_time - create_time AS latency_seconds")
    )
    return percentile_rows(
        latencies,
        "event_day",
        "latency_seconds",
        LATENCY_PERCENTILES,
        count_as="paid_orders",
    )


def _load_created_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = load_order_events(spark, data_dir).groupBy("order_id").agg(*milestones())
    return orders.filter("create_time IS NOT NULL")
