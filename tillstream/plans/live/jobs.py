"""Watermarked streaming jobs.

Each result is appended once, after the watermark passes it, and its state is then evicted. Rows
that arrive too late are written to `late_records`. When the input ends, pending results are
written to `unsettled`; a later run finalizes them.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, when

from tillstream.functions.bitmaps import bitmap_word_agg, cardinality, word_index
from tillstream.functions.columns import aggregate_columns
from tillstream.functions.time import HOUR, MINUTE, period_index
from tillstream.operators.patterns import Pattern, match_pattern
from tillstream.plans.logins.rules import (
    DISORDER_SECONDS,
    FAIL_SECONDS,
    IS_FAIL,
    fail_pairs,
)
from tillstream.plans.orders.rules import IS_MILESTONE, PAY_LIMIT, pattern_verdicts
from tillstream.sources.tables import IS_VIEW, table_path
from tillstream.streaming.inputs import feed_stream
from tillstream.streaming.options import RunOptions
from tillstream.streaming.watermarks import (
    LiveJob,
    LiveQuery,
    epoch_seconds,
    invalid_timestamp_reason,
)
from tillstream.workspace import new_scratch_path


def close_traffic_hours(
    spark: SparkSession,
    source: str,
    output: str,
    disorder: int = MINUTE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Append page views and exact unique visitors to `hours` as each hourly window closes.

    `source` holds the 'behavior' feed, as text files or in a table of feed lines.
    """
    query = LiveQuery(
        "hours",
        key=["window_end"],
        time="window_end",
        disorder=disorder,
        reach=HOUR,
        prepare=lambda records: records.filter(IS_VIEW).select("user_id", "event_time"),
        settle=_aggregate_hourly_traffic,
    )
    return _run(
        query, LiveJob(spark, "closed_hours", output, options), source, "behavior"
    )


def announce_login_fails(
    spark: SparkSession,
    source: str,
    output: str,
    within: int = FAIL_SECONDS,
    disorder: int = DISORDER_SECONDS,
    options: RunOptions | None = None,
) -> DataFrame:
    """Append each user's pairs of consecutive failures under `within` seconds apart to `warnings`.

    Each record is buffered in the state store under its own key, in two overlapping windows. Once
    the watermark passes a window, all its records are emitted together, and the pairs that start
    in its first half are matched.

    `source` holds the 'login' feed, as text files or in a table of feed lines.
    """
    window = F.window("happened_at", f"{2 * within} seconds", f"{within} seconds")
    start_condition = f"{IS_FAIL} AND event_time < window_start + {within}"
    pattern = Pattern(
        ("user_id", "window_start"), start_condition, IS_FAIL, within, strict=True
    )

    def buffer_by_window(logins: DataFrame) -> DataFrame:
        aggregates = aggregate_columns(F.max, "user_id", "event_type", "event_time")
        buffered = logins.groupBy(window, "seq").agg(*aggregates)
        return buffered.withColumn("window_start", epoch_seconds("window.start")).drop(
            "window"
        )

    query = LiveQuery(
        "warnings",
        key=["first_seq"],
        time="first_fail_time",
        disorder=disorder,
        reach=2 * within,
        prepare=lambda logins: logins.drop("ip"),
        settle=buffer_by_window,
        finish=lambda logins: fail_pairs(match_pattern(logins, pattern)),
    )
    return _run(
        query, LiveJob(spark, "live_login_fails", output, options), source, "login"
    )


def announce_order_timeouts(
    spark: SparkSession,
    source: str,
    output: str,
    limit: int = PAY_LIMIT,
    disorder: int = MINUTE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Append the payment status of each order create event to `verdicts` after `limit` seconds.

    `source` holds the 'order' feed, as text files or in a table of feed lines.
    """
    query = LiveQuery(
        "verdicts",
        key=["create_seq"],
        time="create_time",
        disorder=disorder,
        reach=2 * limit,
        prepare=_deduplicate_payments_per_second,
        settle=partial(_join_first_payments, limit=limit),
        finish=pattern_verdicts,
    )
    return _run(
        query, LiveJob(spark, "live_order_timeouts", output, options), source, "order"
    )


def _run(query: LiveQuery, job: LiveJob, source: str, feed: str) -> DataFrame:
    return query.run(
        job, feed, feed_stream(job, source, feed, unusable=invalid_timestamp_reason())
    )


def _aggregate_hourly_traffic(views: DataFrame) -> DataFrame:
    return (
        views.groupBy(F.window("happened_at", "1 hour"), word_index("user_id"))
        .agg(count("*").alias("views"), bitmap_word_agg("user_id"))
        .groupBy("window")
        .agg(F.sum("views").alias("views"), cardinality().alias("visitors"))
        .select(epoch_seconds("window.end").alias("window_end"), "views", "visitors")
    )


def _deduplicate_payments_per_second(events: DataFrame) -> DataFrame:
    """Keep all create events and each order's last payment per second, to limit join fan-out."""
    create_seq = when(col("event_type") == "create", col("seq")).alias("creation")
    grouped = events.filter(IS_MILESTONE).groupBy(
        "order_id", "event_type", "event_time", create_seq
    )
    return grouped.agg(*aggregate_columns(F.max, "seq")).drop("creation")


def _join_first_payments(events: DataFrame, limit: int) -> DataFrame:
    """Match each create event to its first payment using a left outer interval join.

    The join key includes a time bucket to spread a hot order across the state store.
    """

    def select_join_side(
        event_type: str, prefix: str, time_bucket: Column
    ) -> DataFrame:
        columns = {
            "order_id": "order",
            "seq": "seq",
            "event_time": "time",
            "happened_at": "at",
        }
        return events.filter(col("event_type") == event_type).select(
            *[col(old).alias(f"{prefix}_{new}") for old, new in columns.items()],
            time_bucket.alias(f"{prefix}_stretch"),
        )

    time_bucket = period_index("event_time", limit)
    condition = f"""first_order = then_order AND first_stretch = then_stretch
        AND then_at >= first_at AND then_at < first_at + INTERVAL {limit} SECONDS
        AND (then_time > first_time OR then_seq > first_seq)"""
    payments = select_join_side(
        "pay", "then", explode(array(time_bucket - 1, time_bucket))
    )
    pairs = select_join_side("create", "first", time_bucket).join(
        payments, expr(condition), "left"
    )
    group_keys = [col("first_order").alias("order_id"), "first_seq", "first_time"]
    grouped = pairs.drop("then_at").groupBy(
        F.window("first_at", "1 second"), *group_keys
    )
    return grouped.agg(*aggregate_columns(F.min, "then_time")).drop("window")


def traffic_closed_hours_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `close_traffic_hours` on the behaviour feed and return the hourly traffic."""
    source = table_path(data_dir, "feed_lines")
    return close_traffic_hours(spark, source, new_scratch_path(spark, "closed-hours"))


def login_fail_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `announce_login_fails` on the login feed and return the warnings."""
    source = table_path(data_dir, "feed_lines")
    return announce_login_fails(
        spark, source, new_scratch_path(spark, "live-login-fails")
    )


def order_timeout_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `announce_order_timeouts` on the order feed and return the payment statuses."""
    source = table_path(data_dir, "feed_lines")
    return announce_order_timeouts(
        spark, source, new_scratch_path(spark, "live-order-timeouts")
    )
