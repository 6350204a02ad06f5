"""Daily data quality checks for the six event logs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lag,
    lit,
    min_by,
    struct,
    unix_millis,
    when,
)

from tillstream.functions.columns import aggregate_columns, all_not_null, alias_columns
from tillstream.functions.time import DAY, HOUR, MILLIS_PER_SECOND, MINUTE, arrival_day
from tillstream.operators.joins import union_all
from tillstream.operators.lateness import with_event_clock
from tillstream.operators.quantiles import percentile_rows
from tillstream.operators.sessions import build_partial_sessions
from tillstream.plans.logins.rules import DISORDER_SECONDS
from tillstream.sources.tables import LOG_FIELDS, load

# Maps each log that has an event label to its label column and accepted values.
KNOWN_LABELS = {
    "user_behavior": ("behavior", ["pv", "cart", "fav", "buy"]),
    "login_log": ("event_type", ["success", "fail"]),
    "order_log": ("event_type", ["create", "pay"]),
    "marketing_log": ("behavior", ["CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL"]),
}

DELAY_PERCENTILES = (50, 90, 95, 99)

# Watermark delays to evaluate, in seconds.
CANDIDATE_WATERMARK_DELAYS = (0, 1, 5, MINUTE, 15 * MINUTE, HOUR, 6 * HOUR, DAY)

SILENCE_SECONDS = HOUR


def late_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that exceed the allowed lateness, per log and arrival day.

    Lateness is the log's maximum event time when a row arrived, minus the row's event time. Logins
    may be up to five seconds late; the other logs are expected to arrive in order.
    """
    lateness = col("clock") - col("event_time")
    tolerance_ms = when(
        col("log_name") == "login_log", DISORDER_SECONDS * MILLIS_PER_SECOND
    )
    return (
        with_event_clock(_load_timestamped_rows(spark, data_dir), keys=["log_name"])
        .groupBy("log_name", arrival_day())
        .agg(
            count("*").alias("total_rows"),
            count_if(lateness > tolerance_ms.otherwise(0)).alias("late_rows"),
            F.max(lateness).alias("max_lateness_ms"),
        )
    )


def watermark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an upper bound on dropped rows for each log and candidate watermark delay.

    Shows the potential data loss of each `disorder` setting for the streaming jobs.
    """
    lateness = col("clock") - col("event_time")
    dropped_counts = [
        struct(
            lit(delay_seconds).alias("wait_seconds"),
            count_if(lateness > delay_seconds * MILLIS_PER_SECOND).alias("lost_rows"),
        )
        for delay_seconds in CANDIDATE_WATERMARK_DELAYS
    ]
    return (
        with_event_clock(_load_timestamped_rows(spark, data_dir), keys=["log_name"])
        .groupBy("log_name")
        .agg(count("*").alias("total_rows"), array(*dropped_counts).alias("losses"))
        .select("log_name", "total_rows", inline("losses"))
        .withColumn("lost_share", expr("lost_rows / total_rows"))
    )


def log_silences(
    spark: SparkSession, data_dir: str, seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Find gaps longer than `seconds` between consecutive arrivals in each log.

    An idle feed stalls event time in its jobs, which delays their window results and alerts.
    """
    arrivals = union_all(
        load(spark, data_dir, log_name).selectExpr(
            f"'{log_name}' AS log_name", "unix_seconds(arrived_at) AS event_time"
        )
        for log_name in LOG_FIELDS
    )
    log_window = Window.partitionBy("log_name").orderBy("session_start")
    return (
        build_partial_sessions(arrivals, ["log_name"], seconds)
        .select(
            "log_name",
            lag("session_end").over(log_window).alias("silent_from"),
            col("session_start").alias("silent_until"),
        )
        .withColumn("silent_seconds", expr("silent_until - silent_from"))
        .filter(col("silent_seconds") > seconds)
    )


def arrival_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event-to-arrival delay percentiles per log, to help choose watermark delays."""
    delay = unix_millis("arrived_at") - col("event_time")
    delays = _load_timestamped_rows(spark, data_dir).withColumn("delay_ms", delay)
    return percentile_rows(
        delays, "log_name", "delay_ms", DELAY_PERCENTILES, "total_rows"
    )


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and arrival day, count rows with a null field or an unknown label, and resent rows.

    A row counts as resent if it duplicates all fields of an earlier row in the log, from any day.
    """
    partial_counts = union_all(
        _compute_quality_counts(load(spark, data_dir, name), name)
        for name in LOG_FIELDS
    )
    totals = aggregate_columns(
        F.sum, "total_rows", "incomplete_rows", "unknown_label_rows", "resent_rows"
    )
    return partial_counts.groupBy("log_name", "arrival_day").agg(*totals)


def _compute_quality_counts(df: DataFrame, log_name: str) -> DataFrame:
    """Compute partial quality counts in a single scan using grouping sets.

    Each day contributes its row count to `resent_rows`, and each distinct record contributes -1
    on the day it first arrived, so summing by day gives the number of duplicates.
    """
    fields = list(LOG_FIELDS[log_name])
    metrics = {
        "total_rows": count("*"),
        "incomplete_rows": count_if(~all_not_null(*fields)),
        "unknown_label_rows": count_if(_has_unknown_label(log_name)),
    }
    grouped = df.withColumn("day", arrival_day()).groupingSets(
        [fields, ["day"]], *fields, "day"
    )
    return grouped.agg(
        *alias_columns(arrival_day=min_by(arrival_day(), "seq"), **metrics)
    ).selectExpr(
        f"'{log_name}' AS log_name",
        "arrival_day",
        *[f"IF(day IS NULL, 0, {name}) AS {name}" for name in metrics],
        "IF(day IS NULL, -1, total_rows) AS resent_rows",
    )


def _has_unknown_label(log_name: str) -> Column:
    if log_name not in KNOWN_LABELS:
        return lit(False)
    label_col, labels = KNOWN_LABELS[log_name]
    return ~col(label_col).isin(labels)


def _load_timestamped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows with a non-null `event_time` from all logs, normalising it to milliseconds."""
    return union_all(
        load(spark, data_dir, log_name, "event_time").selectExpr(
            f"'{log_name}' AS log_name",
            "seq",
            f"event_time * {1 if log_name == 'marketing_log' else MILLIS_PER_SECOND} AS event_time",
            "arrived_at",
        )
        for log_name in LOG_FIELDS
    )
