"""Batch reports on app promotion. `user_id` identifies a device; times are epoch milliseconds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, grouping, when

from tillstream.functions.time import HOUR, MILLIS_PER_SECOND, period_end
from tillstream.operators.asof import asof_join
from tillstream.operators.patterns import funnel
from tillstream.plans.marketing.rules import IS_PROMOTION, TOTAL_BEHAVIOR, TOTAL_CHANNEL
from tillstream.sources.tables import load

HOUR_MILLIS = HOUR * MILLIS_PER_SECOND

INSTALL_STEPS = {
    "clicked": "CLICK",
    "downloaded": "DOWNLOAD",
    "installed": "INSTALL",
    "uninstalled": "UNINSTALL",
}


def marketing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly promotion events and devices by channel and behaviour, by channel and in total."""
    keys = ["window_end", "channel", "behavior"]
    level = when(grouping("channel") == 1, "total").when(
        grouping("behavior") == 1, "channel"
    )
    return (
        load(spark, data_dir, "marketing_log", "event_time")
        .filter(IS_PROMOTION)
        .withColumn("window_end", period_end("event_time", HOUR_MILLIS))
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.otherwise("detail").alias("level"),
            count("*").alias("events"),
            count_distinct("user_id").alias("devices"),
        )
        .selectExpr(
            "window_end",
            "level",
            f"IF(level = 'total', '{TOTAL_CHANNEL}', channel) AS channel",
            f"IF(level = 'total', '{TOTAL_BEHAVIOR}', behavior) AS behavior",
            "events",
            "devices",
        )
    )


def channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per channel at each funnel step: click, download, install, uninstall."""
    events = load(spark, data_dir, "marketing_log", "user_id", "channel", "event_time")
    steps = {
        step: col("behavior") == behavior for step, behavior in INSTALL_STEPS.items()
    }
    funnel_counts = funnel(events, "channel", "user_id", steps)
    return funnel_counts.withColumn("install_rate", expr("installed / clicked"))


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each install to the device's last click in the preceding hour, if any."""
    events = load(spark, data_dir, "marketing_log", "user_id", "event_time")
    installs = events.filter("behavior = 'INSTALL'").select(
        "user_id", "event_time", "seq"
    )
    clicks = events.filter("behavior = 'CLICK'").select(
        "user_id", "event_time", "seq", "channel"
    )
    return asof_join(
        installs, clicks, ["user_id"], "click", before=HOUR_MILLIS
    ).selectExpr(
        "seq AS install_seq",
        "user_id",
        "click.seq AS click_seq",
        "click.channel AS click_channel",
        "event_time - click.event_time AS lag_ms",
    )
