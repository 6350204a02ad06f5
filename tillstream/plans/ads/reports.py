"""Batch reports on ad clicks and the impact of the daily click limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
)

from tillstream.functions.time import DAY, HOUR, event_day, floor_to, hour_end
from tillstream.operators.asof import asof_join
from tillstream.operators.ordered import order_rows, count_before
from tillstream.operators.sliding import (
    SlidingWindow,
    sum_overlapping_spans,
    aggregate_pane_spans,
)
from tillstream.plans.ads.rules import (
    REQUIRED_CLICK_COLUMNS,
    USER_AD_KEY,
    DAILY_LIMIT,
    get_first_clicks,
    load_clicks,
    get_limit_violations,
)
from tillstream.sinks.tables import overwrite_table
from tillstream.sources.tables import load, load_views
from tillstream.sources.validation import missing_reason
from tillstream.workspace import materialize, new_scratch_path

ATTRIBUTION_SECONDS = HOUR
ROLLING_DAY_WINDOW = SlidingWindow(size=DAY, slide=1)


def ad_clicks_within_limit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = DAILY_LIMIT,
) -> DataFrame:
    """Return the first `limit` clicks per user, ad and day, numbered in event order.

    Overwrites the `passed_clicks` and `quarantine` tables in `output`. Rows missing a user, ad or
    event time are quarantined.
    """
    output = output or new_scratch_path(spark, "clean-clicks")
    reject_reason = missing_reason(REQUIRED_CLICK_COLUMNS)
    invalid_clicks = load(spark, data_dir, "ad_click_log").filter(
        reject_reason.isNotNull()
    )
    overwrite_table(
        invalid_clicks.withColumn("reason", reject_reason), f"{output}/quarantine"
    )
    passed = get_first_clicks(load_clicks(spark, data_dir).drop("arrived_at"), limit)
    return overwrite_table(passed, f"{output}/passed_clicks", time="event_time")


def ad_fraud_impact_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total clicks, blocked clicks and blocked users per day, province and city."""
    clicks = load_clicks(spark, data_dir).select("*", event_day())
    numbered = (
        order_rows(clicks, [*USER_AD_KEY, "event_day"]).add(earlier=count_before()).rows
    )
    is_blocked = col("earlier") >= DAILY_LIMIT
    return (
        numbered.groupBy("event_day", "province", "city")
        .agg(
            count("*").alias("all_clicks"),
            count_if(is_blocked).alias("blocked_clicks"),
            count_distinct(when(is_blocked, col("user_id"))).alias("blocked_users"),
        )
        .withColumn("blocked_share", expr("blocked_clicks / all_clicks"))
    )


def ad_limit_evasion(
    spark: SparkSession, data_dir: str, limit: int = DAILY_LIMIT
) -> DataFrame:
    """Find users with more than `limit` clicks on one ad in any rolling 24-hour window.

    `evaded` flags users who never exceeded the daily limit because their clicks span midnight.
    """
    spans = aggregate_pane_spans(
        load_clicks(spark, data_dir), ROLLING_DAY_WINDOW, USER_AD_KEY, clicks=count("*")
    )
    # A window ending at midnight is a calendar day, the period the daily limit applies to.
    includes_midnight = floor_to("last_end", DAY) >= col("first_end")
    return (
        sum_overlapping_spans(spans, ROLLING_DAY_WINDOW, USER_AD_KEY, ["clicks"])
        .filter(col("clicks") > limit)
        .groupBy(*USER_AD_KEY)
        .agg(
            F.min("first_end").alias("first_window_end"),
            F.max("clicks").alias("peak_clicks"),
            bool_and(~includes_midnight).alias("evaded"),
        )
    )


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ad conversion by last-click attribution on passed clicks, with a one-hour lookback."""
    passed = get_first_clicks(load_clicks(spark, data_dir)).select(
        "seq", *REQUIRED_CLICK_COLUMNS
    )
    passed = materialize(passed, "passed-clicks")
    purchases = load(spark, data_dir, "user_behavior", "user_id", "event_time").filter(
        "behavior = 'buy'"
    )
    purchases = purchases.select("user_id", "event_time", "seq")
    conversions = (
        asof_join(purchases, passed, ["user_id"], "click", before=ATTRIBUTION_SECONDS)
        .filter("click IS NOT NULL")
        .groupBy("click.ad_id")
        .agg(
            count("*").alias("buys"),
            count_distinct("click.seq").alias("converting_clicks"),
        )
    )
    return (
        passed.groupBy("ad_id")
        .agg(count("*").alias("passed_clicks"))
        .join(conversions, "ad_id", "left")
        .fillna(0, ["buys", "converting_clicks"])
        .withColumn("conversion", expr("converting_clicks / passed_clicks"))
    )


def traffic_without_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly page views and visitors, with and without the users blacklisted that day."""
    blacklist = (
        get_limit_violations(load_clicks(spark, data_dir))
        .select("user_id", "event_day")
        .distinct()
    )
    return (
        load_views(spark, data_dir)
        .groupBy(hour_end(), event_day(), "user_id")
        .count()
        .join(
            blacklist.withColumn("listed", lit(True)), ["user_id", "event_day"], "left"
        )
        .groupBy("window_end")
        .agg(
            expr("sum(count) AS views"),
            expr("count(user_id) AS visitors"),
            expr("sum(IF(listed, 0, count)) AS clean_views"),
            expr("count(user_id) - count(listed) AS clean_visitors"),
        )
    )
