"""Cross-log batch reports. Each log is aggregated separately, then the results are unioned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillstream.functions.time import event_day, hour_end
from tillstream.operators.joins import union_all
from tillstream.operators.patterns import match_pattern
from tillstream.plans.ads.rules import load_clicks, get_limit_violations
from tillstream.plans.logins.rules import fail_pairs, build_consecutive_fail_pattern
from tillstream.sources.tables import load

HOURLY_MEASURES = {
    "user_behavior": [
        "count_if(behavior = 'pv') AS views",
        "count(DISTINCT IF(behavior = 'pv', user_id, NULL)) AS visitors",
    ],
    "ad_click_log": ["count(*) AS ad_clicks"],
    "login_log": ["count_if(event_type = 'fail') AS login_fails"],
    "order_log": [
        "count(DISTINCT IF(event_type = 'create', order_id, NULL)) AS orders_created",
        "count(DISTINCT IF(event_type = 'pay', order_id, NULL)) AS orders_paid",
    ],
    "receipt_log": ["count(*) AS receipts"],
}


def shop_overview_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hour with traffic, ad click, login failure, order and receipt counts."""
    metric_dfs = [
        load(spark, data_dir, log_name, "event_time")
        .groupBy(hour_end())
        .agg(*map(expr, measures))
        for log_name, measures in HOURLY_MEASURES.items()
    ]
    return _merge_metrics(metric_dfs, ["window_end"])


def user_risk_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users with rapid login failures or blocked ad clicks, and their purchases, by day."""
    logins = load(spark, data_dir, "login_log", "user_id", "event_time")
    pairs = fail_pairs(match_pattern(logins, build_consecutive_fail_pattern()))
    violations = get_limit_violations(load_clicks(spark, data_dir))
    purchases = load(spark, data_dir, "user_behavior", "user_id", "event_time").filter(
        "behavior = 'buy'"
    )
    metric_dfs = [
        pairs.select(
            "user_id", event_day("last_fail_time"), lit(1).alias("fail_pairs")
        ),
        violations.select(
            "user_id", "event_day", lit(1).alias("blocked_ads"), "blocked_clicks"
        ),
        purchases.select("user_id", event_day(), lit(1).alias("buys")),
    ]
    return _merge_metrics(metric_dfs, ["user_id", "event_day"]).filter(
        "fail_pairs + blocked_ads > 0"
    )


def _merge_metrics(metric_dfs: list[DataFrame], keys: list[str]) -> DataFrame:
    """Union the DataFrames and sum each metric by `keys`. Missing metrics default to 0."""
    combined = union_all(metric_dfs)
    measures = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *[expr(f"coalesce(sum({m}), 0) AS {m}") for m in measures]
    )
