"""Daily click limit rules: the first clicks per user, ad and day pass, and the rest are blocked."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillstream.functions.time import DAY, event_day, floor_to
from tillstream.operators.ordered import EVENT_ORDER
from tillstream.operators.ranking import top_n_per_group
from tillstream.sources.tables import load

DAILY_LIMIT = 100

# Downstream consumers depend on the exact wording of the blacklist warning.
WARNING_MESSAGE = "Click over {limit} time today."

USER_AD_KEY = ("user_id", "ad_id")
REQUIRED_CLICK_COLUMNS = (*USER_AD_KEY, "event_time")


def load_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the click log rows with a non-null user, ad and event time."""
    return load(spark, data_dir, "ad_click_log", *REQUIRED_CLICK_COLUMNS)


def get_first_clicks(clicks: DataFrame, count: int = DAILY_LIMIT) -> DataFrame:
    """Return the first `count` clicks per user, ad and UTC day, numbered in `click_no`."""
    return top_n_per_group(
        clicks,
        [*USER_AD_KEY, floor_to("event_time", DAY)],
        EVENT_ORDER,
        count,
        "click_no",
    )


def get_first_blocked_clicks(clicks: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Return the first click that exceeds the limit for each user, ad and day."""
    return (
        get_first_clicks(clicks, limit + 1)
        .filter(col("click_no") > limit)
        .drop("click_no")
    )


def build_blacklist_warnings(
    blocked_clicks: DataFrame, limit: int = DAILY_LIMIT
) -> DataFrame:
    """Build one warning per user, ad and day, timestamped at the first blocked click."""
    return (
        blocked_clicks.groupBy(*USER_AD_KEY, event_day())
        .agg(F.min("event_time").alias("warning_time"))
        .withColumn("message", lit(WARNING_MESSAGE.format(limit=limit)))
    )


def get_limit_violations(clicks: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Return each user, ad and `event_day` over the limit, with its `blocked_clicks` count."""
    daily_counts = clicks.groupBy(*USER_AD_KEY, event_day()).agg(
        (F.count("*") - limit).alias("blocked_clicks")
    )
    return daily_counts.filter("blocked_clicks > 0")
