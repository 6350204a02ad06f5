"""Batch reports on purchase conversion and co-purchased items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillstream.operators.cooccurrence import top_cooccurring_items
from tillstream.operators.patterns import Pattern, funnel, match_pattern
from tillstream.plans.shoppers.rules import VIEW_THEN_BUY
from tillstream.sources.tables import load

MAX_RELATED_ITEMS = 3


def direct_buys_strict_sequence(
    spark: SparkSession, data_dir: str, pattern: Pattern = VIEW_THEN_BUY
) -> DataFrame:
    """Find views whose next event for the same user and item is a purchase within 15 minutes.

    Pass a different `pattern` to change the key, steps, contiguity or time limit.
    """
    events = load(spark, data_dir, "user_behavior", *pattern.keys, "event_time")
    attempts = match_pattern(events, pattern)
    return attempts.filter("then_seq IS NOT NULL").selectExpr(
        *pattern.keys,
        "first_seq AS view_seq",
        "first_time AS view_time",
        "then_seq AS buy_seq",
        "then_time AS buy_time",
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per category at each funnel step: view, add to cart or favourites, then buy."""
    events = load(
        spark, data_dir, "user_behavior", "user_id", "category_id", "event_time"
    )
    behavior = col("behavior")
    steps = {
        "viewers": behavior == "pv",
        "interested": behavior.isin("cart", "fav"),
        "buyers": behavior == "buy",
    }
    funnel_counts = funnel(events, "category_id", "user_id", steps)
    return funnel_counts.withColumn("conversion", expr("buyers / viewers"))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top three co-purchased items, ranked by number of shared buyers."""
    buys = load(spark, data_dir, "user_behavior", "user_id", "item_id").filter(
        "behavior = 'buy'"
    )
    baskets = buys.selectExpr("user_id AS basket", "item_id AS item")
    return top_cooccurring_items(baskets, MAX_RELATED_ITEMS).toDF(
        "item_id", "rank", "other_item_id", "shared_buyers"
    )
