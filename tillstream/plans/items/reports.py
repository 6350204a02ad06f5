"""Batch reports on item views, computed from historical behaviour events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    row_number,
)

from tillstream.functions.time import HOUR, event_day, hour_end
from tillstream.operators.ranking import format_ranking_reports, top_n_per_group
from tillstream.operators.sliding import (
    aggregate_pane_spans,
    rank_top_n_by_window,
    sum_by_window,
)
from tillstream.plans.items.rules import HOT_WINDOW, RANKING_SIZE
from tillstream.session import coalesce_partitions
from tillstream.sinks.reports import write_reports
from tillstream.sinks.revisions import RevisionStore
from tillstream.sinks.tables import overwrite_table
from tillstream.sources.tables import load_views
from tillstream.workspace import new_scratch_path

# Items with at least 0.5% of daily views must be included, and those under 0.4% excluded. The
# sketch's maximum error is 3.5 / 16384 = 0.021% of views, so the threshold is set at the midpoint.
HEAVY_HITTER_SHARE = 0.0045
HEAVY_HITTER_COUNTERS = 16384

# Range partitions per input split. Sorting rows needs several times their on-disk size.
RANGES_PER_SPLIT = 4


def item_view_counts_sliding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill view counts per item and one-hour sliding window, for use in downstream rankings.

    Overwrites the `view_counts` table in `output`.
    """
    output = output or new_scratch_path(spark, "item-views")
    # Spans are exploded after the shuffle, so AQE would produce oversized partitions.
    num_splits = load_views(spark, data_dir, "item_id").rdd.getNumPartitions()
    num_partitions = max(
        RANGES_PER_SPLIT * num_splits, spark.sparkContext.defaultParallelism
    )
    spans = _load_view_spans(spark, data_dir)
    counts = sum_by_window(spans, HOT_WINDOW, ["item_id"], ["views"], num_partitions)
    return overwrite_table(
        counts, f"{output}/view_counts", time="window_end", gather=False
    )


def hot_items_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the human-readable top-three report for every sliding window.

    Overwrites the `rankings` table in `output` and writes the text to `reports` in window order.
    """
    output = output or new_scratch_path(spark, "item-reports")
    rankings = overwrite_table(
        _compute_hot_items(spark, data_dir), f"{output}/rankings"
    )
    reports = format_ranking_reports(rankings, "item_id", "views")
    write_reports(reports, RevisionStore(spark, f"{output}/reports"))
    return reports


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range, length, best rank and peak views of each item's top-three streaks."""
    window_spec = Window.partitionBy("item_id").orderBy("window_end")
    # Gaps and islands: this difference is constant across consecutive windows.
    streak_id = (
        col("window_end")
        - row_number().over(window_spec).cast("bigint") * HOT_WINDOW.slide
    )
    return (
        _compute_hot_items(spark, data_dir)
        .withColumn("streak", streak_id)
        .groupBy("item_id", "streak")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            count("*").alias("windows"),
            F.min("rank").alias("best_rank"),
            F.max("views").alias("peak_views"),
        )
        .drop("streak")
    )


def item_mean_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean event time of views per item and hour, both as epoch seconds truncated
    toward zero and as a fractional offset in seconds from the start of the hour."""
    # Sum offsets rather than epoch timestamps, whose sum could overflow for a hot item.
    hourly_totals = (
        load_views(spark, data_dir, "item_id")
        .groupBy(hour_end(), "item_id")
        .agg(
            count("*").alias("views"), expr(f"sum(pmod(event_time, {HOUR})) AS offsets")
        )
    )
    truncation_adjustment = "IF(window_end <= 0 AND offsets % views > 0, 1, 0)"
    return hourly_totals.selectExpr(
        "window_end",
        "item_id",
        "views",
        f"window_end - {HOUR} + offsets div views + {truncation_adjustment} AS mean_time_whole",
        "offsets / views AS mean_offset",
    )


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items per category and hour, with their share of category views."""
    group_keys = ["window_end", "category_id"]
    views = load_views(spark, data_dir, "item_id", "category_id").select(
        "*", hour_end()
    )
    counts = views.groupBy(*group_keys, "item_id").agg(count("*").alias("views"))
    totals = counts.groupBy(*group_keys).agg(F.sum("views").alias("category_views"))
    return (
        top_n_per_group(counts, group_keys, [desc("views"), "item_id"], RANKING_SIZE)
        .join(totals, group_keys)
        .selectExpr(
            *group_keys, "rank", "item_id", "views", "views / category_views AS share"
        )
    )


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top three items by hour-over-hour increase in views."""
    previous_hour = (
        Window.partitionBy("item_id").orderBy("window_end").rangeBetween(-HOUR, -HOUR)
    )
    gains = (
        load_views(spark, data_dir, "item_id")
        .groupBy(hour_end(), "item_id")
        .agg(count("*").alias("views"))
        .withColumn(
            "previous_views", coalesce(F.sum("views").over(previous_hour), lit(0))
        )
        .withColumn("gain", expr("views - previous_views"))
        .filter("gain > 0")
    )
    return top_n_per_group(
        gains, ["window_end"], [desc("gain"), "item_id"], RANKING_SIZE
    ).select("window_end", "rank", "item_id", "views", "previous_views", "gain")


def heavy_hitter_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with roughly 0.5% or more of each day's views, using a fixed-size sketch."""
    # Fetch twice as many items as can reach the threshold, so overestimates cannot displace any.
    top_k = int(2 / HEAVY_HITTER_SHARE)
    frequent_items = expr(f"approx_top_k(item_id, {top_k}, {HEAVY_HITTER_COUNTERS})")
    return (
        coalesce_partitions(load_views(spark, data_dir, "item_id"))
        .groupBy(event_day())
        .agg(count("*").alias("day_views"), frequent_items.alias("frequent"))
        .select("event_day", inline("frequent").alias("item_id", "views"), "day_views")
        .filter(col("views") >= col("day_views") * HEAVY_HITTER_SHARE)
    )


def _load_view_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    views = load_views(spark, data_dir, "item_id")
    return aggregate_pane_spans(views, HOT_WINDOW, ["item_id"], views=count("*"))


def _compute_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_top_n_by_window(
        _load_view_spans(spark, data_dir), HOT_WINDOW, "item_id", "views", RANKING_SIZE
    )
