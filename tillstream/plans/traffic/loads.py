"""Incremental loads of the hourly traffic table, one per arrival date."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bool_or, col, count, expr

from tillstream.functions.bitmaps import bitmap_word_agg, cardinality, word_index
from tillstream.functions.time import arrival_day, hour_end
from tillstream.sinks.tables import KeyedTable
from tillstream.sinks.time_ranges import TimeRanges
from tillstream.sources.tables import load_views
from tillstream.workspace import new_scratch_path


def load_traffic_day(
    spark: SparkSession, data_dir: str, load_date: date, output: str
) -> DataFrame:
    """Merge the views that arrived on `load_date` (UTC) into the `hourly_traffic` table.

    Visitors are first stored as hourly bitmaps to deduplicate users across loads, then the
    affected hours are upserted. Each step is atomic, so an interrupted load is safe to retry.
    Dates can be loaded in any order. Reloading a date replaces its bitmaps, which picks up newly
    arrived files and is otherwise idempotent.
    """
    key_columns = ["window_end", "word", "arrival_day"]
    bitmap_table = KeyedTable(
        spark, f"{output}/_state/bitmaps", key_columns, time="window_end"
    )
    traffic_table = KeyedTable(spark, f"{output}/hourly_traffic", ["window_end"])
    bitmap_table.write(_build_hourly_bitmaps(load_views(spark, data_dir), load_date))
    affected_ranges = TimeRanges.covering(
        bitmap_table.changes(bitmap_table.latest()), "window_end"
    )
    traffic_table.write(
        _compute_hourly_totals(bitmap_table.read(times=affected_ranges), load_date)
    )
    return traffic_table.read()


def _build_hourly_bitmaps(views: DataFrame, load_date: date) -> DataFrame:
    day_start = datetime.combine(load_date, time(), UTC)
    arrived_at = col("arrived_at")
    return (
        views.filter(
            (arrived_at >= day_start) & (arrived_at < day_start + timedelta(days=1))
        )
        .groupBy(hour_end(), word_index("user_id"), arrival_day())
        .agg(bitmap_word_agg("user_id"), count("*").alias("views"))
    )


def _compute_hourly_totals(bitmaps: DataFrame, load_date: date) -> DataFrame:
    """Compute totals across all loads for the hours that received views on `load_date`."""
    word_keys = ["window_end", "word"]
    load_keys = ["window_end", "arrival_day"]
    return (
        bitmaps.groupingSets(
            [word_keys, load_keys], "window_end", "word", "arrival_day"
        )
        .agg(bit_or("bits").alias("bits"), F.sum("views").alias("views"))
        .groupBy("window_end")
        .agg(
            expr("sum(views) FILTER (WHERE arrival_day IS NOT NULL) AS views"),
            cardinality(expr("IF(word IS NULL, 0, bits)")).alias("visitors"),
            count("arrival_day").cast("int").alias("loads"),
            F.max("arrival_day").alias("last_load"),
            bool_or(col("arrival_day") == load_date).alias("touched"),
        )
        .filter("touched")
        .drop("touched")
    )


def hourly_traffic_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `load_traffic_day` for each arrival date, oldest first, and return hourly traffic."""
    output = new_scratch_path(spark, "hourly-traffic")
    arrival_date_rows = (
        load_views(spark, data_dir).select(arrival_day()).distinct().collect()
    )
    # If there are no views, run one empty load so the table is still created.
    for load_date in sorted(row.arrival_day for row in arrival_date_rows) or [
        date.today()
    ]:
        traffic = load_traffic_day(spark, data_dir, load_date, output)
    return traffic
