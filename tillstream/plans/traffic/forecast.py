"""Hourly page view forecasting per category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, pmod, posexplode

from tillstream.functions.time import DAY, HOUR, period_index
from tillstream.sources.tables import load_views
from tillstream.workspace import materialize

HOURS_PER_DAY = DAY // HOUR

# Exponential decay factor: each day's weight relative to the following day.
DAILY_DECAY = 0.9

# The median minimises absolute error, and for count data it lies about this far below the mean.
MEAN_TO_MEDIAN_OFFSET = 1 / 3


def page_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hourly views per category for the log's last day.
    The forecast uses only data from earlier days."""
    hourly = materialize(
        load_views(spark, data_dir, "category_id")
        .groupBy(
            "category_id",
            period_index("event_time", DAY).alias("day"),
            pmod(period_index("event_time", HOUR), lit(HOURS_PER_DAY)).alias("hour"),
        )
        .agg(count("*").alias("views")),
        "hourly-views",
    )
    first_day, last_day = (
        day or 0 for day in hourly.agg(F.min("day"), F.max("day")).first()
    )
    forecast = forecast_day(hourly.filter(col("day") < last_day), first_day, last_day)
    actuals = hourly.filter(col("day") == last_day)
    return forecast.join(actuals, ["category_id", "hour"], "left").selectExpr(
        "category_id",
        f"{last_day * DAY}L + (hour + 1) * {HOUR} AS window_end",
        "coalesce(views, 0) AS views",
        "forecast",
    )


def forecast_day(history: DataFrame, first_day: int, target_day: int) -> DataFrame:
    """Forecast each hour of `target_day` from `views` per category, day and hour since `first_day`.

    The expected count is the category's exponentially weighted daily level times the hour's share
    of daily views. Shares are pooled across categories: most have too few views to estimate their
    own seasonality, and a promotional spike does not recur the next day.
    """
    total_weight = (1 - DAILY_DECAY ** max(target_day - first_day, 1)) / (
        1 - DAILY_DECAY
    )
    weight = F.pow(DAILY_DECAY, target_day - 1 - col("day")) / total_weight
    levels = history.groupBy("category_id").agg(
        F.sum(weight * col("views")).alias("level")
    )
    by_hour = dict(history.groupBy("hour").sum("views").collect())
    shares = [
        by_hour.get(hour, 0) / max(sum(by_hour.values()), 1)
        for hour in range(HOURS_PER_DAY)
    ]
    hourly = levels.select("*", posexplode(lit(shares)).alias("hour", "share"))
    median = greatest(col("level") * col("share") - MEAN_TO_MEDIAN_OFFSET, lit(0.0))
    return hourly.select("category_id", "hour", median.alias("forecast"))
