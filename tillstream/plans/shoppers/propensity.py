"""Next-day purchase propensity model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit

from tillstream.functions.time import DAY, period_index
from tillstream.operators.classification import (
    load_model,
    quality_report,
    save_model,
    score,
    train,
)
from tillstream.plans.shoppers.rules import BEHAVIOR_COUNTS, behavior_counts
from tillstream.sinks.tables import overwrite_table
from tillstream.sources.tables import load
from tillstream.workspace import materialize, new_scratch_path

FEATURES = (
    *BEHAVIOR_COUNTS,
    "active_days",
    "buying_days",
    "last_day_events",
    "last_day_interest",
)


def purchase_propensity_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training_days: int = 2,
) -> DataFrame:
    """Return each previously seen user's purchase score and actual outcome for the log's last day.

    Each of the `training_days` before the last is a training target, with features from all earlier
    days, so there are at most that many examples per user. The last day is held out from features
    and training. The model is saved to `model` in `output` and reloaded for scoring; the `quality`
    table holds its evaluation metrics for the last day.
    """
    output = output or new_scratch_path(spark, "purchase-propensity")
    events = load(spark, data_dir, "user_behavior", "user_id", "event_time")
    by_day = events.groupBy("user_id", period_index("event_time", DAY).alias("day"))
    daily = materialize(
        by_day.agg(count("*").alias("events"), *behavior_counts()), "user-days"
    )
    last_day = daily.agg(F.max("day")).first()[0] or 0

    train_df = materialize(
        examples(daily, range(last_day - training_days, last_day)), "examples"
    )
    save_model(spark, train(train_df, FEATURES), f"{output}/model")
    predictions = score(
        examples(daily, [last_day]), load_model(spark, f"{output}/model")
    )
    scores = predictions.selectExpr(
        "user_id", "past_events", "label = 1 AS bought", "score"
    )
    scores = overwrite_table(scores, f"{output}/scores")
    labeled_scores = scores.selectExpr("int(bought) AS label", "score")
    overwrite_table(quality_report(labeled_scores), f"{output}/quality")
    return scores


def examples(daily: DataFrame, target_days: range | list[int]) -> DataFrame:
    """Build one example per target day and previously seen user. Features come from earlier days,
    and `label` indicates a purchase on the target day."""
    history_filter = "FILTER (WHERE day < target_day)"
    previous_day_filter = "FILTER (WHERE day = target_day - 1)"
    feature_sql = {
        **{name: f"sum({name}) {history_filter}" for name in BEHAVIOR_COUNTS},
        "active_days": f"count(*) {history_filter}",
        "buying_days": f"count_if(buys > 0) {history_filter}",
        "last_day_events": f"sum(events) {previous_day_filter}",
        "last_day_interest": f"sum(carts + favs) {previous_day_filter}",
    }
    return (
        daily.withColumn("target_day", explode(lit(list(target_days))))
        .groupBy("user_id", "target_day")
        .agg(
            expr(f"sum(events) {history_filter} AS past_events"),
            expr("max(int(day = target_day AND buys > 0)) AS label"),
            *[
                expr(f"log1p(coalesce({sql}, 0)) AS {name}")
                for name, sql in feature_sql.items()
            ],
        )
        .filter("past_events > 0")
    )
