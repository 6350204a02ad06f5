"""A click fraud scoring model that also detects bots that stay under the daily click limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    log1p,
    pmod,
    xxhash64,
)

from tillstream.functions.time import DAY, HOUR, MINUTE, period_index
from tillstream.operators.classification import (
    load_model,
    quality_report,
    save_model,
    score,
    train,
)
from tillstream.operators.joins import union_all
from tillstream.session import map_concurrently
from tillstream.sinks.tables import overwrite_table
from tillstream.sources.tables import load
from tillstream.workspace import materialize, new_scratch_path

FEATURES = ("clicks", "ads", "provinces", "cities", "minutes", "hours", "days")
NUM_FOLDS = 3


def click_features(clicks: DataFrame) -> DataFrame:
    """Compute each user's raw click count (`all_clicks`) and log-scaled count features.

    The features count clicks and distinct ads, locations and time periods. Log scaling lets a
    linear model also capture ratios, such as clicks per ad or per hour.
    """
    dimensions = {
        "ads": col("ad_id"),
        "provinces": col("province"),
        "cities": col("city"),
        "minutes": period_index("event_time", MINUTE),
        "hours": period_index("event_time", HOUR),
        "days": period_index("event_time", DAY),
    }
    return clicks.groupBy("user_id").agg(
        count("*").alias("all_clicks"),
        log1p(count("*")).alias("clicks"),
        *[
            log1p(count_distinct(column)).alias(name)
            for name, column in dimensions.items()
        ],
    )


def click_fraud_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a fraud model on labelled users and score every user in the click log.

    A user with multiple labels is treated as fraudulent if any label is positive. Labelled users
    get out-of-fold scores from cross-validation, with evaluation metrics written to `quality` under
    `output_dir`. A model trained on all labelled users is saved to `model`, then reloaded to score
    the unlabelled users.
    """
    output_dir = output_dir or new_scratch_path(spark, "click-fraud")
    raw_labels = load(spark, data_dir, "ad_user_labels")
    labels = raw_labels.groupBy("user_id").agg(F.max("is_fraud").alias("label"))
    features = click_features(load(spark, data_dir, "ad_click_log", "user_id"))
    users = materialize(features.join(labels, "user_id", "left"), "click-features")

    is_labelled = expr("coalesce(label IN (0, 1), false)")
    labelled = users.filter(is_labelled)
    folds = [
        pmod(xxhash64("user_id"), lit(NUM_FOLDS)) == fold for fold in range(NUM_FOLDS)
    ]
    training_sets = [labelled, *[labelled.filter(~fold) for fold in folds]]
    model, *fold_models = map_concurrently(
        spark, lambda df: train(df, FEATURES), training_sets
    )
    save_model(spark, model, f"{output_dir}/model")

    fold_scores = [
        score(labelled.filter(fold), fold_model)
        for fold, fold_model in zip(folds, fold_models)
    ]
    unlabelled_scores = score(
        users.filter(~is_labelled), load_model(spark, f"{output_dir}/model")
    )
    scores = union_all([*fold_scores, unlabelled_scores]).select(
        "user_id", "all_clicks", "label", "score"
    )
    scores = overwrite_table(scores, f"{output_dir}/scores")
    overwrite_table(quality_report(scores.filter(is_labelled)), f"{output_dir}/quality")
    return scores
