"""Personalised item recommendations based on each user's category preferences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, struct

from tillstream.functions.time import DAY, period_index
from tillstream.operators.joins import null_safe_join, union_all
from tillstream.operators.ordered import order_rows, count_before
from tillstream.operators.ranking import top_n_per_group
from tillstream.plans.shoppers.rules import USER_ITEM_KEY
from tillstream.sinks.tables import overwrite_table
from tillstream.sources.tables import load
from tillstream.workspace import materialize, materialize_with_metric, new_scratch_path

NUM_RECOMMENDATIONS = 10

# Smoothing weight of the global category distribution, as a pseudo-count of items per user.
GLOBAL_PRIOR_WEIGHT = 5


def item_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend ten unseen items to each user, holding out the log's last day for evaluation.

    Overwrites the `suggestions` table in `output`. The `quality` table counts users who interacted
    with a recommended item on the last day, for both the model and a popularity baseline.
    """
    output = output or new_scratch_path(spark, "suggestions")
    events = load(spark, data_dir, "user_behavior", *USER_ITEM_KEY, "event_time")
    day = period_index("event_time", DAY)
    last_day_start = (events.agg(F.max(day)).first()[0] or 0) * DAY
    is_history = col("event_time") < last_day_start

    model = CategoryPreferenceModel(events.filter(is_history))
    popular = materialize(
        model.popular_candidates(NUM_RECOMMENDATIONS), "popular-items"
    )
    recommendations = overwrite_table(
        model.suggest(popular, NUM_RECOMMENDATIONS), f"{output}/suggestions"
    )
    recs_by_model = {"personal": recommendations, "popular": popular}
    overwrite_table(
        count_hits(recs_by_model, events.filter(~is_history)), f"{output}/quality"
    )
    return recommendations


class CategoryPreferenceModel:
    """Models the probability of a user-item interaction as P(category | user) * P(item | category).

    P(category | user) is the category's share of the user's items, smoothed with a global prior.
    """

    def __init__(self, history: DataFrame):
        seen = history.groupBy(*USER_ITEM_KEY).agg(
            F.min("category_id").alias("category_id")
        )
        self._known, self._total = materialize_with_metric(
            seen, "known-items", count("*")
        )
        item_category_counts = self._known.groupBy("item_id", "category_id").count()
        main_category = F.max(struct("count", "category_id"))["category_id"]
        items = item_category_counts.groupBy("item_id").agg(
            main_category.alias("category_id"), F.sum("count").alias("users")
        )
        category_totals = items.groupBy("category_id").agg(
            F.sum("users").alias("category_users")
        )
        self._items = materialize(
            null_safe_join(items, category_totals, ["category_id"]), "items"
        )

    def popular_candidates(self, top_n: int) -> DataFrame:
        """Return each user's `top_n` unseen items, ranked by number of distinct users."""
        top_items = self._leading_new_items(self._known, [], top_n)
        return top_items.select("user_id", *self._items.columns)

    def suggest(self, popular: DataFrame, top_n: int) -> DataFrame:
        """Rank each user's `popular` candidates and the top unseen items in their categories.

        In other categories the score depends only on popularity, so these candidates always
        include the user's overall `top_n` items.
        """
        affinity_sql = f"coalesce(own, 0) + {GLOBAL_PRIOR_WEIGHT} * category_users / {max(self._total, 1)}"
        score = expr(f"({affinity_sql}) * users / category_users")
        item_categories = self._items.select("item_id", "category_id")
        seen = materialize(
            self._known.drop("category_id").join(item_categories, "item_id"),
            "known-listed",
        )
        user_category_counts = seen.groupBy("user_id", "category_id").agg(
            count("*").alias("own")
        )
        top_items = self._leading_new_items(seen, ["category_id"], top_n)
        personalized = null_safe_join(
            top_items, user_category_counts, ["user_id", "category_id"]
        )
        candidates = union_all([popular, personalized]).groupBy(*USER_ITEM_KEY)
        scored = candidates.agg(F.max(score).alias("chance"))
        ranked = top_n_per_group(
            scored, ["user_id"], [desc("chance"), "item_id"], top_n
        )
        return ranked.select("user_id", "rank", "item_id")

    def _leading_new_items(
        self, seen: DataFrame, group_cols: list[str], top_n: int
    ) -> DataFrame:
        """Return the `top_n` most popular unseen items in each group a user has interacted with.

        If a user has seen k items in a group, only its first `top_n` + k ranks are needed. Each
        seen item adds one candidate rank, so the cost stays linear in the size of the history.
        """
        by_popularity = self._items.withColumn("fewer", -col("users"))
        ranked_items = (
            order_rows(by_popularity, group_cols, ["fewer", "item_id"])
            .add(place=count_before())
            .rows
        )
        numbered = (
            order_rows(seen, ["user_id", *group_cols], ["item_id"])
            .add(n=count_before())
            .rows
        )
        ranks_sql = (
            f"explode(sequence(IF(n = 0, 0, n + {top_n}), n + {top_n})) AS place"
        )
        candidates = null_safe_join(
            numbered.selectExpr("user_id", *group_cols, ranks_sql),
            ranked_items,
            [*group_cols, "place"],
        )
        unseen = candidates.join(self._known, list(USER_ITEM_KEY), "anti")
        return top_n_per_group(unseen, ["user_id", *group_cols], ["place"], top_n)


def count_hits(
    recs_by_model: dict[str, DataFrame], holdout_events: DataFrame
) -> DataFrame:
    """Return one row counting, per model, the users who interacted with a recommended item."""
    all_recs = union_all(
        recs.select(*USER_ITEM_KEY, col("user_id").alias(name))
        for name, recs in recs_by_model.items()
    )
    hits = all_recs.join(
        holdout_events.select(*USER_ITEM_KEY).distinct(), list(USER_ITEM_KEY)
    )
    return hits.agg(
        *[count_distinct(name).alias(f"{name}_hits") for name in recs_by_model]
    )
