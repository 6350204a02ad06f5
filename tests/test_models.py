"""Tests that ML models beat their baselines on held-out data and handle edge cases and small inputs."""

import numpy as np
import pytest
from pyspark.sql.functions import count

from tests.support.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.support.tables import append_to_table, deliver_records
from tillstream import read_table
from tillstream.operators.classification import load_model, save_model, score, train
from tillstream.plans.ads.fraud_model import click_fraud_model
from tillstream.plans.shoppers.propensity import purchase_propensity_model
from tillstream.plans.shoppers.recommendations import item_recommendations
from tillstream.plans.shoppers.segments import visitor_segments
from tillstream.plans.traffic.forecast import page_view_forecast
from tillstream.sources.sql import HOUR_END, VIEWS, floor_to
from tillstream.workspace import materialize_with_metric

DAY = 86400


def last_day_split_sql(events: str) -> str:
    return f"""
    WITH dated AS (SELECT *, {floor_to("event_time", DAY)} AS day_start FROM {events}),
    history AS (SELECT * FROM dated WHERE day_start < (SELECT max(day_start) FROM dated)),
    last_day AS (SELECT * FROM dated WHERE day_start = (SELECT max(day_start) FROM dated))"""


def area_under_roc(scored, label_col: str) -> float:
    scores_pdf = (
        scored.where(f"{label_col} IS NOT NULL")
        .selectExpr(f"int({label_col})", "score")
        .toPandas()
    )
    is_positive = scores_pdf[label_col] == 1
    rank_sum = scores_pdf.score.rank()[is_positive].sum()
    return (rank_sum / is_positive.sum() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_trained_and_reloaded_model_scores_match_after_observing_metric(
    spark, tmp_path
):
    examples = spark.range(200).selectExpr(
        "id AS x", "id % 7 AS y", "int(id % 70 + id > 130) AS label"
    )
    examples, _ = materialize_with_metric(examples, "examples", count("*"))
    model = train(examples, ["x", "y"])
    save_model(spark, model, str(tmp_path))
    for row in (
        load_model(spark, str(tmp_path)).transform(score(examples, model)).collect()
    ):
        assert row.score == pytest.approx(row.probability[1])


FRAUD_USERS_SQL = """
SELECT user_id, all_clicks, label
FROM (SELECT user_id, count(*) AS all_clicks FROM ad_click_log GROUP BY ALL)
LEFT JOIN (SELECT user_id, max(is_fraud) AS label FROM ad_user_labels GROUP BY ALL) USING (user_id)
WHERE user_id IS NOT NULL
"""


def test_fraud_scores_separate_users_held_out_from_training(
    spark, sample_dir, tmp_path
):
    scored = click_fraud_model(spark, sample_dir, str(tmp_path))
    assert_matches_sql(
        scored.where("score BETWEEN 0 AND 1").drop("score"), FRAUD_USERS_SQL, sample_dir
    )
    auc = area_under_roc(scored, "label")
    assert auc >= 0.85
    reported_auc = read_table(spark, f"{tmp_path}/quality").first().area_under_roc
    assert reported_auc == pytest.approx(auc, abs=0.01)


def test_fraud_scores_are_constant_without_enough_labels(spark, awkward_rows, tmp_path):
    append_to_table(tmp_path, "ad_click_log", awkward_rows["ad_click_log"])
    append_to_table(tmp_path, "ad_user_labels", awkward_rows["ad_user_labels"][:4])
    scored = click_fraud_model(spark, str(tmp_path))
    assert_matches_sql(
        scored.where("score = 0.5").drop("score"), FRAUD_USERS_SQL, tmp_path
    )


def test_propensity_predicts_last_day_purchases(spark, sample_dir):
    scored = purchase_propensity_model(spark, sample_dir)
    users_sql = f"""{last_day_split_sql("user_behavior WHERE user_id IS NOT NULL")}
        SELECT user_id, count(*) AS past_events,
               user_id IN (SELECT user_id FROM last_day WHERE behavior = 'buy') AS bought
        FROM history GROUP BY user_id"""
    assert_matches_sql(
        scored.where("score BETWEEN 0 AND 1").drop("score"), users_sql, sample_dir
    )
    assert area_under_roc(scored, "bought") >= 0.7


BEHAVIOR_SPLIT_SQL = last_day_split_sql(
    "user_behavior WHERE user_id IS NOT NULL AND item_id IS NOT NULL"
)
NEW_ITEMS_SQL = f"""{BEHAVIOR_SPLIT_SQL},
popularity AS (SELECT item_id, count(DISTINCT user_id) AS users FROM history GROUP BY ALL),
new_items AS (
    SELECT user_id, item_id,
           row_number() OVER (PARTITION BY user_id ORDER BY users DESC, item_id)::INT AS rank
    FROM (SELECT * FROM (SELECT DISTINCT user_id FROM history), popularity)
    ANTI JOIN history USING (user_id, item_id))"""


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_recommends_ten_unseen_items_per_user_and_beats_popularity_baseline(
    spark, tables, request, tmp_path
):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    recommendations = item_recommendations(spark, data_dir, str(tmp_path))
    ranks_sql = f"{NEW_ITEMS_SQL} SELECT user_id, rank FROM new_items WHERE rank <= 10"
    assert_matches_sql(recommendations.drop("item_id"), ranks_sql, data_dir)

    using_clause = "USING (user_id, item_id)"
    metrics_sql = f"""{NEW_ITEMS_SQL} SELECT
        (SELECT count(*) FROM new_items SEMI JOIN suggested {using_clause}) AS new_and_distinct,
        (SELECT count(DISTINCT user_id) FROM suggested JOIN last_day {using_clause}) AS personal_hits,
        (SELECT count(DISTINCT user_id) FROM new_items JOIN last_day {using_clause} WHERE rank <= 10)
            AS popular_hits"""
    (metrics,) = run_sql(
        metrics_sql, data_dir, suggested=recommendations.toArrow()
    ).to_pylist()
    assert metrics.pop("new_and_distinct") == recommendations.count()
    assert read_table(spark, f"{tmp_path}/quality").first().asDict() == metrics
    if tables == "sample":
        assert metrics["personal_hits"] > 1.3 * metrics["popular_hits"]


def test_forecast_beats_historical_mean_baseline(spark, sample_dir):
    forecast = page_view_forecast(spark, sample_dir)
    reference_sql = f"""{last_day_split_sql(f"{VIEWS} WHERE category_id IS NOT NULL")}
        SELECT category_id, window_end, coalesce(views, 0) AS views, flat
        FROM (SELECT category_id, start + unnest(range(3600, {DAY} + 1, 3600)) AS window_end,
                     earlier_views / (start - (SELECT min(day_start) FROM dated)) * 3600 AS flat
              FROM (SELECT category_id, count(*) AS earlier_views FROM history GROUP BY ALL),
                   (SELECT max(day_start) AS start FROM dated))
        LEFT JOIN (SELECT category_id, {HOUR_END} AS window_end, count(*) AS views
                   FROM last_day GROUP BY ALL) USING (category_id, window_end)"""
    actual_views = forecast.where("forecast >= 0").drop("forecast")
    assert_matches_sql(
        actual_views, f"SELECT * EXCLUDE (flat) FROM ({reference_sql})", sample_dir
    )
    baseline_error = run_sql(
        f"SELECT sum(abs(views - flat)) FROM ({reference_sql})", sample_dir
    )[0][0].as_py()
    assert (
        forecast.selectExpr("sum(abs(views - forecast))").first()[0]
        < 0.9 * baseline_error
    )


def test_forecast_has_no_data_leakage_from_target_day(spark, tmp_path):
    deliver_records(
        tmp_path, "user_behavior", [(1, 1, 1, "pv", t) for t in (0, 4000, DAY)]
    )
    initial_forecast = collect_sorted_rows(
        page_view_forecast(spark, str(tmp_path)).drop("views")
    )
    deliver_records(
        tmp_path, "user_behavior", [(1, 1, c, "pv", DAY + 9000) for c in (1, 2)], 4
    )
    assert (
        collect_sorted_rows(page_view_forecast(spark, str(tmp_path)).drop("views"))
        == initial_forecast
    )


def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, sample_dir, tmp_path
):
    users = visitor_segments(spark, sample_dir, str(tmp_path))
    counts_sql = """
        SELECT user_id, count(*) FILTER (behavior = 'pv') AS views,
               count(*) FILTER (behavior = 'cart') AS carts,
               count(*) FILTER (behavior = 'fav') AS favs,
               count(*) FILTER (behavior = 'buy') AS buys
        FROM user_behavior WHERE user_id IS NOT NULL GROUP BY user_id"""
    assert_matches_sql(users.drop("segment"), counts_sql, sample_dir)

    users_pdf = users.toPandas()
    points = np.log1p(users_pdf.iloc[:, 1:5].to_numpy())
    segment_ids = users_pdf.segment.to_numpy()
    centroids = np.array(
        [points[segment_ids == segment_id].mean(axis=0) for segment_id in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segment_ids).mean() >= 0.95
    assert ((points - centroids[segment_ids]) ** 2).sum() <= len(points) * points.var(
        axis=0
    ).sum() / 2
    saved_segments = np.array(
        collect_sorted_rows(read_table(spark, f"{tmp_path}/segments"))
    )
    np.testing.assert_allclose(
        saved_segments[:, 1:], np.column_stack([np.bincount(segment_ids), centroids])
    )


@pytest.mark.parametrize("distinct", [1, 4])
def test_few_distinct_feature_vectors_get_one_segment_each(spark, tmp_path, distinct):
    views = [
        (user, 1, 1, "pv", 0)
        for user in range(40)
        for _ in range(min(user + 1, distinct))
    ]
    deliver_records(tmp_path, "user_behavior", views)
    segment_views = collect_sorted_rows(
        visitor_segments(spark, str(tmp_path)).select("segment", "views").distinct()
    )
    assert [segment for segment, _ in segment_views] == list(range(distinct))


def test_recommends_next_items_in_category_when_top_items_are_already_seen(
    spark, tmp_path
):
    niche_views = [
        (user, item, 1, "pv", 0)
        for item in range(12)
        for user in (1, 2)
        if user == 2 or item < 10
    ]
    popular_views = [
        (user, item, 2, "pv", 0) for item in range(100, 200) for user in (3, 4, 5)
    ]
    deliver_records(
        tmp_path, "user_behavior", [*niche_views, *popular_views, (1, 0, 1, "pv", DAY)]
    )
    recommendations = item_recommendations(spark, str(tmp_path)).where(
        "user_id = 1 AND rank <= 3"
    )
    assert collect_sorted_rows(recommendations, "rank", "item_id") == [
        (1, 10),
        (2, 11),
        (3, 100),
    ]
