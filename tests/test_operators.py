"""Tests for window, join, graph and co-occurrence operators on data shapes absent from the shop's tables."""

import random
from bisect import bisect_left
from collections import Counter
from itertools import accumulate, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, timestamp_seconds

from tests.support.compare import collect_sorted_rows
from tillstream.operators import cooccurrence, graph
from tillstream.operators.joins import interval_join, null_safe_join
from tillstream.operators.matching import match_one_to_one
from tillstream.operators.ranking import top_n_per_group
from tillstream.operators.sliding import (
    SlidingWindow,
    aggregate_pane_spans,
    rank_top_n_by_window,
    sum_by_window,
)
from tillstream.plans.logins.rules import fail_groups


@pytest.mark.parametrize(
    "window",
    [SlidingWindow(60, 60), SlidingWindow(21, 7), SlidingWindow(100, 2)],
    ids=str,
)
def test_sliding_totals_and_rankings_match_builtin_spark_windows(spark, window):
    events = spark.range(400).selectExpr(
        "pmod(xxhash64(id), 1 + id % 9) AS key",
        "pmod(xxhash64(id, 1), 500) - 200 AS event_time",
    )
    durations = f"{window.size} seconds", f"{window.slide} seconds"
    expected = events.groupBy(
        F.window(timestamp_seconds("event_time"), *durations), "key"
    ).count()
    expected = expected.selectExpr(
        "unix_seconds(window.end) AS window_end", "key", "count"
    )
    ranked = top_n_per_group(expected, ["window_end"], [desc("count"), "key"], 2)

    spans = aggregate_pane_spans(events, window, ["key"], hits=F.count("*"))
    assert collect_sorted_rows(
        sum_by_window(spans, window, ["key"], ["hits"])
    ) == collect_sorted_rows(expected)
    assert collect_sorted_rows(
        sum_by_window(spans, window, ["key"], ["hits"], ranges=5)
    ) == collect_sorted_rows(expected)
    assert collect_sorted_rows(
        rank_top_n_by_window(spans, window, "key", "hits", 2)
    ) == collect_sorted_rows(ranked, "window_end", "rank", "key", "count")


def test_range_partitioning_balances_busy_minute_with_hot_null_key(spark):
    window = SlidingWindow(60, 10)
    events = spark.range(9000).selectExpr(
        "IF(id % 3 > 0, id, NULL) key", "id % 60 event_time"
    )
    spans = aggregate_pane_spans(events, window, ["key"], hits=F.count("*"))
    totals = sum_by_window(spans, window, ["key"], ["hits"], ranges=6)
    assert collect_sorted_rows(totals) == collect_sorted_rows(
        sum_by_window(spans, window, ["key"], ["hits"])
    )
    partition_sizes = [
        size for _, size in totals.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_window_size_must_be_multiple_of_slide():
    with pytest.raises(ValueError, match="multiple"):
        SlidingWindow(size=60, slide=7)


def test_interval_join_includes_both_bounds_of_asymmetric_interval(spark):
    left = spark.range(-60, 60).selectExpr("1 AS key", "id AS here")
    right = spark.range(-60, 60).selectExpr("1 AS key", "id AS there")
    pairs = interval_join(left, right, ["key"], "here", "there", before=2, after=7)
    expected = [
        (a, b) for a in range(-60, 60) for b in range(-60, 60) if -2 <= b - a <= 7
    ]
    assert collect_sorted_rows(pairs, "here", "there") == expected


def test_join_to_aggregate_allows_aqe_skew_optimization(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    skewed_df = session.range(0, 60_000, 1, 6).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS noise"
    )
    joined = null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == 60_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    chain = spark.range(1000).selectExpr("id AS a", "id + 1 AS b")
    star = spark.range(2000, 5000).selectExpr("id AS a", "5000L AS b")
    pair = spark.range(1).selectExpr("-1L AS a", "-2L AS b")
    iterations = []
    merge_targets = graph._merge_targets

    def merge_targets_spy(edges, seed):
        iterations.append(seed)
        return merge_targets(edges, seed)

    monkeypatch.setattr(graph, "_merge_targets", merge_targets_spy)
    components = graph.connected_components(chain.union(star).union(pair)).groupBy(
        "component"
    )
    component_stats = components.agg(F.min("node"), F.max("node"), F.count("*")).drop(
        "component"
    )
    assert collect_sorted_rows(component_stats) == [
        (-2, -1, 2),
        (0, 1000, 1001),
        (2000, 5000, 3001),
    ]
    assert len(iterations) <= 25


@pytest.mark.parametrize(
    "large", [[300, 150, 90, 70, 66], range(65, 165)], ids=["few", "many"]
)
def test_top_cooccurring_items_are_exact_with_large_baskets(spark, large):
    rng = random.Random(5)
    sizes = [*large, *[rng.randint(1, 6) for _ in range(150)]]
    baskets = [rng.sample(range(-50, 450), size) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    ranks, expected = Counter(), []
    for (item, other), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        ranks[item] += 1
        if ranks[item] <= 3:
            expected.append((item, ranks[item], other, count))

    rows = [
        (index * 2**33, item) for index, basket in enumerate(baskets) for item in basket
    ]
    basket_items = spark.createDataFrame(rows + rows[::7], "basket bigint, item bigint")
    assert collect_sorted_rows(
        cooccurrence.top_cooccurring_items(basket_items, 3)
    ) == sorted(expected)


def test_basket_with_all_items_avoids_pair_explosion(spark):
    basket_items = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    cooccurrences = cooccurrence.top_cooccurring_items(basket_items, 3)
    assert collect_sorted_rows(cooccurrences.groupBy("other").count()) == [
        (0, 199_999),
        (1, 199_999),
        (2, 199_999),
        (3, 3),
    ]


def test_hundreds_of_large_baskets_avoid_pair_explosion(spark, monkeypatch):
    input_row_counts = []
    count_pairs = cooccurrence._count_pairs

    def count_pairs_spy(contents, large):
        input_row_counts.append(contents.count())
        return count_pairs(contents, large)

    monkeypatch.setattr(cooccurrence, "_count_pairs", count_pairs_spy)
    basket_items = spark.range(200 * 400).selectExpr(
        "id div 400 AS basket", "id % 800 AS item"
    )
    cooccurrences = cooccurrence.top_cooccurring_items(basket_items, 1)
    assert collect_sorted_rows(cooccurrences.groupBy("shared").count()) == [(100, 800)]


def times_with_bounded_gaps(rng: random.Random, gaps: list[int]) -> list[int]:
    """Generate a few hours of timestamps around the Unix epoch, at most `max(gaps)` seconds apart."""
    return list(accumulate(rng.choices(gaps, k=9000), initial=-5000))


def test_login_failure_burst_is_grouped_across_hours_without_python_udf(spark, capsys):
    times = times_with_bounded_gaps(random.Random(6), [0, 1, 1, 1, 2])
    groups = []
    for time in times:
        if groups and time <= groups[-1][0] + 2:
            groups[-1].append(time)
        else:
            groups.append([time])
    logins = spark.createDataFrame(
        list(enumerate(times)), "seq bigint, event_time bigint"
    )
    warnings = fail_groups(
        logins.selectExpr("*", "1L AS user_id", "'fail' AS event_type")
    )
    expected = [(group[0], len(group)) for group in groups if len(group) > 1]
    assert collect_sorted_rows(warnings, "first_fail_time", "fails") == expected
    warnings.explain()
    assert "MapInArrow" not in capsys.readouterr().out


def test_hot_key_is_matched_one_to_one_across_hours(spark):
    left_times, right_times = (
        times_with_bounded_gaps(random.Random(seed), [0, 1, 3]) for seed in (7, 8)
    )
    expected, right_index = [], 0
    for seq, time in enumerate(left_times):
        right_index = max(right_index, bisect_left(right_times, time - 5))
        if right_index < len(right_times) and right_times[right_index] <= time + 5:
            expected.append((seq, right_index))
            right_index += 1
    rows = [
        (0, times is left_times, *row)
        for times in (left_times, right_times)
        for row in enumerate(times)
    ]
    events = spark.createDataFrame(
        rows, "key int, is_left boolean, seq bigint, event_time bigint"
    )
    pairs = collect_sorted_rows(
        match_one_to_one(events, ["key"], col("is_left"), 5), "left.seq", "right.seq"
    )
    assert [pair for pair in pairs if None not in pair] == expected
    assert len(pairs) == len(rows) - len(expected)
