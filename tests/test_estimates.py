"""Test that approximate queries stay within error bounds and their exact columns are correct."""

from bisect import bisect_left, bisect_right
from itertools import product

import pytest

from tests.support.compare import run_sql
from tests.support.tables import deliver_lines
from tillstream.plans.items.reports import heavy_hitter_items_approx
from tillstream.plans.orders.reports import pay_latency_quantiles_approx
from tillstream.plans.orders.sql import LOGGED_ORDERS
from tillstream.plans.quality.reports import arrival_delay_quantiles_approx
from tillstream.plans.quality.sql import TIMESTAMPED_ROWS
from tillstream.plans.traffic.jobs import (
    category_visitors_sliding_approx,
    estimate_visitors,
)
from tillstream.plans.traffic.reports import uv_sketch_rollup
from tillstream.plans.traffic.sql import EXACT_CATEGORY_VISITORS, EXACT_VISITOR_LEVELS
from tillstream.sinks.tables import open_table
from tillstream.sources.sql import EVENT_DAY, VIEWS, utc_day
from tillstream.sources.tables import table_path


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write users and items far beyond sketch capacity, with items near the 0.5% threshold."""
    data_dir = str(tmp_path_factory.mktemp("crowded"))
    spark.range(300_000).selectExpr(
        "id AS seq",
        "pmod(xxhash64(id), 200000) AS user_id",
        "IF(id % 4 = 0, -bigint(sqrt(pmod(xxhash64(id, 1), 3600))), id) AS item_id",
        "int(id % 3) AS category_id",
        "'pv' AS behavior",
        "86400 - 3000 + id div 50 AS event_time",
        "timestamp_seconds(id) AS arrived_at",
    ).write.parquet(table_path(data_dir, "user_behavior"))
    return data_dir


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def index_by_key(table, *key_cols):
    rows_by_key = {
        tuple(row[name] for name in key_cols): row for row in table.to_pylist()
    }
    assert len(rows_by_key) == table.num_rows > 0
    return rows_by_key


@pytest.mark.parametrize("data_dir", ["awkward", "crowded"], indirect=True)
@pytest.mark.parametrize(
    ("query", "sql", "key"),
    [
        (uv_sketch_rollup, EXACT_VISITOR_LEVELS, ("level", "event_day", "category_id")),
        (
            category_visitors_sliding_approx,
            EXACT_CATEGORY_VISITORS,
            ("window_end", "category_id"),
        ),
    ],
    ids=["rollup", "sliding"],
)
def test_visitor_sketches_are_within_five_percent(spark, data_dir, query, sql, key):
    estimated = index_by_key(query(spark, data_dir).toArrow(), *key)
    exact = index_by_key(run_sql(sql, data_dir), *key)
    assert estimated.keys() == exact.keys()
    for group, expected in exact.items():
        assert estimated[group]["views"] == expected["views"]
        assert estimated[group]["visitors"] == pytest.approx(
            expected["visitors"], rel=0.05, abs=2
        )


@pytest.mark.parametrize("data_dir", ["sample", "awkward", "crowded"], indirect=True)
def test_finds_all_heavy_hitters_with_bounded_count_error(spark, data_dir):
    sql = f"""
        SELECT *, sum(views) OVER (PARTITION BY event_day)::BIGINT AS day_views
        FROM (SELECT {EVENT_DAY} AS event_day, item_id, count(*) AS views
              FROM {VIEWS} WHERE item_id IS NOT NULL GROUP BY ALL)"""
    exact = index_by_key(run_sql(sql, data_dir), "event_day", "item_id")
    estimated = index_by_key(
        heavy_hitter_items_approx(spark, data_dir).toArrow(), "event_day", "item_id"
    )
    view_shares = {key: row["views"] / row["day_views"] for key, row in exact.items()}
    assert {
        key for key, share in view_shares.items() if share >= 0.005
    } <= estimated.keys()
    for key, row in estimated.items():
        assert view_shares[key] >= 0.004
        assert row["day_views"] == exact[key]["day_views"]
        assert abs(row["views"] - exact[key]["views"]) <= 0.001 * row["day_views"]


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
@pytest.mark.parametrize(
    ("query", "values", "percentiles", "slack"),
    [
        (
            arrival_delay_quantiles_approx,
            f"SELECT log_name, epoch_us(arrived_at) // 1000 - time_ms FROM {TIMESTAMPED_ROWS}",
            (50, 90, 95, 99),
            0.1,
        ),
        (
            pay_latency_quantiles_approx,
            f"SELECT {utc_day('create_time')}, pay_time - create_time FROM {LOGGED_ORDERS}",
            (50, 90, 99),
            0.5,
        ),
    ],
    ids=["delays", "latencies"],
)
def test_percentile_rank_error_is_within_tolerance(
    spark, data_dir, query, values, percentiles, slack
):
    sql = f"SELECT g, list(v ORDER BY v) FROM ({values}) AS t(g, v) WHERE v IS NOT NULL GROUP BY g"
    values_by_group = dict(zip(*run_sql(sql, data_dir).to_pydict().values()))
    rows = sorted(query(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(
        product(sorted(values_by_group), percentiles)
    )
    for group, percentile, group_size, value in rows:
        sorted_values = values_by_group[group]
        assert group_size == len(sorted_values) and value in sorted_values
        assert (
            bisect_left(sorted_values, value) <= (percentile + slack) / 100 * group_size
        )
        assert (
            bisect_right(sorted_values, value)
            >= (percentile - slack) / 100 * group_size
        )


def test_bloom_filter_undercounts_within_one_percent_and_ignores_replays(
    spark, tmp_path
):
    # This gives the same fill ratio as a default-sized filter with 4.1 million visitors.
    num_visitors, num_bits = 32_000, 2**22
    lines = [f"{user_id},1,1,pv,100" for user_id in range(num_visitors)]
    source = deliver_lines(tmp_path, "behavior", lines)
    (estimate,) = estimate_visitors(
        spark, source, str(tmp_path / "job"), num_bits
    ).collect()
    assert 0.99 * num_visitors <= estimate.visitors < num_visitors
    deliver_lines(tmp_path, "behavior", lines, first_seq=num_visitors + 1)
    assert estimate_visitors(
        spark, source, str(tmp_path / "job"), num_bits
    ).collect() == [estimate]
    state_table = open_table(spark, f"{tmp_path}/job/_state/bitmaps")
    assert sum(8 * len(row.bits) for row in state_table.read().collect()) <= num_bits
    assert state_table.changes(state_table.latest()).isEmpty()
