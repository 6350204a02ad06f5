"""Test the content, location and timing of streaming job outputs, using synthetic log lines."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.tables import (
    append_to_table,
    deliver_lines,
    deliver_records,
    make_log_line,
)
from tillstream import RunOptions, read_table
from tillstream.operators.sliding import SlidingWindow, aggregate_pane_spans
from tillstream.plans.ads import jobs as ads
from tillstream.plans.ingest.monitor import monitor_feeds
from tillstream.plans.items import jobs as items
from tillstream.plans.logins import jobs as logins
from tillstream.plans.orders import jobs as orders
from tillstream.plans.payments import jobs as payments
from tillstream.plans.shoppers.profiles import maintain_profiles
from tillstream.plans.traffic import jobs as traffic
from tillstream.plans.web import jobs as web
from tillstream.plans.web.alerts import alert_on_server_errors
from tillstream.plans.web.sql import HOT_URLS
from tillstream.sinks.tables import open_table
from tillstream.sinks.time_ranges import TimeRanges
from tillstream.sources.tables import table_path
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.job import Job
from tillstream.streaming.windows import RANKING_KEY, RankingView

INCREMENTAL_OPTIONS = RunOptions(more_to_come=True)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def written(spark, output):
    return lambda table, *columns: collect_sorted_rows(
        read_table(spark, f"{output}/{table}"), *columns
    )


def count_written_rows(spark, path: str) -> int:
    """Count the change records, including deletes, across all revisions of a table."""
    table = open_table(spark, path)
    return sum(table.changes(revision).count() for revision in table.revisions())


def test_emits_paid_orders_immediately_and_timeouts_at_deadline(
    spark, tmp_path, output, written
):
    source = deliver_lines(
        tmp_path, "order", ["1,create,,0", "2,create,,0", "1,pay,a,59"]
    )
    orders.match_orders_and_payments(
        spark, source, output, limit=60, options=INCREMENTAL_OPTIONS
    )
    assert written("paid") == [(1, 0, 59, "payed successfully")]
    assert written("exceptions") == []

    deliver_lines(tmp_path, "order", ["3,create,,60"], first_seq=4)
    orders.match_orders_and_payments(
        spark, source, output, limit=60, options=INCREMENTAL_OPTIONS
    )
    assert written("exceptions") == [(2, 0, None, "order timeout")]

    deliver_lines(tmp_path, "order", ["2,pay,b,30"], first_seq=5)
    orders.match_orders_and_payments(
        spark, source, output, limit=60, options=INCREMENTAL_OPTIONS
    )
    assert written("paid", "order_id") == [(1,), (2,)]
    assert written("exceptions") == []

    orders.match_orders_and_payments(spark, source, output, limit=60)
    assert written("exceptions") == [(3, 60, None, "order timeout")]
    assert [
        count_written_rows(spark, f"{output}/{name}") for name in ("paid", "exceptions")
    ] == [2, 3]


def test_stalled_feed_does_not_mark_payments_unmatched(
    spark, tmp_path, output, written
):
    payments_path = deliver_lines(
        tmp_path / "a", "order", ["1,pay,a,100", "2,pay,b,100", "3,create,,900"]
    )
    receipts_path = deliver_lines(tmp_path / "b", "receipt", ["c,card,50"])
    payments.reconcile_payments(
        spark, payments_path, receipts_path, output, options=INCREMENTAL_OPTIONS
    )
    assert written("unmatched_pays") == []

    deliver_lines(tmp_path / "b", "receipt", ["a,card,105", "b,card,106"], first_seq=2)
    payments.reconcile_payments(
        spark, payments_path, receipts_path, output, options=INCREMENTAL_OPTIONS
    )
    assert written("matched", "tx_id") == [("a",)]
    assert written("unmatched_pays", "tx_id") == [("b",)]
    assert written("unmatched_receipts", "tx_id") == [("c",)]


def test_late_click_replaces_counted_click_without_duplicate_warning(
    spark, tmp_path, output, written
):
    clicks = ["1,9,north,town,10", "1,9,north,town,11", "1,9,south,town,11"]
    source = deliver_lines(tmp_path, "ad_click", clicks)
    ads.count_clicks_by_province(spark, source, output, limit=2)
    deliver_lines(tmp_path, "ad_click", ["1,9,south,town,9"], first_seq=4)
    counts_df = ads.count_clicks_by_province(spark, source, output, limit=2)
    assert collect_sorted_rows(counts_df.filter("window_end = 15")) == [
        (15, "north", 2, 1),
        (15, "south", 2, 1),
    ]
    assert written("blacklist", "warning_time", "message") == [
        (11, "Click over 2 time today.")
    ]
    assert count_written_rows(spark, f"{output}/blacklist") == 1


def test_click_limit_applies_in_arrival_order(spark, tmp_path, output, written):
    clicks = [(1, 9, "north", "town", ts) for ts in (30, None, 10)] + [
        (None, 9, "", "", 5)
    ]
    source = deliver_records(tmp_path, "ad_click_log", clicks)
    ads.limit_clicks_on_arrival(spark, source, output, limit=2)
    assert written("passed_clicks", "seq") == [(1,), (2,)]
    assert written("warnings", "warning_seq", "blocked_clicks") == [(3, 1)]
    assert written("quarantine/ad_click_log", "seq", "reason") == [
        (4, "missing_user_id")
    ]


def test_late_login_failure_regroups_burst_across_day_boundary(spark, tmp_path, output):
    timestamps = range(86400 - 4000, 86400 + 4000)
    failures = [f"1,10.0.0.1,fail,{ts}" for ts in timestamps]
    source = deliver_lines(tmp_path, "login", failures[1:])
    logins.warn_of_fail_groups(spark, source, output, fails=3)
    deliver_lines(tmp_path, "login", failures[:1], first_seq=9000)
    warnings_df = logins.warn_of_fail_groups(spark, source, output, fails=3)
    assert collect_sorted_rows(warnings_df, "first_fail_time") == [
        (ts,) for ts in timestamps[:-2:3]
    ]


def test_quarantines_invalid_lines_and_prints_counts(
    spark, tmp_path, output, written, capsys
):
    lines = ["1,1,1,pv,10", "1,1,1,pv", "1,1,1,pv,ten", f"1,1,1,pv,{2**63 - 1}"]
    source = deliver_lines(tmp_path, "behavior", lines)
    traffic.count_page_views(spark, source, output, RunOptions(console=True))
    assert "page_views:page_views> window_end=3600 views=1" in capsys.readouterr().out
    assert written("quarantine/behavior", "seq", "line", "reason") == [
        (2, lines[1], "too_few_fields"),
        (3, lines[2], "bad_number"),
        (4, lines[3], "time_out_of_range"),
    ]


def test_console_sink_prints_every_change(spark, tmp_path, output, capsys):
    source = deliver_lines(
        tmp_path, "behavior", [f"1,1,1,pv,{3600 * hour}" for hour in range(500)]
    )
    traffic.count_page_views(spark, source, output, RunOptions(console=True))
    assert capsys.readouterr().out.count("page_views:page_views> window_end=") == 500


def test_empty_source_returns_empty_result_with_schema(spark, tmp_path, output):
    (tmp_path / "inbox").mkdir()
    counts_df = traffic.count_page_views(spark, str(tmp_path / "inbox"), output)
    assert counts_df.dtypes == [("window_end", "bigint"), ("views", "bigint")]
    assert counts_df.isEmpty()


def test_large_backlog_is_split_into_micro_batches(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr("tillstream.streaming.job.BATCH_BYTES_PER_TASK", 1)
    for seq in (1, 2):
        source = deliver_lines(tmp_path, "behavior", ["1,1,1,pv,10"], first_seq=seq)
    assert collect_sorted_rows(traffic.count_page_views(spark, source, output)) == [
        (3600, 2)
    ]
    assert len(open_table(spark, f"{output}/page_views").revisions()) == 2


def test_closed_days_are_evicted_from_click_count_state(
    spark, sample_dir, output, written
):
    ads.limit_clicks_on_arrival(spark, table_path(sample_dir, "ad_click_log"), output)
    days = sorted(set(written("warnings", "arrival_day")))
    assert len(days) > 2 and min(written("_state/counts", "arrival_day")) >= days[-1]


def test_monitor_prints_each_changed_file_with_feed_prefix(
    spark, tmp_path, output, capsys
):
    lines = [
        {
            "seq": seq,
            "feed": "receipt",
            "file_name": f"{seq}.csv",
            "line": f"a,card,{seq}",
        }
        for seq in range(300)
    ]
    source = append_to_table(tmp_path, "feed_lines", lines)
    monitor_feeds(spark, source, output)
    assert capsys.readouterr().out.count("receipt> {") == 300
    append_to_table(tmp_path, "feed_lines", [{**lines[7], "seq": 300, "line": ""}])
    file_stats_df = monitor_feeds(spark, source, output)
    assert capsys.readouterr().out.count("receipt> {") == 1
    assert collect_sorted_rows(file_stats_df.filter("total_lines > 1")) == [
        ("receipt", "7.csv", 2, 1, 7, 7)
    ]


def test_monitor_persists_metrics_only_in_state_store(spark, tmp_path, output):
    source = deliver_lines(tmp_path, "receipt", ["a,card,7", "", "b,card,9"])
    monitor_feeds(spark, source, output)
    state_df = spark.read.format("statestore").load(f"{output}/_state/queries/feeds")
    assert collect_sorted_rows(state_df, "key", "value") == [
        (("receipt", "receipt-1.csv"), (3, 1, 7, 9))
    ]
    assert os.listdir(f"{output}/_state") == ["queries"]


def test_error_alerts_fire_on_window_close_and_allow_one_minute_lateness(
    spark, tmp_path, output, written
):
    seq_counter = count()

    def run_batch(*requests: tuple[int, int]):
        lines = [
            {"seq": next(seq_counter), "line": make_log_line(*request)}
            for request in requests
        ]
        source = append_to_table(tmp_path, "access_log", lines)
        return collect_sorted_rows(
            alert_on_server_errors(spark, source, output, 2, 50, INCREMENTAL_OPTIONS)
        )

    assert run_batch((0, 500), (1, 599), (5, 200)) == []
    assert run_batch((6, 200)) == [(5, 2, 2, 5)]
    assert run_batch((11, 503), (2, 200), (3, 499)) == [(5, 4, 2, 5)]
    assert run_batch((65, 200), (4, 600)) == []
    assert run_batch((66, 200), (4, 500), (4, 500)) == [
        (end, 10, 5, 15) for end in range(15, 66, 5)
    ]
    assert min(written("_state/windows", "window_end")) == (10,)


def test_profile_history_is_loaded_only_once(spark, tmp_path, output):
    history_path = deliver_records(
        tmp_path, "user_behavior", [(1, 5, 9, "pv", 20), (1, 5, None, "pv", 30)]
    )
    message = {
        "shard": 0,
        "msg_offset": 0,
        "payload": "1,5,8,pv,10",
        "arrived_at": datetime.now(UTC),
    }
    topic_path = append_to_table(tmp_path, "behavior_topic", [message])
    maintain_profiles(spark, history_path, topic_path, output)
    append_to_table(
        tmp_path,
        "behavior_topic",
        [message, {**message, "msg_offset": 64, "payload": "2,5,8,buy,4"}],
    )
    profiles_df = maintain_profiles(spark, "no such folder", topic_path, output)
    assert collect_sorted_rows(profiles_df) == [
        (1, 10, 30, 3, 0, 8),
        (2, 4, 4, 0, 1, None),
    ]


def test_late_view_reaggregates_only_affected_item(spark, output):
    job = Job(spark, "ranking", output, None)
    window = SlidingWindow(60, 20)
    ranking_view = RankingView(
        job, window, "item", "views", 2, job.results("top", RANKING_KEY, "window_end")
    )

    def make_spans_and_batch(batch_id: int, events: list[tuple[int, int]]):
        events_df = spark.createDataFrame(events, "item bigint, event_time bigint")
        time_ranges = TimeRanges.merging((ts, ts) for _, ts in events)
        spans_df = aggregate_pane_spans(events_df, window, ["item"], views=F.count("*"))
        return spans_df, MicroBatch(batch_id, events_df, None, None, False, time_ranges)

    ranking_view.add(*make_spans_and_batch(1, [(item, 0) for item in range(50)]))
    late_input = make_spans_and_batch(2, [(7, 1), (8, 9000)])
    assert collect_sorted_rows(
        ranking_view.spans_to_sum(*late_input), "item", "first_end"
    ) == [(7, 20), (7, 20), (8, 9020)]
    ranking_view.add(*late_input)
    assert collect_sorted_rows(
        ranking_view.results.read().filter("window_end = 60")
    ) == [(60, 1, 7, 2), (60, 2, 0, 1)]


def test_reports_rankings_on_window_close_and_at_end_of_input(
    spark, tmp_path, output, written
):
    payloads = [
        "1,7,1,pv,0",
        "2,7,1,pv,1",
        "1,5,1,pv,2",
        "1,3,1,pv,3",
        None,
        "1,3,1,pv,300",
    ]
    messages = [
        {
            "shard": 0,
            "msg_offset": offset,
            "payload": payload,
            "arrived_at": datetime.now(UTC),
        }
        for offset, payload in enumerate(payloads)
    ]
    topic_path = append_to_table(tmp_path, "behavior_topic", messages + messages)
    items.rank_hot_items(spark, topic_path, output, size=2, options=INCREMENTAL_OPTIONS)
    assert written("rankings") == [(300, 1, 7, 2), (300, 2, 3, 1)]

    def read_report_lines():
        files = sorted((tmp_path / "output" / "reports").glob("revision=*/part-*"))
        return "".join(file.read_text() for file in files).splitlines()

    header = "Time: 1970-01-01 00:05:00"
    assert read_report_lines() == [
        header,
        "NO.1: item=7 views=2",
        "NO.2: item=3 views=1",
        "=" * 48,
    ]
    append_to_table(tmp_path, "behavior_topic", messages)
    items.rank_hot_items(spark, topic_path, output, size=2)
    assert sum(line.startswith("Time") for line in read_report_lines()) == 13
    assert written("quarantine/messages", "msg_offset", "reason") == [
        (4, "too_few_fields")
    ]


def test_early_dashboard_rankings_converge_to_final_rankings(spark, awkward_dir):
    revisions_df = web.live_ranking_revisions(spark, awkward_dir)
    assert revisions_df.filter("stage = 'early' AND label = 'hot_urls'").count() > 0
    assert revisions_df.filter("stage = 'final' AND version > 1").count() > 0
    latest_exprs = [
        max_by(name, "version").alias(name) for name in ("url", "hits", "stage")
    ]
    latest_df = revisions_df.groupBy("window_end", "rank").agg(*latest_exprs)
    assert_matches_sql(latest_df.drop("stage"), HOT_URLS, awkward_dir)
    is_window_expired = (
        col("window_end") + 61 <= revisions_df.agg(F.max("clock")).first()[0]
    )
    assert latest_df.filter(is_window_expired != (col("stage") == "final")).isEmpty()


def test_running_job_ingests_new_files_and_stops_all_queries(spark, tmp_path, output):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (
            tmp_path / f"output/_state/queries/behavior/commits/{batch_id}"
        ).exists():
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.1)

    session = spark.newSession()
    source = deliver_lines(tmp_path, "behavior", ["1,1,1,pv,10"])
    options = RunOptions(interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            traffic.count_page_views, session, source, output, options
        )
        try:
            wait_for_batch(0)
            deliver_lines(tmp_path, "behavior", ["2,1,1,pv,20"], first_seq=2)
            wait_for_batch(1)
        finally:
            session.streams.active[0].stop()
    assert collect_sorted_rows(job_future.result()) == [(3600, 2)]
    assert session.streams.active == []
