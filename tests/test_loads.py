"""Tests that batch loads and backfills are idempotent and quarantine invalid input."""

from collections import Counter
from datetime import date

import pytest

from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.tables import append_to_table, deliver_lines, deliver_records
from tillstream import read_table
from tillstream.plans.ads.reports import ad_clicks_within_limit
from tillstream.plans.ingest import loads
from tillstream.plans.ingest.loads import (
    LoadReconciliationError,
    reconcile_load,
    load_access_log,
    load_feeds,
)
from tillstream.plans.ingest.sql import (
    FEED_LINES_WITH_STATUS,
    REQUEST_LINES_WITH_STATUS,
)
from tillstream.plans.items.reports import hot_items_report, item_view_counts_sliding
from tillstream.plans.items.sql import SLIDING_VIEW_COUNTS
from tillstream.plans.payments.reports import order_to_receipt_audit
from tillstream.plans.payments.sql import ORDER_AUDIT
from tillstream.plans.traffic.loads import load_traffic_day
from tillstream.plans.traffic.sql import MERGED_HOURLY_TRAFFIC
from tillstream.sinks.tables import KeyedTable, Table
from tillstream.sources.tables import read_files


@pytest.mark.parametrize(
    ("load", "table", "typed", "sql"),
    [
        (load_feeds, "feed_lines", "login", FEED_LINES_WITH_STATUS),
        (load_access_log, "access_log", "requests", REQUEST_LINES_WITH_STATUS),
    ],
    ids=["feeds", "access_log"],
)
def test_reload_appends_only_new_lines(
    spark, awkward_rows, tmp_path, load, table, typed, sql
):
    output = tmp_path / "output"
    source = append_to_table(tmp_path, table, awkward_rows[table][::2])
    load(spark, source, str(output))
    append_to_table(tmp_path, table, awkward_rows[table][1::2])
    assert_matches_sql(load(spark, source, str(output)), sql, tmp_path)
    assert (output / typed / "revision=1" / "day=2025-03-01").is_dir()
    lines_with_reason_sql = (
        f"SELECT raw.*, status AS reason FROM {table} raw JOIN ({sql}) USING (seq)"
    )
    quarantine = read_table(spark, f"{output}/quarantine")
    assert_matches_sql(
        quarantine, f"{lines_with_reason_sql} WHERE status <> 'ok'", tmp_path
    )


def test_reconciliation_detects_offsetting_missing_and_duplicate_lines(spark):
    lines = spark.range(3).toDF("seq")
    reconcile_load(lines, spark.range(9).toDF("seq"))
    with pytest.raises(LoadReconciliationError, match="2 lines"):
        reconcile_load(lines, lines.selectExpr("least(seq, 1) AS seq"))


def test_load_feeds_reads_each_line_once(spark, tmp_path, monkeypatch):
    lines_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            lines_read.add(batch.num_rows)
            yield batch

    def read_and_count(*args):
        lines = read_files(*args)
        return lines.mapInArrow(count_rows, lines.schema)

    monkeypatch.setattr(loads, "read_files", read_and_count)
    # All lines are synthetic, including the truncated one.
    lines = ["1,7,1,pv,0", "2,7,1,pv,1", "3,7"]
    for offset in (0, 3):
        source = deliver_lines(
            tmp_path / f"from-{offset}", "behavior", lines, first_seq=offset
        )
        assert load_feeds(spark, source, f"{tmp_path}/out").count() == offset + 3
        assert lines_read.value == offset + 3


@pytest.mark.parametrize(
    ("spoil", "astray"),
    [
        (lambda df: df.filter("seq <> 2"), 1),
        (lambda df: df.union(df.filter("seq = 2")), 1),
        (lambda df: df.replace(2, 3, "seq"), 2),
    ],
    ids=["lost", "doubled", "both"],
)
def test_faulty_write_fails_reconciliation(spark, tmp_path, monkeypatch, spoil, astray):
    monkeypatch.setattr(
        Table, "write_new", lambda table, rows: table.write(spoil(rows))
    )
    source = deliver_lines(tmp_path, "behavior", ["1,7,1,pv,0"] * 4)
    with pytest.raises(LoadReconciliationError, match=f"{astray} lines"):
        load_feeds(spark, source, f"{tmp_path}/out")


def test_load_fills_sequence_gaps_and_accepts_empty_input(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    valid_line = "1,7,1,pv,0"
    for index, lines in enumerate(
        [{1: valid_line, 3: ""}, {2: valid_line, 4: ""}, {5: valid_line}, {}]
    ):
        rows = [
            {"seq": seq, "feed": "behavior", "line": line}
            for seq, line in lines.items()
        ]
        source = append_to_table(tmp_path / f"delivery-{index}", "feed_lines", rows)
        loaded = load_feeds(session, source, f"{tmp_path}/out")
    assert collect_sorted_rows(loaded, "seq") == [(1,), (2,), (3,), (4,), (5,)]


def test_null_empty_and_duplicate_lines_pass_reconciliation(spark, tmp_path):
    assert (
        collect_sorted_rows(
            load_feeds(
                spark, append_to_table(tmp_path, "feed_lines", []), f"{tmp_path}/out"
            )
        )
        == []
    )

    # All lines are synthetic, including the malformed ones.
    lines = [
        (None, "behavior", "1,7,1,pv,0", "ok"),
        (1, "behavior", "1,7,1,pv,0", "ok"),
        (1, "behavior", "1,7,1,pv,0", "ok"),
        (2, None, "1,7,1,pv,0", "unknown_feed"),
        (3, "order", None, "too_few_fields"),
        (4, "order", "", "too_few_fields"),
        (5, "order", ",,,", "bad_number"),
    ]
    rows = [{"seq": seq, "feed": feed, "line": line} for seq, feed, line, _ in lines]
    source = append_to_table(tmp_path, "feed_lines", rows)
    expected = [(seq, feed, status) for seq, feed, _, status in lines]
    for _ in range(2):
        loaded = load_feeds(spark, source, f"{tmp_path}/out")
        assert collect_sorted_rows(loaded, "seq", "feed", "status") == expected


def test_daily_loads_handle_interruptions_reruns_and_out_of_order_days(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def load(day):
        return load_traffic_day(spark, awkward_dir, day, str(tmp_path))

    def interrupt(*_):
        raise KeyboardInterrupt

    first_day = date(2025, 2, 28)
    second_day = date(2025, 3, 1)
    rows_before = collect_sorted_rows(load(second_day))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "write", interrupt)
        load(first_day)
    assert (
        collect_sorted_rows(read_table(spark, f"{tmp_path}/hourly_traffic"))
        == rows_before
    )
    assert_matches_sql(load(first_day), MERGED_HOURLY_TRAFFIC, awkward_dir)
    assert_matches_sql(load(second_day), MERGED_HOURLY_TRAFFIC, awkward_dir)


def test_daily_reload_picks_up_new_files(spark, awkward_rows, tmp_path):
    output = str(tmp_path / "output")
    days = [date(2025, 2, 28), date(2025, 3, 1)]
    for half in range(2):
        append_to_table(
            tmp_path, "user_behavior", awkward_rows["user_behavior"][half::2]
        )
        for day in days[: half + 1]:
            traffic = load_traffic_day(spark, str(tmp_path), day, output)
    assert_matches_sql(traffic, MERGED_HOURLY_TRAFFIC, tmp_path)


def test_backfill_overwrites_previous_counts(spark, sample_dir, awkward_dir, tmp_path):
    item_view_counts_sliding(spark, sample_dir, str(tmp_path))
    item_view_counts_sliding(spark, awkward_dir, str(tmp_path))
    counts = read_table(spark, f"{tmp_path}/view_counts")
    assert_matches_sql(counts, SLIDING_VIEW_COUNTS, awkward_dir)


def test_backfill_skips_incomplete_views_and_counts_duplicates_and_extreme_timestamps(
    spark, tmp_path
):
    deliver_records(tmp_path, "user_behavior", [])
    assert collect_sorted_rows(item_view_counts_sliding(spark, str(tmp_path))) == []

    times = [
        -(2**63),
        -1,
        0,
        0,
        7 * 3600 - 1,
        7 * 3600,
        8 * 3600 - 1,
        86399,
        2**63 - 4000,
    ]
    invalid_rows = [
        (1, None, 1, "pv", 0),
        (1, 7, 1, "pv", None),
        (1, 7, 1, None, 0),
        (1, 7, 1, "PV", 0),
    ]
    deliver_records(
        tmp_path,
        "user_behavior",
        [(None, 7, 1, "pv", time) for time in times] + invalid_rows,
    )
    view_counts = Counter(
        (time // 300 + slides) * 300 for time in times for slides in range(1, 13)
    )
    expected = [
        (window_end, 7, view_counts[window_end]) for window_end in sorted(view_counts)
    ]
    assert (
        collect_sorted_rows(item_view_counts_sliding(spark, str(tmp_path))) == expected
    )


def test_report_files_are_in_window_order(spark, awkward_dir, tmp_path):
    reports = collect_sorted_rows(hot_items_report(spark, awkward_dir, str(tmp_path)))
    files = sorted(tmp_path.glob("reports/revision=0/part-*"))
    written_text = "".join(file.read_text() for file in files)
    assert written_text == "".join(f"{text}\n" for _, text in reports)


def test_incomplete_clicks_are_quarantined(spark, awkward_dir, tmp_path):
    ad_clicks_within_limit(spark, awkward_dir, str(tmp_path))
    incomplete_sql = (
        "SELECT seq FROM ad_click_log WHERE user_id + ad_id + event_time IS NULL"
    )
    quarantine = read_table(spark, f"{tmp_path}/quarantine")
    assert_matches_sql(quarantine.select("seq"), incomplete_sql, awkward_dir)


def test_paid_but_unsettled_orders_are_written_to_separate_table(
    spark, awkward_dir, tmp_path
):
    order_to_receipt_audit(spark, awkward_dir, str(tmp_path))
    unsettled_sql = (
        f"SELECT * FROM ({ORDER_AUDIT}) WHERE pay_time IS NOT NULL AND NOT settled"
    )
    assert_matches_sql(
        read_table(spark, f"{tmp_path}/unsettled"), unsettled_sql, awkward_dir
    )
