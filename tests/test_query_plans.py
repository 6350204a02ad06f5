"""Tests for the physical plan properties that the queries rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.tables import deliver_records
from tillstream.functions.time import DAY, HOUR
from tillstream.plans.items.reports import (
    item_mean_event_time,
    item_view_counts_sliding,
    top_items_per_category,
    trending_items,
)
from tillstream.plans.marketing.reports import install_attribution
from tillstream.plans.payments.reports import unmatched_tx_reasons
from tillstream.plans.shoppers.reports import direct_buys_strict_sequence
from tillstream.plans.web.reports import access_traffic_by_section
from tillstream.sources.text_files import stream_text
from tillstream.streaming.collector import collect_lines
from tillstream.streaming.job import Job


@pytest.fixture
def plan(spark, capsys):
    def explain_query(query, data_dir):
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.fixture
def written(monkeypatch, capsys):
    """Capture the physical plan of the latest write to each table, keyed by table name."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        plans[path.split("/")[-2]] = capsys.readouterr().out
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


def test_scan_uses_predicate_pushdown_and_column_pruning(plan, sample_dir):
    plan_text = plan(item_mean_event_time, sample_dir)
    assert "EqualTo(behavior,pv)" in plan_text
    assert (
        "ReadSchema: struct<item_id:bigint,behavior:string,event_time:bigint>"
        in plan_text
    )


def test_rankings_apply_partial_limit_before_shuffle(plan, sample_dir):
    assert "row_number(), 3, Partial" in plan(trending_items, sample_dir)


def test_category_totals_reuse_item_counts(spark, sample_dir, capsys):
    ranked_df = top_items_per_category(spark, sample_dir)
    ranked_df.collect()
    ranked_df.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("FileScan") == 1


def test_log_line_is_split_only_once(plan, sample_dir):
    assert plan(access_traffic_by_section, sample_dir).count("split(") == 1


@pytest.mark.parametrize(
    "query", [direct_buys_strict_sequence, install_attribution, unmatched_tx_reasons]
)
def test_ordered_queries_shuffle_once_and_slice_only_skewed_keys(
    plan, sample_dir, awkward_dir, query
):
    unskewed_plan = plan(query, sample_dir)
    assert unskewed_plan.count("hashpartitioning(") == 1
    assert "Join" not in unskewed_plan and "Python" not in unskewed_plan
    if query is not direct_buys_strict_sequence:
        assert "_slice" in plan(query, awkward_dir)


def test_sliding_counts_write_few_files_without_shuffling_exploded_windows(
    spark, written, tmp_path
):
    days = 20
    views = [
        (1, item, 1, "pv", time)
        for item in range(9)
        for time in range(0, days * DAY, HOUR)
    ]
    deliver_records(tmp_path, "user_behavior", views)
    counts_df = item_view_counts_sliding(spark, str(tmp_path))
    final_stage, *shuffles = written["view_counts"].split("Exchange ")
    assert len(shuffles) == 2
    assert "Generate inline" in final_stage and "Generate explode" in final_stage
    assert len(counts_df.inputFiles()) <= days + spark.sparkContext.defaultParallelism


def test_sliding_counts_scale_task_count_with_input_size(spark, written, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    tasks = []
    for items in (range(3), range(3, 6)):
        for item in items:
            deliver_records(
                tmp_path, "user_behavior", [(1, item, 1, "pv", 0)], first_seq=item
            )
        item_view_counts_sliding(session, str(tmp_path))
        tasks.append(
            int(re.search(r"rangepartitioning\(.*, (\d+)\)", written["view_counts"])[1])
        )
    assert tasks[1] == 2 * tasks[0]


def test_collect_lines_caches_counts_and_uses_broadcast_join(spark, written, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    (tmp_path / "order-1.csv").write_text("line\n" * 20_000)
    job = Job(session, "collect", str(tmp_path / "output"), None)
    collect_lines(
        job,
        "totals",
        stream_text(session, f"{tmp_path}/order-1.csv"),
        job.path("lines"),
    )
    job.run()
    assert re.search(r"InMemoryTableScan \[feed#\d+, lines#", written["totals"])
    assert "BroadcastHashJoin" in written["lines"]
