"""Tests for output tables and scratch directories."""

import json
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.support.compare import collect_sorted_rows
from tillstream import build_session, read_table
from tillstream.sinks import tables, time_ranges
from tillstream.sinks.tables import KeyedTable, Table, compact_table, overwrite_table
from tillstream.sinks.time_ranges import MAX_RANGES, TimeRanges
from tillstream.workspace import new_scratch_path

DAY = 86400


def pairs(spark, *rows):
    values = ", ".join(f"({key}L, '{value}')" for key, value in rows).replace(
        "NoneL", "NULL"
    )
    return spark.sql(
        f"SELECT bigint(key), value FROM VALUES {values} AS given(key, value)"
    )


def test_revision_write_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.write(pairs(spark, (1, "first")), 0)
    table.write(pairs(spark, (1, "replayed")), 0)
    table.write(pairs(spark, (2, "second")))
    assert collect_sorted_rows(read_table(spark, str(tmp_path))) == [
        (1, "first"),
        (2, "second"),
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    overwrite_table(spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException):
        overwrite_table(
            spark.range(99).selectExpr("1 div (98 - id) AS id"), str(tmp_path)
        )
    assert collect_sorted_rows(read_table(spark, str(tmp_path))) == [(0,), (1,)]
    assert collect_sorted_rows(overwrite_table(spark.range(5, 6), str(tmp_path))) == [
        (5,)
    ]


def test_replace_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["key"])
    table.write(pairs(spark, (None, "old"), (1, "same"), (2, "gone")))
    table.replace(table.read(), pairs(spark, (None, "new"), (1, "same"), (3, "added")))
    assert collect_sorted_rows(table.changes(1)) == [
        (None, "new", False),
        (2, "gone", True),
        (3, "added", False),
    ]
    assert collect_sorted_rows(table.read()) == [
        (None, "new"),
        (1, "same"),
        (3, "added"),
    ]
    assert collect_sorted_rows(table.read(before=1)) == [
        (None, "old"),
        (1, "same"),
        (2, "gone"),
    ]

    compacted_df = compact_table(spark, table.path, str(tmp_path / "copy"))
    assert collect_sorted_rows(compacted_df) == collect_sorted_rows(table.read())
    assert KeyedTable(spark, str(tmp_path / "copy")).revisions() == [1]


def test_scanned_directories_grow_logarithmically_with_revisions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MERGED_AT", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"], time="key")
    expected = {}
    for revision in range(11):
        upserted_keys, deleted_key = [revision % 5, DAY + revision % 2], (
            revision + 3
        ) % 5
        df = pairs(spark, *[(key, revision) for key in [*upserted_keys, deleted_key]])
        table.write(df.selectExpr("*", f"key = {deleted_key} AS deleted"))
        expected |= dict.fromkeys(upserted_keys, str(revision))
        expected.pop(deleted_key, None)
        assert (
            len(table.folders(times=TimeRanges(((0, 9),)))) <= revision.bit_count() + 1
        )
        assert collect_sorted_rows(read_table(spark, str(tmp_path))) == sorted(
            expected.items()
        )


def test_time_range_read_prunes_day_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), time="key")
    table.write(
        pairs(spark, (-1, "a"), (5, "b"), (9, "c"), (DAY, "d"), (2**61, "broken clock"))
    )
    filtered_df = table.read(times=TimeRanges(((-1, 5), (2**61, 2**61))))
    assert collect_sorted_rows(filtered_df, "value") == [
        ("a",),
        ("b",),
        ("broken clock",),
    ]
    partitions = {Path(file).parent.name for file in filtered_df.inputFiles()}
    assert partitions == {"day=1969-12-31", "day=1970-01-01", "day=9999-12-31"}
    assert table.read(times=TimeRanges(())).count() == 0
    assert table.read(times=TimeRanges(((0, 9999 * DAY),))).count() == 3


def write_every_second_of_a_week(table: str, events: str) -> int:
    """Write one row per second of a week with event logging enabled, and return the row count.

    Run this in a separate process: event logging can only be enabled for a new Spark application.
    """
    event_log_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": events,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    with build_session("dated-write", "local[1]", event_log_conf) as spark:
        return overwrite_table(spark.range(7 * DAY), table, time="id").count()


def test_partitioned_write_does_not_buffer_rows_in_task_memory(tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("table")
    log_dir = tmp_path_factory.mktemp("events")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        row_count = pool.submit(
            write_every_second_of_a_week, str(table_dir), str(log_dir)
        ).result()
    assert row_count == 7 * DAY
    events = map(json.loads, next(log_dir.glob("local-*")).read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    write_metrics = [
        task for task in task_metrics if task["Output Metrics"]["Records Written"]
    ]
    assert max(task["Peak Execution Memory"] for task in write_metrics) < 2**20


def test_partitioned_write_handles_more_partitions_than_max_open_files(spark, tmp_path):
    ((conf_key, max_open_files),) = tables.PARTITIONED_WRITE_SETTINGS.items()
    days = int(max_open_files) + 6
    df = spark.range(3 * days).selectExpr(f"id % {days} * {DAY} + id AS time")
    assert collect_sorted_rows(
        overwrite_table(df, str(tmp_path), time="time")
    ) == collect_sorted_rows(df)
    assert len(list(tmp_path.glob("revision=0/day=*/part-*"))) == days
    assert spark.conf.get(conf_key, None) is None


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(-5000, 5000), st.integers(0, 30)), max_size=99))
def test_merged_time_ranges_cover_inputs_within_max_ranges(spans):
    bounds = TimeRanges.merging((low, low + length) for low, length in spans).bounds
    assert len(bounds) <= MAX_RANGES
    assert all(earlier[1] < later[0] for earlier, later in zip(bounds, bounds[1:]))
    for low, length in spans:
        assert any(start <= low and low + length <= end for start, end in bounds)


def test_time_ranges_are_coarsened_above_max_hours(spark, monkeypatch):
    monkeypatch.setattr(time_ranges, "MAX_HOURS", 3)
    df = spark.range(10).selectExpr(f"IF(id = 9, {2**50}, id * {DAY}) AS time")
    assert TimeRanges.covering(df, "time").bounds == ((0, 8 * DAY), (2**50, 2**50))


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", "hdfs://cluster/shared/")
    assert new_scratch_path(session, "edges").startswith(
        "hdfs://cluster/shared/tillstream/edges-"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "edges")


def test_scratch_path_does_not_set_checkpoint_dir_in_local_mode():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "local[2]"
    assert Path(new_scratch_path(session, "edges")).parents[1].is_dir()
    session.sparkContext.setCheckpointDir.assert_not_called()
