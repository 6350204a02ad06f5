"""Tests for buffering pending results and flushing them at end of input."""

import pytest
from pyspark.sql.functions import expr

from tests.support.compare import collect_sorted_rows
from tillstream.sinks.tables import KeyedTable, SnapshotTable
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.results import Results


@pytest.fixture
def restart(spark, tmp_path):
    routes = {f"{tmp_path}/alarms": "NOT solved", f"{tmp_path}/solved": "solved"}
    due_time = expr("IF(solved, NULL, 100)")
    return lambda: Results(
        spark, routes, f"{tmp_path}/waiting", key=["id"], due=due_time
    )


def publish(spark, results, batch_id, solved):
    df = spark.range(1).selectExpr("id", f"{solved} AS solved")
    results.publish(
        df, MicroBatch(batch_id, df, clock_before=None, clock=0, is_last=False)
    )


def stop(*_):
    raise KeyboardInterrupt


def test_retrying_interrupted_flush_is_idempotent(spark, restart):
    results = restart()
    publish(spark, results, 0, solved=False)
    assert collect_sorted_rows(results.read()) == []
    results.listeners.append(stop)
    with pytest.raises(KeyboardInterrupt):
        results.deliver_waiting()
    for _ in range(2):
        restart().deliver_waiting()
        assert collect_sorted_rows(restart().read()) == [(0, False)]


def test_flush_is_skipped_after_partially_written_batch(spark, restart):
    results = restart()
    publish(spark, results, 0, solved=False)
    results.listeners.append(stop)
    with pytest.raises(KeyboardInterrupt):
        publish(spark, results, 1, solved=True)

    results = restart()
    results.listeners.append(lambda *_: pytest.fail("an outdated alarm was delivered"))
    results.deliver_waiting()
    publish(spark, restart(), 1, solved=True)
    assert collect_sorted_rows(restart().read()) == [(0, True)]


@pytest.mark.parametrize(
    "kind", [KeyedTable, SnapshotTable], ids=["tables", "waiting rows"]
)
def test_flush_is_skipped_until_all_batch_writes_commit(
    spark, restart, monkeypatch, kind
):
    publish(spark, restart(), 0, solved=False)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(kind, "write", stop)
        publish(spark, restart(), 1, solved=False)
    restart().deliver_waiting()
    assert collect_sorted_rows(restart().read()) == []
    publish(spark, restart(), 1, solved=False)
    restart().deliver_waiting()
    assert collect_sorted_rows(restart().read()) == [(0, False)]
