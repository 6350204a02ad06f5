"""Tests for the watermarked streaming jobs. All log lines are synthetic."""

import random
from functools import partial
from itertools import count

import pytest

from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.tables import deliver_lines
from tillstream import RunOptions, read_table
from tillstream.plans.live import jobs, sql
from tillstream.plans.orders.sql import CREATE_THEN_PAY
from tillstream.sources.tables import table_path

START = 1740787200
BIG_ID = 2**62 + 1


def generate_out_of_order_lines(seconds: int, make_line) -> list[str]:
    """Generate 600 lines spanning `seconds` around midnight, up to five seconds out of order."""
    rng = random.Random(11)
    times = [START + rng.randint(-seconds // 2, seconds // 2) for _ in range(600)]
    times.sort(key=lambda time: time + rng.randint(0, 5))
    return [make_line(rng, time) for time in times]


def login(draw, time):
    return f"{BIG_ID + draw.randrange(4)},10.0.0.1,{draw.choice(['fail'] * 3 + ['success'])},{time}"


def order_event(draw, time):
    return f"{BIG_ID + draw.randrange(60)},{draw.choice(['create', 'pay', 'modify'])},,{time}"


@pytest.mark.parametrize(
    ("job", "feed", "lines", "expected"),
    [
        (
            jobs.announce_login_fails,
            "login",
            generate_out_of_order_lines(120, login),
            sql.FAIL_PAIRS_WITHOUT_MESSAGE,
        ),
        (
            jobs.announce_order_timeouts,
            "order",
            generate_out_of_order_lines(4000, order_event),
            CREATE_THEN_PAY,
        ),
    ],
    ids=["strict", "relaxed"],
)
def test_out_of_order_events_and_restarts_do_not_change_matches(
    spark, tmp_path, job, feed, lines, expected
):
    output = str(tmp_path / "output")
    for offset in range(0, len(lines), 250):
        source = deliver_lines(
            tmp_path, feed, lines[offset : offset + 250], first_seq=BIG_ID + offset
        )
        result = job(spark, source, output, disorder=5)
    assert_matches_sql(result, expected, tmp_path)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.mark.parametrize(
    ("job", "expected", "files_per_batch"),
    [
        (jobs.close_traffic_hours, sql.HOURLY_TRAFFIC, None),
        (jobs.announce_login_fails, sql.FAIL_PAIRS_WITHOUT_MESSAGE, None),
        (jobs.announce_order_timeouts, CREATE_THEN_PAY, None),
        (jobs.announce_login_fails, sql.FAIL_PAIRS_WITHOUT_MESSAGE, 1),
    ],
    ids=["hours", "logins", "orders", "logins with a file limit"],
)
def test_large_backlog_of_interleaved_files_produces_no_late_records(
    spark, awkward_dir, output, monkeypatch, job, expected, files_per_batch
):
    monkeypatch.setattr("tillstream.streaming.job.BATCH_BYTES_PER_TASK", 1)
    source = table_path(awkward_dir, "feed_lines")
    result = job(
        spark, source, output, options=RunOptions(files_per_batch=files_per_batch)
    )
    assert_matches_sql(result, expected, awkward_dir)
    assert read_table(spark, f"{output}/late_records").isEmpty()


@pytest.fixture
def run(spark, tmp_path, output):
    """Deliver lines, run a job with more input expected, and return its finalized results."""
    start_seqs = count(1, 100)

    def run_job(job, feed, *lines):
        source = deliver_lines(tmp_path, feed, list(lines), first_seq=next(start_seqs))
        return collect_sorted_rows(
            job(
                spark, source, output, disorder=5, options=RunOptions(more_to_come=True)
            )
        )

    return run_job


def test_watermark_emits_timeout_and_evicts_state(spark, output, run):
    run_orders = partial(run, jobs.announce_order_timeouts, "order")
    later_orders = [f"{order_id},create,,{START + 2000}" for order_id in (2, 3, 4)]
    timeout = (1, 1, START, None, "timeout")
    assert run_orders(
        f"1,create,,{START}", f"9,create,,{1000 * START}", *later_orders
    ) == [timeout]
    assert run_orders(f"1,pay,a,{START + 10}") == [timeout]
    assert collect_sorted_rows(
        read_table(spark, f"{output}/late_records"), "tx_id"
    ) == [("a",)]
    assert collect_sorted_rows(
        read_table(spark, f"{output}/quarantine/order"), "seq"
    ) == [(2,)]
    state_reader = (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .option("operatorId", 1)
    )
    retained_orders = state_reader.load(f"{output}/_state/queries/verdicts").select(
        "value.first_order"
    )
    assert collect_sorted_rows(retained_orders) == [(2,), (3,), (4,)]


def test_far_future_view_is_deferred_without_making_other_views_late(
    spark, output, run
):
    def run_views(*event_times):
        return run(
            jobs.close_traffic_hours,
            "behavior",
            *[f"1,1,1,pv,{time}" for time in event_times],
        )

    next_year = 365 * 86400
    assert run_views(-3600, -1, next_year) == []
    assert run_views(-2, 0, 7) == [(0, 3, 1)]
    assert run_views(-10) == [(0, 3, 1)]
    assert collect_sorted_rows(
        read_table(spark, f"{output}/early_records"), "event_time"
    ) == [(next_year,)]
    assert collect_sorted_rows(
        read_table(spark, f"{output}/late_records"), "event_time"
    ) == [(-10,)]


def test_login_job_tolerates_millisecond_timestamp(run):
    times = [1000 * START, START, START + 1, START + 20]
    warnings = run(
        jobs.announce_login_fails, "login", *[f"9,ip,fail,{time}" for time in times]
    )
    assert warnings == [(9, 2, 3, START, START + 1)]
