"""Any 64-bit time counts, unless a value that the job must write fits no bigint.

All lines are made up for the test. They come in two deliveries, so that state is read back too.
"""

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.parallel import run_cases_in_parallel
from tests.support.tables import deliver_lines, deliver_records
from tillstream.functions.time import LONG_MAX as TOP
from tillstream.functions.time import LONG_MIN as BOTTOM
from tillstream.plans.ads.jobs import count_clicks_by_province
from tillstream.plans.ingest.jobs import deduplicate_behavior
from tillstream.plans.logins.jobs import warn_of_fail_groups, warn_of_fail_pairs
from tillstream.plans.marketing.jobs import count_promotions
from tillstream.plans.orders.jobs import (
    check_orders_at_deadline,
    match_orders_and_payments,
)
from tillstream.plans.payments.jobs import reconcile_payments
from tillstream.plans.traffic.jobs import count_page_views, track_sessions
from tillstream.sources.tables import LOG_FIELDS

LAST_HOUR_END = TOP - TOP % 3600
LAST_CLICK = TOP - TOP % 5 - 3596
FAILED_LOGINS = [
    f"1,ip,fail,{time}" for time in (BOTTOM, 2**62, TOP, BOTTOM + 1, 2**62 + 1, TOP - 1)
]
ORDERS = [
    f"1,create,,{TOP}",
    f"2,create,,{TOP - 900}",
    f"1,pay,a,{TOP}",
    f"2,pay,b,{TOP}",
]
EVENTS = [(1, 1, 1, "pv", time) for time in (BOTTOM, TOP, TOP, TOP - 1)]


def reconcile(spark, source, output):
    receipts = deliver_lines(output, "receipt", [f"a,card,{TOP - 5}"])
    return reconcile_payments(spark, source, receipts, f"{output}/job")


def click_windows(spark, source, output):
    return count_clicks_by_province(spark, source, output).groupBy("all_clicks").count()


def promotion_windows(spark, source, output):
    return count_promotions(spark, source, output).groupBy("events").count()


CASES = {
    count_page_views: (
        "behavior",
        [
            f"1,1,1,pv,{time}"
            for time in (BOTTOM, LAST_HOUR_END - 1, LAST_HOUR_END, BOTTOM)
        ],
        ["window_end", "views"],
        [(-LAST_HOUR_END, 2), (LAST_HOUR_END, 1)],
    ),
    warn_of_fail_pairs: (
        "login",
        FAILED_LOGINS,
        ["first_fail_time"],
        [(BOTTOM,), (2**62,), (TOP - 1,)],
    ),
    warn_of_fail_groups: (
        "login",
        FAILED_LOGINS,
        ["first_fail_time"],
        [(BOTTOM,), (2**62,), (TOP - 1,)],
    ),
    match_orders_and_payments: (
        "order",
        ORDERS,
        ["order_id", "result"],
        [(1, "payed successfully"), (2, "payed but already timeout")],
    ),
    check_orders_at_deadline: (
        "order",
        ORDERS,
        ["order_id", "deadline"],
        [(1, None), (2, TOP)],
    ),
    reconcile: (
        "order",
        [f"1,pay,a,{TOP}", f"2,pay,a,{BOTTOM}"],
        ["order_id", "status"],
        [(1, "matched"), (2, "unmatched_pay")],
    ),
    click_windows: (
        "ad_click",
        [
            f"1,1,north,town,{time}"
            for time in (BOTTOM, LAST_CLICK, LAST_CLICK + 1, LAST_CLICK)
        ],
        ["all_clicks", "count"],
        [(1, 720), (2, 720)],
    ),
    promotion_windows: (
        "marketing_log",
        [
            ("a", "CLICK", "store", time)
            for time in (BOTTOM, TOP, TOP - 3_600_000, BOTTOM + 3_600_000)
        ],
        ["events", "count"],
        [(1, 720)],
    ),
    deduplicate_behavior: (
        "user_behavior",
        EVENTS,
        ["event_time"],
        [(BOTTOM,), (TOP - 1,), (TOP,)],
    ),
    track_sessions: (
        "user_behavior",
        EVENTS,
        ["session_end", "events"],
        [(BOTTOM, 1), (TOP, 3)],
    ),
}


@pytest.fixture(scope="module")
def checked(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("extremes")

    def check(job):
        name, rows, columns, expected = CASES[job]
        deliver = deliver_records if name in LOG_FIELDS else deliver_lines
        half = len(rows) // 2
        for first in (0, half):
            source = deliver(
                root / job.__name__, name, rows[first : first + half], first + 1
            )
            result = job(spark, source, str(root / job.__name__ / "output"))
        assert collect_sorted_rows(result, *columns) == expected

    yield from run_cases_in_parallel(request, check)


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_times_at_the_ends_of_the_range(checked, job):
    checked(job=job)
