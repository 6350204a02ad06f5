"""Measure how many alerts are retracted due to late data for each candidate wait time.

A row is evaluated once it has arrived and the maximum event time of each of its logs has passed its
deadline, using only the rows received by then. Each rule below returns the resulting alerts, with a
`stands` column indicating whether the alert is still valid on the complete data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    size,
    struct,
    unix_micros,
    when,
)

from tillstream.functions.columns import alias_columns
from tillstream.functions.time import (
    DAY,
    LONG_MAX,
    event_day,
    period_index,
    saturating_add,
)
from tillstream.operators.arrivals import with_clock_passing, with_first_counterpart
from tillstream.operators.joins import interval_join, null_safe_join, union_all
from tillstream.operators.ordered import (
    EVENT_ORDER,
    order_rows,
    last_before,
    min_before,
)
from tillstream.operators.ranking import top_n_per_group
from tillstream.plans.ads.rules import USER_AD_KEY, DAILY_LIMIT
from tillstream.plans.logins.rules import FAIL_SECONDS, IS_FAIL
from tillstream.plans.orders.rules import IS_MILESTONE, PAY_LIMIT
from tillstream.plans.payments.rules import HAS_TRANSACTION, TOLERANCE, both_sides
from tillstream.session import map_concurrently
from tillstream.sources.tables import load
from tillstream.workspace import materialize

WAIT_SECONDS = (0, 5, 60, 900, 3600)


def alert_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raised and retracted alerts by kind, day and candidate wait time."""

    def load_log(name: str, *keys: str) -> DataFrame:
        df = load(spark, data_dir, name, "event_time", *keys)
        return df.withColumn("arrival", unix_micros("arrived_at"))

    payments, receipts = (
        load_log(name).filter(HAS_TRANSACTION) for name in ("order_log", "receipt_log")
    )
    rules = [
        lambda: _get_login_fail_alerts(load_log("login_log", "user_id")),
        lambda: _get_click_limit_alerts(load_log("ad_click_log", *USER_AD_KEY)),
        lambda: _get_order_timeout_alerts(load_log("order_log", "order_id")),
        lambda: _get_unmatched_alerts(payments, receipts),
    ]
    alerts = union_all(
        rule_alerts.select("kind", event_day(), "wait_seconds", "stands")
        for rule_alerts in map_concurrently(spark, lambda rule: rule(), rules)
    )
    return alerts.groupBy("kind", "event_day", "wait_seconds").agg(
        *alias_columns(raised=count("*"), withdrawn=count_if(~col("stands")))
    )


def _with_evaluation_point(
    df: DataFrame, logs: Sequence[DataFrame], delay: int = 0
) -> DataFrame:
    """Repeat each row per wait time and add `judged`, the arrival time at which it is evaluated."""
    deadlines = [
        struct(
            *alias_columns(
                wait_seconds=lit(wait),
                deadline=saturating_add("event_time", wait + delay),
            )
        )
        for wait in WAIT_SECONDS
    ]
    exploded = materialize(df, "suspects").select("*", inline(array(*deadlines)))
    with_passed_time = with_clock_passing(exploded, logs, col("deadline"), "passed")
    return with_passed_time.withColumn(
        "judged", greatest("arrival", coalesce("passed", lit(LONG_MAX)))
    )


def _get_provisional_alerts(
    df: DataFrame, logs: Sequence[DataFrame], delay: int
) -> DataFrame:
    """Return alerts for rows evaluated before any invalidating row arrives (at time `refuted`)."""
    candidates = df.filter("refuted IS NULL OR refuted > arrival")
    alerts = _with_evaluation_point(candidates, logs, delay).filter(
        "refuted IS NULL OR refuted > judged"
    )
    return alerts.withColumn("stands", isnull("refuted"))


def _get_unmatched_alerts(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    payments, receipts = (
        df.select("tx_id", *EVENT_ORDER, "arrival") for df in (payments, receipts)
    )
    records = both_sides(payments, receipts)
    counterparts = both_sides(receipts, payments)
    join_keys = ["side", "tx_id"]
    records = with_first_counterpart(
        records, counterparts, join_keys, TOLERANCE, TOLERANCE, "refuted"
    )
    alerts = _get_provisional_alerts(records, [payments, receipts], TOLERANCE)
    return alerts.withColumn("kind", expr("'unmatched_' || side"))


def _get_order_timeout_alerts(events: DataFrame) -> DataFrame:
    """Return timeout alerts. An earlier create event or a pre-deadline payment invalidates one."""
    is_create = col("event_type") == "create"
    sort_time = when(is_create, col("event_time")).otherwise(
        saturating_add("event_time", 1 - PAY_LIMIT)
    )
    milestone_events = events.filter(IS_MILESTONE).select(
        "order_id",
        *EVENT_ORDER,
        "arrival",
        *alias_columns(at=sort_time, creates=is_create.cast("int")),
    )
    ordered = order_rows(milestone_events, ["order_id"], ["at", "creates", "seq"])
    create_events = ordered.add(refuted=min_before("arrival")).rows.filter(
        "creates = 1"
    )
    alerts = _get_provisional_alerts(create_events, [events], PAY_LIMIT)
    return alerts.withColumn("kind", lit("order_timeout"))


def _get_login_fail_alerts(logins: DataFrame) -> DataFrame:
    """Return alerts for login failures that closely follow another failure.

    Each failure is compared with the previous login in event order. The interval join is only
    needed when that login has not arrived by evaluation time, to find the latest one that has.
    """
    logins = logins.selectExpr(
        "user_id", *EVENT_ORDER, "arrival", f"{IS_FAIL} AS failed"
    )
    login_struct = struct(*EVENT_ORDER, "arrival", "failed")
    is_within_window = col("previous.event_time") >= saturating_add(
        "event_time", 1 - FAIL_SECONDS
    )
    with_previous = (
        order_rows(logins, ["user_id"]).add(previous=last_before(login_struct)).rows
    )
    candidates = with_previous.filter(col("failed") & is_within_window)
    candidates = candidates.withColumn("stands", col("previous.failed"))
    evaluated = materialize(
        _with_evaluation_point(candidates, [logins]), "judged-fails"
    )

    other_logins = logins.select(
        "user_id", *alias_columns(other_time=col("event_time"), other=login_struct)
    )
    with_late_previous = evaluated.filter("previous.arrival > judged")
    with_fallback_previous = (
        interval_join(
            with_late_previous,
            other_logins,
            ["user_id"],
            "event_time",
            "other_time",
            FAIL_SECONDS - 1,
            0,
        )
        .filter(
            "other.arrival <= judged AND (other_time < event_time OR other.seq < seq)"
        )
        .groupBy(*EVENT_ORDER, "wait_seconds", "stands")
        .agg(F.max("other").alias("previous"))
    )
    alerts = union_all(
        [evaluated.filter("previous.arrival <= judged"), with_fallback_previous]
    )
    return alerts.filter("previous.failed").withColumn("kind", lit("login_fail"))


def _get_click_limit_alerts(clicks: DataFrame) -> DataFrame:
    """Return alerts for clicks evaluated when exactly `DAILY_LIMIT` earlier clicks have arrived.

    If more than `DAILY_LIMIT` clicks precede a click in event order and arrive no later than it,
    that click can neither raise an alert nor affect another click's result. Pruning these leaves
    only slightly more than `DAILY_LIMIT` rows per click flood.
    """
    group_keys = [*USER_AD_KEY, "day"]
    clicks = clicks.select(*USER_AD_KEY, *EVENT_ORDER, "arrival")
    clicks = clicks.withColumn("day", period_index("event_time", DAY))
    sort_key = struct(*EVENT_ORDER)

    def prune_clicks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        first_clicks = top_n_per_group(
            clicks, group_keys, order_by, DAILY_LIMIT + 1
        ).groupBy(*group_keys)
        bounds = first_clicks.agg(
            *alias_columns(
                rank=F.max("rank"), last=F.max(sort_key), latest=F.max("arrival")
            )
        )
        is_candidate = (sort_key <= col("last")) | (col("arrival") < col("latest"))
        return null_safe_join(
            df,
            bounds.filter(col("rank") > DAILY_LIMIT),
            group_keys,
            "semi",
            is_candidate,
        )

    candidates = prune_clicks(
        prune_clicks(clicks, EVENT_ORDER), ["arrival", *EVENT_ORDER]
    )
    window = Window.partitionBy(*group_keys, "wait_seconds").orderBy(*EVENT_ORDER)
    preceding_arrivals = collect_list("arrival").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_evaluation_point(candidates, [clicks])
        .withColumn("arrivals", preceding_arrivals)
        .filter(
            size(F.filter("arrivals", lambda arrival: arrival <= col("judged")))
            == DAILY_LIMIT
        )
        .withColumns(
            {"stands": size("arrivals") == DAILY_LIMIT, "kind": lit("click_limit")}
        )
    )
