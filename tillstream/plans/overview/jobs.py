"""The login, click, order and payment detectors as one application."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit

from tillstream.functions.columns import aggregate_columns
from tillstream.functions.time import saturating_add
from tillstream.operators.ordered import EVENT_ORDER
from tillstream.operators.patterns import match_pattern
from tillstream.plans.ads.jobs import CLICK_DAY, build_first_clicks_view
from tillstream.plans.ads.rules import (
    REQUIRED_CLICK_COLUMNS,
    DAILY_LIMIT,
    get_first_blocked_clicks,
)
from tillstream.plans.logins.rules import fail_pairs, build_consecutive_fail_pattern
from tillstream.plans.orders.jobs import order_log_stream
from tillstream.plans.orders.rules import (
    IS_MILESTONE,
    MILESTONES,
    PAID,
    PAY_LIMIT,
    first_event,
    milestones,
    outcome,
)
from tillstream.plans.payments.jobs import add_transaction_query
from tillstream.plans.payments.rules import (
    HAS_TRANSACTION,
    TOLERANCE,
    both_sides,
    unmatched,
)
from tillstream.sinks.tables import read_table
from tillstream.sources.tables import table_path
from tillstream.streaming.aggregates import AggregateTable
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.incremental import IncrementalView
from tillstream.streaming.inputs import log_stream
from tillstream.streaming.job import Job
from tillstream.streaming.options import RunOptions
from tillstream.streaming.scope import scope_of_keys
from tillstream.workspace import new_scratch_path

# Entity IDs an alert can reference. Each kind populates its own columns and leaves the rest null.
ENTITY_ID_FIELDS = {
    "user_id": "bigint",
    "ad_id": "bigint",
    "order_id": "bigint",
    "tx_id": "string",
}


def run_detectors(
    spark: SparkSession,
    login_source: str,
    click_source: str,
    order_source: str,
    receipt_source: str,
    output: str,
    options: RunOptions | None = None,
) -> DataFrame:
    """Run all detectors on the four logs and write to the `alerts` table, partitioned by kind.

    The kinds are 'login_fail', 'click_limit', 'order_timeout', 'unmatched_pay' and
    'unmatched_receipt'. An alert has the `seq` and `event_time` of the row that raised it, and is
    retracted if a late row invalidates it. The detectors start and stop together.
    """
    job = Job(spark, "alerts", output, options)
    _detect_login_fails(job, login_source)
    _detect_click_floods(job, click_source)
    _detect_order_timeouts(job, order_source)
    _detect_unmatched(job, order_source, receipt_source)
    job.run()
    return read_table(spark, job.path("alerts"))


def _detect_login_fails(job: Job, source: str) -> None:
    pattern = build_consecutive_fail_pattern()

    def get_login_fail_alerts(logins: DataFrame) -> DataFrame:
        pairs = fail_pairs(match_pattern(logins, pattern))
        trigger_events = pairs.selectExpr(
            "user_id", "last_seq AS seq", "last_fail_time AS event_time"
        )
        return _build_alerts(trigger_events, lit("login_fail"))

    view = IncrementalView(
        job.state("logins", time="event_time"),
        job.results(_routes("login_fail"), ["seq"], time="event_time"),
        get_login_fail_alerts,
        pattern.keys,
        looks_back=pattern.within,
    )
    logins = log_stream(
        job, source, "login_log", ["user_id", *EVENT_ORDER], ["event_type"]
    )
    job.each_batch("login_log", logins, view, cache=False)


def _detect_click_floods(job: Job, source: str) -> None:
    view = build_first_clicks_view(
        job,
        job.results(_routes("click_limit"), ["seq"], time=CLICK_DAY),
        lambda clicks: _build_alerts(
            get_first_blocked_clicks(clicks), lit("click_limit")
        ),
        DAILY_LIMIT,
    )
    clicks = log_stream(job, source, "ad_click_log", REQUIRED_CLICK_COLUMNS, ["seq"])
    job.each_batch("ad_click_log", clicks, view, cache=False)


def _detect_order_timeouts(job: Job, source: str) -> None:
    orders = AggregateTable(
        job, "orders", ["order_id"], aggregate_columns(F.min, *MILESTONES, "created")
    )
    deadline = saturating_add("event_time", PAY_LIMIT)
    results = job.results(_routes("order_timeout"), ["order_id"], due=deadline)

    def process_batch(batch: MicroBatch) -> None:
        by_order = batch.rows.filter(IS_MILESTONE).groupBy("order_id")
        orders.write(
            by_order.agg(*milestones(), first_event("create").alias("created")),
            batch.id,
        )
        changed_orders = orders.changes(batch.id)
        unpaid_or_late = changed_orders.filter(
            isnotnull("created") & (outcome() != PAID)
        )
        alerts = _build_alerts(
            unpaid_or_late.select("order_id", "created.*"), lit("order_timeout")
        )
        with scope_of_keys(changed_orders, ["order_id"]) as scope:
            results.publish(alerts, batch, scope)

    job.each_batch(
        "order_log", order_log_stream(job, source), process_batch, cache=False
    )


def _detect_unmatched(job: Job, order_source: str, receipt_source: str) -> None:
    def get_unmatched_alerts(records: DataFrame) -> DataFrame:
        return _build_alerts(
            unmatched(records.filter(HAS_TRANSACTION)), expr("'unmatched_' || side")
        )

    routes = _routes("unmatched_pay", "unmatched_receipt")
    results = job.results(
        routes, ["seq"], "event_time", saturating_add("event_time", TOLERANCE + 1)
    )
    records = both_sides(
        log_stream(job, order_source, "order_log", ["tx_id", *EVENT_ORDER]),
        log_stream(job, receipt_source, "receipt_log", ["tx_id", *EVENT_ORDER]),
    )
    add_transaction_query(job, records, results, get_unmatched_alerts, TOLERANCE)


def _routes(*kinds: str) -> dict[str, str]:
    return {f"alerts/kind={kind}": f"kind <=> '{kind}'" for kind in kinds}


def _build_alerts(df: DataFrame, kind: Column) -> DataFrame:
    entity_columns = [
        name if name in df.columns else lit(None).cast(data_type).alias(name)
        for name, data_type in ENTITY_ID_FIELDS.items()
    ]
    return df.select(kind.alias("kind"), "seq", "event_time", *entity_columns)


def alert_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that `run_detectors` raises for the four logs."""
    log_names = ("login_log", "ad_click_log", "order_log", "receipt_log")
    sources = [table_path(data_dir, name) for name in log_names]
    alerts = run_detectors(spark, *sources, new_scratch_path(spark, "alerts"))
    return alerts.select("kind", "seq", "event_time")
