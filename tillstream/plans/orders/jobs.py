"""Streaming jobs that track orders from creation to payment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, struct, when

from tillstream.functions.columns import aggregate_columns, alias_columns
from tillstream.functions.time import LONG_MAX, hour_end, saturating_add
from tillstream.operators.ordered import EVENT_ORDER
from tillstream.operators.sliding import HOURLY
from tillstream.plans.orders.rules import (
    IS_MILESTONE,
    MILESTONES,
    ORDER_REQUIRED,
    PAID,
    PAID_BY_DEADLINE,
    PAID_LATE,
    PAID_WITHOUT_CREATE,
    PAY_LIMIT,
    UNPAID,
    create_then_pay,
    first_event,
    milestones,
    outcome,
    pattern_verdicts,
)
from tillstream.sources.replay import replay
from tillstream.sources.tables import load, table_path
from tillstream.sources.validation import time_range_reason
from tillstream.streaming.aggregates import AggregateTable
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.inputs import feed_stream, log_stream
from tillstream.streaming.job import Job
from tillstream.streaming.options import RunOptions
from tillstream.streaming.patterns import pattern_view
from tillstream.streaming.scope import scope_of_keys
from tillstream.workspace import new_scratch_path

IS_CREATE = "event_type = 'create'"
OUTCOME_COUNTS = {"paid_in_time": PAID, "paid_late": PAID_LATE, "unpaid": UNPAID}


def match_payment_pattern(
    spark: SparkSession,
    source: str,
    output: str,
    limit: int = PAY_LIMIT,
    options: RunOptions | None = None,
) -> DataFrame:
    """Match each create event with the order's next payment less than `limit` seconds later.

    Matches are written to the `paid` table immediately, and unmatched create events to `timeouts`
    at their deadline. An on-time payment that arrives late moves its order to `paid`.

    `source` contains the 'order' feed, as text files or a table of feed lines.
    """
    job = Job(spark, "payment_pattern", output, options)
    results = job.results(
        {"paid": "pay_time IS NOT NULL", "timeouts": "pay_time IS NULL"},
        key=["create_seq"],
        time="create_time",
        due=when(isnull("pay_time"), saturating_add("create_time", limit)),
    )
    view = pattern_view(
        job, "events", create_then_pay(limit), results, pattern_verdicts
    )
    events = feed_stream(job, source, "order", ["order_id", "event_type", *EVENT_ORDER])
    job.each_batch("order", events, view)
    job.run()
    return results.read()


def check_orders_at_deadline(
    spark: SparkSession,
    source: str,
    output: str,
    limit: int = PAY_LIMIT,
    options: RunOptions | None = None,
) -> DataFrame:
    """Report whether each order was paid within `limit` seconds of its creation.

    Each outcome is written to the `verdicts` table after its deadline and updated by late events.

    `source` contains the 'order' feed, as text files or a table of feed lines.
    """
    job = Job(spark, "order_deadlines", output, options)
    results = job.results("verdicts", ["order_id"], due=saturating_add("deadline", 1))
    deadline = col("create_time") + limit
    deadline_outcome = (
        when(deadline.isNull(), PAID_WITHOUT_CREATE)
        .when(col("pay_time") <= deadline, PAID_BY_DEADLINE)
        .otherwise(UNPAID)
    )

    def process_batch(batch: MicroBatch) -> None:
        results.accumulate(
            _aggregate_milestones(batch.rows),
            batch,
            aggregate_columns(F.min, *MILESTONES),
            lambda orders: orders.withColumns(
                {"deadline": deadline, "result": deadline_outcome}
            ),
        )

    reject_reason = time_range_reason(greatest=LONG_MAX - limit, of=IS_CREATE)
    job.each_batch("order", _read_order_feed(job, source, reject_reason), process_batch)
    job.run()
    return results.read().drop(*MILESTONES)


def match_orders_and_payments(
    spark: SparkSession,
    source: str,
    output: str,
    limit: int = PAY_LIMIT,
    options: RunOptions | None = None,
) -> DataFrame:
    """Match each order's create and pay events, regardless of arrival order.

    Orders paid in under `limit` seconds are written to the `paid` table immediately. `exceptions`
    receives overdue payments immediately, unpaid orders at their deadline, and payments without a
    create event once the watermark passes them. Late events can move an order between the tables.

    `source` contains the 'order' feed, as text files or a table of feed lines.
    """
    job = Job(spark, "order_payments", output, options)
    results = job.results(
        {"paid": f"result = '{PAID}'", "exceptions": f"result <> '{PAID}'"},
        key=["order_id"],
        due=when(isnull("pay_time"), saturating_add("create_time", limit)).when(
            isnull("create_time"), saturating_add("pay_time", 1)
        ),
    )

    def process_batch(batch: MicroBatch) -> None:
        results.accumulate(
            _aggregate_milestones(batch.rows),
            batch,
            aggregate_columns(F.min, *MILESTONES),
            lambda orders: orders.withColumn("result", outcome(limit)),
        )

    job.each_batch("order", _read_order_feed(job, source), process_batch)
    job.run()
    return results.read()


def maintain_order_states(
    spark: SparkSession, source: str, output: str, options: RunOptions | None = None
) -> DataFrame:
    """Upsert the current state of each order into the `orders` table.

    Every column is a count or a min/max by event order, so a late event never overwrites newer
    state and the result is independent of batch order.

    `source` is the `order_log` table.
    """
    job = Job(spark, "order_states", output, options)
    results = job.results("orders", ["order_id"])
    batch_aggs = alias_columns(
        first_pay=first_event("pay", "tx_id"),
        last_event=F.max(struct(*EVENT_ORDER, "event_type")),
        events=count("*"),
    )
    merge_aggs = aggregate_columns(F.min, *MILESTONES, "first_pay") + aggregate_columns(
        F.max, "last_event"
    )
    merge_aggs += aggregate_columns(F.sum, "events")
    derived_columns = {
        "tx_id": col("first_pay.tx_id"),
        "last_event_type": col("last_event.event_type"),
        "last_event_time": col("last_event.event_time"),
    }

    def upsert(batch: MicroBatch) -> None:
        orders = batch.rows.groupBy("order_id").agg(*milestones(), *batch_aggs)
        results.accumulate(
            orders,
            batch,
            merge_aggs,
            lambda merged: merged.withColumns(derived_columns),
        )

    job.each_batch("order_log", order_log_stream(job, source), upsert, cache=False)
    job.run()
    return results.read().select("order_id", *MILESTONES, *derived_columns, "events")


def track_timeout_rate(
    spark: SparkSession,
    source: str,
    output: str,
    limit: int = PAY_LIMIT,
    options: RunOptions | None = None,
) -> DataFrame:
    """Count orders paid on time, paid late and unpaid, by creation hour.

    Counts are upserted into `hourly_orders`, so a late payment updates its order's hour. If a late
    create event moves an order to an earlier hour, both hours are updated.

    `source` is the `order_log` table.
    """
    job = Job(spark, "timeout_rate", output, options)
    orders = AggregateTable(
        job, "orders", ["order_id"], aggregate_columns(F.min, *MILESTONES)
    )
    rates = job.results({"hourly_orders": "created > 0"}, ["window_end"])
    sum_aggs = aggregate_columns(F.sum, "created", *OUTCOME_COUNTS)

    def get_count_deltas(states: DataFrame, sign: int) -> DataFrame:
        counts = {
            name: when(outcome(limit) == label, sign).otherwise(0)
            for name, label in OUTCOME_COUNTS.items()
        }
        created_orders = states.filter("create_time IS NOT NULL")
        return created_orders.select(
            hour_end("create_time"), *alias_columns(created=lit(sign), **counts)
        )

    def with_timeout_rate(hourly_counts: DataFrame) -> DataFrame:
        return hourly_counts.withColumn(
            "timeout_rate", expr("try_divide(paid_late + unpaid, created)")
        )

    def process_batch(batch: MicroBatch) -> None:
        orders.write(_aggregate_milestones(batch.rows), batch.id)
        changed_orders = orders.changes(batch.id)
        with scope_of_keys(changed_orders, ["order_id"]) as scope:
            deltas = get_count_deltas(changed_orders, 1).union(
                get_count_deltas(scope.read(orders, batch.id), -1)
            )
            hourly_deltas = deltas.groupBy("window_end").agg(*sum_aggs)
            rates.accumulate(hourly_deltas, batch, sum_aggs, with_timeout_rate)

    reject_reason = time_range_reason(greatest=HOURLY.greatest_time, of=IS_CREATE)
    job.each_batch(
        "order_log",
        order_log_stream(job, source, reject_reason),
        process_batch,
        cache=False,
    )
    job.run()
    return rates.read()


def order_log_stream(
    job: Job, source: str, reject_reason: Column | None = None
) -> DataFrame:
    """Read the order log as a validated stream, rejecting rows with no order ID or event time."""
    optional_columns = ["seq", "event_type", "tx_id"]
    return log_stream(
        job, source, "order_log", ORDER_REQUIRED, optional_columns, reject_reason
    )


def _read_order_feed(
    job: Job, source: str, reject_reason: Column | None = None
) -> DataFrame:
    return feed_stream(
        job, source, "order", ["order_id", "event_type", "event_time"], reject_reason
    )


def _aggregate_milestones(events: DataFrame) -> DataFrame:
    return events.filter(IS_MILESTONE).groupBy("order_id").agg(*milestones())


def order_timeout_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `match_payment_pattern` on the order feed and return the matches and timeouts."""
    source = table_path(data_dir, "feed_lines")
    return match_payment_pattern(
        spark, source, new_scratch_path(spark, "payment-pattern")
    )


def order_timeout_deferred_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `check_orders_at_deadline` on the order feed and return the outcomes."""
    source = table_path(data_dir, "feed_lines")
    return check_orders_at_deadline(
        spark, source, new_scratch_path(spark, "order-deadlines")
    )


def order_pay_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `match_orders_and_payments` on the order feed and return paid orders and exceptions."""
    source = table_path(data_dir, "feed_lines")
    return match_orders_and_payments(
        spark, source, new_scratch_path(spark, "order-payments")
    )


def order_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order log in three batches and return the final `maintain_order_states` table."""
    scratch_dir = new_scratch_path(spark, "order-states")
    for _ in replay(
        load(spark, data_dir, "order_log"), "seq", f"{scratch_dir}/log", parts=3
    ):
        orders = maintain_order_states(
            spark, f"{scratch_dir}/log", f"{scratch_dir}/job"
        )
    return orders


def order_timeout_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `track_timeout_rate` on the order log and return the hourly outcomes."""
    source = table_path(data_dir, "order_log")
    return track_timeout_rate(spark, source, new_scratch_path(spark, "timeout-rate"))
