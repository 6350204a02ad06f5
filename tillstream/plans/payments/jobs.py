"""Streaming reconciliation of the order feed with the receipt feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tillstream.functions.time import saturating_add
from tillstream.plans.payments.rules import (
    HAS_TRANSACTION,
    IS_PAY,
    TOLERANCE,
    both_sides,
    matching_pairs,
    reconcile,
)
from tillstream.sources.tables import table_path
from tillstream.streaming.incremental import IncrementalView
from tillstream.streaming.inputs import feed_stream
from tillstream.streaming.job import Job
from tillstream.streaming.options import RunOptions
from tillstream.streaming.results import Results
from tillstream.workspace import new_scratch_path


def pair_payments(
    spark: SparkSession,
    order_source: str,
    receipt_source: str,
    output: str,
    tolerance: int = TOLERANCE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Join each payment to the receipts for the same transaction within `tolerance` seconds.

    A pair is written to the `pairs` table once both records have arrived, regardless of lateness.
    Each batch reads only the state for its own transactions and time range.

    `order_source` and `receipt_source` contain the feeds as text files or tables, and may be the
    same path.
    """
    job = Job(spark, "payment_pairs", output, options)
    results = job.results("pairs", ["pay_seq", "receipt_seq"], time="pay_time")

    def match_transactions(records: DataFrame) -> DataFrame:
        payments = records.filter(IS_PAY)
        receipts = records.filter(f"NOT {IS_PAY}")
        return matching_pairs(
            payments.select("seq", "order_id", "event_type", "tx_id", "event_time"),
            receipts.select("seq", "tx_id", "pay_channel", "event_time"),
            tolerance,
        )

    records = both_sides(
        feed_stream(job, order_source, "order"),
        feed_stream(job, receipt_source, "receipt"),
    )
    add_transaction_query(job, records, results, match_transactions, tolerance)
    job.run()
    return results.read()


def reconcile_payments(
    spark: SparkSession,
    order_source: str,
    receipt_source: str,
    output: str,
    tolerance: int = TOLERANCE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Reconcile payments with receipts and report the unmatched records on each side.

    Pairs are written to the `matched` table immediately. A record goes to `unmatched_pays` or
    `unmatched_receipts` only once both feeds have advanced past its match window, so a stalled feed
    causes no false positives. It is retracted if a matching record arrives later.

    `order_source` and `receipt_source` contain the feeds as text files or tables, and may be the
    same path.
    """
    job = Job(spark, "reconciliation", output, options)
    time_expr = "coalesce(pay_time, receipt_time)"
    results = job.results(
        {
            "matched": "status = 'matched'",
            "unmatched_pays": "status = 'unmatched_pay'",
            "unmatched_receipts": "status = 'unmatched_receipt'",
        },
        key=["pay_seq", "receipt_seq"],
        time=time_expr,
        due=when(
            col("status") != "matched", saturating_add(expr(time_expr), tolerance + 1)
        ),
    )
    records = both_sides(
        feed_stream(job, order_source, "order"),
        feed_stream(job, receipt_source, "receipt"),
    )
    add_transaction_query(
        job, records, results, lambda df: reconcile(df, tolerance), tolerance
    )
    job.run()
    return results.read()


def add_transaction_query(
    job: Job,
    records: DataFrame,
    results: Results,
    transform: Callable[[DataFrame], DataFrame],
    tolerance: int,
) -> None:
    """Add a query that incrementally updates `results` by applying `transform` to `records`.

    `records` is the validated stream of payments and receipts from `both_sides`.
    """
    view = IncrementalView(
        job.state("transactions", time="event_time"),
        results,
        transform,
        keys=["tx_id"],
        looks_back=tolerance,
        looks_ahead=tolerance,
        summarize=lambda df: df.filter(f"{HAS_TRANSACTION} OR NOT {IS_PAY}"),
    )
    is_pay = expr(IS_PAY)
    event_time = col("event_time")
    event_time_by_feed = {
        "orders": when(is_pay, event_time),
        "receipts": when(~is_pay, event_time),
    }
    job.each_batch("transactions", records, view, times=event_time_by_feed)


def tx_interval_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `pair_payments` on the order and receipt feeds and return the matched pairs."""
    source = table_path(data_dir, "feed_lines")
    return pair_payments(
        spark, source, source, new_scratch_path(spark, "payment-pairs")
    )


def tx_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `reconcile_payments` on both feeds and return the matched and unmatched records."""
    source = table_path(data_dir, "feed_lines")
    return reconcile_payments(
        spark, source, source, new_scratch_path(spark, "reconciliation")
    )
