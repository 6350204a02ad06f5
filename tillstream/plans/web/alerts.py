"""Streaming alerts for server error spikes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from tillstream.functions.columns import aggregate_columns
from tillstream.functions.time import LONG_MAX, LONG_MIN
from tillstream.operators.joins import union_all
from tillstream.operators.ordered import max_before, order_rows
from tillstream.operators.sliding import sum_by_window
from tillstream.plans.web.rules import (
    ALLOWED_LATENESS,
    DISORDER_SECONDS,
    URL_WINDOW,
    window_close_time,
    aggregate_request_spans,
)
from tillstream.sinks.tables import SnapshotTable
from tillstream.sinks.time_ranges import TimeRanges
from tillstream.sources.tables import table_path
from tillstream.streaming.arrival_order import SOURCE_FILE, ArrivalOrder
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.inputs import request_stream
from tillstream.streaming.job import Job
from tillstream.streaming.options import RunOptions
from tillstream.streaming.scope import Scope
from tillstream.workspace import cached, new_scratch_path

COUNT_COLUMNS = ("requests", "errors")


def alert_on_server_errors(
    spark: SparkSession,
    source: str,
    output: str,
    min_errors: int = 2,
    min_error_percent: float = 10,
    options: RunOptions | None = None,
) -> DataFrame:
    """Alert on 5xx response spikes in ten-minute windows sliding every five seconds.

    A spike is at least `min_errors` errors and at least `min_error_percent` percent of requests.
    An alert is written to the `alerts` table by the batch that closes its window. `alert_since` is
    the first window in its run of consecutive alerts. Late records can update or retract an alert
    for one minute, after which its counts are evicted. This limits state to about 130 rows, so
    the job can keep up with a trigger interval of a few seconds.

    `source` is the `access_log` table or a directory of raw log files.
    """
    job = Job(spark, "server_errors", output, options)
    results = job.results(
        "alerts", ["window_end"], time="window_end", due=window_close_time()
    )
    state_table = SnapshotTable(spark, job.path("_state/windows"))
    is_spike = (col("errors") >= min_errors) & (
        100 * col("errors") >= min_error_percent * col("requests")
    )
    is_error = col("http_status").between(500, 599)
    count_exprs = {"requests": count("*"), "errors": count_if(is_error)}

    def process_batch(batch: MicroBatch) -> None:
        spans = aggregate_request_spans(
            batch.rows, batch.clock_before, [], **count_exprs
        )
        batch_counts = sum_by_window(spans, URL_WINDOW, [], COUNT_COLUMNS)
        window_counts = batch_counts.withColumn(
            "carried_since", lit(None).cast("bigint")
        )
        if state_table.has_revision(before=batch.id):
            window_counts = window_counts.unionByName(
                state_table.read(batch.id)
            ).groupBy("window_end")
            window_counts = window_counts.agg(
                *aggregate_columns(F.sum, *COUNT_COLUMNS, "carried_since")
            )
        with cached(window_counts), cached(
            _get_alerts_with_run_start(window_counts, is_spike)
        ) as alerts:
            update_scope = Scope(
                TimeRanges(
                    ((_get_finalization_cutoff(batch.clock_before) + 1, LONG_MAX),)
                )
            )
            results.publish(
                update_scope.inside(alerts, "window_end"), batch, update_scope
            )
            state_table.write(
                _prune_window_state(window_counts, alerts, batch.clock), batch.id
            )

    requests = request_stream(
        job, source, ["seq", "event_time", "http_status", SOURCE_FILE]
    )
    job.each_batch("access_log", requests, process_batch, order=ArrivalOrder())
    job.run()
    return results.read()


def _get_alerts_with_run_start(window_counts: DataFrame, is_spike: Column) -> DataFrame:
    """Return the alerting windows, with the start of each consecutive run as `alert_since`."""
    window_end = col("window_end")
    is_consecutive = col("previous").eqNullSafe(window_end - URL_WINDOW.slide)
    run_start = coalesce("carried_since", when(~is_consecutive, window_end))
    alerts = order_rows(
        window_counts.filter(is_spike | isnotnull("carried_since")), [], ["window_end"]
    )
    runs = (
        alerts.add(previous=max_before(window_end))
        .add(earlier=max_before(run_start))
        .rows
    )
    return runs.select(
        "window_end",
        *COUNT_COLUMNS,
        coalesce(run_start, "earlier").alias("alert_since")
    )


def _prune_window_state(
    window_counts: DataFrame, alerts: DataFrame, clock: int | None
) -> DataFrame:
    """Evict finalized windows, retaining the start of any alert run still active at the cutoff."""
    window_end = col("window_end")
    cutoff = _get_finalization_cutoff(clock)
    boundary_alert = alerts.filter(
        (window_end <= cutoff) & (window_end + URL_WINDOW.slide > cutoff)
    )
    carried_run_start = boundary_alert.selectExpr(
        "window_end", "alert_since AS carried_since"
    )
    return union_all([window_counts.filter(window_end > cutoff), carried_run_start])


def _get_finalization_cutoff(clock: int | None) -> int:
    """Return the cutoff in seconds: windows ending at or before it no longer accept records."""
    return LONG_MIN if clock is None else clock - DISORDER_SECONDS - ALLOWED_LATENESS


def server_error_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `alert_on_server_errors` on the access log and return the windows with error spikes."""
    source = table_path(data_dir, "access_log")
    return alert_on_server_errors(
        spark, source, new_scratch_path(spark, "server-errors")
    )
