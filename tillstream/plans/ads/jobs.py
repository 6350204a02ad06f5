"""Streaming jobs that enforce the daily click limit."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, row_number, unix_seconds, when

from tillstream.functions.time import DAY, HOUR, LONG_MIN, arrival_day, period_end
from tillstream.operators.joins import null_safe_join, union_all
from tillstream.operators.ordered import EVENT_ORDER, order_rows, count_before
from tillstream.operators.sliding import (
    SlidingWindow,
    aggregate_pane_spans,
    sum_by_window,
)
from tillstream.plans.ads.rules import (
    REQUIRED_CLICK_COLUMNS,
    USER_AD_KEY,
    DAILY_LIMIT,
    build_blacklist_warnings,
    get_first_blocked_clicks,
    get_first_clicks,
)
from tillstream.sinks.tables import AppendLog, Table
from tillstream.sinks.time_ranges import to_utc_date
from tillstream.sources.tables import table_path
from tillstream.sources.validation import time_range_reason
from tillstream.streaming.arrival_order import (
    SOURCE_FILE,
    ArrivalOrder,
    OutOfOrderError,
)
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.incremental import IncrementalView
from tillstream.streaming.inputs import feed_stream, log_stream
from tillstream.streaming.job import Job
from tillstream.streaming.options import RunOptions
from tillstream.streaming.results import Results
from tillstream.streaming.windows import sliding_view
from tillstream.workspace import cached, new_scratch_path

PROVINCE_WINDOW = SlidingWindow(size=HOUR, slide=5)
CLICK_COUNT_COLUMNS = ("all_clicks", "passed_clicks")

# Maximum tolerated clock skew between collectors.
CLOCK_SKEW = HOUR

# Using the start of the day as a table's time makes each (user, ad, day) a single processing unit.
CLICK_DAY = f"coalesce(try_subtract(event_time, pmod(event_time, {DAY})), {LONG_MIN})"
WARNING_DAY = CLICK_DAY.replace("event_time", "warning_time")


def build_first_clicks_view(
    job: Job, results: Results, transform: Callable[[DataFrame], DataFrame], limit: int
) -> IncrementalView:
    """Build an incremental view over the first clicks per user, ad and day.

    Each micro-batch retains at most `limit` + 1 clicks per user, ad and day, so click bursts add
    little state. `results` must use the start of the day as its time expression.
    """

    def retain_first_clicks(clicks: DataFrame) -> DataFrame:
        return get_first_clicks(clicks, limit + 1).drop("click_no")

    history = job.state("early_clicks", time=CLICK_DAY)
    return IncrementalView(
        history, results, transform, USER_AD_KEY, summarize=retain_first_clicks
    )


def warn_of_click_fraud(
    spark: SparkSession,
    source: str,
    output: str,
    limit: int = DAILY_LIMIT,
    options: RunOptions | None = None,
) -> DataFrame:
    """Emit one warning when a user exceeds `limit` clicks on an ad in a UTC day.

    Warnings are written to the `blacklist` table. A late click can move a warning's timestamp
    earlier, but never creates a duplicate warning.

    `source` is the `ad_click_log` table.
    """
    job = Job(spark, "click_fraud", output, options)
    warnings = build_first_clicks_view(
        job,
        _create_blacklist_results(job),
        lambda clicks: build_blacklist_warnings(
            get_first_blocked_clicks(clicks, limit), limit
        ),
        limit,
    )
    clicks = log_stream(job, source, "ad_click_log", REQUIRED_CLICK_COLUMNS, ["seq"])
    job.each_batch("ad_click_log", clicks, warnings, cache=False)
    job.run()
    return warnings.results.read()


def count_clicks_by_province(
    spark: SparkSession,
    source: str,
    output: str,
    limit: int = DAILY_LIMIT,
    options: RunOptions | None = None,
) -> DataFrame:
    """Count total and passed clicks per province in a one-hour window sliding every five seconds.

    Writes closed windows to `province_counts`, and one warning per offending user, ad and day to
    `blacklist`. A late click that precedes others in its day can displace the last passed click,
    in which case the windows of both clicks are updated.

    `source` contains the 'ad_click' feed, as text files or a table of feed lines.
    """
    job = Job(spark, "clicks_by_province", output, options)
    # Three chained views: the first-clicks view identifies clicks over the limit, which feed
    # both the warnings view and the counts view.
    over_limit = job.results("_state/pushed_out", ["seq"], time=CLICK_DAY)
    first_clicks = build_first_clicks_view(
        job, over_limit, lambda clicks: _get_clicks_over_limit(clicks, limit), limit
    )
    warnings = IncrementalView(
        job.state("blocked_clicks", time=CLICK_DAY),
        _create_blacklist_results(job),
        lambda blocked: build_blacklist_warnings(blocked, limit),
        USER_AD_KEY,
    )
    window_end = col("window_end")
    counts = sliding_view(
        job,
        PROVINCE_WINDOW,
        job.results(
            "province_counts", ["window_end", "province"], "window_end", due=window_end
        ),
        lambda spans: sum_by_window(
            spans, PROVINCE_WINDOW, ["province"], CLICK_COUNT_COLUMNS
        ),
    )

    def process_batch(batch: MicroBatch) -> None:
        first_clicks(batch)
        # New clicks can only increase a click's row number, so a blocked click stays blocked.
        newly_blocked = over_limit.changes(batch).drop("deleted")
        warnings.add(newly_blocked, batch)
        retained = first_clicks.history.changes(batch.id)
        counts.add(_compute_count_deltas(batch.rows, retained, newly_blocked), batch)

    reject_reason = time_range_reason(greatest=PROVINCE_WINDOW.greatest_time)
    clicks = feed_stream(
        job,
        source,
        "ad_click",
        ["seq", *REQUIRED_CLICK_COLUMNS, "province"],
        reject_reason,
    )
    job.each_batch("ad_click", clicks, process_batch)
    job.run()
    return counts.results.read()


def _create_blacklist_results(job: Job) -> Results:
    return job.results("blacklist", [*USER_AD_KEY, "event_day"], time=WARNING_DAY)


def _get_clicks_over_limit(first_clicks: DataFrame, limit: int) -> DataFrame:
    """Return clicks over the limit. Each batch adds at most `limit` + 1 per user, ad and day."""
    window_spec = Window.partitionBy(*USER_AD_KEY, expr(CLICK_DAY)).orderBy(
        *EVENT_ORDER
    )
    numbered = first_clicks.withColumn("click_no", row_number().over(window_spec))
    return numbered.filter(col("click_no") > limit).drop("click_no")


def _compute_count_deltas(
    clicks: DataFrame, retained: DataFrame, newly_blocked: DataFrame
) -> DataFrame:
    """Return a batch's count deltas as spans. Retained clicks count as passed until blocked."""
    deltas = union_all(
        df.selectExpr("province", "event_time", delta_expr)
        for df, delta_expr in (
            (clicks, "1 AS all_clicks"),
            (retained, "1 AS passed_clicks"),
            (newly_blocked, "-1 AS passed_clicks"),
        )
    )
    sums = {name: F.sum(name) for name in CLICK_COUNT_COLUMNS}
    return aggregate_pane_spans(
        deltas.fillna(0, CLICK_COUNT_COLUMNS), PROVINCE_WINDOW, ["province"], **sums
    )


def limit_clicks_on_arrival(
    spark: SparkSession,
    source: str,
    output: str,
    limit: int = DAILY_LIMIT,
    options: RunOptions | None = None,
) -> DataFrame:
    """Apply the click limit by processing time, resetting the counts at UTC midnight.

    Processing time is the collector's `arrived_at`, so replays are deterministic. Decisions are
    never revised: passed clicks are appended to `passed_clicks`, and each user, ad and day with
    blocked clicks has a row in `warnings`. A day's counts are evicted from state once clicks
    arrive `CLOCK_SKEW` seconds after the day ends.

    `source` is the `ad_click_log` table.
    """
    job = Job(spark, "click_limit", output, options)
    key = [*USER_AD_KEY, "arrival_day", "reset_time"]
    counts = job.state("counts", time="reset_time - 1", key=key)
    passed = AppendLog(
        spark, job.path("passed_clicks"), time="unix_seconds(arrived_at)"
    )
    warnings = job.results("warnings", [*USER_AD_KEY, "arrival_day"])

    def process_batch(batch: MicroBatch) -> None:
        if batch.times.bounds and to_utc_date(
            batch.times.bounds[0][0]
        ) < _get_first_open_day(batch.clock_before):
            raise OutOfOrderError(
                "clicks have come for a day of arrival whose counts are forgotten"
            )
        reset_time = period_end(unix_seconds("arrived_at"), DAY).alias("reset_time")
        clicks = batch.rows.select("*", arrival_day(), reset_time)
        with cached(_assign_click_numbers(clicks, counts, batch)) as numbered:
            within_limit = col("click_no") <= limit
            passed.write(
                numbered.filter(within_limit).select(*batch.rows.columns), batch.id
            )
            warning_seq = F.min(
                coalesce("warning_seq", when(~within_limit, col("seq")))
            )
            agg_exprs = [
                F.max("click_no").alias("clicks"),
                warning_seq.alias("warning_seq"),
            ]
            counts.write(
                numbered.groupBy(*key).agg(*agg_exprs),
                batch.id,
                _get_first_open_day(batch.clock),
            )
        over_limit = counts.changes(batch.id).filter(col("clicks") > limit)
        blocked_count = (col("clicks") - limit).alias("blocked_clicks")
        columns = [
            *USER_AD_KEY,
            "arrival_day",
            "warning_seq",
            blocked_count,
            "reset_time",
        ]
        warnings.publish(over_limit.select(*columns), batch)

    optional_columns = [
        "seq",
        "province",
        "city",
        "event_time",
        "arrived_at",
        SOURCE_FILE,
    ]
    click_stream = log_stream(
        job, source, "ad_click_log", USER_AD_KEY, optional_columns
    )
    time_exprs = {"arrival": unix_seconds("arrived_at")}
    job.each_batch(
        "ad_click_log",
        click_stream,
        process_batch,
        time_exprs,
        cache=False,
        order=ArrivalOrder(),
    )
    job.run()
    return warnings.read()


def _get_first_open_day(clock: int | None) -> date:
    """Return the earliest arrival day that still accepts clicks."""
    return date.min if clock is None else to_utc_date(clock - CLOCK_SKEW)


def _assign_click_numbers(
    clicks: DataFrame, counts: Table, batch: MicroBatch
) -> DataFrame:
    """Add `click_no`, continuing from the stored counts, and the stored `warning_seq`."""
    numbered = order_rows(clicks, counts.key, ["seq"]).add(ahead=count_before()).rows
    if counts.has_revision(before=batch.id):
        stored_counts = counts.read(batch.id, batch.times.widened(0, DAY))
        numbered = null_safe_join(numbered, stored_counts, counts.key, "left")
    else:
        numbered = numbered.selectExpr(
            "*", "0L AS clicks", "bigint(NULL) AS warning_seq"
        )
    return numbered.withColumn("click_no", expr("coalesce(clicks, 0) + ahead + 1"))


def ad_blacklist_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `warn_of_click_fraud` on the click log and return the blacklist."""
    source = table_path(data_dir, "ad_click_log")
    return warn_of_click_fraud(spark, source, new_scratch_path(spark, "blacklist"))


def ad_province_blacklist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `count_clicks_by_province` on the click feed and return the windowed counts."""
    source = table_path(data_dir, "feed_lines")
    return count_clicks_by_province(
        spark, source, new_scratch_path(spark, "province-clicks")
    )


def ad_limit_by_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `limit_clicks_on_arrival` on the click log and return the warnings per arrival day."""
    source = table_path(data_dir, "ad_click_log")
    return limit_clicks_on_arrival(
        spark, source, new_scratch_path(spark, "click-limit")
    )
