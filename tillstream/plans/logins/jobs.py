"""Streaming jobs that detect failed logins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, greatest, lit

from tillstream.functions.time import MINUTE, saturating_add
from tillstream.operators.joins import null_safe_join
from tillstream.operators.lateness import with_event_clock
from tillstream.operators.sliding import SlidingWindow
from tillstream.plans.logins.rules import (
    DISORDER_SECONDS,
    FAIL_COUNT,
    FAIL_SECONDS,
    HAS_ADDRESS,
    IS_FAIL,
    PAIR_MESSAGE,
    PATTERN_MESSAGE,
    fail_groups,
    fail_pairs,
    build_consecutive_fail_pattern,
)
from tillstream.sinks.tables import AppendLog
from tillstream.sources.tables import table_path
from tillstream.sources.validation import time_range_reason
from tillstream.streaming.arrival_order import SOURCE_FILE, ArrivalOrder
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.incremental import IncrementalView
from tillstream.streaming.inputs import feed_stream, log_stream
from tillstream.streaming.job import Job
from tillstream.streaming.options import RunOptions
from tillstream.streaming.patterns import pattern_view
from tillstream.streaming.results import Results
from tillstream.streaming.scope import Scope
from tillstream.streaming.sessions import SessionTable
from tillstream.workspace import cached, new_scratch_path

LOGIN_COLUMNS = ("seq", "user_id", "event_type", "event_time")

SPRAYING_WINDOW = SlidingWindow(size=10 * MINUTE, slide=10 * MINUTE)
MIN_SPRAYED_ACCOUNTS = 5


def warn_of_fail_pairs(
    spark: SparkSession,
    source: str,
    output: str,
    within: int = FAIL_SECONDS,
    options: RunOptions | None = None,
) -> DataFrame:
    """Warn when a user has two consecutive failed logins less than `within` seconds apart.

    Warnings are written to the `warnings` table immediately. If a late record falls between the
    two failures, the warning is updated or retracted.

    `source` holds the 'login' feed, as text files or in a table of feed lines.
    """
    job = Job(spark, "fail_pairs", output, options)
    warnings = _build_fail_pair_view(
        job, within, PAIR_MESSAGE.format(seconds=within), due=None
    )
    job.each_batch("login", feed_stream(job, source, "login", LOGIN_COLUMNS), warnings)
    job.run()
    return warnings.results.read()


def match_fail_pattern(
    spark: SparkSession,
    source: str,
    output: str,
    within: int = FAIL_SECONDS,
    disorder: int = DISORDER_SECONDS,
    options: RunOptions | None = None,
) -> DataFrame:
    """Match a user's consecutive failures under `within` seconds apart in an out-of-order stream.

    Records more than `disorder` seconds late are written to `late_records` and excluded from
    matching. A match is written to `warnings` once no on-time record can fall between its failures.

    `source` holds the 'login' feed, as text files or in a table of feed lines.
    """
    job = Job(spark, "fail_pattern", output, options)
    warnings = _build_fail_pair_view(
        job, within, PATTERN_MESSAGE, saturating_add("last_fail_time", disorder + 1)
    )
    late_records = AppendLog(spark, job.path("late_records"))

    def process_batch(batch: MicroBatch) -> None:
        is_late = col("clock") > saturating_add("event_time", disorder)
        with cached(with_event_clock(batch.rows, batch.clock_before)) as logins:
            late_records.write(logins.filter(is_late), batch.id)
            warnings.add(logins.filter(~is_late).drop("clock"), batch)

    logins = feed_stream(job, source, "login", [*LOGIN_COLUMNS, SOURCE_FILE])
    job.each_batch("login", logins, process_batch, order=ArrivalOrder())
    job.run()
    return warnings.results.read()


def warn_of_fail_groups(
    spark: SparkSession,
    source: str,
    output: str,
    fails: int = FAIL_COUNT,
    span: int = FAIL_SECONDS,
    options: RunOptions | None = None,
) -> DataFrame:
    """Warn when a user has at least `fails` failed logins and no success within `span` seconds.

    A warning is written to the `warnings` table when its group's window closes. A late record can
    shift all later groups in its session (a user's records with no gap longer than `span`). The
    job therefore tracks sessions and regroups changed ones from their last unaffected warning.

    `source` holds the 'login' feed, as text files or in a table of feed lines.
    """
    job = Job(spark, "fail_groups", output, options)
    sessions = SessionTable(spark, job.path("_state/bursts"), ["user_id"], gap=span)
    emit_time = saturating_add("first_fail_time", span + 1)
    warnings = IncrementalView(
        job.state("logins", time="event_time"),
        job.results("warnings", ["first_seq"], "first_fail_time", emit_time),
        lambda logins: fail_groups(logins, fails, span),
        keys=["user_id"],
    )

    def process_batch(batch: MicroBatch) -> None:
        sessions.add(batch.rows, batch.id, records=count("*"))
        bound_names = {"session_start": "low", "session_end": "high"}
        changed = sessions.changes(batch.id).withColumnsRenamed(bound_names)
        warnings.add(
            batch.rows,
            batch,
            _trim_to_last_warning(changed, warnings.results, batch, span),
        )

    job.each_batch(
        "login", feed_stream(job, source, "login", LOGIN_COLUMNS), process_batch
    )
    job.run()
    return warnings.results.read()


def flag_spraying_addresses(
    spark: SparkSession,
    source: str,
    output: str,
    accounts: int = MIN_SPRAYED_ACCOUNTS,
    options: RunOptions | None = None,
) -> DataFrame:
    """Flag IPs with failed logins for at least `accounts` distinct users in a ten-minute window.

    An IP is written to the `alerts` table as soon as it reaches the threshold, and its counts are
    updated as more failures arrive.

    `source` is the `login_log` table.
    """
    job = Job(spark, "address_spraying", output, options)

    def find_spraying_ips(failures: DataFrame) -> DataFrame:
        return (
            failures.groupBy("window_end", "ip")
            .agg(
                count_distinct("user_id").alias("accounts"),
                F.sum("count").alias("fails"),
            )
            .filter(col("accounts") >= accounts)
        )

    def count_failures(logins: DataFrame) -> DataFrame:
        window_end = SPRAYING_WINDOW.first_end("event_time").alias("window_end")
        return (
            logins.filter(IS_FAIL)
            .filter(HAS_ADDRESS)
            .groupBy(window_end, "ip", "user_id")
            .count()
        )

    alerts = IncrementalView(
        job.state("failures", time="window_end"),
        job.results("alerts", ["window_end", "ip"], time="window_end"),
        find_spraying_ips,
        keys=["ip"],
        summarize=count_failures,
    )
    reject_reason = time_range_reason(
        greatest=SPRAYING_WINDOW.greatest_time, of=IS_FAIL
    )
    required = ["user_id", "event_time"]
    optional = ["ip", "event_type"]
    logins = log_stream(job, source, "login_log", required, optional, reject_reason)
    job.each_batch("login_log", logins, alerts, cache=False)
    job.run()
    return alerts.results.read()


def _trim_to_last_warning(
    sessions: DataFrame, warnings: Results, batch: MicroBatch, span: int
) -> DataFrame:
    """Trim sessions to start at the last warning whose group began before the user's new records."""
    if not warnings.has_published(batch):
        return sessions
    min_times = batch.rows.groupBy("user_id").agg(F.min("event_time").alias("earliest"))
    recent = warnings.before(batch, Scope(batch.times.widened(MINUTE + span, 0)))
    unchanged = null_safe_join(
        recent, min_times, ["user_id"], "semi", expr("first_fail_time < earliest")
    )
    restart_times = unchanged.groupBy("user_id").agg(
        F.max("first_fail_time").alias("restart")
    )
    sessions = null_safe_join(sessions, restart_times, ["user_id"], "left")
    return sessions.withColumn("low", greatest("low", "restart")).filter("low <= high")


def _build_fail_pair_view(
    job: Job, within: int, message: str, due: Column | None
) -> IncrementalView:
    def build_warnings(match_attempts: DataFrame) -> DataFrame:
        return fail_pairs(match_attempts).withColumn("message", lit(message))

    results = job.results("warnings", ["first_seq"], time="first_fail_time", due=due)
    return pattern_view(
        job, "logins", build_consecutive_fail_pattern(within), results, build_warnings
    )


def login_fail_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `warn_of_fail_pairs` on the login feed and return the warnings."""
    source = table_path(data_dir, "feed_lines")
    return warn_of_fail_pairs(spark, source, new_scratch_path(spark, "fail-pairs"))


def login_fail_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `match_fail_pattern` on the login feed and return the warnings."""
    source = table_path(data_dir, "feed_lines")
    return match_fail_pattern(spark, source, new_scratch_path(spark, "fail-pattern"))


def login_fail_timer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `warn_of_fail_groups` on the login feed and return the warnings."""
    source = table_path(data_dir, "feed_lines")
    return warn_of_fail_groups(spark, source, new_scratch_path(spark, "fail-groups"))


def login_ip_spraying_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `flag_spraying_addresses` on the login log and return the alerts."""
    source = table_path(data_dir, "login_log")
    return flag_spraying_addresses(
        spark, source, new_scratch_path(spark, "address-spraying")
    )
