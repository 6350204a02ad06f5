"""Streaming URL rankings from the web server log."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, lit, row_number

from tillstream.plans.web.rules import (
    ALLOWED_LATENESS,
    DISORDER_SECONDS,
    RANKING_SIZE,
    URL_WINDOW,
    window_close_time,
    aggregate_request_spans,
    stage,
)
from tillstream.sinks.tables import AppendLog
from tillstream.sinks.time_ranges import TimeRanges
from tillstream.sources.replay import replay
from tillstream.sources.tables import load, table_path
from tillstream.streaming.arrival_order import SOURCE_FILE, ArrivalOrder
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.inputs import request_stream
from tillstream.streaming.job import Job
from tillstream.streaming.options import RunOptions
from tillstream.streaming.scope import Scope
from tillstream.streaming.windows import RANKING_KEY, RankingView
from tillstream.workspace import new_scratch_path


def rank_hot_urls(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = RANKING_SIZE,
    url_column: str = "referrer",
    options: RunOptions | None = None,
) -> DataFrame:
    """Rank the most frequent URLs in ten-minute windows sliding every five seconds.

    `url_column` is 'referrer' or 'path'. A ranking is written to the `rankings` table and the
    human-readable `reports` when its window closes. Late records update the ranking for one more
    minute; after that they are dropped from that window.

    `source` is the `access_log` table or a directory of raw log files.
    """
    job = Job(spark, "hot_urls", output, options)
    results = job.results(
        "rankings", RANKING_KEY, time="window_end", due=window_close_time()
    )
    rankings = RankingView(job, URL_WINDOW, "url", "hits", size, results)
    rankings.write_reports()
    _add_hit_count_query(job, source, url_column, rankings.add)
    job.run()
    return results.read()


def feed_url_dashboard(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = RANKING_SIZE,
    label: str = "hot_urls",
    options: RunOptions | None = None,
) -> DataFrame:
    """Append each referrer ranking change to `dashboard` without waiting for its window to close.

    A row's `stage` is 'early' while its window is open, 'closing' while late records can still
    update it, and 'final' after that; stage transitions are appended too. In the returned
    changelog, `version` numbers the entries for each window and rank, and the latest versions
    match the rankings from `rank_hot_urls`.

    `source` is the `access_log` table or a directory of raw log files.
    """
    job = Job(spark, label, output, options)
    results = job.results("rankings", RANKING_KEY, time="window_end")
    rankings = RankingView(job, URL_WINDOW, "url", "hits", size, results)
    dashboard = AppendLog(spark, job.path("dashboard"))

    def publish_changes(spans: DataFrame, batch: MicroBatch) -> None:
        rankings.add(spans, batch)
        changes = results.changes(batch).drop("deleted")
        if batch.clock_before is not None:
            transition_range = TimeRanges(((batch.clock_before, batch.clock),))
            transition_range = transition_range.widened(
                DISORDER_SECONDS + ALLOWED_LATENESS, 0
            )
            previous_rankings = results.before(batch, Scope(transition_range)).drop(
                "published"
            )
            stage_transitions = previous_rankings.filter(
                stage(batch.clock) != stage(batch.clock_before)
            )
            changes = changes.unionByName(
                stage_transitions.join(changes, list(RANKING_KEY), "anti")
            )
        metadata_columns = {
            "label": lit(label),
            "batch": lit(batch.id).cast("bigint"),
            "clock": lit(batch.clock).cast("bigint"),
            "stage": stage(batch.clock),
        }
        dashboard.write(changes.withColumns(metadata_columns), batch.id)

    _add_hit_count_query(job, source, "referrer", publish_changes)
    job.run()
    version_window_spec = Window.partitionBy(*RANKING_KEY).orderBy("batch")
    return (
        dashboard.read()
        .withColumn("version", row_number().over(version_window_spec))
        .drop("batch")
    )


def _add_hit_count_query(
    job: Job,
    source: str,
    url_column: str,
    callback: Callable[[DataFrame, MicroBatch], None],
) -> None:
    """Register a query that passes each batch's hit counts per URL and window span to `callback`."""

    def process_batch(batch: MicroBatch) -> None:
        requests = batch.rows.withColumnRenamed(url_column, "url")
        callback(
            aggregate_request_spans(
                requests, batch.clock_before, ["url"], hits=count("*")
            ),
            batch,
        )

    requests = request_stream(
        job, source, ["seq", "event_time", url_column, SOURCE_FILE]
    )
    job.each_batch("access_log", requests, process_batch, order=ArrivalOrder())


def hot_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `rank_hot_urls` on the access log and return the top five referrers per window."""
    source = table_path(data_dir, "access_log")
    return rank_hot_urls(spark, source, new_scratch_path(spark, "hot-urls"))


def live_ranking_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the access log in three batches and return the `feed_url_dashboard` changelog."""
    scratch_dir = new_scratch_path(spark, "url-dashboard")
    for _ in replay(
        load(spark, data_dir, "access_log"), "seq", f"{scratch_dir}/log", parts=3
    ):
        changelog = feed_url_dashboard(
            spark, f"{scratch_dir}/log", f"{scratch_dir}/job"
        )
    return changelog
