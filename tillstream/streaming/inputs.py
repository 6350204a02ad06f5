"""Validated input streams.

A validated stream has the requested columns plus a `rejected` struct, which is null for valid
rows. For invalid rows it holds the raw row and the `reason`, and the job quarantines it. A job
can supply a custom rejection reason through `unusable`.

Requesting `SOURCE_FILE` sets a stream up for `ArrivalOrder`, so it reads all files in one batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from tillstream.sources.parsing import (
    FEED_FIELDS,
    is_valid_line,
    parse_feed,
    parse_requests,
)
from tillstream.sources.tables import SCHEMAS, stream_files
from tillstream.sources.text_files import is_text_source, stream_text
from tillstream.sources.topics import FolderTopic, Subscription, open_topic
from tillstream.sources.validation import missing_reason
from tillstream.streaming.arrival_order import SOURCE_FILE
from tillstream.streaming.collector import collect_lines
from tillstream.streaming.job import Job


def table_stream(
    job: Job, source: str, table: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read a table's files as a stream, without validation."""
    files_per_batch = job.files_per_batch(source)
    max_files = None if SOURCE_FILE in columns else files_per_batch
    return _with_source_file(stream_files(job.spark, source, table, max_files), columns)


def text_line_stream(
    job: Job,
    source: str,
    table: str,
    feed: str | None = None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Stream lines from a table or a directory of text files, optionally filtered to one `feed`.

    Text files are first ingested into the job's state to number their lines. They are assigned
    to the requested feed unless they are named after a different one.
    """
    if not (job.options.text_files or is_text_source(job.spark, source)):
        lines = table_stream(job, source, table, columns)
        return lines.filter(col("feed") == feed) if feed else lines
    text_df = stream_text(job.spark, source, job.files_per_batch(source))
    if feed:
        other_feeds = sorted(FEED_FIELDS.keys() - {feed})
        text_df = text_df.filter(~col("feed").isin(other_feeds)).withColumn(
            "feed", lit(feed)
        )
    name = f"{feed or table}_text"
    staging_table = collect_lines(job, name, text_df, job.path(f"_state/{name}"))
    return _with_source_file(job.relay(staging_table, SCHEMAS[table]), columns)


def topic_stream(job: Job, topic: str, from_latest: bool = False) -> DataFrame:
    """Stream a topic's messages without validation, using the job name as the consumer group."""
    source = open_topic(topic)
    offsets_path = job.path("_state/start_offsets")
    files_per_batch = (
        job.files_per_batch(topic) if isinstance(source, FolderTopic) else None
    )
    return source.stream(
        job.spark, Subscription(job.name, offsets_path, from_latest, files_per_batch)
    )


def feed_stream(
    job: Job,
    source: str,
    feed: str,
    columns: Sequence[str] = (),
    unusable: Column | None = None,
) -> DataFrame:
    """Parse a feed into a validated stream of `columns` (by default, `seq` and all fields)."""
    lines = text_line_stream(job, source, "feed_lines", feed, columns)
    columns = columns or ["seq", *FEED_FIELDS[feed]]
    return _with_rejection_details(
        parse_feed(lines, feed), lines, columns, _parse_failure_reason(), unusable
    )


def request_stream(job: Job, source: str, columns: Sequence[str]) -> DataFrame:
    """Parse the web server access log into a validated stream of requests."""
    lines = text_line_stream(job, source, "access_log", columns=columns)
    return _with_rejection_details(
        parse_requests(lines), lines, columns, _parse_failure_reason()
    )


def message_stream(
    messages: DataFrame, columns: Sequence[str], unusable: Column | None = None
) -> DataFrame:
    """Parse message payloads into a validated stream of behavior records."""
    records = parse_feed(messages, "behavior", text="payload")
    return _with_rejection_details(
        records, messages, columns, _parse_failure_reason(), unusable
    )


def log_stream(
    job: Job,
    source: str,
    log_name: str,
    required: Sequence[str],
    optional: Sequence[str] = (),
    unusable: Column | None = None,
) -> DataFrame:
    """Stream the given columns of a record log, rejecting rows missing a `required` value."""
    columns = [*required, *optional]
    df = table_stream(job, source, log_name, columns)
    return _with_rejection_details(df, df, columns, missing_reason(required), unusable)


def _with_source_file(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    is_requested = SOURCE_FILE in columns
    return (
        df.withColumn(SOURCE_FILE, xxhash64("_metadata.file_path"))
        if is_requested
        else df
    )


def _parse_failure_reason() -> Column:
    return when(~is_valid_line(), col("status"))


def _with_rejection_details(
    df: DataFrame,
    raw_df: DataFrame,
    columns: Sequence[str],
    reason: Column,
    unusable: Column | None = None,
) -> DataFrame:
    if unusable is not None:
        reason = coalesce(reason, unusable)
    details = struct(*raw_df.drop(SOURCE_FILE).columns, reason.alias("reason"))
    return df.select(*columns, when(reason.isNotNull(), details).alias("rejected"))
