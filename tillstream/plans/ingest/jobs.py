"""Streaming jobs that ingest raw input without data loss or duplication."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnull, lit, unix_micros

from tillstream.sinks.tables import Table
from tillstream.sources.replay import replay
from tillstream.sources.tables import LOG_FIELDS, load, table_path
from tillstream.sources.text_files import stream_text
from tillstream.sources.topics import MESSAGE_ID, open_topic
from tillstream.streaming.collector import collect_lines
from tillstream.streaming.inputs import text_line_stream, log_stream, topic_stream
from tillstream.streaming.job import Job
from tillstream.streaming.options import RunOptions
from tillstream.workspace import new_scratch_path


def collect_text_files(
    spark: SparkSession,
    source: str,
    output: str,
    feed: str | None = None,
    options: RunOptions | None = None,
) -> DataFrame:
    """Ingest the text files arriving in `source` into the `lines` table.

    Jobs that read a feed or the access log accept either this table or the source directory. Lines
    are numbered by file arrival order and position: `line_no` within the file, `arrival_no` within
    the feed and `seq` globally. If `feed` is omitted, it is inferred from a partition directory
    such as `feed=login`, or from the file name prefix, as in `login-09.csv`.
    """
    job = Job(spark, "collect_text_files", output, options)
    text_stream = stream_text(spark, source, job.files_per_batch(source))
    if feed:
        text_stream = text_stream.withColumn("feed", lit(feed))
    table = collect_lines(job, "lines", text_stream, job.path("lines"))
    job.run()
    return table.read()


def publish_behavior(
    spark: SparkSession,
    source: str,
    topic: str,
    output: str,
    options: RunOptions | None = None,
) -> DataFrame:
    """Publish each raw line of the behaviour feed as an unkeyed message.

    Blocks until the topic has persisted all messages. The read position is checkpointed in
    `output`. Reads the topic back and returns each distinct `payload` with its count in `copies`.

    `source` contains the 'behavior' feed, as text files or a table of feed lines.
    """
    job = Job(spark, "publish_behavior", output, options)
    destination = open_topic(topic)
    lines = text_line_stream(job, source, "feed_lines", "behavior")
    producer_id = f"producer-{hashlib.sha256(job.output.encode()).hexdigest()[:16]}"
    job.add_query("lines", destination.publisher(lines, producer_id))
    job.run()
    return destination.read(spark).groupBy("payload").agg(count("*").alias("copies"))


def archive_topic(
    spark: SparkSession, topic: str, output: str, options: RunOptions | None = None
) -> DataFrame:
    """Archive a topic to the `messages` table, starting from its earliest offsets.

    Messages are deduplicated against the archive itself, so redeliveries are dropped no matter
    how late they arrive. Returns the counts and offsets per shard.
    """
    job = Job(spark, "archive_topic", output, options)
    archive = Table(
        spark, job.path("messages"), MESSAGE_ID, time="unix_seconds(arrived_at)"
    )

    def write_batch(messages: DataFrame, revision: int) -> None:
        archive.write_new(messages.distinct(), revision)

    job.each_append("messages", topic_stream(job, topic), archive, write_batch)
    job.run()
    return summarize_shards(archive.read())


def summarize_shards(messages: DataFrame) -> DataFrame:
    """Return each shard's offset range and counts of messages, null payloads and missing offsets."""
    return (
        messages.groupBy("shard")
        .agg(
            count("*").alias("messages"),
            count_if(isnull("payload")).alias("null_payloads"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        .withColumn(
            "missing_offsets", expr("last_offset - first_offset + 1 - messages")
        )
    )


def deduplicate_behavior(
    spark: SparkSession, source: str, output: str, options: RunOptions | None = None
) -> DataFrame:
    """Deduplicate behaviour events on all fields and append new ones to the `events` table.

    Duplicates are reduced before the shuffle, and rows are checked against the matching day
    partition of the table, so there is no state store that grows with the history.

    `source` is the `user_behavior` table.
    """
    job = Job(spark, "deduplicate_behavior", output, options)
    fields = list(LOG_FIELDS["user_behavior"])
    optional_columns = [name for name in fields if name != "event_time"]
    events = Table(spark, job.path("events"), fields, time="event_time")
    job.each_batch(
        "user_behavior",
        log_stream(job, source, "user_behavior", ["event_time"], optional_columns),
        lambda batch: events.write_new(batch.rows.select(*fields).distinct(), batch.id),
        cache=False,
    )
    job.run()
    return events.read()


def behavior_topic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `publish_behavior` against a new topic and return the payload counts."""
    scratch_dir = new_scratch_path(spark, "topic-load")
    source = table_path(data_dir, "feed_lines")
    return publish_behavior(
        spark, source, f"{scratch_dir}/topic", f"{scratch_dir}/producer"
    )


def topic_archive_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `archive_topic` with a restart halfway through the topic and return the shard summary."""
    scratch_dir = new_scratch_path(spark, "topic-archive")
    messages = load(spark, data_dir, "behavior_topic")
    for _ in replay(
        messages, unix_micros("arrived_at"), f"{scratch_dir}/topic", parts=2
    ):
        shard_summary = archive_topic(
            spark, f"{scratch_dir}/topic", f"{scratch_dir}/archive"
        )
    return shard_summary


def behavior_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `deduplicate_behavior` and return the distinct behaviour events."""
    source = table_path(data_dir, "user_behavior")
    return deduplicate_behavior(
        spark, source, new_scratch_path(spark, "behavior-events")
    )
