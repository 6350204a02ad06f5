"""Deduplication of topic messages that may be redelivered or arrive out of order."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.bitmaps import bitmap_word_agg, bitmap_contains, word_index
from tillstream.functions.time import HOUR, period_index
from tillstream.operators.joins import null_safe_join
from tillstream.session import run_concurrently
from tillstream.sinks.tables import Table
from tillstream.sources.topics import MESSAGE_ID
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.job import Job


def foreach_new_message(
    job: Job, records: DataFrame, handler: Callable[[MicroBatch], None]
) -> None:
    """Add a query that deduplicates validated `records` across batches and calls `handler`.

    Processed offsets are stored as bitmaps, 64 per row. A duplicate has the same event time as
    the original, so each batch reads only the bitmaps for the hours it covers.
    """
    offset_state = job.state("delivered", time="first_time")

    def process_new_messages(batch: MicroBatch) -> None:
        new_df = batch.rows.distinct()
        if offset_state.has_revision(before=batch.id):
            seen_df = offset_state.read(batch.id, batch.times.widened(HOUR, HOUR))
            is_seen = bitmap_contains("bits", "msg_offset")
            new_df = new_df.select("*", word_index("msg_offset"))
            new_df = null_safe_join(
                new_df, seen_df, ["shard", "word"], "anti", is_seen
            ).drop("word")
        offsets_df = (
            batch.rows.groupBy(
                "shard", word_index("msg_offset"), period_index("event_time", HOUR)
            )
            .agg(bitmap_word_agg("msg_offset"), F.min("event_time").alias("first_time"))
            .select("shard", "word", "bits", "first_time")
        )
        write_offsets = partial(offset_state.write, offsets_df, batch.id)
        run_concurrently(
            job.spark, write_offsets, partial(handler, replace(batch, rows=new_df))
        )

    arrival_time = "unix_seconds(arrived_at)"
    quarantine = Table(
        job.spark, job.path("quarantine/messages"), MESSAGE_ID, time=arrival_time
    )
    job.each_batch("messages", records, process_new_messages, quarantine=quarantine)
