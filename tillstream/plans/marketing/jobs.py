"""Streaming counts of app promotion events. Event times are epoch milliseconds."""

from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tillstream.functions.time import HOUR, LONG_MIN, MILLIS_PER_SECOND, period_index
from tillstream.operators.sliding import (
    SlidingWindow,
    aggregate_pane_spans,
    sum_by_window,
)
from tillstream.plans.marketing.rules import IS_PROMOTION, TOTAL_BEHAVIOR, TOTAL_CHANNEL
from tillstream.sources.tables import table_path
from tillstream.sources.validation import time_range_reason
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.inputs import log_stream
from tillstream.streaming.job import Job
from tillstream.streaming.options import RunOptions
from tillstream.streaming.windows import sliding_view
from tillstream.workspace import new_scratch_path

PROMOTION_WINDOW = SlidingWindow(size=HOUR, slide=10)
GROUP = ("channel", "behavior")


def count_promotions_by_channel(
    spark: SparkSession, source: str, output: str, options: RunOptions | None = None
) -> DataFrame:
    """Count promotion events per channel and behaviour in one-hour windows with a ten-second slide.

    Each window is written to the `counts` table when it closes and updated by late events.

    `source` is the `marketing_log` table.
    """
    return _count_promotions(
        Job(spark, "promotions_by_channel", output, options), source
    )


def count_promotions(
    spark: SparkSession, source: str, output: str, options: RunOptions | None = None
) -> DataFrame:
    """Count promotion events across all channels in one-hour windows with a ten-second slide.

    Each window is written to the `counts` table when it closes and updated by late events.

    `source` is the `marketing_log` table.
    """
    job = Job(spark, "promotions", output, options)
    return _count_promotions(
        job, source, channel=TOTAL_CHANNEL, behavior=TOTAL_BEHAVIOR
    )


def _count_promotions(job: Job, source: str, **labels: str) -> DataFrame:
    """Count events by channel and behaviour, overriding columns with the literals in `labels`."""
    end_seconds = f"window_end div {MILLIS_PER_SECOND}"
    results = job.results(
        "counts", ["window_end", *GROUP], time=end_seconds, due=expr(end_seconds)
    )
    counts = sliding_view(job, PROMOTION_WINDOW, results, _count_by_window)

    def process_batch(batch: MicroBatch) -> None:
        events = batch.rows.filter(IS_PROMOTION)
        events = events.withColumns(
            {name: lit(label) for name, label in labels.items()}
        )
        counts.add(
            aggregate_pane_spans(events, PROMOTION_WINDOW, GROUP, events=count("*")),
            batch,
        )

    events = log_stream(
        job, source, "marketing_log", ["event_time"], GROUP, _window_overflow_reason()
    )
    events_in_seconds = events.withColumn(
        "event_time", period_index("event_time", MILLIS_PER_SECOND)
    )
    job.each_batch("marketing_log", events_in_seconds, process_batch, cache=False)
    job.run()
    return results.read()


def _window_overflow_reason() -> Column:
    """Return the rejection reason for events with a window start or end that overflows a bigint."""
    window = SlidingWindow(
        *(MILLIS_PER_SECOND * length for length in astuple(PROMOTION_WINDOW))
    )
    min_start = LONG_MIN + -LONG_MIN % window.slide
    return time_range_reason(min_start + window.reach, window.greatest_time)


def _count_by_window(spans: DataFrame) -> DataFrame:
    return sum_by_window(spans, PROMOTION_WINDOW, GROUP, ["events"]).selectExpr(
        f"(window_end - {PROMOTION_WINDOW.size}) * {MILLIS_PER_SECOND} AS window_start",
        f"window_end * {MILLIS_PER_SECOND} AS window_end",
        *GROUP,
        "events",
    )


def marketing_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `count_promotions_by_channel` and return counts per window, channel and behaviour."""
    source = table_path(data_dir, "marketing_log")
    return count_promotions_by_channel(
        spark, source, new_scratch_path(spark, "promotion-channels")
    )


def marketing_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `count_promotions` and return counts per window across all channels."""
    source = table_path(data_dir, "marketing_log")
    return count_promotions(spark, source, new_scratch_path(spark, "promotions"))
