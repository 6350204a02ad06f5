"""Streaming with Spark's native watermarks: small state and final results, excluding late rows.

Incremental jobs include arbitrarily late rows at the cost of maintaining state tables. Live jobs
built on this module never retract a result and only retain state until the watermark passes it.

Spark drops late rows silently, and one bad timestamp would advance the watermark permanently. One
query therefore filters the input and records the excluded rows, and a second processes the rest.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from statistics import median_low

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    greatest,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from tillstream.functions.time import CALENDAR_END, CALENDAR_START, DAY, MINUTE
from tillstream.sinks.tables import AppendLog, SnapshotTable
from tillstream.sinks.time_ranges import TimeRanges
from tillstream.sources.validation import time_range_reason
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.job import Job
from tillstream.workspace import cached

Transform = Callable[[DataFrame], DataFrame]

# Spark's watermark starts at 1970, so measure event times from before the earliest supported date.
EVENT_TIME_ORIGIN = CALENDAR_START - DAY

# An event time is plausible once it is at most this far ahead of the median of the latest rows.
MAX_EVENT_TIME_JUMP = 15 * MINUTE
MIN_CONFIRMING_ROWS = 11


def invalid_timestamp_reason() -> Column:
    """Return the rejection reason for times outside years 1 to 9999, such as epoch milliseconds."""
    return time_range_reason(CALENDAR_START, CALENDAR_END)


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a watermarked stream's shifted timestamp back to epoch seconds."""
    return unix_seconds(timestamp_col) + EVENT_TIME_ORIGIN


class LiveJob(Job):
    """A job that reads all available files in one batch, regardless of size or run options.

    A row is only late relative to an earlier batch, so splitting a backlog would change results.
    """

    def files_per_batch(self, source: str) -> None:
        return None


@dataclass(frozen=True)
class LiveQuery:
    """A query that appends results to `table` once the watermark finalizes them.

    Rows that arrive more than `disorder` seconds behind an earlier batch go to `late_records`.
    Rows are buffered in `early_records` while they are too far ahead of the rest of the stream.
    When the input ends, results that are not yet final are written to `unsettled`.
    """

    table: str
    key: Sequence[str]
    time: str
    disorder: int
    reach: int
    """How far the watermark must advance past a row to guarantee that its results are emitted."""
    settle: Transform
    """Applies Spark's stateful operators to rows with the watermarked timestamp `happened_at`."""
    prepare: Transform = lambda df: df
    """Reduces each batch of admitted rows to the data that `settle` needs."""
    finish: Transform = lambda df: df
    """Converts each batch emitted by `settle` into result rows."""

    def run(self, job: LiveJob, name: str, records: DataFrame) -> DataFrame:
        """Run `job` on a validated stream and return the final results plus any provisional ones."""
        classifier = _WatermarkClassifier(job, self.disorder, self.prepare)
        # The full backlog may be too large to cache.
        job.each_batch(name, records, classifier.admit, cache=False)
        admitted_df = job.relay(
            classifier.admitted, self.prepare(records.drop("rejected")).schema
        )
        table = AppendLog(job.spark, job.path(self.table), time=self.time)

        def write_batch(df: DataFrame, revision: int) -> None:
            with cached(_clear_output_ordering(df)) as finalized_df:
                # The state store requires every micro-batch to be fully consumed, even on replay.
                finalized_df.count()
                table.write(self.finish(finalized_df), revision)
            job.show_changes(table, revision)

        job.each_append(self.table, self._settled(admitted_df), table, write_batch)
        provisional_table = SnapshotTable(job.spark, job.path("unsettled"))
        if provisional_table.has_revision():
            provisional_table.write(provisional_table.read().limit(0))
        job.run()
        if not job.options.input_ends:
            return table.read()
        recent = TimeRanges(
            ((classifier.clock() - self.disorder - self.reach - 1, CALENDAR_END + DAY),)
        )
        results_df = self.finish(self._settled(classifier.usable(recent)))
        provisional_table.write(
            results_df.join(table.read(times=recent), list(self.key), "anti")
        )
        return table.read().unionByName(provisional_table.read())

    def _settled(self, df: DataFrame) -> DataFrame:
        shifted_df = df.withColumn(
            "happened_at", timestamp_seconds(col("event_time") - EVENT_TIME_ORIGIN)
        )
        # Add one second because Spark also drops rows that fall exactly on the watermark.
        return self.settle(
            shifted_df.withWatermark("happened_at", f"{self.disorder + 1} seconds")
        )


def _clear_output_ordering(df: DataFrame) -> DataFrame:
    """Clear the plan's output ordering by passing the rows unchanged through a generator.

    A micro-batch from a sort-based aggregate reports an ordering on columns it no longer has,
    which prevents Spark 4.1 from caching it.
    """
    return df.select(inline(array(struct("*"))))


class _WatermarkClassifier:
    """Classifies rows as admitted, late or early. Only admitted rows advance the clock."""

    def __init__(self, job: Job, disorder: int, prepare: Transform):
        self.admitted = AppendLog(
            job.spark, job.path("_state/admitted"), time="event_time"
        )
        self._late = AppendLog(job.spark, job.path("late_records"))
        self._early = SnapshotTable(job.spark, job.path("early_records"))
        self._marks = job.notes("admission")
        self._disorder, self._prepare = disorder, prepare

    def clock(self, before: int | None = None) -> int:
        return self._marks.notes(before).get("clock", CALENDAR_START)

    def admit(self, batch: MicroBatch) -> None:
        clock = self.clock(batch.id)
        time = col("event_time")
        latest = [
            row.event_time
            for row in batch.rows.orderBy(desc("seq")).take(MIN_CONFIRMING_ROWS)
        ]
        latest = (latest + self._marks.notes(batch.id).get("latest", []))[
            :MIN_CONFIRMING_ROWS
        ]
        watermark = clock - self._disorder
        horizon = median_low(latest or [clock]) + MAX_EVENT_TIME_JUMP
        is_plausible = time <= max(horizon, clock)
        df = batch.rows
        if self._early.has_revision(before=batch.id):
            df = df.unionByName(self._early.read(batch.id))
        self._late.write(df.filter(time < watermark), batch.id)
        self._early.write(df.filter(~is_plausible), batch.id)
        self.admitted.write(
            self._prepare(df.filter((time >= watermark) & is_plausible)), batch.id
        )
        clock_df = self.admitted.changes(batch.id).agg(
            greatest(F.max(time), lit(clock))
        )
        self._marks.commit(None, batch.id, clock=clock_df.first()[0], latest=latest)

    def usable(self, times: TimeRanges) -> DataFrame:
        """Return the admitted rows within `times`, plus all buffered early rows."""
        return self.admitted.read(times=times).unionByName(
            self._prepare(self._early.read())
        )
