"""The micro-batch passed to a job's batch handler."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull, when

from tillstream.functions.columns import aggregate_columns
from tillstream.sinks.revisions import RevisionStore
from tillstream.sinks.time_ranges import TimeRanges, collect_time_ranges


@dataclass(frozen=True)
class MicroBatch:
    """The valid rows of a micro-batch, with the event-time clock before and after it.

    The clock is the maximum event time of the slowest input, or None until every input has data.
    """

    id: int
    rows: DataFrame
    clock_before: int | None
    clock: int | None
    is_last: bool
    """Whether the input is known to end with this batch."""
    times: TimeRanges = TimeRanges(())
    """Time ranges covering the event times in `rows`."""
    rejects: int = 0
    """The number of rejected rows, which are excluded from `rows`."""


def open_batch(
    progress: RevisionStore,
    batch_id: int,
    df: DataFrame,
    times: Mapping[str, Column],
    is_last: bool,
) -> MicroBatch:
    """Compute stats for validated `df` in one pass and record each input's clock in `progress`.

    A replay reuses the originally recorded values, so it is consistent with the first attempt.
    """
    is_valid = isnull("rejected")
    times_df = df.select(
        *[when(is_valid, time).alias(name) for name, time in times.items()],
        (~is_valid).alias("rejected"),
    )
    agg_exprs = [
        *aggregate_columns(F.max, *times),
        count_if("rejected").alias("rejects"),
    ]
    stats = collect_time_ranges(
        times_df, f"coalesce({', '.join(times)})", aggregates=agg_exprs
    )

    previous_clocks = progress.notes(before=batch_id).get(
        "clocks", dict.fromkeys(times)
    )
    clocks = {
        name: _latest(previous_clocks[name], *(row[name] for row in stats))
        for name in times
    }
    recorded = progress.settle(batch_id, clocks=clocks, is_last=is_last)
    return MicroBatch(
        batch_id,
        df.filter(is_valid).drop("rejected"),
        _min_clock(previous_clocks),
        _min_clock(recorded["clocks"]),
        recorded["is_last"],
        TimeRanges.merging((row.low, row.high) for row in stats if row.low is not None),
        sum(row.rejects for row in stats),
    )


def _latest(*times: int | None) -> int | None:
    return max((time for time in times if time is not None), default=None)


def _min_clock(clocks: Mapping[str, int | None]) -> int | None:
    return None if None in clocks.values() else min(clocks.values())
