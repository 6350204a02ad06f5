"""Sliding window aggregations whose cost does not depend on the number of overlapping windows.

Spark's `window()` duplicates a row for every window that contains it: 720 times for a one-hour
window with a five-second slide. These operators work on *spans* instead. A span holds values that
apply to all windows from `first_end` to `last_end`. Events are pre-aggregated into spans, spans are
combined with a running sum of signed deltas, and only the final totals are exploded per window.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_add,
    try_multiply,
    when,
)

from tillstream.functions.columns import alias_columns
from tillstream.functions.time import HOUR, LONG_MAX, period_end, period_index
from tillstream.operators.ranking import top_n_per_group

SPAN_COLUMNS = ("first_end", "last_end")

# Spans are summed in time blocks of this many window lengths, so few spans cross a block boundary.
BLOCK_WINDOWS = 8

# At or below this overlap, an extra pruning pass is not worth its cost when ranking.
LOW_OVERLAP = 16


@dataclass(frozen=True)
class SlidingWindow:
    """End-exclusive windows of length `size` that end at every multiple of `slide`."""

    size: int
    slide: int

    def __post_init__(self):
        if not 0 < self.slide <= self.size or self.size % self.slide:
            raise ValueError(
                "the size of a window must be a multiple of its positive slide"
            )

    @property
    def overlap(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.size // self.slide

    @property
    def reach(self) -> int:
        """The offset between the first and last windows that contain a timestamp."""
        return self.size - self.slide

    @property
    def greatest_time(self) -> int:
        """The maximum timestamp whose window ends all fit in a bigint."""
        return self.greatest_end - self.reach - 1

    @property
    def greatest_end(self) -> int:
        return LONG_MAX - LONG_MAX % self.slide

    def first_end(self, timestamp: Column | str) -> Column:
        """Return the end of the first window that contains `timestamp`."""
        return period_end(timestamp, self.slide)

    def last_end(self, timestamp: Column | str) -> Column:
        """Return the end of the last window that contains `timestamp`."""
        return self.first_end(timestamp) + self.reach


HOURLY = SlidingWindow(size=HOUR, slide=HOUR)


def aggregate_pane_spans(
    events: DataFrame,
    window: SlidingWindow,
    keys: Sequence[str],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate events into one span per key and pane (slide interval of `event_time`)."""
    return (
        events.groupBy(*keys, window.first_end("event_time").alias("first_end"))
        .agg(*alias_columns(**aggregates))
        .withColumn("last_end", col("first_end") + window.reach)
    )


def sum_overlapping_spans(
    spans: DataFrame,
    window: SlidingWindow,
    keys: Sequence[str],
    value_cols: Sequence[str],
    ranges: int | None = None,
) -> DataFrame:
    """Sum each key's overlapping spans into disjoint spans, dropping those with all-zero totals.

    The running sum resets at each time block, and spans that cross the boundary are added again in
    the next block. A task therefore processes only one block of a key's pre-aggregated spans at a time.

    If `ranges` is set, the result is range-partitioned by block into that many partitions, so it can
    be written by time without another shuffle. A skewed block is split across partitions by key.
    """
    block_length = BLOCK_WINDOWS * window.size
    crosses_block = period_index("first_end", block_length) < period_index(
        "last_end", block_length
    )
    exclusive_end = try_add("last_end", lit(window.slide))

    def build_delta(window_end: Column, sign: int) -> Column:
        return struct(window_end.alias("_at"), lit(sign).alias("_sign"))

    delta_array = array(
        build_delta(col("first_end"), 1),
        build_delta(when(crosses_block, period_end("first_end", block_length)), 1),
        build_delta(when(exclusive_end % block_length != 0, exclusive_end), -1),
    )
    if ranges:
        # A split span's deltas all fall within its block, so they can be generated after the shuffle.
        deltas = (
            _split_spans(spans, window, block_length)
            .withColumn("_block", period_index("first_end", block_length))
            .repartitionByRange(ranges, "_block", *keys)
            .select(*keys, *value_cols, inline(delta_array), "_block")
        )
    else:
        deltas = spans.select(*keys, *value_cols, inline(delta_array))
        deltas = deltas.withColumn("_block", period_index("_at", block_length))
    block_spec = Window.partitionBy(*keys, "_block").orderBy("_at")
    running_spec = block_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end_before_next_delta = lead("_at").over(block_spec) - window.slide
    last_end = coalesce(
        end_before_next_delta,
        _last_window_end_in_period(col("_at"), window, block_length),
    )
    return (
        deltas.filter("_at IS NOT NULL")
        .select(
            *keys,
            col("_at").alias("first_end"),
            last_end.alias("last_end"),
            *[
                expr(f"sum({column} * _sign)").over(running_spec).alias(column)
                for column in value_cols
            ],
        )
        .filter("first_end <= last_end")
        .filter(" OR ".join(f"{column} <> 0" for column in value_cols))
    )


def explode_windows(spans: DataFrame, window: SlidingWindow) -> DataFrame:
    """Explode each span into one row per window, replacing the span bounds with `window_end`."""
    window_ends = sequence("first_end", "last_end", lit(window.slide))
    return spans.select(explode(window_ends).alias("window_end"), "*").drop(
        *SPAN_COLUMNS
    )


def sum_by_window(
    spans: DataFrame,
    window: SlidingWindow,
    keys: Sequence[str],
    value_cols: Sequence[str],
    ranges: int | None = None,
) -> DataFrame:
    """Sum `value_cols` per `window_end` and key. For `ranges`, see `sum_overlapping_spans`."""
    return explode_windows(
        sum_overlapping_spans(spans, window, keys, value_cols, ranges), window
    )


def rank_top_n_by_window(
    spans: DataFrame, window: SlidingWindow, key: str, value_col: str, size: int
) -> DataFrame:
    """Rank the top `size` keys by total per `window_end`, breaking ties by ascending key."""
    candidates = get_top_n_candidates(spans, window, key, value_col, size)
    ranked = top_n_per_group(candidates, ["window_end"], [desc(value_col), key], size)
    return ranked.select("window_end", "rank", key, value_col)


def get_top_n_candidates(
    spans: DataFrame, window: SlidingWindow, key: str, value_col: str, size: int
) -> DataFrame:
    """Return totals per `window_end` for a superset of the top `size` keys.

    Among keys whose totals are constant over the same span, only the top `size` can rank in any of
    its windows. Pruning the rest before each split into shorter spans avoids duplicating the long
    tail of keys into every window, without affecting the result.
    """

    def prune_to_top_n(candidates: DataFrame) -> DataFrame:
        return top_n_per_group(
            candidates, SPAN_COLUMNS, [desc(value_col), key], size
        ).drop("rank")

    top_spans = prune_to_top_n(sum_overlapping_spans(spans, window, [key], [value_col]))
    if window.overlap > LOW_OVERLAP:
        top_spans = prune_to_top_n(
            _split_spans(top_spans, window, isqrt(window.overlap) * window.slide)
        )
    return explode_windows(top_spans, window)


def _split_spans(spans: DataFrame, window: SlidingWindow, length: int) -> DataFrame:
    """Split spans at every multiple of `length`."""
    periods = explode(
        sequence(*[period_index(column, length) for column in SPAN_COLUMNS])
    )
    first_end = greatest("first_end", try_multiply("_period", lit(length)))
    last_end = least("last_end", _last_window_end_in_period(first_end, window, length))
    bounds = {"first_end": first_end, "last_end": last_end}
    return spans.withColumn("_period", periods).withColumns(bounds).drop("_period")


def _last_window_end_in_period(
    window_end: Column, window: SlidingWindow, length: int
) -> Column:
    """Return the last window end in the epoch-aligned period of `length` that contains `window_end`."""
    last_end = try_add(
        window_end, length - window.slide - pmod(window_end, lit(length))
    )
    return coalesce(last_end, lit(window.greatest_end))
