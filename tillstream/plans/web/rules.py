"""Windowing and allowed-lateness rules for URL rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from tillstream.functions.columns import alias_columns
from tillstream.functions.time import MINUTE
from tillstream.operators.lateness import with_event_clock
from tillstream.operators.sliding import SPAN_COLUMNS, SlidingWindow

# Rank the top five URLs in ten-minute windows sliding every five seconds.
URL_WINDOW = SlidingWindow(size=10 * MINUTE, slide=5)
RANKING_SIZE = 5

# A window closes when the event clock is this far past its end, then accepts late records for a minute.
DISORDER_SECONDS = 1
ALLOWED_LATENESS = MINUTE


def first_open_window_end() -> Column:
    """Return the end of the earliest window still open at the row's `clock`."""
    return URL_WINDOW.first_end(col("clock") - DISORDER_SECONDS)


def first_revisable_window_end() -> Column:
    """Return the end of the earliest window still accepting records at the row's `clock`."""
    return URL_WINDOW.first_end(col("clock") - (DISORDER_SECONDS + ALLOWED_LATENESS))


def window_close_time() -> Column:
    """Return the event time at which the window ending at `window_end` closes."""
    return col("window_end") + DISORDER_SECONDS


def stage(clock: int | None) -> Column:
    """Classify the window ending at `window_end` as 'early', 'closing' or 'final' as of `clock`."""
    seconds_since_close = lit(clock) - window_close_time()
    closed_stage = when(seconds_since_close >= ALLOWED_LATENESS, "final").when(
        seconds_since_close >= 0, "closing"
    )
    return closed_stage.otherwise("early")


def aggregate_request_spans(
    requests: DataFrame, clock: int | None, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Aggregate requests by `keys` and non-finalized window span, resuming from event time `clock`."""
    first_end = greatest(
        URL_WINDOW.first_end("event_time"), first_revisable_window_end()
    )
    return (
        with_event_clock(requests, clock)
        .withColumns(
            {"first_end": first_end, "last_end": URL_WINDOW.last_end("event_time")}
        )
        .filter("first_end <= last_end")
        .groupBy(*keys, *SPAN_COLUMNS)
        .agg(*alias_columns(**aggregates))
    )
