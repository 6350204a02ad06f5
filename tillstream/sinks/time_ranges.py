"""Compact sets of time ranges for partition pruning and predicate pushdown."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from tillstream.functions.time import (
    CALENDAR_END,
    CALENDAR_START,
    DAY,
    HOUR,
    LONG_MAX,
    LONG_MIN,
)

# Beyond these limits the ranges are coarsened. They may then cover more than needed, never less.
MAX_HOURS = 10_000
MAX_RANGES = 32
COARSENING_FACTOR = 1024


@dataclass(frozen=True)
class TimeRanges:
    """Disjoint ranges of epoch seconds in ascending order, with inclusive bounds."""

    bounds: tuple[tuple[int, int], ...]

    @classmethod
    def merging(cls, ranges: Iterable[tuple[int, int]]) -> "TimeRanges":
        """Merge `ranges`, closing the narrowest gaps as needed to stay within `MAX_RANGES`."""
        sorted_ranges = sorted(ranges)
        if not sorted_ranges:
            return cls(())
        gaps, max_high = [], sorted_ranges[0][1]
        for low, high in sorted_ranges:
            if low > max_high + 1:
                gaps.append((max_high, low))
            max_high = max(max_high, high)
        widest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
        )
        endpoints = [
            sorted_ranges[0][0],
            *(bound for gap in widest_gaps for bound in gap),
            max_high,
        ]
        return cls(tuple(zip(endpoints[::2], endpoints[1::2])))

    @classmethod
    def covering(
        cls, rows: DataFrame, low_expr: str, high_expr: str | None = None
    ) -> "TimeRanges":
        """Build ranges covering each row's `low_expr`, or its span up to `high_expr` (both SQL)."""
        return cls.merging(
            (row.low, row.high)
            for row in collect_time_ranges(rows, low_expr, high_expr)
        )

    def widened(self, back: int, ahead: int) -> "TimeRanges":
        return self.merging(
            (max(low - back, LONG_MIN), min(high + ahead, LONG_MAX))
            for low, high in self.bounds
        )

    def contain(self, time: str) -> Column:
        """Build a range predicate with literal bounds so Parquet statistics can skip files."""
        predicates = [
            f"(({time}) >= {low} AND ({time}) <= {high})" for low, high in self.bounds
        ]
        return expr(" OR ".join(predicates) or "false")

    def touch(self, day: date) -> bool:
        """Return whether any range overlaps a UTC day, clamping times to the calendar bounds."""
        return any(
            to_utc_date(low) <= day <= to_utc_date(high) for low, high in self.bounds
        )


def collect_time_ranges(
    rows: DataFrame,
    low_expr: str,
    high_expr: str | None = None,
    aggregates: Sequence[Column] = (),
) -> list[Row]:
    """Collect time bounds and `aggregates` per hour, using larger buckets if there are too many."""
    bounds = expr(f"min({low_expr}) AS low"), expr(
        f"max({high_expr or low_expr}) AS high"
    )
    bucket_seconds = HOUR
    while True:
        buckets_df = rows.groupBy(expr(f"({low_expr}) div {bucket_seconds}")).agg(
            *bounds, *aggregates
        )
        # A sorted limit runs as one job, whereas a plain limit scans a few partitions at a time.
        buckets = buckets_df.orderBy("low").take(MAX_HOURS + 1)
        if len(buckets) <= MAX_HOURS:
            return buckets
        bucket_seconds *= COARSENING_FACTOR


def to_utc_date(seconds: int) -> date:
    """Convert epoch seconds to a UTC date, clamped to the calendar bounds."""
    return date(1970, 1, 1) + timedelta(
        min(max(seconds, CALENDAR_START), CALENDAR_END) // DAY
    )
