"""Skew-tolerant running aggregates over the ordered rows of each key.

A regular window function sends all rows of a key to one task. This module detects hot keys from a
small sample and range-partitions their rows into slices of similar size. The window is evaluated
within each slice, and the contribution of earlier slices comes from a summary with one row per
slice. Split points can fall between any two rows, so even a burst of duplicates within one second
is distributed. Sampling affects only load balancing, never the result.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tillstream.functions.columns import to_column
from tillstream.operators.joins import null_safe_join
from tillstream.session import coalesce_partitions, parallelism

EVENT_ORDER = ("event_time", "seq")

SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 8
# Bounds the size of the collected sample and the broadcast summary, regardless of input size.
MAX_SLICES = 20_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding (or following) rows, excluding the current row."""

    value: Column
    gather: Callable[[Column], Column]
    """The window aggregate over ordered rows."""
    summarize: Callable[[Column, Column], Column]
    """The equivalent aggregate over an unordered slice, given the value and its row's sort key."""
    combine: Callable[[Column, Column], Column]
    """Merges the result from the current slice with the result from the other slices."""
    from_later_rows: bool = False


def sum_before(value: Column | str) -> RunningAggregate:
    """Return the sum over preceding rows, or 0 if there are none."""
    return RunningAggregate(
        to_column(value),
        F.sum,
        lambda value, _: F.sum(value),
        lambda local, carry: coalesce(local, lit(0)) + coalesce(carry, lit(0)),
    )


def count_before() -> RunningAggregate:
    """Return the number of preceding rows."""
    return sum_before(lit(1))


def max_before(value: Column | str) -> RunningAggregate:
    """Return the maximum over preceding rows."""
    return RunningAggregate(
        to_column(value), F.max, lambda value, _: F.max(value), greatest
    )


def min_before(value: Column | str) -> RunningAggregate:
    """Return the minimum over preceding rows."""
    return RunningAggregate(
        to_column(value), F.min, lambda value, _: F.min(value), least
    )


def min_after(value: Column | str) -> RunningAggregate:
    """Return the minimum over following rows."""
    return replace(min_before(value), from_later_rows=True)


def last_before(value: Column | str) -> RunningAggregate:
    """Return the last non-null value among preceding rows."""
    return _closest(to_column(value), max_by, from_later_rows=False)


def first_after(value: Column | str) -> RunningAggregate:
    """Return the first non-null value among following rows."""
    return _closest(to_column(value), min_by, from_later_rows=True)


def _closest(
    value: Column, agg_func: Callable, from_later_rows: bool
) -> RunningAggregate:
    return RunningAggregate(
        value,
        lambda value: last(value, ignorenulls=True),
        lambda value, sort_key: agg_func(value, when(value.isNotNull(), sort_key)),
        coalesce,
        from_later_rows,
    )


@dataclass(frozen=True)
class Ordered:
    """Rows ordered within each key. Chained calls to `add` share a single shuffle."""

    sliced: DataFrame
    keys: list[str]
    order: list[str]
    is_hot: Column | None

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def add(self, **aggregates: RunningAggregate) -> "Ordered":
        """Add a column for each running aggregate."""
        if self.is_hot is None:
            partition_cols = self.keys
            with_carries = self.sliced.withColumns(dict.fromkeys(aggregates, lit(None)))
        else:
            partition_cols = [*self.keys, "_slice"]
            with_carries = null_safe_join(
                self.sliced,
                broadcast(self._carries(aggregates)),
                partition_cols,
                "left",
            )
        columns = {
            name: agg.combine(
                agg.gather(agg.value).over(
                    _window_frame(partition_cols, self.order, agg)
                ),
                col(name),
            )
            for name, agg in aggregates.items()
        }
        return replace(self, sliced=with_carries.withColumns(columns))

    def _carries(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """For each slice of a hot key, aggregate the key's preceding (or following) slices."""
        sort_key = struct(*self.order)
        summaries = (
            self.sliced.filter(self.is_hot)
            .groupBy(*self.keys, "_slice")
            .agg(
                *[
                    agg.summarize(agg.value, sort_key).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
        )
        return summaries.withColumns(
            {
                name: agg.gather(col(name)).over(
                    _window_frame(self.keys, ["_slice"], agg)
                )
                for name, agg in aggregates.items()
            }
        )


def order_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str] = EVENT_ORDER,
    spread_like: DataFrame | None = None,
) -> Ordered:
    """Prepare `df` for running aggregates partitioned by `keys` and ordered by `order_cols`.

    `order_cols` must be non-null integer columns that together are unique within a key. If `keys`
    is empty, the ordering is global. This call eagerly samples the key and order columns of `df`.
    Pass `spread_like` to sample a similarly distributed DataFrame that is cheaper to read instead.
    """
    key_hash = xxhash64(*keys) if keys else lit(0)
    sort_exprs = [key_hash, *map(col, order_cols)]
    sort_key = [
        expr.cast("bigint").alias(f"p{index}") for index, expr in enumerate(sort_exprs)
    ]
    split_points = _compute_split_points(
        (df if spread_like is None else spread_like).select(*sort_key)
    )
    if not split_points:
        return Ordered(df, list(keys), list(order_cols), None)
    is_hot = key_hash.isin(sorted({point[0] for point in split_points}))
    sliced = df.withColumn(
        "_slice", when(is_hot, _slice_index(split_points, array(*sort_key)))
    )
    return Ordered(sliced, list(keys), list(order_cols), is_hot)


def _window_frame(
    partition_cols: list[str], order_cols: list[str], agg: RunningAggregate
) -> WindowSpec:
    direction = desc if agg.from_later_rows else asc
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order_cols))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _compute_split_points(sort_keys: DataFrame) -> list[tuple[int, ...]]:
    """Return sorted slice boundaries for keys that exceed one task's share of the rows."""
    num_slices = min(SLICES_PER_TASK * parallelism(sort_keys.sparkSession), MAX_SLICES)
    # Taking one row from each of a fixed number of hash buckets gives a uniform sample in one pass.
    sample = (
        coalesce_partitions(sort_keys)
        .withColumn("draw", xxhash64(*sort_keys.columns))
        .groupBy(pmod("draw", lit(num_slices * SAMPLES_PER_SLICE)))
        .agg(*[min_by(name, "draw").alias(name) for name in sort_keys.columns])
        .select(*sort_keys.columns)
        .collect()
    )
    split_points = []
    for _, group in groupby(
        sorted(map(tuple, sample)), key=lambda sort_key: sort_key[0]
    ):
        key_samples = list(group)
        if len(key_samples) >= SLICES_PER_TASK * SAMPLES_PER_SLICE:
            split_points += key_samples[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
    return split_points


def _slice_index(split_points: list[tuple[int, ...]], sort_key: Column) -> Column:
    """Count the split points at or before `sort_key` by binary search over a constant array."""
    array_type = "array<array<bigint>>"
    boundaries = from_json(lit(json.dumps(split_points)), array_type)
    steps = lit([2**power for power in reversed(range(len(split_points).bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            next_index = index + step
            return when(
                try_element_at(boundaries, next_index) <= target, next_index
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)

    # Bind the sort key to a lambda argument so it is evaluated once rather than at every step.
    return transform(array(sort_key).cast(array_type), binary_search)[0]
