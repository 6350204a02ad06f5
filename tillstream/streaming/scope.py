"""Scopes that select the subset of a table that new rows can affect."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from tillstream.functions.time import HOUR, saturating_add
from tillstream.operators.joins import null_safe_join
from tillstream.sinks.tables import Table
from tillstream.sinks.time_ranges import TimeRanges
from tillstream.workspace import cached


@dataclass(frozen=True)
class Scope:
    """A set of time ranges that applies to all keys."""

    times: TimeRanges

    def widened(self, lookback: int, lookahead: int) -> "Scope":
        return replace(self, times=self.times.widened(lookback, lookahead))

    def read(self, table: Table, before: int | None = None) -> DataFrame:
        """Read the rows of `table` that fall within this scope."""
        return self.inside(table.read(before, self.times), table.time)

    def inside(self, rows: DataFrame, time_expr: str) -> DataFrame:
        return rows.filter(self.times.contain(time_expr))

    def outside(self, rows: DataFrame, time_expr: str) -> DataFrame:
        return rows.filter(~self.times.contain(time_expr))


@dataclass(frozen=True)
class KeyedRanges(Scope):
    """Per-key time ranges, stored as rows of `keys`, `_low` and `_high`. `times` covers them all.

    Rows are joined on key and hour, and a key has at most a few ranges per hour. This spreads
    hot keys across tasks and avoids join fan-out.
    """

    keys: Sequence[str]
    ranges: DataFrame

    def widened(self, lookback: int, lookahead: int) -> Scope:
        bounds = {
            "_low": saturating_add("_low", -lookback),
            "_high": saturating_add("_high", lookahead),
        }
        ranges = self.ranges.withColumns(bounds)
        return replace(super().widened(lookback, lookahead), ranges=ranges)

    def inside(self, rows: DataFrame, time_expr: str) -> DataFrame:
        return self._look_up(rows, time_expr, "semi")

    def outside(self, rows: DataFrame, time_expr: str) -> DataFrame:
        return self._look_up(rows, time_expr, "anti")

    def _look_up(self, rows: DataFrame, time_expr: str, how: str) -> DataFrame:
        hours_expr = f"explode(sequence(_low div {HOUR}, _high div {HOUR})) AS _hour"
        return null_safe_join(
            rows.selectExpr("*", f"({time_expr}) div {HOUR} AS _hour"),
            self.ranges.selectExpr("*", hours_expr),
            [*self.keys, "_hour"],
            how,
            expr(f"({time_expr}) BETWEEN _low AND _high"),
        ).drop("_hour")


@dataclass(frozen=True)
class KeyScope(Scope):
    """All rows that match one of the given `keys`, regardless of time.

    If the first key column is an integer, `times` covers its values and enables file skipping.
    For a table partitioned by day, that key must be the table's time column.
    """

    times: TimeRanges | None
    keys: DataFrame

    def read(self, table: Table, before: int | None = None) -> DataFrame:
        rows = table.read(before, self.times if table.time else None)
        if self.times and not table.time:
            rows = rows.filter(self.times.contain(self.keys.columns[0]))
        return self.inside(rows, table.time)

    def inside(self, rows: DataFrame, time_expr: str | None) -> DataFrame:
        return null_safe_join(rows, self.keys, self.keys.columns, "semi")

    def outside(self, rows: DataFrame, time_expr: str | None) -> DataFrame:
        return null_safe_join(rows, self.keys, self.keys.columns, "anti")


@contextmanager
def scope_of_keys(rows: DataFrame, keys: Sequence[str]) -> Iterator[KeyScope]:
    """Yield a scope for the key values in `rows`, caching `rows` until the context exits."""
    is_integer = isinstance(rows.schema[keys[0]].dataType, IntegralType)
    with cached(rows):
        ranges = TimeRanges.covering(rows, keys[0]) if is_integer else None
        yield KeyScope(ranges, rows.select(*keys))


@contextmanager
def scope_of(
    rows: DataFrame, keys: Sequence[str], low: str, high: str | None = None
) -> Iterator[Scope]:
    """Yield a scope covering `rows`, each a point in time `low` or an interval `low` to `high`.

    Rows with the same key that start in the same hour are merged into one range, including gaps.
    """
    if not keys:
        yield Scope(TimeRanges.covering(rows, low, high))
        return
    hourly_groups = rows.groupBy(*keys, expr(f"({low}) div {HOUR} AS _hour"))
    bounds = expr(f"min({low}) AS _low"), expr(f"max({high or low}) AS _high")
    with cached(hourly_groups.agg(*bounds).drop("_hour")) as ranges:
        yield KeyedRanges(TimeRanges.covering(ranges, "_low", "_high"), keys, ranges)
