"""Validation rules that return a rejection reason, or null for valid records."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from tillstream.functions.time import LONG_MAX, LONG_MIN


def missing_reason(required_cols: Sequence[str]) -> Column:
    """Return 'missing_<column>' for the first null column in `required_cols`."""
    return coalesce(*[when(isnull(name), f"missing_{name}") for name in required_cols])


def time_range_reason(
    least: int = LONG_MIN, greatest: int = LONG_MAX, of: str = "true"
) -> Column:
    """Return 'time_out_of_range' for event times outside the range a job can compute output for.

    `of` is a SQL predicate selecting the records to which the check applies.
    """
    return when(
        expr(of) & ~col("event_time").between(least, greatest), "time_out_of_range"
    )
