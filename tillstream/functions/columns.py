"""Helpers for building predicates and column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit


def to_column(col: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, or return a true literal if there are none."""
    conditions = list(conditions)
    return reduce(and_, conditions) if conditions else lit(True)


def all_not_null(*names: str) -> Column:
    """Return a predicate that is true when all the named columns are non-null."""
    return all_of(isnotnull(name) for name in names)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [col.alias(name) for name, col in columns.items()]


def aggregate_columns(agg_func: Callable[[str], Column], *names: str) -> list[Column]:
    """Apply `agg_func` to each named column, preserving the column names."""
    return [agg_func(name).alias(name) for name in names]
