"""Join and union helpers that tolerate data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, sequence

from tillstream.functions.columns import all_of
from tillstream.functions.time import period_index, saturating_add


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`.

    Use this to look up a per-key aggregate. A regular join would reuse the aggregate's
    partitioning, which prevents adaptive query execution from splitting skewed partitions.
    Null-safe keys force a separate shuffle on both sides, so skew join optimization can apply.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [expr(f"{key} <=> {alias}") for key, alias in aliases.items()]
    if condition is not None:
        conditions.append(condition)
    joined = left.join(right.withColumnsRenamed(aliases), all_of(conditions), how)
    return joined.drop(*aliases.values())


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    before: int,
    after: int,
) -> DataFrame:
    """Join on `keys` where `right_time` is between `left_time - before` and `left_time + after`.

    Both bounds are inclusive. A time bucket is part of the join key, so a hot key is spread across
    buckets and only rows close in time are compared.
    """
    # With buckets four times the interval length, only a quarter of the left rows span two buckets.
    bucket_width = 4 * max(before + after, 1)
    earliest = saturating_add(left_time, -before)
    latest = saturating_add(left_time, after)
    buckets = sequence(
        period_index(earliest, bucket_width), period_index(latest, bucket_width)
    )
    return (
        left.withColumn("_bucket", explode(buckets))
        .join(
            right.withColumn("_bucket", period_index(right_time, bucket_width)),
            [*keys, "_bucket"],
        )
        .filter(col(right_time).between(earliest, latest))
        .drop("_bucket")
    )
