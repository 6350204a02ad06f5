"""As-of and nearest-event joins that use one ordered pass instead of an all-pairs join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    try_subtract,
    when,
)

from tillstream.functions.time import LONG_MAX, saturating_add
from tillstream.operators.joins import union_all
from tillstream.operators.ordered import (
    first_after,
    max_before,
    order_rows,
    last_before,
)


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    output_col: str,
    before: int,
    after: int = 0,
    earliest: bool = False,
) -> DataFrame:
    """Add the latest (or `earliest`) matching `right_df` row to each left row as `output_col`.

    Rows match on `join_keys` when the right `event_time` is between `before` earlier and `after`
    later than the left one, inclusive. Matches are ordered by `event_time`, then `seq`, which must
    be unique on each side. The output column is a struct, or null if there is no match.
    """
    probes = left_df.withColumns(
        {
            "_time": saturating_add("event_time", -before if earliest else after),
            "_turn": lit(0),
        }
    )
    candidates = right_df.select(
        *join_keys,
        "seq",
        col("event_time").alias("_time"),
        lit(1 if earliest else -1).alias("_turn"),
        struct(*[field for field in right_df.columns if field not in join_keys]).alias(
            "_offer"
        ),
    )
    merged = order_rows(
        union_all([probes, candidates]), join_keys, ("_time", "_turn", "seq")
    )
    matched = merged.add(
        _closest=first_after("_offer") if earliest else last_before("_offer")
    )
    time_bounds = saturating_add("event_time", -before), saturating_add(
        "event_time", after
    )
    valid_match = when(
        col("_closest.event_time").between(*time_bounds), col("_closest")
    )
    return matched.rows.filter("_turn = 0").select(
        *left_df.columns, valid_match.alias(output_col)
    )


def nearest_counterpart(
    df: DataFrame, join_keys: Sequence[str], is_left: Column
) -> DataFrame:
    """Given the union of two sides, match each row to the nearest row in time on the other side.

    Adds `nearest_seq` and `gap_seconds`, the match's `event_time` minus the row's own. Ties go to
    the smallest `seq`. Both are null if the other side has no row with the same `join_keys`.
    """
    # Invert `seq` so that the max over preceding rows picks the first row of the latest second.
    backward_key = struct("event_time", bitwise_not("seq").alias("inverted_seq"))
    forward_key = struct("event_time", "seq")
    # The sides come from different logs and can share both time and `seq`, so add a tiebreaker.
    tagged = df.withColumn("_side", is_left.cast("int"))
    with_neighbors = order_rows(tagged, join_keys, ("event_time", "seq", "_side")).add(
        _left_before=max_before(when(is_left, backward_key)),
        _right_before=max_before(when(~is_left, backward_key)),
        _left_after=first_after(when(is_left, forward_key)),
        _right_after=first_after(when(~is_left, forward_key)),
    )
    before = when(is_left, col("_right_before")).otherwise(col("_left_before"))
    after = when(is_left, col("_right_after")).otherwise(col("_left_after"))

    def build_candidate(row: Column, seq: Column) -> Column:
        times = row["event_time"], col("event_time")
        distance = coalesce(
            try_subtract(greatest(*times), least(*times)), lit(LONG_MAX)
        )
        gap = when(times[0] < times[1], -distance).otherwise(distance)
        sort_key = struct(
            distance.alias("distance"), seq.alias("seq"), gap.alias("gap")
        )
        return when(row.isNotNull(), sort_key)

    nearest = least(
        build_candidate(before, bitwise_not(before["inverted_seq"])),
        build_candidate(after, after["seq"]),
    )
    return with_neighbors.rows.select(
        *df.columns,
        nearest["seq"].alias("nearest_seq"),
        nearest["gap"].alias("gap_seconds"),
    )
