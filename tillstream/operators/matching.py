"""One-to-one matching of two event logs within a time tolerance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillstream.functions.columns import alias_columns
from tillstream.functions.time import saturating_add
from tillstream.operators.joins import null_safe_join, union_all
from tillstream.operators.ordered import (
    EVENT_ORDER,
    max_before,
    order_rows,
    min_after,
    sum_before,
)
from tillstream.operators.stepping import Recurrence, with_previous_state
from tillstream.workspace import materialize

# Sweep-line order within a second: right rows become eligible, left rows match, right rows expire.
ENTERS, CHOOSES, EXPIRES = range(3)


def match_one_to_one(
    df: DataFrame, keys: Sequence[str], is_left: Column, tolerance: int
) -> DataFrame:
    """Greedily match each left row to the earliest unmatched right row within `tolerance` seconds.

    `df` contains both sides, each processed in (`event_time`, `seq`) order within `keys`. The
    result has struct columns `left` and `right`, one of which is null for an unmatched row.

    No candidate pairs are generated. Right rows are consumed in order, so it is enough to index
    both sides and compute the range of right indices matched by each second's left rows. Most left
    rows have no competing left row nearby and simply match the first unexpired right row.
    """
    indexed = materialize(
        _with_running_counts(df, keys, is_left, tolerance), "numbered-sides"
    )
    left_rows = indexed.filter(col("turn") == CHOOSES)
    competing = left_rows.filter("has_rival")
    with_offsets = null_safe_join(
        competing, _compute_match_offsets(competing, keys), [*keys, "event_time"]
    )
    candidate_index = coalesce(col("chosen") + col("shift"), "expired")
    # Give each unmatched row of a key a unique negative index to avoid skew in the join.
    match_index = when(candidate_index < col("entered"), candidate_index).otherwise(
        bitwise_not("chosen")
    )
    assignments = union_all([with_offsets, left_rows.filter("NOT has_rival")])
    assignments = assignments.select(
        *keys, *alias_columns(left=col("record"), number=match_index)
    )
    right_rows = indexed.filter(col("turn") == ENTERS)
    right_rows = right_rows.selectExpr(*keys, "record AS right", "entered AS number")
    return null_safe_join(assignments, right_rows, [*keys, "number"], "full").select(
        "left", "right"
    )


def _with_running_counts(
    df: DataFrame, keys: Sequence[str], is_left: Column, tolerance: int
) -> DataFrame:
    """Add the running counts `entered`, `chosen` and `expired` of sweep events before each row."""

    def make_sweep_event(phase: int, offset: int) -> Column:
        return struct(
            *alias_columns(at=saturating_add("event_time", offset), turn=lit(phase))
        )

    sweep_events = when(is_left, array(make_sweep_event(CHOOSES, 0))).otherwise(
        array(
            make_sweep_event(ENTERS, -tolerance), make_sweep_event(EXPIRES, tolerance)
        )
    )
    events = df.select(
        *keys, *EVENT_ORDER, struct("*").alias("record"), inline(sweep_events)
    )
    phases = {"entered": ENTERS, "chosen": CHOOSES, "expired": EXPIRES}
    counts = {
        name: sum_before(expr(f"int(turn = {phase})")) for name, phase in phases.items()
    }
    left_time = when(col("turn") == CHOOSES, col("event_time"))
    ordered = order_rows(events, keys, ["at", "turn", *EVENT_ORDER]).add(
        **counts, previous=max_before(left_time), following=min_after(left_time)
    )
    overlap_bounds = saturating_add("event_time", -2 * tolerance), saturating_add(
        "event_time", 2 * tolerance
    )
    has_overlap = col("previous").between(*overlap_bounds) | col("following").between(
        *overlap_bounds
    )
    records = ordered.rows.filter(col("turn") != EXPIRES)
    is_competing = has_overlap.eqNullSafe(True).alias("has_rival")
    return records.select(*keys, "event_time", "record", "turn", *counts, is_competing)


def _compute_match_offsets(left_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `shift` per key and second, so that left index n maps to right index n + `shift`.

    The state is the next available right index. Each second advances it past the expired rows and
    then by that second's left row count, capped at the number of right rows that have entered.
    """
    left_count = count("*")
    expired = F.max("expired")
    entered = F.max("entered")
    transitions = left_rows.groupBy(*keys, "event_time").agg(
        _make_transition(
            left_count, least(expired + left_count, entered), entered
        ).alias("step"),
        *alias_columns(expired=expired, chosen=F.min("chosen")),
    )
    return with_previous_state(
        transitions, keys, Recurrence(_apply_transition, _compose_transitions)
    ).selectExpr(*keys, "event_time", "greatest(state, expired) - chosen AS shift")


def _make_transition(
    increment: Column, lower_bound: Column, upper_bound: Column
) -> Column:
    return struct(*alias_columns(add=increment, least=lower_bound, most=upper_bound))


def _apply_transition(step: Column, state: Column) -> Column:
    return least(greatest(state + step["add"], step["least"]), step["most"])


def _compose_transitions(first: Column, then: Column) -> Column:
    bounds = _apply_transition(then, first["least"]), _apply_transition(
        then, first["most"]
    )
    return _make_transition(first["add"] + then["add"], *bounds)
