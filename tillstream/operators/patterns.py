"""Per-key event sequence matching: two-step patterns with a timeout, and funnels."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from tillstream.functions.columns import alias_columns
from tillstream.functions.time import saturating_add
from tillstream.operators.joins import null_safe_join, union_all
from tillstream.operators.ordered import EVENT_ORDER, first_after, order_rows


@dataclass(frozen=True)
class Pattern:
    """An event matching `first`, followed by an event with the same key matching `then`.

    Both steps are SQL predicates. The second event must occur less than `within` seconds after the
    first. A `strict` pattern requires consecutive events of the key; a relaxed one does not.
    """

    keys: tuple[str, ...]
    first: str
    then: str
    within: int
    strict: bool = False

    def relevant(self, events: DataFrame) -> DataFrame:
        """Filter to the events that can affect a match."""
        return (
            events if self.strict else events.filter(f"({self.first}) OR ({self.then})")
        )

    def marked(self, events: DataFrame) -> DataFrame:
        """Select the relevant events' key and order columns with `starts` and `completes` flags."""
        flags = (
            f"({self.first}) IS TRUE AS starts",
            f"({self.then}) IS TRUE AS completes",
        )
        return self.relevant(events).selectExpr(*self.keys, *EVENT_ORDER, *flags)


def match_pattern(events: DataFrame, pattern: Pattern) -> DataFrame:
    """Return one row per event that starts the pattern, matching in (`event_time`, `seq`) order.

    The result has the keys, `first_seq` and `first_time`, plus the completing event's `then_seq`
    and `then_time`, which are null if the match failed or timed out. Matches may overlap.
    """
    candidate = struct(*EVENT_ORDER, "completes")
    if not pattern.strict:
        candidate = when(col("completes"), candidate)
    with_next = (
        order_rows(pattern.marked(events), pattern.keys)
        .add(_next=first_after(candidate))
        .rows
    )
    within_timeout = col("_next.event_time") <= saturating_add(
        "event_time", pattern.within - 1
    )
    match = when(col("_next.completes") & within_timeout, col("_next"))
    return with_next.filter("starts").select(
        *pattern.keys,
        *alias_columns(first_seq=col("seq"), first_time=col("event_time")),
        *alias_columns(then_seq=match["seq"], then_time=match["event_time"]),
    )


def funnel(
    events: DataFrame, group_col: str, actor_col: str, steps: Mapping[str, Column]
) -> DataFrame:
    """Count the actors in each group who reached each funnel step in order.

    The result has one count column per step. Other events may occur between steps, and there is no
    time limit. Each step keeps only the earliest matching event after the actor's previous step.
    """
    keys = [group_col, actor_col]
    sort_key = struct(*EVENT_ORDER)
    reached, stages = None, []
    for name, condition in steps.items():
        step_events = events.filter(condition).select(
            *keys, sort_key.alias("_position")
        )
        if reached is not None:
            step_events = null_safe_join(
                step_events, reached, keys, "semi", expr("_position > _reached")
            )
        reached = step_events.groupBy(*keys).agg(F.min("_position").alias("_reached"))
        stages.append(reached.select(group_col, col("_reached").alias(name)))
    return (
        union_all(stages)
        .groupBy(group_col)
        .agg(*[count(name).alias(name) for name in steps])
    )
