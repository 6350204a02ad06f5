"""A per-key stateful prefix scan, for greedy rules that window frames cannot express.

Each second has a `step`, a composable state transition. The transitions in each hour of a key are
composed independently, the hourly summaries are scanned sequentially, and each hour is then scanned
from its resulting initial state. For any one key, a task processes at most an hour of per-second
rows at a time, or one summary row per hour.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    element_at,
    inline,
    lit,
    size,
    sort_array,
    struct,
    zip_with,
)

from tillstream.functions.time import HOUR, period_index
from tillstream.operators.joins import null_safe_join


@dataclass(frozen=True)
class Recurrence:
    """Defines how to apply and compose state transitions. The state is a bigint, initially 0."""

    apply: Callable[[Column, Column], Column]
    """Returns the next state, given a transition and the current state."""
    chain: Callable[[Column, Column], Column]
    """Composes two transitions into one that applies the first and then the second."""


def with_previous_state(
    transitions: DataFrame, keys: Sequence[str], recurrence: Recurrence
) -> DataFrame:
    """Add the `state` before each row's `step`. Requires one row per key and `event_time`."""
    payload_cols = [
        name for name in transitions.columns if name not in (*keys, "event_time")
    ]
    hourly = transitions.groupBy(
        *keys, period_index("event_time", HOUR).alias("hour")
    ).agg(sort_array(collect_list(struct("event_time", *payload_cols))).alias("rows"))

    def scan_rows(initial_state: Column) -> Column:
        """Explode the `rows` array, adding the state before each element's transition."""

        def append_next_state(states: Column, row: Column) -> Column:
            return array_append(
                states, recurrence.apply(row["step"], element_at(states, -1))
            )

        all_but_last = F.slice("rows", 1, size("rows") - 1)
        states = aggregate(
            all_but_last, array(initial_state.cast("bigint")), append_next_state
        )
        return inline(
            zip_with("rows", states, lambda row, state: row.withField("state", state))
        )

    steps = col("rows.step")
    hourly_step = aggregate(F.slice(steps, 2, size(steps)), steps[0], recurrence.chain)
    initial_states = (
        hourly.select(*keys, struct("hour", hourly_step.alias("step")).alias("summary"))
        .groupBy(*keys)
        .agg(sort_array(collect_list("summary")).alias("rows"))
        .select(*keys, scan_rows(lit(0)))
        .filter("state <> 0")
        .drop("step")
    )
    hourly_with_state = null_safe_join(hourly, initial_states, [*keys, "hour"], "left")
    return hourly_with_state.select(*keys, scan_rows(coalesce("state", lit(0))))
