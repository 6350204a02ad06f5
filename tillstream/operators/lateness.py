"""A per-row event-time clock for detecting late data.

Spark's watermark advances only between micro-batches, so which rows count as late depends on batch
boundaries. This clock is updated on every row in `seq` order, which makes it deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit

from tillstream.operators.ordered import max_before, order_rows


def with_event_clock(
    df: DataFrame, initial_clock: int | None = None, keys: Sequence[str] = ()
) -> DataFrame:
    """Add `clock`, the running maximum of `event_time` in arrival order, including the current row.

    `initial_clock` is the value carried over from earlier micro-batches. If `keys` is given, the
    clock is tracked per key.
    """
    with_previous_max = (
        order_rows(df, keys, ["seq"]).add(clock=max_before("event_time")).rows
    )
    return with_previous_max.withColumn(
        "clock", greatest("clock", "event_time", lit(initial_clock).cast("bigint"))
    )
