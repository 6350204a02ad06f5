"""Sessionization: split each key's events wherever inactivity exceeds a given gap.

Events are pre-aggregated into partial sessions, one per key and gap-sized time bucket. With a
30-minute gap, a key has at most 48 partial sessions per day, regardless of its event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tillstream.functions.columns import alias_columns
from tillstream.functions.time import floor_to, saturating_add

SESSION_BOUND_COLUMNS = ("session_start", "session_end")


def build_partial_sessions(
    events: DataFrame, keys: Sequence[str], gap: int, /, **aggregates: Column
) -> DataFrame:
    """Pre-aggregate events that are guaranteed to share a session. `aggregates` must be additive."""
    bounds = alias_columns(
        session_start=F.min("event_time"), session_end=F.max("event_time")
    )
    return (
        events.groupBy(*keys, floor_to("event_time", gap + 1).alias("_stretch"))
        .agg(*bounds, *alias_columns(**aggregates))
        .drop("_stretch")
    )


def merge_sessions(sessions: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Merge partial or complete sessions that overlap or are at most `gap` seconds apart."""
    metric_cols = [
        name for name in sessions.columns if name not in (*keys, *SESSION_BOUND_COLUMNS)
    ]
    window = Window.partitionBy(*keys).orderBy(*SESSION_BOUND_COLUMNS)
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "_opens", col("session_start") > saturating_add(max_previous_end, gap)
        )
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[F.sum(name).alias(name) for name in metric_cols],
        )
        .drop("_session")
    )
