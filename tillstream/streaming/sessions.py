"""Incremental sessionization backed by a table.

Spark's `session_window` cannot update a session once it is emitted. Here a late event can still
extend a session or merge two, because merging sessions is equivalent to sessionizing their events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillstream.functions.time import saturating_add
from tillstream.operators.joins import null_safe_join
from tillstream.operators.sessions import (
    SESSION_BOUND_COLUMNS,
    merge_sessions,
    build_partial_sessions,
)
from tillstream.sinks.tables import KeyedTable


class SessionTable(KeyedTable):
    """A table of all sessions for each key, including open ones."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], gap: int):
        super().__init__(
            spark, path, [*keys, *SESSION_BOUND_COLUMNS], time="session_end"
        )
        self._keys = list(keys)
        self._gap = gap

    def add(self, events: DataFrame, revision: int, /, **counts: Column) -> None:
        """Merge `events` into stored sessions within the session gap. `counts` must be additive."""
        partials = build_partial_sessions(events, self._keys, self._gap, **counts)
        if not self.has_revision(before=revision):
            self.write(merge_sessions(partials, self._keys, self._gap), revision)
            return
        candidates = self._within_reach(events, revision)
        merged = merge_sessions(candidates.unionByName(partials), self._keys, self._gap)
        self.replace(candidates, merged, revision)

    def _within_reach(self, events: DataFrame, revision: int) -> DataFrame:
        gap = self._gap
        low = saturating_add(F.min("event_time"), -gap)
        high = saturating_add(F.max("event_time"), gap)
        bounds = events.groupBy(*self._keys).agg(low.alias("_low"), high.alias("_high"))
        # Use a literal lower bound so the scan can skip files that contain only older sessions.
        lower_bound = lit(events.agg(low).first()[0])
        recent_sessions = self.read(before=revision).filter(
            col("session_end") >= lower_bound
        )
        overlaps = expr("session_end >= _low AND session_start <= _high")
        return null_safe_join(recent_sessions, bounds, self._keys, "semi", overlaps)
