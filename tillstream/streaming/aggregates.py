"""Table-backed running aggregates, where each batch reads and upserts only the affected keys.

Spark's state store would have to retain every key indefinitely, since arbitrarily late rows still
count. Here inactive keys cost only their Parquet storage.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from tillstream.sinks.tables import KeyedTable, compute_changes
from tillstream.streaming.job import Job
from tillstream.streaming.scope import scope_of_keys


class AggregateTable(KeyedTable):
    """A job's state table that merges writes into existing rows using `merge_aggs`."""

    def __init__(
        self,
        job: Job,
        name: str,
        key: Sequence[str],
        merge_aggs: Sequence[Column],
        time: str | None = None,
    ):
        super().__init__(job.spark, job.path(f"_state/{name}"), key, time)
        self._merge = merge_aggs

    def write(
        self, rows: DataFrame, revision: int | None = None, since: date = date.min
    ) -> None:
        """Merge `rows` (one per key) into the table. Unchanged keys are not rewritten."""
        if not self.has_revision(before=revision):
            return super().write(rows, revision, since)
        with scope_of_keys(rows, self.key) as key_scope:
            existing_df = key_scope.read(self, revision)
            merged_df = (
                existing_df.unionByName(rows).groupBy(*self.key).agg(*self._merge)
            )
            super().write(
                compute_changes(existing_df, merged_df, self.key), revision, since
            )
