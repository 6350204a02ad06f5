"""Incremental view maintenance for batch transforms, with support for arbitrarily late data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstream.sinks.tables import Table
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.results import Results
from tillstream.streaming.scope import scope_of


@dataclass
class IncrementalView:
    """Maintains `results` as `transform(history)`, recomputing only what new rows can affect.

    Use this for results that Spark's streaming operators cannot update, such as rankings and
    sequences. A result at time t must depend only on history rows with the same `keys` between
    t - `looks_back` and t + `looks_ahead`. The history is stored as job state, so `summarize`
    reduces each micro-batch to the data the transform needs, such as partial aggregates.
    """

    history: Table
    results: Results
    transform: Callable[[DataFrame], DataFrame]
    keys: Sequence[str] = ()
    looks_back: int = 0
    looks_ahead: int = 0
    summarize: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def __call__(self, batch: MicroBatch) -> None:
        self.add(self.summarize(batch.rows), batch)

    def add(
        self, rows: DataFrame, batch: MicroBatch, ranges: DataFrame | None = None
    ) -> None:
        """Add `rows` to the history and recompute the affected results.

        If the affected interval has no fixed size, pass the time ranges to recompute as `ranges`,
        a DataFrame with the key columns, `low` and `high`.
        """
        self.history.write(rows, batch.id)
        if not self.history.has_revision(before=batch.id):
            self.results.publish(self.transform(self.history.read()), batch)
            return
        if ranges is None:
            bounds = [f"{self.history.time} AS {bound}" for bound in ("low", "high")]
            ranges = self.history.changes(batch.id).selectExpr(*self.keys, *bounds)
        with scope_of(ranges, self.keys, "low", "high") as changed:
            affected = changed.widened(self.looks_ahead, self.looks_back)
            required = affected.widened(self.looks_back, self.looks_ahead)
            updated = affected.inside(
                self.transform(required.read(self.history)), self.results.time
            )
            self.results.publish(updated, batch, affected)
