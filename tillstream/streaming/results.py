"""Publishing of result rows to a job's main and side outputs as they become due."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.operators.joins import null_safe_join, union_all
from tillstream.session import run_concurrently
from tillstream.sinks.tables import KeyedTable, SnapshotTable
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.scope import Scope, scope_of_keys
from tillstream.workspace import cached

# Called after each table revision is written.
Listener = Callable[[KeyedTable, int], None]
# Called with the due rows and the revision, concurrently with the table writes.
BatchCallback = Callable[[DataFrame, int], None]


class Results:
    """Keyed output tables that are upserted on each batch.

    `routes` maps each table's path to the SQL predicate that selects its rows. A row changed by
    a late event is updated, moved to another table or retracted.

    `due` acts as an event-time timer: a row is buffered in the table at `pending_path` until the
    job's clock reaches that second or the input ends. Null means publish immediately.

    Batch n writes revision 2n. Revision 2n + 1 is reserved for the end-of-input flush.
    """

    def __init__(
        self,
        spark: SparkSession,
        routes: Mapping[str, str],
        pending_path: str,
        key: Sequence[str],
        time: str | None = None,
        due: Column | None = None,
    ):
        self.listeners: list[Listener] = []
        self.companions: list[BatchCallback] = []
        self.key, self.time = list(key), time
        self._spark, self._due = spark, due
        self._routes = {
            KeyedTable(spark, path, key, time): cond for path, cond in routes.items()
        }
        self._waiting = SnapshotTable(spark, pending_path)

    def publish(
        self, df: DataFrame, batch: MicroBatch, scope: Scope | None = None
    ) -> None:
        """Upsert `df`. If `scope` is given, `df` must fall within it and replaces all its rows.

        Without a scope nothing is retracted, so a key's target table and due time must not change.
        The same applies if `df` has a `published` flag, which skips the diff against the table.
        """
        revision = 2 * batch.id
        has_pending_state = self._waiting.has_revision(before=revision)
        if has_pending_state:
            df = union_all(
                [df, self._untouched(self._waiting.read(revision), df, scope)]
            )
        should_buffer = self._due is not None and not batch.is_last
        is_due = self._is_due(batch.clock) if should_buffer else lit(True)
        writes = self._deliveries(df.filter(is_due), revision, scope)
        if should_buffer or has_pending_state:
            pending_df = df.filter(~is_due).drop("published")
            writes.append(partial(self._waiting.write, pending_df, revision))
        with cached(df) if len(writes) > 1 else nullcontext():
            run_concurrently(self._spark, *writes)

    def accumulate(
        self,
        partials: DataFrame,
        batch: MicroBatch,
        merge_exprs: Sequence[Column],
        finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Merge partial aggregates into the existing results by key, then finalize and publish.

        The results double as the aggregation state, so `finalize` may only add columns and every
        row must match a route.
        """
        if not self.has_published(batch):
            return self.publish(finalize(partials), batch)
        with scope_of_keys(partials, self.key) as scope:
            combined_df = (
                self.before(batch, scope)
                .select(*partials.columns)
                .unionByName(partials)
            )
            self.publish(
                finalize(combined_df.groupBy(*self.key).agg(*merge_exprs)), batch, scope
            )

    def deliver_waiting(self) -> None:
        """Flush all pending rows at the end of the input."""
        revision = self._waiting.next_revision()
        # Batch n is complete if every table has revision 2n and none has one from a later batch.
        in_sync = all(
            table.next_revision() in (revision, revision + 1) for table in self._routes
        )
        if (
            revision % 2
            and in_sync
            and not (pending_df := self._waiting.read(revision)).isEmpty()
        ):
            run_concurrently(self._spark, *self._deliveries(pending_df, revision))
            self._waiting.write(pending_df.limit(0), revision)

    def read(self) -> DataFrame:
        """Return the union of the published rows in all output tables."""
        return union_all(table.read() for table in self._routes)

    def has_published(self, before: MicroBatch | None = None) -> bool:
        """Return whether any batch has been published, optionally before the given one."""
        return all(
            table.has_revision(before and 2 * before.id) for table in self._routes
        )

    def before(self, batch: MicroBatch, scope: Scope) -> DataFrame:
        """Return the rows in `scope` prior to `batch`, whether pending or flagged `published`."""
        revision = 2 * batch.id
        published_df = union_all(
            scope.read(table, before=revision) for table in self._routes
        )
        dfs = [published_df.withColumn("published", lit(True))]
        if self._waiting.has_revision(before=revision):
            dfs.append(scope.inside(self._waiting.read(revision), self.time))
        return union_all(dfs)

    def changes(self, batch: MicroBatch) -> DataFrame:
        """Return the rows that `batch` inserted, updated or retracted (flagged `deleted`)."""
        return union_all(table.changes(2 * batch.id) for table in self._routes)

    def _untouched(
        self, pending_df: DataFrame, df: DataFrame, scope: Scope | None
    ) -> DataFrame:
        if scope:
            return scope.outside(pending_df, self.time)
        return null_safe_join(pending_df, df.select(*self.key), self.key, "anti")

    def _is_due(self, clock: int | None) -> Column:
        return (
            self._due.isNull()
            if clock is None
            else self._due.isNull() | (self._due <= clock)
        )

    def _deliveries(
        self, df: DataFrame, revision: int, scope: Scope | None = None
    ) -> list[Callable[[], None]]:
        """Return the write operations that publish `df`. They can run in any order."""

        def write(table: KeyedTable, routed_df: DataFrame) -> None:
            if "published" in routed_df.columns:
                table.write(
                    routed_df.filter("published IS NOT TRUE").drop("published"),
                    revision,
                )
            elif scope and table.has_revision(before=revision):
                table.replace(scope.read(table, before=revision), routed_df, revision)
            else:
                table.write(routed_df, revision)
            for listener in self.listeners:
                listener(table, revision)

        return [
            *(
                partial(write, table, df.filter(cond))
                for table, cond in self._routes.items()
            ),
            *(partial(callback, df, revision) for callback in self.companions),
        ]
