"""Streaming jobs: groups of queries that share an output directory and start and stop together."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillstream.files import FileSystem
from tillstream.session import (
    default_settings,
    is_local,
    create_empty_df,
    parallelism,
    run_concurrently,
)
from tillstream.sinks.console import print_labelled
from tillstream.sinks.revisions import RevisionStore
from tillstream.sinks.tables import KeyedTable, AppendLog, Table
from tillstream.sources.tables import file_stream
from tillstream.streaming.arrival_order import SOURCE_FILE, ArrivalOrder
from tillstream.streaming.batch import MicroBatch, open_batch
from tillstream.streaming.options import RunOptions
from tillstream.streaming.results import Results
from tillstream.workspace import cached

STATE_SETTINGS = {
    # Keep state off-heap and checkpoint only the changes from each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Both sides of a join come from the same feed, so either may advance the watermark.
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
}

BATCH_BYTES_PER_TASK = 256 << 20
FAILURE_CHECK_SECONDS = 1


class Job:
    """Registers and runs a job's streaming queries and outputs.

    The output directory holds the result tables, `quarantine/` for rejected input and `_state/`
    for everything needed to restart. Every write is tied to its batch ID, so a job can be
    stopped at any point without losing or duplicating results.

    Batch IDs start at 1. A job that has had no input runs an empty batch 0 to create its tables.
    """

    def __init__(
        self, spark: SparkSession, name: str, output: str, options: RunOptions | None
    ):
        self.spark = spark
        self.name = name
        self.output = output.rstrip("/")
        self.options = options or RunOptions()
        self._stages: list[list[DataStreamWriter]] = [[]]
        self._after_run: list[Callable[[], None]] = []
        self._results: list[Results] = []

    def path(self, name: str) -> str:
        return f"{self.output}/{name}"

    def files_per_batch(self, source: str) -> int | None:
        """Return the configured file limit, or derive a cacheable one for a large `source`."""
        fs = FileSystem(self.spark, source)
        if self.options.files_per_batch is None and fs.exists(source):
            size, count = fs.usage(source)
            max_bytes = BATCH_BYTES_PER_TASK * parallelism(self.spark)
            if size > max_bytes:
                self.options = replace(
                    self.options, files_per_batch=max(count * max_bytes // size, 1)
                )
        return self.options.files_per_batch

    def state(self, name: str, time: str | None, key: Sequence[str] = ()) -> Table:
        """Return a state table partitioned by the day of `time`. With a `key`, writes upsert."""
        table_cls = KeyedTable if key else Table
        return table_cls(self.spark, self.path(f"_state/{name}"), key, time)

    def notes(self, name: str) -> RevisionStore:
        """Return a store for small metadata values carried from one batch to the next."""
        return RevisionStore(self.spark, self.path(f"_state/{name}"))

    def results(
        self,
        tables: str | Mapping[str, str],
        key: Sequence[str],
        time: str | None = None,
        due: Column | None = None,
    ) -> Results:
        """Declare one output table, or several with a SQL predicate for each. See `Results`."""
        predicates = {tables: "true"} if isinstance(tables, str) else tables
        routes = {self.path(name): predicate for name, predicate in predicates.items()}
        pending_path = self.path(f"_state/waiting/{next(iter(predicates))}")
        results = Results(self.spark, routes, pending_path, key, time, due)
        results.listeners.append(self.show_changes)
        self._results.append(results)
        return results

    def each_batch(
        self,
        name: str,
        stream: DataFrame,
        handler: Callable[[MicroBatch], None],
        times: Mapping[str, Column] | None = None,
        quarantine: Table | None = None,
        cache: bool = True,
        order: ArrivalOrder | None = None,
    ) -> None:
        """Add a query that quarantines a validated stream's rejects and passes the rest to `handler`.

        `times` maps each input of the stream to its event time, by default `event_time`. For
        at-least-once sources, use a keyed `quarantine` to deduplicate rejected rows. Disable
        `cache` for plain Parquet scans, which are cheaper to reread than to cache.
        """
        times = times or {"event_time": col("event_time")}
        progress = self.notes(f"progress/{name}")
        plans = self.notes(f"steps/{name}")
        quarantine = quarantine or AppendLog(
            self.spark, self.path(f"quarantine/{name}")
        )
        options = self.options

        def run_step(step_id: int, rows: DataFrame, is_last: bool) -> None:
            batch = open_batch(
                progress, step_id, rows, times, is_last and options.input_ends
            )
            write_rejects = partial(_write_quarantine, quarantine, rows, batch)
            run_concurrently(self.spark, write_rejects, partial(handler, batch))

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            is_backlog = order and options.files_per_batch
            with cached(rows) if cache and not is_backlog else nullcontext():
                if not order:
                    return run_step(batch_id + 1, rows, not options.files_per_batch)
                for step_id, *args in order.steps(
                    plans, batch_id, rows, options.files_per_batch
                ):
                    # On replay, skip a step if a later one has already started.
                    if step_id + 1 >= progress.next_revision():
                        run_step(step_id, *args)

        def ensure_tables() -> None:
            if progress.next_revision() <= 1:
                run_step(
                    0,
                    create_empty_df(self.spark, stream.drop(SOURCE_FILE).schema),
                    is_last=False,
                )

        self.add_query(name, stream.writeStream.foreachBatch(process_batch))
        self._after_run.append(ensure_tables)

    def each_append(
        self,
        name: str,
        stream: DataFrame,
        table: Table,
        write_fn: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Add a query that writes each micro-batch to `table` with `write_fn(rows, revision)`.

        In 'update' output `mode`, an aggregation's micro-batches contain the changed groups.
        """

        def ensure_table() -> None:
            if not table.has_revision():
                write_fn(create_empty_df(self.spark, stream.schema), 0)

        writer = stream.writeStream.foreachBatch(
            lambda rows, batch_id: write_fn(rows, batch_id + 1)
        )
        self.add_query(name, writer.outputMode(mode))
        self._after_run.append(ensure_table)

    def add_query(self, name: str, writer: DataStreamWriter) -> None:
        """Register a streaming query, with its checkpoint stored under `name`."""
        checkpoint = self.path(f"_state/queries/{name}")
        self._stages[-1].append(writer.option("checkpointLocation", checkpoint))

    def relay(self, log: AppendLog, schema: StructType | str) -> DataFrame:
        """Begin a new stage and return a stream of the rows upstream queries append to `log`."""
        log.files.make_folder(log.path)
        self._stages.append([])
        return file_stream(self.spark).schema(schema).parquet(log.path)

    def show_changes(self, table: Table, revision: int) -> None:
        """Print the changes in a table revision if console output is enabled."""
        if self.options.console:
            label = f"{self.name}:{table.path.removeprefix(self.output + '/')}"
            print_labelled(
                label, table.changes(revision).orderBy(table.key or expr(table.time))
            )

    def run(self) -> None:
        """Run all queries to the end of the input, or until stopped. If one fails, all stop."""
        if self.options.interval:
            writers = [writer for stage in self._stages for writer in stage]
            self._run(writers, until=any, processingTime=self.options.interval)
        else:
            for writers in self._stages:
                self._run(writers, until=all, availableNow=True)
        for callback in self._after_run:
            callback()
        if self.options.input_ends:
            for results in self._results:
                results.deliver_waiting()

    def _run(self, writers: list[DataStreamWriter], until: Callable, **trigger) -> None:
        """Start the queries and wait for `any` or `all` to terminate. Raise the first failure."""
        queries: list[StreamingQuery] = []
        try:
            with default_settings(self.spark, _stream_settings(self.spark)):
                for writer in writers:
                    queries.append(writer.trigger(**trigger).start())
            while not until(
                [query.awaitTermination(FAILURE_CHECK_SECONDS) for query in queries]
            ):
                continue
        finally:
            for query in queries:
                query.stop()


def _write_quarantine(table: Table, rows: DataFrame, batch: MicroBatch) -> None:
    if batch.rejects or not table.has_revision():
        rejected_df = rows.filter("rejected IS NOT NULL").select("rejected.*")
        if table.key:
            table.write_new(rejected_df.distinct(), batch.id)
        else:
            table.write(rejected_df, batch.id)


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the streaming settings, with one shuffle partition per core in local mode.

    State partitions are never coalesced, so the default of 200 is too many for one machine.
    """
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return STATE_SETTINGS | local_settings if is_local(spark) else STATE_SETTINGS
