"""Output tables stored as plain Parquet in `revision=N` folders.

Each write goes to a hidden staging folder that is renamed on completion, so readers never see a
partial write. Existing revisions are skipped, so replaying a micro-batch is idempotent.
Nothing is overwritten or deleted. Like Spark's streaming checkpoints, a table needs a single
writer and a file system with atomic renames.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, isnull, lit, struct
from pyspark.sql.types import StructType

from tillstream.files import FileSystem
from tillstream.functions.time import HOUR, to_utc_date, clamp_to_calendar
from tillstream.operators.joins import null_safe_join, union_all
from tillstream.session import default_settings
from tillstream.sinks.revisions import RevisionStore
from tillstream.sinks.time_ranges import TimeRanges

# Tiered compaction: this many same-level folders of a day are merged into one at the next level.
MERGED_AT = 8

# With a single open writer, a task first sorts all its rows by day, using many times their on-disk
# size in memory. With concurrent writers, it sorts only the rows left after reaching this many days.
PARTITIONED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

# Maps each day partition to its (folder, compaction level) pairs, oldest first.
Parts = dict[str, list[tuple[str, int]]]


class Table(RevisionStore):
    """An append-only table containing the rows of all revisions.

    If `time` (a SQL expression in epoch seconds) is set, each revision is partitioned by UTC day.
    A write also compacts partitions with too many folders and records the active folders in the
    metadata, so reading a day opens only a few folders regardless of the number of writes. Disable
    `gather` for rows that are already partitioned by time to write them without a shuffle.
    """

    kind = "append"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        time: str | None = None,
        gather: bool = True,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.time = time
        self.gather = gather

    def write(
        self, rows: DataFrame, revision: int | None = None, since: date = date.min
    ) -> None:
        """Write `rows` as a revision (default: the next), expiring partitions before `since`."""
        properties = {"kind": self.kind, "key": self.key, "time": self.time}
        revision = self.next_revision() if revision is None else revision
        write_fn = partial(
            self._fill, rows, revision, since.isoformat() if self.time else ""
        )
        self.commit(write_fn, revision, schema=rows.schema.jsonValue(), **properties)

    def write_new(self, rows: DataFrame, revision: int | None = None) -> None:
        """Append `rows`, deduplicated by key against earlier revisions in the same time ranges."""
        if self.has_revision(before=revision):
            times = TimeRanges.covering(rows, self.time) if self.time else None
            rows = null_safe_join(
                rows, self.read(revision, times).select(*self.key), self.key, "anti"
            )
        self.write(rows, revision)

    def read(
        self, before: int | None = None, times: TimeRanges | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was `before` a revision or filtered to `times`."""
        return self._stored(self.folders(before, times), times).drop("written_in")

    def changes(self, revision: int) -> DataFrame:
        """Return the rows written by a single revision."""
        return self._stored([f"revision={revision}"]).drop("written_in")

    def folders(
        self, before: int | None = None, times: TimeRanges | None = None
    ) -> list[str]:
        """List the folders `read` scans, relative to the table path, omitting superseded ones."""
        return [
            folder
            for day, parts in self._parts(before).items()
            if times is None or times.touch(date.fromisoformat(day))
            for folder, _ in parts
        ]

    def _parts(self, before: int | None) -> Parts:
        return self.notes(before).get("parts", {})

    def _fill(self, rows: DataFrame, revision: int, since: str, folder: str) -> dict:
        new_partitions = self._store(
            rows.withColumn("written_in", lit(revision).cast("bigint")), folder
        )
        parts = self._carry_over(revision, folder)
        for day, subfolder in new_partitions.items():
            parts[day] = [*parts.get(day, []), (f"revision={revision}{subfolder}", 0)]
        return {
            "parts": {day: parts[day] for day in parts if parts[day] and day >= since}
        }

    def _carry_over(self, revision: int, folder: str) -> Parts:
        """Return earlier revisions' folders, compacting any that have reached the threshold."""
        parts = dict(self._parts(revision))
        compactions = {}
        for day, stack in parts.items():
            level = 0
            while len(stack) >= MERGED_AT and stack[-MERGED_AT][1] == level:
                stack, level = [*stack[:-MERGED_AT], ("", level + 1)], level + 1
            if level:
                compactions[day] = level, [
                    name for name, _ in parts[day][len(stack) - 1 :]
                ]
                parts[day] = stack[:-1]
        if compactions:
            rows = self._stored(
                [name for _, names in compactions.values() for name in names]
            )
            compacted_df = self._merged(
                rows, whole_days=[day for day in compactions if not parts[day]]
            )
            for day, name in self._store(
                compacted_df, f"{folder}/_merged/rows"
            ).items():
                parts[day].append(
                    (f"revision={revision}/_merged/rows{name}", compactions[day][0])
                )
        return parts

    def _merged(self, rows: DataFrame, whole_days: list[str]) -> DataFrame:
        return rows

    def _store(self, rows: DataFrame, folder: str) -> dict[str, str]:
        """Write `rows` and return a mapping from each day to its partition subfolder."""
        if not self.time:
            # Sorting by key lets lookups skip most of a file using Parquet statistics.
            (rows.sortWithinPartitions(self.key) if self.key else rows).write.parquet(
                folder
            )
            return {"": ""}
        output_df = rows.withColumns(
            {"day": self._day(), "_hour": expr(f"({self.time}) div {HOUR}")}
        )
        if self.gather:
            # Rebalance by hour so that tasks do not each write a small file for every day.
            output_df = output_df.hint("rebalance", "_hour")
        with default_settings(rows.sparkSession, PARTITIONED_WRITE_SETTINGS):
            output_df.drop("_hour").write.partitionBy("day").parquet(folder)
        days = [path.rpartition("=")[2] for path in self.files.glob(f"{folder}/day=*")]
        return {day: f"/day={day}" for day in days}

    def _day(self) -> Column:
        if not self.time:
            return lit("")
        return to_utc_date(clamp_to_calendar(expr(self.time))).cast("string")

    def _stored(self, folders: list[str], times: TimeRanges | None = None) -> DataFrame:
        metadata = self.notes()
        if not metadata:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = StructType.fromJson(metadata["schema"]).add("written_in", "long")
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        rows = reader.parquet(*[f"{self.path}/{folder}" for folder in folders])
        return rows.filter(times.contain(self.time)) if times else rows


class AppendLog(Table):
    """An append-only table that is never compacted because its job does not read it back."""

    kind = "log"

    def folders(
        self, before: int | None = None, times: TimeRanges | None = None
    ) -> list[str]:
        return [f"revision={revision}" for revision in self.revisions(before)]

    def _carry_over(self, revision: int, folder: str) -> Parts:
        return {}


class SnapshotTable(Table):
    """A table in which each write is a full snapshot and reads return the latest revision."""

    kind = "snapshot"

    def _carry_over(self, revision: int, folder: str) -> Parts:
        return {}


class KeyedTable(Table):
    """A table with upsert semantics: reads return the latest row for each key.

    A row with `deleted` set to true is a tombstone for its key. A key's `time` must not change,
    so that partition-pruned reads still find the latest row.
    """

    kind = "keyed"

    def write(
        self, rows: DataFrame, revision: int | None = None, since: date = date.min
    ) -> None:
        if "deleted" not in rows.columns:
            rows = rows.withColumn("deleted", lit(False))
        super().write(rows, revision, since)

    def replace(
        self, old_df: DataFrame, new_df: DataFrame, revision: int | None = None
    ) -> None:
        """Replace `old_df`, a subset of the table, with `new_df`, writing only the changes."""
        self.write(compute_changes(old_df, new_df, self.key), revision)

    def read(
        self, before: int | None = None, times: TimeRanges | None = None
    ) -> DataFrame:
        rows = self._stored(self.folders(before, times), times)
        if any(len(parts) > 1 for parts in self._parts(before).values()):
            rows = self._latest(rows)
        return rows.filter("NOT deleted").drop("written_in", "deleted")

    def _merged(self, rows: DataFrame, whole_days: list[str]) -> DataFrame:
        """Deduplicate by key, keeping tombstones while an older folder may still hold the row."""
        return self._latest(rows).filter(
            ~(col("deleted") & self._day().isin(whole_days))
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("written_in"))
        )
        return rows.withColumn("_age", row_number).filter("_age = 1").drop("_age")


def compute_changes(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return inserted and updated rows, plus `deleted` tombstones for keys only in `old_df`."""
    old_structs = old_df.select(*key, struct(*new_df.columns).alias("was"))
    new_structs = new_df.select(*key, struct(*new_df.columns).alias("now"))
    return (
        null_safe_join(new_structs, old_structs, key, "full")
        .filter("now IS DISTINCT FROM was")
        .select(coalesce("now", "was").alias("row"), isnull("now").alias("deleted"))
        .select("row.*", "deleted")
    )


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the table at `path` using the table type recorded in its metadata."""
    metadata = RevisionStore(spark, path).notes()
    if "kind" not in metadata:
        raise FileNotFoundError(f"there is no table at {path}")
    table_classes = {
        cls.kind: cls for cls in (Table, AppendLog, SnapshotTable, KeyedTable)
    }
    return table_classes[metadata["kind"]](
        spark, path, metadata["key"], metadata["time"]
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table's current rows, unioning its `kind=` subtables if it has any."""
    subtable_paths = FileSystem(spark, path).glob(f"{path}/kind=*")
    return union_all(
        open_table(spark, table_path).read() for table_path in subtable_paths or [path]
    )


def overwrite_table(
    rows: DataFrame, path: str, time: str | None = None, gather: bool = True
) -> DataFrame:
    """Replace the contents of the table at `path` with `rows` and read them back."""
    table = SnapshotTable(rows.sparkSession, path, time=time, gather=gather)
    table.write(rows)
    return table.read()


def compact_table(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Copy a table's current rows into a new table that has a single revision.

    After a run has finished, the copy can replace a table with many superseded folders.
    """
    source = open_table(spark, path)
    target = type(source)(spark, output, source.key, source.time)
    if target.has_revision():
        raise FileExistsError(f"there already is a table at {output}")
    target.write(source.read(), source.latest())
    return target.read()
