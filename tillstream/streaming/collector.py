"""Ingestion of text files into a table, with lines numbered in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.sinks.tables import AppendLog, SnapshotTable
from tillstream.sources.text_files import count_lines_per_block, number_lines
from tillstream.streaming.job import Job
from tillstream.workspace import cached


def collect_lines(job: Job, name: str, text_stream: DataFrame, path: str) -> AppendLog:
    """Add a query that appends each line from `stream_text` to a table exactly once."""
    table = AppendLog(job.spark, path)
    totals = SnapshotTable(job.spark, job.path(f"_state/totals/{name}"))

    def write_batch(lines: DataFrame, revision: int) -> None:
        with cached(lines), cached(count_lines_per_block(lines)) as blocks:
            counts = blocks.select("feed", "lines")
            previous = (
                totals.read(revision)
                if totals.has_revision(revision)
                else counts.limit(0)
            )
            updated = (
                previous.unionByName(counts)
                .groupBy("feed")
                .agg(F.sum("lines").alias("lines"))
            )
            # Write the totals first so Spark has size statistics for `blocks` when it plans the
            # join with `lines`. Otherwise it shuffles every line, even if `blocks` is small.
            totals.write(updated, revision)
            table.write(number_lines(lines, blocks, previous), revision)

    job.each_append(name, text_stream, table, write_batch)
    return table
