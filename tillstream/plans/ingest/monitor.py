"""Console monitoring of per-file ingestion metrics, labelled by feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    count,
    count_if,
    from_json,
    inline,
    instr,
    length,
    lit,
    max_by,
    regexp_replace,
    struct,
    substring,
    to_json,
)

from tillstream.functions.columns import aggregate_columns, alias_columns
from tillstream.sinks.console import print_lines
from tillstream.sinks.tables import AppendLog
from tillstream.sources.parsing import is_valid_line, parse_feeds
from tillstream.sources.tables import table_path
from tillstream.streaming.inputs import text_line_stream
from tillstream.streaming.job import Job
from tillstream.streaming.options import RunOptions
from tillstream.workspace import cached, new_scratch_path

FILE_KEY = ("feed", "file_name")
METRIC_COLUMNS = (
    "total_lines",
    "rejected_lines",
    "first_event_time",
    "last_event_time",
)
ENTRY_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in FILE_KEY),
        *(f"{name} bigint" for name in ("batch", *METRIC_COLUMNS)),
    ]
)


def monitor_feeds(
    spark: SparkSession, source: str, output: str, options: RunOptions | None = None
) -> DataFrame:
    """Print the line count, reject count and event time range of each file updated by a batch.

    Each entry is one line, formatted as `<feed>> {JSON}`, and is also appended to the `transcript`
    table. Returns the latest entry for each file.

    `source` contains the feeds, as text files or a table of feed lines.
    """
    job = Job(spark, "feed_monitor", output, options)
    transcript = AppendLog(spark, job.path("transcript"))
    agg_exprs = (
        count("*"),
        count_if(~is_valid_line()),
        F.min("event_time"),
        F.max("event_time"),
    )
    lines = parse_feeds(text_line_stream(job, source, "feed_lines"))
    file_metrics = (
        lines.groupBy(*FILE_KEY).agg(*agg_exprs).toDF(*FILE_KEY, *METRIC_COLUMNS)
    )

    def report_metrics(updated_metrics: DataFrame, batch_id: int) -> None:
        with cached(updated_metrics):
            # The state store requires each micro-batch to be fully consumed, even on replay.
            updated_metrics.count()
            transcript.write(_format_entries(updated_metrics, batch_id), batch_id)
        print_lines(transcript.changes(batch_id).orderBy("entry"))

    job.each_append("feeds", file_metrics, transcript, report_metrics, mode="update")
    job.run()
    return get_latest_entries(transcript.read())


def get_latest_entries(transcript: DataFrame) -> DataFrame:
    """Parse the console lines in the `entry` column and return the latest metrics per file."""
    json_text = substring("entry", instr("entry", "{"), length("entry"))
    entries = transcript.select(inline(array(from_json(json_text, ENTRY_SCHEMA))))
    return entries.groupBy(*FILE_KEY).agg(
        *aggregate_columns(lambda name: max_by(name, "batch"), *METRIC_COLUMNS)
    )


def _format_entries(file_metrics: DataFrame, batch_id: int) -> DataFrame:
    label = regexp_replace("feed", r"\W", "?")
    json_text = to_json(
        struct(*alias_columns(batch=lit(batch_id)), *FILE_KEY, *METRIC_COLUMNS)
    )
    return file_metrics.select(concat(label, lit("> "), json_text).alias("entry"))


def feed_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `monitor_feeds` and return the latest metrics for each feed file."""
    source = table_path(data_dir, "feed_lines")
    return monitor_feeds(spark, source, new_scratch_path(spark, "feed-monitor"))
