"""Idempotent batch loads of raw text lines into typed tables."""

from contextlib import AbstractContextManager

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, xxhash64

from tillstream.functions.columns import alias_columns
from tillstream.operators.joins import union_all
from tillstream.session import map_concurrently
from tillstream.sinks.tables import Table
from tillstream.sources.parsing import (
    FEED_FIELDS,
    OK,
    REQUEST_FIELDS,
    is_valid_line,
    parse_feeds,
    parse_requests,
)
from tillstream.sources.tables import read_files, table_path
from tillstream.workspace import cached, new_scratch_path

FEED_COLUMNS = (
    "user_id",
    "item_id",
    "category_id",
    "behavior",
    "ad_id",
    "province",
    "city",
    "ip",
    "event_type",
    "order_id",
    "tx_id",
    "pay_channel",
    "event_time",
)


class LoadReconciliationError(RuntimeError):
    """Raised when the loaded and quarantined lines do not reconcile with the source lines."""


def load_feeds(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load the comma-separated feeds into one typed table per feed, partitioned by event day.

    Invalid lines are written to `quarantine` with their file name, raw text and reject reason.
    Returns every stored line with its `status`, plus its parsed fields if the status is 'ok'.
    """
    lines = read_files(spark, source, "feed_lines")
    observation = Observation()
    with _cache_parsed_lines(
        parse_feeds(lines.observe(observation, *_control_totals()))
    ) as parsed:

        def store_feed(feed: str) -> DataFrame:
            feed_lines = parsed.filter(col("feed") == feed)
            records = _store_records(
                feed_lines, list(FEED_FIELDS[feed]), f"{output}/{feed}"
            )
            return records.withColumn("feed", lit(feed))

        invalid_lines = _quarantine_invalid_lines(parsed, lines.columns, output)
        stored_dfs = [
            invalid_lines,
            *map_concurrently(spark, store_feed, list(FEED_FIELDS)),
        ]
    result = union_all(stored_dfs).select("seq", "feed", "status", *FEED_COLUMNS)
    reconcile_load(lines, result, observation)
    return result


def load_access_log(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load the access log into the typed `requests` table, partitioned by event day.

    Invalid lines are written to `quarantine` with their raw text and reject reason. Returns every
    stored line with its `status`, plus its parsed fields if the status is 'ok'.
    """
    lines = read_files(spark, source, "access_log")
    with _cache_parsed_lines(parse_requests(lines)) as parsed:
        requests = _store_records(parsed, list(REQUEST_FIELDS), f"{output}/requests")
        invalid_lines = _quarantine_invalid_lines(parsed, lines.columns, output)
    return union_all([requests, invalid_lines]).select("seq", "status", *REQUEST_FIELDS)


def reconcile_load(
    lines: DataFrame, stored: DataFrame, observation: Observation | None = None
) -> None:
    """Raise unless each row of `lines` is stored exactly once. `stored` may include earlier loads.

    If `observation` holds control totals from the load, the source is re-read and compared row by
    row only when the stored totals do not match.
    """
    if observation and _control_totals_match(observation, stored):
        return
    combined = union_all(
        [lines.selectExpr("seq", "1 AS read"), stored.selectExpr("seq", "1 AS kept")]
    )
    counts = combined.groupBy("seq").agg(
        count("read").alias("read"), count("kept").alias("kept")
    )
    mismatch_count = counts.filter("read > 0 AND kept <> read").count()
    if mismatch_count:
        raise LoadReconciliationError(
            f"{mismatch_count} lines are missing from the tables or stored twice"
        )


def _control_totals() -> list[Column]:
    """Return control totals. The checksum catches losses that duplicates mask in the row count."""
    checksum = F.sum(xxhash64("seq").cast("decimal(38, 0)"))
    return alias_columns(
        lines=count("*"), first=F.min("seq"), last=F.max("seq"), checksum=checksum
    )


def _control_totals_match(observation: Observation, stored: DataFrame) -> bool:
    try:
        totals = observation.get
    except Py4JJavaError:
        # Observed metrics are unavailable if AQE pruned the first write's input as empty.
        return False
    in_range = isnull("seq") | col("seq").between(totals["first"], totals["last"])
    return stored.filter(in_range).agg(*_control_totals()).first().asDict() == totals


def _cache_parsed_lines(parsed: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache parsed lines for reuse across writes, retaining raw text only for invalid lines."""
    return cached(parsed.withColumn("line", when(~is_valid_line(), col("line"))))


def _store_records(parsed: DataFrame, fields: list[str], path: str) -> DataFrame:
    table = Table(parsed.sparkSession, path, key=["seq"], time="event_time")
    table.write_new(parsed.filter(is_valid_line()).select("seq", *fields))
    return table.read().withColumn("status", lit(OK))


def _quarantine_invalid_lines(
    parsed: DataFrame, raw_columns: list[str], output: str
) -> DataFrame:
    table = Table(parsed.sparkSession, f"{output}/quarantine", key=["seq"])
    table.write_new(
        parsed.filter(~is_valid_line()).selectExpr(*raw_columns, "status AS reason")
    )
    return table.read().withColumnRenamed("reason", "status")


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `load_feeds` and return every feed line with its status and typed fields."""
    return load_feeds(
        spark, table_path(data_dir, "feed_lines"), new_scratch_path(spark, "feeds")
    )


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `load_access_log` and return every log line with its status and typed fields."""
    source = table_path(data_dir, "access_log")
    return load_access_log(spark, source, new_scratch_path(spark, "requests"))
