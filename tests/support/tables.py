"""Helpers for writing test rows as Parquet input files for the jobs."""

import uuid
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillstream.sources.tables import LOG_FIELDS, SCHEMAS, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def append_to_table(data_dir, table: str, rows: list[dict]) -> str:
    """Append `rows` as one Parquet file to a table in `data_dir` and return the table's path."""
    columns = (column.split() for column in SCHEMAS[table].split(","))
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    table_dir = Path(table_path(str(data_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it atomically so a running job never reads a partial file.
    file_name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / f".{file_name}.part")
    (table_dir / f".{file_name}.part").rename(table_dir / file_name)
    return str(table_dir)


def deliver_records(
    data_dir, log: str, records: list[tuple], first_seq: int = 1
) -> str:
    """Append records (tuples of field values) to a log table in arrival order."""
    arrived_at = datetime(2025, 3, 1, tzinfo=UTC)
    rows = [
        {"seq": seq, **dict(zip(LOG_FIELDS[log], record)), "arrived_at": arrived_at}
        for seq, record in enumerate(records, first_seq)
    ]
    return append_to_table(data_dir, log, rows)


def deliver_lines(data_dir, feed: str, lines: list[str], first_seq: int = 1) -> str:
    """Append text lines to a feed in arrival order."""
    rows = [
        {"seq": seq, "feed": feed, "file_name": f"{feed}-{first_seq}.csv", "line": line}
        for seq, line in enumerate(lines, first_seq)
    ]
    return append_to_table(data_dir, "feed_lines", rows)


def make_log_line(
    epoch_seconds: int, status: int = 200, path: str = "/", referrer: str = "-"
) -> str:
    """Build a synthetic access log line. The timestamp must fall in January 1970."""
    timestamp = datetime.fromtimestamp(epoch_seconds, UTC).strftime(
        "%d/Jan/%Y:%H:%M:%S +0000"
    )
    return f'10.0.0.1 - - [{timestamp}] "GET {path} HTTP/1.1" {status} 10 "shop.example" "{referrer}" -'
