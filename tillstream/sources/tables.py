"""Input table schemas, with batch and streaming readers.

In every log, `seq` is unique and defines arrival order, `arrived_at` is the collector's timestamp
and `event_time` is the sender's. Any other column may be null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillstream.functions.columns import all_not_null

# The fields of the six record logs. Times are epoch seconds, but milliseconds in marketing_log.
LOG_FIELDS = {
    "user_behavior": {
        "user_id": "bigint",
        "item_id": "bigint",
        "category_id": "int",
        "behavior": "string",
        "event_time": "bigint",
    },
    "ad_click_log": {
        "user_id": "bigint",
        "ad_id": "bigint",
        "province": "string",
        "city": "string",
        "event_time": "bigint",
    },
    "login_log": {
        "user_id": "bigint",
        "ip": "string",
        "event_type": "string",
        "event_time": "bigint",
    },
    "order_log": {
        "order_id": "bigint",
        "event_type": "string",
        "tx_id": "string",
        "event_time": "bigint",
    },
    "receipt_log": {
        "tx_id": "string",
        "pay_channel": "string",
        "event_time": "bigint",
    },
    "marketing_log": {
        "user_id": "string",
        "behavior": "string",
        "channel": "string",
        "event_time": "bigint",
    },
}

IS_VIEW = "behavior = 'pv'"


def _log_schema(fields: dict[str, str]) -> str:
    columns = {"seq": "bigint", **fields, "arrived_at": "timestamp"}
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


SCHEMAS = {
    **{log: _log_schema(fields) for log, fields in LOG_FIELDS.items()},
    "feed_lines": "seq bigint, feed string, file_name string, line string",
    "access_log": "seq bigint, line string",
    "behavior_topic": "shard bigint, msg_offset bigint, payload string, arrived_at timestamp",
    "ad_user_labels": "user_id bigint, is_fraud int",
}


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path under `data_dir`, which may be a Parquet file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Recursively read the Parquet files at `path` using the schema of `table`."""
    return (
        spark.read.schema(SCHEMAS[table])
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def load(
    spark: SparkSession, data_dir: str, table: str, *required_cols: str
) -> DataFrame:
    """Load a table, dropping rows with a null in any of `required_cols`."""
    df = read_files(spark, table_path(data_dir, table), table)
    return df.filter(all_not_null(*required_cols)) if required_cols else df


def load_views(spark: SparkSession, data_dir: str, *required_cols: str) -> DataFrame:
    """Load page views from the behaviour log with non-null `event_time` and `required_cols`."""
    events = load(spark, data_dir, "user_behavior", "event_time", *required_cols)
    return events.filter(IS_VIEW)


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader for all existing and new files under a path, oldest first."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        # By default Spark ignores a new file whose modification time is over a week behind.
        maxFileAge="36500d",
        **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}),
    )


def stream_files(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at or under `path` using the schema of `table`."""
    return file_stream(spark, files_per_batch).schema(SCHEMAS[table]).parquet(path)
