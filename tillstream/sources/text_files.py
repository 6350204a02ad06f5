"""Streaming source for plain text files with deterministic line ordering."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    try_element_at,
    url_decode,
)

from tillstream.files import FileSystem
from tillstream.sources.tables import file_stream

# Sort key for blocks. A block is a whole file, or the split of a large file read by one task.
BLOCK_KEY = ("file_modification_time", "file_path", "file_block_start")

PARQUET_MAGIC = b"PAR1"


def is_text_source(spark: SparkSession, path: str) -> bool:
    """Return whether the first file at or under `path` exists and is not Parquet."""
    fs = FileSystem(spark, path)
    first_file = fs.first_file(path)
    return (
        first_file is not None
        and fs.read_start(first_file, len(PARQUET_MAGIC)) != PARQUET_MAGIC
    )


def stream_text(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each `line` of the UTF-8 files under `path` with its `feed`, `file_name` and block.

    Lines are split on LF. One trailing CR per line is stripped, as is a byte order mark at the
    start of a file. The feed name comes from an enclosing folder such as `feed=login`, falling
    back to the file name prefix, as in `login-20250301-09.csv`.
    """
    lines = file_stream(spark, files_per_batch).text(path, lineSep="\n")
    file_name = _decode_uri_component(col("_metadata.file_name"))
    path_feeds = regexp_extract_all("_metadata.file_path", lit("/feed=([^/]*)(?=/)"))
    feed = coalesce(
        _decode_uri_component(try_element_at(path_feeds, lit(-1))),
        regexp_extract(file_name, "^[^-.]*", 0),
    )
    return lines.select(
        regexp_replace("value", r"\r\z", "").alias("line"),
        feed.alias("feed"),
        file_name.alias("file_name"),
        *[f"_metadata.{field}" for field in BLOCK_KEY],
    )


def count_lines_per_block(lines: DataFrame) -> DataFrame:
    """Count lines per feed and block in a cached micro-batch from `stream_text`."""
    blocks = _with_read_order(lines).groupBy("feed", *BLOCK_KEY)
    return blocks.agg(count("*").alias("lines"), F.min("_read").alias("_first_read"))


def number_lines(
    lines: DataFrame, block_counts: DataFrame, previous_counts: DataFrame
) -> DataFrame:
    """Number the lines of a cached `stream_text` micro-batch, given its `count_lines_per_block`.

    `line_no` starts at 1 in each file. `arrival_no` (per feed) and `seq` (across feeds) continue
    from the per-feed line totals in `previous_counts`. Only the block counts are sorted, at one
    row per block. A line's number is its block's offset plus its read order.
    """
    indexed_df = _with_read_order(lines)
    counter_partitions = {"seq": [], "arrival_no": ["feed"], "line_no": ["file_path"]}

    def compute_offset(partition_cols: list[str]) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*BLOCK_KEY)
        preceding_count = F.sum("lines").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(preceding_count, lit(0)) + 1 - col("_first_read")

    offsets = block_counts.unionByName(
        previous_counts, allowMissingColumns=True
    ).select(
        *BLOCK_KEY,
        *[
            compute_offset(cols).alias(name)
            for name, cols in counter_partitions.items()
        ],
    )
    return indexed_df.join(offsets, list(BLOCK_KEY)).selectExpr(
        *[f"_read + {name} AS {name}" for name in counter_partitions],
        "feed",
        "file_name",
        "line",
    )


def _with_read_order(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_read", monotonically_increasing_id())


def _decode_uri_component(component: Column) -> Column:
    return url_decode(replace(component, lit("+"), lit("%2B")))
