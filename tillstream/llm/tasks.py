"""Helpers for running vectorized code in Spark tasks and checkpointing intermediate results."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.types import StructType

import tillstream
from tillstream.files import FileSystem
from tillstream.llm.arrays import iter_chunk_slices
from tillstream.llm.documents import text_or_empty
from tillstream.session import default_settings
from tillstream.workspace import materialize, materialize_with_metric, new_scratch_path

# Vectorized code uses up to 100 bytes of memory per byte of text, so process batches in chunks.
CHUNK_BYTES = 1 << 20

# Shuffle files are safe to clean up once the checkpoint has been written.
CHECKPOINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@cache
def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors if it runs from a directory that they may not have."""
    package_dir = Path(tillstream.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}.zip"
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def with_text_results(
    docs: DataFrame,
    func: Callable[[pa.Array], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to arrays of non-null texts.

    Only the text column is sent to Python. Existing columns with the same names are overwritten.
    """
    ship_package(docs.sparkSession)
    return_type = StructType.fromDDL(schema)
    names = return_type.names

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunk_slices(texts, chunk_bytes):
                columns = func(texts[chunk])
                yield pa.StructArray.from_arrays(
                    [columns[name] for name in names], names
                )

    # `inline` blocks predicate pushdown, which would otherwise evaluate the UDF twice.
    return docs.drop(*names).select(
        "*", inline(array(process_batches(text_or_empty())))
    )


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of `df` and return its output rows. `text` must not be null."""
    ship_package(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], chunk_bytes):
                yield from func(batch[chunk])

    return df.mapInArrow(process_batches, schema)


def save_checkpoint(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to shared storage so that it survives executor loss, then read it back."""
    with default_settings(df.sparkSession, CHECKPOINT_SETTINGS):
        return materialize(df, name)


def checkpoint_and_count(
    df: DataFrame, name: str, weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Like `save_checkpoint`, but also return the row count, or the sum of `weight` if given."""
    with default_settings(df.sparkSession, CHECKPOINT_SETTINGS):
        return materialize_with_metric(
            df, name, F.count("*") if weight is None else F.sum(weight)
        )


def num_partitions_for(count: int, partition_size: int) -> int:
    """Return how many partitions of `partition_size` are needed for `count` items (minimum 1)."""
    return max(1, -(-count // partition_size))
