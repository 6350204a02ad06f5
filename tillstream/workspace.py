"""Scratch storage for intermediate results that must survive executor failure."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillstream.session import default_settings, is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Let AQE coalesce cached output, which otherwise keeps every shuffle partition regardless of size.
CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder that the cluster names in `spark.checkpoint.dir`."""
    return f"{_shared_folder(spark).rstrip('/')}/tillstream/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to shared scratch storage as Parquet and read them back.

    This truncates the lineage and lets the planner choose join strategies from the actual data size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame, prefix: str, metric: Column
) -> tuple[DataFrame, float]:
    """Materialize `rows` and compute an aggregate metric in the same pass. A null metric becomes 0."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("measure")), prefix
    )
    return materialized_df, observation.get["measure"] or 0


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Lost partitions are recomputed."""
    with default_settings(rows.sparkSession, CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _temporary_folder()


@cache
def _temporary_folder() -> str:
    """Return a temporary directory for local mode, created once and removed at process exit."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tillstream-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name
