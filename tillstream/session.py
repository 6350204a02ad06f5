"""Spark session configuration and helpers for the jobs.

Any other session works too: no result depends on the session's time zone or ANSI mode.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every micro-batch replans the same queries. Cache their generated code, share it between
    # streams, and skip recording the Python call site of each column expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

WAVES = 4

_SETTINGS_LOCK = Lock()
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    app_name: str = "tillstream",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def coalesce_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count at `WAVES` times the parallelism, without a shuffle.

    Useful when each task produces a large partial aggregate: the number of partials to merge
    then scales with the cluster size rather than the number of input files.
    """
    return df.coalesce(WAVES * parallelism(df.sparkSession))


def map_concurrently(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Apply `func` to independent items, one thread each, so their Spark jobs run concurrently."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], None]) -> None:
    """Run independent actions concurrently, waiting for all before raising the first failure."""
    if len(actions) == 1:
        actions[0]()
    else:
        map_concurrently(spark, lambda action: action(), actions)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns of `schema`."""
    return spark.range(0).select(
        *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session.

    Settings are reference-counted across threads and stay until the last context using them exits.
    """
    with _SETTINGS_LOCK:
        refs = [
            (spark, key)
            for key in settings
            if _SETTING_REF_COUNTS[spark, key] or _is_unset(spark, key)
        ]
        _SETTING_REF_COUNTS.update(refs)
        for _, key in refs:
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            _SETTING_REF_COUNTS.subtract(refs)
            for ref in (ref for ref in refs if not _SETTING_REF_COUNTS[ref]):
                del _SETTING_REF_COUNTS[ref]
                spark.conf.unset(ref[1])


def _is_unset(spark: SparkSession, key: str) -> bool:
    return spark.conf.get(key, None) is None
