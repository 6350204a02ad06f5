"""Streaming jobs for page view counts, unique visitors and sessions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from tillstream.functions.bitmaps import bitmap_word_agg, cardinality, word_index
from tillstream.functions.columns import aggregate_columns, alias_columns
from tillstream.functions.hashing import BITMAP_BITS, uniform_hash_position
from tillstream.functions.time import hour_end
from tillstream.operators.sliding import HOURLY, explode_windows
from tillstream.plans.traffic.rules import (
    SESSION_GAP,
    SKETCH_PRECISION,
    VISITOR_WINDOW,
    visit_count_aggregates,
)
from tillstream.sources.tables import IS_VIEW, table_path
from tillstream.sources.validation import time_range_reason
from tillstream.streaming.aggregates import AggregateTable
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.incremental import IncrementalView
from tillstream.streaming.inputs import feed_stream, log_stream
from tillstream.streaming.job import Job
from tillstream.streaming.options import RunOptions
from tillstream.streaming.sessions import SessionTable
from tillstream.workspace import new_scratch_path


def count_page_views(
    spark: SparkSession, source: str, output: str, options: RunOptions | None = None
) -> DataFrame:
    """Count page views in the behaviour feed per UTC hour.

    Each micro-batch upserts the affected hours into `page_views`, however late the events are.

    `source` contains the 'behavior' feed, as text files or a table of feed lines.
    """
    job = Job(spark, "page_views", output, options)
    results = job.results("page_views", ["window_end"])

    def process_batch(batch: MicroBatch) -> None:
        hourly_views = (
            batch.rows.filter(IS_VIEW)
            .groupBy(hour_end())
            .agg(count("*").alias("views"))
        )
        results.accumulate(hourly_views, batch, aggregate_columns(F.sum, "views"))

    job.each_batch("behavior", _read_behavior_stream(job, source), process_batch)
    job.run()
    return results.read()


def count_visitors(
    spark: SparkSession, source: str, output: str, options: RunOptions | None = None
) -> DataFrame:
    """Compute exact distinct visitor counts per UTC hour from the behaviour feed.

    Each user id maps to a unique bit in a sparse bitmap. The counts are upserted into `visitors`.

    `source` contains the 'behavior' feed, as text files or a table of feed lines.
    """
    job = Job(spark, "visitors", output, options)

    def build_bitmaps(views: DataFrame) -> DataFrame:
        return views.groupBy(hour_end(), word_index("user_id").alias("part")).agg(
            bitmap_word_agg("user_id")
        )

    return _maintain_bitmap_counts(job, source, build_bitmaps, bit_or, cardinality())


def estimate_visitors(
    spark: SparkSession,
    source: str,
    output: str,
    num_bits: int = BITMAP_BITS,
    options: RunOptions | None = None,
) -> DataFrame:
    """Estimate distinct visitors per UTC hour with a single-hash Bloom filter of `num_bits` bits.

    The estimate is the number of set bits, so it never overcounts and replays are idempotent. At
    the default size it is 0.5% low at five million visitors. It is upserted into `visitors`.

    `source` contains the 'behavior' feed, as text files or a table of feed lines.
    """
    job = Job(spark, "estimated_visitors", output, options)
    # Spark's bitmap functions are 1-based and store 32,768 bits per bucket.
    position = uniform_hash_position("user_id", num_bits) + 1
    bucket = bitmap_bucket_number(position).alias("part")
    bit_position = bitmap_bit_position(position)

    def build_bitmaps(views: DataFrame) -> DataFrame:
        # Shuffling bit positions is cheaper than shuffling each task's nearly empty partial bitmaps.
        distinct_bits = views.select(
            hour_end(), bucket, bit_position.alias("bit")
        ).distinct()
        grouped_bits = distinct_bits.repartition("window_end", "part").groupBy(
            "window_end", "part"
        )
        return grouped_bits.agg(bitmap_construct_agg("bit").alias("bits"))

    return _maintain_bitmap_counts(
        job, source, build_bitmaps, bitmap_or_agg, F.sum(bitmap_count("bits"))
    )


def _maintain_bitmap_counts(
    job: Job,
    source: str,
    build_bitmaps: Callable[[DataFrame], DataFrame],
    union_agg: Callable[[str], Column],
    count_expr: Column,
) -> DataFrame:
    """Maintain hourly visitor counts, sharding each bitmap by `part` so no task holds all of it."""
    counts_view = IncrementalView(
        AggregateTable(
            job,
            "bitmaps",
            ["window_end", "part"],
            aggregate_columns(union_agg, "bits"),
            "window_end",
        ),
        job.results("visitors", ["window_end"], time="window_end"),
        lambda bitmaps: bitmaps.groupBy("window_end").agg(count_expr.alias("visitors")),
        summarize=lambda events: build_bitmaps(events.filter(IS_VIEW)),
    )
    job.each_batch("behavior", _read_behavior_stream(job, source), counts_view)
    job.run()
    return counts_view.results.read()


def _read_behavior_stream(job: Job, source: str) -> DataFrame:
    out_of_range_reason = time_range_reason(greatest=HOURLY.greatest_time, of=IS_VIEW)
    return feed_stream(
        job,
        source,
        "behavior",
        ["user_id", "behavior", "event_time"],
        out_of_range_reason,
    )


def estimate_category_visitors(
    spark: SparkSession, source: str, output: str, options: RunOptions | None = None
) -> DataFrame:
    """Count views and estimate visitors per category in one-hour windows sliding every five minutes.

    The state is one bounded-size HLL sketch per category and five-minute pane, so a view updates
    one sketch rather than twelve. The affected windows are upserted into `category_visitors`.

    `source` is the `user_behavior` table.
    """
    job = Job(spark, "category_visitors", output, options)
    window = VISITOR_WINDOW
    key_columns = ["first_end", "category_id"]

    def aggregate_panes(events: DataFrame) -> DataFrame:
        agg_exprs = alias_columns(
            views=count("*"), sketch=hll_sketch_agg("user_id", SKETCH_PRECISION)
        )
        views = events.filter(IS_VIEW).withColumn(
            "first_end", window.first_end("event_time")
        )
        return views.groupBy(*key_columns).agg(*agg_exprs)

    merge_exprs = aggregate_columns(F.sum, "views") + aggregate_columns(
        hll_union_agg, "sketch"
    )
    estimates_view = IncrementalView(
        AggregateTable(job, "sketches", key_columns, merge_exprs, time="first_end"),
        job.results(
            "category_visitors", ["window_end", "category_id"], time="window_end"
        ),
        _merge_sketches,
        keys=["category_id"],
        looks_back=window.reach,
        summarize=aggregate_panes,
    )
    required_columns = ["user_id", "category_id", "event_time"]
    out_of_range_reason = time_range_reason(greatest=window.greatest_time, of=IS_VIEW)
    events = log_stream(
        job,
        source,
        "user_behavior",
        required_columns,
        ["behavior"],
        out_of_range_reason,
    )
    job.each_batch("user_behavior", events, estimates_view, cache=False)
    job.run()
    return estimates_view.results.read()


def _merge_sketches(panes: DataFrame) -> DataFrame:
    spans = panes.withColumn("last_end", col("first_end") + VISITOR_WINDOW.reach)
    return (
        explode_windows(spans, VISITOR_WINDOW)
        .groupBy("window_end", "category_id")
        .agg(
            F.sum("views").alias("views"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"),
        )
    )


def track_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    gap: int = SESSION_GAP,
    options: RunOptions | None = None,
) -> DataFrame:
    """Sessionize each user's events, splitting on more than `gap` seconds of inactivity.

    The `sessions` table includes open sessions. A late event may extend a session or merge two.

    `source` is the `user_behavior` table.
    """
    job = Job(spark, "sessions", output, options)
    sessions = SessionTable(spark, job.path("sessions"), ["user_id"], gap)
    job.each_batch(
        "user_behavior",
        log_stream(
            job, source, "user_behavior", ["user_id", "event_time"], ["behavior"]
        ),
        lambda batch: sessions.add(batch.rows, batch.id, **visit_count_aggregates()),
        cache=False,
    )
    job.run()
    return sessions.read()


def page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `count_page_views` on the behaviour feed and return hourly page views."""
    source = table_path(data_dir, "feed_lines")
    return count_page_views(spark, source, new_scratch_path(spark, "page-views"))


def unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `count_visitors` on the behaviour feed and return exact hourly visitor counts."""
    source = table_path(data_dir, "feed_lines")
    return count_visitors(spark, source, new_scratch_path(spark, "visitors"))


def unique_visitors_bloom_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `estimate_visitors` on the behaviour feed and return hourly visitor estimates."""
    source = table_path(data_dir, "feed_lines")
    return estimate_visitors(
        spark, source, new_scratch_path(spark, "estimated-visitors")
    )


def category_visitors_sliding_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `estimate_category_visitors` and return views and visitors per category and window."""
    source = table_path(data_dir, "user_behavior")
    return estimate_category_visitors(
        spark, source, new_scratch_path(spark, "category-visitors")
    )


def user_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `track_sessions` on the behaviour log and return all sessions."""
    source = table_path(data_dir, "user_behavior")
    return track_sessions(spark, source, new_scratch_path(spark, "sessions"))
