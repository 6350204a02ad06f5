"""Batch visitor reports over historical behaviour data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    get,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    sequence,
    struct,
)

from tillstream.functions.bitmaps import bitmap_word_agg, cardinality, word_index
from tillstream.functions.hashing import additive_hash_position
from tillstream.functions.time import event_day, hour_end
from tillstream.operators.joins import union_all
from tillstream.operators.ordered import EVENT_ORDER, order_rows, sum_before
from tillstream.operators.sessions import merge_sessions, build_partial_sessions
from tillstream.operators.sliding import (
    SPAN_COLUMNS,
    aggregate_pane_spans,
    sum_by_window,
)
from tillstream.plans.traffic.rules import (
    SESSION_GAP,
    SKETCH_PRECISION,
    VISITOR_WINDOW,
    visit_count_aggregates,
)
from tillstream.sinks.tables import overwrite_table
from tillstream.sources.tables import load, load_views
from tillstream.workspace import new_scratch_path

DAYS_PER_WEEK = 7


def running_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of distinct visitors within the hour at each page view."""
    views = load_views(spark, data_dir, "user_id").select(
        hour_end(), "user_id", *EVENT_ORDER
    )
    # Add one marker row per user and hour, sorted just before the user's first view.
    first_view_markers = (
        views.groupBy("window_end", "user_id")
        .agg(F.min(struct(*EVENT_ORDER)).alias("first"))
        .selectExpr("window_end", "first.*", "0 AS is_view")
    )
    views = views.selectExpr("window_end", *EVENT_ORDER, "1 AS is_view")
    sort_columns = [*EVENT_ORDER, "is_view"]
    ordered_rows = order_rows(
        views.unionByName(first_view_markers),
        ["window_end"],
        sort_columns,
        spread_like=views,
    )
    running_counts = ordered_rows.add(
        visitors_so_far=sum_before(1 - col("is_view"))
    ).rows
    return running_counts.filter("is_view = 1").select(
        "seq", "window_end", "visitors_so_far"
    )


def sliding_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and exact distinct visitors in one-hour windows sliding every five minutes.

    Each pane counts a user only in windows not already covered by the user's previous pane. This
    turns the distinct count into a sum and avoids exploding each user into twelve windows.
    """
    window = VISITOR_WINDOW
    views = load_views(spark, data_dir)
    user_window_spec = Window.partitionBy("user_id").orderBy("first_end")
    first_uncovered_end = greatest(
        "first_end", lag("last_end").over(user_window_spec) + window.slide
    )
    visitor_spans = (
        aggregate_pane_spans(
            views.filter("user_id IS NOT NULL"), window, ["user_id"], views=count("*")
        )
        .withColumn("first_end", first_uncovered_end)
        .groupBy(*SPAN_COLUMNS)
        .agg(count("*").alias("visitors"))
    )
    view_spans = aggregate_pane_spans(views, window, [], views=count("*"))
    spans = union_all([view_spans, visitor_spans]).fillna(0)
    return sum_by_window(spans, window, [], ["views", "visitors"])


def uv_additive_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly additive-hash bitmap and exact visitor counts, with the undercount rate."""
    return (
        load_views(spark, data_dir, "user_id")
        .select(hour_end(), "user_id")
        .distinct()
        .groupBy("window_end")
        .agg(
            count_distinct(additive_hash_position("user_id")).alias("bitmap_visitors"),
            count("*").alias("visitors"),
        )
        .withColumn("lost_share", expr("(visitors - bitmap_visitors) / visitors"))
    )


def uv_exact_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily visitor bitmaps and run `roll_up_bitmaps` on the stored table.

    Overwrites the `daily_visitors` table in `output`.
    """
    output = output or new_scratch_path(spark, "visitor-bitmaps")
    views = load_views(spark, data_dir, "user_id")
    bitmaps = views.groupBy(event_day(), word_index("user_id")).agg(
        bitmap_word_agg("user_id")
    )
    return roll_up_bitmaps(overwrite_table(bitmaps, f"{output}/daily_visitors"))


def roll_up_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Count daily, new, rolling seven-day and cumulative visitors for each day with visitors."""
    word_window_spec = Window.partitionBy("word").orderBy("event_day")
    previously_seen_bits = bit_or("bits").over(
        word_window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    bitmap_words = (
        bitmaps.withColumn("known", previously_seen_bits)
        .withColumn("age", explode(sequence(lit(0), lit(DAYS_PER_WEEK - 1))))
        .groupBy(date_add("event_day", "age").alias("event_day"), "word")
        .agg(
            expr("bit_or(bits) FILTER (WHERE age = 0) AS today"),
            expr("bit_or(bits & ~coalesce(known, 0)) FILTER (WHERE age = 0) AS new"),
            expr("bit_or(bits) AS week"),
        )
    )
    daily_counts = bitmap_words.groupBy("event_day").agg(
        cardinality("today").alias("visitors"),
        cardinality("new").alias("new_visitors"),
        cardinality("week").alias("visitors_7d"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_visitors = F.sum("new_visitors").over(Window.orderBy("event_day"))
    return daily_counts.filter("visitors > 0").withColumn(
        "visitors_to_date", cumulative_visitors
    )


def uv_sketch_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a visitor HLL sketch per hour and category and run `roll_up_sketches` on them.

    Overwrites the `visitor_sketches` table in `output`.
    """
    output = output or new_scratch_path(spark, "visitor-sketches")
    sketches = (
        load_views(spark, data_dir, "user_id", "category_id")
        .groupBy(event_day(), hour_end(), "category_id")
        .agg(
            count("*").alias("views"),
            hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch"),
        )
    )
    return roll_up_sketches(overwrite_table(sketches, f"{output}/visitor_sketches"))


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Return views and estimated visitors per category and day, per category, per day and overall."""
    total_views = F.sum("views").alias("views")
    merged_sketch = hll_union_agg("sketch")
    level = get(
        lit(["category_day", "day", "category", "all"]), grouping_id().cast("int")
    )
    return (
        sketches.groupBy("event_day", "category_id")
        .agg(total_views, merged_sketch.alias("sketch"))
        .cube("event_day", "category_id")
        .agg(
            level.alias("level"),
            total_views,
            hll_sketch_estimate(merged_sketch).alias("visitors"),
        )
        .select("level", "event_day", "category_id", "views", "visitors")
    )


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention from day 0, with cohorts defined by each user's first view date."""
    user_days = (
        load_views(spark, data_dir, "user_id").select("user_id", event_day()).distinct()
    )
    return (
        user_days.withColumn(
            "cohort_day", F.min("event_day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_day", datediff("event_day", "cohort_day").alias("days_later"))
        .agg(count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", expr("visitors / cohort_size"))
    )


def visits_daily(
    spark: SparkSession, data_dir: str, gap: int = SESSION_GAP
) -> DataFrame:
    """Compute session count, mean duration, bounce rate (single-event sessions) and purchase
    conversion rate by session start date."""
    events = load(spark, data_dir, "user_behavior", "user_id", "event_time")
    partial_sessions = build_partial_sessions(
        events, ["user_id"], gap, **visit_count_aggregates()
    )
    return (
        merge_sessions(partial_sessions, ["user_id"], gap)
        .groupBy(event_day("session_start"))
        .agg(
            expr("count(*) AS visits"),
            expr("avg(session_end - session_start) AS mean_seconds"),
            expr("count_if(events = 1) / count(*) AS bounce_rate"),
            expr("count_if(buys > 0) / count(*) AS buying_rate"),
        )
    )
