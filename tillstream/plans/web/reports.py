"""Batch reports on the web server log. Lines that cannot be parsed are skipped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract,
    struct,
    substring,
    substring_index,
    when,
)

from tillstream.functions.time import hour_end
from tillstream.operators.graph import page_rank
from tillstream.operators.lateness import with_event_clock
from tillstream.operators.sliding import (
    SPAN_COLUMNS,
    sum_overlapping_spans,
    explode_windows,
    aggregate_pane_spans,
    rank_top_n_by_window,
)
from tillstream.plans.web.rules import (
    RANKING_SIZE,
    URL_WINDOW,
    first_open_window_end,
    first_revisable_window_end,
)
from tillstream.sources.parsing import is_valid_line, parse_requests
from tillstream.sources.tables import load
from tillstream.workspace import materialize

SITE = "https://shop.example"
PAGE_RANK_ITERATIONS = 20
PAGE_RANK_DAMPING = 0.85

# Byte counts of a terabyte or more are treated as invalid and excluded from traffic totals.
TRAFFIC_BYTE_DIGITS = 12


def hot_paths_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested paths in ten-minute windows sliding every five seconds."""
    spans = aggregate_pane_spans(
        _load_requests(spark, data_dir), URL_WINDOW, ["path"], hits=count("*")
    )
    return rank_top_n_by_window(spans, URL_WINDOW, "path", "hits", RANKING_SIZE)


def url_window_late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late and dropped hits for each referrer and window with late records.

    A record can be dropped from its earliest windows, late for the next and on time for the rest,
    so its window span is split into up to three segments.
    """
    requests = _load_requests(spark, data_dir).selectExpr(
        "seq", "event_time", "referrer AS url"
    )
    first_end = URL_WINDOW.first_end("event_time")
    last_end = URL_WINDOW.last_end("event_time")
    bounds_by_kind = {
        "on_time_hits": (first_open_window_end(), last_end),
        "late_hits": (
            first_revisable_window_end(),
            first_open_window_end() - URL_WINDOW.slide,
        ),
        "dropped_hits": (first_end, first_revisable_window_end() - URL_WINDOW.slide),
    }

    def build_segment(kind: str, lower_bound: Column, upper_bound: Column) -> Column:
        span = greatest(first_end, lower_bound).alias("first_end"), least(
            last_end, upper_bound
        ).alias("last_end")
        return struct(lit(kind).alias("kind"), *span)

    spans = (
        with_event_clock(materialize(requests, "requests"))
        .select(
            "url",
            inline(
                array(
                    *[
                        build_segment(kind, *bounds)
                        for kind, bounds in bounds_by_kind.items()
                    ]
                )
            ),
        )
        .filter("first_end <= last_end")
        .groupBy("url", *SPAN_COLUMNS)
        .agg(*[count_if(col("kind") == kind).alias(kind) for kind in bounds_by_kind])
    )
    totals = sum_overlapping_spans(spans, URL_WINDOW, ["url"], list(bounds_by_kind))
    return explode_windows(totals.filter("late_hits + dropped_hits > 0"), URL_WINDOW)


def access_traffic_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, errors, bytes and distinct client IPs by hour and first path segment."""
    section = when(col("path").startswith("/"), regexp_extract("path", "^/[^/?]*", 0))
    return (
        parse_requests(load(spark, data_dir, "access_log"), TRAFFIC_BYTE_DIGITS)
        .filter(is_valid_line())
        .groupBy(hour_end(), section.otherwise("other").alias("section"))
        .agg(
            count("*").alias("requests"),
            count_if(col("http_status").between(400, 599)).alias("errors"),
            coalesce(F.sum("bytes_sent"), lit(0)).alias("bytes_sent"),
            count_distinct("ip").alias("addresses"),
        )
    )


def page_rank_by_referrer(
    spark: SparkSession, data_dir: str, site: str = SITE
) -> DataFrame:
    """Compute PageRank for the site's pages, with one edge per internally referred request."""
    referrer, prefix = col("referrer"), f'"{site}'
    is_internal = referrer.startswith(f"{prefix}/") & referrer.endswith('"')
    referring_path = substring(
        referrer, len(prefix) + 1, length(referrer) - (len(prefix) + 1)
    )
    edges = (
        _load_requests(spark, data_dir)
        .filter(is_internal & col("path").startswith("/"))
        .select(
            substring_index(referring_path, "?", 1).alias("source"),
            substring_index("path", "?", 1).alias("target"),
        )
    )
    return page_rank(edges, PAGE_RANK_ITERATIONS, PAGE_RANK_DAMPING).toDF(
        "page", "score"
    )


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_requests(load(spark, data_dir, "access_log")).filter(is_valid_line())
