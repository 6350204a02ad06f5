"""Utilities for merging byte ranges and removing them from documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    sort_array,
    substring,
    transform,
    when,
    zip_with,
)

from tillstream.llm.documents import DOC_KEY_COLUMNS, text_bytes, wrap_documents

SPAN_SCHEMA = "doc_id bigint, version bigint, start bigint, end bigint"


def with_removed_ranges(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add or replace the `removed` column with the union of each document's byte ranges in `spans`.

    The column is a sorted array of merged (start, end) ranges, where end is exclusive.
    """
    return with_ranges(docs, removed=spans)


def with_ranges(docs: DataFrame, **spans: DataFrame) -> DataFrame:
    """Like `with_removed_ranges`, but add one column per keyword. Texts are shuffled only once."""
    joined = wrap_documents(docs.drop(*spans))
    for name, ranges in spans.items():
        joined = joined.join(_merge_spans(ranges, name), DOC_KEY_COLUMNS, "left")
    return joined.select(
        "doc.*", *[coalesce(name, array()).alias(name) for name in spans]
    )


def _merge_spans(spans: DataFrame, output_column: str) -> DataFrame:
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_range_start = col("start") > coalesce("reach", lit(-1))

    def collect_at_range_starts(name: str) -> Column:
        return sort_array(collect_list(when(is_range_start, col(name))))

    return (
        spans.withColumn("reach", prev_max_end)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            collect_at_range_starts("start").alias("start"),
            array_append(collect_at_range_starts("reach"), F.max("end")).alias("end"),
        )
        .select(*DOC_KEY_COLUMNS, arrays_zip("start", "end").alias(output_column))
    )


def remaining_bytes() -> Column:
    """Return the bytes of `text` outside its `removed` ranges."""
    return bind_once(text_bytes(), _concat_remaining_bytes)


def bind_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Return `expression(value)`, evaluating `value` once rather than once per array element."""
    return transform(array(value), expression)[0]


def byte_range(data: Column, start: Column, end: Column) -> Column:
    """Return the bytes of `data` in the zero-based range [`start`, `end`)."""
    return substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def _concat_remaining_bytes(data: Column) -> Column:
    segments = zip_with(
        concat(array(lit(0)), col("removed.end")),
        concat(col("removed.start"), array(length(data))),
        lambda start, end: byte_range(data, start, end).cast("string"),
    )
    # array_join requires strings. The casts preserve the bytes, even for a split UTF-8 character.
    return array_join(segments, "").cast("binary")
