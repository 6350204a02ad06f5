"""Approximate percentiles using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, count, inline, lit, percentile_approx

from tillstream.session import coalesce_partitions

# The relative rank error of a percentile is at most 1 / ACCURACY.
ACCURACY = 10_000


def percentile_rows(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Sequence[int],
    count_as: str,
) -> DataFrame:
    """Return one row per group and `percentile`, with the group size and the approximate value."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        coalesce_partitions(df)
        .groupBy(group_col)
        .agg(
            count("*").alias(count_as),
            lit(list(percentiles)).alias("percentile"),
            percentile_approx(value_col, fractions, ACCURACY).alias(value_col),
        )
    )
    exploded = summaries.select(
        group_col, count_as, inline(arrays_zip("percentile", value_col))
    )
    return exploded.select(group_col, "percentile", count_as, value_col)
