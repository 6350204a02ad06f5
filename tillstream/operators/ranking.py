"""Top-N per group and plain-text ranking reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    lit,
    sort_array,
    struct,
)

from tillstream.functions.time import format_utc

REPORT_SEPARATOR = "=" * 48


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_cols: Sequence[Column | str],
    size: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `size` rows of each group, with a 1-based row number in `rank_col`.

    For sizes up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), each task applies the
    limit before the shuffle, so a skewed group is never sent to a single task in full.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= size)


def format_ranking_reports(
    rankings: DataFrame, entity_col: str, metric_col: str
) -> DataFrame:
    """Format one `report` per `window_end`: a timestamp header, a line such as
    `NO.1: item=7 views=31` for each rank, and a separator."""
    line = format_string(
        f"NO.%d: {entity_col.removesuffix('_id')}=%s {metric_col}=%d",
        "rank",
        entity_col,
        metric_col,
    )
    lines = sort_array(collect_list(struct("rank", line.alias("line"))))["line"]
    header = concat(lit("Time: "), format_utc("window_end"))
    return rankings.groupBy("window_end").agg(
        concat_ws("\n", header, lines, lit(REPORT_SEPARATOR)).alias("report")
    )
