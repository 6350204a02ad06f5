"""Streaming detection of abandoned carts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from tillstream.functions.time import saturating_add
from tillstream.operators.ordered import EVENT_ORDER
from tillstream.operators.patterns import Pattern
from tillstream.plans.shoppers.rules import CART_THEN_BUY
from tillstream.sources.tables import LOG_FIELDS, table_path
from tillstream.streaming.inputs import log_stream
from tillstream.streaming.job import Job
from tillstream.streaming.options import RunOptions
from tillstream.streaming.patterns import pattern_view
from tillstream.workspace import new_scratch_path


def watch_carts(
    spark: SparkSession,
    source: str,
    output: str,
    pattern: Pattern = CART_THEN_BUY,
    options: RunOptions | None = None,
) -> DataFrame:
    """Report whether each item added to a cart is purchased within 15 minutes.

    Purchases are written to the `bought` table immediately, and other carts to `abandoned` on
    timeout. Pass a different `pattern` to change the key, steps, contiguity or time limit.

    `source` is the path to the `user_behavior` table.
    """
    job = Job(spark, "carts", output, options)
    results = job.results(
        {"bought": "buy_time IS NOT NULL", "abandoned": "buy_time IS NULL"},
        key=["cart_seq"],
        time="cart_time",
        due=when(isnull("buy_time"), saturating_add("cart_time", pattern.within)),
    )

    def to_cart_outcomes(attempts: DataFrame) -> DataFrame:
        return attempts.selectExpr(
            *pattern.keys,
            "first_seq AS cart_seq",
            "first_time AS cart_time",
            "IF(then_time IS NULL, 'timeout', 'bought') AS status",
            "then_time AS buy_time",
        )

    required_cols = [*pattern.keys, *EVENT_ORDER]
    optional_cols = [
        name for name in LOG_FIELDS["user_behavior"] if name not in required_cols
    ]
    events = log_stream(job, source, "user_behavior", required_cols, optional_cols)
    view = pattern_view(job, "events", pattern, results, to_cart_outcomes)
    job.each_batch("user_behavior", events, view, cache=False)
    job.run()
    return results.read()


def cart_abandonment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `watch_carts` on the behaviour log and return the purchased and abandoned carts."""
    return watch_carts(
        spark, table_path(data_dir, "user_behavior"), new_scratch_path(spark, "carts")
    )
