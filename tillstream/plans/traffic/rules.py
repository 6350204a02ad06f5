"""Shared settings and aggregate expressions for traffic metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import count, expr

from tillstream.functions.time import HOUR, MINUTE
from tillstream.operators.sliding import SlidingWindow

# Sliding visitor counts use a one-hour window with a five-minute slide.
VISITOR_WINDOW = SlidingWindow(size=HOUR, slide=5 * MINUTE)

# Inactivity longer than this ends a session.
SESSION_GAP = 30 * MINUTE

# A HyperLogLog sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_PRECISION = 14


def visit_count_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that count a session's events, views and purchases."""
    return {
        "events": count("*"),
        "views": expr("count_if(behavior = 'pv')"),
        "buys": expr("count_if(behavior = 'buy')"),
    }
