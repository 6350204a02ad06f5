"""Shopper behaviour types and the event patterns matched per user and item."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if

from tillstream.functions.time import MINUTE
from tillstream.operators.patterns import Pattern

BEHAVIOR_COUNTS = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}

USER_ITEM_KEY = ("user_id", "item_id")

VIEW_THEN_BUY = Pattern(
    USER_ITEM_KEY,
    "behavior = 'pv'",
    "behavior = 'buy'",
    within=15 * MINUTE,
    strict=True,
)
CART_THEN_BUY = Pattern(
    USER_ITEM_KEY,
    "behavior = 'cart'",
    "behavior = 'buy'",
    within=15 * MINUTE,
    strict=False,
)


def behavior_counts() -> list[Column]:
    """Return aggregate expressions that count the events of each behaviour type."""
    behavior = col("behavior")
    return [
        count_if(behavior == label).alias(name)
        for name, label in BEHAVIOR_COUNTS.items()
    ]
