"""Exact top-N item co-occurrence across baskets, robust to very large baskets.

Self-joining a basket of k items produces k * k pairs, which is infeasible for outliers such as a
crawler's basket. The largest ("giant") baskets are therefore excluded from the self-join. Instead,
each item gets a `mask`, the sorted list of giant baskets that contain it, and the intersection of
two masks gives the giant baskets those items share. Items with the same mask tie on that count, so
only the few with the smallest ids need to be considered as candidates.

The n-th largest basket is giant if it has more than n items. This bounds the mask length by the
square root of the row count, regardless of the number of heavy buyers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, expr, sort_array

from tillstream.operators.joins import null_safe_join
from tillstream.operators.ordered import order_rows, count_before
from tillstream.operators.ranking import top_n_per_group
from tillstream.workspace import materialize, materialize_with_metric

# Baskets up to this size are cheap to self-join.
BLOCK_ITEMS = 64

SHARED_LARGE_BASKETS_SQL = "array_size(array_intersect(mask, other_mask))"


def top_cooccurring_items(contents: DataFrame, size: int) -> DataFrame:
    """Return the top `size` co-occurring items for each `item`, ranked by shared basket count.

    `contents` must have integer columns `basket` and `item`. The result has columns `item`, `rank`,
    `other` and `shared`. Ties are broken by ascending `other`.
    """
    contents = materialize(contents.select("basket", "item").distinct(), "baskets")
    large = contents.groupBy("basket").count().filter(col("count") > BLOCK_ITEMS)
    large, num_large = materialize_with_metric(large, "large-baskets", count("*"))
    if num_large:
        by_size = order_rows(
            large.withColumn("fewer", -col("count")), [], ["fewer", "basket"]
        )
        giant_baskets = by_size.add(giant=count_before()).rows.filter(
            "count > giant + 1"
        )
        giant_baskets = materialize(
            giant_baskets.select("basket", "giant"), "giant-baskets"
        )
        mask = sort_array(collect_list("giant")).alias("mask")
        masks = materialize(
            contents.join(giant_baskets, "basket").groupBy("item").agg(mask), "masks"
        )
        pair_counts = _count_pairs(
            contents.join(giant_baskets, "basket", "anti"), large
        )
        candidates = _add_large_basket_counts(pair_counts, masks, size)
    else:
        candidates = _count_pairs(contents, large)
    ranked = top_n_per_group(candidates, ["item"], [desc("shared"), "other"], size)
    return ranked.select("item", "rank", "other", "shared")


def _count_pairs(contents: DataFrame, large: DataFrame) -> DataFrame:
    """Count shared baskets per item pair, salting large baskets to spread them across tasks."""
    num_blocks = expr(f"coalesce(ceil(count / {BLOCK_ITEMS}), 1)")
    with_blocks = null_safe_join(contents, large, ["basket"], "left").withColumn(
        "blocks", num_blocks
    )
    replicated = with_blocks.selectExpr(
        "basket", "item", "explode(sequence(0, blocks - 1)) AS block"
    )
    salted = with_blocks.selectExpr(
        "basket", "item AS other", "pmod(xxhash64(item), blocks) AS block"
    )
    pairs = replicated.join(salted, ["basket", "block"]).filter("item <> other")
    return pairs.groupBy("item", "other").agg(count("*").alias("shared"))


def _add_large_basket_counts(
    pair_counts: DataFrame, masks: DataFrame, size: int
) -> DataFrame:
    """Add giant basket counts to `pair_counts`, plus the top pairs found only in giant baskets."""
    # Take `size + 1` because an item may appear among the top items for its own mask.
    mask_candidates = null_safe_join(
        masks, _top_items_per_mask(masks, size + 1), ["mask"]
    )
    return (
        mask_candidates.filter("item <> other")
        .selectExpr("item", "other", "0 AS shared")
        .unionByName(pair_counts)
        .groupBy("item", "other")
        .agg(F.sum("shared").alias("shared"))
        .join(masks, "item", "left")
        .join(masks.toDF("other", "other_mask"), "other", "left")
        .selectExpr(
            "item",
            "other",
            f"shared + coalesce({SHARED_LARGE_BASKETS_SQL}, 0) AS shared",
        )
    )


def _top_items_per_mask(masks: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` items that share the most giant baskets with each distinct mask.

    A top item either has one of the smallest ids in some giant basket, or shares at least two giant
    baskets and can be found through one that is not its largest. The largest basket overall
    therefore contributes only `limit` candidates.
    """
    first_items = top_n_per_group(masks, ["mask"], ["item"], limit)
    members = first_items.selectExpr(
        "item AS other", "mask AS other_mask", "explode(mask) AS giant"
    )
    candidates = top_n_per_group(members, ["giant"], ["other"], limit).drop("rank")
    candidates = candidates.unionByName(members.filter("giant > other_mask[0]")).select(
        "giant", "other"
    )
    # Represent each mask by its first item so that pairs contain only integers, not arrays.
    representatives = first_items.filter("rank = 1").selectExpr(
        "item", "explode(mask) AS giant"
    )
    pairs = representatives.join(candidates, "giant").drop("giant").distinct()
    pairs = pairs.join(masks, "item").join(masks.toDF("other", "other_mask"), "other")
    return top_n_per_group(
        pairs, ["item"], [expr(SHARED_LARGE_BASKETS_SQL).desc(), "other"], limit
    ).drop("item")
