"""Market basket analysis."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.sources.scratch import materialize

# Membership of the longest baskets is stored as one bigint bitmask per item.
_MAX_LONG_BASKETS = 62


def find_frequent_itemsets(
    lines: DataFrame, min_baskets: int, one_in: int
) -> DataFrame:
    """Return frequent itemsets of size two or more, with support and lift, from (`basket`, `item`) rows.

    Infrequent items cannot belong to a frequent itemset, so they are pruned before baskets are built.
    This caps a basket at `one_in` times the mean basket length, however many lines its document has.
    The longest baskets, too few to reach minimum support on their own, are excluded from candidate
    generation and only add to the support of candidates from other baskets.
    """
    basket_items = materialize(lines.select("basket", "item").dropna().distinct())
    basket_count = basket_items.agg(F.count_distinct("basket")).first()[0]
    min_count = max(min_baskets, -(-basket_count // one_in), 1)
    basket_sizes = (
        basket_items.groupBy("basket").count().orderBy(F.desc("count"), "basket")
    )
    longest_baskets = [
        row.basket for row in basket_sizes.take(min(min_count - 1, _MAX_LONG_BASKETS))
    ]
    basket_bit = F.coalesce(
        *[
            F.when(F.col("basket") == basket, 1 << n)
            for n, basket in enumerate(longest_baskets)
        ],
        F.lit(0),
    )
    item_counts = basket_items.groupBy("item").agg(
        F.count("*").alias("item_baskets"), F.sum(basket_bit).alias("in_longest")
    )
    frequent_items = materialize(item_counts.filter(F.col("item_baskets") >= min_count))
    item_list = F.collect_list(F.struct(F.col("item").alias("name"), "in_longest"))
    baskets = (
        basket_items.filter(basket_bit == 0)
        .join(frequent_items, "item")
        .groupBy("basket")
        .agg(item_list.alias("items"))
    )
    itemsets = _mine_itemsets(baskets, min_count)
    support = F.col("baskets") / basket_count
    return (
        itemsets.withColumn("item", F.explode("item_set"))
        .join(frequent_items, "item")
        .groupBy(*itemsets.columns)
        .agg(
            support.alias("support"),
            (support / F.product(F.col("item_baskets") / basket_count)).alias("lift"),
        )
    )


def _mine_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return every `item_set` of two or more items that occurs in at least `min_count` baskets.

    Each iteration extends itemsets by one item, in ascending item order. A row holds a frequent prefix and the
    remaining `items` of a basket that are frequent extensions of it, so a basket is only matched against its own
    subsets. Duplicate rows collapse into one weighted row, and partial aggregation keeps hot items from causing skew.
    """
    prefixes = baskets.select(
        F.slice("items", 1, 0).alias("item_set"), "items", F.lit(1).alias("weight")
    )
    extended_itemset = F.array_append("item_set", F.col("item"))
    weight = F.sum("weight").alias("weight")
    levels = []
    long_basket_mask = F.aggregate(
        "item_set",
        F.col("item.in_longest"),
        lambda acc, item: acc.bitwiseAND(item.in_longest),
    )
    while True:
        deduplicated = (
            prefixes.filter(F.size("items") >= 2)
            .groupBy("item_set", F.sort_array("items").alias("items"))
            .agg(weight)
        )
        projections = materialize(
            deduplicated.select("*", F.posexplode("items").alias("place", "item"))
            .filter(F.col("place") < F.size("items") - 1)
            .groupBy(
                extended_itemset.alias("item_set"),
                F.slice("items", F.col("place") + 2, F.size("items")).alias("items"),
            )
            .agg(weight)
            .withColumn("projection", F.monotonically_increasing_id())
        )
        if levels and projections.isEmpty():
            break
        candidates = projections.select(
            "projection", "item_set", "weight", F.explode("items").alias("item")
        )
        support_counts = candidates.groupBy("item_set", "item").agg(
            (F.sum("weight") + F.bit_count(long_basket_mask)).alias("baskets")
        )
        levels.append(materialize(support_counts.filter(F.col("baskets") >= min_count)))
        frequent = candidates.join(levels[-1], ["item_set", "item"], "left_semi")
        prefixes = frequent.groupBy("projection", "item_set", "weight").agg(
            F.collect_list("item").alias("items")
        )
    return reduce(DataFrame.union, levels).select(
        extended_itemset["name"].alias("item_set"),
        F.size(extended_itemset).alias("set_size"),
        "baskets",
    )
