"""Cross-sell recommendations based on each customer's category affinity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.labels import coalesce_unknown
from tallyflow.operators.ordering import SlicedWindow, top_n_per_group
from tallyflow.schemas import CATEGORY, TIME, UNKNOWN
from tallyflow.session import get_shuffle_partitions
from tallyflow.sources.scratch import materialize

# Pseudo-count, in purchases, that smooths a customer's category affinity toward the global average.
SMOOTHING = 5.0

_ALL_ITEMS = "all"
_RANK_BLOCK = 10_000


def recommend(purchases: DataFrame, top_n: int) -> DataFrame:
    """Return each customer's `top_n` items among those bought only by others, with `place` and `score`.

    The score is the probability that the item is the customer's next new purchase: their affinity for
    its category times the item's share of buyers within that category.

    To avoid a cross join of customers and items, items are ranked by popularity, both per category
    and globally. The `shelf` column identifies the ranking. If a customer has bought k items from a
    ranking, its best unpurchased items are among the first `top_n` + k, so limiting candidates to that
    depth in each of the customer's rankings still gives the exact result.
    """
    known_category = F.when(F.col(CATEGORY) != UNKNOWN, F.struct(TIME, CATEGORY))
    customer_items = materialize(
        purchases.dropna(subset=["customer_no", "item_no"])
        .groupBy("customer_no", "item_no")
        .agg(F.max(known_category).alias("filed"))
    )
    rankings = _build_item_rankings(customer_items)
    purchase_counts = (
        customer_items.join(rankings, "item_no")
        .groupBy("customer_no", "shelf")
        .agg(F.count("*").alias("items"))
    )

    # Generate ranks in blocks to avoid building one huge array for a high-volume customer.
    max_rank = F.col("items") + top_n - 1
    blocks = purchase_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(0), max_rank, F.lit(_RANK_BLOCK)))
    )
    candidate_ranks = blocks.withColumn(
        "rank",
        F.explode(
            F.sequence("first", F.least(F.col("first") + _RANK_BLOCK - 1, max_rank))
        ),
    )
    candidates = lookup_ranked_items(candidate_ranks, rankings, top_n)
    affinity = F.when(F.col("shelf") == _ALL_ITEMS, 0).otherwise(
        F.col("items") * F.col("shelf_share")
    )
    scored = (
        candidates.groupBy("customer_no", "item_no")
        .agg(F.max(affinity + SMOOTHING * F.col("range_share")).alias("weight"))
        .join(customer_items, ["customer_no", "item_no"], "left_anti")
    )
    top_items = top_n_per_group(
        scored, ["customer_no"], [F.desc("weight"), F.col("item_no")], top_n
    )
    return top_items.join(
        customer_items.groupBy("customer_no").count(), "customer_no"
    ).select(
        "customer_no",
        "place",
        "item_no",
        (F.col("weight") / (F.col("count") + SMOOTHING)).alias("score"),
    )


def lookup_ranked_items(
    candidate_ranks: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Look up the item at each of a customer's candidate ranks using a salted join.

    The join key is skewed: every customer needs the first `top_n` ranks, and progressively fewer need later ones.
    Each item is therefore replicated in inverse proportion to its rank, and customers are hashed across the replicas.
    """
    num_partitions = get_shuffle_partitions(candidate_ranks.sparkSession)
    num_salts = F.ceil(
        num_partitions * top_n / F.greatest(F.col("rank"), F.lit(max(top_n, 1)))
    )
    salted_rankings = rankings.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return candidate_ranks.withColumn(
        "copy", F.pmod(F.xxhash64("customer_no"), num_salts)
    ).join(salted_rankings, ["shelf", "rank", "copy"])


def _build_item_rankings(customer_items: DataFrame) -> DataFrame:
    """Rank items by popularity per category and globally, returning a zero-based `rank` and buyer shares."""
    category_key = F.concat(
        F.lit("category "), coalesce_unknown(F.col("filed")[CATEGORY])
    )
    items = customer_items.groupBy("item_no").agg(
        F.count("*").alias("buyers"), F.max("filed").alias("filed")
    )
    window = SlicedWindow(["shelf"], [F.desc("buyers"), "item_no"])
    sliced_items = window.cut(
        items.select(
            "item_no",
            "buyers",
            F.explode(F.array(F.lit(_ALL_ITEMS), category_key)).alias("shelf"),
        )
    )
    buyer_totals = sliced_items.groupBy("shelf").agg(
        F.sum("buyers").alias("shelf_buyers")
    )
    return materialize(
        window.sum_before(sliced_items, rank=F.lit(1))
        .join(materialize(buyer_totals), "shelf")
        .select(
            "shelf",
            "rank",
            "item_no",
            (F.col("buyers") / F.col("shelf_buyers")).alias("shelf_share"),
            (F.col("buyers") / max(customer_items.count(), 1)).alias("range_share"),
        )
    )
