"""Vendor reports: spend concentration and purchase price comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.money import to_cents
from tallyflow.functions.utc import utc_year
from tallyflow.operators.joins import with_group_totals
from tallyflow.operators.rollup import net_purchases
from tallyflow.schemas import CATEGORY, PURCHASE, PURCHASE_TYPES
from tallyflow.sources.landing import LandingZone


def vendor_spend_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute vendor spend concentration per category and year.

    `concentration` is the Herfindahl index: the sum of the vendors' squared shares.
    """
    spend = F.col("spend")
    return (
        LandingZone(spark, folder)
        .store(*PURCHASE_TYPES)
        .dropna(subset=["vendor_no"])
        .groupBy(utc_year().alias("year"), CATEGORY, "vendor_no")
        .agg(to_cents(net_purchases()).alias("spend"))
        .filter(spend > 0)
        .groupBy("year", CATEGORY)
        .agg(
            F.count("*").alias("vendor_count"),
            (F.sum(spend) / 100).alias("total_spend"),
            F.min_by("vendor_no", F.struct(-spend, "vendor_no")).alias("top_vendor_no"),
            (F.max(spend) / F.sum(spend)).alias("top_share"),
            (F.sum(spend * spend) / (F.sum(spend) * F.sum(spend))).alias(
                "concentration"
            ),
        )
    )


def purchase_price_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each vendor's yearly unit price with the item's weighted average and lowest price, for multi-vendor items."""
    vendor_prices_df = (
        LandingZone(spark, folder)
        .store(PURCHASE)
        .dropna(subset=["item_no", "vendor_no"])
        .filter((F.col("total_purchase_turnover") > 0) & (F.col("total_quantity") > 0))
        .groupBy(utc_year().alias("year"), "item_no", "vendor_no")
        .agg(
            F.sum("total_purchase_turnover").alias("spend"),
            F.sum("total_quantity").alias("quantity"),
        )
        .withColumn("unit_price", F.col("spend") / F.col("quantity"))
    )
    comparison_df = with_group_totals(
        vendor_prices_df,
        ["year", "item_no"],
        F.count("*").alias("vendors"),
        (F.sum("spend") / F.sum("quantity")).alias("item_price"),
        F.min("unit_price").alias("best_price"),
    )
    multi_vendor_df = comparison_df.filter(F.col("vendors") >= 2).drop("vendors")
    return multi_vendor_df.withColumn(
        "price_index", F.try_divide("unit_price", "item_price")
    )
