"""Item reports: ABC classification, return rates, price-volume analysis, inventory and frequent itemsets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.money import cents, snap_to_zero, total, to_cents
from tallyflow.functions.utc import TimeRange, utc_day, utc_year
from tallyflow.operators.baskets import find_frequent_itemsets
from tallyflow.operators.ordering import SlicedWindow
from tallyflow.operators.rollup import net_sales
from tallyflow.operators.turnover import is_transaction_type
from tallyflow.schemas import (
    PURCHASE,
    PURCHASE_RETURN,
    PURCHASE_TYPES,
    SALE,
    SALE_RETURN,
    SALES_TYPES,
)
from tallyflow.sources.landing import LandingZone


def item_abc_classes(
    spark: SparkSession, folder: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank items with positive net sales: class A until `a_percent` of sales is covered, B until `b_percent`, then C."""
    items_df = (
        LandingZone(spark, folder)
        .store(*SALES_TYPES)
        .dropna(subset=["item_no"])
        .groupBy("item_no")
        .agg(to_cents(net_sales()).alias("own"))
        .filter(F.col("own") > 0)
    )
    window = SlicedWindow([], [F.desc("own"), "item_no"])
    sliced_df = window.cut(items_df)
    cumulative_df = window.sum_before(
        sliced_df, items_ahead=F.lit(1), ahead=F.col("own")
    )
    preceding_sales = F.col("ahead")
    total_sales = F.col("everything")
    abc_class = (
        F.when(preceding_sales * 100 < total_sales * a_percent, "A")
        .when(preceding_sales * 100 < total_sales * b_percent, "B")
        .otherwise("C")
    )
    return cumulative_df.withColumn(
        "everything", sliced_df.agg(F.sum("own")).scalar()
    ).select(
        "item_no",
        (F.col("own") / 100).alias("net_sales"),
        (F.col("items_ahead") + 1).alias("place"),
        ((preceding_sales + F.col("own")) / total_sales).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def item_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each item's customer and vendor return rates as shares of its sales and purchase amounts."""

    def sum_turnover(transaction_type: str) -> Column:
        amount_col = (
            "total_sales_turnover"
            if transaction_type in SALES_TYPES
            else "total_purchase_turnover"
        )
        return total(F.when(is_transaction_type(transaction_type), F.col(amount_col)))

    def compute_rate(numerator: str, denominator: str) -> Column:
        return F.when(F.col(denominator) > 0, F.try_divide(numerator, denominator))

    return (
        LandingZone(spark, folder)
        .store(*SALES_TYPES, *PURCHASE_TYPES)
        .dropna(subset=["item_no"])
        .groupBy("item_no")
        .agg(
            cents(sum_turnover(SALE)).alias("sold"),
            cents(-sum_turnover(SALE_RETURN)).alias("returned"),
            cents(sum_turnover(PURCHASE)).alias("bought"),
            cents(-sum_turnover(PURCHASE_RETURN)).alias("sent_back"),
        )
        .withColumns(
            {
                "customer_return_rate": compute_rate("returned", "sold"),
                "vendor_return_rate": compute_rate("sent_back", "bought"),
            }
        )
    )


def price_volume_effects(
    spark: SparkSession, folder: str, year: int = 2024
) -> DataFrame:
    """Decompose each item's year-over-year sales change into volume and price effects."""
    years = (year - 1, year)
    sales_df = (
        TimeRange.years(*years)
        .select(LandingZone(spark, folder).store(SALE))
        .dropna(subset=["item_no", "total_sales_turnover"])
        .filter(F.col("total_quantity") < 0)
    )
    measures = {
        "sales": F.col("total_sales_turnover"),
        "units": -F.col("total_quantity"),
    }
    yearly_totals = {
        f"{name}_{sales_year}": total(F.when(utc_year() == sales_year, value))
        for name, value in measures.items()
        for sales_year in years
    }
    status = (
        F.when(F.min(utc_year()) == year, "new")
        .when(F.max(utc_year()) < year, "lost")
        .otherwise("kept")
    )
    items_df = sales_df.groupBy("item_no").agg(
        status.alias("status"),
        *[yearly_totals[name].alias(name) for name in yearly_totals],
    )

    prior_sales, current_sales, prior_units, current_units = (
        F.col(name) for name in yearly_totals
    )
    prior_price = F.try_divide(prior_sales, prior_units)
    current_price = F.try_divide(current_sales, current_units)
    is_retained = F.col("status") == "kept"
    volume_effect = F.when(
        is_retained, (current_units - prior_units) * prior_price
    ).otherwise(current_sales - prior_sales)
    price_effect = F.when(
        is_retained, (current_price - prior_price) * current_units
    ).otherwise(0.0)
    return items_df.withColumns(
        {
            "volume_effect": snap_to_zero(volume_effect),
            "price_effect": snap_to_zero(price_effect),
        }
    )


def stock_movement_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily inbound quantity, outbound quantity and running balance per item and location.

    Rows are aggregated by day first, so even a high-volume item has only one row per day in the window.
    """
    window = Window.partitionBy("item_no", "location_code").orderBy("day")
    return _daily_movements(LandingZone(spark, folder).store()).withColumns(
        {
            "balance": snap_to_zero(
                F.sum(F.col("quantity_in") - F.col("quantity_out")).over(window)
            ),
            "idle_days": F.datediff("day", F.lag("day").over(window)),
        }
    )


def stock_aging(
    spark: SparkSession, folder: str, as_of: str = "2025-01-01", stale_days: int = 180
) -> DataFrame:
    """Compute inventory age and stale quantity per item and location on the `as_of` date.

    Assumes first in, first out (FIFO), so on-hand stock is attributed to the latest receipts.
    """
    received = F.col("quantity_in")
    window = Window.partitionBy("item_no", "location_code")
    on_hand = F.sum(received - F.col("quantity_out")).over(window)
    received_later = F.sum(received).over(window.orderBy(F.desc("day"))) - received
    remaining_qty = F.col("left")
    age_days = F.datediff(F.lit(date.fromisoformat(as_of)), "day")
    return (
        _daily_movements(
            TimeRange(end=as_of).select(LandingZone(spark, folder).store())
        )
        .withColumn("left", snap_to_zero(F.least(received, on_hand - received_later)))
        .filter(remaining_qty > 0)
        .groupBy("item_no", "location_code")
        .agg(
            F.sum(remaining_qty).alias("on_hand"),
            F.min("day").alias("oldest_receipt"),
            (F.sum(remaining_qty * age_days) / F.sum(remaining_qty)).alias(
                "mean_age_days"
            ),
            total(F.when(age_days > stale_days, remaining_qty)).alias("stale_quantity"),
        )
    )


def frequent_item_sets(
    spark: SparkSession, folder: str, min_baskets: int = 10, one_in: int = 10_000
) -> DataFrame:
    """Find itemsets that appear on at least `min_baskets` invoices and have a support of at least 1 / `one_in`."""
    basket_items_df = (
        LandingZone(spark, folder)
        .store(SALE)
        .select("document_no", "item_no")
        .toDF("basket", "item")
    )
    return find_frequent_itemsets(basket_items_df, min_baskets, one_in)


def _daily_movements(store_df: DataFrame) -> DataFrame:
    quantity = F.col("total_quantity")
    return (
        store_df.dropna(subset=["item_no", "total_quantity"])
        .groupBy("item_no", "location_code", utc_day().alias("day"))
        .agg(
            total(F.when(quantity > 0, quantity)).alias("quantity_in"),
            total(F.when(quantity < 0, -quantity)).alias("quantity_out"),
        )
    )
