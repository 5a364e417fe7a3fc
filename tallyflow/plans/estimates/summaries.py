"""Fast approximate dashboard metrics computed from bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.utc import (
    TimeRange,
    period_start,
    explode_periods,
    utc_day,
    utc_year,
)
from tallyflow.operators import sketches
from tallyflow.operators.events import timed_events
from tallyflow.operators.ordering import top_n_per_group
from tallyflow.operators.rollup import transactions
from tallyflow.operators.turnover import is_transaction_type
from tallyflow.schemas import CATEGORY, PURCHASE_TYPES, SALE, SALES_TYPES
from tallyflow.sources.landing import LandingZone
from tallyflow.sources.scratch import new_scratch_path
from tallyflow.sources.versioned import publish_table

FRACTIONS = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def approx_distinct_customers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct customer and document counts per location, by month and by year.

    Sketches are persisted per month and location, then merged into yearly counts without rescanning the store.
    """
    monthly_sketches = (
        LandingZone(spark, folder)
        .store(*SALES_TYPES)
        .groupBy(period_start("month").alias("month"), "location_code")
        .agg(
            sketches.distinct_sketch(F.col("customer_no")).alias("customers"),
            sketches.distinct_sketch(F.col("document_no")).alias("documents"),
            transactions().alias("transactions"),
        )
    )
    return (
        publish_table(monthly_sketches, output or new_scratch_path(spark, "sketches"))
        .select("*", explode_periods("month", ["month", "year"]))
        .groupBy("grain", "period_start", "location_code")
        .agg(
            sketches.merged_distinct_count("customers").alias("customers"),
            sketches.merged_distinct_count("documents").alias("documents"),
            F.sum("transactions").alias("transactions"),
        )
    )


def approx_customer_overlap(
    spark: SparkSession, folder: str, year: int = 2024
) -> DataFrame:
    """Estimate how many customers each category retained, lost and gained since the previous year."""
    sales = TimeRange.years(year - 1, year).select(
        LandingZone(spark, folder).store(SALE)
    )
    customer_sketches = (
        sales.dropna(subset=["customer_no"])
        .groupBy(CATEGORY)
        .agg(
            sketches.set_sketch(F.when(utc_year() < year, F.col("customer_no"))).alias(
                "earlier"
            ),
            sketches.set_sketch(F.when(utc_year() == year, F.col("customer_no"))).alias(
                "later"
            ),
        )
    )
    sizes = customer_sketches.select(
        CATEGORY, *sketches.estimate_overlap_sizes(F.col("earlier"), F.col("later"))
    )
    return sizes.toDF(CATEGORY, "either_year", "kept", "lost", "gained")


def approx_sale_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of sale line amounts per month and item category."""
    sales = timed_events(LandingZone(spark, folder).feed.read(spark)).filter(
        is_transaction_type(SALE)
    )
    with_month = sales.withColumn("month", period_start("month"))
    return sketches.quantiles(
        with_month, ["month", CATEGORY], "sales_turnover", FRACTIONS
    )


def approx_quantile_trend(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    grains: Sequence[str] = ("week", "month", "year"),
) -> DataFrame:
    """Estimate quantiles of sale line amounts per location at each grain by merging persisted daily sketches."""
    daily_sketches = (
        timed_events(LandingZone(spark, folder).feed.read(spark))
        .filter(is_transaction_type(SALE) & F.col("sales_turnover").isNotNull())
        .groupBy(utc_day().alias("day"), "location_code")
        .agg(sketches.quantile_sketch(F.col("sales_turnover")).alias("amounts"))
    )
    return (
        publish_table(daily_sketches, output or new_scratch_path(spark, "sketches"))
        .select("*", explode_periods("day", grains))
        .groupBy("grain", "period_start", "location_code")
        .agg(*sketches.merged_quantiles("amounts", FRACTIONS))
    )


def adaptive_amount_histogram(
    spark: SparkSession, folder: str, bins: int = 50
) -> DataFrame:
    """Build an equal-depth histogram of line amounts for each transaction type."""
    amount = F.when(is_transaction_type(*SALES_TYPES), F.col("sales_turnover")).when(
        is_transaction_type(*PURCHASE_TYPES), F.col("purchase_turnover")
    )
    events = timed_events(LandingZone(spark, folder).feed.read(spark)).withColumn(
        "amount", amount
    )
    return sketches.equal_depth_histogram(events, ["transaction_type"], "amount", bins)


def approx_top_items(spark: SparkSession, folder: str, count: int = 20) -> DataFrame:
    """Return the `count` most frequently sold items per year.

    Store rows are weighted, which Spark's frequent-items sketch does not support. Instead, each task
    sums counts and keeps its top N before the results are merged, so the output is exact.
    """
    item_counts = (
        LandingZone(spark, folder)
        .store(SALE)
        .dropna(subset=["item_no"])
        .groupBy(utc_year().alias("year"), "item_no")
        .agg(transactions().alias("transactions"))
    )
    top_items = top_n_per_group(
        item_counts, ["year"], [F.desc("transactions"), F.col("item_no")], count
    )
    return top_items.select("year", "place", "item_no", "transactions")
