"""Customer reports: RFM scores and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.operators.customers import compute_rfm_metrics, add_quantile_scores
from tallyflow.operators.rollup import aggregate_to_grain, net_sales
from tallyflow.schemas import SALE
from tallyflow.sources.landing import LandingZone


def customer_rfm_scores(spark: SparkSession, folder: str, levels: int = 5) -> DataFrame:
    """Score each customer from 1 to `levels` on recency, frequency and monetary value (RFM)."""
    score_inputs = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("invoices"),
        "value_score": F.col("net_sales"),
    }
    return add_quantile_scores(
        compute_rfm_metrics(LandingZone(spark, folder).store()), score_inputs, levels
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    sales_df = LandingZone(spark, folder).store(SALE).dropna(subset=["customer_no"])
    activity_df = (
        aggregate_to_grain(sales_df, "month", ["customer_no"])
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_no"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"), net_sales().alias("sales"))
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohorts_df = activity_df.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    retention = F.col("active_customers") / F.col("cohort_size")
    return cohorts_df.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        retention.alias("retention"),
        "sales",
    )
