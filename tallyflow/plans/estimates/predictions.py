"""Forecasting, segmentation, churn prediction and recommendation jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.money import coalesce_zero
from tallyflow.functions.utc import TimeRange, utc_day
from tallyflow.models.categories import suggest_categories
from tallyflow.models.cross_sell import recommend
from tallyflow.models.forecast import forecast_daily
from tallyflow.models.lapse import TRAINING_PERIODS, predict_churn_risk
from tallyflow.models.segments import segment
from tallyflow.operators.customers import compute_rfm_metrics
from tallyflow.operators.masters import read_current_masters, select_dimension
from tallyflow.operators.rollup import net_sales
from tallyflow.schemas import ITEM, SALE, SALES_TYPES, UNKNOWN
from tallyflow.sources.landing import LandingZone
from tallyflow.sources.scratch import materialize


def daily_sales_forecast(
    spark: SparkSession, folder: str, start: str = "2024-11-01", days: int = 61
) -> DataFrame:
    """Forecast daily sales per location from `start`, with an 80% prediction interval and actuals."""
    sales = LandingZone(spark, folder).store(*SALES_TYPES)
    daily = materialize(
        sales.groupBy("location_code", utc_day().alias("day")).agg(
            net_sales().alias("actual")
        )
    )
    forecast = forecast_daily(
        daily, "location_code", "actual", date.fromisoformat(start), days
    )
    return forecast.join(daily, ["location_code", "day"], "left").select(
        "location_code",
        "day",
        coalesce_zero("actual").alias("actual"),
        "forecast",
        "lower_bound",
        "upper_bound",
    )


def customer_segments(spark: SparkSession, folder: str, segments: int = 5) -> DataFrame:
    """Segment customers by recency, invoice count and net sales (RFM). The highest segment spends the most."""
    rfm_metrics = compute_rfm_metrics(LandingZone(spark, folder).store())
    return segment(rfm_metrics, ["recency_days", "invoices", "net_sales"], segments)


def customer_lapse_risk(
    spark: SparkSession,
    folder: str,
    as_of: str = "2024-10-01",
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Return each customer's predicted churn risk and actual outcome for the quarter starting at `as_of`.

    Churn means no purchases in the quarter. The model is trained on the preceding `training_periods` quarters.
    """
    return predict_churn_risk(
        LandingZone(spark, folder).store(SALE),
        date.fromisoformat(as_of),
        training_periods=training_periods,
    )


def item_category_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a category for every item with a description, including items that are already categorised."""
    masters = read_current_masters(spark, LandingZone(spark, folder).masters(ITEM))
    all_items = select_dimension(
        masters, ITEM, item_no="code", item_name="label", category_code="category_code"
    )
    items = materialize(all_items.filter(F.col("item_name") != UNKNOWN))
    suggestions = suggest_categories(
        items.withColumn("code", F.nullif(F.col("category_code"), F.lit(UNKNOWN)))
    )
    return items.join(suggestions, "item_no", "left")


def cross_sell_suggestions(
    spark: SparkSession, folder: str, as_of: str = "2024-10-01", count: int = 10
) -> DataFrame:
    """Recommend the items each customer is most likely to buy, excluding those they bought before `as_of`."""
    return recommend(
        TimeRange(end=as_of).select(LandingZone(spark, folder).store(SALE)), count
    )
