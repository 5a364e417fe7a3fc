"""Sales reports: time series, alerts, salesperson rankings, returns and gross margin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.labels import coalesce_unknown
from tallyflow.functions.money import cents, snap_to_zero, ratio, total, to_cents
from tallyflow.functions.utc import period_start, utc_day
from tallyflow.operators.changes import get_keyed_changes, latest_per_key
from tallyflow.operators.charts import fill_calendar, lag_months
from tallyflow.operators.masters import read_current_masters, build_item_hierarchy
from tallyflow.operators.ordering import as_of_join
from tallyflow.operators.rollup import net_sales
from tallyflow.operators.turnover import classify_entries, is_transaction_type
from tallyflow.schemas import (
    ITEM,
    ITEM_CATEGORY,
    LEDGER,
    POSITION,
    SALE,
    SALE_RETURN,
    SALES_TYPES,
    TIME,
)
from tallyflow.sources.landing import LandingZone


def rolling_and_ytd_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily net sales per location with a 28-day rolling mean and a year-to-date total."""
    location_window = Window.partitionBy("location_code").orderBy("day")
    ytd_window = Window.partitionBy("location_code", F.year("day")).orderBy("day")
    rolling_mean = F.when(
        F.col("day_no") >= 27,
        snap_to_zero(F.sum("net_sales").over(location_window.rowsBetween(-27, 0))) / 28,
    )
    return _daily_sales(LandingZone(spark, folder)).select(
        "location_code",
        "day",
        "net_sales",
        rolling_mean.alias("mean_28_days"),
        snap_to_zero(F.sum("net_sales").over(ytd_window)).alias("year_to_date"),
    )


def daily_sales_alerts(
    spark: SparkSession,
    folder: str,
    weeks: int = 8,
    spike_factor: int = 3,
    drop_factor: int = 10,
) -> DataFrame:
    """Detect spikes and drops in each location's daily sales.

    The baseline is the mean for the same weekday over the previous `weeks` weeks. A spike is more
    than `spike_factor` times the baseline; a drop is less than the baseline divided by `drop_factor`.
    Amounts are compared in whole cents, so a day exactly on a threshold never triggers an alert.
    """
    weekday_window = Window.partitionBy("location_code", F.weekday("day")).orderBy(
        "day"
    )
    daily = (
        _daily_sales(LandingZone(spark, folder))
        .withColumn("today", to_cents(F.col("net_sales")))
        .withColumn(
            "earlier", F.sum("today").over(weekday_window.rowsBetween(-weeks, -1))
        )
    )
    scaled_sales = F.col("today") * weeks
    prior_total = F.col("earlier")
    alert = F.when(scaled_sales > prior_total * spike_factor, "spike").when(
        scaled_sales * drop_factor < prior_total, "drop"
    )
    return daily.filter(
        (F.col("day_no") >= 7 * weeks) & (prior_total > 0) & alert.isNotNull()
    ).select(
        "location_code",
        "day",
        alert.alias("alert"),
        (F.col("today") / 100).alias("net_sales"),
        (prior_total / (100 * weeks)).alias("baseline"),
        ratio(scaled_sales, prior_total).alias("ratio"),
    )


def salesperson_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank salespeople by monthly net sales, with their latest name and previous month's rank."""
    monthly = (
        LandingZone(spark, folder)
        .store(*SALES_TYPES)
        .dropna(subset=["salesperson_code"])
        .groupBy(
            period_start("month").alias("month"),
            "salesperson_code",
            "salesperson_name",
            "customer_no",
        )
        .agg(F.sum("total_sales_turnover").alias("sales"), F.max(TIME).alias("latest"))
        .groupBy("month", "salesperson_code")
        .agg(
            F.max(F.struct("latest", "salesperson_name"))["salesperson_name"].alias(
                "salesperson_name"
            ),
            cents(total("sales")).alias("net_sales"),
            F.count_distinct("customer_no").alias("customers"),
        )
    )
    ranked = monthly.withColumn(
        "place", F.rank().over(Window.partitionBy("month").orderBy(F.desc("net_sales")))
    )
    return ranked.withColumn(
        "previous_place", lag_months("place", "month", ["salesperson_code"], 1)
    )


def return_to_sale_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each return to the latest prior sale of the same item to the same customer."""
    landing = LandingZone(spark, folder)
    join_keys = ["customer_no", "item_no"]
    returns = (
        landing.store(SALE_RETURN)
        .groupBy(*join_keys, TIME, "document_no")
        .agg((0.0 - net_sales()).alias("returned"))
    )
    sales = landing.store(SALE).select(*join_keys, TIME, "document_no").distinct()
    matched = as_of_join(returns, sales, join_keys, TIME, ties=["document_no"])
    sale_time = F.col("match")[TIME]
    return matched.select(
        F.col(TIME).alias("return_time"),
        "document_no",
        "customer_no",
        "item_no",
        "returned",
        sale_time.alias("sale_time"),
        F.col("match.document_no").alias("sale_document_no"),
        F.datediff(utc_day(), utc_day(sale_time)).alias("days_since_sale"),
    )


def gross_margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly sales, cost and margin by item category.

    The store has no cost data, so this reads the ledger, deduplicated to the latest version of each
    entry and excluding deleted entries.
    """
    landing = LandingZone(spark, folder)
    changes = classify_entries(
        get_keyed_changes(landing.ledger.read(spark), LEDGER.fields),
        keep=["entry_no", *POSITION, "deleted", "cost_amount"],
    ).select(
        "entry_no",
        *POSITION,
        F.when(
            ~F.col("deleted") & is_transaction_type(*SALES_TYPES), period_start("month")
        ).alias("month"),
        "item_no",
        "sales_turnover",
        "cost_amount",
    )
    by_item = (
        latest_per_key(changes, ["entry_no"])
        .dropna(subset=["month"])
        .groupBy("month", "item_no")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.col("cost_amount").isNull()).alias("uncosted"),
            F.sum("sales_turnover").alias("sales"),
            F.sum("cost_amount").alias("cost"),
        )
    )
    items = build_item_hierarchy(
        read_current_masters(spark, landing.masters(ITEM, ITEM_CATEGORY))
    )
    return (
        by_item.join(items, "item_no", "left")
        .groupBy(
            "month",
            "category_code",
            coalesce_unknown("category_name").alias("category_name"),
        )
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("uncosted").alias("uncosted_entries"),
            cents(total("sales")).alias("net_sales"),
            cents(-total("cost")).alias("cost_of_sales"),
        )
        .withColumn("margin", cents(F.col("net_sales") - F.col("cost_of_sales")))
        .withColumn("margin_rate", ratio(F.col("margin"), F.col("net_sales")))
    )


def _daily_sales(landing: LandingZone) -> DataFrame:
    grouped = landing.store(*SALES_TYPES).groupBy(
        "location_code", utc_day().alias("day")
    )
    return fill_calendar(
        grouped.agg(net_sales().alias("net_sales")), ["location_code"], "net_sales"
    )
