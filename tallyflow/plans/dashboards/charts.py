"""Chart queries for the turnover dashboards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.money import cents, snap_to_zero, coalesce_zero, ratio, total
from tallyflow.functions.utc import GRAINS, TimestampLike, TimeRange, period_start
from tallyflow.operators import charts
from tallyflow.operators.rollup import net_sales, rollup_aggregates, transactions
from tallyflow.operators.semantic import STORE_MODEL, ChartRequest
from tallyflow.operators.turnover import is_transaction_type
from tallyflow.schemas import CATEGORY, COUNT, GROUP, PURCHASE_TYPES, SALE, SALES_TYPES
from tallyflow.sources.landing import LandingZone

# Default time ranges for the dashboard KPIs. Bounds are ISO strings or Unix seconds.
KPI_RANGES = {
    "march": ("2024-03-01", "2024-04-01"),
    "april": (1711929600, 1714521600),
    "both": ("2024-03-01", "2024-05-01"),
    "none": ("2024-04-01", "2024-04-01"),
}


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item category's yearly sales, purchases and share of each total, for bar and pie charts."""
    request = ChartRequest(
        ["net_sales", "net_purchases"], ["year", "item_category_name"]
    )
    return STORE_MODEL.answer(LandingZone(spark, folder).store(), request).withColumns(
        {
            "sales_share": charts.share_of("net_sales", "year"),
            "purchase_share": charts.share_of("net_purchases", "year"),
        }
    )


def turnover_trend_grains(
    spark: SparkSession, folder: str, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Aggregate turnover by transaction type at day, week, month, quarter and year grain, for trend lines."""
    return charts.trend(
        LandingZone(spark, folder).store(), grains, ["transaction_type"]
    )


def time_range_kpis(
    spark: SparkSession,
    folder: str,
    ranges: Mapping[str, Sequence[TimestampLike]] | None = None,
) -> DataFrame:
    """Compute KPIs for named time ranges (start inclusive, end exclusive)."""
    periods = {
        name: TimeRange(*bounds) for name, bounds in (ranges or KPI_RANGES).items()
    }
    metric_names = ("net_sales", "net_purchases", "transactions", "customers")
    metrics = [STORE_MODEL.metric(name).alias(name) for name in metric_names]
    return charts.aggregate_by_time_range(
        LandingZone(spark, folder).store(), periods, metrics
    )


def year_over_year(
    spark: SparkSession,
    folder: str,
    dimensions: Sequence[str] = ("location_code", CATEGORY),
    months_back: int = 12,
) -> DataFrame:
    """Compare monthly sales by location and category with the same month of the previous year."""
    monthly = (
        LandingZone(spark, folder)
        .store(*SALES_TYPES)
        .groupBy(period_start("month").alias("month"), *dimensions)
        .agg(cents(net_sales()).alias("net_sales"))
    )
    return (
        monthly.withColumn(
            "prior_sales",
            charts.lag_months("net_sales", "month", dimensions, months_back),
        )
        .withColumn("change", cents(F.col("net_sales") - F.col("prior_sales")))
        .withColumn("growth", ratio(F.col("change"), F.col("prior_sales")))
    )


def pivot_type_by_year(
    spark: SparkSession,
    folder: str,
    dimensions: Sequence[str] = ("year", "item_group_name"),
) -> DataFrame:
    """Pivot turnover by year and product group into one column per transaction type. Empty cells are null."""
    turnover = coalesce_zero("total_sales_turnover") + coalesce_zero(
        "total_purchase_turnover"
    )
    pivot_columns = [
        snap_to_zero(
            F.sum(F.when(is_transaction_type(transaction_type), turnover))
        ).alias(transaction_type.lower())
        for transaction_type in (*SALES_TYPES, *PURCHASE_TYPES)
    ]
    grouped = (
        LandingZone(spark, folder)
        .store()
        .groupBy(*[STORE_MODEL.dimension(name).alias(name) for name in dimensions])
    )
    return grouped.agg(*pivot_columns, transactions().alias("transactions"))


def invoice_value_histogram(
    spark: SparkSession,
    folder: str,
    low: float = 0,
    high: float = 2000,
    buckets: int = 20,
) -> DataFrame:
    """Build an equal-width histogram of sales invoice values, with underflow and overflow buckets."""
    sales = LandingZone(spark, folder).store(SALE).dropna(subset=["document_no"])
    invoices = sales.groupBy("document_no").agg(
        F.sum("total_sales_turnover").alias("amount")
    )
    histogram = charts.fixed_histogram(invoices, "amount", low, high, buckets)
    return histogram.withColumnsRenamed({"count": "invoices", "total": "sales"})


def invoice_value_box_plot(
    spark: SparkSession, folder: str, dimension: str = "location_code"
) -> DataFrame:
    """Compute box plot statistics of sales invoice values per location: exact quartiles, whiskers and outliers."""
    sales = LandingZone(spark, folder).store(SALE).dropna(subset=["document_no"])
    invoices = STORE_MODEL.answer(
        sales, ChartRequest(["total_sales_turnover"], [dimension, "document_no"])
    )
    return charts.box_plot(
        invoices, [dimension], "total_sales_turnover"
    ).withColumnRenamed("count", "invoices")


def weekday_location_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by location and weekday (Monday = 1), filling empty cells with zeros."""

    def aggregate_weekday(weekday: int) -> Column:
        matches_weekday = F.col("weekday") == weekday
        return F.struct(
            F.lit(weekday).alias("weekday"),
            total(F.when(matches_weekday, F.col("total_sales_turnover"))).alias(
                "net_sales"
            ),
            coalesce_zero(F.sum(F.when(matches_weekday, F.col(COUNT)))).alias(
                "transactions"
            ),
        )

    sales = (
        LandingZone(spark, folder)
        .store(*SALES_TYPES)
        .withColumn("weekday", STORE_MODEL.dimension("weekday"))
    )
    by_location = sales.groupBy("location_code").agg(
        F.array(*[aggregate_weekday(weekday) for weekday in range(1, 8)]).alias("week")
    )
    cells = by_location.select("location_code", F.inline("week"))
    return cells.withColumn(
        "location_share", charts.share_of("net_sales", "location_code")
    )


def product_treemap(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales over the category, product group and item hierarchy, for a treemap."""
    levels = {"category_code": CATEGORY, "group_code": GROUP, "item_no": "item_no"}
    items = (
        LandingZone(spark, folder)
        .store(*SALES_TYPES)
        .groupBy(*[F.col(column).alias(level) for level, column in levels.items()])
        .agg(*rollup_aggregates())
    )
    metrics = [
        cents(net_sales()).alias("net_sales"),
        transactions().alias("transactions"),
    ]
    nodes = charts.subtotals(items, list(levels), metrics, "net_sales")
    return nodes.select("depth", *levels, "net_sales", "transactions", "parent_share")


def sales_flow_links(spark: SparkSession, folder: str) -> DataFrame:
    """Build Sankey diagram links for sales from item category to location to customer country."""
    stages = ["item_category_name", "location_name", "customer_country"]
    links = charts.flow_links(
        LandingZone(spark, folder).store(SALE), stages, "total_sales_turnover"
    )
    return links.withColumnRenamed("flow", "sales")


def customer_axis_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer name's axis position when sorted by name or by sales, ascending and descending."""
    sales = LandingZone(spark, folder).store(*SALES_TYPES)
    totals = sales.groupBy("customer_name").agg(cents(net_sales()).alias("net_sales"))
    return charts.rank_axis_labels(totals, "customer_name", "net_sales")


def top_items_per_category(
    spark: SparkSession, folder: str, count: int = 5
) -> DataFrame:
    """Return the top items by net sales per category and quarter, grouping the rest into a final "other" row."""
    items = (
        LandingZone(spark, folder)
        .store(*SALES_TYPES)
        .dropna(subset=["item_no"])
        .groupBy(period_start("quarter").alias("quarter"), CATEGORY, "item_no")
        .agg(net_sales().alias("net_sales"))
    )
    top_items = charts.top_n_with_other(
        items, ["quarter", CATEGORY], "item_no", "net_sales", count
    )
    return top_items.withColumnRenamed("members", "item_count")
