"""Turnover aggregations over master data hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.money import cents, coalesce_zero, total
from tallyflow.operators.hierarchy import find_ancestors, find_roots
from tallyflow.operators.joins import with_group_totals
from tallyflow.operators.masters import read_current_masters
from tallyflow.operators.rollup import (
    aggregate_to_grain,
    net_purchases,
    net_sales,
    transactions,
)
from tallyflow.schemas import (
    CATEGORY,
    CUSTOMER,
    ITEM_CATEGORY,
    SALES_TYPES,
    SourceTable,
)
from tallyflow.sources.landing import LandingZone
from tallyflow.sources.scratch import materialize


def billing_group_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer with the payer at the root of its bill-to chain and the sales of that payer's group."""
    landing = LandingZone(spark, folder)
    payers = find_roots(_read_parent_links(landing, CUSTOMER)).withColumnsRenamed(
        {"code": "customer_no", "end_code": "payer_no"}
    )
    sales = (
        landing.store(*SALES_TYPES)
        .groupBy("customer_no")
        .agg(net_sales().alias("sales"))
    )
    members = materialize(payers.join(sales, "customer_no", "left"))
    group_aggs = (
        F.count("*").alias("group_size"),
        cents(total("sales")).alias("group_sales"),
    )
    return with_group_totals(members, ["payer_no"], *group_aggs).select(
        "customer_no",
        "payer_no",
        "circular",
        "hops",
        cents(coalesce_zero("sales")).alias("net_sales"),
        "group_size",
        "group_sales",
    )


def category_tree_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly turnover for each item category, including all of its descendants."""
    landing = LandingZone(spark, folder)
    ancestors = find_ancestors(_read_parent_links(landing, ITEM_CATEGORY)).toDF(
        CATEGORY, "category_code"
    )
    subtree_sizes = ancestors.groupBy("category_code").agg(
        F.count("*").alias("branch_size")
    )
    return (
        aggregate_to_grain(landing.store(), "month", [CATEGORY])
        .join(ancestors.join(subtree_sizes, "category_code"), CATEGORY)
        .groupBy("category_code", "month", "branch_size")
        .agg(
            net_sales().alias("net_sales"),
            net_purchases().alias("net_purchases"),
            transactions().alias("transactions"),
        )
    )


def _read_parent_links(landing: LandingZone, table: SourceTable) -> DataFrame:
    return materialize(
        read_current_masters(landing.spark, landing.masters(table)).select(
            "code", "parent_code"
        )
    )
