"""Customer recency, frequency and monetary value (RFM) analysis."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.money import cents
from tallyflow.functions.utc import utc_day
from tallyflow.operators.ordering import SlicedWindow
from tallyflow.operators.rollup import net_sales
from tallyflow.operators.turnover import is_transaction_type
from tallyflow.schemas import SALE, SALES_TYPES
from tallyflow.sources.scratch import materialize


def compute_rfm_metrics(store: DataFrame) -> DataFrame:
    """Compute `recency_days`, `invoices` and `net_sales` for every customer with a sale.

    Recency is relative to the latest sale in the store across all customers.
    """
    totals = materialize(
        store.filter(is_transaction_type(*SALES_TYPES))
        .groupBy("customer_no")
        .agg(
            F.max(F.when(is_transaction_type(SALE), utc_day())).alias("last_sale"),
            F.count_distinct(
                F.when(is_transaction_type(SALE), F.col("document_no"))
            ).alias("invoices"),
            cents(net_sales()).alias("net_sales"),
        )
    )
    reference_day = totals.agg(F.unix_date(F.max("last_sale"))).first()[0] or 0
    return totals.dropna(subset=["customer_no", "last_sale"]).select(
        "customer_no",
        (reference_day - F.unix_date("last_sale")).alias("recency_days"),
        "invoices",
        "net_sales",
    )


def add_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], num_quantiles: int
) -> DataFrame:
    """Add a score from 1 to `num_quantiles` per metric, based on the fraction of rows with a strictly lower value.

    Distinct values are ranked exactly to find the minimum value for each score. Input rows are
    compared against these thresholds, so they are never sorted or joined.
    """
    entries = [
        F.struct(
            F.lit(name).alias("merit"), metrics[name].cast("double").alias("value")
        )
        for name in metrics
    ]
    window = SlicedWindow(["merit"], ["value"])
    value_counts = window.cut(
        df.select(F.inline(F.array(*entries))).groupBy("merit", "value").count()
    )
    quantile_index = F.expr(f"lower * {int(num_quantiles)} div {max(df.count(), 1)}")
    thresholds = (
        window.sum_before(value_counts, lower=F.col("count"))
        .groupBy("merit", (quantile_index + 1).alias("score"))
        .agg(F.min("value").alias("floor"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        candidate_scores = [
            F.when(metrics[name] >= row.floor, row.score)
            for row in thresholds
            if row.merit == name
        ]
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    return df.withColumns({name: compute_score(name) for name in metrics})
