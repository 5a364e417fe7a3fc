"""Aggregate events into stored rollup rows, and re-aggregate those rows to any coarser grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.money import total, total_or_null
from tallyflow.functions.utc import period_start
from tallyflow.schemas import COUNT, DIMENSIONS, MEASURES, TIME, TOTALS


def rollup_aggregates() -> list[Column]:
    """Return aggregates for the three totals and the transaction count, aliased to their stored column names.

    A rollup row can represent several events, so the count column is summed instead of counting rows.
    """
    return [
        *[total_or_null(name).alias(name) for name in TOTALS],
        F.sum(COUNT).alias(COUNT),
    ]


def net_sales() -> Column:
    """Return an aggregate for sales net of returns."""
    return total("total_sales_turnover")


def net_purchases() -> Column:
    """Return an aggregate for purchases net of returns."""
    return total("total_purchase_turnover")


def transactions() -> Column:
    """Return an aggregate for the number of events that the rollup rows represent."""
    return F.coalesce(F.sum(COUNT), F.lit(0))


def to_rollup_rows(events: DataFrame) -> DataFrame:
    """Convert each event with a non-null time to its own rollup row."""
    totals = [
        F.col(measure).alias(name)
        for measure, name in zip(MEASURES, TOTALS, strict=True)
    ]
    valid_events = events.filter(F.col(TIME).isNotNull())
    return valid_events.select(
        TIME, *DIMENSIONS, *totals, F.lit(1).cast("bigint").alias(COUNT)
    )


def merge_rollup_rows(rows: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one rollup row per time and combination of dimensions.

    `partition_cols` must derive from those columns. They are kept, and input partitioned by them is not reshuffled.
    """
    return rows.groupBy(*partition_cols, TIME, *DIMENSIONS).agg(*rollup_aggregates())


def aggregate_to_grain(
    rows: DataFrame, grain: str, dimensions: Sequence[str]
) -> DataFrame:
    """Sum rollup rows by period and the given dimensions. The period column is named after the grain."""
    if unknown := sorted(set(dimensions).difference(DIMENSIONS)):
        raise ValueError(f"not dimensions of the store: {', '.join(unknown)}")
    return rows.groupBy(period_start(grain).alias(grain), *dimensions).agg(
        *rollup_aggregates()
    )
