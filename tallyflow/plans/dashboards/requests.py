"""Time-shift comparisons and pivot tables over user-selected metrics and dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators.comparisons import pivot, unpivot_cells, time_shift
from tallyflow.operators.semantic import SALES_MODEL
from tallyflow.schemas import SALES_TYPES
from tallyflow.sources.landing import LandingZone
from tallyflow.sources.scratch import new_scratch_path, temporary_steps
from tallyflow.sources.versioned import publish_table

SHIFTS_BY_GRAIN = {"day": ("1 day", "1 week", "1 year"), "week": ("52 weeks",)}


def metric_time_shift(
    spark: SparkSession,
    folder: str,
    metrics: Sequence[str] = ("net_sales", "documents", "sales_per_document"),
    dimensions: Sequence[str] = ("location_code",),
    shifts: Mapping[str, Sequence[str]] = SHIFTS_BY_GRAIN,
    transaction_types: Sequence[str] = SALES_TYPES,
) -> DataFrame:
    """Compare metrics with prior periods. `shifts` maps each grain to offsets in days, weeks, months or years."""
    store = LandingZone(spark, folder).store(*transaction_types)
    comparisons = [
        time_shift(SALES_MODEL, store, metrics, dimensions, grain, shifts[grain])
        for grain in shifts
    ]
    return reduce(DataFrame.union, comparisons)


def pivot_table_request(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    row_dimension: str = "item_category_name",
    column_dimension: str = "location_code",
    metrics: Sequence[str] = ("net_sales", "customers"),
    transaction_types: Sequence[str] = SALES_TYPES,
) -> DataFrame:
    """Pivot metrics by two dimensions, publish the `wide` and `header` tables, and return the unpivoted cells."""
    store = LandingZone(spark, folder).store(*transaction_types)
    output = output or new_scratch_path(spark, "pivot")
    with temporary_steps(spark):
        wide, header = pivot(
            SALES_MODEL, store, row_dimension, column_dimension, metrics
        )
        return unpivot_cells(
            publish_table(wide, f"{output}/wide"),
            publish_table(header, f"{output}/header"),
            metrics,
        )
