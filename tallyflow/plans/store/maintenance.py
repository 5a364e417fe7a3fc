"""Rollup store maintenance. Jobs operate on the store in `output` and never modify the source history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.utc import GRAINS, TimeRange
from tallyflow.operators.enrichment import MasterSnapshot, enrich
from tallyflow.operators.joins import DerivedRows
from tallyflow.operators.masters import read_current_masters
from tallyflow.operators.rollup import aggregate_to_grain, rollup_aggregates
from tallyflow.operators.store import RollupStore
from tallyflow.operators.turnover import STANDARD_TYPES, DocumentTypes, turnover_lines
from tallyflow.schemas import (
    CATEGORY,
    CUSTOMER,
    ITEM,
    ITEM_CATEGORY,
    PRODUCT_GROUP,
    STORE_COLUMNS,
)
from tallyflow.sources.batches import Batch
from tallyflow.sources.landing import LandingZone
from tallyflow.sources.scratch import new_scratch_path, temporary_steps
from tallyflow.sources.versioned import publish_table

SUMMARY_DIMENSIONS = (
    "item_no",
    CATEGORY,
    "customer_country",
    "location_code",
    "transaction_type",
)


def open_store_with_history(landing: LandingZone, path: str | None) -> RollupStore:
    """Open the store at `path`, seeding it with the landing zone's unmodified history on first use."""
    store = RollupStore.open(
        landing.spark, path or new_scratch_path(landing.spark, "store")
    )
    store.load(landing.history(), Batch("history", 0))
    return store


def store_compaction(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    days: Sequence[str] | None = None,
) -> DataFrame:
    """Merge per-batch partial aggregates for the given ISO dates (all by default) and return the store."""
    store = open_store_with_history(LandingZone(spark, folder), output)
    store.compact(spark, days)
    return store.read(spark).select(*STORE_COLUMNS)


def store_label_repair(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Repair the labels of rows ingested before their item or customer record arrived, and return those rows."""
    landing = LandingZone(spark, folder)
    topics = landing.masters(ITEM, CUSTOMER, ITEM_CATEGORY, PRODUCT_GROUP)
    return open_store_with_history(landing, output).repair_labels(
        MasterSnapshot.take(read_current_masters(spark, topics))
    )


def store_backfill_days(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    start: str = "2024-12-01",
    end: str = "2025-01-01",
    types: DocumentTypes = STANDARD_TYPES,
) -> DataFrame:
    """Backfill the days in [`start`, `end`) from the ledger and return the store's daily totals."""
    landing = LandingZone(spark, folder)
    store = open_store_with_history(landing, output)
    lines = DerivedRows(
        landing.ledger.read(spark),
        lambda df: TimeRange(start, end).select(turnover_lines(df, types)),
    )
    with temporary_steps(spark):
        masters = MasterSnapshot.take(read_current_masters(spark, landing.masters()))
        store.backfill(
            enrich(lines, masters), date.fromisoformat(start), date.fromisoformat(end)
        )
    return (
        store.read(spark)
        .groupBy("day", "transaction_type")
        .agg(F.count("*").alias("stored_rows"), *rollup_aggregates())
    )


def store_month_grain(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    grain: str = "month",
    dimensions: Sequence[str] = SUMMARY_DIMENSIONS,
) -> DataFrame:
    """Publish a coarser-grained summary of the store for long-range dashboards, partitioned by period."""
    summary = aggregate_to_grain(LandingZone(spark, folder).store(), grain, dimensions)
    return publish_table(
        summary,
        output or new_scratch_path(spark, "summary"),
        grain if grain in GRAINS else None,
    )
