"""Health checks that show which maintenance jobs the rollup store needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.money import cents, total
from tallyflow.functions.utc import TimestampLike, TimeRange, utc_day
from tallyflow.operators.charts import pad_missing_values
from tallyflow.operators.enrichment import LINE_KEYS, master_references
from tallyflow.operators.masters import MASTER_KEY, read_current_masters
from tallyflow.operators.rollup import net_purchases, net_sales, transactions
from tallyflow.operators.turnover import line_turnover, turnover_lines
from tallyflow.schemas import (
    CATEGORY,
    COUNT,
    DIMENSIONS,
    GROUP,
    ITEM_CATEGORY,
    OTHER,
    PRODUCT_GROUP,
    TIME,
    UNKNOWN,
)
from tallyflow.sources.landing import LandingZone


def store_dimension_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each dimension: cardinality, most frequent value, and event counts for missing or placeholder values."""
    values = (
        LandingZone(spark, folder)
        .store()
        .unpivot([COUNT], list(DIMENSIONS), "dimension", "value")
    )
    value_counts = (
        pad_missing_values(values, "dimension", DIMENSIONS)
        .groupBy("dimension", "value")
        .agg(transactions().alias("events"))
    )
    value, events = F.col("value"), F.col("events")

    def count_events_if(condition: Column) -> Column:
        return F.sum(F.when(condition, events).otherwise(0))

    return value_counts.groupBy("dimension").agg(
        F.count(value).alias("distinct_values"),
        count_events_if(value.isNull()).alias("null_events"),
        count_events_if(value == "").alias("empty_events"),
        count_events_if(value == UNKNOWN).alias("unknown_events"),
        count_events_if(value == OTHER).alias("other_events"),
        F.min_by(value, F.when(value.isNotNull(), F.struct(-events, value))).alias(
            "top_value"
        ),
        F.max(F.when(value.isNotNull(), events)).alias("top_events"),
    )


def store_rollup_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily ratio of events to stored rows and the fraction of rows that compaction would remove."""
    key_counts = (
        LandingZone(spark, folder)
        .store()
        .groupBy(TIME, *DIMENSIONS)
        .agg(transactions().alias("events"), F.count("*").alias("rows"))
    )
    events = F.sum("events")
    stored_rows = F.sum("rows")
    compacted_rows = F.count("*")
    return key_counts.groupBy(utc_day().alias("day")).agg(
        events.alias("events"),
        stored_rows.alias("stored_rows"),
        compacted_rows.alias("compacted_rows"),
        (events / stored_rows).alias("rollup_ratio"),
        (1 - compacted_rows / stored_rows).alias("saving"),
    )


def store_ledger_reconciliation(
    spark: SparkSession,
    folder: str,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Reconcile the store against the ledger topic, per day and transaction type.

    A mismatch means that a backfill would change that day.
    """
    landing = LandingZone(spark, folder)
    period = TimeRange(start, end)
    lines = turnover_lines(landing.ledger.read(spark)).dropna(subset=[TIME])
    expected = period.select(lines).select(
        TIME, "transaction_type", line_turnover().alias("published")
    )
    difference = cents(F.col("stored_turnover") - F.col("ledger_turnover"))
    return (
        period.select(landing.store())
        .unionByName(expected, allowMissingColumns=True)
        .groupBy(utc_day().alias("day"), "transaction_type")
        .agg(
            F.count("published").alias("ledger_events"),
            transactions().alias("stored_events"),
            cents(total("published")).alias("ledger_turnover"),
            cents(net_sales() + net_purchases()).alias("stored_turnover"),
        )
        .withColumn("difference", difference)
        .withColumn(
            "agrees",
            (F.col("difference") == 0)
            & (F.col("ledger_events") == F.col("stored_events")),
        )
    )


def outdated_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored labels that differ from the current master label and would split a chart grouped by name.

    Rows are aggregated per code and label before the join with the master records.
    """
    landing = LandingZone(spark, folder)
    keys = {**LINE_KEYS, ITEM_CATEGORY: CATEGORY, PRODUCT_GROUP: GROUP}
    name_columns = {table: f"{table.name}_name" for table in keys} | {
        PRODUCT_GROUP: "item_group_name"
    }
    label_exprs = [
        F.when(F.col("dimension") == table.name, F.col(name))
        for table, name in name_columns.items()
    ]
    stored_labels = (
        master_references(landing.store(), keys)
        .groupBy(*MASTER_KEY, F.coalesce(*label_exprs).alias("stored_label"))
        .agg(
            transactions().alias("events"),
            F.min(utc_day()).alias("first_day"),
            F.max(utc_day()).alias("last_day"),
        )
    )
    masters = read_current_masters(spark, landing.masters(*keys))
    joined = stored_labels.join(
        masters.select(*MASTER_KEY, F.col("label").alias("current_label")),
        list(MASTER_KEY),
    )
    return joined.filter(~F.col("stored_label").eqNullSafe(F.col("current_label")))
