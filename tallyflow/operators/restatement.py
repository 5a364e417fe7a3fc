"""Restatements: changes to each month's reported turnover after the month-end close."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.money import ZERO_TOLERANCE, cents, coalesce_zero, total
from tallyflow.functions.utc import period_start, utc_day
from tallyflow.operators.changes import decode, is_delete
from tallyflow.operators.turnover import DocumentTypes, classify_entries
from tallyflow.schemas import LEDGER, POSITION

_AMOUNTS = ("sales", "purchases")


def compute_restatements(
    messages: DataFrame, closing_day: int, types: DocumentTypes
) -> DataFrame:
    """Compute entry counts, turnover reported at close and current turnover per month and cause of change.

    A month closes at the start of day `closing_day` of the next month. Each entry is first reduced to its latest
    state before each close, so the windows process only a few rows per entry, however often it changed.
    """
    entries = decode(messages, LEDGER.fields).dropna(subset=["entry_no"])
    classified_df = classify_entries(
        entries, types, keep=["entry_no", "op", "msg_time", *POSITION]
    )
    state = F.struct(
        *POSITION,
        is_delete().alias("deleted"),
        F.when(~is_delete(), period_start("month")).alias("month"),
        coalesce_zero("sales_turnover").alias("sales"),
        coalesce_zero("purchase_turnover").alias("purchases"),
    )
    first_open_month = F.trunc(
        F.date_sub(utc_day("msg_time"), closing_day - 1), "month"
    )
    snapshots = classified_df.groupBy("entry_no", first_open_month.alias("since")).agg(
        F.max(state).alias("state")
    )

    entry_window = Window.partitionBy("entry_no")
    posting_month = F.col("state.month")
    valid_until = F.lead("since").over(entry_window.orderBy("since"))
    is_reported = (
        (posting_month >= F.col("since"))
        & (F.col("until").isNull() | (posting_month < F.col("until")))
    ).eqNullSafe(True)
    same_month = (is_reported & (posting_month == F.col("final.month"))).eqNullSafe(
        True
    )
    history_df = snapshots.select(
        "entry_no",
        "since",
        valid_until.alias("until"),
        F.max("state").over(entry_window.orderBy("since")).alias("state"),
        F.max("state").over(entry_window).alias("final"),
    ).withColumn("accounted_for", F.bool_or(same_month).over(entry_window))

    same_amounts = (
        F.greatest(
            *[F.abs(F.col("state")[name] - F.col("final")[name]) for name in _AMOUNTS]
        )
        < ZERO_TOLERANCE
    )
    cause = (
        F.when(same_month & same_amounts, "unchanged")
        .when(same_month, "corrected")
        .when(F.col("final.deleted"), "deleted")
    )
    reported_row = F.struct(
        posting_month,
        cause.otherwise("moved"),
        "state",
        F.when(same_month, F.col("final")),
    )
    added_row = F.struct("final.month", F.lit("added"), F.lit(None), "final")
    state_type = history_df.schema["state"].dataType.simpleString()
    row_type = f"struct<month: date, cause: string, reported: {state_type}, final: {state_type}>"
    is_added = F.col("until").isNull() & ~F.col("accounted_for")
    restatements = F.inline(
        F.array(
            F.when(is_reported, reported_row.cast(row_type)),
            F.when(is_added, added_row.cast(row_type)),
        )
    )
    sums = [
        cents(total(F.col(side)[name])).alias(f"{side}_{name}")
        for side in ("reported", "final")
        for name in _AMOUNTS
    ]
    by_cause = (
        history_df.select(restatements)
        .dropna(subset=["month"])
        .groupBy("month", "cause")
    )
    return by_cause.agg(F.count("*").alias("entries"), *sums)
