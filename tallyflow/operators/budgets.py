"""Validation of uploaded sales budget CSVs and resolution of the effective budget."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.csvtext import csv_fields
from tallyflow.functions.generators import evaluate_once
from tallyflow.functions.utc import parse_iso_date, utc_day

BUDGET_FIELDS = ("period", "customer_no", "amount", "note")
OK = "ok"


def validate_budget_lines(lines: DataFrame) -> DataFrame:
    """Validate CSV lines, adding a `status` and, for valid lines, typed fields. Headers and empty lines are dropped.

    The status reports the first failed check, in order: bad_shape, bad_period, no_customer, bad_amount.
    A period must be an ISO date or epoch milliseconds, because other formats are ambiguous.
    """
    data_lines = lines.filter(~F.col("line_text").isin("", ",".join(BUDGET_FIELDS)))
    period, customer, amount, note = (
        F.nullif(F.get("fields", index), F.lit("")) for index in range(4)
    )
    epoch_day = utc_day(F.timestamp_millis(period.try_cast("bigint")))
    typed_fields = F.struct(
        F.when(period.rlike(r"\A\d{13}\z"), epoch_day)
        .otherwise(parse_iso_date(period))
        .alias("period"),
        customer.alias("customer_no"),
        F.when(
            amount.rlike(r"\A-?\d+(\.\d+)?\z"), amount.try_cast("double") + 0.0
        ).alias("amount"),
        note.alias("note"),
    )
    status = (
        F.when(~F.array_size("fields").eqNullSafe(len(BUDGET_FIELDS)), "bad_shape")
        .when(F.col("typed.period").isNull(), "bad_period")
        .when(F.col("typed.customer_no").isNull(), "no_customer")
        .when(F.col("typed.amount").isNull(), "bad_amount")
        .otherwise(OK)
    )
    validated_cols = [
        F.when(F.col("status") == OK, F.col("typed")[name]).alias(name)
        for name in BUDGET_FIELDS
    ]
    return (
        data_lines.withColumn("fields", evaluate_once(csv_fields(F.col("line_text"))))
        .withColumn("typed", evaluate_once(typed_fields))
        .withColumn("status", status)
        .select(*lines.columns, "status", *validated_cols)
    )


def get_effective_budgets(validated_lines: DataFrame) -> DataFrame:
    """Return the `budget` per customer and month from the last valid line, ordered by file name and line number."""
    return (
        validated_lines.filter(F.col("status") == OK)
        .groupBy("customer_no", F.trunc("period", "month").alias("month"))
        .agg(F.max_by("amount", F.struct("file_name", "line_no")).alias("budget"))
    )
