"""CSV upload ingestion and budget vs. actual reporting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.money import cents, snap_to_zero, coalesce_zero, ratio
from tallyflow.functions.utc import TimeRange
from tallyflow.operators.budgets import (
    BUDGET_FIELDS,
    OK,
    get_effective_budgets,
    validate_budget_lines,
)
from tallyflow.operators.rollup import aggregate_to_grain
from tallyflow.operators.uploads import UploadColumn, validate_lines
from tallyflow.schemas import SALES_TYPES
from tallyflow.sources.csvfiles import read_lines
from tallyflow.sources.landing import LandingZone
from tallyflow.sources.scratch import cached, new_scratch_path, temporary_steps
from tallyflow.sources.versioned import publish_table

UPLOAD_COLUMNS = {
    "amount": "decimal(12,2)",
    "customer_no": "bigint",
    "period": "timestamp",
    "currency": "string",
}


def budget_csv_upload(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    uploads: str | None = None,
) -> DataFrame:
    """Load uploaded budget files into `accepted` and `rejected` tables, and return each line's status.

    Lines are read from the CSV files in the `uploads` folder if given, otherwise from the landing folder.
    """
    output = output or new_scratch_path(spark, "budgets")
    lines_df = (
        read_lines(spark, uploads)
        if uploads
        else LandingZone(spark, folder).budget_lines()
    )
    common_cols = ("file_name", "line_no", "status")
    is_valid = F.col("status") == OK
    with cached(validate_budget_lines(lines_df)) as validated_df:
        accepted_df = publish_table(
            validated_df.filter(is_valid).select(*common_cols, *BUDGET_FIELDS),
            f"{output}/accepted",
        )
        rejected_df = publish_table(
            validated_df.filter(~is_valid).select(*common_cols, "line_text"),
            f"{output}/rejected",
        )
    return accepted_df.unionByName(
        rejected_df.select(*common_cols), allowMissingColumns=True
    )


def declared_schema_upload(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    uploads: str | None = None,
    columns: Mapping[str, str] = UPLOAD_COLUMNS,
    required: Sequence[str] = ("amount", "period"),
) -> DataFrame:
    """Load CSV files using the schema declared in `columns`, and return each line's values and validation errors.

    Valid lines are written to the typed `accepted` table, and invalid lines to `rejected` with their raw text.
    """
    if undeclared_cols := sorted(set(required).difference(columns)):
        raise ValueError(
            f"required columns are not declared: {', '.join(undeclared_cols)}"
        )
    output = output or new_scratch_path(spark, "upload")
    declared_cols = [
        UploadColumn(name, dtype, name in required) for name, dtype in columns.items()
    ]
    common_cols = ("file_name", "line_no", "values.*")
    is_valid = F.size("faults") == 0
    with temporary_steps(spark):
        lines_df = (
            read_lines(spark, uploads)
            if uploads
            else LandingZone(spark, folder).budget_lines()
        )
        with cached(validate_lines(lines_df, declared_cols)) as validated_df:
            accepted_df = publish_table(
                validated_df.filter(is_valid).select(*common_cols), f"{output}/accepted"
            )
            rejected_df = publish_table(
                validated_df.filter(~is_valid).select(
                    *common_cols, "faults", "line_text"
                ),
                f"{output}/rejected",
            )
    return accepted_df.withColumn("faults", F.array().cast("array<string>")).union(
        rejected_df.drop("line_text")
    )


def budget_vs_actual(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Compare each customer's monthly sales in `year` with the latest uploaded budget, if any."""
    landing = LandingZone(spark, folder)
    budgets_df = get_effective_budgets(
        validate_budget_lines(landing.budget_lines())
    ).filter(F.year("month") == year)
    sales_df = (
        TimeRange.years(year)
        .select(landing.store(*SALES_TYPES))
        .dropna(subset=["customer_no"])
    )
    actual, budget = F.col("actual"), F.col("budget")
    return (
        budgets_df.join(
            aggregate_to_grain(sales_df, "month", ["customer_no"]),
            ["customer_no", "month"],
            "full",
        )
        .select(
            "customer_no",
            "month",
            "budget",
            cents(coalesce_zero("total_sales_turnover")).alias("actual"),
        )
        .withColumns(
            {
                "variance": snap_to_zero(actual - budget),
                "attainment": ratio(actual, budget),
            }
        )
    )
