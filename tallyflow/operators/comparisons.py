"""Period-over-period comparisons and two-dimensional pivot tables."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.money import ratio
from tallyflow.functions.utc import GRAINS
from tallyflow.operators.charts import pad_missing_values
from tallyflow.operators.joins import join_null_safe
from tallyflow.operators.semantic import ChartRequest, SemanticModel
from tallyflow.sources.scratch import materialize

_SHIFT_PATTERN = re.compile(r"(\d+) (day|week|month|quarter|year)s?")
_DAYS_PER_UNIT = {"day": 1, "week": 7}
_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


def shift_date_back(day: Column, shift: str) -> Column:
    """Subtract an interval such as `3 weeks` from a date, clamping to month end if the target month is too short."""
    if not (match := _SHIFT_PATTERN.fullmatch(shift)):
        raise ValueError(
            f"a shift is a number of days, weeks, months, quarters or years, not {shift!r}"
        )
    count, unit = int(match[1]), match[2]
    return (
        F.date_sub(day, count * _DAYS_PER_UNIT[unit])
        if unit in _DAYS_PER_UNIT
        else F.add_months(day, -count * _MONTHS_PER_UNIT[unit])
    )


def time_shift(
    model: SemanticModel,
    store: DataFrame,
    metrics: Sequence[str],
    dimensions: Sequence[str],
    grain: str,
    shifts: Sequence[str],
) -> DataFrame:
    """Compare metrics per period and group with their prior values for each shift. The store is aggregated once."""
    if grain not in GRAINS:
        raise ValueError(
            f"periods are compared by {', '.join(GRAINS)}, not by {grain!r}"
        )
    aggregated = model.answer(
        store, ChartRequest(metrics, dimensions, grain)
    ).withColumnRenamed(grain, "period_start")
    metric_cols = [F.col(name).cast("double").alias(name) for name in metrics]
    current = materialize(
        aggregated.unpivot(
            ["period_start", *dimensions], metric_cols, "metric", "value"
        )
    )
    prior = current.withColumnsRenamed(
        {"period_start": "prior_start", "value": "prior_value"}
    )
    prior_starts = [
        F.struct(
            F.lit(shift).alias("shift"),
            shift_date_back(F.col("period_start"), shift).alias("prior_start"),
        )
        for shift in shifts
    ]
    shifted = current.select("*", F.inline(F.array(*prior_starts)))
    return join_null_safe(
        shifted, prior, ["prior_start", *dimensions, "metric"], "left"
    ).select(
        F.lit(grain).alias("grain"),
        "shift",
        "period_start",
        *dimensions,
        "metric",
        "prior_start",
        "value",
        "prior_value",
        ratio(F.col("value"), F.col("prior_value")).alias("ratio"),
    )


def pivot(
    model: SemanticModel,
    store: DataFrame,
    row_dim: str,
    col_dim: str,
    metrics: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return a wide pivot table and its header. Totals come from the input rows, so distinct counts are correct.

    The header has `column_total`, `column_value` and `column_no`. The table has `row_total`, `row_value` and
    `<metric>_<column_no>` for each header row. Columns are numbered because values may differ only by case.
    """
    axes = {
        "row_value": model.dimension(row_dim).cast("string"),
        "column_value": model.dimension(col_dim).cast("string"),
    }
    cells = materialize(
        store.withColumns(axes)
        .cube(*axes)
        .agg(
            (F.grouping("row_value") == 1).alias("row_total"),
            (F.grouping("column_value") == 1).alias("column_total"),
            F.struct(*[model.metric(name).alias(name) for name in metrics]).alias(
                "cell"
            ),
        )
    )
    # The header is no larger than the wide table's schema, so it is safe to collect into one row.
    heading = F.struct(
        "column_total", F.isnull("column_value").alias("is_null"), "column_value"
    )
    headings = pad_missing_values(cells, "column_total", [True]).agg(
        F.sort_array(F.collect_set(heading)).alias("headings")
    )
    header = materialize(
        headings.select(F.posexplode("headings")).select(
            "col.column_total",
            "col.column_value",
            (F.col("pos") + 1).alias("column_no"),
        )
    )
    numbered = join_null_safe(cells, header, ["column_total", "column_value"])
    entries = pad_missing_values(
        numbered.withColumn("entry", F.struct("column_no", "cell")), "row_total", [True]
    )
    pivot_rows = entries.groupBy("row_total", "row_value").agg(
        F.map_from_entries(F.collect_list("entry")).alias("cells")
    )
    metric_cols = [
        F.col("cells")[column_no][name].alias(f"{name}_{column_no}")
        for column_no in range(1, header.count() + 1)
        for name in metrics
    ]
    return pivot_rows.select("row_total", "row_value", *metric_cols), header


def unpivot_cells(
    wide_df: DataFrame, header: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Unpivot the output of `pivot` to one row per cell, including empty cells."""
    column_numbers = range(1, (len(wide_df.columns) - 2) // len(metrics) + 1)
    cells = [
        F.struct(
            F.lit(column_no).alias("column_no"),
            *[F.col(f"{name}_{column_no}").alias(name) for name in metrics],
        )
        for column_no in column_numbers
    ]
    long_df = wide_df.select("row_total", "row_value", F.inline(F.array(*cells))).join(
        header, "column_no"
    )
    return long_df.select("row_total", "row_value", *header.columns, *metrics)
