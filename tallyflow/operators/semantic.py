"""Semantic layer: dimensions and metrics are defined once and referenced by name in chart queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.money import cents, snap_to_zero, ratio, total_or_null
from tallyflow.functions.utc import TimeRange, period_start, utc_day, utc_year
from tallyflow.operators.rollup import net_purchases, net_sales, transactions
from tallyflow.operators.turnover import is_transaction_type
from tallyflow.schemas import COUNT, DIMENSIONS, PURCHASE_TYPES, SALES_TYPES, TOTALS

Definitions = Mapping[str, Callable[[], Column]]
Filters = Mapping[str, object]


@dataclass(frozen=True)
class ChartRequest:
    """A query for metrics grouped by dimensions and, if `grain` is set, by period.

    `filters` maps a dimension to its allowed value or list of values.
    """

    metrics: Sequence[str]
    dimensions: Sequence[str] = ()
    grain: str | None = None
    filters: Filters = field(default_factory=dict)
    period: TimeRange = TimeRange()


def matches(dimension: Column, allowed: object) -> Column:
    """Build an IN predicate for one or more values. Values are treated as literals, never parsed as SQL."""
    return dimension.isin(
        list(allowed) if isinstance(allowed, list | tuple | set) else [allowed]
    )


@dataclass(frozen=True)
class SemanticModel:
    """A registry of named dimensions (row-level expressions) and metrics (aggregate expressions)."""

    dimensions: Definitions
    metrics: Definitions

    def extend(
        self,
        dimensions: Mapping[str, str] | None = None,
        metrics: Mapping[str, str] | None = None,
    ) -> SemanticModel:
        """Return a copy of this model with additional definitions, given as SQL expressions."""

        def compile_definitions(definitions: Mapping[str, str] | None) -> Definitions:
            return {
                name: partial(F.expr, sql) for name, sql in (definitions or {}).items()
            }

        return SemanticModel(
            {**self.dimensions, **compile_definitions(dimensions)},
            {**self.metrics, **compile_definitions(metrics)},
        )

    def dimension(self, name: str) -> Column:
        return _resolve_definition(self.dimensions, name, "dimension")

    def metric(self, name: str) -> Column:
        return _resolve_definition(self.metrics, name, "metric")

    def detail(
        self, store_df: DataFrame, filters: Filters, period: TimeRange = TimeRange()
    ) -> DataFrame:
        """Return the stored rows that match the filters and period, without aggregating them."""
        filtered_df = period.select(store_df)
        for name, allowed in filters.items():
            filtered_df = filtered_df.filter(matches(self.dimension(name), allowed))
        return filtered_df

    def answer(self, store_df: DataFrame, request: ChartRequest) -> DataFrame:
        """Compute the requested metrics, with one row per period and dimension combination."""
        if not request.metrics:
            raise ValueError("a chart request needs at least one metric")
        period_cols = (
            [period_start(request.grain).alias(request.grain)] if request.grain else []
        )
        return (
            self.detail(store_df, request.filters, request.period)
            .groupBy(
                *period_cols,
                *[self.dimension(name).alias(name) for name in request.dimensions],
            )
            .agg(*[self.metric(name).alias(name) for name in request.metrics])
        )

    def cross_filter(
        self,
        store_df: DataFrame,
        charts: Mapping[str, str],
        selections: Filters,
        metrics: Sequence[str],
    ) -> DataFrame:
        """Compute several charts, each grouped by one dimension, in a single scan.

        `selections` maps a chart to the values the user selected in it. Each selection
        filters every chart except its own.
        """
        if unknown_charts := sorted(set(selections).difference(charts)):
            raise ValueError(
                f"selections in charts that do not exist: {', '.join(unknown_charts)}"
            )

        def build_chart_struct(chart: str) -> Column:
            is_visible = F.lit(True)
            for source_chart, selected_values in selections.items():
                if source_chart != chart:
                    is_visible &= matches(
                        self.dimension(charts[source_chart]), selected_values
                    )
            label = self.dimension(charts[chart]).cast("string")
            return F.struct(
                F.lit(chart).alias("chart"),
                label.alias("label"),
                is_visible.alias("shown"),
            )

        exploded_df = store_df.select(
            "*", F.inline(F.array(*[build_chart_struct(chart) for chart in charts]))
        ).filter("shown")
        return exploded_df.groupBy("chart", "label").agg(
            *[self.metric(name).alias(name) for name in metrics]
        )


def _resolve_definition(definitions: Definitions, name: str, kind: str) -> Column:
    if name not in definitions:
        raise ValueError(
            f"unknown {kind} {name!r}; choose from {', '.join(sorted(definitions))}"
        )
    return definitions[name]()


def _flow() -> Column:
    return (
        F.when(is_transaction_type(*SALES_TYPES), "selling")
        .when(is_transaction_type(*PURCHASE_TYPES), "buying")
        .otherwise("other")
    )


def _turnover() -> Column:
    return snap_to_zero(net_sales() + net_purchases())


def _document_count() -> Column:
    return F.count_distinct("document_no")


# Ratios are derived from totals, so every metric gives the same result before and after compaction.
STORE_MODEL = SemanticModel(
    dimensions={
        **{name: partial(F.col, name) for name in DIMENSIONS},
        "flow": _flow,
        "year": utc_year,
        "weekday": lambda: F.weekday(utc_day()) + 1,
    },
    metrics={
        **{name: partial(total_or_null, name) for name in TOTALS},
        COUNT: transactions,
        "net_sales": net_sales,
        "net_purchases": net_purchases,
        "turnover": _turnover,
        "transactions": transactions,
        "documents": _document_count,
        "distinct_items": lambda: F.count_distinct("item_no"),
        "customers": lambda: F.count_distinct(
            F.when(is_transaction_type(*SALES_TYPES), F.col("customer_no"))
        ),
        "turnover_per_transaction": lambda: ratio(_turnover(), transactions()),
        "turnover_per_document": lambda: ratio(_turnover(), _document_count()),
    },
)

# Rounds sales to whole cents, for reports that users compare cell by cell.
SALES_MODEL = SemanticModel(
    STORE_MODEL.dimensions,
    {
        **STORE_MODEL.metrics,
        "net_sales": lambda: cents(net_sales()),
        "sales_per_document": lambda: ratio(cents(net_sales()), _document_count()),
    },
)
