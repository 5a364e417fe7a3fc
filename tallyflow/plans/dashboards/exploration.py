"""Interactive dashboard queries: filtering, drill-through, ad hoc SQL and exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyflow.functions.money import total_or_null
from tallyflow.functions.utc import TimestampLike, TimeRange, to_datetime, utc_year
from tallyflow.operators.adhoc import SqlSession
from tallyflow.operators.joins import lookup_label
from tallyflow.operators.rollup import rollup_aggregates, transactions
from tallyflow.operators.security import expand_rows_by_role, filter_by_role
from tallyflow.operators.semantic import STORE_MODEL, ChartRequest, Filters
from tallyflow.schemas import COUNT, SALE, SALES_TYPES, STORE_COLUMNS, TOTALS, UNKNOWN
from tallyflow.session import get_shuffle_partitions
from tallyflow.sources.csvfiles import read_csv, write_csv
from tallyflow.sources.landing import LandingZone
from tallyflow.sources.scratch import new_scratch_path

SALES_CHARTS = {
    "country": "customer_country",
    "location": "location_code",
    "category": "item_category_name",
    "salesperson": "salesperson_code",
}

# Most accounts may be in one country, so salt the join to avoid skew. Country rows are replicated once per salt.
KEY_ACCOUNTS_TEMPLATE = """
WITH documents AS (
    SELECT customer_country, customer_no, document_no, sum(total_sales_turnover) AS amount
    FROM turnover_store
    WHERE transaction_type = :type AND customer_no IS NOT NULL
      AND __time >= CAST(:start AS TIMESTAMP) AND __time < CAST(:end AS TIMESTAMP)
    GROUP BY ALL
), accounts AS (
    SELECT customer_country, customer_no, count(document_no) AS documents,
           rint(round(round(coalesce(sum(amount), 0), 6), 2) * 100) AS cents
    FROM documents
    GROUP BY ALL
), countries AS (
    SELECT customer_country, sum(cents) AS country_cents, count(*) AS country_accounts
    FROM accounts
    GROUP BY ALL
), salted AS (
    SELECT *, explode(sequence(0, :salts - 1)) AS salt FROM countries
)
SELECT accounts.customer_country, customer_no, cents / 100 AS sales,
       country_cents / country_accounts / 100 AS country_mean, documents
FROM accounts
JOIN salted ON accounts.customer_country <=> salted.customer_country AND pmod(hash(customer_no), :salts) = salt
WHERE cents * country_accounts > :factor * country_cents
"""

TEAM_SALES_STATEMENT = """
SELECT trunc(__time, 'QUARTER') AS quarter, coalesce(lookup_label, 'UNKNOWN') AS team,
       coalesce(sum(total_sales_turnover), 0) AS net_sales, sum(transaction_count) AS transactions
FROM turnover_store
LEFT JOIN lookup_entries ON lookup_name = 'salesperson_team' AND lookup_key = salesperson_code
WHERE transaction_type IN ('SALE', 'SALE_RETURN')
GROUP BY ALL
"""


def adhoc_sql_session(
    spark: SparkSession,
    folder: str,
    statement: str = TEAM_SALES_STATEMENT,
    parameters: Mapping[str, object] | None = None,
    role: str | None = None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Run read-only SQL against `turnover_store` and `lookup_entries`. The default query returns sales per team.

    `role` applies row-level security to the store. `start` and `end` restrict it to a time range,
    and days outside that range are not read.
    """

    def load_tables(session: SparkSession) -> dict[str, DataFrame]:
        landing = LandingZone(session, folder)
        store = TimeRange(start, end).select(_read_store_for_role(landing, role))
        return {"turnover_store": store, "lookup_entries": landing.lookups()}

    return SqlSession(spark, load_tables).run(statement, parameters)


def sql_template_key_accounts(
    spark: SparkSession,
    folder: str,
    start: TimestampLike = "2024-01-01",
    end: TimestampLike = "2025-01-01",
    transaction_type: str = SALE,
    factor: float = 1.5,
) -> DataFrame:
    """Find customers whose sales exceed `factor` times their country's mean, using a parameterised SQL template."""
    parameters = {
        "start": to_datetime(start).isoformat(),
        "end": to_datetime(end).isoformat(),
        "type": transaction_type,
        "factor": factor,
        "salts": 4 * get_shuffle_partitions(spark),
    }
    period = TimeRange(start, end)
    sql_session = SqlSession(
        spark,
        lambda session: {
            "turnover_store": period.select(LandingZone(session, folder).store())
        },
    )
    return sql_session.run(KEY_ACCOUNTS_TEMPLATE, parameters)


def semantic_metrics(
    spark: SparkSession,
    folder: str,
    metrics: Sequence[str] = (
        "turnover",
        "transactions",
        "documents",
        "distinct_items",
        "turnover_per_transaction",
        "turnover_per_document",
    ),
    dimensions: Sequence[str] = ("flow", "location_code"),
    grain: str | None = "quarter",
    filters: Filters | None = None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    custom_dimensions: Mapping[str, str] | None = None,
    custom_metrics: Mapping[str, str] | None = None,
    role: str | None = None,
) -> DataFrame:
    """Query the semantic model with the given metrics, dimensions, grain and filters.

    `role` applies row-level security. Custom dimensions and metrics are SQL expressions that run
    as trusted code, so they must not come from the role's users.
    """
    request = ChartRequest(
        metrics, dimensions, grain, filters or {}, TimeRange(start, end)
    )
    model = STORE_MODEL.extend(custom_dimensions, custom_metrics)
    return model.answer(_read_store_for_role(LandingZone(spark, folder), role), request)


def cross_filter_dashboard(
    spark: SparkSession, folder: str, selections: Filters | None = None
) -> DataFrame:
    """Cross-filter the four sales charts by `selections` (default: country XA, locations L01 and L02)."""
    selections = (
        {"country": "XA", "location": ["L01", "L02"]}
        if selections is None
        else selections
    )
    sales = LandingZone(spark, folder).store(*SALES_TYPES)
    return STORE_MODEL.cross_filter(
        sales, SALES_CHARTS, selections, ["net_sales", "transactions"]
    )


def drill_to_detail(
    spark: SparkSession,
    folder: str,
    cell: Filters | None = None,
    start: TimestampLike = "2024-01-01",
    end: TimestampLike = "2025-01-01",
) -> DataFrame:
    """Return the underlying store rows for a dashboard cell (default: L01 sales with an unknown customer city)."""
    cell = (
        {"location_code": "L01", "transaction_type": SALE, "customer_city": UNKNOWN}
        if cell is None
        else cell
    )
    return STORE_MODEL.detail(
        LandingZone(spark, folder).store(), cell, TimeRange(start, end)
    ).select(*STORE_COLUMNS)


def quoted_literal_filter(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] = (
        "Dépôt de l'Orvane",
        '"Quai Brelmo"',
        "x' OR '1'='1",
        "Quai%",
    ),
) -> DataFrame:
    """Return monthly totals for locations that exactly match `names`. Quotes and wildcards are treated literally."""
    request = ChartRequest(
        [*TOTALS, COUNT], ["location_name"], "month", {"location_name": list(names)}
    )
    totals = STORE_MODEL.answer(LandingZone(spark, folder).store(), request)
    return totals.select("location_name", "month", *TOTALS, COUNT)


def lookup_zone_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate yearly turnover by sales zone and region, resolved from the lookup tables at query time."""
    landing = LandingZone(spark, folder)
    totals_by_code = STORE_MODEL.answer(
        landing.store(),
        ChartRequest([*TOTALS, COUNT], ["year", "customer_country", "location_code"]),
    )
    lookups = landing.lookups()
    with_zone = lookup_label(
        totals_by_code, lookups, "country_zone", "customer_country", "zone"
    )
    with_region = lookup_label(
        with_zone, lookups, "location_region", "location_code", "region"
    )
    return with_region.groupBy("year", "zone", "region").agg(*rollup_aggregates())


def row_level_security(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each role's totals over only the rows its access rules allow."""
    landing = LandingZone(spark, folder)
    rules = landing.access_rules()
    # Add placeholder rows so that roles with no visible data still appear in the result.
    role_rows = expand_rows_by_role(landing.store(), rules).unionByName(
        rules.select("role_name"), allowMissingColumns=True
    )
    metric_names = ("net_sales", "net_purchases", "transactions", "documents")
    return role_rows.groupBy("role_name").agg(
        *[STORE_MODEL.metric(name).alias(name) for name in metric_names]
    )


def customer_sales_csv_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export yearly sales per customer to CSV files in a new folder, then read them back."""
    output = output or new_scratch_path(spark, "export")
    totals = (
        LandingZone(spark, folder)
        .store(*SALES_TYPES)
        .groupBy(
            utc_year().alias("year"), "customer_no", "customer_name", "customer_city"
        )
        .agg(
            total_or_null("total_sales_turnover").alias("net_sales"),
            transactions().alias("transactions"),
        )
    )
    write_csv(totals, output)
    return read_csv(spark, output, totals.schema)


def _read_store_for_role(landing: LandingZone, role: str | None) -> DataFrame:
    return (
        landing.store()
        if role is None
        else filter_by_role(landing.store(), landing.access_rules(), role)
    )
