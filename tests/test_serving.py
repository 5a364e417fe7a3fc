"""Test dashboard queries, read-only SQL enforcement and row-level security."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException

from tallyflow.operators import security
from tallyflow.operators.adhoc import StatementNotAllowedError, SqlSession
from tallyflow.plans.dashboards.charts import category_share
from tallyflow.plans.dashboards.exploration import (
    adhoc_sql_session,
    drill_to_detail,
    semantic_metrics,
)
from tallyflow.plans.store.maintenance import store_month_grain
from tallyflow.sources.landing import LandingZone
from tests.builders import make_rollup_row, utc, write_landing
from tests.comparison import explain_plan, rows_of

# Synthetic SQL injection payload.
SQL_INJECTION = "x' OR '1'='1"


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    rows = [
        make_rollup_row(
            "2024-01-01T00:10",
            10.0,
            2,
            location_code="L01",
            location_name=SQL_INJECTION,
        ),
        make_rollup_row("2024-01-01T00:50", 500.0, location_code="L01"),
        make_rollup_row("2024-01-01T01:00", 30.0, location_code="L02"),
    ]
    rules = [(1, "quay", "location_code", "L01")]
    return write_landing(
        tmp_path_factory.mktemp("serving"), turnover_store=rows, access_rules=rules
    )


def test_adhoc_sql_binds_parameters_as_literals_and_uses_utc(spark, folder):
    statement = "SELECT year(__time), total_sales_turnover FROM turnover_store WHERE location_name = :name;"
    assert rows_of(
        adhoc_sql_session(spark, folder, statement, {"name": SQL_INJECTION})
    ) == [(2024, 10.0)]


@pytest.mark.parametrize(
    "statement",
    [
        "show tables",
        "DESCRIBE lookup_entries",
        "EXPLAIN FORMATTED TABLE turnover_store",
        "-- c\nVALUES 1",
    ],
)
def test_allows_metadata_and_read_only_statements(spark, folder, statement):
    assert not adhoc_sql_session(spark, folder, statement).isEmpty()


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW turnover_store",
        "SET spark.sql.shuffle.partitions = 1",
        "CREATE TABLE copy AS SELECT * FROM turnover_store",
        "WITH t AS (SELECT 1) INSERT INTO turnover_store SELECT * FROM t",
        "SELECT 1; DROP VIEW turnover_store",
        "EXECUTE IMMEDIATE 'DROP VIEW turnover_store'",
        "EXPLAIN DROP VIEW turnover_store",
        "SELECT (SELECT reflect('java.lang.System', 'nanoTime'))",
        "SELECT TRANSFORM(item_no) USING 'cat' FROM turnover_store",
    ],
)
def test_rejects_non_read_only_statements(spark, folder, statement):
    with pytest.raises(StatementNotAllowedError):
        adhoc_sql_session(spark, folder, statement)


def test_role_cannot_bypass_row_level_security(spark, folder):
    statement = "SELECT count(*) FROM turnover_store"
    assert [
        rows_of(adhoc_sql_session(spark, folder, statement, role=r))
        for r in ("quay", "guest")
    ] == [[(2,)], [(0,)]]
    assert rows_of(
        semantic_metrics(spark, folder, ["net_sales"], [], grain=None, role="quay")
    ) == [(510.0,)]
    with pytest.raises(AnalysisException):
        adhoc_sql_session(
            spark,
            folder,
            f"SELECT * FROM parquet.`{folder}/turnover_store.parquet`",
            role="quay",
        )


def test_concurrent_sessions_are_isolated(spark, folder):
    def make_session(condition: str) -> SqlSession:
        return SqlSession(
            spark,
            lambda session: {
                "turnover_store": LandingZone(session, folder).store().filter(condition)
            },
        )

    sessions = [make_session("location_code = 'L01'"), make_session("true")] * 4
    with ThreadPoolExecutor(4) as pool:
        counts = pool.map(
            lambda session: session.run("TABLE turnover_store").count(), sessions
        )
    assert list(counts) == [2, 3] * 4
    assert not spark.catalog.tableExists("turnover_store")


def test_role_filters_are_pushed_down_and_match_join_fallback(
    spark, folder, awkward, monkeypatch
):
    assert re.search(
        r"PushedFilters: .*location_code,L01",
        explain_plan(semantic_metrics(spark, folder, role="quay")),
    )
    store = LandingZone(spark, awkward).store()
    rules = LandingZone(spark, awkward).access_rules()
    roles = [role for (role,) in rows_of(rules.select("role_name").distinct())]
    filtered = [rows_of(security.filter_by_role(store, rules, role)) for role in roles]
    monkeypatch.setattr(security, "FILTER_RULES", 0)
    assert any(filtered) and filtered == [
        rows_of(security.filter_by_role(store, rules, role)) for role in roles
    ]


def test_chart_supports_custom_metrics_and_filters_on_custom_dimensions(spark, folder):
    chart = semantic_metrics(
        spark,
        folder,
        metrics=["transactions", "largest"],
        dimensions=["size"],
        grain="hour",
        filters={"size": "small"},
        custom_dimensions={"size": "if(total_sales_turnover < 100, 'small', 'large')"},
        custom_metrics={"largest": "max(total_sales_turnover)"},
    )
    assert rows_of(chart) == [
        (utc("2024-01-01T00:00"), "small", 2, 10.0),
        (utc("2024-01-01T01:00"), "small", 1, 30.0),
    ]
    with pytest.raises(ValueError, match="unknown metric 'profit'"):
        semantic_metrics(spark, folder, metrics=["profit"])


def test_summary_grain_and_dimensions_are_configurable(spark, folder):
    summary = store_month_grain(spark, folder, grain="hour", dimensions=[]).select(
        "hour", "transaction_count"
    )
    assert rows_of(summary) == [
        (utc("2024-01-01T00:00"), 3),
        (utc("2024-01-01T01:00"), 1),
    ]
    with pytest.raises(ValueError, match="region"):
        store_month_grain(spark, folder, dimensions=["region"])


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, folder):
    pushed_filters = re.search(
        "PushedFilters: (.*)", explain_plan(drill_to_detail(spark, folder))
    )[1]
    for condition in (
        "EqualTo(location_code,L01)",
        "GreaterThanOrEqual(__time",
        "LessThan(__time",
    ):
        assert condition in pushed_filters
    read_schema = re.search(
        "ReadSchema: struct<(.*)>", explain_plan(category_share(spark, folder))
    )[1]
    assert len(read_schema.split(",")) == 4
