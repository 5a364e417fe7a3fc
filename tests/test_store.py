"""Tests that rollup store maintenance is idempotent and rewrites only the affected day partitions."""

import re
from datetime import date

import pytest

from tallyflow.functions.utc import to_datetime
from tallyflow.operators.compaction import repartition_days, find_balanced_days
from tallyflow.operators.enrichment import MasterSnapshot
from tallyflow.operators.masters import MASTER_SCHEMA
from tallyflow.operators.rollup import merge_rollup_rows
from tallyflow.operators.store import RollupStore
from tallyflow.plans.dashboards.charts import time_range_kpis
from tallyflow.plans.dashboards.exploration import (
    adhoc_sql_session,
    drill_to_detail,
    sql_template_key_accounts,
)
from tallyflow.plans.store.maintenance import store_backfill_days, store_compaction
from tallyflow.schemas import CATEGORY, COUNT, EVENT_SCHEMA, SALE, STORE_SCHEMA, TIME
from tallyflow.session import scoped_settings
from tallyflow.sources.batches import Batch
from tests.builders import (
    change,
    entry,
    make_df,
    messages,
    millis,
    make_rollup_row,
    utc,
    write_landing,
)
from tests.comparison import explain_plan, rows_of, written_plans

MONDAY = "2024-03-04"
TUESDAY = "2024-03-05"
WEDNESDAY = "2024-03-06"
HISTORY = [
    make_rollup_row(MONDAY, 1.0),
    make_rollup_row(MONDAY, 2.0, 3),
    make_rollup_row(f"{TUESDAY}T23:59:59.999", 4.0, item_no="I1"),
]


@pytest.fixture
def store(spark, tmp_path) -> RollupStore:
    store = RollupStore(str(tmp_path / "store"))
    store.load(make_df(spark, HISTORY, STORE_SCHEMA))
    return store


def sales(spark, *timestamps: str):
    rows = [
        {TIME: to_datetime(ts), "transaction_type": SALE, "sales_turnover": 10.0}
        for ts in timestamps
    ]
    return make_df(spark, rows, EVENT_SCHEMA)


def read_store_rows(spark, store: RollupStore) -> list[tuple]:
    return rows_of(
        store.read(spark).selectExpr("string(day)", "total_sales_turnover", COUNT)
    )


def folders(spark, store: RollupStore, day: str) -> list[str]:
    return store.table.version(spark).folders([day])


def test_upsert_is_idempotent_and_leaves_other_partitions_unchanged(spark, store):
    paths_before = folders(spark, store, TUESDAY)
    for _ in range(2):
        store.upsert(sales(spark, MONDAY, WEDNESDAY), Batch("feed", 0))
    assert read_store_rows(spark, store) == [
        (MONDAY, 13.0, 5),
        (TUESDAY, 4.0, 1),
        (WEDNESDAY, 10.0, 1),
    ]
    assert folders(spark, store, TUESDAY) == paths_before


def test_store_aggregates_events_to_configured_grain(spark, tmp_path):
    store = RollupStore(str(tmp_path), grain="hour")
    store.ingest(
        sales(spark, f"{MONDAY}T10:00", f"{MONDAY}T10:59:59.999", f"{MONDAY}T11:00")
    )
    assert rows_of(store.read(spark).select(TIME, COUNT)) == [
        (utc(f"{MONDAY}T10:00"), 2),
        (utc(f"{MONDAY}T11:00"), 1),
    ]
    with pytest.raises(ValueError, match="not 'month'"):
        RollupStore(str(tmp_path), grain="month")


def test_maintenance_preserves_store_grain(spark, tmp_path):
    hourly_store = RollupStore(str(tmp_path / "store"), grain="hour")
    hourly_store.ingest(sales(spark, MONDAY))
    changelog = messages(
        change(entry(posting_date=millis(f"{MONDAY}T10:{minute}")))
        for minute in (10, 20)
    )
    store_backfill_days(
        spark,
        write_landing(tmp_path, value_entry_changes=changelog),
        hourly_store.path,
        MONDAY,
        TUESDAY,
    )
    assert rows_of(hourly_store.read(spark).select(TIME, COUNT)) == [
        (utc(f"{MONDAY}T10:00"), 2)
    ]
    with pytest.raises(ValueError, match="'hour'"):
        RollupStore(hourly_store.path).ingest(sales(spark, MONDAY))


def test_compaction_job_replaces_day_partitions(spark, tmp_path):
    store = RollupStore(str(tmp_path / "store"))
    assert (
        store_compaction(
            spark, write_landing(tmp_path, turnover_store=HISTORY), store.path
        ).count()
        == 2
    )
    replaced_paths = [
        path for path in store.table.version(spark).unused_paths() if "day=" in path
    ]
    assert [spark.read.parquet(path).count() for path in replaced_paths] == [2, 1]


def test_compaction_merges_fragmented_partitions(spark, store):
    store.ingest(sales(spark, MONDAY, MONDAY))
    assert store.fragmented_days(spark) == [MONDAY]
    store.compact(spark, [MONDAY])
    assert store.fragmented_days(spark) == []
    assert read_store_rows(spark, store) == [(MONDAY, 23.0, 6), (TUESDAY, 4.0, 1)]


def test_compacted_partitions_skip_recompaction_and_merge_on_read(spark, store):
    store.ingest(sales(spark, WEDNESDAY, WEDNESDAY))
    merged_rows = rows_of(store.read_merged(spark))
    assert [store.compact(spark) for _ in range(2)] == [2, 0]
    assert "Exchange" not in explain_plan(store.read_merged(spark))
    assert rows_of(store.read_merged(spark)) == merged_rows and len(merged_rows) == 3


def test_compaction_splits_only_large_partitions_into_multiple_files(spark, store):
    columns = [
        f"timestamp'{MONDAY}T00:00:00Z' AS {TIME}",
        "md5(string(id)) AS document_no",
        f"1L AS {COUNT}",
    ]
    store.load(spark.range(40_000).selectExpr(*columns))
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k"}
    ):
        store.compact(spark)
    large_day_file_count, small_day_file_count = (
        len(store.table.version(spark).read([day]).inputFiles())
        for day in (MONDAY, TUESDAY)
    )
    assert large_day_file_count > 2 and small_day_file_count == 1


def test_compaction_shuffles_and_sorts_once(spark, store):
    with written_plans() as plans:
        store.compact(spark)
    (plan,) = plans[""]
    assert re.findall(r"\(\d+\) (Exchange|Sort|\w+Aggregate)\b", plan) == [
        "Exchange",
        "Sort",
        "SortAggregate",
    ]


def test_compaction_repartitions_large_days_evenly_and_preaggregates_skewed_days(
    spark, store
):
    for day, document_expr in (
        (MONDAY, "id % 10000"),
        (WEDNESDAY, "if(id % 5 = 0, 0, id)"),
    ):
        columns = [
            f"timestamp'{day}T00:00:00Z' AS {TIME}",
            f"string({document_expr}) AS document_no",
            f"1L AS {COUNT}",
        ]
        store.load(spark.range(20_000).selectExpr(*columns))
    version = store.table.version(spark)
    merged_rows = rows_of(store.read_merged(spark))
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k"}
    ):
        balanced_days = find_balanced_days(version, version.partitions)
        assert balanced_days == {MONDAY: 20_002, TUESDAY: 1}
        assert (
            max(
                count
                for _, count in rows_of(
                    repartition_days(version, balanced_days).groupBy("task").count()
                )
            )
            <= 2_500
        )
        assert [store.compact(spark) for _ in range(2)] == [len(merged_rows), 0]
    assert rows_of(store.read(spark).drop("day")) == merged_rows


def test_compaction_sums_duplicates_and_distinguishes_null_from_empty_string(
    spark, tmp_path
):
    edge_case_rows = [
        *[
            make_rollup_row(MONDAY, item_no=code)
            for code in (None, "", " ", "i1", "I1")
        ],
        make_rollup_row(MONDAY, item_name="I1"),
        make_rollup_row(f"{MONDAY}T00:00:00.001", None),
        make_rollup_row("1969-12-31T23:59:59.999"),
        make_rollup_row("0001-01-01"),
        make_rollup_row() | {TIME: None},
    ]
    compacted_rows = rows_of(
        store_compaction(
            spark, write_landing(tmp_path, turnover_store=edge_case_rows * 2)
        )
    )
    assert compacted_rows == rows_of(
        merge_rollup_rows(make_df(spark, edge_case_rows * 2, STORE_SCHEMA))
    )
    assert [row[-1] for row in compacted_rows] == [2] * len(edge_case_rows)


def test_backfill_replaces_only_partitions_in_date_range(spark, store):
    for _ in range(2):
        store.backfill(
            sales(spark, MONDAY, WEDNESDAY, "2024-03-07"),
            date(2024, 3, 5),
            date(2024, 3, 7),
        )
    assert read_store_rows(spark, store) == [
        (MONDAY, 1.0, 1),
        (MONDAY, 2.0, 3),
        (WEDNESDAY, 10.0, 1),
    ]


def test_label_repair_is_persisted_and_idempotent(spark, store):
    item = {
        "dimension": "item",
        "code": "I1",
        "label": "Saw",
        "category_code": "K1",
        "group_code": "G1",
    }
    masters = MasterSnapshot.take(make_df(spark, [item], MASTER_SCHEMA))
    state_before = read_store_rows(spark, store), folders(spark, store, MONDAY)
    assert [store.repair_labels(masters).count() for _ in range(2)] == [1, 0]
    assert (
        read_store_rows(spark, store),
        folders(spark, store, MONDAY),
    ) == state_before
    assert rows_of(store.read(spark).select("item_name", CATEGORY)) == [
        (None, None),
        (None, None),
        ("Saw", "K1"),
    ]


@pytest.mark.parametrize("code", ["C1", "OTHER"])
def test_label_repair_updates_any_customer_now_in_master_data(spark, tmp_path, code):
    unknown_labels = dict.fromkeys(
        ["customer_name", "customer_city", "customer_country"], "UNKNOWN"
    ) | {CATEGORY: "K1"}
    store = RollupStore(str(tmp_path))
    store.load(
        make_df(
            spark,
            [
                make_rollup_row(customer_no=customer_no, **unknown_labels)
                for customer_no in ("C1", "OTHER", None)
            ],
            STORE_SCHEMA,
        )
    )
    customer = {
        "dimension": "customer",
        "code": code,
        "label": "Acme",
        "city": "UNKNOWN",
        "country": "XA",
    }
    repaired_df = store.repair_labels(
        MasterSnapshot.take(make_df(spark, [customer], MASTER_SCHEMA))
    )
    assert rows_of(repaired_df.select("customer_no", "customer_name")) == [
        (code, "Acme")
    ]
    assert store.read(spark).count() == 3


def test_reports_read_live_store_in_landing_zone_with_partition_pruning(
    spark, tmp_path
):
    landing_dir = write_landing(tmp_path, turnover_store=HISTORY)
    live_store = RollupStore(f"{landing_dir}/turnover_store")
    for _ in range(2):
        store_compaction(spark, landing_dir, live_store.path)
    live_store.ingest(sales(spark, WEDNESDAY))

    kpis_df = time_range_kpis(spark, landing_dir, {"week": (MONDAY, "2024-03-11")})
    assert rows_of(kpis_df) == [("week", 17.0, 0.0, 6, 0)]
    week = {"start": MONDAY, "end": "2024-03-11"}
    sql_reports = adhoc_sql_session(
        spark, landing_dir, **week
    ), sql_template_key_accounts(spark, landing_dir, **week)
    for report_df in (
        kpis_df,
        drill_to_detail(spark, landing_dir, {}, **week),
        *sql_reports,
    ):
        assert re.search(
            r"PartitionFilters: .*>= 2024-03-04.*<= 2024-03-10", explain_plan(report_df)
        )
