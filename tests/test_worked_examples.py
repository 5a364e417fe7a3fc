"""Test jobs on small synthetic datasets against manually calculated expected results."""

import json
import math
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyflow.plans.catalog import jobs
from tallyflow.plans.ledger.entries import ADDED_FIELDS
from tallyflow.schemas import (
    CATEGORY,
    CUSTOMER,
    GROUP,
    ITEM,
    ITEM_CATEGORY,
    LEDGER,
    PRODUCT_GROUP,
)
from tallyflow.sources.landing import LandingZone
from tallyflow.sources.topics import ParquetTopic
from tests.builders import (
    change,
    entry,
    messages,
    millis,
    make_source_row,
    make_rollup_row,
    utc,
    write_landing,
)
from tests.comparison import assert_same_rows, collect_records, rows_of

JOBS = jobs()


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on the given tables and returns its rows."""

    def run_job(job_name: str, tables: dict, **job_options) -> list[tuple]:
        return rows_of(
            JOBS[job_name](
                spark, write_landing(tmp_path / "landing", **tables), **job_options
            )
        )

    return run_job


def test_label_audit_flags_renamed_items_categories_and_groups(run):
    old_labels = {
        "item_name": "Saw",
        "item_category_name": "Fasteners",
        "item_group_name": "Nails",
    }
    row = {"item_no": "I1", CATEGORY: "K4", GROUP: "G1", **old_labels}
    tables = {
        "turnover_store": [
            make_rollup_row(count=2, **row),
            make_rollup_row("2024-01-05", **row | {"item_name": "Hacksaw"}),
        ],
        "item_changes": messages(
            [change(make_source_row(ITEM, "I1", "Hacksaw"))], ITEM.topic
        ),
        "setup_changes": [
            *messages(
                [change(make_source_row(ITEM_CATEGORY, "K4", "Fixings"))],
                ITEM_CATEGORY.topic,
            ),
            *messages(
                [change(make_source_row(PRODUCT_GROUP, "G1", "Pins"))],
                PRODUCT_GROUP.topic,
            ),
        ],
    }
    first_date = date(2024, 1, 1)
    last_date = date(2024, 1, 5)
    assert run("outdated_label_audit", tables) == [
        ("item", "I1", "Saw", 2, first_date, first_date, "Hacksaw"),
        ("item_category", "K4", "Fasteners", 3, first_date, last_date, "Fixings"),
        ("product_group", "G1", "Nails", 3, first_date, last_date, "Pins"),
    ]


def test_month_close_restatement_groups_by_change_type(run):
    def make_sale(entry_no, amount, posting_date="2024-08-20"):
        return entry(entry_no, sales_amount=amount, posting_date=millis(posting_date))

    on_time_changes = [
        change(make_sale(entry_no, 10.0 * entry_no)) for entry_no in (1, 2, 3, 4)
    ]
    late_changes = [
        change(make_sale(2, 25.0), op="u"),
        change(None, make_sale(3, 30.0), "d"),
    ]
    late_changes += [
        change(make_sale(4, 40.0, "2024-09-02"), op="u"),
        change(make_sale(5, 7.0)),
    ]
    log = [
        *messages(on_time_changes, at="2024-09-05T23:59:59"),
        *messages(late_changes, first=4, at="2024-09-06"),
    ]
    august = date(2024, 8, 1)
    assert run("month_close_restatement", {"value_entry_changes": log}) == [
        (august, "added", 1, 0, 0, 7, 0),
        (august, "corrected", 1, 20, 0, 25, 0),
        (august, "deleted", 1, 30, 0, 0, 0),
        (august, "moved", 1, 40, 0, 0, 0),
        (august, "unchanged", 1, 10, 0, 10, 0),
        (date(2024, 9, 1), "unchanged", 1, 40, 0, 40, 0),
    ]


def test_schema_evolution_adds_columns_and_is_idempotent(run, tmp_path):
    batch1 = [
        change(
            {
                "Entry No_": 1,
                "Description": "",
                "description": "x",
                "Tags": [1],
                "Cost Posted": None,
            }
        ),
        None,
    ]
    batch2 = [
        '{"payload": {"after": {"Cost Posted": 1.50, "Return Reason Code": true, "Description": "{\\"1"}}}'
    ]
    batch2 += [change(None, {"Cost Posted": {"in": 1}, "Description": " 7 "}, "d")]
    log = [*messages(batch1), *messages(batch2, first=2, at="2024-10-01")]
    for tables in ({"value_entry_changes": log}, {}):
        assert run(
            "ledger_schema_evolution", tables, output=str(tmp_path / "table")
        ) == [
            (0, 0, 1, 1, None, None, None, None, "", 2),
            (0, 2, 2, None, None, None, "1.50", "true", '{"1', 4),
            (0, 3, 2, None, None, None, None, None, " 7 ", 4),
        ]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_schema_evolution_matches_python_reference(spark, request, tables):
    def parse_scalar_fields(msg_value):
        try:
            payload = json.loads(
                msg_value, parse_int=str, parse_float=str, parse_constant=int
            )["payload"]
            image = next(
                row
                for row in map(payload.get, ("after", "before"))
                if isinstance(row, dict)
            )
        except (TypeError, ValueError, KeyError, AttributeError, StopIteration):
            return None
        scalars = {
            name: value
            for name, value in image.items()
            if isinstance(value, str | bool)
        }
        return {
            name: value if isinstance(value, str) else json.dumps(value)
            for name, value in scalars.items()
        }

    landing_dir = request.getfixturevalue(tables)
    added_fields = set()
    expected = []
    log = collect_records(LandingZone(spark, landing_dir).ledger.read(spark))
    for load_no in (1, 2):
        batch = [
            row
            for row in log
            if (row["msg_time"] < utc("2024-10-01")) == (load_no == 1)
        ]
        images = [
            (row, image)
            for row in batch
            if (image := parse_scalar_fields(row["msg_value"])) is not None
        ]
        added_fields |= {name for _, image in images for name in image} - {
            field.source for field in LEDGER.fields
        }
        for row, image in images:
            added_values = map(image.get, ADDED_FIELDS.values())
            expected.append(
                (
                    row["msg_partition"],
                    row["msg_offset"],
                    load_no,
                    *added_values,
                    len(added_fields),
                )
            )
    result_df = JOBS["ledger_schema_evolution"](spark, landing_dir).drop(
        "entry_no", "posting_date", "sales_amount"
    )
    assert_same_rows(rows_of(result_df), expected)


def test_quarantine_write_is_idempotent(run, tmp_path):
    log = messages(
        [
            change(entry()),
            change(entry()) + '],"x":[1',
            change(entry(posting_date=10**18)),
        ]
    )
    for tables in ({"value_entry_changes": log}, {}):
        quarantined_rows = run(
            "ledger_message_quarantine", tables, output=str(tmp_path / "checked")
        )
        assert [row[1:3] for row in quarantined_rows] == [
            (1, "not_json"),
            (2, "no_posting_date"),
        ]


def test_time_shift_compares_leap_day_with_previous_day_and_year(run):
    rows = [
        make_rollup_row("2023-02-28", 4.0),
        make_rollup_row("2024-02-28", 0.0),
        make_rollup_row("2024-02-29", 10.0),
    ]
    shifts = {"day": ["1 day", "1 year"]}
    result = run(
        "metric_time_shift",
        {"turnover_store": rows},
        metrics=["net_sales"],
        shifts=shifts,
    )
    assert [row[5:] for row in result if row[2] == date(2024, 2, 29)] == [
        (date(2024, 2, 28), 10.0, 0.0, None),
        (date(2023, 2, 28), 10.0, 4.0, 2.5),
    ]
    with pytest.raises(ValueError, match="a shift is"):
        run("metric_time_shift", {}, shifts={"day": ["soon"]})


def test_pivot_is_case_sensitive_and_totals_count_distinct_customers(run):
    cells = [("Saw", "l1"), ("Saw", "L1"), (None, None)]
    rows = [
        make_rollup_row(item_name=item, location_code=location, customer_no="C1")
        for item, location in cells
    ]
    result = run("pivot_table_request", {"turnover_store": rows}, down="item_name")
    assert sorted({row[2:5] for row in result}, key=lambda header: header[2]) == [
        (False, "L1", 1),
        (False, "l1", 2),
        (False, None, 3),
        (True, None, 4),
    ]
    saw_metrics = {row[4]: row[5:] for row in result if row[1] == "Saw"}
    assert saw_metrics == {1: (1.0, 1), 2: (1.0, 1), 3: (None, None), 4: (2.0, 1)}
    assert (len(result), result[-1]) == (12, (True, None, True, None, 4, 3.0, 1))


def test_upload_maps_columns_by_header_and_reports_all_validation_errors(run):
    csv_lines = [
        "note,period,amount,amount,customer_no",
        'x,1704067200000,"-1.5",9,007',
    ]
    csv_lines += ["", "x,2024-02-30,1.234,9,C1", ",,,,", "a,b"]
    rows = [("a.csv", line_no, line) for line_no, line in enumerate(csv_lines, 5)]
    rows += [("b.csv", 1, '"open'), ("b.csv", 2, "1")]
    assert run("declared_schema_upload", {"budget_upload": rows}) == [
        ("a.csv", 6, Decimal("-1.50"), 7, utc("2024-01-01"), None, []),
        ("a.csv", 8, None, None, None, None, ["amount", "customer_no", "period"]),
        ("a.csv", 9, None, None, None, None, ["amount", "period"]),
        ("a.csv", 10, None, None, None, None, ["shape"]),
        ("b.csv", 2, None, None, None, None, ["shape"]),
    ]


def test_snapshot_publishes_arbitrary_table_idempotently(spark, tmp_path):
    # The second timestamp does not exist in the session time zone because it falls in a DST gap.
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_500),
        datetime(2024, 3, 10, 2, 30),
    ]
    table = pa.table(
        {
            "No.": [7, None],
            "at": timestamps,
            "amount": [math.nan, 0.1],
            "note": [' "é" ', None],
        }
    )
    pq.write_table(table, tmp_path / "moves.parquet")
    for _ in range(2):
        published_df = JOBS["source_tables_snapshot"](
            spark, str(tmp_path), str(tmp_path), {"moves": ["No."]}, "my."
        )
    assert rows_of(published_df) == [
        ("my.moves", '{"payload":{"No.":7}}', "r", 7, -1, None, ' "é" '),
        (
            "my.moves",
            '{"payload":{"No.":null}}',
            "r",
            None,
            millis("2024-03-10T02:30"),
            0.1,
            None,
        ),
    ]
    msg_value = (
        ParquetTopic(f"{tmp_path}/my.moves")
        .read(spark)
        .filter("msg_offset = 0")
        .first()
        .msg_value
    )
    after = {"No.": 7, "at": -1, "amount": None, "note": ' "é" '}
    assert json.loads(msg_value) == {
        "payload": {"before": None, "after": after, "op": "r"}
    }


def test_mirroring_and_routing_support_arbitrary_topic_names(run):
    def make_keyed_messages(topic, *pairs):
        return [
            row | {"msg_key": key}
            for (key, _), row in zip(
                pairs, messages([value for _, value in pairs], topic)
            )
        ]

    event = change({"No_": "I1", "Stock": 3})
    log = make_keyed_messages(
        "shop-1.Item", ("a", event), ("a", "cut {"), ("b", event), ("b", None)
    ) + make_keyed_messages("shop-2.Item", ("a", event))
    targets = dict.fromkeys(["shop-1.Item", "shop-2.Item"], "items")
    fields = {"items": [("Stock", "stock", "int")]}
    mirrored = run(
        "mapped_topic_mirror_stream",
        {"item_changes": log},
        targets=targets,
        fields=fields,
        intake_limit=3,
    )
    assert mirrored == [
        ("shop-1.Item", "a", "items", 3, 0, 0),
        ("shop-2.Item", "a", "items", 3, 0, 0),
    ]
    routed = run("change_topic_routing", {}, topics={"shop-1.Item": "item"})
    assert routed == [
        ("shop-1.Item", True, 4, 2, 0, 1),
        ("shop-2.Item", False, 1, 0, 0, 0),
    ]


def test_sales_customer_join_handles_out_of_order_events(run, tmp_path):
    def make_customer_messages(offset, customer_no, name, msg_time):
        return messages(
            [change(make_source_row(CUSTOMER, customer_no, name))],
            CUSTOMER.topic,
            offset,
            at=msg_time,
        )

    def run_join(tables):
        return [
            row[4:7]
            for row in run(
                "sales_await_customer_stream", tables, output=str(tmp_path / "wait")
            )
        ]

    sales = messages(
        [change(entry(source_no=customer_no)) for customer_no in ("C1", "C2", "C3")],
        at="2024-08-01",
    )
    expired = ("expired", utc("2024-08-08"), "UNKNOWN")
    initial_result = run_join(
        {
            "value_entry_changes": sales,
            "customer_changes": make_customer_messages(0, "C1", "Old", "2024-07-01"),
        }
    )
    assert initial_result == [("known", utc("2024-08-01"), "Old"), expired, expired]
    late_messages = [
        *make_customer_messages(1, "C1", "New", "2024-08-01"),
        *make_customer_messages(2, "C2", "Just in time", "2024-08-08"),
        *make_customer_messages(3, "C3", "Too late", "2024-08-08T00:00:01"),
    ]
    assert run_join({"customer_changes": late_messages}) == [
        ("known", utc("2024-08-01"), "New"),
        ("waited", utc("2024-08-08"), "Just in time"),
        expired,
    ]


def test_stock_aging_uses_fifo(run):
    movements = [
        ("2024-01-01", 10.0),
        ("2024-12-22", 4.0),
        ("2024-12-30", -9.0),
        ("2025-01-01", -5.0),
    ]
    rows = [
        make_rollup_row(day, total_quantity=quantity, item_no="I1", location_code="L1")
        for day, quantity in movements
    ]
    mean_age = (366 + 4 * 10) / 5
    assert run("stock_aging", {"turnover_store": rows}) == [
        ("I1", "L1", 5.0, date(2024, 1, 1), mean_age, 1.0)
    ]


def test_box_plot_detects_outlier_invoice(run):
    invoice_lines = [
        ("D1", 1.0),
        ("D2", 2.0),
        ("D3", 1.0),
        ("D3", 2.0),
        ("D4", 4.0),
        ("D5", 100.0),
        (None, 50.0),
    ]
    rows = [
        make_rollup_row(sales=amount, document_no=doc_no, location_code="L1")
        for doc_no, amount in invoice_lines
    ]
    assert run("invoice_value_box_plot", {"turnover_store": rows}) == [
        ("L1", 5, 1.0, 2.0, 3.0, 4.0, 4.0, 1)
    ]


def test_reconciles_store_with_ledger_by_day(run):
    log = messages(
        [
            change(entry(1)),
            change(entry(2)),
            change(entry(3, posting_date=millis("2024-01-02"))),
            None,
        ]
    )
    rows = [make_rollup_row("2024-01-01", 200.0, 2), make_rollup_row("2024-01-03", 5.0)]
    assert run(
        "store_ledger_reconciliation",
        {"value_entry_changes": log, "turnover_store": rows},
    ) == [
        (date(2024, 1, 1), "SALE", 2, 2, 200.0, 200.0, 0.0, True),
        (date(2024, 1, 2), "SALE", 1, 0, 100.0, 0.0, -100.0, False),
        (date(2024, 1, 3), "SALE", 0, 1, 0.0, 5.0, 5.0, False),
    ]


def test_rollup_ratio_reports_potential_compaction_savings(run):
    rows = [
        make_rollup_row(count=5),
        make_rollup_row(count=1),
        make_rollup_row(count=2),
        make_rollup_row(count=2, item_no="I1"),
    ]
    assert run("store_rollup_ratio", {"turnover_store": rows}) == [
        (date(2024, 1, 1), 10, 4, 2, 2.5, 0.5)
    ]


def test_reports_hot_key_per_partition(run):
    log = [
        *messages([None] * 4, ITEM.topic),
        *messages([None], ITEM.topic, partition=1),
    ]
    keyed_messages = [
        row | {"msg_key": key} for row, key in zip(log, ["b", "a", "b", None, None])
    ]
    expected = [
        (ITEM.topic, 0, 4, 2, "b", 2, 0.8),
        (ITEM.topic, 1, 1, 0, None, None, 0.2),
    ]
    assert_same_rows(
        run("topic_partition_load", {"item_changes": keyed_messages}), expected
    )


def test_master_record_is_late_only_if_it_arrives_after_first_use(run):
    tables = {
        "value_entry_changes": messages([change(entry())], at="2024-08-01T10:00"),
        "item_changes": messages(
            [change(make_source_row(ITEM, "I1"))], ITEM.topic, at="2024-08-01T10:02"
        ),
        "customer_changes": messages(
            [change(make_source_row(CUSTOMER, "C1"))],
            CUSTOMER.topic,
            at="2024-08-01T10:00",
        ),
    }
    first_used_at = utc("2024-08-01T10:00")
    arrived_at = utc("2024-08-01T10:02")
    assert run("late_master_records", tables) == [
        ("item", "I1", first_used_at, arrived_at, 120.0)
    ]


def test_detects_duplicate_customers_by_normalized_name_and_country(run):
    records = [
        ("C1", "Acme", "Ulm", "XA"),
        ("C2", " ACME", "Pau", "xa"),
        ("C3", "Acme", "Ulm", "XB"),
    ]
    records += [("C4", "n/a"), ("C5", "")]
    log = [change(make_source_row(CUSTOMER, *record)) for record in records]
    log.append(change(None, make_source_row(CUSTOMER, "C0", "Acme", "", "XA"), "d"))
    result = run(
        "duplicate_customer_records",
        {"customer_changes": messages(log, CUSTOMER.topic)},
    )
    assert result == [(*records[0], "C1", 2), (*records[1], "C1", 2)]
