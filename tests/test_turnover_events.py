"""Tests for transforming CDC messages into turnover events and stored rows, using hand-computed expected results."""

import json

import pytest

from tallyflow.functions.utc import TimeRange
from tallyflow.operators.changes import decode, latest_per_key
from tallyflow.operators.events import decode_events
from tallyflow.operators.joins import BROADCAST_LIMIT_SETTING
from tallyflow.operators.rollup import to_rollup_rows, merge_rollup_rows
from tallyflow.operators.turnover import DocumentTypes, turnover_lines
from tallyflow.plans.expected import load_expected_sql
from tallyflow.plans.ledger.entries import turnover_event_json, turnover_event_table
from tallyflow.schemas import (
    COUNT,
    CUSTOMER,
    EVENT_COLUMNS,
    ITEM,
    ITEM_CATEGORY,
    LEDGER,
    LOCATION,
    MEASURES,
    POSITION,
    PRODUCT_GROUP,
    SALESPERSON,
    TIME,
    TOTALS,
    VENDOR,
)
from tallyflow.session import scoped_settings
from tallyflow.sources.landing import LandingZone
from tests.builders import (
    change,
    entry,
    make_df,
    messages,
    millis,
    make_source_row,
    utc,
    write_landing,
)
from tests.comparison import assert_matches_sql, explain_plan, rows_of

FIRST = "2024-01-01"
SECOND = "2024-01-02T00:00:00.123"
UNKNOWN = "UNKNOWN"


def make_insert_events(table, *rows) -> list[str]:
    return [change(make_source_row(table, *row)) for row in rows]


@pytest.fixture(scope="module")
def landing(tmp_path_factory) -> str:
    sale = make_source_row(
        LEDGER,
        1,
        millis(FIRST),
        2,
        "I1",
        "C1",
        100.0,
        -60.0,
        0.0,
        -2.0,
        "SP1",
        "L1",
        "D1",
    )
    updated_sale = sale | make_source_row(LEDGER, sales_amount=120.0)
    other_inserts = make_insert_events(
        LEDGER,
        (2, millis(FIRST), 4, "I1", "C1", 40.0, 20.0, 0.0, 1.0, "SP1", "L1", "D2"),
        (3, millis(SECOND), 6, "I2", "V1", 0.0, 55.5, None, 5.0, "SP1", "L9", "D3"),
        (4, millis(SECOND), 8, "I2", "C1", 0.0, -11.0, -10.0, -1.0, "SP1", None, "D4"),
        (5, millis(SECOND), 1, "I3", "C1", 7.0, 3.0, 2.0, 1.0, "SP1", "L1", "D5"),
        (6, millis(FIRST), 2, "I4", "C9", None, 1.0, 1.0, 1.0, None, "L1", "D6"),
        (7, millis(FIRST), 4, "I9", None, 0.0, 1.0, 1.0, 1.0, "SP2", "l1", "D7"),
        (8, millis(FIRST), 6, "I1", "V1", 5.0, 9.0, 0.0, 1.0, "SP1", "L1", "D8"),
    )
    # The malformed message is synthetic test data.
    ledger_changes = [
        change(sale),
        *other_inserts,
        change(updated_sale, sale, "u"),
        change(None, updated_sale, "d"),
        None,
        "not json",
    ]
    items = [
        ("I1", "Old", "K1", "G1"),
        ("I1", "Bike", "K1", "G1"),
        ("I2", " n/a ", "", "G2"),
        ("I3", "Lamp", "K2"),
    ]
    customer_delete = change(
        None, make_source_row(CUSTOMER, "C1", "Acme", "Ash", "XA"), "d"
    )
    setup_tables = {
        SALESPERSON: [("SP1", "Zoe"), ("OTHER", "House")],
        LOCATION: [("L1", "Quay")],
        ITEM_CATEGORY: [("K1", "Cycles"), ("K2", "")],
        PRODUCT_GROUP: [("G1", "Road"), ("G2", "NA"), (UNKNOWN, "Unsorted")],
    }
    return write_landing(
        tmp_path_factory.mktemp("worked"),
        value_entry_changes=messages(ledger_changes),
        item_changes=messages(
            make_insert_events(ITEM, *items, ("I4", "  Desk ", "K1", "G1")), ITEM.topic
        ),
        customer_changes=messages(
            [
                *make_insert_events(CUSTOMER, ("C1", "Acme", "NAV", "XA")),
                customer_delete,
            ],
            CUSTOMER.topic,
        ),
        vendor_changes=messages(
            make_insert_events(VENDOR, ("V1", "Non Affecté"), ("C1", "Namesake")),
            VENDOR.topic,
        ),
        setup_changes=[
            row
            for table, rows in setup_tables.items()
            for row in messages(make_insert_events(table, *rows), table.topic)
        ],
    )


@pytest.fixture(scope="module")
def events(spark, landing):
    return turnover_event_table(spark, landing, cuts=())


def collect_ordered_by_offset(df, *columns: str) -> list[tuple]:
    return [row[1:] for row in rows_of(df.select("msg_offset", *columns))]


def test_each_message_produces_one_event_with_signed_turnover(events):
    turnover_rows = collect_ordered_by_offset(
        events, TIME, "transaction_type", *MEASURES
    )
    assert turnover_rows == [
        (utc(FIRST), "SALE", 100.0, 0.0, -2.0),
        (utc(FIRST), "SALE_RETURN", -40.0, 0.0, 1.0),
        (utc(SECOND), "PURCHASE", 0.0, 55.5, 5.0),
        (utc(SECOND), "PURCHASE_RETURN", 0.0, -10.0, -1.0),
        (utc(SECOND), "OTHER", 0.0, 0.0, 1.0),
        (utc(FIRST), "SALE", None, 0.0, 1.0),
        (utc(FIRST), "SALE_RETURN", 0.0, 0.0, 1.0),
        (utc(FIRST), "PURCHASE", 0.0, 0.0, 1.0),
        *[(utc(FIRST), "SALE", 120.0, 0.0, -2.0)] * 2,
        *[(None, "OTHER", 0.0, 0.0, None)] * 2,
    ]
    assert "-0.0" not in str(turnover_rows)


def test_enriches_events_with_item_category_and_group(events):
    assert collect_ordered_by_offset(events, *EVENT_COLUMNS[1:7])[:7] == [
        *[("I1", "Bike", "K1", "Cycles", "G1", "Road")] * 2,
        *[("I2", UNKNOWN, UNKNOWN, UNKNOWN, "G2", UNKNOWN)] * 2,
        ("I3", "Lamp", "K2", UNKNOWN, UNKNOWN, "Unsorted"),
        ("I4", "  Desk ", "K1", "Cycles", "G1", "Road"),
        ("I9", UNKNOWN, None, UNKNOWN, None, UNKNOWN),
    ]


def test_resolves_customer_or_vendor_by_transaction_type(events):
    assert collect_ordered_by_offset(events, *EVENT_COLUMNS[7:17])[:7] == [
        *[("C1", "Acme", "Ash", "XA", "OTHER", UNKNOWN, "SP1", "Zoe", "L1", "Quay")]
        * 2,
        (
            "OTHER",
            UNKNOWN,
            UNKNOWN,
            UNKNOWN,
            "V1",
            UNKNOWN,
            "OTHER",
            "House",
            "L9",
            UNKNOWN,
        ),
        (
            "OTHER",
            UNKNOWN,
            UNKNOWN,
            UNKNOWN,
            "C1",
            "Namesake",
            "OTHER",
            "House",
            None,
            UNKNOWN,
        ),
        (
            "OTHER",
            UNKNOWN,
            UNKNOWN,
            UNKNOWN,
            "OTHER",
            UNKNOWN,
            "OTHER",
            "House",
            "L1",
            "Quay",
        ),
        (
            "C9",
            UNKNOWN,
            UNKNOWN,
            UNKNOWN,
            "OTHER",
            UNKNOWN,
            None,
            UNKNOWN,
            "L1",
            "Quay",
        ),
        (
            None,
            UNKNOWN,
            UNKNOWN,
            UNKNOWN,
            "OTHER",
            UNKNOWN,
            "SP2",
            UNKNOWN,
            "l1",
            UNKNOWN,
        ),
    ]


def test_rollup_aggregates_by_key_and_drops_events_without_timestamp(events):
    rollup_df = merge_rollup_rows(to_rollup_rows(events))
    totals_by_document = {
        row[0]: row[1:]
        for row in rows_of(rollup_df.select("document_no", *TOTALS, COUNT))
    }
    assert len(totals_by_document) == 8
    assert totals_by_document["D1"] == (340.0, 0.0, -6.0, 3)
    assert totals_by_document["D6"] == (None, 0.0, 1.0, 1)


def test_json_preserves_column_order_and_omits_nulls(spark, landing):
    payload = json.loads(
        collect_ordered_by_offset(turnover_event_json(spark, landing), "msg_value")[5][
            0
        ]
    )
    assert list(payload) == [
        name
        for name in EVENT_COLUMNS
        if name not in ("salesperson_code", "sales_turnover")
    ]
    assert payload[TIME] == "2024-01-01T00:00:00.000Z"


def test_json_round_trip_preserves_events(spark, awkward):
    decoded_df = decode_events(turnover_event_json(spark, awkward)).select(
        *POSITION, *EVENT_COLUMNS
    )
    assert_matches_sql(decoded_df, awkward, load_expected_sql("turnover_event_table"))


def test_joins_dimensions_above_and_below_broadcast_threshold(spark, sample):
    with scoped_settings(spark, {BROADCAST_LIMIT_SETTING: "25000"}):
        assert_matches_sql(
            turnover_event_table(spark, sample, cuts=()),
            sample,
            load_expected_sql("turnover_event_table"),
        )


def test_load_is_idempotent_and_writes_plain_parquet(spark, landing, tmp_path, caplog):
    caplog.set_level("INFO", "tallyflow")
    for _ in range(2):
        turnover_event_table(spark, landing, str(tmp_path), cuts=())
    assert spark.read.parquet(str(tmp_path)).count() == 12
    assert [record.args[1] for record in caplog.records] == [12, 0]


def test_incremental_run_loads_only_new_messages(spark, tmp_path):
    for offset, cutoffs in enumerate([(), ("2024-11-01",)]):
        landing_dir = write_landing(
            tmp_path / "landing",
            value_entry_changes=messages([change(entry())], first=offset),
        )
        events_df = turnover_event_table(
            spark, landing_dir, str(tmp_path / "events"), cutoffs
        )
    assert rows_of(events_df.select("msg_offset")) == [(0,), (1,)]


def test_document_type_codes_are_configurable(spark):
    ledger_df = make_df(
        spark, messages([change(entry(document_type=code)) for code in (2, 12, 14)])
    )
    lines_df = turnover_lines(
        ledger_df, DocumentTypes(sales_invoice=12, sales_credit_memo=14)
    )
    assert collect_ordered_by_offset(lines_df, "transaction_type") == [
        ("OTHER",),
        ("SALE",),
        ("SALE_RETURN",),
    ]
    with pytest.raises(ValueError, match="must differ"):
        DocumentTypes(sales_invoice=4)


def test_decode_does_not_mix_fields_from_before_and_after_images(spark):
    update = change(entry(sales_amount="12.5", item_no=None), entry(), "u")
    decoded_df = decode(
        make_df(spark, messages([update, change("text", entry(), "u")])), LEDGER.fields
    )
    assert collect_ordered_by_offset(
        decoded_df, "image_side", "item_no", "sales_amount", "quantity"
    ) == [
        ("after", None, None, -1.0),
        ("before", "I1", 100.0, -1.0),
    ]


def test_arrival_time_filter_is_pushed_down_and_payload_filter_does_not_reparse_json(
    spark, landing
):
    lines_df = turnover_lines(
        LandingZone(spark, landing).ledger.read(spark), keep=["msg_time"]
    )
    plan = explain_plan(
        lines_df.filter(TimeRange(end="2024-11-01").holds("msg_time")).filter(
            "transaction_type = 'SALE'"
        )
    )
    assert "LessThan(msg_time" in plan
    assert plan.count("from_json") == explain_plan(lines_df).count("from_json") > 0


def test_latest_per_key_uses_log_order_regardless_of_shuffle(spark):
    changelog_df = (
        spark.range(20_000)
        .selectExpr("id % 2 AS key", "id % 3 AS msg_partition", "id AS msg_offset")
        .repartition(7)
    )
    assert rows_of(latest_per_key(changelog_df, ["key"])) == [
        (0, 2, 19_994),
        (1, 2, 19_997),
    ]
