"""Tests for seeding a CDC topic from a table snapshot."""

from tallyflow.functions.utc import to_datetime
from tallyflow.operators.changes import decode
from tallyflow.operators.snapshot import seed_topic
from tallyflow.schemas import LEDGER, POSITION, fields_ddl
from tests.builders import change, entry, make_df, messages
from tests.comparison import sort_rows, collect_records, rows_of

FIELD_NAMES = [field.name for field in LEDGER.fields]


def test_snapshot_round_trips_and_precedes_change_events(spark):
    edge_values = {
        "posting_date": to_datetime("1753-01-01T00:00:00.001"),
        "item_no": ' "a\\b"\n',
        "sales_amount": 0.1 + 0.2,
    }
    rows = [
        {"entry_no": n, "document_no": ""} | (edge_values if n % 2 else {})
        for n in range(30)
    ]
    source_df = make_df(spark, rows, fields_ddl(LEDGER.fields))
    cdc_messages = [
        *messages(
            [change(entry(n), entry(n), "u") for n in range(10)] + [None],
            first=500,
            partition=0,
        ),
        *messages(
            [change(None, entry(n), "d") for n in range(5, 15)], first=0, partition=2
        ),
    ]

    seeded_df = decode(
        seed_topic(
            source_df, make_df(spark, cdc_messages), LEDGER, "2024-07-31", partitions=4
        ),
        LEDGER.fields,
    )
    changelog = collect_records(
        seeded_df.select(*POSITION, "op", "msg_value", *FIELD_NAMES)
    )
    snapshot = [message for message in changelog if message["op"] == "r"]

    assert sort_rows(
        [message[name] for name in FIELD_NAMES] for message in snapshot
    ) == rows_of(source_df)
    assert [m["msg_value"] for m in changelog if m["op"] != "r"] == [
        message["msg_value"] for message in cdc_messages
    ]
    assert len(
        {(message["msg_partition"], message["msg_offset"]) for message in changelog}
    ) == len(changelog)
    assert {
        next(message["op"] for message in changelog if message["entry_no"] == n)
        for n in range(30)
    } == {"r"}
