"""Test topic data quality checks on cases that the SQL comparisons cannot cover."""

import random
from itertools import pairwise

import pytest

from tallyflow.functions.utc import to_datetime
from tallyflow.operators.quality import (
    find_chain_breaks,
    extract_field_changes,
    profile_image_fields,
    find_offset_gaps,
)
from tallyflow.schemas import LEDGER
from tests.builders import change, entry, make_df, messages
from tests.comparison import sort_rows, rows_of


@pytest.mark.parametrize("tasks", [1, 5])
def test_finds_offset_gaps_across_blocks_and_tasks(spark, tasks):
    rng = random.Random(5)
    logs = {
        partition: sorted(rng.sample(range(300), 220)) + [2**33 + 5, 2**40]
        for partition in range(3)
    }
    rows = [
        (partition, offset, to_datetime(offset % 999))
        for partition, log in logs.items()
        for offset in log
    ]
    expected = [
        (p, low + 1, high - 1)
        for p, log in logs.items()
        for low, high in pairwise(log)
        if high - low > 1
    ]

    df = make_df(
        spark, rows, "msg_partition bigint, msg_offset bigint, msg_time timestamp"
    ).repartition(tasks)
    gaps = find_offset_gaps(df, ["msg_partition"], block=16)
    assert rows_of(
        gaps.select("msg_partition", "first_missing", "last_missing")
    ) == sort_rows(expected)


def test_profile_uses_last_value_of_duplicate_json_key(spark):
    # Synthetic message with duplicate, escaped and empty JSON keys.
    payload = r'{"payload": {"after": {"a": 1, "b\"": "{\"c\": 1}", "a": "1", "é": null, "": [{"d": 1}]}}}'
    profile = profile_image_fields(make_df(spark, messages([payload]))).select(
        "field_name", "json_kind", "images"
    )
    assert rows_of(profile) == [
        ("", "array", 1),
        ("a", "string", 1),
        ('b"', "string", 1),
        ("é", "null", 1),
    ]


def test_detects_updates_with_literal_or_unicode_escaped_op(spark):
    update = change(entry(quantity=2.0), entry(), "u")
    delete_with_u_value = change(entry(item_no="u"), entry(), "d")
    log = make_df(
        spark,
        messages([update, update.replace('"u"', r'"\u0075"'), delete_with_u_value]),
    )
    assert rows_of(
        extract_field_changes(log, LEDGER).select("msg_offset", "new_number")
    ) == [(0, 2.0), (1, 2.0)]


def test_chain_breaks_are_reported_only_for_missing_changes(spark):
    original, updated, missing = (
        entry(1, sales_amount=amount) for amount in (1.0, 2.0, 3.0)
    )
    consistent = [change(original), change(updated, original, "u"), change(original)]
    inconsistent = [
        change(None, missing, "d"),
        change(updated, missing, "u"),
        change(missing),
    ]
    breaks = find_chain_breaks(
        make_df(spark, messages(consistent + inconsistent)), LEDGER
    )
    assert rows_of(breaks.select("msg_offset", "fault", "previous_offset")) == [
        (3, "different_row", 1),
        (4, "unseen_row", 3),
        (5, "unretracted_row", 4),
    ]
