"""Test that a replica holds the latest change per key, regardless of batching or arrival order."""

import random
from dataclasses import replace

import pytest

from tallyflow.operators.replica import Replica
from tests.builders import make_df
from tests.comparison import sort_rows, rows_of

SCHEMA = (
    "msg_partition bigint, msg_offset bigint, key bigint, value string, deleted boolean"
)


@pytest.mark.parametrize(("span", "recent_limit"), [(None, 0), (5, 12)])
def test_out_of_order_merges_keep_latest_change_per_key(
    spark, tmp_path, span, recent_limit
):
    rng = random.Random(6)
    log = [
        (
            rng.randrange(2),
            n,
            rng.randrange(-5, 25),
            rng.choice(["a", None]),
            n % 4 == 0,
        )
        for n in range(90)
    ]
    rng.shuffle(log)
    replica = Replica(
        str(tmp_path), SCHEMA, ["key"], buckets=4, span=span, recent_limit=recent_limit
    )
    seen = []
    for batch in (log[:60], log[60:66], log[66:70], log[70:], log[:6]):
        replica.merge(make_df(spark, batch, SCHEMA))
        seen += batch
        latest = {row[2]: row for row in sort_rows(seen)}.values()
        assert rows_of(
            replica.records(spark).select("msg_partition", "msg_offset", "key")
        ) == sort_rows(row[:3] for row in latest)
    assert rows_of(replica.live(spark)) == sort_rows(
        row[:-1] for row in latest if not row[-1]
    )


def test_small_merge_rewrites_no_buckets_and_large_merge_only_affected_buckets(
    spark, tmp_path
):
    replica = Replica(
        str(tmp_path), SCHEMA, ["key"], buckets=4, span=10, recent_limit=3
    )

    def merge_and_get_paths(offset: int, keys) -> list[list[str]]:
        replica.merge(
            make_df(spark, [(0, offset, key, "a", False) for key in keys], SCHEMA)
        )
        return [replica.table.version(spark).folders([bucket]) for bucket in "01"]

    initial = merge_and_get_paths(1, range(20))
    after_small = merge_and_get_paths(2, [1])
    after_large = merge_and_get_paths(3, range(5))
    assert after_small == initial
    assert after_large[0] != initial[0] and after_large[1] == initial[1]
    with pytest.raises(ValueError, match="layout"):
        replace(replica, buckets=8).live(spark)
