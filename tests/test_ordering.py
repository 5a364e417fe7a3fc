"""Test window calculations across slices against plain Python reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyflow.operators.ordering import SlicedWindow, as_of_join, top_n_per_group
from tests.builders import make_df
from tests.comparison import sort_rows, explain_plan, rows_of

KEYS = ["hot"] * 4 + ["a", "b", "", None]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums_and_last_values_carry_across_slices(spark, as_if_large, keys):
    rng = random.Random(1)
    rows = [
        (rng.choice(KEYS), n, rng.randint(-9, 9) if rng.random() < 0.03 else None)
        for n in range(600)
    ]
    running_sums = Counter()
    last_values = {}
    expected_sums = []
    expected_last_values = []
    for key, n, value in rows:
        group = key if keys else "all"
        expected_sums.append((n, running_sums[group]))
        expected_last_values.append((n, last_values.get(group)))
        if value is not None:
            running_sums[group] += value
            last_values[group] = value

    window = SlicedWindow(keys, ["n"])
    sliced = window.cut(
        make_df(spark, rng.sample(rows, len(rows)), "key string, n int, value int")
    )
    assert (
        rows_of(window.sum_before(sliced, result=F.col("value")).select("n", "result"))
        == expected_sums
    )
    assert (
        rows_of(window.last_before(sliced, result=F.col("value")).select("n", "result"))
        == expected_last_values
    )
    assert (
        max(size for _, size in rows_of(sliced.groupBy("_slice").count()))
        < len(rows) / 4
    )


def test_as_of_join_matches_latest_version_at_or_before_row_time(spark, as_if_large):
    rng = random.Random(2)
    times = [*range(12), None]
    rows = [(n, rng.choice([*KEYS, "unseen"]), rng.choice(times)) for n in range(500)]
    versions = [(rng.choice(KEYS), rng.choice(times[3:]), n) for n in range(60)]

    def find_version(key, time):
        candidates = [
            (ts, n)
            for k, ts, n in versions
            if None not in (key, time, ts) and k == key and ts <= time
        ]
        return max(candidates)[1] if candidates else None

    matched = as_of_join(
        make_df(spark, rows, "n int, key string, time int"),
        make_df(spark, versions, "key string, time int, version int"),
        ["key"],
        "time",
        ties=["version"],
    )
    assert rows_of(matched.select("n", "match.version")) == [
        (n, find_version(key, time)) for n, key, time in rows
    ]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_rows = top_n_per_group(
        spark.range(1000).withColumn("key", F.col("id") % 2), ["key"], [F.desc("id")], 2
    )
    assert "2, Partial" in explain_plan(top_rows)
    assert rows_of(top_rows) == sort_rows(
        [(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)]
    )
