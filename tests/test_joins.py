"""Test that broadcast and shuffle lookup joins return the same rows and that skewed keys are spread across tasks."""

import pytest
from pyspark.sql import functions as F

from tallyflow.operators import joins
from tallyflow.operators.joins import (
    BROADCAST_LIMIT,
    Lookup,
    attach_lookups,
    with_group_totals,
)
from tallyflow.session import scoped_settings
from tests.comparison import explain_plan, rows_of

NUM_ROWS = 30_000
JOIN_KEYS = [(7, None, row_id)[row_id % 3] for row_id in range(NUM_ROWS)]
EXPECTED_ROWS = [
    (row_id, key, -key if key is not None and key < NUM_ROWS // 2 else None)
    for row_id, key in enumerate(JOIN_KEYS)
]


def run_lookup_join(spark, lookup_size: int):
    df = spark.range(NUM_ROWS).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 2 THEN id END AS key"
    )
    lookup_df = spark.range(NUM_ROWS // 2).selectExpr("id", "-id AS value")
    return attach_lookups(df, found=Lookup(lookup_df, lookup_size, F.col("key")))


def test_small_lookup_is_broadcast_without_shuffle(spark):
    result = run_lookup_join(spark, BROADCAST_LIMIT)
    assert "hashpartitioning" not in explain_plan(result)
    assert rows_of(result) == EXPECTED_ROWS


@pytest.mark.parametrize("few_rows", [0, NUM_ROWS])
def test_large_lookup_spreads_skewed_and_null_keys_across_partitions(
    spark, as_if_large, monkeypatch, few_rows
):
    monkeypatch.setattr(joins, "FEW_ROWS", few_rows)
    result = run_lookup_join(spark, BROADCAST_LIMIT + 1)
    assert "Broadcast" not in explain_plan(result)
    assert rows_of(result) == EXPECTED_ROWS
    assert (
        max(size for _, size in rows_of(result.groupBy(F.spark_partition_id()).count()))
        < NUM_ROWS / 3
    )


def test_group_totals_join_splits_skewed_partition(spark, as_if_large):
    skew_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    df = spark.range(NUM_ROWS).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    with scoped_settings(spark, skew_settings):
        result = with_group_totals(df, ["key"], F.count("*"))
        assert rows_of(result) == [
            (i, i, 1) if i % 3 else (i, -1, NUM_ROWS // 3) for i in range(NUM_ROWS)
        ]
        assert "skew=true" in explain_plan(result)
