import random

import numpy as np
import pytest

from tallyflow.llm.sharding import assign_shards, karmarkar_karp, write_shards
from tests.llm.corpus import canonical_order, table, with_edge_case_rows


def test_karmarkar_karp_matches_textbook_example():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(karmarkar_karp(sizes, np.zeros(2)), sizes)) == [14, 16]


def test_karmarkar_karp_balances_better_than_greedy():
    sizes = np.random.default_rng(9).integers(10**5, 10**6, 1_003)
    greedy_loads = np.zeros(8)
    for size in np.sort(sizes)[::-1]:
        greedy_loads[greedy_loads.argmin()] += size
    assert (
        np.ptp(np.bincount(karmarkar_karp(sizes, np.zeros(8)), sizes))
        < np.ptp(greedy_loads) / 10
    )


@pytest.mark.parametrize("groups_per_task", [50_000, 300])
def test_shards_are_balanced_with_contiguous_slots_and_colocated_duplicates(
    spark, groups_per_task
):
    rng = random.Random(10)
    texts = [f"{i}" + "é" * rng.randint(0, 400) for i in range(1_200)]
    texts += ["copy" * 25] * 600 + ["x" * 70_000]
    rows = with_edge_case_rows(list(enumerate(rng.sample(texts, len(texts)))))
    actual = assign_shards(
        table(spark, rows), 5, groups_per_task=groups_per_task
    ).collect()

    assert canonical_order((row.doc_id, row.text) for row in actual) == canonical_order(
        rows
    )
    assert all(
        row["size"] == len((row.text or "").encode()) + 16 and row.piece == "mine"
        for row in actual
    )
    assert len({(row.text or "", row.shard) for row in actual}) == len(
        {row.text or "" for row in actual}
    )
    for shard in range(5):
        slots = sorted(row.slot for row in actual if row.shard == shard)
        assert slots == list(range(len(slots)))
    shard_sizes = np.bincount(
        [row.shard for row in actual], [row["size"] for row in actual]
    )
    assert np.ptp(shard_sizes) < 0.001 * shard_sizes.mean()


def test_written_shards_contain_assigned_rows(spark, tmp_path):
    assigned_df = assign_shards(
        table(spark, [(1, "a"), (2, "a"), (3, "b")]), 40
    ).select("doc_id", "slot", "shard")
    write_shards(assigned_df, str(tmp_path / "shards"))
    assert canonical_order(
        spark.read.parquet(str(tmp_path / "shards")).collect()
    ) == canonical_order(assigned_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(table(spark, []), 3).collect() == []
