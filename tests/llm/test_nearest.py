import numpy as np
import pytest

from tallyflow.llm import nearest
from tallyflow.llm.nearest import top_inner_products
from tests.llm.corpus import canonical_order, table

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def test_matches_brute_force_with_ties_skew_and_invalid_rows(spark):
    vectors = np.random.default_rng(7).integers(-3, 4, (200, 5)).tolist()
    valid_rows = list(
        enumerate(
            [
                *vectors,
                *[vectors[0]] * 100,
                [],
                [0] * 5,
                [1, 2],
                [2 * 10**9 + 1] * 2,
                [-90] * 7,
            ]
        )
    )
    invalid_rows = [
        (None, [1]),
        (900, None),
        (901, [1, None]),
        (902, [2**40]),
        valid_rows[5],
        (6, [9] * 5),
    ]
    queries = valid_rows[::4] + valid_rows[-4:-1]
    result_df = top_inner_products(
        table(spark, queries + invalid_rows[:4], VECTORS_SCHEMA),
        table(spark, valid_rows + invalid_rows, VECTORS_SCHEMA),
        7,
        10,
        task_components=400,
    )
    assert canonical_order(result_df.collect()) == canonical_order(
        brute_force(queries, valid_rows, 7)
    )


def test_prunes_candidates_from_distant_clusters(spark, monkeypatch):
    rng = np.random.default_rng(8)
    centroids = 1_000 * np.eye(6, dtype=int).repeat(150, axis=0)
    rows = list(enumerate((centroids + rng.integers(-9, 9, centroids.shape)).tolist()))
    routing_counts, original_sent = [], nearest._sent

    def sent_spy(*args):
        routed_df = original_sent(*args)
        routing_counts.append(
            (routed_df.select("group").distinct().count(), routed_df.count())
        )
        return routed_df

    monkeypatch.setattr(nearest, "_sent", sent_spy)
    result_df = top_inner_products(
        table(spark, rows[::5], VECTORS_SCHEMA),
        table(spark, rows, VECTORS_SCHEMA),
        5,
        queries_per_task=30,
    )
    assert canonical_order(result_df.collect()) == canonical_order(
        brute_force(rows[::5], rows, 5)
    )
    num_groups, num_routed_rows = routing_counts[1]
    assert num_groups >= 5 and num_routed_rows < 0.5 * num_groups * len(rows)


@pytest.mark.parametrize("rows", [[], [(1, [0])], [(1, [2]), (2, [-3])]])
def test_handles_fewer_than_k_candidates(spark, rows):
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    assert canonical_order(
        top_inner_products(vectors_df, vectors_df, 20).collect()
    ) == canonical_order(brute_force(rows, rows, 20))
