import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyflow.llm import near_duplicates
from tallyflow.llm.arrays import hash_integers
from tallyflow.llm.components import EDGE_SCHEMA, connected_components
from tallyflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tallyflow.llm.similarity import Similarity, compute_fast_sketches
from tests.llm.corpus import (
    canonical_order,
    apply_random_edits,
    lower,
    random_text,
    split,
    table,
    with_edge_case_rows,
)

STRICT_SIMILARITY = Similarity(shingle_words=3, percent=85)


def brute_force(rows, similarity):
    def get_shingles(text):
        words = split(lower(text))
        size = similarity.shingle_words
        return {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
            if words
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in shingle_sets if row[0] is not None], 2
    ):
        if left and 100 * len(left & right) >= similarity.percent * (
            len(left) + len(right) - len(left & right)
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


@pytest.mark.parametrize("common, own", [(1, 1), (8, 1), (3_000, 1_000)])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(common, own):
    elements = hash_integers(
        np.r_[: common + own, :common, common + own : common + 2 * own]
    )
    first, second = compute_fast_sketches(
        np.repeat([0, 1], common + own), elements, 2, 512
    )
    assert max(first.max(), second.max()) < 1024 << 40
    assert (first == second).mean() == pytest.approx(
        common / (common + 2 * own), abs=0.07
    )


def test_similarity_threshold_is_inclusive():
    words = [f"w{i}" for i in range(22)]
    full_text, at_threshold, below_threshold = (
        " ".join(words[:count]) for count in (22, 19, 18)
    )
    is_similar = STRICT_SIMILARITY.holds(
        pa.array([full_text, full_text, ""]),
        pa.array([at_threshold, below_threshold, ""]),
    )
    assert is_similar.tolist() == [True, False, False]


@pytest.mark.parametrize(
    "similarity, tile_shingles",
    [
        (STRICT_SIMILARITY, 300_000),
        (Similarity(band_width=2), 1_500),
        (STRICT_SIMILARITY, 200),
    ],
)
def test_groups_match_brute_force(spark, similarity, tile_shingles):
    rng = random.Random(2)
    frequent_text = random_text(rng, 150)
    boilerplate = random_text(rng, 100)
    edited_text = random_text(rng, 200)
    texts = (
        [random_text(rng, 80) for _ in range(20)]
        + [frequent_text] * 70
        + [frequent_text.upper(), random_text(rng, 30_000)]
    )
    texts += [
        apply_random_edits(rng, texts[-1], 50),
        *(apply_random_edits(rng, frequent_text, rng.randint(1, 6)) for _ in range(90)),
    ]
    for _ in range(40):
        page = f"{boilerplate} {random_text(rng, 17)}"
        edited_text = apply_random_edits(rng, edited_text, 3)
        texts += [page, f"{page} more", edited_text]
    rng.shuffle(texts)
    rows = with_edge_case_rows(list(enumerate(texts)))
    groups_df = near_duplicate_groups(table(spark, rows), similarity, tile_shingles)
    assert canonical_order(groups_df.collect()) == canonical_order(
        brute_force(rows, similarity)
    )


def test_pages_sharing_only_boilerplate_are_pruned_before_tiling(spark, monkeypatch):
    rng = random.Random(16)
    member_counts = []
    original_tiles = near_duplicates._tiles
    boilerplate = random_text(rng, 100)
    rows = [(doc_id, f"{boilerplate} {random_text(rng, 25)}") for doc_id in range(900)]
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda members: member_counts.append(members.count())
        or original_tiles(members),
    )
    assert (
        near_duplicate_groups(table(spark, rows), STRICT_SIMILARITY, tile_shingles=50)
        .filter("kept")
        .count()
        == 900
    )
    assert member_counts[0] < 100


def test_long_chain_across_tasks_forms_one_component(spark):
    nodes = random.Random(3).sample(range(1_000), 60)
    edges = [*zip(nodes, nodes[1:]), *((2_000 + leaf, 1_999) for leaf in range(200))]
    components_df = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task=70
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        nodes, min(nodes)
    ) | dict.fromkeys(range(1_999, 2_200), 1_999)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, "same text"),
        (1, "SAME  text"),
        (1, "SAME  text"),
        (2, None),
        (4, None),
        (None, "x"),
        (None, "x"),
    ]
    deduplicated_df = drop_near_duplicates(table(spark, rows))
    assert deduplicated_df.columns == table(spark, rows).columns
    assert canonical_order(
        deduplicated_df.select("doc_id", "text").collect()
    ) == canonical_order(rows[2:])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
