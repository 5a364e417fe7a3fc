import random
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyflow.llm.parcels import PACKET_SCHEMA, ShuffleRouter
from tallyflow.llm.substrings import _route_minimisers, remove_repeated_passages
from tallyflow.llm.suffix_tree import LeafRecords, Subtrees
from tallyflow.llm.tasks import map_blocks
from tallyflow.llm.words import Words
from tests.llm.corpus import (
    canonical_order,
    apply_random_edits,
    random_text,
    split,
    table,
    with_edge_case_rows,
)


def brute_force(rows, window):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for _, ngram in enumerate_ngrams(split(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words, removed = split(text), set()
        for start, ngram in enumerate_ngrams(words if doc_id is not None else []):
            if first_doc_ids[ngram] < doc_id:
                removed.update(range(start, start + window))
        yield doc_id, len(words), len(removed), [
            word for index, word in enumerate(words) if index not in removed
        ]


@given(
    st.lists(
        st.lists(st.sampled_from(["a", "ab", "a\x01"]), min_size=3, max_size=20),
        min_size=1,
        max_size=6,
    )
)
def test_deep_suffix_tree_nodes_cover_all_repeats(texts):
    rows = list(enumerate(map(" ".join, texts)))
    words = Words(pa.array([text for _, text in rows]))
    window_starts = words.windows(3)
    subtrees = Subtrees(
        LeafRecords(words, window_starts, 3)(np.arange(len(window_starts))), 3
    )
    first_windows, last_windows = (
        np.sort(window_starts[leaves])
        for leaves in subtrees.maximal_repeats(words.owners[window_starts])
    )
    removed = {
        index
        for start, last in zip(first_windows, last_windows, strict=True)
        for index in range(start, last + 3)
    }
    actual_words = [
        word.decode()
        for index, word in enumerate(words.strings.to_pylist())
        if index not in removed
    ]
    assert actual_words == [
        word for *_, remaining_words in brute_force(rows, 3) for word in remaining_words
    ]


def assert_equals_brute_force(spark, rows, window, **kwargs):
    result_rows = remove_repeated_passages(
        table(spark, rows), window, **kwargs
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split(row.kept_text))
        for row in result_rows
    ]
    assert canonical_order(actual) == canonical_order(brute_force(rows, window))


@pytest.mark.parametrize("suffixes_per_group", [250_000, 400])
def test_passage_removal_matches_brute_force(spark, as_if_large, suffixes_per_group):
    rng = random.Random(4)
    passages = [random_text(rng, length) for length in (12, 13, 14, 60, 200)]
    texts = [
        f"{random_text(rng, rng.randint(0, 9))}\n{apply_random_edits(rng, rng.choice(passages), rng.randint(0, 2))}\t"
        + random_text(rng, rng.randint(0, 9))
        for _ in range(150)
    ]
    texts += [passages[3]] * 70 + [
        f"{random_text(rng, 30_000)} {passages[4]} {passages[4]}",
        passages[3].upper(),
    ]
    rng.shuffle(texts)
    rows = with_edge_case_rows([(i - 5, text) for i, text in enumerate(texts)])
    assert_equals_brute_force(spark, rows, 13, suffixes_per_group=suffixes_per_group)


@pytest.mark.parametrize("window, vocabulary", [(1, 2_000), (4, 7), (11, 2)])
def test_overlapping_repeats_match_brute_force(spark, as_if_large, window, vocabulary):
    rng = random.Random(5)
    rows = [
        (doc_id, random_text(rng, rng.randint(0, 60), vocabulary))
        for doc_id in range(80)
    ]
    assert_equals_brute_force(
        spark, with_edge_case_rows(rows), window, suffixes_per_group=200
    )


def test_multi_stage_shuffle_matches_brute_force(spark, as_if_large):
    rng = random.Random(18)
    rows = [(doc_id, random_text(rng, rng.randint(0, 200), 7)) for doc_id in range(80)]
    assert_equals_brute_force(
        spark, with_edge_case_rows(rows), 5, suffixes_per_group=40, fan_out=3
    )


def test_minimiser_routing_is_deterministic_on_retry_with_different_block_size(spark):
    rng = random.Random(19)
    router = ShuffleRouter(destinations=5, fields=4)
    passage = random_text(rng, 40)
    rows = [(doc_id, 0, f"{random_text(rng, 20)} {passage}") for doc_id in range(30)]
    texts_df = spark.createDataFrame(
        rows, "doc_id bigint, variant bigint, text string"
    ).coalesce(2)

    def collect_routed_groups(block_bytes):
        packets_df = map_blocks(
            texts_df,
            partial(_route_minimisers, 13, pd.Index([]), router),
            PACKET_SCHEMA,
            block_bytes,
        )
        groups_df = router.deliver(
            packets_df,
            lambda fields, _: [[str(sorted(fields.T.tolist()))]],
            "records string",
        )
        return canonical_order(groups_df.collect())

    assert collect_routed_groups(block_bytes=1) == collect_routed_groups(
        block_bytes=1 << 20
    )


def test_preserves_whitespace_around_removed_span(spark):
    documents_df = table(spark, [(1, "b c d"), (2, " a\n\nb  c d\te\n")])
    first, second = (
        remove_repeated_passages(documents_df, window=3).orderBy("doc_id").collect()
    )
    assert (first.kept_text, second.kept_text, second.spans) == (
        "b c d",
        " a\n\ne\n",
        [(1, 4)],
    )
    assert (second.row, second.starts, second.variant) == ("mine",) * 3


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
