import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyflow.llm.decontamination import remove_contamination, find_contamination
from tallyflow.llm.fm_index import FmIndex, build_suffix_array
from tests.llm.corpus import (
    canonical_order,
    lower,
    random_text,
    table,
    with_edge_case_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"
SYMBOLS = st.lists(st.integers(1, 3), min_size=1, max_size=150)


@given(SYMBOLS)
def test_suffix_array_is_sorted(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@given(SYMBOLS, st.data())
def test_fm_index_locates_all_occurrences(symbols, data):
    pattern = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=4))
    index = FmIndex(np.array(symbols), sample_rate=5)
    range_start, range_end = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )[:, 0]
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(range_start, range_end))) == expected


def brute_force(doc_id, text, items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        ngram_size = min(len(item), 13)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1 if ngram_size else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        doc_id,
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 2_000, "benchmark_bytes": 900}])
def test_find_contamination_matches_brute_force(spark, sizes):
    rng = random.Random(1)
    items = [(item_id, random_text(rng, rng.randint(8, 30))) for item_id in range(12)]
    items += [
        (12, None),
        (13, "!"),
        (14, "ONE"),
        (15, "a " * 20),
        (None, "w1"),
        items[3],
        (100, items[2][1]),
    ]
    rows = []
    for doc_id in range(60):
        leaked_words = rng.choice(items[:12])[1].split()[rng.randint(0, 2) :]
        prefix = random_text(rng, rng.randint(0, 400))
        rows.append(
            (
                doc_id,
                f"{prefix} {', '.join(leaked_words).upper()}. {random_text(rng, 3)}",
            )
        )
    first_half, second_half = np.array_split(items[0][1].split(), 2)
    rows += [
        (60, " ".join(first_half)),
        (61, " ".join(second_half)),
        (62, f"{random_text(rng, 30_000)} {items[5][1]}"),
    ]
    rows = with_edge_case_rows(rows)

    result = find_contamination(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA), **sizes
    )
    actual = result.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    assert canonical_order(actual) == canonical_order(
        brute_force(*row, items) for row in rows
    )


def test_overlapping_matches_are_removed_as_one_span(spark):
    documents = table(spark, [(1, "Keep: Red, green; blue! This stays."), (2, None)])
    annotated = find_contamination(
        documents, table(spark, [(1, "red green"), (2, "green blue")], ITEMS_SCHEMA)
    )
    first, second = remove_contamination(annotated).orderBy("doc_id").collect()
    assert (first.spans, first.clean_text, first.score) == (
        [(1, 4)],
        "Keep: This stays.",
        "mine",
    )
    assert (second.spans, second.clean_text) == ([], None)


def test_empty_tables(spark):
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "x")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        not find_contamination(table(spark, [(1, "x")]), table(spark, [], ITEMS_SCHEMA))
        .first()
        .contaminated
    )
