"""Tests for frequent itemset mining, checked against a brute-force count of every subset of every basket."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from tallyflow.operators.baskets import find_frequent_itemsets
from tests.builders import make_df
from tests.comparison import assert_same_rows, rows_of


@pytest.mark.parametrize(
    ("min_baskets", "one_in", "needed"), [(7, 1000, 7), (2, 9, 23)]
)
def test_frequent_itemsets_match_brute_force(spark, min_baskets, one_in, needed):
    rng = random.Random(4)
    baskets = [
        sorted({"", *"abcdefg"}.intersection(rng.choices(["", *"aabbcdefg"], k=5)))
        for _ in range(200)
    ]
    counts = Counter(
        subset
        for items in baskets
        for size in range(1, 6)
        for subset in combinations(items, size)
    )
    support = {subset: count / len(baskets) for subset, count in counts.items()}
    expected = [
        (
            list(items),
            len(items),
            count,
            support[items],
            support[items] / math.prod(support[(i,)] for i in items),
        )
        for items, count in counts.items()
        if len(items) > 1 and count >= needed
    ]

    lines = [
        (str(basket_id), item)
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    lines += [
        *lines[:50],
        (None, "a"),
        ("only null", None),
        *[("0", f"rare {n}") for n in range(300)],
    ]
    itemsets_df = find_frequent_itemsets(
        make_df(spark, lines, "basket string, item string"), min_baskets, one_in
    )
    assert max(size for _, size, *_ in expected) > 2
    assert_same_rows(rows_of(itemsets_df), expected)


def test_handles_basket_with_thousands_of_frequent_items(spark):
    items_df = spark.range(6000).selectExpr("id", "format_string('%04d', id) AS item")
    lines_df = items_df.selectExpr(
        "explode(array('a' || (id div 2), 'b' || (id div 2), 'giant')) AS basket",
        "item",
    )
    itemsets_df = find_frequent_itemsets(lines_df, min_baskets=3, one_in=10_000).select(
        "item_set", "baskets"
    )
    assert rows_of(itemsets_df) == [
        ([f"{n:04d}", f"{n + 1:04d}"], 3) for n in range(0, 6000, 2)
    ]
