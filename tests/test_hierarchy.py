"""Test hierarchy operators against a naive traversal of parent links."""

import random

import pytest

from tallyflow.operators.hierarchy import find_ancestors, find_roots
from tests.builders import make_df
from tests.comparison import sort_rows, rows_of


@pytest.fixture(scope="module")
def links() -> dict:
    """Build a parent map with a long chain, a long cycle fed by smaller codes, dangling links and a random graph."""
    rng = random.Random(3)
    cycle = rng.sample([f"r{n:02d}" for n in range(11)], 11)
    return {
        **{f"c{n:02d}": f"c{n + 1:02d}" for n in range(21)},
        **dict(zip(cycle, [*cycle[1:], cycle[0]], strict=True)),
        **{
            "a1": "a2",
            "a2": cycle[4],
            "self": "self",
            "none": None,
            "": "self",
            "blank": "",
            "padded": " self",
        },
        **{f"t{n}": f"t{rng.randrange(44)}" for n in range(40)},
    }


def walk_ancestors(links: dict, code: str) -> tuple[list[str], list[str]]:
    """Return the ancestor path starting at `code` and the cycle it reaches, if any."""
    path = [code]
    while (parent := links[path[-1]]) and parent in links:
        if parent in path:
            return path, path[path.index(parent) :]
        path.append(parent)
    return path, []


def test_find_roots_matches_naive_traversal(spark, links):
    expected = []
    for code in links:
        path, cycle = walk_ancestors(links, code)
        root = min(cycle) if cycle else path[-1]
        expected.append((code, root, bool(cycle), path.index(root)))
    assert rows_of(
        find_roots(make_df(spark, links.items(), "code string, parent_code string"))
    ) == sort_rows(expected)


def test_find_ancestors_matches_naive_traversal(spark, links):
    expected = [
        (code, ancestor)
        for code in links
        for ancestor in walk_ancestors(links, code)[0]
    ]
    assert rows_of(
        find_ancestors(make_df(spark, links.items(), "code string, parent_code string"))
    ) == sort_rows(expected)
