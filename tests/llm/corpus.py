"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "score spans item_ids n_words computed row starts ends variant node parent digest piece first_slot shard slot "
    "size token_ids kept_text contaminated lang_pred document toxic language count"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "...",
    "Ünï cöde \x00\x1f 漢字 🙂",
    "a " * 40,
]
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: random.Random, num_words: int, vocab_size: int = 5_000, prefix: str = "w"
) -> str:
    return " ".join(f"{prefix}{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def synthetic_language_text(rng: random.Random, language: str, num_words: int) -> str:
    """Generate text in a synthetic language, with two or three syllables per word."""
    syllables = {
        "aa": "ka lo mi tu ne sa",
        "bb": "sch ür ber ung ei gen",
        "cc": "жи ва ро ти ну ле",
    }[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Return `rows` plus edge-case texts, a duplicate row, a duplicate ID with different text and two null-ID rows."""
    edge_case_rows = [(10_000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS * 2)]
    return [
        *rows,
        *edge_case_rows,
        rows[1],
        (rows[2][0], rows[-1][1]),
        (None, rows[0][1]),
        (None, None),
    ]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns whose names collide with operator columns."""
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(3)
        .withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})
    )


def canonical_order(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order that depends only on their values."""
    return sorted(map(tuple, rows), key=repr)
