"""Tests for the corpus pipeline, using synthetic documents that each target one stage."""

import random

import pytest

from corpus_pipeline import STAGES, run
from tests.builders import add_parquet_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    canonical_order,
    apply_random_edits,
    synthetic_language_text,
    table,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
RNG = random.Random(17)
ITEM = synthetic_language_text(RNG, "aa", 30)
PASSAGE = synthetic_language_text(RNG, "aa", 60)
CLEAN_TEXTS = [
    synthetic_language_text(RNG, ("aa", "bb")[i % 2], 200) + "\n\n" for i in range(20)
]


def document(doc_id, text, lang="aa") -> tuple:
    return doc_id, text, lang, "web", text if text is None else len(text)


@pytest.fixture
def folder(tmp_path) -> str:
    add_parquet_file(
        tmp_path / "benchmark.parquet", [(1, ITEM)], "item_id bigint, text string"
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_target_cases(spark, folder, tmp_path):
    unique_text = synthetic_language_text(RNG, "aa", 100)
    clean = [
        document(doc_id, text, ("aa", "bb")[doc_id % 2])
        for doc_id, text in enumerate(CLEAN_TEXTS)
    ]
    clean += [
        document(20, f"{synthetic_language_text(RNG, 'aa', 30_000)} {PASSAGE}"),
        (None, CLEAN_TEXTS[0], "aa", None, None),
    ]
    no_language = [
        document(30, None),
        document(31, ""),
        document(32, "12 34"),
        (None,) * 5,
    ]
    duplicates = [
        clean[0],
        document(40, CLEAN_TEXTS[0]),
        document(41, apply_random_edits(RNG, CLEAN_TEXTS[2], 2)),
    ]
    with_repeats = [
        document(50, f"{PASSAGE} {unique_text}", None),
        document(51, PASSAGE),
    ]
    trimmed = [document(50, unique_text)]
    contaminated = [document(60, f"{synthetic_language_text(RNG, 'aa', 100)} {ITEM}")]
    labelled = [document(50, f"{PASSAGE} {unique_text}"), with_repeats[1]]
    expected_by_stage = [
        duplicates + labelled + contaminated,
        labelled + contaminated,
        trimmed + contaminated,
        trimmed,
    ]

    docs_df = table(
        spark,
        clean + no_language + duplicates + with_repeats + contaminated,
        DOCUMENTS_SCHEMA,
    )
    for (name, stage), remaining in zip(STAGES, expected_by_stage):
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert canonical_order(docs_df.collect()) == canonical_order(
            table(spark, clean + remaining, DOCUMENTS_SCHEMA).collect()
        ), name
    encoded = STAGES[-1][1](spark, docs_df, folder).collect()
    assert canonical_order(
        [row.doc_id, row.round_trip] for row in encoded
    ) == canonical_order((row[0], True) for row in clean + trimmed)


def test_keeps_texts_with_letters_when_no_language_labels_exist(spark, folder):
    docs_df = table(
        spark,
        [document(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
        DOCUMENTS_SCHEMA,
    )
    assert sorted(
        row.doc_id for row in STAGES[0][1](spark, docs_df, folder).collect()
    ) == [3, 5, 6]


def test_empty_input_returns_no_rows(spark, folder, tmp_path):
    add_parquet_file(tmp_path / "documents.parquet", [], DOCUMENTS_SCHEMA)
    assert run(spark, folder).collect() == []
