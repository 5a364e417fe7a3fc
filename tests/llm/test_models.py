import math
import random
from collections import Counter
from contextlib import suppress
from pathlib import Path

import numpy as np
import pytest

from tallyflow.llm.language import identify_language, train_language_model
from tallyflow.llm.lm_scoring import (
    _tree_merge_states,
    score_documents,
    train_corpus_model,
)
from tallyflow.llm.log_bilinear import LogBilinear
from tallyflow.llm.tasks import store
from tallyflow.llm.toxicity import (
    calibrate_threshold,
    score_toxicity,
    train_toxicity_model,
)
from tallyflow.session import scoped_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    canonical_order,
    lower,
    random_text,
    split,
    synthetic_language_text,
    table,
    with_edge_case_rows,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, toxic int"
LANGUAGES = ("aa", "bb", "cc")


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(11)
    rows = [
        (
            doc_id,
            synthetic_language_text(rng, LANGUAGES[doc_id % 3], 12),
            LANGUAGES[doc_id % 3],
        )
        for doc_id in range(90)
    ]
    rows += [(None, None, "aa"), (91, "unlabelled", None), rows[0]]
    return train_language_model(
        table(spark, rows, LABELLED_SCHEMA), documents_per_language=20
    )


def test_identifies_language_of_unseen_words_from_ngrams(spark, languages):
    rng = random.Random(12)
    rows = [
        (
            None,
            synthetic_language_text(rng, language, 3).replace(" ", "").upper(),
            language,
        )
        for language in LANGUAGES * 20
    ]
    rows += [
        (
            1,
            f"{synthetic_language_text(rng, 'aa', 5_000)} {synthetic_language_text(rng, 'bb', 25_000)}",
            "bb",
        )
    ] * 2
    actual = identify_language(table(spark, rows, LABELLED_SCHEMA), languages).collect()
    assert len(actual) == len(rows)
    assert all(row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in actual)


def test_language_id_handles_texts_without_known_ngrams(spark, languages):
    result_df = identify_language(
        table(spark, list(enumerate([None, "", "12 … ́", "漢字"]))), languages
    ).orderBy("doc_id")
    assert canonical_order(
        result_df.select("lang_pred", "score").collect()
    ) == canonical_order([("und", 0.0)] * 3 + [("aa", 1 / 3)])


def test_models_handle_empty_training_data(spark):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    documents_df = table(spark, list(enumerate(EDGE_CASE_TEXTS)))
    language_model = train_language_model(empty_df)
    toxicity_model = train_toxicity_model(
        empty_df, spark.createDataFrame([], LABELS_SCHEMA), language_model
    )
    corpus_model = train_corpus_model(empty_df)
    assert {
        row.lang_pred
        for row in identify_language(documents_df, language_model).collect()
    } == {"und"}
    assert {
        row.score for row in score_toxicity(documents_df, toxicity_model).collect()
    } == {0.0}
    for row in score_documents(documents_df, corpus_model).collect():
        assert (row.n_known, row.base_score, row.score) == (
            0,
            0,
            pytest.approx(0, abs=1e-4),
        )
    assert identify_language(empty_df, language_model).collect() == []
    for result_df in score_toxicity(empty_df, toxicity_model), score_documents(
        empty_df, corpus_model
    ):
        assert result_df.collect() == []


def test_detects_held_out_toxic_texts_in_every_language(spark, languages):
    rng = random.Random(13)
    # Synthetic toxic words.
    toxic_words = {
        "aa": ["zorp", "blarg"],
        "bb": ["quaxel", "quaxung"],
        "cc": ["фырк", "хрюм"],
    }
    rows, labels = [], []
    for doc_id in range(900):
        language = LANGUAGES[doc_id % 3]
        toxic = int(rng.random() < 0.2)
        words = synthetic_language_text(
            rng, language, rng.randint(5, 80)
        ).split() + rng.choices(toxic_words[language], k=2 * toxic)
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append((doc_id, toxic))
    train_labels_df = spark.createDataFrame(
        [*labels[:600], labels[0], (None, 1), (10_000, 1), (5, None)], LABELS_SCHEMA
    )
    model = train_toxicity_model(
        table(spark, with_edge_case_rows(rows)),
        train_labels_df,
        languages,
        examples_per_class=300,
    )

    long_text = synthetic_language_text(rng, "aa", 40_000)
    cases = [
        *rows[600:],
        (900, long_text),
        (901, f"{long_text} Zorp!"),
        (902, None),
        (902, ""),
        (None, "..."),
    ]
    expected = dict(labels) | {900: 0, 901: 1, 902: 0, None: 0}
    actual = score_toxicity(table(spark, cases), model).collect()
    assert len(actual) == len(cases)
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.7) == expected[row.doc_id]
        for row in actual
    )


def test_training_uses_all_labelled_texts_with_small_shards(spark, languages):
    rng = random.Random(16)
    # Synthetic toxic words, each rare enough that a model trained on one shard could not learn them all.
    toxic_words = [f"q{first}{second}x" for first in "bcdfgh" for second in "jklmn"]
    toxic_texts = [
        f"{synthetic_language_text(rng, 'aa', 8)} {word}" for word in toxic_words * 12
    ]
    texts = [*toxic_texts, *[synthetic_language_text(rng, "aa", 9) for _ in range(720)]]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = train_toxicity_model(
        table(spark, list(enumerate(texts))),
        labels_df,
        languages,
        examples_per_class=60,
    )

    unseen_texts = [
        f"{synthetic_language_text(rng, 'aa', 8)} {word}"
        for word in [*toxic_words, *[""] * 30]
    ]
    actual = (
        score_toxicity(table(spark, list(enumerate(unseen_texts))), model)
        .sort("doc_id")
        .collect()
    )
    assert min(row.score for row in actual[:30]) > max(row.score for row in actual[30:])


def test_training_uses_texts_larger_than_a_shard(spark, languages):
    # "zorp" is a synthetic toxic word.
    rows = [
        (doc_id, f"{'plain words ' * 500}{'zorp' * (doc_id % 2)}")
        for doc_id in range(12)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id, _ in rows], LABELS_SCHEMA
    )
    model = train_toxicity_model(
        table(spark, rows), labels_df, languages, bytes_per_class=5_000, epochs=1
    )
    clean, toxic = (
        score_toxicity(table(spark, rows[:2]), model).sort("doc_id").collect()
    )
    assert toxic.score > clean.score > 0


def shuffle_file_sizes(spark) -> Counter:
    """Return the size in bytes of each shuffle file in a local session. Spark may delete a file at any time."""
    sizes = Counter()
    for local_dir in (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


@pytest.mark.parametrize("labelled", [20, 200])
def test_training_shuffles_only_labelled_texts_once(
    spark, languages, as_if_large, monkeypatch, labelled
):
    rng, text_size = random.Random(17), 20_000
    # Pad with random digits, which add no words and compress poorly.
    rows = [
        (doc_id, "plain " + "".join(rng.choices("0123456789", k=text_size)))
        for doc_id in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(labelled)], LABELS_SCHEMA
    )
    baseline_sizes = shuffle_file_sizes(spark)
    new_sizes = {}

    def store_spy(df):
        new_sizes.update(shuffle_file_sizes(spark) - baseline_sizes)
        return store(df)

    monkeypatch.setattr("tallyflow.llm.toxicity.store", store_spy)
    with scoped_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"}
    ):
        train_toxicity_model(table(spark, rows), labels_df, languages, epochs=1)
    assert 0 < sum(new_sizes.values()) < 1.2 * labelled * text_size


def test_unlabelled_texts_and_id_type_do_not_affect_model(
    spark, languages, monkeypatch
):
    rng = random.Random(18)
    # "zorp" is a synthetic toxic word.
    rows = [
        (doc_id, f"{synthetic_language_text(rng, 'aa', 20)} {'zorp' * (doc_id % 2)}")
        for doc_id in range(-20, 280)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in rows[:40]]
    baseline_model = train_toxicity_model(
        table(spark, rows[:40]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        languages,
        epochs=1,
    )

    # Shrink the bitmap so that many unlabelled IDs collide with labelled ones.
    monkeypatch.setattr("tallyflow.llm.toxicity._BITMAP_CELLS", 2)
    int_id_labels_df = spark.createDataFrame(labels, "doc_id int, toxic int")
    model = train_toxicity_model(
        table(spark, rows), int_id_labels_df, languages, epochs=1
    )
    assert np.array_equal(model.network.state(), baseline_model.network.state())
    assert model.thresholds == pytest.approx(baseline_model.thresholds)


def test_threshold_fits_examples_or_falls_back_to_prior():
    labels = np.arange(400) % 2
    assert calibrate_threshold(
        3.0 + 2 * labels, labels, np.ones(400), 0.0
    ) == pytest.approx(4, abs=0.1)
    assert calibrate_threshold(
        np.empty(0), np.empty(0), np.empty(0), 1.5
    ) == pytest.approx(1.5, abs=1e-5)


def test_network_learns_rule_and_stays_normalised():
    rng = np.random.default_rng(14)
    network = LogBilinear(np.full(10, 0.1))
    contexts = rng.integers(0, 10, (60_000, 2))
    network.train(np.column_stack([contexts, (contexts[:, 0] + 1) % 10]), rng)
    all_trigrams = np.indices((10, 10, 10)).reshape(3, -1).T
    probabilities = 0.1 * np.exp(
        network.log_lifts(all_trigrams, network.log_normalisers())
    ).reshape(10, 10, 10)
    assert probabilities.sum(axis=2) == pytest.approx(1, abs=1e-4)
    assert probabilities[3, :, 4].min() > 0.9


def test_tree_merge_preserves_weighted_sum_of_states(spark):
    rows = [(tokens, np.float32([tokens, 1]).tobytes()) for tokens in range(1, 100)]
    means = _tree_merge_states(
        spark.createDataFrame(rows, "tokens bigint, state binary"), expected=6_000
    ).collect()
    assert len(means) <= 16
    weighted_sum = sum(
        row.tokens * np.frombuffer(row.state, np.float32) for row in means
    )
    assert weighted_sum == pytest.approx(
        [sum(tokens**2 for tokens, _ in rows), sum(tokens for tokens, _ in rows)],
        rel=1e-5,
    )


def test_counts_match_brute_force_and_model_beats_unigram_baseline(spark):
    rng = random.Random(15)
    texts = [
        f"{random_text(rng, 100, 20, rng.choice('PQR'))} {random_text(rng, 5, 900)}"
        for _ in range(700)
    ]
    train_rows = with_edge_case_rows(list(enumerate(texts[:600])))
    model = train_corpus_model(
        table(spark, train_rows), own_symbols=70, frequent_tokens=200
    )
    counts = Counter(
        token for _, text in train_rows for token in [*split(lower(text)), None]
    )
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))

    def build_expected_row(doc_id, text):
        tokens = [*split(lower(text)), None]
        smoothed_total = counts.total() + len(counts) + 1
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            round(base_score, 5),
        )

    rows = with_edge_case_rows(
        [*enumerate(texts[600:]), (-1, random_text(rng, 30_000)), (-2, "never seen")]
    )
    actual = score_documents(table(spark, rows), model).collect()
    assert canonical_order(
        (*row[:3], round(row.base_score, 5)) for row in actual
    ) == canonical_order(build_expected_row(*row) for row in rows)
    assert all(
        row.base_score + 20 < row.score < 0 for row in actual if row.n_tokens == 106
    )


def test_tokens_frequent_only_at_scoring_time_are_counted_once_per_occurrence(
    spark, as_if_large
):
    model = train_corpus_model(table(spark, [(1, "usual usual seldom")]))
    rows = [(doc_id, "seldom unseen " * 30) for doc_id in range(2_000)]
    actual = score_documents(table(spark, rows), model).collect()
    assert canonical_order(row[:3] for row in actual) == canonical_order(
        (doc_id, 61, 31) for doc_id, _ in rows
    )
    assert all(
        row.base_score == pytest.approx(31 * math.log10(2 / 8) + 30 * math.log10(1 / 8))
        for row in actual
    )
