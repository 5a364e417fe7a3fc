"""Word-based language identification with character n-gram backoff (HeLI; Jauhiainen et al., 2016)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    hash_integers,
)
from tallyflow.llm.skew import keep_most_frequent
from tallyflow.llm.tasks import (
    Columns,
    map_blocks,
    map_partitions,
    store,
    with_computed,
)
from tallyflow.llm.words import Words, hash_strings
from tallyflow.sources.scratch import temporary_steps

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
MAX_LANGUAGES = 10_000

# Log10 frequency assigned to a language for a feature seen only in other languages.
_UNSEEN_PENALTY = -7.0
_WHOLE_WORD = 0
_COUNTS_SCHEMA = "language int, length int, feature bigint, count bigint"


@dataclass(frozen=True)
class LanguageModel:
    """Sparse per-language gains (log10 frequency above the unseen penalty) for hashed words and n-grams.

    Entries use a CSR layout: those for `features[i]` are at `offsets[i]:offsets[i + 1]`.
    """

    languages: tuple[str, ...]
    features: np.ndarray
    offsets: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray

    def identify(
        self, texts: pa.Array, words: Words | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its confidence. Pass `words` to avoid tokenizing again."""
        labels = np.array([*self.languages, UNDETERMINED], object)
        if not self.languages:
            return labels.repeat(len(texts)), np.zeros(len(texts))
        words = Words.of_letters(texts) if words is None else words
        entries, entry_words, weights = self._word_entries(words.vocabulary)
        scores = np.empty((len(texts), len(self.languages)))
        for language in range(len(self.languages)):
            mask = self.entry_languages[entries] == language
            gains = np.bincount(
                entry_words[mask],
                self.entry_gains[entries[mask]] * weights[mask],
                len(words.vocabulary),
            )
            scores[:, language] = np.bincount(
                words.owners, gains[words.codes], len(texts)
            )
        # Words in a text are not independent, so scores should grow only with the square root of the word count.
        scores /= np.sqrt(np.maximum(words.counts, 1))[:, None]
        confidence = 1 / (10 ** (scores - scores.max(axis=1, keepdims=True))).sum(
            axis=1
        )
        has_letters = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        return labels[np.where(has_letters, scores.argmax(axis=1), -1)], np.where(
            has_letters, confidence, 0.0
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def _word_entries(self, vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
        """Look up each word's entries, backing off to its longest known n-grams with equal weights."""
        ngrams = _CharNgrams(vocabulary)
        pending = np.ones(len(vocabulary), bool)
        rows, row_words = [], []
        for length in (_WHOLE_WORD, *range(MAX_NGRAM_LENGTH, 0, -1)):
            word_indices, features = ngrams.features(np.flatnonzero(pending), length)
            feature_indices = self._index.get_indexer(features)
            rows.append(feature_indices[feature_indices >= 0])
            row_words.append(word_indices[feature_indices >= 0])
            pending[row_words[-1]] = False
        rows = np.concatenate(rows)
        row_words = np.concatenate(row_words)
        entry_counts = self.offsets[rows + 1] - self.offsets[rows]
        entry_words = np.repeat(row_words, entry_counts)
        return (
            concat_ranges(self.offsets[rows], entry_counts),
            entry_words,
            1 / np.bincount(row_words)[entry_words],
        )


def train_language_model(
    documents: DataFrame,
    documents_per_language: int | None = 10_000,
    max_entries: int = 1_000_000,
) -> LanguageModel:
    """Train a model from word and n-gram counts over the rows with non-null `text` and `lang`.

    Languages with more than `documents_per_language` rows are downsampled by hash to about that many, and texts
    are deduplicated within each language. With None, all rows are used and no text is shuffled. The model keeps
    at most `max_entries` of the most frequent words and n-grams, split evenly across languages and feature types.
    """
    spark = documents.sparkSession
    sample_value = (F.pmod(F.xxhash64("doc_id", "text"), 2**40) / 2**40).alias("draw")
    labelled = documents.select(
        F.col("lang").cast("string"), F.col("text").cast("string"), sample_value
    )
    labelled = labelled.dropna(subset=["lang", "text"])
    language_counts = sorted(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    sample_fractions = spark.createDataFrame(
        [
            (lang, index, (documents_per_language or 0) / count)
            for index, (lang, count) in enumerate(language_counts)
        ],
        "lang string, language int, share double",
    )
    texts = labelled.join(F.broadcast(sample_fractions), "lang")
    if documents_per_language is not None:
        texts = (
            texts.where(F.col("draw") < F.col("share"))
            .select("language", "text")
            .distinct()
        )
    with temporary_steps(spark):
        words = map_blocks(
            texts.select("language", "text"),
            _count_words,
            "language int, word binary, count bigint",
        )
        words = words.groupBy("language", "word").agg(F.sum("count").alias("count"))
        features = map_partitions(
            words.sortWithinPartitions("language", "word"),
            _count_features,
            _COUNTS_SCHEMA,
        )
        counts = store(
            features.groupBy("language", "length", "feature").agg(
                F.sum("count").alias("count")
            )
        )
        group_keys = ["language", "length"]
        top_features = keep_most_frequent(
            counts,
            max_entries // (max(len(language_counts), 1) * (MAX_NGRAM_LENGTH + 1)),
            group_keys,
        )
        gain = F.greatest(
            F.log10(F.col("count") / F.col("total")) - _UNSEEN_PENALTY, F.lit(0.0)
        )
        totals = counts.groupBy(*group_keys).agg(F.sum("count").alias("total"))
        entries = (
            top_features.join(totals, group_keys)
            .select("feature", "language", gain.cast("float").alias("gain"))
            .toArrow()
        )
    entries = entries.sort_by([("feature", "ascending"), ("language", "ascending")])
    features, entry_counts = np.unique(
        entries["feature"].to_numpy(), return_counts=True
    )
    return LanguageModel(
        tuple(lang for lang, _ in language_counts),
        features,
        lengths_to_offsets(entry_counts),
        entries["language"].to_numpy(),
        entries["gain"].to_numpy(),
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` between 0 and 1, based only on each row's full text.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages.
    Ties are broken by language name. Rows are scored independently, so duplicate rows get the same result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return with_computed(
        documents,
        lambda texts: broadcast_model.value.identify(texts),
        "lang_pred string, score double",
    )


class _CharNgrams:
    """Character n-gram extractor for a vocabulary, with each word padded by a space on both sides."""

    def __init__(self, vocabulary: pa.Array):
        self._vocabulary = vocabulary
        padded = b" ".join(
            [b"", *vocabulary.to_numpy(zero_copy_only=False), b""]
        ).decode()
        self._characters = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        self._spaces = np.flatnonzero(self._characters == ord(" "))

    def features(
        self, word_indices: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of each n-gram in the given words. Length 0 hashes the whole word."""
        if length == _WHOLE_WORD:
            return word_indices, hash_strings(self._vocabulary.take(word_indices)).view(
                np.int64
            )
        # Exclude padding from unigrams, since a space alone carries no language signal.
        trim = int(length == 1)
        first = self._spaces[word_indices] + trim
        last = self._spaces[word_indices + 1] - trim
        counts = np.maximum(last - first + 2 - length, 0)
        starts = concat_ranges(first, counts)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            hashes = hashes * GOLDEN_GAMMA + self._characters[starts + offset]
        return word_indices[lengths_to_parent_indices(counts)], hash_integers(
            hashes
        ).view(np.int64)


def _count_words(block: pa.RecordBatch) -> Columns:
    words = Words.of_letters(block["text"])
    languages = block["language"].to_numpy()[words.owners]
    pair_keys, counts = np.unique(
        words.codes.astype(np.int64) * MAX_LANGUAGES + languages, return_counts=True
    )
    return [
        pair_keys % MAX_LANGUAGES,
        words.vocabulary.take(pair_keys // MAX_LANGUAGES),
        counts,
    ]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        ngrams = _CharNgrams(batch["word"])
        for length in range(MAX_NGRAM_LENGTH + 1):
            word_indices, features = ngrams.features(np.arange(len(batch)), length)
            occurrences = pa.table(
                batch.drop_columns("word").take(word_indices)
            ).append_column("feature", pa.array(features))
            totals = occurrences.group_by(
                ["language", "feature"], use_threads=False
            ).aggregate([("count", "sum")])
            language, feature, count = (
                totals[name].to_numpy() for name in ("language", "feature", "count_sum")
            )
            yield [language, np.full(len(totals), length), feature, count]
