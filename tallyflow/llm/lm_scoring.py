"""Score texts with a log-bilinear language model trained on the corpus itself.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end-of-sequence (EOS) token appended. The
network predicts symbols: the most frequent tokens each have their own, and the rest are grouped into frequency
classes. Within a class, probability is proportional to add-one smoothed counts, so the probabilities of all
training tokens plus one unknown token sum to 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from tallyflow.llm.log_bilinear import LogBilinear
from tallyflow.llm.skew import join_skewed, keep_most_frequent
from tallyflow.llm.tasks import (
    Columns,
    iter_blocks,
    map_blocks,
    map_partitions,
    store,
    materialize_result,
)
from tallyflow.llm.words import Words
from tallyflow.session import get_shuffle_partitions

# Words are never empty, so the empty string is safe to use as the EOS token.
_EOS_TOKEN = b""
# Hash bucket boundaries (out of 64) for training rounds of increasing size. Early rounds warm-start all tasks.
_SHARES = (0, 2, 16, 64)
_STATE_SCHEMA = "tokens bigint, state binary"
_STATES_PER_TASK = 256
_MAX_COLLECTED_STATES = 16
# Sample one in this many texts to find hot tokens to spread across tasks. Does not affect results.
_TEXTS_PER_PROBE = 64


@dataclass(frozen=True)
class _FrequentTokens:
    """The subset of the vocabulary broadcast to every task. The EOS token is at index 0."""

    tokens: pa.Array
    counts: np.ndarray
    # One entry per token, plus a final fallback symbol for all other tokens.
    symbols: np.ndarray

    def places(self, words: Words) -> np.ndarray:
        """Return the index in `tokens` of each word and each text's EOS token, or -1 if absent."""
        token_indices = (
            pc.index_in(words.vocabulary, self.tokens).fill_null(-1).to_numpy()
        )
        return np.insert(token_indices[words.codes], words.bounds[1:], 0)

    def trigrams(self, words: Words, token_indices: np.ndarray) -> np.ndarray:
        """Return the symbol trigram ending at each token, left-padding each text with EOS."""
        symbols = self.symbols[token_indices]
        trigrams = np.column_stack([np.roll(symbols, 2), np.roll(symbols, 1), symbols])
        trigrams[lengths_to_offsets(words.counts + 1)[:-1], 0] = self.symbols[0]
        return trigrams


@dataclass(frozen=True)
class CorpusModel:
    """A trained network and a DataFrame of counts for all training tokens (`token`, `count`)."""

    network: LogBilinear
    frequent: _FrequentTokens
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int


def train_corpus_model(
    documents: DataFrame,
    own_symbols: int = 2_000,
    frequent_tokens: int = 300_000,
    dimensions: int = 16,
) -> CorpusModel:
    """Count the tokens in all rows and train the network for one epoch. Null texts are treated as empty.

    Each task trains on its own partition, and the resulting states are averaged. The top `own_symbols` tokens are
    predicted individually. At most `frequent_tokens` are broadcast; the remaining counts stay in a DataFrame.
    Empty input produces a model with only the unknown token.
    """
    texts = documents.select(F.col("text").cast("string"))
    partial_counts = map_partitions(texts, _count_tokens, "token binary, count bigint")
    counts = store(partial_counts.groupBy("token").agg(F.sum("count").alias("count")))
    total_tokens, distinct_tokens, eos_count = (
        counts.agg(
            F.sum("count"),
            F.count("*"),
            F.sum(F.when(F.col("token") == _EOS_TOKEN, F.col("count"))),
        )
        .fillna(0)
        .first()
    )

    top_tokens = keep_most_frequent(
        counts.filter((F.col("count") > 1) & (F.col("token") != _EOS_TOKEN)),
        frequent_tokens,
    ).toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    top_counts = np.append(eos_count, top_tokens["count"].to_numpy())
    ranks = np.arange(len(top_counts))
    classes = np.where(
        ranks <= own_symbols, ranks, own_symbols + np.log2(top_counts + 1).astype(int)
    )
    symbols = np.unique(classes, return_inverse=True)[1]
    vocab = _FrequentTokens(
        pa.array([_EOS_TOKEN, *top_tokens["token"].to_pylist()], pa.large_binary()),
        top_counts,
        np.append(symbols, symbols.max() + bool(total_tokens)),
    )
    smoothed_total = total_tokens + distinct_tokens + 1
    smoothed_counts = np.append(top_counts + 1, smoothed_total - (top_counts + 1).sum())
    network = LogBilinear(
        np.bincount(vocab.symbols, smoothed_counts) / smoothed_total, dimensions
    )

    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocab)
    for start, end in pairwise(_SHARES):
        round_texts = texts.filter(
            F.pmod(F.xxhash64("text"), _SHARES[-1]).between(start, end - 1)
        )
        states = map_partitions(
            round_texts,
            partial(_train_partition, network, broadcast_vocab, start),
            _STATE_SCHEMA,
        )
        merged = _tree_merge_states(
            states, get_shuffle_partitions(documents.sparkSession)
        )
        for _, (state,) in _average_states(iter(merged.toArrow().to_batches())):
            network = LogBilinear(
                network.unigram,
                dimensions,
                np.frombuffer(state, np.float32).reshape(2, -1),
            )
    return CorpusModel(network, vocab, counts, total_tokens, distinct_tokens)


def score_documents(documents: DataFrame, model: CorpusModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for every row; other columns are ignored.

    `score` is the model's log10 probability of the full text, and `base_score` is the add-one smoothed unigram
    baseline. A null or empty text contains only the EOS token. Rows are scored independently, including
    duplicates and rows with a null id.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(
        (model.network, model.network.log_normalisers(), model.frequent)
    )

    def compute_scores() -> DataFrame:
        partial_scores = map_blocks(
            documents.select(
                F.col("doc_id").cast("bigint"), F.col("text").cast("string")
            ),
            partial(_score_block, broadcast_model),
            "doc_id bigint, n_tokens bigint, known bigint, log_counts double, lift double, rare array<binary>",
        )
        rows = store(partial_scores.withColumn("row", F.monotonically_increasing_id()))
        # A token that is rare in the training data may be common in the scored texts and skew the join.
        token = F.explode("rare").alias("token")
        sampled_tokens = rows.filter(
            F.pmod(F.xxhash64("row"), _TEXTS_PER_PROBE) == 0
        ).select(token)
        sample_counts = sampled_tokens.groupBy("token").agg(F.count("*").alias("size"))
        rare_counts = join_skewed(
            rows.select("row", token), model.counts, "token", "row", sizes=sample_counts
        )
        rare_totals = rare_counts.groupBy("row").agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        )
        log_smoothed_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
        base_score = (
            F.col("log_counts")
            + F.zeroifnull("rare_log_counts")
            - F.col("n_tokens") * log_smoothed_total
        )
        return rows.join(rare_totals, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
            base_score.alias("base_score"),
            F.least(base_score + F.col("lift"), F.lit(0.0)).alias("score"),
        )

    return materialize_result(spark, compute_scores)


def _words(block: pa.RecordBatch) -> Words:
    return Words(pc.ascii_lower(block["text"]))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block in iter_blocks(batches):
        words = _words(block)
        yield [words.vocabulary, np.bincount(words.codes)]
        yield [[_EOS_TOKEN], [len(block)]]


def _train_partition(
    start: LogBilinear,
    frequent: Broadcast,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    network = LogBilinear(start.unigram, start.dimensions, start.state)
    rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
    n_tokens = 0
    for words in map(_words, iter_blocks(batches)):
        trigrams = frequent.value.trigrams(words, frequent.value.places(words))
        network.train(trigrams, rng)
        n_tokens += len(trigrams)
    if n_tokens:
        yield [[n_tokens], [network.state.tobytes()]]


def _tree_merge_states(states: DataFrame, expected: int) -> DataFrame:
    """Tree-aggregate about `expected` states into a few averages, limiting how many each task reads."""
    n_partitions = max(expected // _STATES_PER_TASK, _MAX_COLLECTED_STATES)
    averages = map_partitions(
        states.repartition(n_partitions), _average_states, _STATE_SCHEMA
    )
    return (
        _tree_merge_states(averages, n_partitions)
        if n_partitions > _MAX_COLLECTED_STATES
        else averages
    )


def _average_states(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Average model states, weighted by the number of tokens each was trained on."""
    n_tokens, weighted_sum = 0, 0.0
    for batch in batches:
        for row in batch.to_pylist():
            n_tokens += row["tokens"]
            weighted_sum = weighted_sum + row["tokens"] * np.frombuffer(
                row["state"], np.float32
            ).astype(float)
    if n_tokens:
        yield [[n_tokens], [(weighted_sum / n_tokens).astype(np.float32).tobytes()]]


def _score_block(shared: Broadcast, block: pa.RecordBatch) -> Columns:
    network, log_normalisers, vocab = shared.value
    words = _words(block)
    token_indices = vocab.places(words)
    text_indices = lengths_to_parent_indices(words.counts + 1)
    counts = np.append(vocab.counts, 0)
    lifts = network.log_lifts(
        vocab.trigrams(words, token_indices), log_normalisers
    ) / math.log(10)
    rare_positions = np.flatnonzero(token_indices < 0)
    return [
        block["doc_id"],
        words.counts + 1,
        np.bincount(text_indices[counts[token_indices] > 0], minlength=len(block)),
        np.bincount(text_indices, np.log10(counts + 1)[token_indices]),
        np.bincount(text_indices, lifts),
        build_list_array(
            np.bincount(text_indices[rare_positions], minlength=len(block)),
            words.strings.take(rare_positions - text_indices[rare_positions]),
        ),
    ]
