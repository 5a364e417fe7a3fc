"""Toxicity scoring using a text CNN with per-language calibrated thresholds."""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.arrays import is_run_start
from tallyflow.llm.language import UNDETERMINED, LanguageModel
from tallyflow.llm.tasks import (
    Columns,
    iter_blocks,
    map_blocks,
    map_partitions,
    store,
    with_computed,
)
from tallyflow.llm.text_cnn import DIMENSIONS, TextCnn, sigmoid, word_buckets
from tallyflow.llm.words import Words
from tallyflow.sources.scratch import temporary_steps

_CALIBRATE_EVERY = 5
_MAX_BUCKETS = 200_000
# Maximum number of 64-bit cells in the bitmap of labelled ids. A million labels give a 3% false positive rate.
_BITMAP_CELLS = 1 << 19
# Bin width of the calibration histogram. Each bin is represented by its mean logit, weighted by its row count.
_LOGIT_STEP = 1 / 128
_DELTA_COLUMNS = [f"change_{dimension}" for dimension in range(DIMENSIONS)]
_DELTA_SCHEMA = ", ".join(["place int", *[f"{name} float" for name in _DELTA_COLUMNS]])


@dataclass(frozen=True)
class ToxicityModel:
    """A text CNN, a language identification model and a toxicity logit threshold for each language."""

    network: TextCnn
    languages: LanguageModel
    thresholds: dict[str, float]

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's logit minus the threshold for its detected language."""
        words = Words.of_letters(texts)
        thresholds = [
            self.thresholds[language]
            for language in self.languages.identify(texts, words)[0]
        ]
        return np.where(
            words.counts > 0, self.network.logits(words) - thresholds, -np.inf
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    language_model: LanguageModel,
    examples_per_class: int = 4_000,
    bytes_per_class: int = 16 << 20,
    epochs: int = 4,
) -> ToxicityModel:
    """Train on the full text of every document labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Examples are hash-partitioned into shards of at most roughly `examples_per_class` texts and `bytes_per_class`
    bytes per class. Each epoch trains one copy of the network per shard and averages the copies. Every fifth example
    is held out for threshold calibration. Rows with a null id, text or label are ignored, and an id with conflicting
    labels is treated as toxic. If there are no toxic examples, the model never predicts toxic.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .filter(F.col("toxic").isin(0, 1))
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = documents.select("doc_id", F.col("text").cast("string")).dropna()
    # Compute sizes before the join to avoid shuffling the texts.
    sizes = texts.select("doc_id", F.octet_length("text").alias("size"))
    class_stats = (
        sizes.join(valid_labels, "doc_id")
        .groupBy("toxic")
        .agg(F.count("*"), F.sum("size"))
        .collect()
    )
    num_shards = max(
        [
            1,
            *[
                max(count / examples_per_class, size / bytes_per_class)
                for _, count, size in class_stats
            ],
        ]
    )
    with temporary_steps(documents.sparkSession):
        examples = store(_build_examples(texts, valid_labels, math.ceil(num_shards)))
        network = _train_network(examples.filter(~F.col("calibrating")), epochs)
        thresholds = _calibrate_thresholds(
            examples.filter("calibrating"), network, language_model
        )
    if not any(row.toxic for row in class_stats):
        thresholds = dict.fromkeys(thresholds, math.inf)
    return ToxicityModel(network, language_model, thresholds)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, cutoff: float = 0.7
) -> DataFrame:
    """Add a toxicity `score` in [0, 1] and a `predicted` label that is 1 when the score is at least `cutoff`.

    Scores are shifted so that each language's threshold maps to `cutoff`. The full text is the only input, for both
    scoring and language detection. Null texts and texts without letters score 0. Rows are scored independently, so
    duplicates get the same result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    shift = math.log(cutoff / (1 - cutoff))
    scored = with_computed(
        documents,
        lambda texts: [sigmoid(broadcast_model.value.margins(texts) + shift)],
        "score double",
    )
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def calibrate_threshold(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: float
) -> float:
    """Bisect for the logit at which both labels are equally likely, shrinking toward `prior` on small samples."""
    low, high = prior - 50, prior + 50
    while high - low > 1e-6:
        middle = (low + high) / 2
        too_many_flagged = (
            weights @ (sigmoid(logits - middle) - labels) > middle - prior
        )
        low, high = (middle, high) if too_many_flagged else (low, middle)
    return high


def _build_examples(texts: DataFrame, labels: DataFrame, num_shards: int) -> DataFrame:
    """Return `shard`, `toxic`, `text` and `calibrating` for each labelled id, with each shard's rows contiguous."""
    id_hash = F.xxhash64("doc_id")
    # Match texts to labels with a union and groupBy, reusing the sharding shuffle. A join would add another shuffle.
    combined = _prefilter_labelled(
        texts.unionByName(labels, allowMissingColumns=True), labels
    )
    combined = combined.withColumn("shard", F.pmod(id_hash, F.lit(num_shards)))
    by_id = combined.repartition(2 * num_shards, "shard").groupBy("shard", "doc_id")
    examples = by_id.agg(
        F.max("toxic").alias("toxic"), F.min("text").alias("text")
    ).dropna()
    row_number = F.row_number().over(
        Window.partitionBy("shard").orderBy("toxic", id_hash)
    )
    return examples.select(
        "shard",
        "toxic",
        "text",
        (row_number % _CALIBRATE_EVERY == 0).alias("calibrating"),
    )


def _prefilter_labelled(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter to labelled ids using a broadcast bitmap, without shuffling `df`. False positives are possible."""
    # Cast to a common type, because equal ids of different types hash differently.
    id_hash = F.xxhash64(F.col("doc_id").cast(df.schema["doc_id"].dataType))
    cell = F.pmod(F.shiftright(id_hash, 6), _BITMAP_CELLS)
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(id_hash, 64).cast("int")
    )
    bitmap = labels.groupBy(cell.alias("cell")).agg(F.bit_or(bit).alias("bits"))
    return df.join(
        F.broadcast(bitmap),
        (cell == F.col("cell")) & (bit.bitwiseAND(F.col("bits")) != 0),
        "semi",
    )


def _train_network(examples: DataFrame, epochs: int) -> TextCnn:
    total, num_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    counts = map_blocks(
        examples, _count_buckets, "bucket bigint, uses bigint, toxic bigint"
    ).groupBy("bucket")
    counts = store(
        counts.agg(F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic")).filter(
            F.col("uses") > 2
        )
    )
    top_buckets = counts.orderBy(F.desc("uses"), "bucket").limit(_MAX_BUCKETS).toArrow()
    buckets, doc_counts, toxic_counts = (
        column.to_numpy() for column in top_buckets.columns
    )
    network = TextCnn(
        buckets.astype(np.uint32),
        doc_counts,
        toxic_counts,
        (num_toxic + 1) / (total + 2),
    )
    for epoch in range(epochs if total else 0):
        broadcast_network = examples.sparkSession.sparkContext.broadcast(network)
        shard_deltas = map_partitions(
            examples,
            partial(_train_shards, broadcast_network, epoch, total),
            _DELTA_SCHEMA,
        )
        mean_deltas = shard_deltas.groupBy("place").agg(
            *[F.sum(name).cast("float").alias(name) for name in _DELTA_COLUMNS]
        )
        updates, delta = store(mean_deltas).toArrow(), np.zeros_like(network.state())
        delta[updates["place"].to_numpy()] = np.column_stack(
            [updates[name].to_numpy() for name in _DELTA_COLUMNS]
        )
        network.move(delta)
        broadcast_network.unpersist()
    return network


def _count_buckets(block: pa.RecordBatch) -> Columns:
    """Return each hash bucket with its document frequency, overall and among toxic texts."""
    words = Words.of_letters(block["text"])
    buckets, inverse = np.unique(word_buckets(words).ravel(), return_inverse=True)
    pairs = np.sort(
        inverse.reshape(-1, 2)[words.codes] * len(block) + words.owners[:, None],
        axis=None,
    )
    bucket_indices, text_indices = np.divmod(pairs[is_run_start(pairs)], len(block))
    is_toxic = block["toxic"].to_numpy()[text_indices] == 1
    return [
        buckets.astype(np.int64),
        np.bincount(bucket_indices),
        np.bincount(bucket_indices[is_toxic], minlength=len(buckets)),
    ]


def _train_shards(
    start: Broadcast, epoch: int, total: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Train on each shard and yield its sparse parameter deltas, weighted by its share of the `total` examples."""
    initial_state = start.value.state()
    for shard, blocks in groupby(
        _shard_blocks(batches), lambda block: block["shard"][0].as_py()
    ):
        network = copy.deepcopy(start.value)
        texts = []
        labels = []
        for block in blocks:
            texts += network.rows_of(Words.of_letters(block["text"]))
            labels += block["toxic"].to_pylist()
        network.train(texts, labels, np.random.default_rng([epoch, shard]))
        delta = network.state() - initial_state
        changed_indices = np.flatnonzero(delta.any(axis=1))
        yield [changed_indices, *(delta[changed_indices] * (len(texts) / total)).T]


def _shard_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(block["shard"].to_numpy())), len(block)]
        ):
            yield block.slice(start, end - start)


def _calibrate_thresholds(
    examples: DataFrame, network: TextCnn, language_model: LanguageModel
) -> dict[str, float]:
    broadcast_models = examples.sparkSession.sparkContext.broadcast(
        (network, language_model)
    )
    predictions = map_blocks(
        examples,
        partial(_predict_block, broadcast_models),
        "language string, toxic int, logit double",
    )
    binned = predictions.groupBy(
        "language", "toxic", F.floor(F.col("logit") / _LOGIT_STEP).alias("step")
    )
    histogram = binned.agg(
        F.avg("logit").alias("logit"), F.count("*").alias("rows")
    ).toArrow()
    bin_languages, *bin_stats = (
        histogram[name].to_numpy() for name in ("language", "logit", "toxic", "rows")
    )
    global_threshold = calibrate_threshold(*bin_stats, 0.0)
    return {
        language: calibrate_threshold(
            *[values[bin_languages == language] for values in bin_stats],
            global_threshold,
        )
        for language in (*language_model.languages, UNDETERMINED)
    }


def _predict_block(shared: Broadcast, block: pa.RecordBatch) -> Columns:
    network, language_model = shared.value
    words = Words.of_letters(block["text"])
    return [
        language_model.identify(block["text"], words)[0],
        block["toxic"],
        network.logits(words),
    ]
