"""Exact substring deduplication across documents, using a prefix-partitioned suffix tree.

The partitioning follows ERA (Mansour et al., 2011). The stages are:

1. Prefilter. Identical windows have the same minimiser, so a suffix whose minimiser occurs in no other document
   cannot lie under a deep node. The remaining text forms the candidate segments. Hash collisions only add false
   positives, as do minimisers that are frequent in a sample, which skip the check to avoid skewing one task.
   Duplicates within a block are combined locally, so a frequent passage's suffixes are shuffled only a few times.
2. Partition. Each prefix is extended one word at a time while too many suffixes start with it. The final prefixes
   are hash-partitioned into groups that fit in a task's memory.
3. Build. Each group's subtrees are built from the actual words rather than hashes. Their deep nodes emit only the
   start and end positions of maximal repeats.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.arrays import (
    SPANS_TYPE,
    is_run_start,
    min_per_group,
    list_parent_indices,
    build_list_array,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    hash_integers,
    build_span_lists,
    varies_in_group,
)
from tallyflow.llm.parcels import FAN_OUT, PACKET_SCHEMA, ShuffleRouter
from tallyflow.llm.suffix_tree import LeafRecords, Subtrees
from tallyflow.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    map_blocks,
    store,
    materialize_result,
    unique_column_name,
    with_computed,
)
from tallyflow.llm.words import Words

MAX_COMMON_HASHES = 2_000_000

# `variant`, a hash of the text, distinguishes rows with the same id. A location packs a variant and a word position.
_ROW_KEY = ["doc_id", "variant"]
_POSITION_BITS = 32
_SPAN_SCHEMA = "doc_id bigint, variant bigint, start bigint, end bigint"
_SEGMENT_SCHEMA = f"{_SPAN_SCHEMA}, text binary, likeness bigint"
# Bytes of text covered by a prefilter task for each suffix handled by a tree-building task.
_PREFILTER_BYTES_PER_SUFFIX = 80
# A prefix is extended if it would fill 1 / _PREFIXES_PER_GROUP of a group, or about _SAMPLED_PER_PREFIX sampled suffixes.
_PREFIXES_PER_GROUP = 16
_SAMPLED_PER_PREFIX = 16


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 13,
    suffixes_per_group: int = 250_000,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Matches are evaluated against the original input, so the
    first document keeps all of its occurrences of a passage. Adds `n_words`, `n_removed`, the merged `spans` of removed
    words, and `kept_text`: the text without those words and their trailing whitespace.

    Null and empty texts have no words and are unchanged, and no text is truncated. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. `suffixes_per_group` controls
    memory per task, and `fan_out` limits how many groups a block sends to directly. Neither affects the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    text = F.col("text").cast("string")
    row_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.hash(text).cast("bigint").alias("variant"),
    )
    texts = (
        documents.select(row_key.alias("row"), text.alias("text"))
        .select("row.*", "text")
        .dropna()
    )
    repeats = materialize_result(
        documents.sparkSession,
        lambda: _find_repeats(texts, window, suffixes_per_group, fan_out),
    )

    key_col, starts_col, ends_col = (
        unique_column_name(documents, name) for name in ("row", "starts", "ends")
    )
    repeats = repeats.select(F.struct(*_ROW_KEY), "starts", "ends").toDF(
        key_col, starts_col, ends_col
    )
    joined = documents.withColumn(key_col, row_key).join(repeats, key_col, "left")
    schema = f"n_words bigint, n_removed bigint, spans {SPANS_TYPE}, kept_text string"
    deduplicated = with_computed(
        joined, _remove_spans, schema, starts_col, ends_col
    ).drop(key_col, starts_col, ends_col)
    return deduplicated.withColumn("kept_text", F.coalesce("kept_text", text))


def _find_repeats(
    texts: DataFrame, window: int, group_size: int, fan_out: int
) -> DataFrame:
    """Return the `starts` and `ends` of the repeated spans for each row that contains any."""
    segments = _prefilter_spans(texts, window, group_size, fan_out)
    confirmed_spans = segments.where(F.col("text").isNull()).select(
        *_ROW_KEY, "start", "end"
    )
    segments = segments.where(F.col("text").isNotNull())

    n_suffixes = (
        segments.agg(F.sum(F.col("end") - F.col("start") - window + 1)).first()[0] or 0
    )
    long_prefixes = texts.sparkSession.sparkContext.broadcast(
        _find_hot_prefixes(segments, window, group_size)
    )
    route = ShuffleRouter(
        n_suffixes // group_size + 1, fields=2, words=window + 2, fan_out=fan_out
    )
    route_block = partial(_route_suffixes, window, long_prefixes, route)
    packets = map_blocks(segments, route_block, PACKET_SCHEMA, BLOCK_BYTES // 2)
    repeat_bounds = route.deliver(
        packets, partial(_search_subtrees, window), _SPAN_SCHEMA
    )
    aggregations = F.collect_list("start").alias("starts"), F.collect_list("end").alias(
        "ends"
    )
    return repeat_bounds.union(confirmed_spans).groupBy(*_ROW_KEY).agg(*aggregations)


def _prefilter_spans(
    texts: DataFrame, window: int, group_size: int, fan_out: int
) -> DataFrame:
    """Return candidate spans with their `text`, and confirmed duplicate spans with a null `text`."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_tasks = total_bytes // (group_size * _PREFILTER_BYTES_PER_SUFFIX) + 1
    by_hash = ShuffleRouter(n_tasks, fields=4, fan_out=fan_out)
    by_row = ShuffleRouter(n_tasks, fields=2, fan_out=fan_out)
    common = texts.sparkSession.sparkContext.broadcast(
        _find_common_minimisers(texts, window, group_size)
    )
    minimisers = map_blocks(
        texts,
        lambda block: _route_minimisers(window, common.value, by_hash, block),
        PACKET_SCHEMA,
    )
    matches = by_hash.deliver(
        minimisers, partial(_route_shared_minimisers, by_row), PACKET_SCHEMA
    )
    shared = store(
        by_row.deliver(
            matches,
            _positions_by_row,
            "doc_id bigint, variant bigint, positions array<int>",
        )
    )
    segments = store(
        map_blocks(
            texts.join(shared, _ROW_KEY),
            partial(_extract_candidate_segments, window),
            _SEGMENT_SCHEMA,
        )
    )
    is_duplicate = F.col("text").isNull()
    sort_keys = ("likeness", "doc_id")
    candidates = (
        segments.where(~is_duplicate)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return segments.where(is_duplicate).union(
        store(
            map_blocks(
                candidates, partial(_merge_similar_segments, window), _SEGMENT_SCHEMA
            )
        )
    )


def _minimiser_words(window: int) -> int:
    return window // 2 + 1


def _locate_words(
    block: pa.RecordBatch, words: Words, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document id and packed location of each given word in a block."""
    row_indices = words.owners[word_indices]
    base_locations = (block["variant"].to_numpy() << _POSITION_BITS) - words.bounds[:-1]
    return (
        block["doc_id"].to_numpy()[row_indices],
        base_locations[row_indices] + word_indices,
    )


def _compute_minimisers(window: int, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each window's minimum-hash n-gram, dropping consecutive duplicates."""
    ngram_size = _minimiser_words(window)
    hashes = words.phrase_hashes(np.arange(len(words)), ngram_size) >> 16
    min_indices = window_starts = words.windows(window)
    for offset in range(1, window - ngram_size + 1):
        min_indices = np.where(
            hashes[window_starts + offset] < hashes[min_indices],
            window_starts + offset,
            min_indices,
        )
    min_indices = min_indices[is_run_start(min_indices)]
    return min_indices, hashes[min_indices]


def _find_common_minimisers(texts: DataFrame, window: int, group_size: int) -> pd.Index:
    def hash_minimisers(block: pa.RecordBatch) -> Columns:
        return [_compute_minimisers(window, Words(block["text"]))[1].view(np.int64)]

    return _find_common_hashes(
        map_blocks(
            texts.sample(1 / _sample_step(group_size), seed=0),
            hash_minimisers,
            "hash bigint",
        )
    )


def _sample_step(group_size: int) -> int:
    return max(group_size // (_PREFIXES_PER_GROUP * _SAMPLED_PER_PREFIX), 1)


def _find_common_hashes(sample: DataFrame) -> pd.Index:
    """Return the `hash` values that occur frequently in a sample."""
    common = sample.groupBy("hash").count().where(F.col("count") >= _SAMPLED_PER_PREFIX)
    most_common = common.orderBy(F.desc("count"), "hash").limit(MAX_COMMON_HASHES)
    return pd.Index(most_common.toArrow()["hash"].to_numpy().view(np.uint64))


def _route_minimisers(
    window: int, common: pd.Index, route: ShuffleRouter, block: pa.RecordBatch
) -> Columns:
    """Partition minimisers by hash. Common ones are flagged as shared and distributed evenly to avoid skew."""
    words = Words(block["text"])
    minimiser_starts, hashes = _compute_minimisers(window, words)
    doc_ids, locations = _locate_words(block, words, minimiser_starts)
    is_common = common.get_indexer(hashes) >= 0
    keys = hash_integers(
        np.where(is_common, hash_integers(doc_ids) ^ locations.view(np.uint64), hashes)
    )
    return route.pack(
        keys, np.column_stack([hashes.view(np.int64), is_common, doc_ids, locations])
    )


def _route_shared_minimisers(
    route: ShuffleRouter, numbers: np.ndarray, _: bytes
) -> Columns:
    hashes, is_common, doc_ids, locations = numbers
    is_shared = (is_common == 1) | varies_in_group(pd.factorize(hashes)[0], doc_ids)
    doc_ids = doc_ids[is_shared]
    locations = locations[is_shared]
    return route.pack(
        hash_integers(doc_ids ^ locations >> _POSITION_BITS),
        np.column_stack([doc_ids, locations]),
    )


def _positions_by_row(numbers: np.ndarray, _: bytes) -> Columns:
    doc_ids, locations = numbers
    order = np.lexsort([locations, doc_ids])
    doc_ids, (variants, positions) = doc_ids[order], np.divmod(
        locations[order], 1 << _POSITION_BITS
    )
    row_starts = np.flatnonzero(is_run_start(doc_ids) | is_run_start(variants))
    return [
        doc_ids[row_starts],
        variants[row_starts],
        build_list_array(np.diff(row_starts, append=len(positions)), positions),
    ]


def _extract_candidate_segments(window: int, block: pa.RecordBatch) -> Columns:
    """Build segments from the windows that contain a shared minimiser."""
    words = Words(block["text"])
    row_indices = list_parent_indices(block["positions"])
    positions = block["positions"].flatten().to_numpy().astype(np.int64)
    row_indices, starts, ends = merge_spans(
        row_indices,
        np.maximum(positions - window + _minimiser_words(window), 0),
        np.minimum(positions, words.counts[row_indices] - window) + 1,
    )
    window_starts = concat_ranges(words.bounds[row_indices] + starts, ends - starts)
    return _merge_windows(
        window, block, words, window_starts, np.zeros(len(block), np.int64)
    )


def _merge_similar_segments(window: int, block: pa.RecordBatch) -> Columns:
    words = Words(block["text"])
    return _merge_windows(
        window, block, words, words.windows(window), block["start"].to_numpy()
    )


def _merge_windows(
    window: int,
    block: pa.RecordBatch,
    words: Words,
    window_starts: np.ndarray,
    text_starts: np.ndarray,
) -> Columns:
    """Merge windows into segments, omitting the text of duplicates confirmed by an earlier document in the block.

    A segment's `likeness` is a MinHash-based key over its n-grams, which overlapping segments tend to share.
    """
    row_indices = words.owners[window_starts]
    starts = window_starts - words.bounds[row_indices]
    doc_ids = block["doc_id"].to_numpy()[row_indices]
    is_duplicate = doc_ids > min_per_group(
        words.phrase_codes(window_starts, window), doc_ids
    )
    confirmed_spans = merge_spans(
        row_indices[is_duplicate], starts[is_duplicate], starts[is_duplicate] + window
    )

    row_indices, starts, ends = merge_spans(
        row_indices[~is_duplicate], starts[~is_duplicate], starts[~is_duplicate] + 1
    )
    hashes = words.phrase_hashes(window_starts[~is_duplicate], _minimiser_words(window))
    # Long segments have the smallest minimum hashes. Rehash so they do not all sort into the first partition.
    similarity_keys = hash_integers(
        np.minimum.reduceat(hashes, lengths_to_offsets(ends - starts)[:-1])
    ).view(np.int64)
    candidate_spans = (row_indices, starts, ends + window - 1)
    nulls = [None] * len(confirmed_spans[0])
    row_indices, starts, ends = map(
        np.concatenate, zip(candidate_spans, confirmed_spans)
    )
    return [
        *block.select(_ROW_KEY).take(row_indices).columns,
        text_starts[row_indices] + starts,
        text_starts[row_indices] + ends,
        words.excerpts(*candidate_spans) + nulls,
        similarity_keys.tolist() + nulls,
    ]


def _find_hot_prefixes(segments: DataFrame, window: int, group_size: int) -> pd.Index:
    """Return the hashes of prefixes shared by too many suffixes. These affect only load balancing, not the result."""
    step = _sample_step(group_size)

    def sample_prefix_hashes(block: pa.RecordBatch) -> Columns:
        words = Words(block["text"])
        suffix_starts = words.windows(window)
        suffix_starts = suffix_starts[
            hash_integers(np.add(*_locate_words(block, words, suffix_starts))) % step
            == 0
        ]
        return [
            np.concatenate(
                [
                    words.phrase_hashes(suffix_starts, length + 1)
                    for length in range(window)
                ]
            ).view(np.int64)
        ]

    return _find_common_hashes(
        map_blocks(segments, sample_prefix_hashes, "hash bigint")
    )


def _route_suffixes(
    window: int, long_prefixes: Broadcast, route: ShuffleRouter, block: pa.RecordBatch
) -> Columns:
    words = Words(block["text"])
    suffix_starts = words.windows(window)
    prefix_hashes = np.zeros(len(suffix_starts), np.uint64)
    active_indices = np.arange(len(suffix_starts))
    for length in range(1, window + 1):
        prefix_hashes[active_indices] = words.phrase_hashes(
            suffix_starts[active_indices], length
        )
        active_indices = active_indices[
            long_prefixes.value.get_indexer(prefix_hashes[active_indices]) >= 0
        ]
    doc_ids, locations = _locate_words(block, words, suffix_starts)
    locations += block["start"].to_numpy()[words.owners[suffix_starts]]
    return route.pack(
        prefix_hashes,
        np.column_stack([doc_ids, locations]),
        LeafRecords(words, suffix_starts, window),
    )


def _search_subtrees(window: int, numbers: np.ndarray, records: bytes) -> Columns:
    """Return one row per maximal repeat boundary, with either `start` or `end` set."""
    doc_ids, locations = numbers
    start_leaves, end_leaves = Subtrees(records, window).maximal_repeats(doc_ids)
    leaves = np.concatenate([start_leaves, end_leaves])
    variants, positions = np.divmod(locations[leaves], 1 << _POSITION_BITS)
    is_end = np.arange(len(leaves)) >= len(start_leaves)
    return [
        doc_ids[leaves],
        variants,
        pa.array(positions, mask=is_end),
        pa.array(positions + window, mask=~is_end),
    ]


def _remove_spans(texts: pa.Array, starts: pa.ListArray, ends: pa.ListArray) -> Columns:
    words = Words(texts)
    row_indices, starts, ends = merge_spans(
        list_parent_indices(starts),
        starts.flatten().to_numpy(),
        ends.flatten().to_numpy(),
    )
    n_removed = np.bincount(row_indices, ends - starts, len(texts)).astype(np.int64)
    return [
        words.counts,
        n_removed,
        build_span_lists(len(texts), row_indices, starts, ends),
        words.without(row_indices, starts, ends),
    ]
