"""Detect benchmark contamination in training documents using one FM-index per corpus shard.

The corpus is never shuffled: each task indexes its documents one shard at a time and searches
that index for the benchmark's n-grams.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.arrays import (
    SPANS_TYPE,
    flatten_spans,
    merge_spans,
    lengths_to_parent_indices,
    concat_ranges,
    build_span_lists,
)
from tallyflow.llm.fm_index import FmIndex
from tallyflow.llm.tasks import BLOCK_BYTES, Columns, store, with_computed
from tallyflow.llm.words import NOT_ALPHANUMERIC, Words

_HITS_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {SPANS_TYPE}, item_ids array<string>"
)
_END_OF_TEXT, _FIRST_WORD = 1, 2


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = BLOCK_BYTES,
    benchmark_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag the words in each document that match `window` consecutive words of a benchmark item (`item_id`, `text`).

    Text is split on non-alphanumeric ASCII characters, and A-Z is lowercased. An item shorter than `window` is
    matched as a single n-gram. Adds `n_words`, `n_hit`, the merged `spans` of matched words, the sorted distinct
    `item_ids` as strings, and `contaminated`, which is true if any words match and they make up at least
    `min_percent` percent of the document.

    Rows are evaluated independently of each other and of their ids, so duplicate rows get the same result. Null
    and empty texts have no words in either input. A text larger than `shard_bytes` is indexed without splitting.
    An item with a null id still matches but is omitted from `item_ids`. At most `benchmark_bytes` of items are
    broadcast at once; each additional chunk requires another pass over the corpus.
    """
    annotated = documents.withColumns(
        {
            "spans": F.array().cast(SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for chunk_index, items in enumerate(_parts(benchmark, benchmark_bytes)):
        broadcast_ngrams = documents.sparkSession.sparkContext.broadcast(
            _BenchmarkNgrams(items, window)
        )
        search = partial(_search_shard, broadcast_ngrams)
        annotated = with_computed(
            store(annotated) if chunk_index else annotated,
            search,
            _HITS_SCHEMA,
            "spans",
            "item_ids",
            block_bytes=shard_bytes,
        )
    n_hit = F.col("n_hit")
    return annotated.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    )


def remove_contamination(annotated: DataFrame) -> DataFrame:
    """Add `clean_text`, the text with matched spans removed, to `find_contamination` output. Nulls are preserved."""
    cleaned = with_computed(
        annotated,
        lambda texts, spans: [
            Words(texts, NOT_ALPHANUMERIC).without(*flatten_spans(spans))
        ],
        "clean_text string",
        "spans",
    )
    return cleaned.withColumn("clean_text", F.coalesce("clean_text", "text"))


def _parts(benchmark: DataFrame, max_chunk_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items in chunks of at most `max_chunk_bytes`. An oversized item gets its own chunk."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    pending = [(1, 0)]
    while pending:
        modulus, remainder = pending.pop()
        chunk = items.filter(
            F.pmod(F.xxhash64("item_id", "text", F.isnull("text")), modulus)
            == remainder
        )
        item_count, total_bytes = chunk.agg(F.count("*"), F.sum(item_bytes)).first()
        if item_count <= 1 or total_bytes <= max_chunk_bytes:
            yield chunk.toArrow()
        else:
            pending += [(2 * modulus, remainder), (2 * modulus, remainder + modulus)]


def _words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


class _BenchmarkNgrams:
    """Word n-grams for a chunk of benchmark items. Each worker tokenizes the items once."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].to_pylist()
        self._texts = items["text"].combine_chunks()
        self._window = window

    @cached_property
    def _item_words(self) -> Words:
        return _words(self._texts)

    def matches(
        self, index: FmIndex, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (start row, row count, length) for each n-gram found in the index, and its source item's position."""
        words = self._item_words
        codes = (
            pc.index_in(words.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        starts, lengths = words.phrases(self._window)
        cumulative_oov = np.concatenate([[0], np.cumsum(codes < 0)])
        in_vocabulary = cumulative_oov[starts] == cumulative_oov[starts + lengths]
        starts = starts[in_vocabulary]
        lengths = lengths[in_vocabulary]
        start_rows, end_rows = index.search(codes + _FIRST_WORD, starts, lengths)
        found = start_rows < end_rows
        return (
            np.column_stack([start_rows, end_rows - start_rows, lengths])[found],
            words.owners[starts[found]],
        )


def _search_shard(
    phrases: Broadcast, texts: pa.Array, spans: pa.ListArray, item_ids: pa.ListArray
) -> Columns:
    """Index a shard of texts and merge its benchmark matches into the existing spans and item ids."""
    words = _words(texts)
    index = FmIndex(
        np.insert(words.codes + _FIRST_WORD, words.bounds[1:], _END_OF_TEXT)
    )
    matches, item_indices = phrases.value.matches(index, words.vocabulary)
    unique_matches, match_to_ngram = np.unique(matches, axis=0, return_inverse=True)
    start_rows, occurrences, lengths = unique_matches.T

    positions = index.locate(concat_ranges(start_rows, occurrences))
    hit_to_ngram = lengths_to_parent_indices(occurrences)
    text_starts = words.bounds[:-1] + np.arange(len(texts))
    hit_to_text = np.searchsorted(text_starts, positions, "right") - 1
    starts = positions - text_starts[hit_to_text]
    hits = hit_to_text, starts, starts + lengths[hit_to_ngram]
    text_indices, starts, ends = merge_spans(
        *map(np.concatenate, zip(flatten_spans(spans), hits))
    )

    ids_by_ngram = defaultdict(set)
    for ngram_index, item_index in zip(match_to_ngram.tolist(), item_indices.tolist()):
        ids_by_ngram[ngram_index].add(phrases.value.item_ids[item_index])
    ids_by_text = [set(ids) for ids in item_ids.to_pylist()]
    for text_index, ngram_index in set(
        zip(hit_to_text.tolist(), hit_to_ngram.tolist())
    ):
        ids_by_text[text_index] |= ids_by_ngram[ngram_index]

    return [
        words.counts,
        np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64),
        build_span_lists(len(texts), text_indices, starts, ends),
        [sorted(ids - {None}) for ids in ids_by_text],
    ]
