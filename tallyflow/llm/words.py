"""Vectorised word tokenization of UTF-8 text batches, without allocating a Python object per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyflow.llm.arrays import (
    GOLDEN_GAMMA,
    build_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    hash_integers,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NOT_ALPHABETIC = bytes(byte for byte in range(128) if not chr(byte).isalpha())


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return unsigned 64-bit hashes of byte strings, deterministic across machines."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


class Words:
    """The words in a batch of texts, indexed consecutively across the batch. A word is a run of non-separator bytes.

    Text `i` has the word indices from `bounds[i]` to `bounds[i + 1]` (exclusive). A null text has no words.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self._data, self._offsets = flatten_bytes(texts)
        self._separators = separators
        is_word_byte = np.frombuffer(
            self._data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self._offsets] = False
        self._starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self._ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self._starts, self._offsets)
        self.counts = np.diff(self.bounds)

    @classmethod
    def of_letters(cls, texts: pa.Array) -> Words:
        """Split texts into lowercase runs of Unicode letters and combining marks."""
        cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]", " ")
        return cls(pc.utf8_lower(cleaned), NOT_ALPHABETIC)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_parent_indices(self.counts)

    @cached_property
    def strings(self) -> pa.LargeBinaryArray:
        return build_binary_array(
            self._data.translate(None, self._separators),
            lengths_to_offsets(self._ends - self._starts),
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()

    @property
    def vocabulary(self) -> pa.LargeBinaryArray:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of `size` words. N-grams never cross text boundaries."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram start indices and lengths. A text with between 1 and `size` words yields a single n-gram."""
        lengths = np.minimum(self.counts, size)
        ngram_counts = np.where(self.counts > 0, self.counts - lengths + 1, 0)
        return concat_ranges(self.bounds[:-1], ngram_counts), np.repeat(
            lengths, ngram_counts
        )

    def phrase_hashes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit hash of each given n-gram."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(np.max(lengths, initial=0)):
            hashes = np.where(
                offset < lengths,
                hashes * GOLDEN_GAMMA + self.hashes.take(starts + offset, mode="clip"),
                hashes,
            )
        return hash_integers(hashes)

    def phrase_codes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Factorize the given n-grams into zero-based, collision-free integer codes."""
        codes = np.zeros(len(starts), np.int64)
        radix = len(self.vocabulary) + 1
        for offset in range(np.max(lengths, initial=0)):
            if codes.max(initial=0) >= 2**62 // radix:
                codes = pd.factorize(codes)[0]
            codes = codes * radix + np.where(
                offset < lengths, self.codes.take(starts + offset, mode="clip") + 1, 0
            )
        return pd.factorize(codes)[0]

    def excerpts(
        self, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[bytes]:
        """Extract the bytes of each span. `starts` and `ends` are word indices relative to the span's text."""
        word_offsets = self.bounds[text_indices]
        byte_ranges = zip(
            self._starts[word_offsets + starts].tolist(),
            self._ends[word_offsets + ends - 1].tolist(),
        )
        return [self._data[start:end] for start, end in byte_ranges]

    def without(
        self, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.StringArray:
        """Return each text with the given word spans and their trailing separators removed.

        Spans must be sorted. The result is null for texts that have no spans.
        """
        word_offsets = self.bounds[text_indices]
        span_ends = np.minimum(
            np.append(self._starts, len(self._data))[word_offsets + ends],
            self._offsets[text_indices + 1],
        )
        chunks_by_text: dict[int, list[bytes]] = {}
        cursors = self._offsets.tolist()
        for text_index, start, end in zip(
            text_indices.tolist(),
            self._starts[word_offsets + starts].tolist(),
            span_ends.tolist(),
        ):
            chunks_by_text.setdefault(text_index, []).append(
                self._data[cursors[text_index] : start]
            )
            cursors[text_index] = end
        texts: list[bytes | None] = [None] * len(self.counts)
        for text_index, chunks in chunks_by_text.items():
            texts[text_index] = b"".join(
                [
                    *chunks,
                    self._data[cursors[text_index] : self._offsets[text_index + 1]],
                ]
            )
        return pa.array(texts, pa.binary()).view(pa.string())
