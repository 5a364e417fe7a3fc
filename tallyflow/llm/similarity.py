"""Similarity sketches and exact Jaccard similarity checks for the shingle sets of a batch of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyflow.llm.arrays import hash_integers, varies_in_group
from tallyflow.llm.words import Words

_EMPTY = np.iinfo(np.uint64).max
_MATRIX_COLUMNS = 2048


def compute_fast_sketches(
    set_ids: np.ndarray, elements: np.ndarray, num_sets: int, size: int
) -> np.ndarray:
    """Compute one sketch of length `size` per set (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017).

    Each round hashes every element to a bin and a random value, and each bin keeps the minimum value from the
    earliest round. A set is done once all its bins are filled, which takes one round for a large set. After `size`
    rounds, bins are assigned sequentially, so every bin of a non-empty set gets filled. Two sketches match in a
    coordinate with probability equal to the sets' Jaccard similarity, and the match count obeys Chernoff bounds.
    """
    sketches = np.full((num_sets, size), _EMPTY, np.uint64)
    unfilled = np.bincount(set_ids, minlength=num_sets) > 0
    for round_idx, seed in enumerate(hash_integers(np.arange(2 * size))):
        if not len(set_ids):
            break
        hashes = hash_integers(elements ^ seed)
        bins = (
            ((hashes >> 40) * size >> 24).astype(np.int64)
            if round_idx < size
            else round_idx - size
        )
        np.minimum.at(
            sketches.reshape(-1),
            set_ids * size + bins,
            hashes & (2**40 - 1) | round_idx << 40,
        )
        unfilled[unfilled] = sketches[unfilled].max(axis=1) == _EMPTY
        is_active = unfilled[set_ids]
        set_ids = set_ids[is_active]
        elements = elements[is_active]
    return sketches


@dataclass(frozen=True)
class Similarity:
    """Defines near duplicates as texts whose word shingle sets have a Jaccard similarity of at least `percent`%.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `shingle_words` words is a
    single shingle. The number of LSH bands, each with `band_width` sketch coordinates, is chosen so that a pair
    exactly at the threshold shares no band with probability `miss_rate`; more similar pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    band_width: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_width) > 0
        ):
            raise ValueError(f"not a usable similarity: {self}")

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - (self.percent / 100) ** self.band_width
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and 64-bit hash of each distinct shingle in each text."""
        words = Words(pc.ascii_lower(texts))
        starts, lengths = words.phrases(self.shingle_words)
        text_ids = words.owners[starts]
        shingles = words.phrase_hashes(starts, lengths)
        distinct = ~pd.Index(shingles ^ hash_integers(text_ids)).duplicated()
        return text_ids[distinct], shingles[distinct]

    def buckets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle set size and its row of LSH buckets, one per band."""
        text_ids, shingles = self.hashed_sets(texts)
        sketches = compute_fast_sketches(
            text_ids, shingles, len(texts), self.bands * self.band_width
        )
        buckets = hash_integers(np.arange(self.bands))
        for coordinates in np.split(sketches, self.band_width, axis=1):
            buckets = hash_integers(buckets ^ coordinates)
        return np.bincount(text_ids, minlength=len(texts)), buckets.view(np.int64)

    def holds(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Check element-wise whether `left` and `right` are near duplicates, using exact Jaccard similarity."""
        num_pairs = len(left)
        text_ids, shingles = self._sets(pa.concat_arrays([left, right]))
        in_both = pd.Index(shingles * num_pairs + text_ids % num_pairs).duplicated()
        return self._reached(
            np.bincount(text_ids[in_both] % num_pairs, minlength=num_pairs),
            np.bincount(text_ids % num_pairs, minlength=num_pairs),
        )

    def links_between(
        self, texts: pa.Array, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the label pairs of near-duplicate texts with different labels, as two parallel arrays."""
        text_ids, shingles = self._sets(texts)
        sizes = np.bincount(text_ids, minlength=len(texts))
        while True:
            # Keep only shingles shared across labels, and only texts with enough of them to reach the threshold.
            shingles = pd.factorize(shingles)[0]
            is_shared = varies_in_group(shingles, labels[text_ids])
            is_candidate = (
                100 * np.bincount(text_ids[is_shared], minlength=len(texts))
                >= self.percent * sizes
            )
            keep_mask = is_shared & is_candidate[text_ids]
            if keep_mask.all():
                break
            text_ids = text_ids[keep_mask]
            shingles = shingles[keep_mask]
        candidates, rows = np.unique(text_ids, return_inverse=True)
        sizes = sizes[candidates]
        labels = labels[candidates]
        is_similar = self._reached(
            _count_pairwise_overlaps(rows, shingles, len(candidates)),
            sizes[:, None] + sizes,
        )
        left, right = np.nonzero(is_similar & (labels[:, None] > labels))
        return labels[left], labels[right]

    def _reached(self, overlaps: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        return (overlaps > 0) & (
            100 * overlaps >= self.percent * (total_sizes - overlaps)
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text index, shingle id) pairs. Shingles are dictionary-encoded to avoid hash collisions."""
        words = Words(pc.ascii_lower(texts))
        starts, lengths = words.phrases(self.shingle_words)
        pairs = pd.unique(
            words.phrase_codes(starts, lengths) * len(texts) + words.owners[starts]
        )
        return pairs % len(texts), pairs // len(texts)


def _count_pairwise_overlaps(
    rows: np.ndarray, columns: np.ndarray, num_sets: int
) -> np.ndarray:
    """Count the columns shared by each pair of rows in a sparse binary matrix."""
    overlaps = np.zeros((num_sets, num_sets), np.int64)
    blocks, columns = np.divmod(columns, _MATRIX_COLUMNS)
    for block in range(blocks.max(initial=-1) + 1):
        dense = np.zeros((num_sets, _MATRIX_COLUMNS), np.float32)
        in_block = blocks == block
        dense[rows[in_block], columns[in_block]] = 1
        overlaps += (dense @ dense.T).astype(np.int64)
    return overlaps
