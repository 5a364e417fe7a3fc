"""Build subtrees of a word-level suffix tree and find maximal repeats from their deep nodes.

Each suffix is serialized as a leaf record: the preceding word and its first `depth` + 1 words, each followed by a space.
Words beyond the text's boundaries are empty. This is enough to determine the nodes at `depth`, their children and their
left diversity, so a subtree can be processed without the rest of the corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyflow.llm.arrays import build_binary_array, flatten_bytes, min_per_group
from tallyflow.llm.words import Words


class LeafRecords:
    """Serialized leaf records for the suffixes that begin at the word indices in `suffix_starts`."""

    def __init__(self, words: Words, suffix_starts: np.ndarray, depth: int):
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        delimited_vocab = pc.binary_join_element_wise(
            pa.concat_arrays([words.vocabulary, pa.repeat(empty, 1)]), empty, space
        )
        self._data, offsets = flatten_bytes(
            delimited_vocab.take(
                np.insert(words.codes, words.bounds, len(words.vocabulary))
            )
        )
        prev_indices = suffix_starts + words.owners[suffix_starts]
        self._starts = offsets[prev_indices]
        self._ends = offsets[prev_indices + depth + 2]

    def __call__(self, leaves: np.ndarray) -> bytes:
        data = self._data
        byte_ranges = zip(self._starts[leaves].tolist(), self._ends[leaves].tolist())
        return b"".join([data[start:end] for start, end in byte_ranges])


class Subtrees:
    """The subtrees for one group of prefixes, stored as sorted leaves and a longest common prefix (LCP) array.

    An internal node is a run of leaves in which every adjacent pair has an LCP of at least the node's depth.
    """

    def __init__(self, records: bytes, depth: int):
        self._depth, self._stride = depth, depth + 2
        offsets = np.append(
            0, np.flatnonzero(np.frombuffer(records, np.uint8) == ord(" "))
        )
        offsets[1:] += 1
        self._words = build_binary_array(records, offsets)
        split_offsets = np.append(
            offsets[:-1].reshape(-1, self._stride)[:, :2], offsets[-1]
        )
        suffixes = build_binary_array(records, split_offsets).take(
            np.arange(1, len(split_offsets), 2)
        )
        self.leaves = pc.sort_indices(suffixes).to_numpy().astype(np.int64)

        self.branch_depths = np.zeros(len(self.leaves), np.int32)
        prefix_matches = np.ones(len(self.leaves) - 1, bool)
        for level in range(1, self._stride):
            edge_labels = self._word(level)
            prefix_matches &= pc.equal(edge_labels[1:], edge_labels[:-1]).to_numpy(
                zero_copy_only=False
            )
            self.branch_depths[1:] += prefix_matches

    def maximal_repeats(self, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the record indices for the first and last `depth` words of each maximal repeat of earlier documents.

        A leaf is a repeat if its node at `depth` contains a leaf with a smaller document id. The repeat extends left
        if such a leaf also has the same preceding word, and extends right if one is under the same child node.
        """
        doc_ids = doc_ids[self.leaves]
        node_ids = np.cumsum(self.branch_depths < self._depth) - 1
        child_ids = np.cumsum(self.branch_depths <= self._depth) - 1
        prev_words = self._word(0)
        next_words = self._word(self._depth + 1)
        left_ids = pd.factorize(
            node_ids * len(node_ids) + prev_words.dictionary_encode().indices.to_numpy()
        )[0]

        def has_earlier_doc(group_ids: np.ndarray) -> np.ndarray:
            return doc_ids > min_per_group(group_ids, doc_ids)

        def is_boundary(group_ids: np.ndarray, adjacent_words: pa.Array) -> np.ndarray:
            return ~has_earlier_doc(group_ids) | (
                pc.binary_length(adjacent_words).to_numpy() == 1
            )

        is_repeat = has_earlier_doc(node_ids)
        return (
            self.leaves[is_repeat & is_boundary(left_ids, prev_words)],
            self.leaves[is_repeat & is_boundary(child_ids, next_words)],
        )

    def _word(self, position: int) -> pa.Array:
        return self._words.take(self.leaves * self._stride + position)
