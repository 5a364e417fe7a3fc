"""An FM-index (Ferragina and Manzini, 2000) over the words of one shard, with vectorized batch search."""

from __future__ import annotations

import numpy as np

from tallyflow.llm.arrays import is_run_start, lengths_to_offsets


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        masks = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level, partitioned on the least significant bit first.

    Leaves are therefore sorted by symbol, so a traversal from a position ends at the number of smaller
    symbols plus the symbol's rank at that position. This is the LF mapping used by an FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def leaf_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map `positions` to leaf ranks for `symbols`, which default to the symbols stored at those positions."""
        for level, bits in enumerate(self._levels):
            is_right = (
                bits.at(positions) if symbols is None else symbols & (1 << level) != 0
            )
            ones_before = bits.rank(positions)
            positions = np.where(
                is_right, bits.zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of positive symbols, with a suffix array sampled every `sample_rate` symbols."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_rate == 0
        self._rows = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open range of rows prefixed by each pattern in `symbols`, using backward search.

        Every symbol in a pattern must occur in the indexed text.
        """
        bounds = np.repeat([[0], [self._rows]], len(starts), axis=1)
        active, n_matched = np.arange(len(starts)), 0
        while len(active):
            n_matched += 1
            bounds[:, active] = self._transform.leaf_rank(
                bounds[:, active], symbols[starts[active] + lengths[active] - n_matched]
            )
            active = active[
                (bounds[0, active] < bounds[1, active]) & (lengths[active] > n_matched)
            ]
        return bounds

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            found = self._sampled.at(rows)
            positions[pending[found]] = (
                self._samples[self._sampled.rank(rows[found])] + steps
            )
            pending = pending[~found]
            rows = self._transform.leaf_rank(rows[~found])
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends with a unique zero sentinel.

    Uses prefix doubling: sort by as many symbols as fit in one integer, then re-sort ties on twice as many.
    """
    size = len(text)
    bits_per_symbol = max(1, int(text.max()).bit_length())
    prefix_length = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: size - offset] |= text[offset:]
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied[order]]
        is_group_start = is_run_start(keys[order])
        ranks[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        keys = (
            ranks[suffix_array[tied]] * size + ranks[suffix_array[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array
