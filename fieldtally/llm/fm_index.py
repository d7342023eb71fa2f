"""An FM-index over one shard's symbols, with vectorized multi-pattern search."""

import numpy as np

from fieldtally.llm.arrays import lengths_to_offsets, run_start_mask
from fieldtally.llm.suffixes import suffix_ranks


class _WaveletLevel:
    """One wavelet tree level: a bit vector with a cumulative popcount per 64 bits for constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - self.ones_before[-1]

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map ``positions`` to the next level, following the branch selected by ``bits``."""
        low_bits_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        rank1 = self.ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_bits_mask
        )
        return np.where(bits, self.zeros + rank1, positions - rank1)


class FmIndex:
    """The Burrows-Wheeler transform of positive ``symbols`` in a wavelet tree, with a sampled suffix array.

    The tree uses the pointerless wavelet matrix layout: level by level, all left children before all right children.
    A *row* is an index into the suffix array.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int):
        text = np.append(symbols, 0).astype(np.int32)
        rows = suffix_ranks(text)
        samples = np.argsort(rows[::sample_rate]) * sample_rate
        self._sampled_rows = rows[samples]
        self._sampled_positions = samples

        bwt = np.empty_like(text)
        bwt[rows] = np.roll(text, 1)
        self._levels: dict[int, _WaveletLevel] = {}
        for bit in reversed(range(int(text.max()).bit_length())):
            is_set = bwt & (1 << bit) != 0
            self._levels[1 << bit] = _WaveletLevel(is_set)
            bwt = np.concatenate([bwt.compress(~is_set), bwt.compress(is_set)])

        # A traversal ends at the symbol's leaf start plus its rank. Adding this per-symbol offset gives the row.
        leaf_starts = np.flatnonzero(run_start_mask(bwt))
        self._leaf_to_row = lengths_to_offsets(np.bincount(text))
        self._leaf_to_row[bwt[leaf_starts]] -= leaf_starts

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count for each pattern ``symbols[end - length:end]`` using backward search."""
        bounds = np.zeros((2, len(ends)), np.int64)
        bounds[1] = self._leaf_to_row[-1]
        for step in range(lengths.max(initial=0)):
            active = np.flatnonzero((lengths > step) & (bounds[0] < bounds[1]))
            query_symbols = symbols[ends[active] - 1 - step]
            positions = bounds[:, active]
            for bit_mask, level in self._levels.items():
                positions = level.descend(positions, query_symbols & bit_mask)
            bounds[:, active] = positions + self._leaf_to_row[query_symbols]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by applying the LF mapping until a sampled suffix is reached."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            sample_indices = np.searchsorted(self._sampled_rows, rows, side="right") - 1
            is_sampled = self._sampled_rows[sample_indices] == rows
            positions[pending] += np.where(
                is_sampled, self._sampled_positions[sample_indices], 1
            )
            pending = pending[~is_sampled]
            rows = self._step_back(rows[~is_sampled])
        return positions

    def _step_back(self, rows: np.ndarray) -> np.ndarray:
        symbols = np.zeros(len(rows), np.int64)
        for bit_mask, level in self._levels.items():
            is_set = level.bits_at(rows)
            symbols += bit_mask * is_set
            rows = level.descend(rows, is_set)
        return rows + self._leaf_to_row[symbols]
