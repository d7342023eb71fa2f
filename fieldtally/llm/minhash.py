"""Word shingling and b-bit MinHash sketches (Li and König)."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    lit,
    shiftrightunsigned,
    zip_with,
)

from fieldtally.llm.arrays import (
    Words,
    list_array,
    lengths_to_offsets,
    expand_ranges,
    run_start_mask,
    slices_by_size,
)
from fieldtally.llm.frames import Columns
from fieldtally.llm.hashing import combine_hashes, splitmix64

SKETCH_COLUMNS = "n_shingles long, bands array<long>, signature array<long>"

# Number of shingles permuted per block, small enough to stay in the CPU cache across all permutations.
_SHINGLES_PER_BLOCK = 1 << 15


@dataclass(frozen=True)
class MinHash:
    """Texts are near duplicates if their shingle sets have a Jaccard similarity of at least ``percent``.

    With the defaults, a pair exactly at the threshold shares no LSH band with probability 2e-6, and its similarity
    is underestimated by more than ``margin`` standard errors with probability about 1e-6. Both false negative rates
    drop quickly above the threshold.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 5
    bits: int = 4
    margin: float = 5.0

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16) or self.permutations * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and a signature must fill whole 64-bit words."
            )

    @property
    def permutations(self) -> int:
        return self.bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
        """
        words = Words.split(texts, lower=True)
        offsets = lengths_to_offsets(
            np.where(words.counts > 0, np.maximum(words.counts, self.shingle_words), 0)
        )
        hashes = np.zeros(offsets[-1] + self.shingle_words, np.uint64)
        hashes[expand_ranges(offsets[:-1], words.counts)] = words.hashes()
        shingles = hashes[: offsets[-1]]
        for shift in range(1, self.shingle_words):
            shingles = combine_hashes(shingles, hashes[shift : shift + offsets[-1]])
        per_text = (
            np.sort(shingles[start : max(start, end - self.shingle_words + 1)])
            for start, end in pairwise(offsets)
        )
        return [values[run_start_mask(values)] for values in per_text]

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute ``SKETCH_COLUMNS``: the shingle count, a key per band of full minima, and their packed low bits."""
        sets = self.shingle_sets(texts)
        sizes = np.fromiter(map(len, sets), np.int64)
        minima = np.zeros((len(sets), self.permutations), np.uint64)
        minima[sizes > 0] = self._minima(np.concatenate(sets), sizes[sizes > 0])
        minima = splitmix64(minima)

        band_keys = splitmix64(
            np.arange(1, self.bands + 1, dtype=np.uint64)
        ) + np.zeros((len(sets), 1), np.uint64)
        for row in range(self.band_rows):
            band_keys = combine_hashes(band_keys, minima[:, row :: self.band_rows])
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        packed = np.bitwise_or.reduce(
            (minima % 2**self.bits).reshape(len(sets), -1, len(shifts)) << shifts,
            axis=2,
        )
        return {
            "n_shingles": sizes,
            "bands": _matrix_to_list_array(band_keys),
            "signature": _matrix_to_list_array(packed),
        }

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two signatures, correcting for chance collisions in the low bits."""
        low_bit_mask = lit(
            int(np.uint64((2**64 - 1) // (2**self.bits - 1)).view(np.int64))
        ).cast("long")

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            diff_bits = left_word.bitwiseXOR(right_word)
            for power in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(shiftrightunsigned(diff_bits, 2**power))
            return bit_count(diff_bits.bitwiseAND(low_bit_mask))

        mismatches = aggregate(
            zip_with(left, right, count_mismatches),
            lit(0),
            lambda acc, count: acc + count,
        )
        return 1 - mismatches / (self.permutations * (1 - 2.0**-self.bits))

    def lowest_plausible_estimate(self) -> float:
        """Return the estimated similarity below which a pair is pruned without an exact comparison."""
        threshold = self.percent / 100
        p_no_collision = 1 - 2.0**-self.bits
        p_mismatch = (1 - threshold) * p_no_collision
        return (
            threshold
            - self.margin
            * math.sqrt(p_mismatch * (1 - p_mismatch) / self.permutations)
            / p_no_collision
        )

    def needed_overlap(self, left_size: Column, right_size: Column) -> Column:
        """Return the minimum number of shingles that sets of these sizes must share to meet the threshold."""
        return ceil((left_size + right_size) * self.percent / (100 + self.percent))

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two full shingle sets meets the threshold."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    def _minima(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute each set's minimum hash under every permutation.

        Each permutation multiplies one 32-bit half of the mixed shingle hashes by an odd number, modulo 2**32.
        """
        multipliers = (
            splitmix64(np.arange(1, self.permutations + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        offsets = lengths_to_offsets(sizes)
        minima = np.empty((self.permutations, len(sizes)), np.uint32)
        for block in slices_by_size(sizes, _SHINGLES_PER_BLOCK):
            halves = (
                splitmix64(shingles[offsets[block.start] : offsets[block.stop]])
                .view(np.uint32)
                .reshape(-1, 2)
                .T.copy()
            )
            starts = offsets[block] - offsets[block.start]
            for index, multiplier in enumerate(multipliers):
                minima[index, block] = np.minimum.reduceat(
                    halves[index % 2] * multiplier, starts
                )
        return minima.T


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return list_array(
        matrix.ravel().view(np.int64), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
