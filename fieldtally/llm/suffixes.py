"""Suffix sorting of a single in-memory block using prefix doubling."""

import numpy as np

from fieldtally.llm.arrays import run_start_mask


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys and return them with their original indices.

    Each key and index are packed into one 64-bit integer when they fit, which sorts several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def suffix_ranks(symbols: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
    """Return the inverse suffix array: for each position, the number of suffixes smaller than the one starting there.

    If ``symbols`` contains multiple strings, ``lengths`` gives the length of each suffix. Equal suffixes share a rank.
    """
    size = len(symbols)
    suffixes = slots = np.arange(size)
    lengths = size - suffixes if lengths is None else lengths

    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = max(1, (63 - size.bit_length()) // symbol_bits)
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for step in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[step : step + size] * (lengths > step)

    ranks = np.zeros(size + 1, np.int64)
    while len(suffixes):
        keys, order = sort_with_indices(keys)
        suffixes = suffixes[order]
        is_run_start = run_start_mask(keys)
        group_ranks = np.maximum.accumulate(slots * is_run_start)
        ranks[suffixes] = group_ranks
        remaining_lengths = lengths[suffixes] - prefix_length
        tied = np.flatnonzero(
            ~(is_run_start & np.roll(is_run_start, -1)) & (remaining_lengths >= 0)
        )
        suffixes, slots = suffixes[tied], slots[tied]
        keys = group_ranks[tied] * (size + 1) + (
            ranks[suffixes + prefix_length] + 1
        ) * (remaining_lengths[tied] > 0)
        prefix_length *= 2
    return ranks[:size]
