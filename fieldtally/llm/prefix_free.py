"""Suffix sorting for repetitive text via prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun).

The text is split into phrases at *triggers*, short strings whose rolling hash is 0 modulo a constant. Adjacent
phrases overlap by one trigger, so no phrase suffix longer than a trigger is a prefix of another. Two text suffixes
can therefore be ordered by the remainder of their first phrases in the *dictionary* of distinct phrases, with ties
broken by what follows in the *parse*, the sequence of phrases. Only the dictionary and the parse are suffix-sorted,
and both are small for repetitive text.
"""

import numpy as np

from fieldtally.llm.arrays import (
    binary_array,
    flatten,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
)
from fieldtally.llm.hashing import sliding_uint64, rolling_hashes
from fieldtally.llm.suffixes import sort_with_indices, suffix_ranks

TRIGGER_BYTES = 6
PHRASE_BYTES = 32


def argsort_suffixes(
    data: np.ndarray, starts: np.ndarray, phrase_bytes: int = PHRASE_BYTES
) -> np.ndarray:
    """Return the indices that sort the suffixes of the byte array ``data`` beginning at ``starts``."""
    is_boundary = np.append(
        True, rolling_hashes(data, TRIGGER_BYTES)[1:] % phrase_bytes == 0
    )
    boundaries = np.flatnonzero(is_boundary)
    lengths = np.append(boundaries[1:] + TRIGGER_BYTES, len(data)) - boundaries
    phrases = binary_array(
        data[expand_ranges(boundaries, lengths)], lengths_to_offsets(lengths)
    ).dictionary_encode()

    dictionary, offsets = flatten(phrases.dictionary)
    dict_ranks = suffix_ranks(
        dictionary,
        offsets[1:][offsets_to_segment_ids(offsets)] - np.arange(len(dictionary)),
    )
    dict_starts = offsets[phrases.indices.to_numpy()]
    next_ranks = np.append(suffix_ranks(dict_ranks[dict_starts])[1:] + 1, 0)

    phrase = np.searchsorted(boundaries, starts, side="right") - 1
    keys = (
        dict_ranks[dict_starts[phrase] + starts - boundaries[phrase]]
        * (len(boundaries) + 1)
        + next_ranks[phrase]
    )
    return sort_with_indices(keys)[1]


def classify_windows(
    data: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over the windows at ``starts``: all repeated windows, and one per distinct window.

    ``starts`` must be ascending. Equal windows are adjacent in suffix order, so each is compared only with its
    predecessor.
    """
    order = argsort_suffixes(data, starts)
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    is_duplicate = (
        _common_prefix_lengths(data, starts, starts[predecessors], length) >= length
    )
    is_duplicate[order[0]] = False
    is_repeated = is_duplicate.copy()
    is_repeated[predecessors[is_duplicate]] = True
    return is_repeated, ~is_duplicate


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length in bytes for each pair of positions, exact below ``limit``.

    If a pair's first bytes match and the next pair starts one byte later on both sides, its LCP is the next pair's
    plus one. Prefixes are therefore compared only at the end of each such run.
    """
    continues_run = (
        (np.diff(left) == 1)
        & (np.diff(right) == 1)
        & (data[left[:-1]] == data[right[:-1]])
    )
    run_ends = np.flatnonzero(np.append(~continues_run, True))
    lanes = sliding_uint64(np.append(data, np.zeros(limit, np.uint8)))
    lcp = np.zeros(len(left), np.int64)
    pending = run_ends
    for offset in range(0, limit, 8):
        diff_bits = lanes[left[pending] + offset] ^ lanes[right[pending] + offset]
        lcp[pending] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        pending = pending[diff_bits == 0]
    return np.repeat(
        lcp[run_ends] + run_ends, np.diff(run_ends, prepend=-1)
    ) - np.arange(len(left))
