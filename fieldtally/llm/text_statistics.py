"""Per-text statistics for the quality rules and the quality classifier, computed one block at a time."""

import string

import numpy as np
import pyarrow as pa

from fieldtally.llm.arrays import (
    WHITESPACE,
    Words,
    binary_array,
    build_byte_lookup,
    count_per_segment,
    is_in,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
    run_offsets,
)
from fieldtally.llm.suffixes import sort_with_indices

_SYMBOLS = b"#*$%&|<>"
_CHARACTER_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "full_stop_share": b".",
    "comma_share": b",;:",
    "exclamation_share": b"!?",
    "other_punctuation_share": b"\"'()+-/=@[\\]^_`{}~",
    "non_ascii_share": bytes(range(0xC0, 0x100)),
}
FEATURES = (
    "log_words",
    "word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeat_word_share",
    "words_per_line",
    "duplicate_line_share",
    "symbol_share",
    *_CHARACTER_CLASSES,
)


def compute_rule_counts(words: Words) -> dict[str, np.ndarray]:
    """Count each text's words, code points in words, symbols, duplicate lines, and words in repeated trigrams."""
    whitespace_counts = count_per_segment(
        is_in(words.data, build_byte_lookup(WHITESPACE)), words.text_offsets
    )
    return {
        "n_words": words.counts,
        "word_chars": np.diff(words.code_points(words.text_offsets))
        - whitespace_counts,
        "n_symbols": _count_bytes(words, _SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
    }


def extract_quality_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. All values are finite, even for empty texts."""
    words = Words.split(texts)
    counts = compute_rule_counts(words)
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    n_lines = _count_bytes(words, b"\n")

    text_ids = offsets_to_segment_ids(words.word_offsets)
    term_offsets = run_offsets(np.sort(text_ids * len(words.vocabulary) + words.codes))
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_ids[term_offsets[:-1]], np.diff(term_offsets))

    features = {
        "log_words": np.log1p(words.counts),
        "word_length": counts["word_chars"] / n_words,
        "short_word_share": count_per_segment(
            words.ends - words.starts <= 3, words.word_offsets
        )
        / n_words,
        "distinct_word_share": np.diff(
            np.searchsorted(term_offsets, words.word_offsets)
        )
        / n_words,
        "top_word_share": top_word_counts / n_words,
        "doubled_word_share": count_per_segment(
            ~run_start_mask(text_ids, words.codes), words.word_offsets
        )
        / n_words,
        "repeat_word_share": counts["n_repeat_words"] / n_words,
        "words_per_line": words.counts / n_lines,
        "duplicate_line_share": counts["n_dup_lines"] / n_lines,
        "symbol_share": counts["n_symbols"] / n_chars,
        **{
            name: _count_bytes(words, byte_values) / n_chars
            for name, byte_values in _CHARACTER_CLASSES.items()
        },
    }
    return np.column_stack([features[name] for name in FEATURES])


def _count_bytes(words: Words, byte_values: bytes) -> np.ndarray:
    return count_per_segment(
        is_in(words.data, build_byte_lookup(byte_values)), words.text_offsets
    )


def _count_duplicate_lines(words: Words) -> np.ndarray:
    line_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    nonblank_lines = np.flatnonzero(
        np.diff(np.searchsorted(words.starts, line_offsets))
    )
    codes = (
        binary_array(words.data, line_offsets)
        .dictionary_encode()
        .indices.to_numpy()[nonblank_lines]
    )
    offsets = np.searchsorted(line_offsets[nonblank_lines], words.text_offsets)
    return count_per_segment(
        ~run_start_mask(
            np.sort(offsets_to_segment_ids(offsets) * len(line_offsets) + codes)
        ),
        offsets,
    )


def _count_repeated_words(words: Words, ngram_size: int = 3) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    N-grams are extended one word at a time, keeping only those that still occur more than once in their text.
    """
    group_ids = offsets_to_segment_ids(words.word_offsets)
    text_ends = words.word_offsets[1:][group_ids]
    starts = np.arange(len(group_ids))
    for step in range(ngram_size):
        in_bounds = starts + step < text_ends[starts]
        starts = starts[in_bounds]
        keys, order = sort_with_indices(
            group_ids[in_bounds] * len(words.vocabulary) + words.codes[starts + step]
        )
        is_run_start = run_start_mask(keys)
        repeated = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        starts = starts[order[repeated]]
        group_ids = lengths_to_offsets(is_run_start[repeated])[1:]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[starts[:, None] + np.arange(ngram_size)] = True
    return count_per_segment(is_covered, words.word_offsets)
