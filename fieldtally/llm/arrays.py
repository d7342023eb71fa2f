"""Vectorised views of a block of texts, for use inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b"\t\n\v\f\r "
# All of ASCII but letters and digits.
ASCII_NON_ALPHANUMERIC = bytes(
    value for value in range(128) if not chr(value).isalnum()
)
# What a row weighs besides its text, so that a block of empty texts is bounded too.
ROW_BYTES = 64


def build_byte_lookup(members: Iterable[int]) -> bytes:
    """A table for ``is_in``."""
    members = set(members)
    return bytes(value in members for value in range(256))


def is_in(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """The number of the piece that each position lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def count_per_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each piece."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before it."""
    heads = np.ones(len(columns[0]), bool)
    heads[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return heads


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut consecutive items into slices that exceed ``limit`` by less than their last item."""
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into non-empty blocks that hold about ``block_bytes`` in their ``text`` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        for rows in slices_by_size(sizes, block_bytes):
            yield batch[rows]


def flatten(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each set between ``before`` and ``after``, and their offsets. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if before or after:
        opening, closing, nothing = (
            pa.scalar(value, texts.type) for value in (before, after, b"")
        )
        texts = pc.binary_join_element_wise(opening, texts, closing, nothing)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flatten``, without a copy of the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


@dataclass(frozen=True)
class Words:
    """The words of a block of texts. In ``data``, every text is followed by a line feed."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, *, lower: bool = False
    ) -> "Words":
        """Cut texts at ASCII ``separators``, which must include the line feed. ``lower`` folds A-Z first."""
        data, text_offsets = flatten(
            pc.ascii_lower(texts) if lower else texts, after=b"\n"
        )
        edges = np.flatnonzero(
            np.diff(is_in(data, build_byte_lookup(separators)), prepend=True)
        )
        starts, ends = edges[0::2], edges[1::2]
        words_and_gaps = binary_array(data, np.append(edges, len(data)))
        encoded = words_and_gaps.take(np.arange(0, len(edges), 2)).dictionary_encode()
        word_offsets = np.searchsorted(edges, text_offsets) // 2
        return cls(
            data,
            text_offsets,
            starts,
            ends,
            word_offsets,
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every block."""
        return hash_strings(self.vocabulary)[self.codes]

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """How many code points of ``data`` lie before each byte position."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        return positions - np.searchsorted(continuations, positions)
