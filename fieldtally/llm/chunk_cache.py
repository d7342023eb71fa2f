"""A cache that avoids re-tokenizing repeated chunks of text.

Byte-level BPE pre-tokenizes text with a pattern whose matches never cross from a non-whitespace character into
whitespace, or from a letter into a non-letter. Splitting at these boundaries therefore leaves the tokens unchanged,
and the resulting chunks, usually a word with its leading space, repeat very often.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldtally.llm.arrays import (
    WHITESPACE,
    binary_array,
    build_byte_lookup,
    flatten,
    hash_strings,
    is_in,
    list_array,
)

# Above this size the cache evicts the newer half of its entries, since frequent chunks tend to appear early.
CACHE_BYTES = 32 << 20

_ASCII_SPACE = build_byte_lookup(WHITESPACE)
_ASCII_LETTER = build_byte_lookup(string.ascii_letters.encode())
_ASCII_NON_LETTER = build_byte_lookup(
    set(range(128)) - set(string.ascii_letters.encode())
)
# In UTF-8, all non-ASCII whitespace has a lead byte of C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = build_byte_lookup(b"\xe1\xe2\xe3")


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, returning a flat binary array and each text's offsets into it."""
    data, text_offsets = flatten(texts)
    is_space = is_in(data, _ASCII_SPACE)
    space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    may_follow_space = (
        data.take(space_starts - 2, mode="clip") == _TWO_BYTE_SPACE_LEAD
    ) | is_in(data.take(space_starts - 3, mode="clip"), _THREE_BYTE_SPACE_LEADS)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_in(data[:-1], _ASCII_LETTER) & is_in(
        data[1:], _ASCII_NON_LETTER
    )
    is_boundary[space_starts[~may_follow_space]] = is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return binary_array(data, offsets), np.searchsorted(offsets, text_offsets)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return list_array(lists.values, lists.offsets.to_numpy()[offsets])


class ChunkCache:
    """Text encoder that caches ``encode_chunks``, which maps an array of byte strings to an array of token id lists."""

    def __init__(
        self,
        encode_chunks: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode_chunks = encode_chunks
        self._max_bytes = max_bytes
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        # Sorted hashes of the cached chunks, and the corresponding indices into the two arrays above.
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        while self._chunks.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget_from(len(self._chunks) // 2)
        chunks, offsets = split_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        cache_indices = self._find_or_add(dict_encoded.dictionary)
        return concat_lists(
            self._ids.take(cache_indices).take(dict_encoded.indices), offsets
        )

    def _find_or_add(self, chunks: pa.Array) -> np.ndarray:
        """Return cache indices for distinct ``chunks``, inserting misses. Compare bytes to rule out hash collisions."""
        hashes = hash_strings(chunks)
        hash_order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[hash_order])
        candidates = pa.array(
            np.append(self._places, 0)[slots], mask=slots == len(self._places)
        )
        is_hit = pc.equal(
            self._chunks.take(candidates), chunks.take(hash_order)
        ).fill_null(False)
        is_miss = ~is_hit.to_numpy(zero_copy_only=False)

        cache_indices = np.empty(len(chunks), np.int32)
        cache_indices[hash_order] = candidates.fill_null(0).to_numpy()
        if len(misses := hash_order[is_miss]):
            cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
            self._hashes = np.insert(self._hashes, slots[is_miss], hashes[misses])
            self._places = np.insert(
                self._places, slots[is_miss], cache_indices[misses]
            )
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_chunks(chunks.take(misses))]
            )
            self._chunks = pa.concat_arrays([self._chunks, chunks.take(misses)])
        return cache_indices

    def _forget_from(self, cutoff: int) -> None:
        keep_mask = self._places < cutoff
        self._hashes, self._places = self._hashes[keep_mask], self._places[keep_mask]
        self._chunks, self._ids = self._chunks[:cutoff], self._ids[:cutoff]
