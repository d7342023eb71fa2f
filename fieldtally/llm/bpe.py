"""Byte-level BPE implemented as SQL queries on an embedded DuckDB in each Spark partition.

Words are exploded into (word, position, token) rows. A recursive query joins them to the merge table and merges each
word's leftmost lowest-rank pair until no mergeable pair remains. Decoding is an ordered aggregation of token bytes.
"""

import base64
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import accumulate, chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from fieldtally.llm.arrays import (
    flatten,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slices_by_size,
    iter_text_blocks,
)
from fieldtally.llm.chunk_cache import ChunkCache, concat_lists
from fieldtally.llm.frames import BLOCK_BYTES, append_columns_in_arrow, with_columns

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Applying one merge per step is quadratic in word length, so longer words are encoded in overlapping windows.
WINDOW_BYTES = 256
# Approximate number of token rows per query.
QUERY_ROWS = 1 << 18

# Each row also stores the next token, and positions stay contiguous, so the recursive step needs no sort.
APPLY_MERGES_SQL = """
WITH RECURSIVE state AS (
    SELECT word, position, token, following, false AS settled FROM word_bytes
    UNION ALL (
        WITH best AS (
            SELECT word, min(rank::BIGINT << 32 | position) AS pair
            FROM state JOIN merges USING (token, following)
            GROUP BY word
        ), marked AS (
            SELECT state.*, (pair >> 32)::INTEGER AS merged, position - (pair & 4294967295) AS distance
            FROM state LEFT JOIN best USING (word)
            WHERE NOT settled
        )
        SELECT word,
               if(distance > 0, position - 1, position),
               if(distance = 1, merged, token),
               if(distance = -1, merged, following),
               merged IS NULL
        FROM marked
        WHERE distance IS DISTINCT FROM 0
    )
)
SELECT word, token FROM state WHERE settled ORDER BY word, position
"""

# Tokens are not always valid UTF-8, so their bytes are aggregated as hex strings.
DECODE_TOKENS_SQL = """
SELECT document, unhex(string_agg(hex, '' ORDER BY position)) AS decoded, count(*) AS known
FROM document_tokens JOIN tokens USING (token)
GROUP BY document
"""


@dataclass(frozen=True)
class Vocabulary:
    """BPE tables: ``tokens`` (token, bytes) and ``merges`` (token, following, rank). A token's id is its rank."""

    tokens: pa.Table
    merges: pa.Table

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a vocabulary where two tokens merge if their concatenation is a token. All 256 bytes need a rank."""
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes."
            )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        return cls(
            pa.table(
                {
                    "token": pa.array(ranks.values(), pa.int32()),
                    "bytes": pa.array(ranks, pa.large_binary()),
                }
            ),
            pa.table(
                list(np.array(merges, np.int32).reshape(-1, 3).T),
                ["token", "following", "rank"],
            ),
        )

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a tiktoken rank file, which has a base64-encoded token and its rank on each line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids``, matching tiktoken's output without special tokens. Null and empty texts get an empty list.

    With ``round_trip``, also add ``decoded`` (see ``decode``) in the same pass. Long texts, duplicate rows and
    other columns follow the package conventions. Only the vocabulary is broadcast, and there is no shuffle.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.tokens, vocabulary.merges)
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(BpeCodec(Vocabulary(*vocab_broadcast.value))) as codec:
            cache = ChunkCache(codec.encode)
            for block in iter_text_blocks(batches, BLOCK_BYTES):
                ids = cache.encode(block["text"])
                yield with_columns(
                    block,
                    {"token_ids": ids}
                    | ({"decoded": codec.decode(ids)} if round_trip else {}),
                )

    return append_columns_in_arrow(
        docs,
        "text",
        "token_ids array<int>" + (", decoded binary" if round_trip else ""),
        encode_partition,
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``. A null list gives empty bytes; a null or unknown id gives null."""
    vocab_broadcast = df.sparkSession.sparkContext.broadcast(
        (vocabulary.tokens, vocabulary.merges)
    )

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(BpeCodec(Vocabulary(*vocab_broadcast.value))) as codec:
            for batch in filter(len, batches):
                yield with_columns(batch, {"decoded": codec.decode(batch["token_ids"])})

    return append_columns_in_arrow(df, "token_ids", "decoded binary", decode_partition)


class BpeCodec:
    """Per-partition BPE encoder and decoder that holds the vocabulary in an in-memory DuckDB database."""

    def __init__(self, vocabulary: Vocabulary, window_bytes: int = WINDOW_BYTES):
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(vocabulary.merges).create("merges")
        self._database.from_arrow(vocabulary.tokens).project(
            "token, hex(bytes) AS hex"
        ).create("tokens")
        self._ids, self._bytes = (
            column.combine_chunks() for column in vocabulary.tokens.columns
        )
        self._lengths = dict(
            zip(
                self._ids.to_numpy().tolist(),
                pc.binary_length(self._bytes).to_numpy().tolist(),
            )
        )
        self._byte_ids = self._whole_token(
            pa.array([bytes([value]) for value in range(256)])
        ).to_numpy()
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._window_bytes = window_bytes

    def close(self) -> None:
        self._database.close()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each byte string. Words already in the vocabulary skip the merge step."""
        words_by_text = [
            self._split(text.decode(errors="replace"))
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        dict_encoded = pa.array(
            list(chain.from_iterable(words_by_text)), pa.large_binary()
        ).dictionary_encode()
        words = dict_encoded.dictionary
        vocab_ids = self._whole_token(dict_encoded.dictionary)

        in_vocab = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        is_long = ~in_vocab & (pc.binary_length(words).to_numpy() > self._window_bytes)
        index_groups = [
            np.flatnonzero(mask) for mask in (in_vocab, ~in_vocab & ~is_long, is_long)
        ]
        ids = [
            list_array(
                vocab_ids.take(index_groups[0]), np.arange(len(index_groups[0]) + 1)
            ),
            *self._contract(words.take(index_groups[1])),
            pa.array(
                map(self._contract_in_windows, words.take(index_groups[2]).to_pylist()),
                pa.list_(pa.int32()),
            ),
        ]
        indices = np.argsort(np.concatenate(index_groups))[
            dict_encoded.indices.to_numpy()
        ]
        return concat_lists(
            pa.concat_arrays(ids).take(indices),
            lengths_to_offsets(np.fromiter(map(len, words_by_text), np.int64)),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        decoded = []
        for batch_slice in slices_by_size(counts, QUERY_ROWS):
            doc_indices = offsets_to_segment_ids(
                lengths_to_offsets(counts[batch_slice])
            ).astype(np.int32)
            positions = np.arange(len(doc_indices), dtype=np.int32)
            columns = {
                "document": doc_indices,
                "position": positions,
                "token": id_lists[batch_slice].flatten(),
            }
            result = self._query(DECODE_TOKENS_SQL, "document_tokens", columns)
            result = result.take(
                pc.index_in(
                    np.arange(len(counts[batch_slice]), dtype=np.int32),
                    result["document"],
                )
            )
            is_complete = result["known"].fill_null(0).to_numpy() == counts[batch_slice]
            decoded += pc.if_else(
                is_complete, result["decoded"].fill_null(b""), None
            ).chunks
        return pa.concat_arrays(decoded)

    def _whole_token(self, words: pa.Array) -> pa.Array:
        """Return each word's token id, or null if the word is not in the vocabulary."""
        return self._ids.take(pc.index_in(words.cast(self._bytes.type), self._bytes))

    def _contract(self, words: pa.Array) -> Iterator[pa.ListArray]:
        for batch_slice in slices_by_size(
            pc.binary_length(words).to_numpy(), QUERY_ROWS
        ):
            data, offsets = flatten(words[batch_slice])
            word_indices = offsets_to_segment_ids(offsets).astype(np.int32)
            tokens = self._byte_ids[data]
            next_tokens = np.roll(tokens, -1)
            next_tokens[offsets[1:] - 1] = -1
            positions = (np.arange(len(data)) - offsets[word_indices]).astype(np.int32)
            columns = {
                "word": word_indices,
                "position": positions,
                "token": tokens,
                "following": next_tokens,
            }
            merged = self._query(APPLY_MERGES_SQL, "word_bytes", columns)
            yield list_array(
                merged["token"].combine_chunks(),
                lengths_to_offsets(np.bincount(merged["word"].to_numpy())),
            )

    def _contract_in_windows(self, word: bytes) -> list[int]:
        """Encode a long word in half-overlapping windows, splicing the results at a shared token.

        This is exact: a token sequence is the BPE encoding of its bytes if the same holds for every adjacent pair.
        A window with no shared token is retried from progressively earlier token boundaries.
        """
        window_cache: dict[bytes, list[int]] = {}

        def populate_cache(windows: Iterable[bytes]) -> None:
            uncached = list(set(windows).difference(window_cache))
            batches = self._contract(pa.array(uncached, pa.large_binary()))
            window_cache.update(
                zip(
                    uncached,
                    chain.from_iterable(batch.to_pylist() for batch in batches),
                )
            )

        def encode_with_offsets(start: int, end: int) -> list[tuple[int, int]]:
            populate_cache([word[start:end]])
            ids = window_cache[word[start:end]]
            return list(
                zip(accumulate(map(self._lengths.get, ids), initial=start), ids)
            )

        stride = self._window_bytes // 2
        spans = [
            (start, start + 2 * stride)
            for start in range(0, len(word) - stride, stride)
        ]
        populate_cache(word[start:end] for start, end in spans)
        result = encode_with_offsets(*spans[0])
        for start, end in spans[1:]:
            overlap = len(result) - bisect_left(result, (start,)) + 1
            tokens = encode_with_offsets(start, end)
            while start and not (
                shared_tokens := set(result[-overlap:]).intersection(tokens)
            ):
                start, overlap = result[-overlap:][0][0], 2 * overlap
                tokens = encode_with_offsets(start, end)
            splice_point = min(shared_tokens) if start else (0,)
            result[bisect_left(result, splice_point) :] = tokens[
                bisect_left(tokens, splice_point) :
            ]
        return [token for _, token in result]

    def _query(self, sql: str, view_name: str, columns: dict) -> pa.Table:
        self._database.register(view_name, pa.table(columns))
        return self._database.sql(sql).to_arrow_table()
