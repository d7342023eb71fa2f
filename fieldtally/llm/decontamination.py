"""Detect benchmark contamination in training documents using one FM-index per shard.

Each task indexes its documents one shard at a time and queries the index with benchmark blocks streamed directly
from the shared directory. The corpus is not shuffled, and the benchmark is neither collected nor broadcast.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type

from fieldtally import shared_files
from fieldtally.llm.arrays import (
    ASCII_NON_ALPHANUMERIC,
    Words,
    list_array,
    merge_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    iter_text_blocks,
)
from fieldtally.llm.fm_index import FmIndex
from fieldtally.llm.frames import BLOCK_BYTES, Columns, map_texts, stage
from fieldtally.llm.spans import replace_spans

WINDOW_WORDS = 10
# Suffix array sampling interval. Locating an occurrence takes at most this many steps.
SAMPLE_RATE = 16

_END_OF_DOCUMENT, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    shard_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag document words covered by a match of ``window`` consecutive words from a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased. Items shorter than ``window`` must match in full; texts with no words never match.

    Adds ``n_words``, ``n_hit``, sorted distinct ``item_ids``, and ``removal_spans``: a half-open (start, end) code
    point range per run of matched words. Items with a null id still match but are omitted from ``item_ids``.
    Null and long texts, duplicate rows and other columns follow the package conventions.
    """
    paths = shared_files.list_input_files(
        stage(benchmark.select("item_id", "text").dropna(subset="text"))
    )
    id_type = benchmark.schema["item_id"].dataType
    id_list_type = pa.list_(to_arrow_type(id_type))
    added_schema = (
        f"n_words long, n_hit long, item_ids array<{id_type.simpleString()}>, "
        "removal_spans array<struct<start: long, end: long>>"
    )
    return map_texts(
        docs,
        added_schema,
        lambda texts: _search_shard(
            texts, _iter_benchmark_blocks(paths), window, id_list_type
        ),
        shard_bytes,
    )


def drop_contaminated(annotated_docs: DataFrame) -> DataFrame:
    """Filter the output of ``find_contamination`` to documents with no benchmark match."""
    return annotated_docs.where(col("n_hit") == 0)


def remove_contaminated_spans(annotated_docs: DataFrame) -> DataFrame:
    """Remove the spans flagged by ``find_contamination`` from ``text``. Null texts stay null."""
    return annotated_docs.withColumn(
        "text", replace_spans(col("text"), col("removal_spans"), "")
    )


def _iter_benchmark_blocks(paths: list[str]) -> Iterator[pa.RecordBatch]:
    for path in paths:
        with shared_files.open_file(path) as file:
            yield from iter_text_blocks(
                pq.ParquetFile(file).iter_batches(batch_size=8192, use_threads=False),
                BLOCK_BYTES,
            )


def _search_shard(
    texts: pa.Array,
    item_blocks: Iterable[pa.RecordBatch],
    window: int,
    id_list_type: pa.DataType,
) -> Columns:
    words = Words.split(texts, ASCII_NON_ALPHANUMERIC, lower=True)
    index = FmIndex(
        np.insert(words.codes + _FIRST_WORD, words.word_offsets[1:], _END_OF_DOCUMENT),
        SAMPLE_RATE,
    )
    position_to_doc = offsets_to_segment_ids(
        words.word_offsets + np.arange(len(texts) + 1)
    )

    starts = ends = np.empty(0, np.int64)
    item_ids_by_doc = [set() for _ in range(len(texts))]
    for items in item_blocks:
        matches = _find_matching_ngrams(index, words.vocabulary, items, window)
        first_rows, counts, lengths = np.array(list(matches), np.int64).reshape(-1, 3).T
        positions = index.locate(expand_ranges(first_rows, counts))
        starts, ends = merge_spans(
            np.append(starts, positions),
            np.append(ends, positions + lengths.repeat(counts)),
        )
        for item_ids, (start, end) in zip(
            matches.values(), pairwise(lengths_to_offsets(counts))
        ):
            for doc_index in set(position_to_doc[positions[start:end]].tolist()):
                item_ids_by_doc[doc_index] |= item_ids

    # Positions include one end-of-document marker per preceding document, so subtract the document index.
    doc_indices = position_to_doc[starts]
    byte_offsets = [
        words.text_offsets[doc_indices],
        words.starts[starts - doc_indices],
        words.ends[ends - doc_indices - 1],
    ]
    doc_starts, span_starts, span_ends = words.code_points(np.stack(byte_offsets))
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_starts, span_ends - doc_starts], ["start", "end"]
    )
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(doc_indices, ends - starts, len(texts)).astype(np.int64),
        "item_ids": pa.array(
            [sorted(item_ids - {None}) for item_ids in item_ids_by_doc], id_list_type
        ),
        "removal_spans": list_array(
            spans, np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        ),
    }


def _find_matching_ngrams(
    index: FmIndex, vocabulary: pa.Array, items: pa.RecordBatch, window: int
) -> dict[tuple[int, int, int], set]:
    """Return the item ids for each distinct n-gram found in the index, keyed by (first row, row count, word count)."""
    words = Words.split(items["text"], ASCII_NON_ALPHANUMERIC, lower=True)
    codes = (
        pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()[words.codes]
    )
    window_sizes = np.minimum(words.counts, window)
    windows_per_item = np.where(window_sizes > 0, words.counts - window_sizes + 1, 0)
    item_indices = offsets_to_segment_ids(lengths_to_offsets(windows_per_item))
    ends = expand_ranges(words.word_offsets[:-1] + window_sizes, windows_per_item)

    oov_prefix_sums = lengths_to_offsets(codes < 0)
    in_vocab = (
        oov_prefix_sums[ends] == oov_prefix_sums[ends - window_sizes[item_indices]]
    )
    item_indices = item_indices[in_vocab]
    ends = ends[in_vocab]
    first_rows, counts = index.search(
        codes + _FIRST_WORD, ends, window_sizes[item_indices]
    )

    hits = np.flatnonzero(counts)
    keys = zip(
        first_rows[hits].tolist(),
        counts[hits].tolist(),
        window_sizes[item_indices[hits]].tolist(),
    )
    matches = defaultdict(set)
    for key, item_id in zip(
        keys, items["item_id"].take(item_indices[hits]).to_pylist()
    ):
        matches[key].add(item_id)
    return matches
