"""Exact substring deduplication of a corpus, using suffix arrays built by prefix-free parsing.

A *window* is any substring of the minimum repeat length. Its *anchor* (minimizer) is its lowest-hashing substring of
a third of that length, and a *fragment* is a run of windows with the same anchor. Equal windows have equal anchors, so:

1. Fragments whose anchor occurs only once in the corpus cannot contain a repeat and are filtered out.
2. The rest are shuffled by anchor. This partitions the corpus's suffixes into highly repetitive groups that fit in
   memory, each of which is suffix-sorted by prefix-free parsing. Repeats are adjacent in that order.
3. An anchor whose text exceeds the group size limit is salted. Each of its groups also emits a 128-bit fingerprint
   per distinct window, and the fingerprints are counted to find repeats across groups.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    first,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from fieldtally.llm.arrays import (
    flatten,
    list_array,
    merge_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    run_offsets,
    slices_by_size,
)
from fieldtally.llm.frames import (
    Columns,
    join_by_digest,
    deduplicate_texts,
    let,
    map_texts,
    stage,
    text_digest,
    text_or_empty,
)
from fieldtally.llm.hashing import rolling_hashes
from fieldtally.llm.prefix_free import classify_windows
from fieldtally.llm.spans import gaps_between, extract_spans
from fieldtally.operators.skew import lookup

MIN_REPEAT_BYTES = 400
# Approximate limit on the text suffix-sorted at once. Sorting needs about 100x this much memory.
GROUP_BYTES = 1 << 20

# Number of windows per block when computing anchors. This also caps the fragment size.
_WINDOWS_PER_BLOCK = 1 << 16
_FRAGMENTS_SCHEMA = (
    "fragments array<struct<anchor: long, uses: long, start: long, end: long>>"
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_MATCHES_SCHEMA = f"digest binary, spans {_SPANS_TYPE}, windows array<struct<start: long, fingerprint: binary>>"


def remove_repeats(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_REPEAT_BYTES,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Find the UTF-8 bytes covered by any substring of ``min_bytes`` that occurs more than once in the corpus.

    All occurrences count, including the first and overlapping ones, and substrings never cross document boundaries.
    Adds ``repeat_spans``, the maximal runs of repeated bytes as (start, end), and ``kept_bytes``, the remaining
    content. ``kept_bytes`` is binary because a span may end inside a multi-byte character.

    Null and empty texts produce no spans and empty ``kept_bytes``. Each row is a separate document regardless of its
    id, so duplicate rows count as repeats. Long texts, empty input and other columns follow the package conventions.
    """
    keyed_df = docs.select(
        text_digest().alias("digest"),
        octet_length(text_or_empty()).cast("long").alias("size"),
        "text",
    )
    texts_df = stage(
        map_texts(
            keyed_df,
            _FRAGMENTS_SCHEMA,
            lambda block: _split_into_fragments(block, min_bytes),
        )
        .groupBy("digest", "size")
        .agg(count("*").alias("copies"), first("fragments").alias("fragments"))
    )
    groups_df = _with_content(
        stage(_find_candidate_fragments(texts_df, group_bytes)), docs
    ).repartition("group")
    matches_df = stage(
        groups_df.sortWithinPartitions("group").mapInArrow(
            lambda batches: (
                _find_repeated_spans(batch, min_bytes)
                for batch in _rebatch_by_group(batches, group_bytes // 4 + 1)
            ),
            _MATCHES_SCHEMA,
        )
    )

    windows_df = matches_df.select("digest", inline("windows"))
    duplicate_fingerprints_df = (
        windows_df.groupBy("fingerprint").count().filter("count > 1")
    )
    cross_group_df = lookup(
        windows_df, duplicate_fingerprints_df, ["fingerprint"], "left_semi"
    )
    duplicate_texts_df = texts_df.filter(
        (col("copies") > 1) & (col("size") >= min_bytes)
    )
    spans_df = stage(
        matches_df.select("digest", inline("spans"))
        .union(cross_group_df.select("digest", "start", col("start") + min_bytes))
        .union(duplicate_texts_df.select("digest", lit(0), "size"))
        .groupBy("digest")
        .agg(
            let(collect_list(struct("start", "end")), _merge_overlapping_spans).alias(
                "repeat_spans"
            )
        )
    )

    annotated_df = join_by_digest(docs.drop("kept_bytes"), spans_df, text_digest())
    annotated_df = annotated_df.withColumn(
        "repeat_spans", coalesce("repeat_spans", array().cast(_SPANS_TYPE))
    )
    content = text_or_empty().cast("binary")
    retained_segments = extract_spans(
        content, gaps_between(col("repeat_spans"), length(content))
    )
    return annotated_df.withColumn(
        "kept_bytes",
        array_join(retained_segments.cast("array<string>"), "").cast("binary"),
    )


def _split_into_fragments(texts: pa.Array, min_bytes: int) -> Columns:
    """Split each text into fragments. ``uses`` is the number of anchor occurrences in a fragment."""
    data, offsets = flatten(texts)
    window_limits = offsets[1:] - min_bytes + 1
    boundaries = np.union1d(offsets, window_limits)
    fragment_blocks = [np.empty((5, 0), np.int64)]
    for block_start in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_BLOCK):
        hashes, positions = _find_anchor_positions(
            data[block_start : block_start + _WINDOWS_PER_BLOCK + min_bytes - 1],
            min_bytes,
        )
        block_boundaries = (
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [block_start, block_start + len(positions)]
                    )
                )
            ]
            - block_start
        )
        splits = np.union1d(run_offsets(positions), block_boundaries)
        anchors = hashes[positions[splits[:-1]]].view(np.int64)
        starts = splits[:-1] + block_start
        ends = splits[1:] + block_start
        text_ids = np.searchsorted(offsets, starts, side="right") - 1
        anchors, starts, ends, text_ids = np.stack([anchors, starts, ends, text_ids])[
            :, starts < window_limits[text_ids]
        ]
        runs = run_offsets(text_ids, anchors)
        run_first, run_last = runs[:-1], runs[1:] - 1
        fragment_blocks.append(
            np.stack(
                [
                    text_ids[run_first],
                    anchors[run_first],
                    np.diff(runs),
                    starts[run_first],
                    ends[run_last],
                ]
            )
        )
    text_ids, anchors, anchor_counts, starts, ends = np.concatenate(
        fragment_blocks, axis=1
    )
    ends += min_bytes - 1
    columns = {
        "anchor": anchors,
        "uses": anchor_counts,
        "start": starts - offsets[text_ids],
        "end": ends - offsets[text_ids],
    }
    return {"fragments": _group_structs_by_row(columns, text_ids, len(texts))}


def _find_anchor_positions(
    data: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all candidate anchors and the position of the leftmost minimum in each window."""
    anchor_bytes = max(1, min_bytes // 3)
    hashes = rolling_hashes(data, anchor_bytes)
    minima = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, min_bytes - anchor_bytes + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return hashes, minima.astype(np.uint32)


def _find_candidate_fragments(texts_df: DataFrame, group_bytes: int) -> DataFrame:
    """Collect each text's fragments that may contain a repeat, with their ``group`` and ``is_salted`` flag."""
    fragments_df = texts_df.select("digest", inline("fragments"))
    anchor_stats_df = fragments_df.groupBy("anchor").agg(
        F.sum("uses").alias("all_uses"),
        ceil(F.sum(col("end") - col("start")) / group_bytes).alias("salts"),
    )
    group_key = xxhash64("anchor", pmod(xxhash64("digest", "start"), "salts"))
    fragment = struct(
        group_key.alias("group"), (col("salts") > 1).alias("is_salted"), "start", "end"
    )
    candidates_df = lookup(
        fragments_df, anchor_stats_df.filter("all_uses > 1"), ["anchor"], "inner"
    )
    return candidates_df.groupBy("digest").agg(
        collect_list(fragment).alias("fragments")
    )


def _with_content(candidates_df: DataFrame, docs: DataFrame) -> DataFrame:
    contents = extract_spans(col("text").cast("binary"), col("fragments")).alias(
        "content"
    )
    exploded_df = (
        deduplicate_texts(docs)
        .join(candidates_df, "digest")
        .select("digest", inline(arrays_zip("fragments", contents)))
    )
    return exploded_df.select(
        "digest", "fragments.group", "fragments.is_salted", "fragments.start", "content"
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by group into batches of about ``batch_bytes``, without splitting a group."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        group_offsets = run_offsets(combined["group"].to_numpy())
        group_sizes = np.diff(
            lengths_to_offsets(pc.binary_length(combined["content"]).to_numpy())[
                group_offsets
            ]
        )
        chunks = [
            combined[group_offsets[part.start] : group_offsets[part.stop]]
            for part in slices_by_size(group_sizes, batch_bytes)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _find_repeated_spans(fragments: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return each fragment's repeated spans and, if it is salted, fingerprints of the distinct windows it represents."""
    data, offsets = flatten(fragments["content"], after=b"\0")
    window_counts = np.diff(offsets) - min_bytes
    starts = expand_ranges(offsets[:-1], window_counts)
    fragment_ids = offsets_to_segment_ids(lengths_to_offsets(window_counts))
    offset_deltas = fragments["start"].to_numpy() - offsets[:-1]
    is_repeated, is_distinct = classify_windows(data, starts, min_bytes)

    span_starts, span_ends = merge_spans(
        starts[is_repeated], starts[is_repeated] + min_bytes
    )
    span_fragment_ids = np.searchsorted(offsets, span_starts, side="right") - 1
    spans = {
        "start": span_starts + offset_deltas[span_fragment_ids],
        "end": span_ends + offset_deltas[span_fragment_ids],
    }

    emit_mask = (
        is_distinct
        & fragments["is_salted"].to_numpy(zero_copy_only=False)[fragment_ids]
    )
    fingerprints = [
        xxhash.xxh3_128_digest(data.data[start : start + min_bytes])
        for start in starts[emit_mask].tolist()
    ]
    windows = {
        "start": starts[emit_mask] + offset_deltas[fragment_ids[emit_mask]],
        "fingerprint": pa.array(fingerprints, pa.binary()),
    }
    return pa.record_batch(
        {
            "digest": fragments["digest"],
            "spans": _group_structs_by_row(spans, span_fragment_ids, len(fragments)),
            "windows": _group_structs_by_row(
                windows, fragment_ids[emit_mask], len(fragments)
            ),
        }
    )


def _group_structs_by_row(
    columns: Columns, row_ids: np.ndarray, num_rows: int
) -> pa.ListArray:
    structs = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return list_array(structs, np.searchsorted(row_ids, np.arange(num_rows + 1)))


def _merge_overlapping_spans(spans: Column) -> Column:
    def gaps_to_spans(gaps: Column) -> Column:
        return transform(
            F.slice(gaps, 2, size(gaps)),
            lambda gap, index: struct(
                gaps[index].end.alias("start"), gap.start.alias("end")
            ),
        )

    return let(gaps_between(spans, array_max(spans.end)), gaps_to_spans)
