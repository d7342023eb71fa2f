"""Column expressions over arrays of half-open spans, which are structs with ``start`` and ``end``."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from fieldtally.llm.frames import let

# Appending to an array copies it, so running totals are built in blocks of this many values.
_BLOCK_SIZE = 128


def prefix_sums(values: Column) -> Column:
    """Return the cumulative sums of a non-empty numeric array."""

    def running_totals(start: Column, numbers: Column) -> Column:
        return aggregate(
            numbers,
            F.array(start),
            lambda acc, x: concat(acc, F.array(element_at(acc, -1) + x)),
        )

    def split_into_blocks(array: Column) -> Column:
        return transform(
            sequence(lit(1), size(array), lit(_BLOCK_SIZE)),
            lambda pos: F.slice(array, pos, _BLOCK_SIZE),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        zero = lit(0).cast("long")
        starts = running_totals(
            zero,
            transform(
                blocks, lambda block: aggregate(block, zero, lambda acc, x: acc + x)
            ),
        )
        starts = F.slice(starts, 1, size(blocks))
        return flatten(
            zip_with(
                starts,
                blocks,
                lambda start, block: F.slice(
                    running_totals(start, block), 2, _BLOCK_SIZE
                ),
            )
        )

    return let(let(values, split_into_blocks), accumulate_blocks)


def match_ends(text: Column, pattern: str, matches: Column) -> Column:
    """Return the end offset of each match in code points.

    ``matches`` must be non-empty and contain every match of ``pattern`` in ``text``.
    """
    preceding_gaps = F.slice(split(text, pattern), 1, size(matches))
    return prefix_sums(
        zip_with(
            preceding_gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
    )


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after the maximal runs covered by ``spans``, in order.

    The first and last gap may be empty, so there is always one more gap than there are runs. With starts and
    ends sorted independently, a gap occurs wherever the next start is greater than the previous end.
    """
    gap_starts = concat(F.array(lit(0).cast("long")), sort_array(spans["end"]))
    gap_ends = concat(sort_array(spans["start"]), F.array(length.cast("long")))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(
        gaps,
        lambda gap, index: (gap["start"] < gap["end"])
        | (index == 0)
        | (index == size(spans)),
    )


def extract_spans(value: Column, spans: Column) -> Column:
    """Extract the substring covered by each span from a string or binary value."""
    return let(
        value,
        lambda source: transform(
            spans,
            lambda span: substring(
                source, span["start"] + 1, span["end"] - span["start"]
            ),
        ),
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each maximal run of code points covered by ``spans`` with a single ``replacement``.

    Slices the text as UTF-32, whose fixed width avoids scanning from the start to locate a code point.
    """
    byte_gaps = transform(
        gaps_between(spans, F.length(text)),
        lambda gap: struct(
            (4 * gap["start"]).alias("start"), (4 * gap["end"]).alias("end")
        ),
    )
    segments = extract_spans(encode(text, "UTF-32"), byte_gaps)
    decoded_segments = transform(
        segments,
        lambda segment: decode(concat(lit(codecs.BOM_UTF32_BE), segment), "UTF-32"),
    )
    return when(size(spans) > 0, array_join(decoded_segments, replacement)).otherwise(
        text
    )
