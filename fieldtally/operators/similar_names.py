"""Fuzzy-match strings within an edit distance of two, using blocking keys to avoid a cross join.

Each reference string is split into equal segments. Two edits can change at most two of them, so for some
pair of segments, everything else appears unchanged in the query string: the prefix at its start, the suffix
at its end and the middle shifted by at most two positions. Joining on that remainder misses no matches and
leaves few candidates for the exact Levenshtein distance.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    left,
    length,
    levenshtein,
    lit,
    right,
    substr,
    xxhash64,
)

from fieldtally.functions.numbers import integer_divide

MAX_EDITS = 2
# More segments make the blocking keys more selective, at the cost of more keys per string.
_NUM_SEGMENTS = 6
# Possible length changes of the first and second edited segments.
_LENGTH_DELTAS = [
    (first_delta, second_delta)
    for first_delta in range(-MAX_EDITS, MAX_EDITS + 1)
    for second_delta in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(first_delta) + abs(second_delta) <= MAX_EDITS
]


def find_fuzzy_matches(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the distinct (``wanted``, ``known``) pairs within ``MAX_EDITS`` edits, with their ``distance``.

    ``query_df`` must have a ``wanted`` column and ``reference_df`` a ``known`` column.
    """
    query_keys = _generate_blocking_keys(
        query_df.select("wanted").distinct(), "wanted", _LENGTH_DELTAS
    )
    reference_keys = _generate_blocking_keys(
        reference_df.select("known").distinct(), "known", [(0, 0)]
    )
    # Force a sort-merge join: Spark's size estimates ignore the key explosion and could trigger a broadcast.
    candidates = query_keys.join(reference_keys.hint("merge"), "remainder")
    distance = levenshtein("wanted", "known", MAX_EDITS)
    return (
        candidates.select("wanted", "known", distance.alias("distance"))
        .filter("distance >= 0")
        .distinct()
    )


def _generate_blocking_keys(
    df: DataFrame, column: str, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Hash the original length and unedited text for every pair of edited segments and their length changes."""
    edit_patterns = ", ".join(
        f"struct({first}, {second}, {first_delta}, {second_delta})"
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for first_delta, second_delta in length_deltas
    )
    exploded = df.dropna().select(
        column,
        inline(expr(f"array({edit_patterns})")).alias(
            "first", "second", "first_growth", "second_growth"
        ),
    )
    text = col(column)
    first = col("first")
    second = col("second")
    shift = col("first_growth")
    original_length = length(text) - shift - col("second_growth")

    def segment_start(segment):
        return integer_divide(segment * original_length, lit(_NUM_SEGMENTS)).cast("int")

    prefix = left(text, segment_start(first))
    middle = substr(
        text,
        segment_start(first + 1) + shift + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = right(text, original_length - segment_start(second + 1))
    return exploded.filter(original_length >= 0).select(
        column,
        xxhash64(original_length, first, second, prefix, middle, suffix).alias(
            "remainder"
        ),
    )
