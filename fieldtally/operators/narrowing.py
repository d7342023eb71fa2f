"""Prune a table scan to the keys of a batch using predicate pushdown."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from itertools import groupby, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, left, lit

from fieldtally.scratch import staged

# Maximum number of key ranges used to summarize a batch, regardless of its size.
MAX_KEY_RANGES = 32

_PREFIX_LENGTHS = [*range(13), 14, 16, 24, 64]


def staged_keys(
    batch: DataFrame, columns: Sequence[str]
) -> AbstractContextManager[DataFrame]:
    """Materialize a batch's distinct, non-null keys so Spark can tell whether they are small enough to broadcast."""
    return staged(batch.select(*columns).dropna().distinct())


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a scan to rows matching ``keys``, whose first column must be a string.

    A range predicate covering the keys lets Parquet skip row groups and pages. A semi join then matches exactly.
    """
    range_predicate = _build_range_predicate(keys.columns[0], _covering_ranges(keys))
    return lambda df: df.filter(range_predicate).join(keys, keys.columns, "left_semi")


def _covering_ranges(keys: DataFrame) -> list[tuple[str, str]]:
    """Return the hex-encoded min and max key per prefix, using the longest prefixes that fit ``MAX_KEY_RANGES``."""
    key = keys.columns[0]
    by_prefix = keys.groupBy(left(key, lit(_prefix_length(keys))))
    bounds = by_prefix.agg(
        F.hex(F.min(key)).alias("low"), F.hex(F.max(key)).alias("high")
    )
    ranges = sorted(
        (row.low, row.high) for row in bounds.select("low", "high").collect()
    )
    if len(ranges) > MAX_KEY_RANGES:
        # The approximate count was slightly low, so merge the excess ranges into the last one.
        ranges[MAX_KEY_RANGES - 1 :] = [(ranges[MAX_KEY_RANGES - 1][0], ranges[-1][1])]
    return ranges


def _prefix_length(keys: DataFrame) -> int:
    """Return the longest prefix length with at most ``MAX_KEY_RANGES`` prefixes, estimated by fixed-size sketches."""
    key = keys.columns[0]
    prefix_counts = (
        keys.selectExpr(
            key, f"explode(array({', '.join(map(str, _PREFIX_LENGTHS))})) AS length"
        )
        .groupBy("length")
        .agg(approx_count_distinct(left(key, "length")))
    )
    return max(
        (
            length
            for length, count in prefix_counts.collect()
            if count <= MAX_KEY_RANGES
        ),
        default=0,
    )


def _build_range_predicate(column: str, ranges: Sequence[tuple[str, str]]) -> str:
    """Build a SQL predicate nested as a binary search over the sorted ranges, to limit comparisons per row."""
    if not ranges:
        return "false"
    in_bounds = f"{column} >= string(x'{ranges[0][0]}') AND {column} <= string(x'{ranges[-1][1]}')"
    if not (mid := len(ranges) // 2):
        return in_bounds
    return f"{in_bounds} AND ({_build_range_predicate(column, ranges[:mid])} OR {_build_range_predicate(column, ranges[mid:])})"
