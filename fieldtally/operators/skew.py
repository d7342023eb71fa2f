"""Joins and window operations that stay parallel under data skew."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lead,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fieldtally.scratch import stage

# Groups with more rows than this are treated as skewed and sorted across multiple tasks.
SKEW_THRESHOLD_ROWS = 100_000


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per key, in a way that allows AQE skew handling.

    Spark broadcasts ``lookup_df`` if it is small enough, and otherwise splits skewed partitions of ``df``
    at runtime. It will not split them when the join shares its partitioning with an adjacent operator,
    such as the aggregation that deduplicated ``lookup_df``. Null-safe keys are partitioned differently
    from plain keys, so a null-safe condition gives the join its own shuffles.
    """
    if not match_nulls:
        lookup_df = lookup_df.filter(
            reduce(operator.and_, (col(key).isNotNull() for key in keys))
        )
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small, compute-heavy scan across all cores. Large scans are returned unchanged.

    Spark divides a small input into about one split per core, but a Parquet row group is not splittable,
    so most of those splits can be empty.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < 2 * parallelism
        else df
    )


def sort_with_salt(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort by ``order_by``, adding a salt to spread heavily duplicated sort keys across tasks.

    A plain sort sends equal keys to one task. The salt is the input partition id, which, unlike a random
    number, is stable across task retries.
    """
    return (
        df.withColumn("_source", spark_partition_id())
        .orderBy(*order_by, "_source")
        .drop("_source")
    )


def add_group_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    following: Sequence[str] = (),
    *,
    sized_by: DataFrame | None = None,
    hot_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Number the rows in each group of ``keys`` by ascending ``order_by``, which must have no ties.

    Adds ``position`` (1-based), ``group_size`` and, for each column in ``following``, its lead value as
    ``next_<name>``. Regular groups use a window. Groups larger than ``hot_rows`` are range-partitioned into
    slices that are numbered in parallel. Detecting them takes one pass over the keys; ``sized_by`` can
    supply a cheaper DataFrame for that pass, provided its groups are about as large or larger.
    """
    group_hash = xxhash64(*keys)
    group_sizes = (
        (df if sized_by is None else sized_by)
        .groupBy(group_hash.alias("_hot_group"))
        .count()
    )
    hot_groups = stage(group_sizes.filter(col("count") > hot_rows).select("_hot_group"))
    if hot_groups.isEmpty():
        return _number_by_window(df, keys, order_by, following)

    is_hot = group_hash == col("_hot_group")
    regular_df = _number_by_window(
        df.join(hot_groups, is_hot, "left_anti"), keys, order_by, following
    )
    hot_df = _number_by_slices(
        df.join(hot_groups, is_hot, "left_semi"), keys, order_by, following
    )
    return regular_df.unionByName(hot_df)


def _number_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    following: Sequence[str],
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(*order_by)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        row_number().over(ordered_window).cast("long").alias("position"),
        count("*").over(unbounded_window).alias("group_size"),
        *(lead(name).over(ordered_window).alias(f"next_{name}") for name in following),
    )


def _number_by_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    following: Sequence[str],
) -> DataFrame:
    num_slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_keys = [*keys, "_slice"]
    # Range boundaries are nondeterministic, so materialize the slices before using them twice.
    sliced = stage(
        df.repartitionByRange(num_slices, *keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )

    slice_stats = sliced.groupBy(*slice_keys).agg(
        count("*").alias("size"),
        *(min_by(name, struct(*order_by)).alias(name) for name in following),
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    slice_metadata = slice_stats.select(
        *slice_keys,
        (F.sum("size").over(slice_window) - col("size")).alias("_rows_before"),
        F.sum("size").over(Window.partitionBy(*keys)).alias("_rows_in_all"),
        *(lead(name).over(slice_window).alias(f"_after_{name}") for name in following),
    )

    numbered = _number_by_window(sliced, slice_keys, order_by, following)
    is_last_in_slice = col("position") == col("group_size")
    return lookup(
        numbered, slice_metadata, slice_keys, "inner", match_nulls=True
    ).select(
        *df.columns,
        (col("_rows_before") + col("position")).alias("position"),
        col("_rows_in_all").alias("group_size"),
        *(
            when(is_last_in_slice, col(f"_after_{name}"))
            .otherwise(col(f"next_{name}"))
            .alias(f"next_{name}")
            for name in following
        ),
    )
