"""A deterministic two-pass global shuffle into shards of equal row counts, without Python UDFs.

The first pass assigns rows to small buckets by a seeded hash. The second applies a Fisher-Yates shuffle to each
bucket. The concatenated buckets form a uniform permutation of the input, and shards are contiguous ranges of it. Each
task handles a *run* of consecutive buckets, so rows cross the network once and only one count per run is collected.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    rank,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from fieldtally.llm.frames import array_literal, stage
from fieldtally.operators.skew import lookup, add_group_row_numbers

# Expected rows per bucket: a few megabytes of typical documents. Larger buckets spill to disk but remain correct.
BUCKET_ROWS = 512


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    key: str = "doc_id",
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add ``shard`` (zero-based) and ``slot`` (consecutive from 0 per shard). Shard sizes differ by at most one row.

    The order depends on the keys, ``seed`` and ``bucket_rows``, but not on the input partitioning. Rows with duplicate
    or null keys are numbered before hashing, so every row gets a unique slot and buckets are not skewed. Texts are
    never parsed. Empty input and other columns follow the package conventions.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed_df = _with_shuffle_keys(df.drop("shard", "slot"), key, seed)
    num_rows = df.count()
    num_buckets = max(1, -(-num_rows // bucket_rows))
    num_runs = min(
        num_buckets, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    bucketed_df = keyed_df.withColumn(
        "bucket", pmod("draw", lit(num_buckets))
    ).withColumn("run", expr(f"int(bucket * {num_runs} div {num_buckets})"))
    run_counts = dict(bucketed_df.groupBy("run").count().collect())
    run_starts = array_literal(
        list(
            accumulate((run_counts.get(run, 0) for run in range(num_runs)), initial=0)
        ),
        "long",
    )

    run_window = Window.partitionBy("run")
    numbered_df = (
        bucketed_df.repartitionById(num_runs, "run")
        .withColumn(
            "arrival",
            row_number().over(run_window.orderBy("bucket", "draw", "tie")) - 1,
        )
        .withColumns(
            {
                "bucket_start": rank().over(run_window.orderBy("bucket")) - 1,
                "bucket_size": count("*")
                .over(run_window.orderBy("bucket").rangeBetween(0, 0))
                .cast("int"),
            }
        )
    )
    position_in_bucket = fisher_yates_position(
        col("arrival") - col("bucket_start"), col("bucket_size"), col("bucket"), seed
    )
    size = max(num_rows, 1)
    return (
        numbered_df.select(
            "row",
            (run_starts[col("run")] + col("bucket_start") + position_in_bucket).alias(
                "position"
            ),
        )
        .withColumn("shard", expr(f"int(position * {num_shards} div {size})"))
        .select(
            "row.*",
            "shard",
            expr(
                f"position - (shard * {size}L + {num_shards - 1}) div {num_shards}"
            ).alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``shuffle_into_shards`` to a new Parquet directory, partitioned by shard.

    No further shuffle is needed: reading a shard's files in name order yields its rows in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def read_shards(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read shards using the schema of ``like``, which works even if no rows were written."""
    return spark.read.schema(like.schema).parquet(path)


def fisher_yates_position(
    index: Column, size: Column, bucket: Column, seed: int
) -> Column:
    """Return the final position of the item at ``index`` after a Fisher-Yates shuffle of its bucket.

    Step t swaps position t with a seeded random position from 0 to t. An item first moves at its own step, and then
    whenever a later step selects its current position, so each row can replay the swaps independently.
    """

    def swap_target(step: Column) -> Column:
        return pmod(xxhash64(lit(seed), bucket, step), step + 1).cast("int")

    def apply_swap(position: Column, step: Column) -> Column:
        return (
            when(step == index, swap_target(step))
            .when(swap_target(step) == position, step)
            .otherwise(position)
        )

    return aggregate(sequence(index, size - 1), index, apply_swap)


def _with_shuffle_keys(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Pack each row into a ``row`` struct and add a seeded per-row hash (``draw``) and a tiebreaker hash (``tie``)."""
    keyed_df = df.select(struct("*").alias("row"), col(key).alias("key"))
    duplicate_keys_df = stage(
        keyed_df.groupBy("key").count().filter("count > 1").select("key")
    )
    numbered_df = lookup(
        keyed_df, duplicate_keys_df, ["key"], "left_anti", match_nulls=True
    ).withColumn("copy", lit(0).cast("long"))
    if not duplicate_keys_df.isEmpty():
        duplicates_df = lookup(
            keyed_df, duplicate_keys_df, ["key"], "left_semi", match_nulls=True
        ).withColumns(
            {
                "content": xxhash64(to_json("row")),
                "arrival": monotonically_increasing_id(),
            }
        )
        duplicates_df = add_group_row_numbers(
            stage(duplicates_df), ["key"], ["content", "arrival"]
        )
        numbered_df = numbered_df.unionByName(
            duplicates_df.select("row", "key", col("position").alias("copy"))
        )
    return numbered_df.select(
        "row",
        xxhash64(lit(seed), "key", "copy").alias("draw"),
        F.hash("copy", "key").alias("tie"),
    )
