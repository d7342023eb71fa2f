"""A blocked Bloom filter, built by a Spark aggregation and probed on Arrow batches.

A key sets one bit in each of the eight words of one 512-bit block, so a probe touches a single cache line.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, struct, transform, xxhash64
from pyspark.sql.types import ArrayType, StringType, StructType

from fieldtally.llm.arrays import list_array, lengths_to_offsets
from fieldtally.llm.frames import with_columns

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16
# Maximum filter size to collect and broadcast. At this cap, more keys only raise the false positive rate.
MAX_FILTER_BYTES = 64 << 20

_WORDS_PER_BLOCK = 8
_WORD_INDICES = np.arange(_WORDS_PER_BLOCK, dtype=np.uint64)


def build_bloom_filter(
    keys: DataFrame,
    *,
    bits_per_key: int = BITS_PER_KEY,
    max_bytes: int = MAX_FILTER_BYTES,
) -> np.ndarray:
    """Build a Bloom filter over the ``key`` column, as an array with one row of eight words per block."""
    num_blocks = max(
        1, min(keys.count() * bits_per_key // 8, max_bytes) // (8 * _WORDS_PER_BLOCK)
    )
    hashes_df = keys.select(
        pmod(_block_hash(col("key")), lit(num_blocks)).alias("block"),
        _bit_hash(col("key")),
    )
    word_aggs = (
        expr(f"bit_or(shiftleft(1L, int(shiftright(bits, {6 * word_index}) & 63)))")
        for word_index in range(_WORDS_PER_BLOCK)
    )
    block_ids, *word_columns = (
        hashes_df.toDF("block", "bits")
        .groupBy("block")
        .agg(*word_aggs)
        .toArrow()
        .columns
    )
    bloom_filter = np.zeros((num_blocks, _WORDS_PER_BLOCK), np.int64)
    bloom_filter[block_ids.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in word_columns]
    )
    return bloom_filter.view(np.uint64)


def build_key_prefilter(
    keys: DataFrame, **filter_options: int
) -> Callable[[DataFrame], DataFrame]:
    """Broadcast a Bloom filter over ``key`` and return a transform that filters each row's ``keys`` array with it.

    The arrays must not contain nulls. The output may include false positives.
    """
    broadcast_filter = keys.sparkSession.sparkContext.broadcast(
        build_bloom_filter(keys, **filter_options)
    )

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates, block_hashes, bit_hashes = batch["keys"].flatten().flatten()
            blocks = broadcast_filter.value[
                block_hashes.to_numpy() % len(broadcast_filter.value)
            ]
            bit_positions = (
                bit_hashes.to_numpy().view(np.uint64)[:, None] >> 6 * _WORD_INDICES & 63
            )
            might_contain = (blocks >> bit_positions & 1).all(axis=1)
            offsets = lengths_to_offsets(might_contain)[
                lengths_to_offsets(batch["keys"].value_lengths().to_numpy())
            ]
            yield with_columns(
                batch.drop_columns("keys"),
                {"keys": list_array(candidates.filter(might_contain), offsets)},
            )

    def apply_prefilter(df: DataFrame) -> DataFrame:
        hashed_keys = transform(
            "keys", lambda key: struct(key, _block_hash(key), _bit_hash(key))
        )
        schema = StructType([*df.drop("keys").schema]).add(
            "keys", ArrayType(StringType())
        )
        return df.withColumn("keys", hashed_keys).mapInArrow(probe, schema)

    return apply_prefilter


def _block_hash(key: Column) -> Column:
    return xxhash64(key)


def _bit_hash(key: Column) -> Column:
    return xxhash64(lit("bits"), key)
