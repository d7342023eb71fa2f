"""An interpolated modified Kneser-Ney language model (Chen and Goodman) over byte n-grams, one per language.

Byte n-grams need no vocabulary or word segmentation in any script. Each context has at most 256 continuations, so no
estimation step has a hot key. Spark counts every n-gram in every document, without pruning.

The model is a table of (hash, log value) sorted by hash. The most frequent n-grams, up to a fixed limit, are
broadcast as two sorted arrays and looked up by binary search. Only the remaining n-grams are joined to the full table.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    forall,
    least,
    lit,
    log,
    log2,
    posexplode,
    shiftleft,
    shiftright,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from fieldtally.llm.arrays import (
    ASCII_NON_ALPHANUMERIC,
    build_byte_lookup,
    count_per_segment,
    flatten,
    is_in,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    run_offsets,
    iter_text_blocks,
)
from fieldtally.llm.frames import Columns, stage, text_digest
from fieldtally.llm.hashing import sliding_uint64, spark_xxhash64
from fieldtally.operators.skew import lookup

ORDER = 5
# Maximum number of n-grams to broadcast, at 16 bytes each.
MAX_FREQUENT_NGRAMS = 2_000_000

_BLOCK_BYTES = 1 << 20
# Start- and end-of-text markers. These bytes never occur in valid UTF-8.
_START, _END = b"\xfe", b"\xff"
_UNIFORM_PROBABILITY = 1 / 256
# Fallback discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# A packed n-gram holds its bytes, its length starting at this bit, and a flag marking backoff weights.
_LENGTH_SHIFT, _BACKOFF = 56, 1 << 60
# Enough bits to index every text in a block.
_TEXT_INDEX_BITS = 15


@dataclass(frozen=True)
class LanguageModel:
    """``entries`` has columns ``key`` (hash of language and packed n-gram), ``value`` (natural log) and ``count``."""

    order: int
    entries: DataFrame


def language_key() -> Column:
    """Hash ``lang`` to a numeric key. Null is treated as a separate language."""
    return xxhash64("lang")


def scored_text_digest() -> Column:
    """Return the (text, language) digest that identifies a row in the output of ``compute_log_perplexities``."""
    return concat(text_digest(), unhex(F.hex(language_key())))


def train_language_model(docs: DataFrame, *, order: int = ORDER) -> LanguageModel:
    """Train a model per ``lang`` on all its rows. Null texts are treated as empty; empty input yields no entries."""
    if not 1 <= order <= 6:
        raise ValueError("The order must be from 1 to 6.")

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, block in _iter_language_blocks(batches):
            ngrams, counts = np.unique(
                _extract_ngrams(block["text"], order)[0], return_counts=True
            )
            yield pa.record_batch(
                {
                    "language": np.full(len(ngrams), language),
                    "gram": ngrams,
                    "count": counts,
                }
            )

    texts = docs.select(language_key().alias("language"), "text")
    partial_counts = texts.mapInArrow(
        count_ngrams, "language long, gram long, count long"
    )
    levels = {
        order: stage(
            partial_counts.groupBy("language", "gram").agg(
                F.sum("count").alias("count")
            )
        )
    }
    # Lower orders use continuation counts: the number of distinct bytes that precede each n-gram.
    for length in range(order - 1, 0, -1):
        levels[length] = (
            levels[length + 1]
            .groupBy("language", _ngram_suffix(length).alias("gram"))
            .count()
        )
    counts = stage(
        _union(
            level.withColumn("length", lit(length)) for length, level in levels.items()
        )
    )
    weights = stage(_apply_discounts(counts))
    return LanguageModel(
        order, stage(stage(_interpolate_probabilities(weights, order)).orderBy("key"))
    )


def compute_log_perplexities(
    docs: DataFrame, model: LanguageModel, *, frequent_grams: int = MAX_FREQUENT_NGRAMS
) -> DataFrame:
    """Compute ``log_perplexity`` for each distinct text and ``language``, keyed by ``scored_text_digest``.

    Every byte and the end marker are scored, but the total is normalized by counting only letters, digits, non-ASCII
    bytes and the end marker. Padding a text with predictable punctuation therefore raises its perplexity. Languages
    missing from the model fall back to a uniform distribution over bytes.
    """
    order = model.order
    frequent_broadcast = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_entries(model, frequent_grams)
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, block in _iter_language_blocks(batches):
            scores = _score_block(
                block["text"], language, order, *frequent_broadcast.value
            )
            yield pa.record_batch(
                {"digest": block["digest"], "language": block["language"], **scores}
            )

    keyed_docs = docs.select(
        scored_text_digest().alias("digest"), language_key().alias("language"), "text"
    )
    schema = "digest binary, language long, n_letters long, frequent_log double, rare array<long>"
    partial_scores = stage(
        keyed_docs.mapInArrow(score_partition, schema).dropDuplicates(["digest"])
    )

    rare_ngrams = partial_scores.select(
        "digest", "language", explode("rare").alias("gram")
    )
    log_probs = stage(
        _with_log_probabilities(
            rare_ngrams.select("language", "gram").distinct(), model
        )
    )
    rare_scores = (
        lookup(rare_ngrams, log_probs, ["language", "gram"], "inner")
        .groupBy("digest")
        .agg(F.sum("log").alias("log"))
    )
    log_likelihood = col("frequent_log") + coalesce("log", lit(0.0))
    return partial_scores.join(rare_scores, "digest", "left").select(
        "digest",
        "language",
        F.round(-log_likelihood / col("n_letters"), 6).alias("log_perplexity"),
    )


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Add each n-gram's discounted conditional probability (``share``) and its context's ``backoff`` weight."""
    counts_of_counts = [
        count_if(col("count") == k).alias(f"seen_{k}") for k in range(1, 5)
    ]
    scale = expr("try_divide(seen_1, seen_1 + 2 * seen_2)")
    estimates = array(
        *(
            k - (k + 1) * scale * try_divide(f"seen_{k + 1}", f"seen_{k}")
            for k in range(1, 4)
        )
    )
    discounts = when(forall(estimates, lambda x: x > 0), estimates).otherwise(
        lit(list(_DEFAULT_DISCOUNTS))
    )
    level_discounts = stage(
        counts.groupBy("language", "length")
        .agg(*counts_of_counts)
        .withColumn("discounts", discounts)
    )

    discount = element_at("discounts", least("count", lit(3)).cast("int")).alias(
        "discount"
    )
    joined_df = lookup(counts, level_discounts, ["language", "length"], "inner").select(
        *counts.columns, discount
    )
    context_window = Window.partitionBy("language", "length", shiftright("gram", 8))
    total = F.sum("count").over(context_window)
    return joined_df.withColumns(
        {
            "share": expr("count - discount") / total,
            "backoff": F.sum("discount").over(context_window) / total,
        }
    )


def _interpolate_probabilities(weights: DataFrame, order: int) -> DataFrame:
    """Build the model entries: n-gram probabilities interpolated with all lower orders, and context backoff weights."""
    contexts = weights.groupBy(
        _ngram_key(shiftright("gram", 8), col("length") - 1, _BACKOFF).alias("key")
    )
    entries = [
        contexts.agg(
            log(F.max("backoff")).alias("value"), lit(0).cast("long").alias("count")
        )
    ]
    level = weights.filter("length = 1").withColumn(
        "shorter", lit(_UNIFORM_PROBABILITY)
    )
    for length in range(1, order + 1):
        probability = expr("share + backoff * shorter")
        count = col("count") * int(length == order)
        entries.append(
            level.select(
                _ngram_key(col("gram"), col("length")), log(probability), count
            )
        )
        lower_order = level.select(
            "language", col("gram").alias("suffix"), probability.alias("shorter")
        )
        higher_order = weights.filter(col("length") == length + 1).withColumn(
            "suffix", _ngram_suffix(length)
        )
        level = higher_order.join(lower_order, ["language", "suffix"])
    return _union(entries)


def _collect_frequent_entries(
    model: LanguageModel, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect sorted keys and values for up to ``limit`` frequent top-order n-grams, in whole log2(count) buckets."""
    top_order = model.entries.filter("count > 0").withColumn(
        "power", floor(log2("count"))
    )
    histogram = sorted(top_order.groupBy("power").count().collect(), reverse=True)
    buckets = [
        bucket
        for (bucket, _), total in zip(
            histogram, accumulate(size for _, size in histogram)
        )
        if total <= limit
    ]
    table = (
        top_order.filter(col("power").isin(buckets))
        .select("key", "value")
        .toArrow()
        .sort_by("key")
    )
    return table["key"].to_numpy(), table["value"].to_numpy()


def _with_log_probabilities(ngrams: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``log``: the log probability of the longest known suffix plus the log backoff weights of longer contexts."""
    lookup_keys = []
    for length in range(1, model.order + 1):
        suffix = _ngram_suffix(length)
        lookup_keys += [
            _ngram_key(suffix, lit(length)),
            _ngram_key(shiftright(suffix, 8), lit(length - 1), _BACKOFF),
        ]
    exploded_df = ngrams.select(
        "*", posexplode(array(*lookup_keys)).alias("slot", "key")
    )
    values = [
        F.max(when(col("slot") == slot, col("value")))
        for slot in range(len(lookup_keys))
    ]
    log_prob = lit(math.log(_UNIFORM_PROBABILITY))
    for suffix_log_prob, log_backoff in zip(values[0::2], values[1::2]):
        log_prob = coalesce(suffix_log_prob, coalesce(log_backoff, lit(0.0)) + log_prob)
    return (
        lookup(exploded_df, model.entries, ["key"])
        .groupBy("language", "gram")
        .agg(log_prob.alias("log"))
    )


def _ngram_key(ngram: Column, length: Column, flag: int = 0) -> Column:
    return xxhash64(
        "language", ngram + shiftleft(length.cast("long"), _LENGTH_SHIFT) + flag
    )


def _ngram_suffix(length: int) -> Column:
    return col("gram") % 256**length


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.union(right), dfs)


def _iter_language_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        languages = batch["language"].to_numpy()
        sort_indices = np.argsort(languages, kind="stable")
        for start, end in pairwise(run_offsets(languages[sort_indices])):
            for block in iter_text_blocks(
                [batch.take(sort_indices[start:end])], _BLOCK_BYTES
            ):
                yield int(languages[sort_indices[start]]), block


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-grams as an array of big-endian integers, and each text's offsets into it."""
    data, offsets = flatten(texts, _START * (order - 1), _END)
    counts = np.diff(offsets) - order + 1
    ngrams = (sliding_uint64(data, ">") >> 8 * (8 - order)).view(np.int64)
    return ngrams[expand_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)


def _score_block(
    texts: pa.Array, language: int, order: int, keys: np.ndarray, values: np.ndarray
) -> Columns:
    """Return each text's letter count, total log probability of n-grams found in ``keys``, and unmatched n-grams."""
    ngrams, offsets = _extract_ngrams(texts, order)
    letter_counts = np.diff(offsets) - count_per_segment(
        is_in(ngrams.astype(np.uint8), build_byte_lookup(ASCII_NON_ALPHANUMERIC)),
        offsets,
    )
    packed = np.sort(ngrams << _TEXT_INDEX_BITS | offsets_to_segment_ids(offsets))
    ngrams = packed >> _TEXT_INDEX_BITS
    text_indices = packed & (1 << _TEXT_INDEX_BITS) - 1
    run_bounds = run_offsets(ngrams)
    seed = int(spark_xxhash64(np.array([language]))[0])
    lookup_keys = spark_xxhash64(
        ngrams[run_bounds[:-1]] + (order << _LENGTH_SHIFT), seed
    )

    key_indices = np.searchsorted(keys, lookup_keys)
    is_frequent = key_indices < len(keys)
    is_frequent[is_frequent] = (
        keys[key_indices[is_frequent]] == lookup_keys[is_frequent]
    )
    log_probs = np.zeros(len(lookup_keys))
    log_probs[is_frequent] = values[key_indices[is_frequent]]

    rare_indices = expand_ranges(
        run_bounds[:-1][~is_frequent], np.diff(run_bounds)[~is_frequent]
    )
    rare_indices = rare_indices[np.argsort(text_indices[rare_indices])]
    return {
        "n_letters": letter_counts,
        "frequent_log": np.bincount(
            text_indices, log_probs.repeat(np.diff(run_bounds))
        ),
        "rare": list_array(
            ngrams[rare_indices],
            np.searchsorted(text_indices[rare_indices], np.arange(len(texts) + 1)),
        ),
    }
