"""Queries that run the corpus operators on a data directory, each returning one summary row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from fieldtally.llm import bpe
from fieldtally.llm.corpus import (
    RANKS_FILE,
    TOKENIZER_FILE,
    is_held_out,
    read_corpus_table,
    tokenizer_path,
    read_training_labels,
)
from fieldtally.llm.decontamination import find_contamination
from fieldtally.llm.frames import text_or_empty
from fieldtally.llm.kneser_ney import train_language_model
from fieldtally.llm.markov import default_samples, train_randomness_model
from fieldtally.llm.near_duplicates import group_near_duplicates
from fieldtally.llm.quality_classifier import score_quality, train_quality_model
from fieldtally.llm.quality_rules import apply_quality_rules
from fieldtally.llm.repeats import remove_repeats
from fieldtally.llm.secrets import scan_secrets
from fieldtally.llm.sharding import read_shards, shuffle_into_shards, write_shards
from fieldtally.llm.token_store import TokenStore, write_token_store
from fieldtally.scratch import new_scratch_path

SHARDS = 8


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with the multilingual byte-level vocabulary, decode the ids, and hash both results."""
    vocabulary = bpe.Vocabulary.read(tokenizer_path(RANKS_FILE))
    return bpe.encode(_read_texts(spark, data_dir), vocabulary, round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _list_digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, returning the counts and digest of pattern matches, plus all spans."""
    docs = _read_texts(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    pattern_kinds = ("assign", "access", "hex")
    return scan_secrets(
        docs, train_randomness_model(default_samples(docs)), whole_matches=True
    ).select(
        "doc_id",
        *map(count_spans, pattern_kinds),
        _list_digest(format_spans(filter_spans(*pattern_kinds))).alias("base_sha256"),
        array_join(format_spans(col("secrets")), ",").alias("spans"),
        count_spans("random"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into eight shards with equal row counts, write them, and summarize the rows read back."""
    sharded = shuffle_into_shards(_read_texts(spark, data_dir), SHARDS)
    shard_dir = new_scratch_path(spark, "shards")
    write_shards(sharded, shard_dir)
    return read_shards(spark, shard_dir, like=sharded).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap a benchmark passage, and which benchmark items match."""
    return find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _list_digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings, reporting the bytes removed per document and a digest of the rest."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("repeat_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store, then fetch each one by key and checksum its token ids."""
    docs = _read_texts(spark, data_dir)
    store_dir = new_scratch_path(spark, "tokens")
    write_token_store(docs, tokenizer_path(TOKENIZER_FILE), store_dir)
    fetched = TokenStore.open(spark, store_dir).fetch(docs, packed=True)
    return fetched.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and perplexity, its language's perplexity band, and whether it passes the rules."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return apply_quality_rules(docs, train_language_model(docs)).drop("text", "lang")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the labels of the 20% holdout set."""
    docs = _read_texts(spark, data_dir)
    model = train_quality_model(docs, read_training_labels(spark, data_dir))
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, identified by the id of the retained document."""
    return group_near_duplicates(_read_texts(spark, data_dir)).drop("text")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _list_digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)
