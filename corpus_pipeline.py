"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory containing the labels and the benchmark.
All stages but the last preserve the columns of ``docs`` and return an empty DataFrame for empty input. Text is never
truncated, and null text is processed as an empty string but remains null in the output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from fieldtally.llm import bpe
from fieldtally.llm.corpus import (
    RANKS_FILE,
    read_corpus_table,
    tokenizer_path,
    read_training_labels,
)
from fieldtally.llm.decontamination import drop_contaminated, find_contamination
from fieldtally.llm.frames import stage
from fieldtally.llm.markov import default_samples, train_randomness_model
from fieldtally.llm.near_duplicates import drop_near_duplicates
from fieldtally.llm.quality_classifier import score_quality, train_quality_model
from fieldtally.llm.secrets import redact_secrets, scan_secrets
from fieldtally.llm.stages import apply_text_transform


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the labelled documents. Duplicates get the same prediction."""
    model = train_quality_model(
        read_corpus_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir),
    )
    return apply_text_transform(
        docs, lambda texts: score_quality(texts, model).filter(col("predicted") == 1)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id in each group. Rows without words are all kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap with the benchmark. The text around a quoted question tends to leak its answer."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return apply_text_transform(
        docs, lambda texts: drop_contaminated(find_contamination(texts, benchmark))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` for modified text. No rows are dropped."""
    model = train_randomness_model(default_samples(docs))
    return apply_text_transform(
        docs, lambda texts: redact_secrets(scan_secrets(texts, model))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids`` and ``n_tokens``, and whether the ids decode to the original text."""
    vocabulary = bpe.Vocabulary.read(tokenizer_path(RANKS_FILE))
    return bpe.encode(
        docs.select("doc_id", "text"), vocabulary, round_trip=True
    ).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scans", redact),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
