"""Input tables and tokenizer files for the corpus jobs.

A data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url), each stored as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

FOLDS = 5
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return whether a document is in the fold held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
