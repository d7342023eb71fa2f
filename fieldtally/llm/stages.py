"""Run an operator as a pipeline stage that preserves its input schema."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when, xxhash64

from fieldtally.llm.frames import with_positional_names


def apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that filters rows or rewrites ``text``, and return exactly the columns of ``docs``.

    The other columns get temporary positional names so the transform's output columns cannot overwrite them. If
    ``n_chars`` is present, it is recomputed for rows whose text changed.
    """
    renamed_df = with_positional_names(docs, but="text")
    result_df = transform(renamed_df.withColumn("hash_before", xxhash64("text")))
    if "n_chars" in docs.columns:
        n_chars_col = renamed_df.columns[docs.columns.index("n_chars")]
        new_length = length("text").cast(result_df.schema[n_chars_col].dataType)
        is_changed = xxhash64("text") != col("hash_before")
        result_df = result_df.withColumn(
            n_chars_col, when(is_changed, new_length).otherwise(col(n_chars_col))
        )
    return result_df.select(*renamed_df.columns).toDF(*docs.columns)
