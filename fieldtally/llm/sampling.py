"""Size-limited sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` distinct rows with the lowest hashes, independent of partitioning.

    Rows whose hash is too high to plausibly be selected are filtered out before the shuffle, so the input to the
    final top-k does not grow with the number of partitions.
    """
    normalized_hash = xxhash64(*df.columns) / 2.0**64 + 0.5
    candidates_df = df.filter(
        normalized_hash <= (2 * max_rows + 100) / max(df.count(), 1)
    )
    return candidates_df.distinct().orderBy(normalized_hash).limit(max_rows)
