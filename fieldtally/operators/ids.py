"""Surrogate ids for appended rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id


def with_surrogate_ids(
    df: DataFrame, id_column: str, existing_df: DataFrame, lower_bound: int = 0
) -> DataFrame:
    """Add unique ids above ``lower_bound`` and all ids in ``existing_df``. If ``df`` is sorted, ids follow its order.

    Each partition uses its own id range, which leaves gaps but needs no global counter. File statistics skip stored
    files whose ids are all below ``lower_bound``, so a bound that increases over time avoids a scan.
    """
    max_id = (
        existing_df.filter(col(id_column) > lower_bound)
        .select(F.max(id_column))
        .first()[0]
        or lower_bound
    )
    return df.withColumn(id_column, monotonically_increasing_id() + (max_id + 1))
