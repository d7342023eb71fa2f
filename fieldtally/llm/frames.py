"""DataFrame utilities shared by the corpus operators."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    first,
    from_json,
    lit,
    sha2,
    substring,
    transform,
    unhex,
)
from pyspark.sql.types import StructType

from fieldtally import scratch
from fieldtally.llm.arrays import iter_text_blocks
from fieldtally.operators.skew import lookup
from fieldtally.session import session_settings

# Bytes of text a task processes at a time. Intermediate arrays use tens of times this much memory.
BLOCK_BYTES = 1 << 21

Columns = Mapping[str, pa.Array | np.ndarray]


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def text_digest() -> Column:
    """Return a 128-bit hash of ``text``, usable as a join key even when ids are null or duplicated."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while any(column.endswith(name) for column in existing_names):
        name += "_"
    return name


def with_positional_names(df: DataFrame, but: str) -> DataFrame:
    return df.toDF(
        *(
            name if name == but else f"column_{index}"
            for index, name in enumerate(df.columns)
        )
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal. Unlike ``lit``, this sends all values to the JVM in a single call."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def with_columns(batch: pa.RecordBatch, columns: Columns) -> pa.RecordBatch:
    return pa.record_batch(
        [*batch.columns, *columns.values()], names=[*batch.schema.names, *columns]
    )


def append_columns_in_arrow(
    df: DataFrame,
    input_col: str,
    added_schema: str,
    partition_fn: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's Arrow batches to append the columns declared in ``added_schema``.

    Only ``input_col`` keeps its name in the batches, because Spark would fail on duplicate or dotted column names.
    """
    fields = StructType.fromDDL(added_schema)
    df = df.drop(*fields.names)
    renamed_df = with_positional_names(df, but=input_col)
    return renamed_df.mapInArrow(
        partition_fn, StructType([*renamed_df.schema, *fields])
    ).toDF(*df.columns, *fields.names)


def map_texts(
    docs: DataFrame,
    added_schema: str,
    compute_columns: Callable[[pa.Array], Columns],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Append the columns that ``compute_columns`` returns for each block of texts, without a shuffle."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            yield with_columns(block, compute_columns(block["text"]))

    return append_columns_in_arrow(docs, "text", added_schema, process_partition)


def join_by_digest(docs: DataFrame, results: DataFrame, digest: Column) -> DataFrame:
    """Left join ``docs`` to ``results`` on ``digest``. ``results`` must have at most one row per digest."""
    docs = docs.drop(*results.drop("digest").columns)
    join_key = unused_column_name(docs, "digest")
    return lookup(
        docs.withColumn(join_key, digest),
        results.withColumnRenamed("digest", join_key),
        [join_key],
    ).drop(join_key)


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its ``digest``. Duplicates are combined map-side before the shuffle."""
    return docs.groupBy(text_digest().alias("digest")).agg(
        first(text_or_empty()).alias("text")
    )


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and immediately delete its shuffle files to free disk space."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return scratch.stage(df)
