"""Physical layout of a table's Parquet files, optimized for data skipping.

Snapshots are bucketed and sorted by the table's ``cluster_by`` columns, so joins on them do not shuffle the
snapshot and filters on them skip row groups. Tables that set ``month_of`` are also partitioned by month.
"""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lit, octet_length, zeroifnull

from fieldtally import filesystem
from fieldtally.functions.times import month_start, utc_midnight
from fieldtally.schemas import TEXT, TableSpec
from fieldtally.scratch import own_folder

# In-memory size rather than Parquet size, because a single task sorts a whole bucket for writes and joins.
BYTES_PER_BUCKET = 256 << 20

# Spark's limit on the number of buckets.
_MAX_BUCKETS = 100_000
# In-memory size per value (excluding string data) and sort overhead per row.
_VALUE_BYTES = 8
_ROW_BYTES = 48
_MONTH_PARTITION_COLUMN = "stored_month"
# The store writes its own _SUCCESS marker to commit a directory.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def write_batch(rows: DataFrame, folder: str, spec: TableSpec) -> None:
    """Write sorted files to a new unpartitioned directory, without a shuffle."""
    sorted_df = rows.sortWithinPartitions(*spec.cluster_by) if spec.cluster_by else rows
    sorted_df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(folder)


def write_snapshot(rows: DataFrame, folder: str, spec: TableSpec) -> None:
    """Write a snapshot in the table's layout. Rows are staged first, as their size determines the bucket count."""
    if not spec.cluster_by:
        return write_batch(rows, folder, spec)
    spark = rows.sparkSession
    months = (
        {_MONTH_PARTITION_COLUMN: month_start(spec.month_of)} if spec.month_of else {}
    )
    with own_folder(spark, "draft") as staging_dir, _temporary_table_name(
        spark
    ) as table_name:
        rows.write.parquet(staging_dir)
        staged_df = (
            spark.read.schema(rows.schema).parquet(staging_dir).withColumns(months)
        )
        num_buckets = min(
            _estimate_memory_bytes(staged_df) // BYTES_PER_BUCKET + 1, _MAX_BUCKETS
        )
        repartitioned_df = staged_df.repartition(num_buckets, *spec.cluster_by)
        writer = (
            repartitioned_df.write.partitionBy(*months)
            .bucketBy(num_buckets, *spec.cluster_by)
            .sortBy(*spec.cluster_by)
        )
        writer.saveAsTable(
            table_name,
            "parquet",
            path=filesystem.qualify_path(spark, folder),
            **_NO_SUCCESS_MARKER_OPTIONS,
        )
    filesystem.write_text_file(spark, f"{folder}/_buckets", str(num_buckets))


def read_snapshot(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a snapshot written by ``write_snapshot``, or any plain Parquet data."""
    bucket_count_path = f"{folder}/_buckets"
    if not (spec.cluster_by and filesystem.exists(spark, bucket_count_path)):
        return spark.read.schema(spec.schema).parquet(folder)
    columns_ddl = spec.schema.toDDL() + (
        f", {_MONTH_PARTITION_COLUMN} date" if spec.month_of else ""
    )
    bucket_clause = f"CLUSTERED BY ({', '.join(spec.cluster_by)}) INTO {int(filesystem.read_text_file(spark, bucket_count_path))} BUCKETS"
    with _temporary_table_name(spark) as table_name:
        sql_args = {"folder": filesystem.qualify_path(spark, folder)}
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {bucket_clause} LOCATION :folder",
            sql_args,
        )
        return spark.table(table_name)


def filter_by_months(
    part: DataFrame, spec: TableSpec, months: Collection[date | None]
) -> DataFrame:
    """Filter a scan to the given months, using partition pruning if possible and Parquet statistics otherwise."""
    time_col = col(spec.month_of)
    month_starts = sorted(set(months) - {None})
    predicate = lit(False)
    if _MONTH_PARTITION_COLUMN in part.columns:
        time_col = col(_MONTH_PARTITION_COLUMN)
        predicate = col(_MONTH_PARTITION_COLUMN).isin(month_starts)
    elif month_starts:
        lower_bound = utc_midnight(lit(month_starts[0]))
        upper_bound = utc_midnight(add_months(lit(month_starts[-1]), 1))
        predicate = (
            (time_col >= lower_bound)
            & (time_col < upper_bound)
            & month_start(time_col).isin(month_starts)
        )
    return part.filter(predicate | time_col.isNull() if None in months else predicate)


def _estimate_memory_bytes(rows: DataFrame) -> int:
    """Estimate the memory needed to sort ``rows``. File size is a poor proxy, as compression ratios vary widely."""
    string_size_exprs = (
        zeroifnull(F.sum(octet_length(field.name)))
        for field in rows.schema
        if field.dataType == TEXT
    )
    row_count, *string_bytes = rows.agg(count("*"), *string_size_exprs).first()
    return row_count * (_ROW_BYTES + _VALUE_BYTES * len(rows.columns)) + sum(
        string_bytes
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through the catalog. Dropping an external table does not delete its files.
    """
    table_name = f"fieldtally_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
