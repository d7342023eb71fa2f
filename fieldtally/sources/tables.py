"""Readers for Parquet and store tables."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally import filesystem
from fieldtally.schemas import TableSpec
from fieldtally.sinks.store import Store
from fieldtally.sources.files import FileTable


def read_parquet(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read ``<data_dir>/<table name>.parquet``, falling back to the store table if ``data_dir`` is a store."""
    path = spec.path_in(data_dir)
    if (
        not filesystem.exists(spark, path)
        and (store_table := Store(spark, data_dir).table(spec)).exists()
    ):
        return store_table.read()
    return read_parquet(spark, path, spec)


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    return [read_table(spark, data_dir, spec) for spec in specs]


def read_store_table(store: Store, spec: TableSpec) -> DataFrame:
    """Read a plain Parquet table, such as a log, from the store root, falling back to the store table.

    Returns an empty DataFrame if neither exists.
    """
    path = spec.path_in(store.root)
    return (
        read_parquet(store.spark, path, spec)
        if filesystem.exists(store.spark, path)
        else store.table(spec).read()
    )


def get_file_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> FileTable:
    """Return a file source backed by a table in ``data_dir``."""
    return FileTable(lambda: read_table(spark, data_dir, spec))
