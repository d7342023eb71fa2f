"""Publish reports as stored tables that SQL clients query by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fieldtally import filesystem
from fieldtally.schemas import TableSpec
from fieldtally.sinks.store import Store, Table


def get_report_table(
    store: Store, name: str, report: DataFrame, key: Sequence[str] = ()
) -> Table:
    """Return the backing table for a report, using the schema of ``report``."""
    spec = TableSpec(
        name, {field.name: field.dataType for field in report.schema}, tuple(key)
    )
    return Table(store.spark, spec, f"{store.root}/reports/{name}")


def publish(
    store: Store, name: str, report: DataFrame, database: str | None = None
) -> DataFrame:
    """Overwrite the report table, register its view and return the published rows."""
    table = get_report_table(store, name, report)
    table.replace(report)
    return register_view(table, database)


def register_view(table: Table, database: str | None = None) -> DataFrame:
    """Register the table's current rows as a temp view and, if ``database`` is set, as a persistent view."""
    spark, name = table.spark, table.spec.name
    if database:
        snapshot_path = filesystem.qualify_path(spark, table.compact()).replace(
            "`", "``"
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{snapshot_path}`"
        )
    published = table.read()
    published.createOrReplaceTempView(name)
    return published
