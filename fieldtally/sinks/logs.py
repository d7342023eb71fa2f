"""Append-only Parquet logs, registered in the catalog. Readers deduplicate them."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldtally import filesystem
from fieldtally.operators.constraints import conform_to_schema
from fieldtally.operators.ids import with_surrogate_ids
from fieldtally.operators.skew import sort_with_salt
from fieldtally.schemas import TableSpec


class LogTable:
    """A log backed by the catalog table ``name``. If missing, it is created at ``folder``, keeping existing files."""

    def __init__(self, spark: SparkSession, name: str, folder: str, spec: TableSpec):
        self.spark = spark
        self.name = name
        if not spark.catalog.tableExists(name):
            filesystem.make_folder(spark, folder)
            spark.catalog.createTable(
                name, filesystem.qualify_path(spark, folder), "parquet", spec.schema
            )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        """Conform rows to the table's schema and append them."""
        conform_to_schema(df, self.read().schema).write.insertInto(self.name)

    def append_in_order(self, df: DataFrame, arrival_order: Sequence[str]) -> None:
        """Append rows with new ``log_id`` values that increase in ``arrival_order``."""
        self.append(
            with_surrogate_ids(sort_with_salt(df, arrival_order), "log_id", self.read())
        )

    def widen(
        self, schema: StructType, defaults: Mapping[str, datetime] | None = None
    ) -> None:
        """Add any columns of ``schema`` that are missing from the table, without rewriting files.

        For existing rows, a new column reads as its timestamp in ``defaults``, or as null if it has none.
        """
        default_clauses = {
            name: f" DEFAULT TIMESTAMP '{timestamp.isoformat()}'"
            for name, timestamp in (defaults or {}).items()
        }
        existing_columns = self.read().columns
        new_column_defs = [
            f"`{field.name}` {field.dataType.simpleString()}{default_clauses.get(field.name, '')}"
            for field in schema
            if field.name not in existing_columns
        ]
        if new_column_defs:
            statement = f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({', '.join(new_column_defs)})"
            self.spark.sql(statement, {"name": self.name})
