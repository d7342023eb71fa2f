"""Conform rows to a table's schema and validate them against its constraints."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit
from pyspark.sql.types import StructType

from fieldtally.schemas import TableSpec


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``. Missing columns and failed casts become null, and extra columns are dropped."""
    input_types = dict(df.dtypes)
    columns = []
    for field in schema:
        if input_types.get(field.name) == field.dataType.simpleString():
            columns.append(field.name)
        else:
            value = col(field.name) if field.name in input_types else lit(None)
            columns.append(value.try_cast(field.dataType).alias(field.name))
    return df.select(*columns)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def validate_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``is_valid``, true when no required column is null and no string exceeds its maximum length."""
    violation_condition = " OR ".join(
        rule.is_broken for rule in _build_validation_rules(spec)
    )
    return df.withColumn("is_valid", ~expr(violation_condition))


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed ``validate_rows``."""
    return validated_df.filter("is_valid")


def filter_invalid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed ``validate_rows``."""
    return validated_df.filter("NOT is_valid")


def rule_violations(spec: TableSpec) -> Column:
    """Return an array with the ``column_name``, ``rule`` and ``actual_length`` of each violation in a row."""
    violation_exprs = (
        f"IF({rule.is_broken}, struct('{rule.column}' AS column_name, '{rule.name}' AS rule, "
        f"{rule.length} AS actual_length), NULL)"
        for rule in _build_validation_rules(spec)
    )
    return expr(f"array_compact(array({', '.join(violation_exprs)}))")


def list_violations(
    df: DataFrame, spec: TableSpec, row_key: Sequence[str]
) -> DataFrame:
    """Return one row per invalid row and violated rule. Duplicate deliveries of a row are listed once."""
    return df.select(*row_key, inline(rule_violations(spec))).distinct()


class _ValidationRule(NamedTuple):
    column: str
    name: str
    is_broken: str
    length: str = "CAST(NULL AS INT)"


def _build_validation_rules(spec: TableSpec) -> list[_ValidationRule]:
    not_null_rules = [
        _ValidationRule(name, "missing", f"{name} IS NULL") for name in spec.required
    ]
    length_rules = [
        _ValidationRule(
            name,
            "too_long",
            f"(length({name}) > {max_length}) IS TRUE",
            f"length({name})",
        )
        for name, max_length in spec.widths.items()
    ]
    return not_null_rules + length_rules
