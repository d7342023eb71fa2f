"""Audit source amounts and dates that fail to parse, load as null and are therefore missing from reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from fieldtally.functions.text import strip
from fieldtally.operators.tickets import RECEIPT_FIELDS, flatten_receipts
from fieldtally.schemas import INVOICES, MONEY, RECEIPT_ARRIVAL_ORDER, TICKETS, TIME
from fieldtally.sources.workbooks import HEADERS, open_workbooks, rows_of


def audit_parse_failures(receipts: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Count input values and parse failures for each source, supplier and column with at least one failure.

    Blank values are ignored. Duplicate deliveries of a receipt count once.
    """
    dtypes = (TIME, MONEY)
    fields = {
        name: f"receipt.{field}"
        for name, field in RECEIPT_FIELDS.items()
        if TICKETS.columns[name] in dtypes
    }
    cells = {
        name: f"cells.{name}" for name in HEADERS if INVOICES.columns[name] in dtypes
    }
    receipt_flags = _count_parse_failures(
        flatten_receipts(receipts), fields, *RECEIPT_ARRIVAL_ORDER
    ).distinct()
    workbook_flags = _count_parse_failures(
        rows_of(open_workbooks(workbooks, with_cells=True)), cells, "supplier"
    )
    return _count(receipt_flags, "receipts", "supplier_duns").union(
        _count(workbook_flags, "workbooks", "supplier")
    )


def _count_parse_failures(
    df: DataFrame, raw_cols: Mapping[str, str], *passthrough_cols: str
) -> DataFrame:
    """Flag parse failures per column in a ``lost`` struct. A flag is null if the raw value is null or blank."""
    flags = (
        when(strip(raw_col) != "", col(name).isNull()).alias(name)
        for name, raw_col in raw_cols.items()
    )
    return df.select(*passthrough_cols, struct(*flags).alias("lost"))


def _count(failure_flags: DataFrame, source: str, party_col: str) -> DataFrame:
    counts = (
        struct(
            lit(name).alias("column_name"),
            count(f"lost.{name}").alias("given_count"),
            count_if(f"lost.{name}").alias("lost_count"),
        )
        for name in failure_flags.schema["lost"].dataType.names
    )
    party_counts = failure_flags.groupBy(col(party_col).alias("party")).agg(
        array(*counts).alias("counts")
    )
    return party_counts.select(
        lit(source).alias("source"), "party", inline("counts")
    ).filter("lost_count > 0")
