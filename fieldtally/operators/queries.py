"""Entry points that run each cleaning and validation step independently on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators import tickets
from fieldtally.operators.constraints import (
    validate_rows,
    list_violations,
    filter_invalid_rows,
)
from fieldtally.schemas import (
    INVOICES,
    PARTIES,
    RECEIPT_ARRIVAL_ORDER,
    RECEIPTS,
    TICKETS,
    WORKBOOK_ARRIVAL_ORDER,
)
from fieldtally.scratch import stage
from fieldtally.sinks import quarantine
from fieldtally.sources.tables import read_table, read_tables
from fieldtally.trial import create_trial_store

_DELIVERY_KEY = ("supplier_duns", "fetched_at", "item_pos")
_SHEET_ROW_KEY = ("file_key", "row_no")


def ticket_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every incoming receipt into a flat, typed ticket row."""
    columns = [name for name in TICKETS.data_columns if name not in _DELIVERY_KEY]
    return tickets.normalize_tickets(read_table(spark, data_dir, RECEIPTS)).select(
        *_DELIVERY_KEY, *columns
    )


def receipt_action_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creation, cancellation and last dispute milestones of each incoming receipt."""
    flattened = tickets.flatten_receipts(read_table(spark, data_dir, RECEIPTS))
    return flattened.select(*_DELIVERY_KEY, *tickets.MILESTONES)


def receipt_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per link of each incoming receipt."""
    return tickets.explode_links(read_table(spark, data_dir, RECEIPTS))


def ticket_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored and incoming versions of each ticket with their validity intervals."""
    return tickets.build_version_history(
        *read_tables(spark, data_dir, TICKETS, RECEIPTS)
    )


def ticket_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the constraint violations of incoming receipts and quarantine the invalid receipts in a trial store."""
    invalid = stage(
        filter_invalid_rows(
            tickets.validate_receipts(read_table(spark, data_dir, RECEIPTS))
        )
    )
    quarantine.set_aside(
        create_trial_store(spark),
        quarantine.invalid_receipts(invalid, RECEIPT_ARRIVAL_ORDER),
    )
    return list_violations(invalid, TICKETS, _DELIVERY_KEY)
