"""Legacy loads that write to an append-only log and leave deduplication to its readers."""

from datetime import datetime

from pyspark.sql import DataFrame

from fieldtally.operators.invoices import complete_invoices
from fieldtally.operators.tickets import flatten_receipts
from fieldtally.schemas import (
    RECEIPT_ARRIVAL_ORDER,
    TICKETS,
    WORKBOOK_ARRIVAL_ORDER,
    TableSpec,
)
from fieldtally.scratch import staged
from fieldtally.sinks import quarantine
from fieldtally.sinks.logs import LogTable
from fieldtally.sinks.store import Store
from fieldtally.sources.workbooks import open_workbooks, rows_of
from fieldtally.steps import run_concurrently


def open_log(store: Store, spec: TableSpec, name: str) -> LogTable:
    """Open the store's log as catalog table ``name``. An adopted log is read-only, so it is copied in first."""
    log = LogTable(store.spark, name, spec.path_in(store.root), spec)
    adopted_log = store.table(spec)
    if adopted_log.exists() and log.read().isEmpty():
        log.append(adopted_log.read())
    return log


def append_receipts(log: LogTable, receipts: DataFrame) -> None:
    """Clean and append every receipt, keeping its raw channel value."""
    log.append_in_order(flatten_receipts(receipts), RECEIPT_ARRIVAL_ORDER)


def append_workbooks(log: LogTable, store: Store, files: DataFrame) -> None:
    """Append all rows of the valid workbooks, with party ids looked up in the store, and quarantine invalid files."""
    with staged(
        complete_invoices(open_workbooks(files), store.parties.read())
    ) as parsed_workbooks:
        run_concurrently(
            store.spark,
            lambda: log.append_in_order(
                rows_of(parsed_workbooks), WORKBOOK_ARRIVAL_ORDER
            ),
            lambda: quarantine.set_aside(
                store, quarantine.invalid_workbooks(parsed_workbooks)
            ),
        )


def append_full_tickets(log: LogTable, tickets: DataFrame, run_time: datetime) -> None:
    """Evolve the log to the ticket schema and append ``tickets``. Existing rows get ``run_time`` as ``created_at``."""
    log.widen(TICKETS.schema, {"created_at": run_time})
    log.append(tickets)
