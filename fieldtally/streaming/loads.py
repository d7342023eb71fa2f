"""Streaming loads that update the store as receipts, workbooks and status rows arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from fieldtally.operators.skew import repartition_small_scan
from fieldtally.operators.upsert import INVOICE_UPSERT, compute_current_state
from fieldtally.plans.invoice_load import load_workbooks
from fieldtally.plans.ticket_load import load_receipts
from fieldtally.schemas import INVOICE_LOG, INVOICES, LOG_ARRIVAL_ORDER, TEXT, TableSpec
from fieldtally.scratch import staged
from fieldtally.session import session_settings
from fieldtally.sinks.store import Store
from fieldtally.sources.files import FileFolder
from fieldtally.streaming.running import StreamSettings

LATEST_INVOICES = replace(INVOICE_LOG, name="latest_invoices", key=INVOICES.key)
SWEPT_FILES = TableSpec("swept_files", {"file_key": TEXT, "size": LongType()})


def start_ticket_load(
    store: Store, receipts: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Run the ticket load on each micro-batch. Batches must be in arrival order because first values are retained."""
    return settings.start(
        receipts, lambda batch: load_receipts(store, batch, settings.clock())
    )


def start_invoice_load(
    store: Store, workbooks: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Run the invoice load on each micro-batch of workbooks, using the parties known at processing time."""
    return settings.start(
        workbooks,
        lambda batch: load_workbooks(
            store, repartition_small_scan(batch), settings.clock()
        ),
    )


def start_invoice_folder_load(
    store: Store,
    uploads: FileFolder,
    settings: StreamSettings,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Run the invoice load on a directory. Files the stream skips are loaded at startup and after each batch."""
    processed_files = store.table(SWEPT_FILES)

    def load_skipped_files() -> None:
        with staged(uploads.unwatched().subtract(processed_files.read())) as new_files:
            if not new_files.isEmpty():
                load_workbooks(store, uploads.read_named(new_files), settings.clock())
                processed_files.insert(new_files)

    def handle_batch(batch: DataFrame) -> None:
        load_workbooks(store, repartition_small_scan(batch), settings.clock())
        load_skipped_files()

    load_skipped_files()
    return settings.start(uploads.watch(files_per_batch), handle_batch)


def start_latest_invoices(
    store: Store, status_rows: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Maintain the ``latest_invoices`` table from log rows that may be out of order or duplicated.

    Spark's state store tracks each invoice's first and winning row by ``log_id``, so each micro-batch upserts
    the affected invoices without reading the table.
    """
    upsert_rule = replace(INVOICE_UPSERT, table=LATEST_INVOICES)
    invoice_states = compute_current_state(
        status_rows.dropna(subset=INVOICES.key), upsert_rule, LOG_ARRIVAL_ORDER
    )
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": settings.state_partitions}
        if settings.state_partitions
        else {}
    )
    with session_settings(invoice_states.sparkSession, shuffle_conf):
        return settings.start(invoice_states, store.table(LATEST_INVOICES).upsert)
