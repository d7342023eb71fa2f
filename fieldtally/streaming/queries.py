"""Trial runs that replay a stored table through each streaming job, restarting the query for every batch."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from fieldtally.schemas import (
    AUDIT_COLUMNS,
    INVOICE_LOG,
    INVOICE_WORKBOOKS,
    LOG_ARRIVAL_ORDER,
    QUEUE_MESSAGES,
    RECEIPT_ARRIVAL_ORDER,
    RECEIPT_FILES,
    RECEIPTS,
    TableSpec,
)
from fieldtally.scratch import staged
from fieldtally.sinks import archive
from fieldtally.sinks.store import Store
from fieldtally.sources.responses import paginate_receipts
from fieldtally.sources.tables import get_file_table, read_table
from fieldtally.streaming import loads, replay_queue, status_totals
from fieldtally.streaming.running import StreamSettings, replay_table
from fieldtally.trial import RUN_TIME, create_trial_store

_StreamingJob = Callable[..., StreamingQuery]
_MESSAGE_ARRIVAL_ORDER = ("sent_at", "message_id")


def stream_ticket_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the receipts and return the resulting ticket table."""
    store = create_trial_store(spark, data_dir)
    _replay_source_table(
        store, data_dir, RECEIPTS, RECEIPT_ARRIVAL_ORDER, loads.start_ticket_load
    )
    return store.tickets.read().drop(*AUDIT_COLUMNS)


def stream_invoice_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the workbooks and return the resulting invoice table."""
    store = create_trial_store(spark, data_dir)
    _replay_source_table(
        store,
        data_dir,
        INVOICE_WORKBOOKS,
        ["uploaded_at", "file_key"],
        loads.start_invoice_load,
    )
    return store.invoices.read().drop(*AUDIT_COLUMNS)


def stream_latest_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the invoice log's status rows and return each invoice's current state."""
    store = create_trial_store(spark)
    _replay_source_table(
        store, data_dir, INVOICE_LOG, LOG_ARRIVAL_ORDER, loads.start_latest_invoices
    )
    return store.table(loads.LATEST_INVOICES).read()


def stream_ticket_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the receipts and return the current totals by supplier, channel and status."""
    store = create_trial_store(spark)
    _replay_source_table(
        store,
        data_dir,
        RECEIPTS,
        RECEIPT_ARRIVAL_ORDER,
        status_totals.start_status_totals,
    )
    return status_totals.get_current_totals(store)


def stream_replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire queue and return the dead-lettered replay messages."""
    store = create_trial_store(spark, data_dir)
    file_reader = replay_queue.make_file_reader(
        get_file_table(spark, data_dir, RECEIPT_FILES)
    )
    _replay_source_table(
        store,
        data_dir,
        QUEUE_MESSAGES,
        _MESSAGE_ARRIVAL_ORDER,
        partial(replay_queue.start_replay_queue, opener=file_reader),
    )
    return store.table(replay_queue.DEAD_LETTERS).read()


def stream_archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue and replay archived receipts in arbitrary order, then return each ticket's invoice list and link count."""
    store = create_trial_store(spark, data_dir)
    original_invoice_lists = store.tickets.read().select(
        "receipt_id", col("invoice_number").alias("stored_list")
    )
    archive.write_archive(
        paginate_receipts(read_table(spark, data_dir, RECEIPTS)), store.archive
    )
    start_job = partial(
        replay_queue.start_replay_queue,
        opener=replay_queue.make_archive_reader(store.archive),
    )
    with staged(
        archive.build_replay_messages(
            archive.read_pages(spark, store.archive), "archive", RUN_TIME
        )
    ) as messages:
        _replay_rows(store, messages, QUEUE_MESSAGES, _MESSAGE_ARRIVAL_ORDER, start_job)

    link_counts = (
        store.invoice_links.read()
        .groupBy("receipt_id")
        .agg(count_distinct("invoice_number").alias("links"))
    )
    tickets = (
        store.tickets.read()
        .join(original_invoice_lists, "receipt_id")
        .join(link_counts, "receipt_id", "left")
    )
    return tickets.select(
        "receipt_id",
        "invoice_number",
        (~col("invoice_number").eqNullSafe(col("stored_list"))).alias("changed"),
        zeroifnull("links").alias("link_count"),
    )


def _replay_source_table(
    store: Store,
    data_dir: str,
    spec: TableSpec,
    order_by: Sequence[str],
    start_job: _StreamingJob,
) -> None:
    _replay_rows(
        store, read_table(store.spark, data_dir, spec), spec, order_by, start_job
    )


def _replay_rows(
    store: Store,
    df: DataFrame,
    spec: TableSpec,
    order_by: Sequence[str],
    start_job: _StreamingJob,
) -> None:
    parallelism = store.spark.sparkContext.defaultParallelism

    def start_query(stream: DataFrame, checkpoint: str) -> StreamingQuery:
        settings = StreamSettings(
            checkpoint, clock=lambda: RUN_TIME, state_partitions=parallelism
        )
        return start_job(store, stream, settings=settings)

    replay_table(df, spec, order_by, start_query)
