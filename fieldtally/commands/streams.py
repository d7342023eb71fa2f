"""Commands that run a streaming job over a landing folder."""

from argparse import Namespace

from pyspark.sql import DataFrame

from fieldtally import schemas
from fieldtally.commands.options import (
    ARCHIVE_OPTIONS,
    get_receipt_file_source,
    job,
    optional,
    required,
)
from fieldtally.sinks.store import Store
from fieldtally.sources.files import FileFolder
from fieldtally.streaming import loads, replay_queue, status_totals
from fieldtally.streaming.running import StreamSettings, utc_now, read_folder_stream

_STREAM_OPTIONS = (
    required("--source", "folder in which new files land"),
    required("--checkpoint", "shared folder for the stream's progress"),
    optional(
        "--interval", 'such as "5 minutes"; default: take what has landed and stop'
    ),
    optional(
        "--files-per-batch",
        "works off a backlog in steps, oldest first; default: all at once",
        type=int,
    ),
)


@job(*_STREAM_OPTIONS)
def stream_tickets(store: Store, args: Namespace) -> None:
    """Load receipts from a Parquet file stream."""
    receipts_df = _read_source_stream(store, args, schemas.RECEIPTS)
    loads.start_ticket_load(
        store, receipts_df, _build_stream_settings(args)
    ).awaitTermination()


@job(*_STREAM_OPTIONS)
def stream_invoices(store: Store, args: Namespace) -> None:
    """Load XLSX workbooks as they land."""
    uploads = FileFolder(store.spark, args.source)
    loads.start_invoice_folder_load(
        store, uploads, _build_stream_settings(args), args.files_per_batch
    ).awaitTermination()


@job(*_STREAM_OPTIONS)
def stream_latest_invoices(store: Store, args: Namespace) -> None:
    """Maintain each invoice's latest state from a Parquet stream of log rows, which may arrive out of order."""
    invoice_log_df = _read_source_stream(store, args, schemas.INVOICE_LOG)
    loads.start_latest_invoices(
        store, invoice_log_df, _build_stream_settings(args)
    ).awaitTermination()


@job(*_STREAM_OPTIONS)
def stream_status_totals(store: Store, args: Namespace) -> None:
    """Maintain live totals by supplier, channel and status from a Parquet stream of receipts."""
    receipts_df = _read_source_stream(store, args, schemas.RECEIPTS)
    status_totals.start_status_totals(
        store, receipts_df, _build_stream_settings(args)
    ).awaitTermination()


@job(*_STREAM_OPTIONS, *ARCHIVE_OPTIONS)
def stream_replays(store: Store, args: Namespace) -> None:
    """Replay archived responses from a Parquet stream of queue messages, dead-lettering failures."""
    messages_df = _read_source_stream(store, args, schemas.QUEUE_MESSAGES)
    if args.files:
        reader = replay_queue.make_file_reader(get_receipt_file_source(store, args))
    else:
        reader = replay_queue.make_archive_reader(args.archive or store.archive)
    replay_queue.start_replay_queue(
        store, messages_df, reader, _build_stream_settings(args)
    ).awaitTermination()


def _read_source_stream(
    store: Store, args: Namespace, spec: schemas.TableSpec
) -> DataFrame:
    return read_folder_stream(store.spark, args.source, spec, args.files_per_batch)


def _build_stream_settings(args: Namespace) -> StreamSettings:
    return StreamSettings(
        args.checkpoint,
        args.interval,
        utc_now if args.interval else lambda: args.run_time,
    )
