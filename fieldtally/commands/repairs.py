"""Commands that repair, maintain and monitor a store."""

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from fieldtally import filesystem, schemas
from fieldtally.commands.options import (
    ARCHIVE_OPTIONS,
    get_receipt_file_source,
    instant,
    job,
    optional,
    output,
    required,
)
from fieldtally.operators.constraints import empty_dataframe
from fieldtally.plans import archive_repair, field_backfill, maintenance
from fieldtally.sinks import archive, quarantine
from fieldtally.sinks.store import Store
from fieldtally.sources.receipt_files import decode_files, parse_receipt_files


@job(*ARCHIVE_OPTIONS)
def replay_archive(store: Store, args: Namespace) -> None:
    """Repair tickets' invoice lists and links from the raw archive."""
    archive_repair.replay_archive(
        store, _read_archive(store, args, archive_repair.REPLAY_FIELDS), args.run_time
    )


@job(*ARCHIVE_OPTIONS)
def backfill_links(store: Store, args: Namespace) -> None:
    """Backfill missing links from the raw archive."""
    archive_repair.backfill_links(
        store, _read_archive(store, args, archive_repair.REPLAY_FIELDS), args.run_time
    )


@job(*ARCHIVE_OPTIONS)
def rebuild(store: Store, args: Namespace) -> None:
    """Populate a new store using only a raw archive."""
    archive_repair.rebuild_store(
        store, _read_archive(store, args, schemas.RECEIPT.names), args.run_time
    )


@job(
    required("--field", "path in the raw receipts, such as siteNote.text"),
    required("--column", "name of the new text column"),
    optional(
        "--files",
        "archived JSON files to search besides the store's archive: a folder or a *.parquet table",
    ),
)
def backfill_field(store: Store, args: Namespace) -> None:
    """Add a column to the tickets table and backfill it from a field in the raw archives."""
    files_df = empty_dataframe(store.spark, schemas.RECEIPT_FILES.schema)
    if args.files:
        files_df = decode_files(get_receipt_file_source(store, args).read_all())
    filesystem.make_folder(store.spark, store.archive)
    pages_df = archive.read_pages(store.spark, store.archive)
    field_backfill.backfill_field(
        store, files_df, pages_df, args.field, args.column, args.run_time
    )


@job(required("--to", "the folder that stream-replays watches"))
def queue_replays(store: Store, args: Namespace) -> None:
    """Queue a replay message for every response in the store's archive."""
    messages_df = archive.build_replay_messages(
        archive.read_pages(store.spark, store.archive), store.archive, args.run_time
    )
    messages_df.write.mode("append").parquet(args.to)


@job()
def clean_links(store: Store, args: Namespace) -> None:
    """Remove duplicate pairs from the link table."""
    maintenance.deduplicate_link_table(store)


@job()
def relabel_channels(store: Store, args: Namespace) -> None:
    """Normalise raw channel values in the invoice table."""
    maintenance.relabel_invoice_channels(store, args.run_time)


@job()
def repair_party_ids(store: Store, args: Namespace) -> None:
    """Backfill missing party ids on stored invoices."""
    maintenance.repair_party_ids(store, args.run_time)


@job()
def compact(store: Store, args: Namespace) -> None:
    """Compact each table into a single snapshot and list the obsolete folders."""
    for folder in maintenance.compact_store(store):
        print(folder)


@job(
    optional("--since", "only what jobs have met from this ISO time on", type=instant),
    optional(
        "--alert",
        "fail if there is anything, so that a scheduler raises the alarm",
        action="store_true",
    ),
)
def show_quarantine(store: Store, args: Namespace) -> None:
    """Show counts of quarantined inputs by kind and reason."""
    summary_df = quarantine.summary(store, args.since)
    output(summary_df.orderBy("kind", "reason"))
    if args.alert and not summary_df.isEmpty():
        raise SystemExit("Some inputs were set aside.")


def _read_archive(store: Store, args: Namespace, fields: Sequence[str]) -> DataFrame:
    if args.files:
        return parse_receipt_files(
            get_receipt_file_source(store, args).read_all(), fields
        )
    return archive.parse_pages(
        archive.read_pages(store.spark, args.archive or store.archive), fields
    )
