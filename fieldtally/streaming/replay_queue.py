"""Streaming job that processes the archive replay queue."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from fieldtally.operators.narrowing import staged_keys
from fieldtally.operators.skew import lookup
from fieldtally.operators.tickets import (
    extract_invoice_list_patches,
    get_latest_invoice_lists,
)
from fieldtally.plans.archive_repair import REPLAY_FIELDS, apply_invoice_lists
from fieldtally.schemas import ARCHIVE_ARRIVAL_ORDER, TEXT, TICKETS, TIME, TableSpec
from fieldtally.scratch import staged
from fieldtally.sinks import archive
from fieldtally.sinks.quarantine import MISSING_FILE_ERROR
from fieldtally.sinks.store import Store
from fieldtally.sources.files import FileSource
from fieldtally.sources.messages import ACCEPTED, parse_file_notifications
from fieldtally.sources.receipt_files import MALFORMED_FILE_ERROR, parse_receipt_files
from fieldtally.steps import run_concurrently
from fieldtally.streaming.running import StreamSettings

DEAD_LETTERS = TableSpec(
    "dead_letters",
    {
        "message_id": TEXT,
        "sent_at": TIME,
        "reason": TEXT,
        "body": TEXT,
        "error_text": TEXT,
    },
    key=("message_id",),
)
# Archive position of the latest invoice list replayed for each ticket.
REPLAYED_LISTS = TableSpec(
    "replayed_lists",
    {
        "receipt_id": TEXT,
        "fetched_at": TIME,
        "file_key": TEXT,
        "item_pos": IntegerType(),
    },
    key=TICKETS.key,
    required=TICKETS.key,
    cluster_by=TICKETS.key,
)

# Reads the receipts for each ``file_key`` in the input. Every file that is found yields at least one row.
ReceiptReader = Callable[[DataFrame], DataFrame]


def make_file_reader(files: FileSource) -> ReceiptReader:
    """Return a reader for messages that reference receipt files."""
    return lambda file_keys: parse_receipt_files(
        files.read_named(file_keys), REPLAY_FIELDS
    )


def make_archive_reader(folder: str) -> ReceiptReader:
    """Return a reader for messages that reference archived responses (see ``archive.build_replay_messages``)."""
    return lambda file_keys: archive.parse_pages(
        archive.read_pages_by_key(file_keys.sparkSession, folder, file_keys),
        REPLAY_FIELDS,
    )


def start_replay_queue(
    store: Store, messages: DataFrame, opener: ReceiptReader, settings: StreamSettings
) -> StreamingQuery:
    """Start a stream that replays the referenced files and writes failed messages to the dead-letter table.

    Each ticket converges to its latest archived invoice list regardless of message order, batching or redelivery.
    """

    def process_batch(batch: DataFrame) -> None:
        with (
            staged(parse_file_notifications(batch, "replay")) as notifications,
            staged(opener(notifications)) as receipts,
        ):
            run_concurrently(
                store.spark,
                lambda: store.table(DEAD_LETTERS).upsert(
                    dead_letters(notifications, receipts)
                ),
                lambda: _replay_unless_stale(store, receipts, settings.clock()),
            )

    return settings.start(messages, process_batch)


def dead_letters(notifications: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return dead-letter rows for messages that are invalid or reference a missing or malformed file."""
    file_statuses = receipts.groupBy("file_key").agg(
        (count("broken_body") > 0).alias("is_broken")
    )
    failure = (
        when(col("outcome") != ACCEPTED, array("outcome", "error_text"))
        .when(col("is_broken").isNull(), lit(["missing_file", MISSING_FILE_ERROR]))
        .when(col("is_broken"), lit(["broken_file", MALFORMED_FILE_ERROR]))
    )
    failed_messages = lookup(notifications, file_statuses, ["file_key"]).filter(
        failure.isNotNull()
    )
    return failed_messages.select(
        "message_id", "sent_at", failure[0], "body", failure[1]
    ).toDF(*DEAD_LETTERS.columns)


def _replay_unless_stale(store: Store, receipts: DataFrame, run_time: datetime) -> None:
    """Apply each ticket's latest invoice list unless a newer one has already been replayed.

    A list's position is recorded before the list is applied, and a list at the recorded position is
    reapplied, so a retry completes a partially processed batch.
    """
    replayed_lists = store.table(REPLAYED_LISTS)
    arrival_position = struct(*ARCHIVE_ARRIVAL_ORDER)
    latest_lists = get_latest_invoice_lists(receipts, ARCHIVE_ARRIVAL_ORDER)
    with staged_keys(
        extract_invoice_list_patches(receipts, ARCHIVE_ARRIVAL_ORDER), TICKETS.key
    ) as keys:
        last_replayed = replayed_lists.read_keys(keys).select(
            "receipt_id", arrival_position.alias("replayed")
        )
        is_current = col("replayed").isNull() | (arrival_position >= col("replayed"))
        with (
            staged(
                latest_lists.join(last_replayed, "receipt_id", "left").filter(
                    is_current
                )
            ) as current_lists,
            # Stage the batch's tickets once: patches and links both need them, and they are a small subset of the table.
            staged(store.tickets.read_keys(keys)) as tickets,
        ):
            replayed_lists.upsert(current_lists)
            apply_invoice_lists(store, receipts, current_lists, tickets, run_time)
