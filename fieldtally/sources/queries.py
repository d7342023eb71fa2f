"""Queries that run each source against a directory of tables. Malformed files are quarantined in a trial store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, zeroifnull

from fieldtally.operators.parties import get_supplier_ids
from fieldtally.operators.tickets import flatten_receipts
from fieldtally.schemas import PARTIES, QUEUE_MESSAGES, RECEIPTS
from fieldtally.scratch import stage
from fieldtally.sinks import quarantine
from fieldtally.sources import messages, ticket_service
from fieldtally.sources.receipt_files import (
    parse_receipt_files,
    read_receipt_file_table,
    filter_receipt_rows,
)
from fieldtally.sources.tables import read_table
from fieldtally.trial import HISTORY_START, SYNC_DATE, create_trial_store


def fetch_request_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation outcome, supplier and date range of each fetch message."""
    parsed = messages.parse_fetch_requests(read_table(spark, data_dir, QUEUE_MESSAGES))
    return parsed.select(
        "message_id", "deliveries", "outcome", *ticket_service.REQUEST_COLUMNS
    )


def file_notification_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation outcome and referenced file of each upload or replay message."""
    parsed = messages.parse_file_notifications(
        read_table(spark, data_dir, QUEUE_MESSAGES), "upload", "replay"
    )
    return parsed.select("message_id", "queue_name", "outcome", "bucket", "file_key")


def weekly_request_volumes(
    spark: SparkSession, data_dir: str, as_of: date = SYNC_DATE
) -> DataFrame:
    """Return the expected receipt and ticket counts for each request in a weekly sync."""
    requests = ticket_service.plan_recent_requests(
        get_supplier_ids(read_table(spark, data_dir, PARTIES)), as_of
    )
    return ticket_service.compute_request_volumes(
        requests, read_table(spark, data_dir, RECEIPTS)
    )


def backfill_request_volumes(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = SYNC_DATE,
) -> DataFrame:
    """Return the expected receipt and ticket counts for each monthly request in a backfill."""
    requests = ticket_service.plan_monthly_requests(
        get_supplier_ids(read_table(spark, data_dir, PARTIES)), start, end
    )
    return ticket_service.compute_request_volumes(
        requests, read_table(spark, data_dir, RECEIPTS)
    )


def receipt_archive_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main fields of every archived receipt and quarantine malformed files."""
    flattened = flatten_receipts(
        parse_receipt_files(read_receipt_file_table(spark, data_dir))
    )
    parsed_files = stage(
        flattened.select(
            "file_key",
            "item_pos",
            "supplier_duns",
            "fetched_at",
            "receipt_id",
            "ticket_number",
            "buyer",
            "invoice_number",
            "last_action_timestamp",
            "total_amount",
            zeroifnull(array_size("receipt.actions")).alias("action_count"),
            "broken_body",
        )
    )
    quarantine.set_aside(
        create_trial_store(spark), quarantine.malformed_receipt_files(parsed_files)
    )
    return filter_receipt_rows(parsed_files)
