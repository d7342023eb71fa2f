"""The quarantine: a single dead-letter table for rejected input, so that jobs can keep processing the rest.

``kind`` is the type of input and ``item`` identifies it, as JSON. Together they form the key, so reprocessing the
same bad input adds no duplicate. ``content`` holds enough data to fix the input and reload it.

All jobs share the quarantine and may run concurrently, so each write goes to its own Parquet directory,
under one directory per day. Entries are deduplicated on read.
"""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    lit,
    struct,
    to_json,
    transform,
    when,
)

from fieldtally import filesystem
from fieldtally.functions.json_text import JSON_TIMESTAMP_OPTIONS
from fieldtally.operators.constraints import (
    empty_dataframe,
    filter_invalid_rows,
    rule_violations,
)
from fieldtally.operators.links import LINK_KEY, is_invoice_number_too_long
from fieldtally.operators.upsert import get_latest_per_key
from fieldtally.schemas import INVOICES, TEXT, TICKETS, TIME, TableSpec, record
from fieldtally.sinks.store import Store
from fieldtally.sources.receipt_files import MALFORMED_FILE_ERROR
from fieldtally.sources.responses import RESPONSE_KEY_COLUMNS, extract_rejected_elements
from fieldtally.sources.ticket_service import REQUEST_COLUMNS
from fieldtally.steps import log_rows_written

QUARANTINE = TableSpec(
    "quarantine",
    {"kind": TEXT, "item": TEXT, "reason": TEXT, "error_text": TEXT, "content": TEXT},
    key=("kind", "item"),
)
_STORED_SCHEMA = record(**QUARANTINE.columns, seen_at=TIME)

MISSING_FILE_ERROR = "the announced file does not exist"


def set_aside(store: Store, *entries: DataFrame) -> None:
    """Write entries built by the functions below to the store's quarantine."""
    now = datetime.now(UTC)
    deduplicated_df = reduce(DataFrame.union, entries).dropDuplicates(
        list(QUARANTINE.key)
    )
    path = f"{store.quarantine}/{now:%Y-%m-%d}/{uuid.uuid4().hex}"
    deduplicated_df.withColumn("seen_at", lit(now)).write.parquet(path)
    log_rows_written(store.spark, path, _STORED_SCHEMA)


def read(store: Store, since: datetime | None = None) -> DataFrame:
    """Return the latest entry per quarantined item, optionally limited to items seen at or after ``since``."""
    spark = store.spark
    if not filesystem.exists(spark, store.quarantine):
        return empty_dataframe(spark, QUARANTINE.schema)
    entries = spark.read.schema(_STORED_SCHEMA).parquet(
        store.quarantine, recursiveFileLookup=True
    )
    if since:
        entries = entries.filter(col("seen_at") >= since)
    return get_latest_per_key(entries, QUARANTINE.key, ["seen_at"]).drop("seen_at")


def summary(store: Store, since: datetime | None = None) -> DataFrame:
    """Count quarantined items by kind and reason, for monitoring."""
    return (
        read(store, since).groupBy("kind", "reason").agg(count("*").alias("item_count"))
    )


def invalid_receipts(
    validated_df: DataFrame, arrival_order: Sequence[str]
) -> DataFrame:
    """Build entries for receipts that violate the ticket table's constraints, with their raw JSON."""
    return _build_invalid_row_entries(
        validated_df, TICKETS, "receipt", arrival_order, col("content")
    )


def invalid_invoice_rows(
    validated_df: DataFrame, arrival_order: Sequence[str]
) -> DataFrame:
    """Build entries for workbook or log rows that violate the invoice table's constraints, with cleaned values."""
    row_json = to_json(struct(*INVOICES.data_columns), JSON_TIMESTAMP_OPTIONS)
    return _build_invalid_row_entries(
        validated_df, INVOICES, "invoice_row", arrival_order, row_json
    )


def invalid_database_rows(validated_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Build entries for stored rows that a database table with the declared schema would reject."""
    row_json = to_json(struct(*spec.columns), JSON_TIMESTAMP_OPTIONS)
    return _build_invalid_row_entries(
        validated_df, spec, f"stored_{spec.name}", spec.key, row_json
    )


def overlong_invoice_numbers(pairs: DataFrame) -> DataFrame:
    """Build entries for ticket-invoice pairs whose invoice number is too long to link. The tickets still load."""
    too_long_df = pairs.filter(is_invoice_number_too_long())
    error_text = "the invoice number is too long for the link table"
    return _build_entries(
        too_long_df,
        "invoice_link",
        LINK_KEY,
        "too_long",
        error_text,
        col("invoice_number"),
    )


def overlong_invoice_lists(
    patches: DataFrame, arrival_order: Sequence[str]
) -> DataFrame:
    """Build entries for archived invoice lists too long for the ticket table. ``patches`` must be pre-filtered."""
    error_text = "the invoice list is too long for the ticket table"
    key_columns = ["receipt_id", *arrival_order]
    return _build_entries(
        patches,
        "invoice_list",
        key_columns,
        "too_long",
        error_text,
        col("invoice_number"),
    )


def malformed_receipt_files(parsed_df: DataFrame) -> DataFrame:
    """Build entries for archived files that are not a JSON array of objects, with their raw body."""
    body = col("broken_body")
    malformed_df = parsed_df.filter(body.isNotNull())
    return _build_entries(
        malformed_df,
        "receipt_file",
        ["file_key"],
        "broken_file",
        MALFORMED_FILE_ERROR,
        body,
    )


def malformed_payloads(pages: DataFrame) -> DataFrame:
    """Build entries for non-array response payloads and non-object array elements, with their raw text."""
    not_array_error = "the member receipts is neither null nor an array"
    not_object_error = "the element is not a JSON object"
    is_response_level = col("item_pos").isNull()
    kind = when(is_response_level, "response").otherwise("response_element")
    reason = when(is_response_level, "malformed").otherwise("not_an_object")
    error_text = when(is_response_level, not_array_error).otherwise(not_object_error)
    return _build_entries(
        extract_rejected_elements(pages),
        kind,
        [*RESPONSE_KEY_COLUMNS, "item_pos"],
        reason,
        error_text,
        col("element"),
    )


def invalid_workbooks(parsed_df: DataFrame) -> DataFrame:
    """Build entries for workbooks that failed to load. Empty workbooks are not treated as failures."""
    invalid_df = parsed_df.filter(col("error_text").isNotNull())
    return _build_entries(
        invalid_df, "workbook", ["file_key"], col("outcome"), col("error_text")
    )


def missing_workbooks(file_keys: DataFrame) -> DataFrame:
    """Build entries for files that were referenced in a notification but not found."""
    return _build_entries(
        file_keys, "workbook", ["file_key"], "missing_file", MISSING_FILE_ERROR
    )


def invalid_messages(parsed_df: DataFrame) -> DataFrame:
    """Build entries for queue messages that cannot be processed, with their raw body."""
    invalid_df = parsed_df.filter(col("error_text").isNotNull())
    return _build_entries(
        invalid_df,
        "message",
        ["message_id"],
        col("outcome"),
        col("error_text"),
        col("body"),
    )


def failed_requests(failed_df: DataFrame) -> DataFrame:
    """Build entries for failed requests. ``content`` holds a fetch message that is ready to be requeued."""
    message = to_json(struct(*REQUEST_COLUMNS))
    return _build_entries(
        failed_df,
        "request",
        REQUEST_COLUMNS,
        "fetch_failed",
        col("error_text"),
        message,
    )


def _build_invalid_row_entries(
    validated_df: DataFrame,
    spec: TableSpec,
    kind: str,
    key_columns: Sequence[str],
    content: Column,
) -> DataFrame:
    error_messages = transform(
        rule_violations(spec),
        lambda violation: concat_ws(": ", violation.column_name, violation.rule),
    )
    return _build_entries(
        filter_invalid_rows(validated_df),
        kind,
        key_columns,
        "invalid_row",
        array_join(error_messages, ", "),
        content,
    )


def _build_entries(
    df: DataFrame,
    kind: Column | str,
    key_columns: Sequence[str],
    reason: Column | str,
    error_text: Column | str,
    content: Column | None = None,
) -> DataFrame:
    values = (
        kind,
        to_json(struct(*key_columns), JSON_TIMESTAMP_OPTIONS),
        reason,
        error_text,
        content,
    )
    return df.select(*(lit(value).cast(TEXT) for value in values)).toDF(
        *QUARANTINE.columns
    )
