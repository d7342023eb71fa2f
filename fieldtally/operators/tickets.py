"""Transform the ticket service's nested receipts into flat, typed ticket rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    min_by,
    posexplode_outer,
    struct,
    to_json,
    when,
)

from fieldtally.functions.actions import cancelled_at, creation_action, last_disputed_at
from fieldtally.functions.channels import AUTOMATED_TICKET_CHANNELS, classify_channel
from fieldtally.functions.parsing import parse_money, parse_time
from fieldtally.operators.constraints import accepted, validate_rows
from fieldtally.operators.skew import add_group_row_numbers
from fieldtally.schemas import RECEIPT_ARRIVAL_ORDER, TICKETS, TIME

# Maps ticket columns to their source fields in the receipt.
RECEIPT_FIELDS = {
    "receipt_id": "itemID",
    "ticket_number": "receiptNumber",
    "supplier": "supplierParty.name",
    "buyer": "buyerParty.name",
    "buyer_duns": "buyerParty.partyDUNS",
    "ticket_status": "status",
    "last_action_timestamp": "lastActionDatetime",
    "submitted_timestamp": "submittedDatetime",
    "last_submitted_timestamp": "lastSubmittedDatetime",
    "approved_timestamp": "approvedDatetime",
    "service_date_from": "serviceDateFrom",
    "service_date_to": "serviceDateTo",
    "total_amount": "totalAmount",
    "receipt_type": "receiptType",
    "currency": "currencyCode",
    "invoiced_status": "invoicedStatus",
    "invoice_number": "invoiceNumber",
    "submission_source": "submissionSource",
    "afe": "afe.number",
    "cost_center": "costCenter.number",
    "major": "major.code",
    "minor": "minor.code",
    "gl": "glCoding",
}

# Ticket columns derived from the action history.
MILESTONES = (
    "ticket_created_timestamp",
    "ticket_created_action",
    "ticket_created_name",
    "ticket_created_email",
    "cancelled_timestamp",
    "last_disputed_timestamp",
)


def flatten_receipts(receipts: DataFrame) -> DataFrame:
    """Add the typed ticket columns to a DataFrame with ``supplier_duns``, ``fetched_at`` and ``receipt``.

    The channel is not normalized. The supplier id comes from the request, not from the receipt.
    """
    actions = col("receipt.actions")
    milestones = {
        "_creation": creation_action(actions),
        "cancelled_timestamp": cancelled_at(actions),
        "last_disputed_timestamp": last_disputed_at(actions),
    }
    flattened = receipts.withColumns(milestones).selectExpr(
        "*",
        *(f"receipt.{field} AS {name}" for name, field in RECEIPT_FIELDS.items()),
        "get(receipt.links, 0).href AS href",
        "_creation.actionDatetime AS ticket_created_timestamp",
        "_creation.action AS ticket_created_action",
        "_creation.actionByUserFullName AS ticket_created_name",
        "_creation.actionByUserEmailAddress AS ticket_created_email",
    )
    timestamp_columns = [
        name for name in (*RECEIPT_FIELDS, *MILESTONES) if TICKETS.columns[name] == TIME
    ]
    return flattened.drop("_creation").withColumns(
        {
            **{name: parse_time(name) for name in timestamp_columns},
            "total_amount": parse_money("total_amount"),
            "ingested_at": col("fetched_at"),
        }
    )


def normalize_tickets(receipts: DataFrame) -> DataFrame:
    """Apply ``flatten_receipts`` and map the channel to the two reporting labels. No rows are dropped."""
    channel = classify_channel(col("submission_source"), AUTOMATED_TICKET_CHANNELS)
    return flatten_receipts(receipts).withColumn("submission_source", channel)


def validate_receipts(receipts: DataFrame) -> DataFrame:
    """Normalize and validate receipts. Only invalid rows keep the raw receipt, as JSON in ``content``."""
    validated_df = validate_rows(normalize_tickets(receipts), TICKETS)
    content = when(~col("is_valid"), to_json("receipt"))
    return validated_df.withColumn("content", content).drop("receipt")


def explode_links(receipts: DataFrame) -> DataFrame:
    """Return one row per receipt link. A receipt without links yields one row with a null position."""
    return receipts.select(
        "supplier_duns",
        "fetched_at",
        "item_pos",
        col("receipt.itemID").alias("receipt_id"),
        posexplode_outer("receipt.links.href").alias("link_pos", "href"),
    )


def extract_invoice_list_patches(
    receipts: DataFrame, arrival_order: Sequence[str]
) -> DataFrame:
    """Extract each receipt's invoice list, dropping rows with a null list or receipt id."""
    return receipts.select(
        *arrival_order,
        col("receipt.itemID").alias("receipt_id"),
        col("receipt.invoiceNumber").alias("invoice_number"),
    ).dropna(subset=["receipt_id", "invoice_number"])


def is_invoice_list_too_long() -> Column:
    return length("invoice_number") > TICKETS.widths["invoice_number"]


def get_latest_invoice_lists(
    receipts: DataFrame, arrival_order: Sequence[str]
) -> DataFrame:
    """Return each ticket's latest invoice list patch that is within the column's maximum length."""
    valid_patches = extract_invoice_list_patches(receipts, arrival_order).filter(
        ~is_invoice_list_too_long()
    )
    latest = valid_patches.groupBy("receipt_id").agg(
        F.max(struct(*arrival_order, "invoice_number")).alias("patch")
    )
    return latest.select("receipt_id", "patch.*")


def patch_invoice_lists(
    tickets: DataFrame, patches: DataFrame, run_time: datetime
) -> DataFrame:
    """Apply ``patches`` (one row per ticket) and return only the stored tickets whose invoice list changed.

    Patches backfill a column that earlier loads left incomplete, so there is no version check.
    """
    return (
        tickets.join(
            patches.select("receipt_id", col("invoice_number").alias("_patch")),
            "receipt_id",
        )
        .filter(~col("_patch").eqNullSafe(col("invoice_number")))
        .withColumns({"invoice_number": col("_patch"), "last_updated": lit(run_time)})
        .drop("_patch")
    )


def build_version_history(tickets: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return every known version of each ticket with its validity interval (SCD Type 2).

    For rows with the same version timestamp, the stored row takes precedence, then the earliest arrival.
    """
    value_columns = ["ticket_status", "total_amount", "invoice_number"]
    columns = [
        "receipt_id",
        col("last_action_timestamp").alias("valid_from"),
        *value_columns,
    ]
    incoming = accepted(validate_receipts(receipts)).select(
        *columns, *RECEIPT_ARRIVAL_ORDER
    )
    # Stored rows get null arrival columns, so they sort before all incoming rows.
    versions = (
        incoming.unionByName(tickets.select(*columns), allowMissingColumns=True)
        .groupBy("receipt_id", "valid_from")
        .agg(
            min_by(struct(*value_columns), struct(*RECEIPT_ARRIVAL_ORDER)).alias(
                "winner"
            )
        )
    )
    numbered = add_group_row_numbers(
        versions,
        ["receipt_id"],
        ["valid_from"],
        following=["valid_from"],
        sized_by=receipts.select(col("receipt.itemID").alias("receipt_id")),
    )
    return numbered.select(
        "receipt_id",
        "valid_from",
        col("next_valid_from").alias("valid_to"),
        col("position").cast("int").alias("version_no"),
        "winner.*",
    )
