"""Ticket and invoice status distributions, status transitions and dispute resolutions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    posexplode,
    row_number,
    when,
)

from fieldtally.functions.numbers import sum_money, percent
from fieldtally.functions.parsing import parse_time
from fieldtally.functions.times import fractional_hours
from fieldtally.operators.skew import add_group_row_numbers
from fieldtally.operators.tickets import normalize_tickets
from fieldtally.schemas import INVOICES, RECEIPT_ARRIVAL_ORDER

RESOLVING_ACTIONS = ("SUBMIT", "APPROVE", "CANCEL")


def ticket_statuses(tickets: DataFrame) -> DataFrame:
    """Return the count, amount and share of each ticket status, per supplier and channel."""
    return _status_distribution(
        tickets,
        "ticket",
        ["supplier", "submission_source"],
        "ticket_status",
        "total_amount",
    )


def invoice_statuses(invoices: DataFrame) -> DataFrame:
    """Return the count, amount and share of each invoice status, per supplier and channel."""
    return _status_distribution(
        invoices, "invoice", ["supplier", "submission_type"], "status", "amount"
    )


def invoice_transitions(invoice_log: DataFrame) -> DataFrame:
    """Return the count and mean duration in hours of each invoice status transition, per buyer."""
    event_keys = [*INVOICES.key, "status", "status_date"]
    valid_records = invoice_log.dropna(subset=event_keys)
    events = valid_records.groupBy(*event_keys).agg(
        F.min("log_id").alias("first_log_id")
    )
    transitions = add_group_row_numbers(
        events,
        INVOICES.key,
        ["status_date", "first_log_id"],
        ["status", "status_date"],
        sized_by=valid_records,
    )
    return (
        transitions.filter(col("next_status").isNotNull())
        .groupBy(
            "buyer",
            col("status").alias("from_status"),
            col("next_status").alias("to_status"),
        )
        .agg(
            count("*").alias("transition_count"),
            avg(fractional_hours("status_date", "next_status_date")).alias("avg_hours"),
        )
    )


def dispute_resolutions(receipts: DataFrame) -> DataFrame:
    """Summarize dispute outcomes and mean hours to resolution from each ticket's latest action history."""
    latest_first = Window.partitionBy("receipt_id").orderBy(
        desc("last_action_timestamp"), *RECEIPT_ARRIVAL_ORDER
    )
    disputed_tickets = (
        normalize_tickets(receipts)
        .dropna(subset=["receipt_id", "last_action_timestamp"])
        .withColumn("actions", col("receipt.actions"))
        .withColumn("rank", row_number().over(latest_first))
        .filter((col("rank") == 1) & array_contains("actions.action", "DISPUTE"))
    )
    actions = disputed_tickets.select(
        "receipt_id",
        "buyer",
        "submission_source",
        posexplode("actions").alias("position", "entry"),
    ).filter(col("entry.actionSequence").isNotNull())

    # Each window partition holds only one receipt's actions. Reverse order finds every resolution in one pass.
    reverse_window = Window.partitionBy("receipt_id").orderBy(
        desc("entry.actionSequence"), desc("position")
    )
    resolving_action = when(col("entry.action").isin(*RESOLVING_ACTIONS), col("entry"))
    disputes = actions.withColumn(
        "ending", last(resolving_action, ignorenulls=True).over(reverse_window)
    ).filter(col("entry.action") == "DISPUTE")
    resolution = coalesce("ending.action", lit("OPEN")).alias("resolution")
    opened_at = parse_time("entry.actionDatetime")
    resolved_at = parse_time("ending.actionDatetime")
    return disputes.groupBy("buyer", "submission_source", resolution).agg(
        count("*").alias("dispute_count"),
        avg(fractional_hours(opened_at, resolved_at)).alias("avg_hours"),
    )


def _status_distribution(
    df: DataFrame, prefix: str, keys: Sequence[str], status_col: str, amount_col: str
) -> DataFrame:
    count_col = f"{prefix}_count"
    totals = df.groupBy(*keys, status_col).agg(
        count("*").alias(count_col), sum_money(amount_col).alias(f"{prefix}_amount")
    )
    # The window runs after aggregation, so each partition holds only one row per status.
    return totals.withColumn(
        "share_pct",
        percent(col(count_col), F.sum(count_col).over(Window.partitionBy(*keys))),
    )
