"""Legacy reports built on the append-only logs.

These are kept to reproduce historical figures and intentionally differ from the current reports: they
identify tickets and invoices by number alone, count API submissions as automated, and report unweighted
means that include negative lags. Each takes the deduplicated log as ``latest_records``, so that several
reports can share one deduplication.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from fieldtally.functions.channels import (
    AUTOMATED_LOG_INVOICE_CHANNELS,
    AUTOMATED_LOG_TICKET_CHANNELS,
    classify_channel,
)
from fieldtally.functions.numbers import sum_money
from fieldtally.functions.times import elapsed_days, month_start, utc_midnight
from fieldtally.operators.upsert import get_latest_per_key

# Invoice statuses excluded from the reports, and statuses that count as a submission.
EXCLUDED_STATUSES = ("Cancelled", "Disputed")
SUBMISSION_STATUSES = ("Submitted", "Saved", "Re-Submitted")

_LOAD_ORDER = ("ingested_at", "log_id")
_CHANNEL = "submission_source_group"


def get_latest_tickets(ticket_log: DataFrame) -> DataFrame:
    """Return the most recently ingested record for each ticket number."""
    return get_latest_per_key(ticket_log, ["ticket_number"], _LOAD_ORDER).withColumn(
        "rn", lit(1)
    )


def get_latest_invoice_statuses(invoice_log: DataFrame) -> DataFrame:
    """Return the most recently ingested record for each invoice number and status."""
    return get_latest_per_key(
        invoice_log, ["invoice_number", "status"], _LOAD_ORDER
    ).withColumn("rn", lit(1))


def get_party_names(latest_records: DataFrame, role: str) -> DataFrame:
    """Return the lexicographically smallest name for each supplier or buyer ID as its display name."""
    return latest_records.groupBy(f"{role}_duns").agg(F.min(role).alias(role))


def ticket_report(
    latest_records: DataFrame, roles: Sequence[str], *, monthly: bool = False
) -> DataFrame:
    """Return count, amount and mean lags per party in ``roles`` and channel, optionally by first submission month."""
    channel = classify_channel(
        col("submission_source"), AUTOMATED_LOG_TICKET_CHANNELS
    ).alias(_CHANNEL)
    period_keys = (
        [_month("submitted_timestamp").alias("activity_month")] if monthly else []
    )
    report = latest_records.groupBy(
        *(f"{role}_duns" for role in roles), channel, *period_keys
    ).agg(
        count("*").alias("ticket_count"),
        sum_money("total_amount").alias("total_amount"),
        avg(elapsed_days("last_submitted_timestamp", "approved_timestamp")).alias(
            "avg_approval_days"
        ),
        avg(elapsed_days("service_date_to", "submitted_timestamp")).alias(
            "avg_submission_lag_days"
        ),
        *(F.min(role).alias(role) for role in roles),
    )
    return report.withColumns({role: _display_name(role) for role in roles})


def invoice_monthly(latest_records: DataFrame) -> DataFrame:
    """Return count, amount and mean lags per supplier name, channel and status month. Each status counts once."""
    return _aggregate_invoices(latest_records, "supplier").filter(
        col("invoice_count") > 0
    )


def invoice_monthly_by_id(latest_records: DataFrame) -> DataFrame:
    """Return ``invoice_monthly`` per supplier ID. Display names may come from rows with excluded statuses."""
    report = _aggregate_invoices(
        latest_records, "supplier_duns", F.min("supplier").alias("supplier")
    )
    return report.withColumn("supplier", _display_name("supplier")).filter(
        col("invoice_count") > 0
    )


def is_active_invoice() -> Column:
    """Return a predicate that is true when the status is null or not in ``EXCLUDED_STATUSES``."""
    return col("status").isNull() | ~col("status").isin(*EXCLUDED_STATUSES)


def _aggregate_invoices(
    latest_records: DataFrame, party_col: str, *extra_aggs: Column
) -> DataFrame:
    def mean_lag(*statuses: str) -> Column:
        is_included = col("status").isNull() | col("status").isin(*statuses)
        return avg(when(is_included, elapsed_days("invoice_date", "status_date")))

    channel = classify_channel(
        col("submission_type"), AUTOMATED_LOG_INVOICE_CHANNELS
    ).alias(_CHANNEL)
    return latest_records.groupBy(
        party_col, channel, _month("status_date").alias("invoice_month")
    ).agg(
        count_if(is_active_invoice()).alias("invoice_count"),
        sum_money(when(is_active_invoice(), col("amount"))).alias("total_amount"),
        mean_lag("Approved").alias("avg_approval_days"),
        mean_lag(*SUBMISSION_STATUSES).alias("avg_submission_lag_days"),
        *extra_aggs,
    )


def _display_name(role: str) -> Column:
    """Return the smallest name across an ID's report rows, which avoids deduplicating the log a second time."""
    party_id = col(f"{role}_duns")
    return when(party_id.isNotNull(), F.min(role).over(Window.partitionBy(party_id)))


def _month(timestamp_col: str) -> Column:
    return utc_midnight(month_start(timestamp_col))
