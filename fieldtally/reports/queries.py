"""Entry points that build each report from the tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fieldtally.reports import (
    channels,
    legacy,
    manual_entry,
    scorecards,
    statuses,
    turnaround,
    volumes,
)
from fieldtally.reports.distinct_volumes import distinct_volumes
from fieldtally.reports.facts import invoice_facts, ticket_facts
from fieldtally.schemas import (
    ENTRY_COSTS,
    INVOICE_LINKS,
    INVOICE_LOG,
    INVOICES,
    RECEIPTS,
    TICKET_LOG,
    TICKETS,
)
from fieldtally.sinks.store import Store
from fieldtally.sources.tables import read_store_table, read_table, read_tables

AGING_DATE = datetime(2026, 3, 2, tzinfo=UTC)


def ticket_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket count, amount, lags and outcome rates per supplier, month and channel."""
    return scorecards.monthly_scorecard(_read_ticket_facts(spark, data_dir))


def ticket_quarterly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the monthly scorecard up to quarters."""
    return scorecards.quarterly_scorecard(ticket_monthly_scorecard(spark, data_dir))


def invoice_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice count and amount per supplier, month and channel."""
    return volumes.invoice_monthly(_read_invoice_facts(spark, data_dir))


def invoice_monthly_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice count and amount per supplier, month, channel and buyer."""
    return volumes.invoice_monthly_by_buyer(_read_invoice_facts(spark, data_dir))


def ticket_monthly_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket count and amount per supplier, month, channel and buyer."""
    return volumes.ticket_monthly_by_buyer(_read_ticket_facts(spark, data_dir))


def joined_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice and ticket totals per supplier, month and channel."""
    return volumes.joined_monthly(*_read_ticket_and_invoice_facts(spark, data_dir))


def joined_monthly_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined monthly report including measures for null keys, so totals reconcile with both tables."""
    return volumes.joined_monthly(
        *_read_ticket_and_invoice_facts(spark, data_dir), measure_null_keys=True
    )


def joined_monthly_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket and invoice totals per supplier and month, pivoted by channel."""
    return volumes.joined_monthly_wide(*_read_ticket_and_invoice_facts(spark, data_dir))


def joined_monthly_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice and ticket totals per supplier, month, channel and buyer."""
    return volumes.joined_monthly_by_buyer(
        *_read_ticket_and_invoice_facts(spark, data_dir)
    )


def joined_monthly_by_buyer_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket and invoice totals per supplier, month and buyer, pivoted by channel."""
    return volumes.joined_monthly_by_buyer_wide(
        *_read_ticket_and_invoice_facts(spark, data_dir)
    )


def manual_entry_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count manual tickets per supplier, quarter and creator."""
    return manual_entry.by_user(read_table(spark, data_dir, TICKETS))


def manual_entry_by_user_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count manual tickets per supplier, month and creator."""
    return manual_entry.by_user(read_table(spark, data_dir, TICKETS), "month")


def manual_entry_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and amount of manual tickets per supplier, half-year and buyer."""
    return manual_entry.by_buyer(_read_ticket_facts(spark, data_dir))


def manual_entry_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creator's rank and share of manual tickets per supplier and month."""
    return manual_entry.monthly_ranking(read_table(spark, data_dir, TICKETS))


def manual_entry_payroll_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate manual entry hours and payroll cost per supplier, using supplier-specific rates where available."""
    entry_costs = read_store_table(Store(spark, data_dir), ENTRY_COSTS)
    return manual_entry.payroll_cost(read_table(spark, data_dir, TICKETS), entry_costs)


def ticket_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, amount and share of each ticket status, per supplier and channel."""
    return statuses.ticket_statuses(read_table(spark, data_dir, TICKETS))


def invoice_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, amount and share of each invoice status, per supplier and channel."""
    return statuses.invoice_statuses(read_table(spark, data_dir, INVOICES))


def invoice_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean duration in hours of each invoice status transition, per buyer."""
    return statuses.invoice_transitions(read_table(spark, data_dir, INVOICE_LOG))


def dispute_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dispute counts and mean hours to resolution, per buyer, channel and outcome."""
    return statuses.dispute_resolutions(read_table(spark, data_dir, RECEIPTS))


def channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the automated share of tickets and invoices, per supplier and per buyer."""
    return channels.channel_share(*read_tables(spark, data_dir, TICKETS, INVOICES))


def channel_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supplier's manual and automated tickets on dispute rate, cancellation rate and approval lag."""
    return channels.channel_advantage(read_table(spark, data_dir, TICKETS))


def ticket_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean service-to-submission and submission-to-approval days, per supplier and channel."""
    return turnaround.ticket_turnaround(read_table(spark, data_dir, TICKETS))


def invoice_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean days from invoice date to the current status, per supplier, channel and status."""
    return turnaround.invoice_turnaround(read_table(spark, data_dir, INVOICES))


def approval_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 approval lag in hours, per buyer and channel."""
    return turnaround.approval_lag_percentiles(read_table(spark, data_dir, TICKETS))


def service_to_invoice_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean days until approved tickets are first invoiced, per supplier and channel."""
    return turnaround.service_to_invoice_cycle(
        *read_tables(spark, data_dir, TICKETS, INVOICE_LINKS, INVOICES)
    )


def uninvoiced_ticket_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = AGING_DATE
) -> DataFrame:
    """Aggregate approved, uninvoiced tickets by supplier, buyer and age band."""
    return turnaround.uninvoiced_aging(
        *read_tables(spark, data_dir, TICKETS, INVOICE_LINKS), as_of
    )


def distinct_volume_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of ticket numbers, invoice numbers and creators per buyer, monthly and overall."""
    return distinct_volumes(*read_tables(spark, data_dir, TICKETS, INVOICE_LINKS))


def legacy_latest_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ingested record for each ticket number in the ticket log."""
    return legacy.get_latest_tickets(read_table(spark, data_dir, TICKET_LOG))


def legacy_latest_invoice_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ingested record for each invoice number and status in the invoice log."""
    return legacy.get_latest_invoice_statuses(read_table(spark, data_dir, INVOICE_LOG))


def legacy_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name for each supplier ID in the ticket log."""
    return legacy.get_party_names(legacy_latest_tickets(spark, data_dir), "supplier")


def legacy_buyer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name for each buyer ID in the ticket log."""
    return legacy.get_party_names(legacy_latest_tickets(spark, data_dir), "buyer")


def legacy_invoice_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name for each supplier ID in the invoice log."""
    return legacy.get_party_names(
        legacy_latest_invoice_statuses(spark, data_dir), "supplier"
    )


def legacy_supplier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the deduplicated ticket log by supplier ID and channel."""
    return legacy.ticket_report(legacy_latest_tickets(spark, data_dir), ["supplier"])


def legacy_buyer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the deduplicated ticket log by buyer ID and channel."""
    return legacy.ticket_report(legacy_latest_tickets(spark, data_dir), ["buyer"])


def legacy_supplier_buyer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the deduplicated ticket log by supplier ID, buyer ID and channel."""
    return legacy.ticket_report(
        legacy_latest_tickets(spark, data_dir), ["supplier", "buyer"]
    )


def legacy_supplier_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the deduplicated ticket log by supplier ID, channel and first submission month."""
    return legacy.ticket_report(
        legacy_latest_tickets(spark, data_dir), ["supplier"], monthly=True
    )


def legacy_buyer_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the deduplicated ticket log by buyer ID, channel and first submission month."""
    return legacy.ticket_report(
        legacy_latest_tickets(spark, data_dir), ["buyer"], monthly=True
    )


def legacy_invoice_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the deduplicated invoice log by supplier name, channel and status month."""
    return legacy.invoice_monthly(legacy_latest_invoice_statuses(spark, data_dir))


def legacy_invoice_monthly_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the deduplicated invoice log by supplier ID, channel and status month."""
    return legacy.invoice_monthly_by_id(legacy_latest_invoice_statuses(spark, data_dir))


def _read_ticket_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticket_facts(read_table(spark, data_dir, TICKETS))


def _read_invoice_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoice_facts(read_table(spark, data_dir, INVOICES))


def _read_ticket_and_invoice_facts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_ticket_facts(spark, data_dir), _read_invoice_facts(spark, data_dir)
