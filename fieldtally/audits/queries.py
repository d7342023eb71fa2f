"""Query entry points that run each audit on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.audits import (
    billing,
    coverage,
    duplicates,
    integrity,
    ledgers,
    parties,
    unparsed,
)
from fieldtally.schemas import (
    INVOICE_LINKS,
    INVOICE_WORKBOOKS,
    INVOICES,
    LEDGER_INVOICES,
    LEDGER_TICKETS,
    PARTIES,
    QUEUE_MESSAGES,
    RECEIPTS,
    TICKETS,
)
from fieldtally.sources.tables import read_table, read_tables


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticket and invoice numbers in the store and the external ledgers, per supplier and buyer."""
    tables = read_tables(
        spark, data_dir, TICKETS, INVOICE_LINKS, LEDGER_TICKETS, LEDGER_INVOICES
    )
    return ledgers.reconcile(*tables)


def flipped_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ledger invoices referenced by tickets' invoice lists, per supplier and buyer."""
    return ledgers.flipped_counts(
        *read_tables(spark, data_dir, TICKETS, LEDGER_INVOICES)
    )


def ledger_ticket_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find automated tickets that differ between the store and the ticket ledger."""
    return ledgers.find_ticket_exceptions(
        *read_tables(spark, data_dir, TICKETS, LEDGER_TICKETS)
    )


def ledger_invoice_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that appear only in the store's links or only in the invoice ledger."""
    return ledgers.find_invoice_exceptions(
        *read_tables(spark, data_dir, TICKETS, INVOICE_LINKS, LEDGER_INVOICES)
    )


def ticket_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tickets with a duplicate ticket number, in creation order."""
    return duplicates.find_resubmissions(read_table(spark, data_dir, TICKETS))


def numbered_ticket_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resubmissions, excluding tickets with a null ticket number."""
    return duplicates.find_resubmissions(
        read_table(spark, data_dir, TICKETS), include_unnumbered=False
    )


def ticket_true_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tickets whose number occurs more than once with the same creation timestamp."""
    return duplicates.find_true_duplicates(read_table(spark, data_dir, TICKETS))


def ticket_resubmission_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickets that reuse a number."""
    return duplicates.resubmission_count(read_table(spark, data_dir, TICKETS))


def invoice_link_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redundant link rows and pairs that occur exactly once."""
    return duplicates.count_duplicate_links(read_table(spark, data_dir, INVOICE_LINKS))


def invoice_link_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that are missing or stale relative to the tickets' current invoice lists."""
    return integrity.find_link_drift(
        *read_tables(spark, data_dir, TICKETS, INVOICE_LINKS)
    )


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each uniqueness, foreign-key and allowed-value constraint."""
    return integrity.audit_integrity(
        *read_tables(spark, data_dir, TICKETS, INVOICES, INVOICE_LINKS, PARTIES)
    )


def fetch_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges for which a supplier's tickets were never requested."""
    return coverage.find_coverage_gaps(read_table(spark, data_dir, QUEUE_MESSAGES))


def upload_notification_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbooks with no upload notification, and notifications with no workbook."""
    return coverage.find_upload_gaps(
        *read_tables(spark, data_dir, QUEUE_MESSAGES, INVOICE_WORKBOOKS)
    )


def billing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ticket and invoice totals per cluster of linked tickets and invoices."""
    return billing.aggregate_billing_clusters(
        *read_tables(spark, data_dir, TICKETS, INVOICE_LINKS, INVOICES)
    )


def party_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company ids that name-based matching cannot distinguish."""
    return parties.resolve_identity_groups(
        *read_tables(spark, data_dir, PARTIES, TICKETS)
    )


def party_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matching company for each unmatched invoice party name."""
    return parties.suggest_party_names(*read_tables(spark, data_dir, INVOICES, PARTIES))
