"""Suites of reports published together, keyed by the names that SQL clients and dashboards use."""

from pyspark.sql import DataFrame

from fieldtally.reports import legacy, manual_entry, scorecards, volumes

MONTHLY_SCORECARD = "ticket_monthly_scorecard"
DASHBOARD_REPORT = "joined_monthly_wide"


def build_current_reports(
    tickets: DataFrame, ticket_facts: DataFrame, invoice_facts: DataFrame
) -> dict[str, DataFrame]:
    """Build the nine reports on the stored tables. All but one use only the facts, which may be pre-aggregated."""
    monthly = scorecards.monthly_scorecard(ticket_facts)
    return {
        MONTHLY_SCORECARD: monthly,
        "ticket_quarterly_scorecard": scorecards.quarterly_scorecard(monthly),
        "manual_entry_by_user": manual_entry.by_user(tickets),
        "manual_entry_by_buyer": manual_entry.by_buyer(ticket_facts),
        "invoice_monthly": volumes.invoice_monthly(invoice_facts),
        "joined_monthly": volumes.joined_monthly(ticket_facts, invoice_facts),
        DASHBOARD_REPORT: volumes.joined_monthly_wide(ticket_facts, invoice_facts),
        "joined_monthly_by_buyer": volumes.joined_monthly_by_buyer(
            ticket_facts, invoice_facts
        ),
        "joined_monthly_by_buyer_wide": volumes.joined_monthly_by_buyer_wide(
            ticket_facts, invoice_facts
        ),
    }


def build_legacy_reports(
    latest_tickets: DataFrame, latest_statuses: DataFrame
) -> dict[str, DataFrame]:
    """Build the seven legacy reports and their three name lookup tables from the deduplicated logs."""
    return {
        "legacy_supplier_report": legacy.ticket_report(latest_tickets, ["supplier"]),
        "legacy_buyer_report": legacy.ticket_report(latest_tickets, ["buyer"]),
        "legacy_supplier_buyer_report": legacy.ticket_report(
            latest_tickets, ["supplier", "buyer"]
        ),
        "legacy_supplier_monthly": legacy.ticket_report(
            latest_tickets, ["supplier"], monthly=True
        ),
        "legacy_buyer_monthly": legacy.ticket_report(
            latest_tickets, ["buyer"], monthly=True
        ),
        "legacy_invoice_monthly": legacy.invoice_monthly(latest_statuses),
        "legacy_invoice_monthly_by_id": legacy.invoice_monthly_by_id(latest_statuses),
        "legacy_supplier_names": legacy.get_party_names(latest_tickets, "supplier"),
        "legacy_buyer_names": legacy.get_party_names(latest_tickets, "buyer"),
        "legacy_invoice_supplier_names": legacy.get_party_names(
            latest_statuses, "supplier"
        ),
    }
