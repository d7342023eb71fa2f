"""Expose reports to SQL clients and dashboards as published tables or as views computed on demand."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, lit, when, zeroifnull

from fieldtally.functions.numbers import sum_money
from fieldtally.plans.invoice_load import load_workbooks
from fieldtally.plans.ticket_load import load_receipts
from fieldtally.reports import legacy, scorecards, volumes
from fieldtally.reports.facts import aggregate_facts, invoice_facts, ticket_facts
from fieldtally.reports.suites import (
    DASHBOARD_REPORT,
    MONTHLY_SCORECARD,
    build_current_reports,
    build_legacy_reports,
)
from fieldtally.schemas import INVOICE_LOG, LEDGERS, LOGS, MONEY_TOTAL, TICKET_LOG
from fieldtally.scratch import stage, staged
from fieldtally.sinks import quarantine
from fieldtally.sinks.store import STORED_TABLES, Store
from fieldtally.sinks.views import publish, register_view, get_report_table
from fieldtally.sources.tables import read_store_table
from fieldtally.steps import run_concurrently


def refresh_reports(store: Store, database: str | None = None) -> DataFrame:
    """Publish the nine current reports and return control totals for the published tables.

    Each source table is pre-aggregated once, and eight of the reports are derived from those small summaries.
    """
    tickets = store.tickets.read()
    with (
        staged(aggregate_facts(ticket_facts(tickets))) as ticket_summary,
        staged(
            aggregate_facts(invoice_facts(store.invoices.read()))
        ) as invoice_summary,
    ):
        published = _publish_all(
            store,
            build_current_reports(tickets, ticket_summary, invoice_summary),
            database,
        )
    return compute_control_totals(
        published,
        ticket_amount=("ticket_amount", "ot_amount"),
        invoice_amount=("invoice_amount", "oi_amount"),
    )


def refresh_legacy_reports(store: Store, database: str | None = None) -> DataFrame:
    """Publish the legacy reports, deduplicating each log only once, and return their control totals."""
    with (
        staged(
            legacy.get_latest_tickets(read_store_table(store, TICKET_LOG))
        ) as tickets,
        staged(
            legacy.get_latest_invoice_statuses(read_store_table(store, INVOICE_LOG))
        ) as statuses,
    ):
        published = _publish_all(
            store, build_legacy_reports(tickets, statuses), database
        )
    return compute_control_totals(published, total_amount=("total_amount",))


def register_live_views(store: Store) -> list[str]:
    """Register the store's tables and all reports as temporary views in this session, and return their names.

    Nothing is computed or written until a view is queried. The views reflect the tables at registration time.
    """
    tables = {
        spec.name: read_store_table(store, spec)
        for spec in (*STORED_TABLES, *LOGS, *LEDGERS)
    }
    tickets = tables["tickets"]
    invoices = tables["invoices"]
    latest_tickets = legacy.get_latest_tickets(tables["ticket_log"])
    latest_statuses = legacy.get_latest_invoice_statuses(tables["invoice_log"])
    views = {
        **tables,
        "quarantine": quarantine.read(store),
        **build_current_reports(
            tickets, ticket_facts(tickets), invoice_facts(invoices)
        ),
        "legacy_latest_tickets": latest_tickets,
        "legacy_latest_invoice_statuses": latest_statuses,
        **build_legacy_reports(latest_tickets, latest_statuses),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return list(views)


def compute_control_totals(
    reports: Mapping[str, DataFrame], **prefixes_by_total: tuple[str, ...]
) -> DataFrame:
    """Return each report's ``row_count`` and, per keyword argument, the sum of all columns with its prefixes."""
    report_totals = [
        report.select(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            *(
                _grand_total(report, prefixes).alias(total_name)
                for total_name, prefixes in prefixes_by_total.items()
            ),
        )
        for name, report in reports.items()
    ]
    return reduce(DataFrame.union, report_totals)


def publish_scorecard(store: Store, database: str | None = None) -> DataFrame:
    """Publish only the monthly scorecard, as a full refresh from all tickets."""
    return publish(store, MONTHLY_SCORECARD, _build_full_scorecard(store), database)


def update_scorecard(
    store: Store, changed_tickets: DataFrame, database: str | None = None
) -> DataFrame:
    """Incrementally refresh the published monthly scorecard for ``changed_tickets`` and return the changed rows.

    Only those tickets' creation months are read. The number of distinct months is bounded, so collecting them is safe.
    """
    table = get_report_table(
        store, MONTHLY_SCORECARD, _build_full_scorecard(store), scorecards.MONTHLY_KEY
    )
    if table.version == 0:
        raise ValueError(f"{store.root} has no published scorecard to update.")
    months = [
        month
        for (month,) in ticket_facts(changed_tickets)
        .select("month")
        .distinct()
        .collect()
    ]
    changes = stage(
        scorecards.scorecard_changes(table.read(), store.tickets.read_months(months))
    )
    table.upsert(changes)
    register_view(table, database)
    return changes


def load_and_publish(
    store: Store,
    receipts: DataFrame,
    workbooks: DataFrame,
    run_time: datetime,
    database: str | None = None,
) -> DataFrame:
    """Run both loads and publish the dashboard report. Tickets load first because they supply the party ids."""
    load_receipts(store, receipts, run_time)
    load_workbooks(store, workbooks, run_time)
    facts = ticket_facts(store.tickets.read()), invoice_facts(store.invoices.read())
    return publish(
        store, DASHBOARD_REPORT, volumes.joined_monthly_wide(*facts), database
    )


def _publish_all(
    store: Store, reports: Mapping[str, DataFrame], database: str | None
) -> dict[str, DataFrame]:
    steps = [
        partial(publish, store, name, report, database)
        for name, report in reports.items()
    ]
    return dict(zip(reports, run_concurrently(store.spark, *steps)))


def _build_full_scorecard(store: Store) -> DataFrame:
    return scorecards.monthly_scorecard(ticket_facts(store.tickets.read()))


def _grand_total(report: DataFrame, prefixes: tuple[str, ...]) -> Column:
    """Sum all columns matching ``prefixes`` across all rows, returning null if there are no non-null values."""
    totals = [sum_money(name) for name in report.columns if name.startswith(prefixes)]
    if not totals:
        return lit(None).cast(MONEY_TOTAL)
    return when(coalesce(*totals).isNotNull(), sum(map(zeroifnull, totals))).cast(
        MONEY_TOTAL
    )
