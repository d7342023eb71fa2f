"""Test reports and audits against hand-computed results, and check sort order and publishing."""

from datetime import date
from decimal import Decimal

import pytest

from fieldtally import catalog
from fieldtally.audits import duplicates, ledgers
from fieldtally.plans import reporting
from fieldtally.reports import manual_entry, scorecards, volumes
from fieldtally.reports.facts import invoice_facts, ticket_facts
from fieldtally.schemas import ENTRY_COSTS, INVOICES, LEDGER_INVOICES, TICKETS
from fieldtally.sinks.store import Store
from tests.builders import make_dataframe, invoice, ticket
from tests.compare import assert_same_rows, nulls_first, collect_records, values

QUERIES = catalog.discover_queries()

SORT_KEYS = {
    "ticket_monthly_scorecard": ("supplier", "month", "submission_source"),
    "invoice_monthly": ("supplier", "month", "submission_type"),
    "joined_monthly": ("supplier", "month", "submission_type"),
    "joined_monthly_wide": ("supplier", "month"),
    "joined_monthly_by_buyer_wide": ("supplier", "month", "buyer"),
    "manual_entry_by_user": ("supplier", "quarter", "-cn"),
    "manual_entry_by_buyer": ("supplier", "semiannual", "-ticket_count"),
    "flipped_counts": ("supplier", "buyer"),
    "ticket_resubmissions": ("ticket_number", "created_order"),
    "ticket_true_duplicates": ("ticket_number",),
}


@pytest.fixture
def quarter_of_tickets(spark):
    columns = (
        "ticket_created_timestamp",
        "service_date_to",
        "approved_timestamp",
        "ticket_status",
        "total_amount",
    )
    rows = {
        "R1": (
            "2025-01-10T08:00",
            "2025-01-07T09:00",
            "2025-01-12T09:00",
            "APPROVED",
            "100.00",
        ),
        "R2": ("2025-01-20", "2025-01-15", "2025-01-25", "APPROVED", "50.50"),
        "R3": ("2025-01-31T23:00", "2025-02-01", None, "CANCELLED", None),
        "R4": ("2025-02-03", None, None, "SUBMITTED", "10.00"),
    }
    tickets = [
        ticket(receipt_id, **dict(zip(columns, row)))
        for receipt_id, row in rows.items()
    ]
    tickets[1]["last_disputed_timestamp"] = "2025-01-21"
    return make_dataframe(spark, TICKETS, tickets)


def test_monthly_and_quarterly_scorecards(quarter_of_tickets):
    monthly = scorecards.monthly_scorecard(ticket_facts(quarter_of_tickets))
    assert values(monthly.drop("supplier", "submission_source")) == [
        (date(2025, 1, 1), 3, Decimal("150.50"), 3.5, 7.5, *(1, 33.3) * 3),
        (date(2025, 2, 1), 1, Decimal("10.00"), None, None, *(0, 0.0) * 3),
    ]
    assert values(
        scorecards.quarterly_scorecard(monthly).drop("supplier", "submission_source")
    ) == [(date(2025, 1, 1), 4, Decimal("160.50"), 2.6, 5.6, *(1, 25.0) * 3)]


def test_null_join_key_yields_one_row_with_null_measures_by_default(spark):
    invoices = make_dataframe(spark, INVOICES, [invoice("1", submission_type="AUTO")])
    facts = ticket_facts(make_dataframe(spark, TICKETS, [ticket("R1")])), invoice_facts(
        invoices
    )
    assert values(
        volumes.joined_monthly(*facts), "month", "invoice_count", "ticket_count"
    ) == [(None, None, None)]
    null_safe_result = volumes.joined_monthly(*facts, measure_null_keys=True)
    assert values(null_safe_result, "month", "invoice_count", "ticket_count") == [
        (None, 1, 1)
    ]


def test_payroll_cost_uses_defaults_and_supplier_overrides(spark):
    manual = {"submission_source": "WEB"}
    tickets = [
        ticket("R1", **manual, ticket_created_timestamp="2025-01-31"),
        ticket(
            "R2",
            **manual,
            ticket_created_timestamp="2025-03-01",
            last_disputed_timestamp="2025-03-02",
        ),
        ticket("R3"),
    ]
    effort = manual_entry.EntryEffort(
        minutes_per_ticket=15, minutes_per_correction=30, hourly_cost=Decimal("20.00")
    )
    tickets.append(
        ticket(
            "R4",
            **manual,
            supplier="Bolt",
            supplier_duns="008",
            last_disputed_timestamp="2025-03-02",
        )
    )
    supplier_override = {
        "supplier_duns": "008",
        "ticket_minutes": 6,
        "hourly_cost": "50",
    }
    costs = make_dataframe(
        spark,
        ENTRY_COSTS,
        [supplier_override, {"supplier_duns": "7", "hourly_cost": "1"}],
    )
    assert values(
        manual_entry.payroll_cost(
            make_dataframe(spark, TICKETS, tickets), costs, effort
        )
    ) == [
        ("Acme Hauling", 2, 1, 3, 0.5, 0.5, Decimal("20.00"), Decimal("6.67")),
        ("Bolt", 1, 1, None, 0.1, 0.5, Decimal("30.00"), None),
    ]


def test_ticket_is_counted_once_per_matching_ledger_row(spark):
    tickets = make_dataframe(
        spark,
        TICKETS,
        [
            ticket("R1", invoice_number="A, É 1,a,C\xa0"),
            ticket("R2", invoice_number=" "),
        ],
    )
    invoice_numbers = ("a", "e1", "e1", "C ", "")
    ledger = [
        {"number": number, "remit_to_duns": "007", "bill_to_duns": "b-1"}
        for number in invoice_numbers
    ]
    counts = ledgers.flipped_counts(
        tickets, make_dataframe(spark, LEDGER_INVOICES, ledger)
    )
    assert values(counts, "auto_flipped_count", "ticket_count") == [(3, 4)]


def test_true_duplicates_include_all_tickets_with_same_number(spark):
    days = {"R1": "2025-01-01", "R2": "2025-01-01", "R3": "2025-01-02"}
    tickets = [
        ticket(receipt_id, ticket_number="1", ticket_created_timestamp=day)
        for receipt_id, day in days.items()
    ]
    duplicates_df = duplicates.find_true_duplicates(
        make_dataframe(spark, TICKETS, tickets)
    )
    assert values(duplicates_df, "receipt_id", "cnt") == [
        ("R1", 2),
        ("R2", 2),
        ("R3", 2),
    ]


@pytest.mark.parametrize("name", SORT_KEYS)
def test_query_results_are_sorted(spark, awkward_dir, name):
    def sort_key(row):
        return nulls_first(
            -row[key[1:]] if key.startswith("-") else row[key]
            for key in SORT_KEYS[name]
        )

    keys = list(map(sort_key, collect_records(QUERIES[name](spark, awkward_dir))))
    assert keys == sorted(keys)


def test_refresh_publishes_and_overwrites_named_reports(
    spark, awkward_dir, tmp_path, quarter_of_tickets
):
    spark.sql("CREATE DATABASE IF NOT EXISTS dashboards")
    store = Store.adopt(spark, str(tmp_path), awkward_dir)
    report_names = values(reporting.refresh_reports(store, "dashboards"), "report")
    assert len(report_names) == 9
    for name in report_names:
        assert_same_rows(
            spark.sql(f"SELECT * FROM {name}"), QUERIES[name](spark, awkward_dir)
        )

    store.tickets.replace(quarter_of_tickets)
    reporting.refresh_reports(store, "dashboards")
    assert spark.table("ticket_monthly_scorecard").count() == 2
    assert spark.newSession().table("dashboards.ticket_monthly_scorecard").count() == 2


def test_incremental_scorecard_update_matches_full_recompute(
    spark, store, quarter_of_tickets
):
    store.tickets.replace(quarter_of_tickets)
    with pytest.raises(ValueError, match="no published scorecard"):
        reporting.update_scorecard(store, quarter_of_tickets)
    reporting.publish_scorecard(store)
    first, *_, last = collect_records(quarter_of_tickets)
    updates = [
        first | {"gl": "no measure"},
        last | {"ticket_status": "CANCELLED"},
        ticket("R5", supplier=None),
    ]
    changed_tickets = store.tickets.upsert(make_dataframe(spark, TICKETS, updates))

    applied_changes = reporting.update_scorecard(store, changed_tickets)
    assert values(applied_changes, "month", "change") == [
        (None, "insert"),
        (date(2025, 2, 1), "update"),
    ]
    assert reporting.update_scorecard(store, changed_tickets).isEmpty()
    recomputed = scorecards.monthly_scorecard(ticket_facts(store.tickets.read()))
    assert_same_rows(spark.table("ticket_monthly_scorecard"), recomputed)
