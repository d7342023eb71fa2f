"""Test reports and audits against hand-calculated results on small datasets with nulls, ties and duplicates."""

from datetime import date
from decimal import Decimal

import pytest

from fieldtally import catalog
from tests.builders import (
    parse_utc,
    invoice,
    links,
    receipt,
    response,
    ticket,
    write_tables,
)
from tests.compare import nulls_first, values

QUERIES = catalog.discover_queries()

ACME = "Acme Hauling"
BASIN = "Basin Oil"
AUTO = "AUTO"
MANUAL = "Direct Entry"
JANUARY, JULY = date(2026, 1, 1), date(2026, 7, 1)
EMPTY_CELLS = (None,) * 8


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables and returns a helper to assert a query's rows, ignoring order."""

    def setup_tables(**tables):
        data_dir = write_tables(tmp_path, **tables)

        def assert_query_rows(
            query_name: str, *expected_rows: tuple, columns: tuple[str, ...] = ()
        ) -> None:
            assert values(QUERIES[query_name](spark, data_dir), *columns) == sorted(
                expected_rows, key=nulls_first
            )

        return assert_query_rows

    return setup_tables


def test_ledger_reconciliation_counts_and_exceptions(given):
    def make_ledger_ticket(number, operation_id=None, buyer="b-1") -> dict:
        return {
            "number": number,
            "vendor_duns": "007",
            "ship_to_duns": buyer,
            "invoice_operation_id": operation_id,
        }

    assert_query_rows = given(
        tickets=[
            ticket("R1", ticket_number="Ø-1", invoice_number="A"),
            ticket("R2", ticket_number="o-1"),
            ticket(
                "R3", ticket_number="T-3", invoice_number="", submission_source="WEB"
            ),
            ticket("R4", ticket_number=None, invoice_number="C"),
            ticket("R5", ticket_number="T-5 "),
            ticket("R6", ticket_number="T-6", invoice_number="A"),
            ticket("R7", ticket_number="T-3", buyer=None, buyer_duns=None),
        ],
        invoice_links=links(
            ("R1", "A"),
            ("R1", "A"),
            ("R6", "á"),
            ("R3", ""),
            ("R3", None),
            ("R4", "C"),
            ("R9", "D"),
        ),
        ledger_tickets=[
            *[make_ledger_ticket("O-1")] * 2,
            make_ledger_ticket("ö-1", 8),
            *map(make_ledger_ticket, ["t-3", "T-5", "T-6", None]),
            make_ledger_ticket("T-3", 9, buyer=None),
        ],
        ledger_invoices=[
            {"number": number, "remit_to_duns": "007", "bill_to_duns": "B-1"}
            for number in "aaDD"
        ],
    )
    assert_query_rows(
        "ledger_reconciliation",
        (ACME, BASIN, 4, 3, 3, 3, 1, 3, 1),
        (ACME, None, 1, 1, 0, 0, 0, 0, 0),
    )
    assert_query_rows(
        "ledger_ticket_exceptions",
        ("R2", "o-1", "007", "B-1", "flipped_in_ledger_only", 3, 8),
        ("R4", None, "007", "B-1", "not_in_ledger", 0, None),
        ("R5", "T-5 ", "007", "B-1", "not_in_ledger", 0, None),
        ("R6", "T-6", "007", "B-1", "flipped_in_store_only", 1, None),
        ("R7", "T-3", "007", None, "not_in_ledger", 0, None),
    )
    assert_query_rows(
        "ledger_invoice_exceptions",
        ("C", "007", "B-1", "not_in_ledger", 1),
        ("D", "007", "B-1", "not_in_store", 2),
    )


def test_legacy_ticket_reports(given):
    def make_log_row(
        log_id: int,
        ticket_number: str | None,
        ingested_at: str | None = "2026-03-01",
        **overrides,
    ) -> dict:
        parties = {
            "supplier": "b",
            "supplier_duns": "S",
            "buyer": "Y",
            "buyer_duns": "B",
        }
        return {
            "log_id": log_id,
            "ticket_number": ticket_number,
            "ingested_at": ingested_at,
            **parties,
            **overrides,
        }

    def make_timestamps(service_end: str, submitted_at: str, approved_at: str) -> dict:
        submission_fields = dict.fromkeys(
            ["submitted_timestamp", "last_submitted_timestamp"], submitted_at
        )
        return {
            "service_date_to": service_end,
            "approved_timestamp": approved_at,
            **submission_fields,
        }

    january_timestamps = make_timestamps("2026-01-01", "2026-01-04", "2026-01-09")
    submitted_before_service_end = make_timestamps(
        "2026-02-03T12:00", "2026-02-01", "2026-02-01"
    )
    assert_query_rows = given(
        ticket_log=[
            make_log_row(1, "1", total_amount="99", supplier="A"),
            make_log_row(
                2, "1", total_amount="10", submission_source="API", **january_timestamps
            ),
            make_log_row(3, "1", None, total_amount="98"),
            make_log_row(
                4,
                "2",
                submission_source=AUTO,
                supplier="Z",
                **submitted_before_service_end,
            ),
            make_log_row(5, None, total_amount="97"),
            make_log_row(6, None, total_amount="3", supplier=None, buyer_duns=None),
        ]
    )
    automated_metrics = (AUTO, 2, 10, 2.5, 0.5)
    manual_metrics = (MANUAL, 1, 3, None, None)
    assert_query_rows(
        "legacy_supplier_report",
        ("S", *automated_metrics, "Z"),
        ("S", *manual_metrics, "Z"),
    )
    assert_query_rows(
        "legacy_buyer_report",
        ("B", *automated_metrics, "Y"),
        (None, *manual_metrics, None),
    )
    assert_query_rows(
        "legacy_supplier_buyer_report",
        ("S", "B", *automated_metrics, "Z", "Y"),
        ("S", None, *manual_metrics, "Z", None),
    )
    monthly_metrics = [
        (AUTO, parse_utc("2026-01-01"), 1, 10, 5.0, 3.0),
        (AUTO, parse_utc("2026-02-01"), 1, None, 0.0, -2.0),
    ]
    null_month_metrics = (MANUAL, None, 1, 3, None, None)
    assert_query_rows(
        "legacy_supplier_monthly",
        *(("S", *metrics, "Z") for metrics in (*monthly_metrics, null_month_metrics)),
    )
    assert_query_rows(
        "legacy_buyer_monthly",
        *(("B", *metrics, "Y") for metrics in monthly_metrics),
        (None, *null_month_metrics, None),
    )


def test_legacy_invoice_reports(given):
    history = [
        ("1", "Submitted", "09", "99", ACME),
        ("1", "Submitted", "03", "10", ACME),
        ("1", "Approved", "11", "10", ACME),
        ("2", None, "05", None, ACME),
        ("3", "Disputed", "05", "7", "Aardvark"),
    ]
    common_fields = {
        "supplier_duns": "S",
        "invoice_date": "2026-01-01",
        "submission_type": "API",
    }
    assert_query_rows = given(
        invoice_log=[
            invoice(
                number,
                log_id=log_id,
                status=status,
                status_date=f"2026-01-{day}",
                amount=amount,
                supplier=supplier,
            )
            | common_fields
            for log_id, (number, status, day, amount, supplier) in enumerate(history)
        ]
    )
    metrics = (AUTO, parse_utc("2026-01-01"), 3, 20, 7.0, 3.0)
    assert_query_rows("legacy_invoice_monthly", (ACME, *metrics))
    assert_query_rows("legacy_invoice_monthly_by_id", ("S", *metrics, "Aardvark"))


def test_wide_reports_and_channel_shares(given):
    created_in_january = {"ticket_created_timestamp": "2026-01-31T23:59:59"}
    assert_query_rows = given(
        tickets=[
            ticket("R1", **created_in_january, total_amount="10"),
            ticket("R2", **created_in_january, total_amount="5", buyer=None),
            ticket("R3", **created_in_january, submission_source=MANUAL),
            ticket(
                "R4",
                ticket_created_timestamp="2026-07-01",
                submission_source="WEB",
                total_amount="1",
            ),
            ticket("R5", submission_source=None),
        ],
        invoices=[
            invoice(
                number, invoice_date="2026-01-05", submission_type=MANUAL, amount="2"
            )
            for number in "AB"
        ],
    )
    assert_query_rows(
        "joined_monthly_wide",
        (ACME, JANUARY, 2, 15, 1, None, None, None, 2, 4),
        (ACME, JULY, *EMPTY_CELLS),
        (ACME, None, *EMPTY_CELLS),
    )
    assert_query_rows(
        "joined_monthly_by_buyer_wide",
        (ACME, JANUARY, BASIN, 1, 10, 1, None, None, None, 2, 4),
        (ACME, JANUARY, None, *EMPTY_CELLS),
        (ACME, JULY, BASIN, *EMPTY_CELLS),
        (ACME, None, BASIN, *EMPTY_CELLS),
    )
    assert_query_rows(
        "channel_share",
        ("supplier", ACME, 2, 2, 50.0, 0, 2, 0.0),
        ("buyer", BASIN, 1, 2, 33.3, 0, 2, 0.0),
        ("buyer", None, 1, 0, 100.0, 0, 0, None),
    )


def test_manual_entry_reports(given):
    def make_manual_ticket(
        receipt_id: str,
        creator_name: str | None,
        created_at: str | None = "2026-06-30T23:00",
        **overrides,
    ) -> dict:
        creator = {
            "ticket_created_name": creator_name,
            "ticket_created_email": "al@acme.example" if creator_name == "Al" else None,
        }
        return (
            ticket(
                receipt_id,
                submission_source="WEB",
                ticket_created_timestamp=created_at,
                **creator,
            )
            | overrides
        )

    creator_names = ["Al", "Al", "al", "al", None]
    other_tickets = [
        make_manual_ticket("X", "Al", None, total_amount="3"),
        make_manual_ticket("Y", "Al", submission_source=None),
        ticket("Z"),
    ]
    assert_query_rows = given(
        tickets=[
            *(
                make_manual_ticket(f"R{index}", name)
                for index, name in enumerate(creator_names)
            ),
            *other_tickets,
        ]
    )
    april = date(2026, 4, 1)
    june = date(2026, 6, 1)
    email = "al@acme.example"
    assert_query_rows(
        "manual_entry_by_user",
        (ACME, april, "Al", 2, email, 2),
        (ACME, april, "al", 2, None, 0),
        (ACME, april, None, 0, None, 0),
        (ACME, None, "Al", 1, email, 1),
    )
    assert_query_rows(
        "manual_entry_by_buyer",
        (ACME, JANUARY, BASIN, 5, None),
        (ACME, None, BASIN, 1, 3),
    )
    assert_query_rows(
        "manual_entry_monthly_ranking",
        (ACME, june, "Al", email, 2, 40.0, 1),
        (ACME, june, "al", None, 2, 40.0, 1),
        (ACME, june, None, None, 1, 20.0, 3),
        (ACME, None, "Al", email, 1, 100.0, 1),
    )


def test_status_and_turnaround_reports(given):
    submission_fields = {
        "service_date_to": "2026-01-01T23:00",
        "submitted_timestamp": "2026-01-03T01:00",
    }
    assert_query_rows = given(
        tickets=[
            ticket(
                "R1",
                ticket_status="APPROVED",
                total_amount="4",
                **submission_fields,
                approved_timestamp="2026-01-11",
            ),
            ticket(
                "R2",
                ticket_status="APPROVED",
                **submission_fields,
                approved_timestamp="2026-01-01",
            ),
            ticket("R3", approved_timestamp="2026-01-05"),
        ],
        invoices=[
            invoice(
                "A",
                status="Paid",
                amount="1.25",
                invoice_date="2026-01-01",
                status_date="2026-01-04T23:00",
            ),
            invoice("B", status="Paid", amount="-1.25", invoice_date="2026-01-01"),
            invoice("C"),
        ],
    )
    assert_query_rows(
        "ticket_status_distribution",
        (ACME, AUTO, "APPROVED", 2, 4, 66.7),
        (ACME, AUTO, None, 1, None, 33.3),
    )
    assert_query_rows(
        "invoice_status_distribution",
        (ACME, None, "Paid", 2, 0, 66.7),
        (ACME, None, None, 1, None, 33.3),
    )
    assert_query_rows("ticket_turnaround", (ACME, AUTO, 3, 2, 1.0, 2, 2.5))
    assert_query_rows(
        "invoice_turnaround",
        (ACME, None, "Paid", 2, 1, 3.0),
        (ACME, None, None, 1, 0, None),
    )


def test_link_cleanup_party_roles_and_status_only_upsert(given):
    approval_fields = {
        "status": "APPROVED",
        "approvedDatetime": "2026-05-03",
        "totalAmount": "7",
    }
    supplier_as_buyer = {"name": "Acme as buyer", "partyDUNS": "007"}
    assert_query_rows = given(
        invoice_links=links(("R1", "A"), ("R1", "A"), ("R1", None), ("R1", None)),
        receipts=response(
            receipt(
                "R1",
                "2026-05-01",
                status="SUBMITTED",
                buyerParty=supplier_as_buyer,
                supplierParty=None,
            ),
            receipt("R1", "2026-05-03", **approval_fields),
            receipt("R1", "2026-05-02", status="DISPUTED"),
            receipt("R1", "2026-05-03", status="CANCELLED"),
        ),
    )
    assert_query_rows(
        "invoice_link_cleanup",
        (1, "R1", "A", None),
        (3, "R1", None, None),
        (4, "R1", None, None),
    )
    assert_query_rows(
        "parties_merge", ("007", ACME, "supplier", True), ("B-1", BASIN, "buyer", True)
    )
    columns = (
        "last_action_timestamp",
        "ticket_status",
        "total_amount",
        "buyer",
        "approved_timestamp",
    )
    expected_row = (
        parse_utc("2026-05-03"),
        "APPROVED",
        Decimal(7),
        "Acme as buyer",
        None,
    )
    assert_query_rows("ticket_upsert_status_only", expected_row, columns=columns)
