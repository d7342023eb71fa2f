import json
from datetime import date
from pathlib import Path

import pytest

from fieldtally.operators.tickets import MILESTONES, flatten_receipts
from fieldtally.plans import archive_repair, ticket_load
from fieldtally.schemas import (
    AUDIT_COLUMNS,
    PARTIES,
    QUEUE_MESSAGES,
    RECEIPT_FILES,
    RECEIPTS,
    TICKETS,
)
from fieldtally.sinks import archive, quarantine
from fieldtally.sinks.store import STORED_TABLES, Store
from fieldtally.sources.receipt_files import parse_receipt_files
from fieldtally.sources.responses import RECEIPTS_PER_PAGE, paginate_receipts
from fieldtally.sources.tables import read_table
from fieldtally.sources.ticket_service import RecordedService, plan_monthly_requests
from tests.builders import (
    LATER_RUN_TIME,
    RUN_TIME,
    action,
    parse_utc,
    make_dataframe,
    message,
    receipt,
    response,
    ticket,
)
from tests.compare import assert_same_rows, collect_records, values


def load(store: Store, rows: list[dict]) -> None:
    ticket_load.load_receipts(
        store, make_dataframe(store.spark, RECEIPTS, rows), RUN_TIME
    )


def snapshot_store(store: Store) -> list:
    return [
        *(values(store.table(spec).read()) for spec in STORED_TABLES),
        values(quarantine.read(store)),
    ]


def fail(*_):
    raise OSError("made-up outage")


def test_milestones_are_derived_from_action_history(spark):
    history = [
        action("SAVE", 0, "2026-01-01", "First"),
        action("SUBMIT", 0, "2026-01-02", "Second"),
        action("SUBMIT", None, "2026-01-03", "Third"),
        None,
        *(action(name, 5, "2026-01-05") for name in ("CANCEL", "DISPUTE")),
        action("DISPUTE", 5, "2026-01-06"),
        *(action(name, 2, "2026-01-07") for name in ("CANCEL", "DISPUTE")),
    ]
    invalid_history = [
        action("APPROVE", 0, "2026-01-01"),
        action("CANCEL", 1, "2026-01-01"),
        action("CANCEL", 2, "soon"),
    ]
    rows = response(
        *(
            receipt("R", actions=actions)
            for actions in (history, invalid_history, [], None)
        )
    )
    assert values(
        flatten_receipts(make_dataframe(spark, RECEIPTS, rows)), *MILESTONES
    ) == [
        *[(None,) * 6] * 3,
        (
            parse_utc("2026-01-02"),
            "SUBMIT",
            "Second",
            None,
            parse_utc("2026-01-07"),
            parse_utc("2026-01-05"),
        ),
    ]


def test_upsert_applies_only_strictly_newer_versions_and_preserves_parties(store):
    renamed_buyer = {"name": "Basin Energy", "partyDUNS": "B-1"}
    versions = response(
        receipt("R1", "2026-05-01", status="SUBMITTED", invoiceNumber="A"),
        receipt(
            "R1",
            "2026-05-03",
            status="APPROVED",
            invoiceNumber="B, B,",
            buyerParty=renamed_buyer,
        ),
        receipt("R1", "2026-05-02", status="DISPUTED"),
        receipt("R1", "2026-05-03", status="CANCELLED"),
    )
    load(store, versions)
    tickets_df = store.tickets.read()
    assert values(tickets_df, "ticket_status", "buyer", "invoice_number") == [
        ("APPROVED", "Basin Oil", "B, B,")
    ]
    assert values(store.invoice_links.read(), "invoice_number", "created_at") == [
        (n, RUN_TIME) for n in ("", "A", "B")
    ]
    assert values(store.parties.read()) == [
        ("007", "Acme Hauling", "supplier", RUN_TIME, RUN_TIME),
        ("B-1", "Basin Oil", "buyer", RUN_TIME, RUN_TIME),
    ]


def test_invalid_rows_are_quarantined_with_raw_content(store):
    rows = response(
        receipt("R1", invoiceNumber="A," + "9" * 41),
        receipt(None, "soon", currencyCode="x" * 11),
    )
    load(store, rows * 2)
    invalid_link, invalid_receipt = collect_records(
        quarantine.read(store).orderBy("kind")
    )
    assert (invalid_link["kind"], invalid_link["content"]) == ("invoice_link", "9" * 41)
    assert (
        invalid_receipt["error_text"]
        == "receipt_id: missing, last_action_timestamp: missing, currency: too_long"
    )
    assert json.loads(invalid_receipt["content"])["lastActionDatetime"] == "soon"
    expected_item = {
        "fetched_at": "2026-05-25T00:00:00.000000Z",
        "supplier_duns": "007",
        "item_pos": 1,
    }
    assert json.loads(invalid_receipt["item"]) == expected_item
    assert values(store.invoice_links.read(), "receipt_id", "invoice_number") == [
        ("R1", "A")
    ]


def test_load_is_idempotent_and_empty_batch_is_noop(spark, awkward_dir, tmp_path):
    store = Store.adopt(spark, str(tmp_path), awkward_dir)
    receipts_df = read_table(spark, awkward_dir, RECEIPTS)
    ticket_load.load_receipts(store, receipts_df, RUN_TIME)
    state_after_load = snapshot_store(store)
    link_ids = values(store.invoice_links.read(), "id")
    assert len(set(link_ids)) == len(link_ids) > 400

    def list_store_paths() -> set[Path]:
        return set(tmp_path.rglob("*")) - set(tmp_path.glob("quarantine/**/*"))

    paths_after_load = list_store_paths()
    ticket_load.load_receipts(store, receipts_df, LATER_RUN_TIME)
    load(store, [])
    assert (
        snapshot_store(store) == state_after_load
        and list_store_paths() == paths_after_load
    )


@pytest.mark.parametrize("step", ["write_archive", "new_parties"])
def test_optional_step_failure_only_logs_warning(store, monkeypatch, caplog, step):
    monkeypatch.setattr(ticket_load, step, fail)
    load(store, response(receipt("R1", invoiceNumber="A")))
    assert "carrying on" in caplog.text
    assert store.tickets.read().count() == store.invoice_links.read().count() == 1


def test_party_write_failure_logs_warning_and_recovers_on_rerun(
    store, monkeypatch, caplog
):
    rows = response(receipt("R1", invoiceNumber="A"))
    with monkeypatch.context() as patch:
        patch.setattr(store.parties, "insert", fail)
        load(store, rows)
    assert "carrying on" in caplog.text
    assert [
        table.read().count()
        for table in (store.tickets, store.invoice_links, store.parties)
    ] == [1, 1, 0]
    load(store, rows)
    assert [
        table.read().count()
        for table in (store.tickets, store.invoice_links, store.parties)
    ] == [1, 1, 2]


def test_ticket_upsert_failure_prevents_link_and_party_writes(store, monkeypatch):
    monkeypatch.setattr(ticket_load, "upsert_tickets", fail)
    with pytest.raises(OSError):
        load(store, response(receipt("R1", invoiceNumber="A")))
    assert not store.invoice_links.exists() and not store.parties.exists()


def test_rerun_completes_load_that_failed_after_ticket_upsert(store, monkeypatch):
    rows = response(receipt("R1", invoiceNumber="A"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ticket_load, "add_links", fail)
        load(store, rows)
    assert [
        table.read().count()
        for table in (store.tickets, store.invoice_links, store.parties)
    ] == [1, 0, 0]
    load(store, rows)
    assert [
        table.read().count()
        for table in (store.tickets, store.invoice_links, store.parties)
    ] == [1, 1, 2]


def test_sync_archives_empty_responses(spark, store):
    roles = {"007": "supplier", "008": "supplier", "009": "buyer"}
    store.parties.replace(
        make_dataframe(
            spark,
            PARTIES,
            [{"duns": duns, "party_type": role} for duns, role in roles.items()],
        )
    )
    rows = response(receipt("new", "2026-05-22"), receipt("old", "2026-05-21T23:59:59"))
    service = RecordedService(
        make_dataframe(
            spark, RECEIPTS, rows + response(receipt("unasked"), duns="009")
        ),
        RUN_TIME,
    )
    ticket_load.sync_recent(
        store, service, date(2026, 5, 25), RUN_TIME, look_back_days=3
    )
    assert values(store.tickets.read(), "receipt_id") == ["new"]
    responses_df = archive.list_responses(archive.read_pages(spark, store.archive))
    assert values(responses_df, "archive_name", "receipt_count") == [
        ("007-20260525-000000.json", 1),
        ("008-20260601-000000.json", 0),
    ]


def test_refetch_backfills_only_days_missed_by_syncs(spark, store):
    syncs = [
        message(day, "fetch", {"duns": "007"}, sent_at=day)
        for day in ("2026-05-08", "2026-05-22")
    ]
    days = ["2026-05-08", "2026-05-09", "2026-05-14", "2026-05-15"]
    service = RecordedService(
        make_dataframe(spark, RECEIPTS, response(*(receipt(day, day) for day in days))),
        RUN_TIME,
    )
    ticket_load.refetch_gaps(
        store, service, make_dataframe(spark, QUEUE_MESSAGES, syncs), RUN_TIME
    )
    assert values(store.tickets.read(), "receipt_id") == ["2026-05-09", "2026-05-14"]


def test_monthly_requests_are_clamped_to_date_range(spark):
    suppliers_df = make_dataframe(spark, PARTIES, [{"duns": "007"}])
    requests_df = plan_monthly_requests(
        suppliers_df, date(2024, 1, 31), date(2024, 3, 1)
    )
    assert values(requests_df, "start_date", "end_date") == [
        (date(2024, 1, 31), date(2024, 1, 31)),
        (date(2024, 2, 1), date(2024, 2, 29)),
        (date(2024, 3, 1), date(2024, 3, 1)),
    ]
    with pytest.raises(ValueError):
        plan_monthly_requests(suppliers_df, date(2024, 3, 2), date(2024, 3, 1))


def test_large_response_round_trips_through_paginated_archive(spark, tmp_path):
    edge_cases = {
        "actions": [None, action("SAVE", None, "soon", ' "é"\n')],
        "links": [],
        "totalAmount": "1.50",
        "afe": {},
    }
    rows = response(
        *(
            receipt(str(index), **edge_cases)
            for index in range(2 * RECEIPTS_PER_PAGE + 1)
        )
    )
    pages_df = paginate_receipts(
        make_dataframe(spark, RECEIPTS, rows * 2 + response(receipt("x"), duns="7"))
    )
    for _ in range(2):
        archive.write_archive(pages_df, str(tmp_path))
    archived_pages = [
        json.loads(line)
        for file in tmp_path.glob("*/part-*")
        for line in file.read_text().splitlines()
    ]
    assert (
        sorted(len(page["receipts"]) for page in archived_pages)
        == [1] * 2 + [RECEIPTS_PER_PAGE] * 2
    )
    response_df = archive.find_response(
        archive.read_pages(spark, str(tmp_path)), "007", parse_utc("2026-05-25")
    )
    assert collect_records(response_df.orderBy("item_pos")) == collect_records(
        make_dataframe(spark, RECEIPTS, rows).select("item_pos", "receipt")
    )


def test_store_can_be_rebuilt_from_archive(spark, store, awkward_dir, tmp_path):
    ticket_load.load_receipts(store, read_table(spark, awkward_dir, RECEIPTS), RUN_TIME)
    parsed_pages = archive.parse_pages(archive.read_pages(spark, store.archive))
    rebuilt_store = Store(spark, str(tmp_path / "rebuilt"))
    archive_repair.rebuild_store(rebuilt_store, parsed_pages, RUN_TIME)
    for spec in STORED_TABLES:
        assert_same_rows(
            rebuilt_store.table(spec).read().drop("id"),
            store.table(spec).read().drop("id"),
        )
    with pytest.raises(ValueError, match="already holds tickets"):
        archive_repair.rebuild_store(store, parsed_pages, RUN_TIME)


def test_replay_updates_invoice_lists_adds_links_and_quarantines_invalid_data(
    spark, store
):
    def make_body(invoice_lists: list) -> str:
        return json.dumps(
            [
                receipt(key, invoiceNumber=numbers)
                for numbers in invoice_lists
                for key in ("R1", "R9")
            ]
        )

    stored_tickets = [
        ticket("R1", invoice_number="old"),
        ticket("R2", invoice_number="kept"),
    ]
    store.tickets.replace(make_dataframe(spark, TICKETS, stored_tickets))
    lists_by_file = {
        "007-20260101-000000": ["A"],
        "007-20260102-000000": ["B", None, "C," * 126],
        "copy": ["D"],
    }
    files = [
        {"file_key": key, "body": make_body(invoice_lists)}
        for key, invoice_lists in lists_by_file.items()
    ]
    # Simulate a truncated file.
    files.append(
        {"file_key": "cut", "body": '[{"itemID": "R2", "invoiceNumber": "E"}, {'}
    )
    parsed_files = parse_receipt_files(
        make_dataframe(spark, RECEIPT_FILES, files), archive_repair.REPLAY_FIELDS
    )
    archive_repair.replay_archive(store, parsed_files, RUN_TIME)
    updated_df = store.tickets.read()
    assert values(updated_df, "invoice_number", *AUDIT_COLUMNS) == [
        ("B", None, RUN_TIME),
        ("kept", None, None),
    ]
    assert values(store.invoice_links.read(), "receipt_id", "invoice_number") == [
        ("R1", n) for n in ("", *"ABCD")
    ]
    assert values(quarantine.read(store), "kind", "content") == [
        *[("invoice_list", "C," * 126)] * 2,
        ("receipt_file", files[-1]["body"]),
    ]
    state_after_replay = snapshot_store(store)
    archive_repair.replay_archive(store, parsed_files, LATER_RUN_TIME)
    archive_repair.backfill_links(store, parsed_files, LATER_RUN_TIME)
    assert snapshot_store(store) == state_after_replay


def test_load_cleans_up_scratch_files(spark, store):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    load(store, response(receipt("R1")))
    assert set(checkpoint_dir.iterdir()) == initial_paths
