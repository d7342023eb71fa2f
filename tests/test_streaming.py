"""Tests for streaming queries under restarts, failures, redelivery and out-of-order data."""

import os
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from fieldtally import catalog
from fieldtally.plans import ticket_load
from fieldtally.schemas import (
    INVOICE_LOG,
    PARTIES,
    QUEUE_MESSAGES,
    RECEIPT_ARRIVAL_ORDER,
    RECEIPTS,
    TICKETS,
)
from fieldtally.sinks import archive, quarantine
from fieldtally.sinks.store import STORED_TABLES, Store, Table
from fieldtally.sources.files import FileFolder
from fieldtally.sources.responses import paginate_receipts
from fieldtally.sources.tables import read_table
from fieldtally.streaming import loads, replay_queue, status_totals
from fieldtally.streaming.running import (
    StreamSettings,
    replay_table,
    read_folder_stream,
)
from tests.builders import (
    RUN_TIME,
    parse_utc,
    make_dataframe,
    make_invoice_report,
    links,
    message,
    receipt,
    response,
    make_status_row,
    ticket,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql, values


@pytest.fixture
def settings(tmp_path) -> StreamSettings:
    return StreamSettings(str(tmp_path / "checkpoint"), clock=lambda: RUN_TIME)


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that appends rows to the landing directory and returns a stream over it."""

    def land_rows(spec, data):
        data = make_dataframe(spark, spec, data) if isinstance(data, list) else data
        data.write.mode("append").parquet(str(tmp_path / "landing"))
        return read_folder_stream(spark, str(tmp_path / "landing"), spec)

    return land_rows


@pytest.fixture
def fail_next_write(monkeypatch):
    def inject_failure(table_name: str) -> None:
        original_write = Table._write

        def write_or_fail(table, *args):
            if table.spec.name == table_name:
                monkeypatch.undo()
                raise OSError("made-up outage")
            return original_write(table, *args)

        monkeypatch.setattr(Table, "_write", write_or_fail)

    return inject_failure


def test_ticket_stream_matches_batch_load_after_mid_batch_failure(
    spark, store, awkward_dir, tmp_path, land, settings, fail_next_write
):
    receipts_df = read_table(spark, awkward_dir, RECEIPTS)
    is_early = col("fetched_at") < parse_utc("2026-05-12")
    loads.start_ticket_load(
        store, land(RECEIPTS, receipts_df.filter(is_early)), settings
    ).awaitTermination()
    fail_next_write("invoice_links")
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        loads.start_ticket_load(
            store, land(RECEIPTS, receipts_df.filter(~is_early)), settings
        ).awaitTermination()
    loads.start_ticket_load(
        store, land(RECEIPTS, receipts_df.filter(is_early)), settings
    ).awaitTermination()

    batch_store = Store(spark, str(tmp_path / "at_once"))
    ticket_load.load_receipts(batch_store, receipts_df, RUN_TIME)
    for spec in STORED_TABLES:
        assert_same_rows(
            store.table(spec).read().drop("id"),
            batch_store.table(spec).read().drop("id"),
        )
    assert_same_rows(quarantine.read(store), quarantine.read(batch_store))


@pytest.mark.parametrize("failing_table", ["ticket_status_totals", "ticket_states"])
def test_status_totals_are_updated_exactly_once(
    spark, store, land, settings, fail_next_write, failing_table
):
    def process_receipts(*receipts, day):
        stream_df = land(RECEIPTS, response(*receipts, fetched_at=f"2026-05-{day}"))
        status_totals.start_status_totals(store, stream_df, settings).awaitTermination()
        return values(
            spark.table("ticket_status_totals"),
            "ticket_status",
            "ticket_count",
            "ticket_amount",
        )

    first_batch = [
        receipt("R1", status="SAVED", totalAmount="5"),
        receipt("R2", status="SAVED"),
        receipt("R3"),
    ]
    assert process_receipts(*first_batch, day=20) == [
        (None, 1, None),
        ("SAVED", 2, Decimal(5)),
    ]
    fail_next_write(failing_table)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        process_receipts(
            *(
                receipt(key, "2026-05-21", status="APPROVED", totalAmount="7")
                for key in ("R1", "R3")
            ),
            day=21,
        )
    late_receipt = receipt("R1", "2020-01-01", status="DISPUTED")
    assert process_receipts(late_receipt, day=22) == [
        ("APPROVED", 2, Decimal(14)),
        ("SAVED", 1, None),
    ]


def test_latest_invoices_do_not_depend_on_delivery_order(
    spark, store, awkward_dir, land, settings
):
    log_df = read_table(spark, awkward_dir, INVOICE_LOG)
    for condition in (
        "log_id > 600",
        "log_id % 2 = 0",
        "log_id <= 600",
        "log_id % 3 = 0",
    ):
        loads.start_latest_invoices(
            store, land(INVOICE_LOG, log_df.filter(condition)), settings
        ).awaitTermination()
    expected = run_sql(
        awkward_dir, catalog.load_reference_sql("stream_latest_invoices")
    )
    assert_same_rows(store.table(loads.LATEST_INVOICES).read(), expected)


def test_workbooks_load_on_arrival_regardless_of_modification_time(
    spark, store, tmp_path, settings
):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()

    def upload_and_ingest(name: str, content: bytes, modified_at: str) -> None:
        (upload_dir / name).write_bytes(content)
        os.utime(upload_dir / name, (parse_utc(modified_at).timestamp(),) * 2)
        loads.start_invoice_folder_load(
            store, FileFolder(spark, str(upload_dir)), settings
        ).awaitTermination()

    upload_and_ingest(
        "new.xlsx",
        make_invoice_report(make_status_row("1", "Paid", "2026-05-09")),
        "2026-05-10",
    )
    (upload_dir / "zero.xlsx").touch()
    (upload_dir / "_hidden").write_bytes(make_invoice_report(make_status_row("3")))
    os.utime(upload_dir / "_hidden", (0, 0))
    upload_and_ingest("bad 5%+.xlsx", b"not a workbook", "2026-05-11")
    store.parties.replace(
        make_dataframe(spark, PARTIES, [{"duns": "B-1", "name": "Basin Oil"}])
    )
    upload_and_ingest(
        "old.xlsx",
        make_invoice_report(make_status_row("1"), make_status_row("2")),
        "2025-01-01",
    )
    assert values(
        store.invoices.read(), "invoice_number", "status", "buyer_duns", "ingested_at"
    ) == [
        ("1", "Paid", None, parse_utc("2026-05-10")),
        ("2", "Submitted", "B-1", parse_utc("2025-01-01")),
        ("3", "Submitted", None, parse_utc("1970-01-01")),
    ]
    assert values(quarantine.read(store), "item") == [
        '{"file_key":"bad 5%+.xlsx"}',
        '{"file_key":"zero.xlsx"}',
    ]


def test_replay_queue_repairs_tickets_and_dead_letters_failures(
    spark, store, tmp_path, land, settings
):
    store.tickets.replace(make_dataframe(spark, TICKETS, [ticket("R1")]))
    files_dir = tmp_path / "files"
    files_dir.mkdir()
    (files_dir / "good").write_text('[{"itemID": "R1", "invoiceNumber": "A"}]')
    # Simulate a truncated file.
    (files_dir / "cut").write_text("[{")
    messages = [
        message(key, "replay", {"bucket": "landing", "key": key})
        for key in ("good", "cut", "absent", "")
    ]

    def process_messages() -> list:
        stream_df = land(QUEUE_MESSAGES, messages * 2)
        reader = replay_queue.make_file_reader(FileFolder(spark, str(files_dir)))
        replay_queue.start_replay_queue(
            store, stream_df, reader, settings
        ).awaitTermination()
        return values(
            store.table(replay_queue.DEAD_LETTERS).read(), "message_id", "reason"
        )

    assert (
        process_messages()
        == process_messages()
        == [("", "incomplete"), ("absent", "missing_file"), ("cut", "broken_file")]
    )
    assert values(store.tickets.read(), "invoice_number") == ["A"]
    assert values(store.invoice_links.read(), "invoice_number") == ["A"]


def test_replaying_older_response_does_not_overwrite_newer_data(
    spark, store, land, settings, fail_next_write
):
    store.tickets.replace(make_dataframe(spark, TICKETS, [ticket("R1")]))
    responses = [("new", "12-1", "2026-02-01"), ("tied", "12", "2026-02-01")]
    responses.append(("old", "a/b +%", "2026-01-01T00:00:00.5"))
    for invoice_number, duns, fetched_at in responses:
        rows = response(
            receipt("R1", invoiceNumber=invoice_number),
            duns=duns,
            fetched_at=fetched_at,
        )
        archive.write_archive(
            paginate_receipts(make_dataframe(spark, RECEIPTS, rows)), store.archive
        )

    def replay(condition: str) -> None:
        messages_df = archive.build_replay_messages(
            archive.read_pages(spark, store.archive).filter(condition), "own", RUN_TIME
        )
        reader = replay_queue.make_archive_reader(store.archive)
        replay_queue.start_replay_queue(
            store, land(QUEUE_MESSAGES, messages_df), reader, settings
        ).awaitTermination()

    fail_next_write("tickets")
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        replay("supplier_duns = '12-1'")
    replay("supplier_duns <> '12-1'")
    assert values(store.tickets.read(), "invoice_number") == ["new"]
    assert values(store.invoice_links.read(), "invoice_number") == [
        "new",
        "old",
        "tied",
    ]
    assert not store.table(replay_queue.DEAD_LETTERS).exists()


@pytest.fixture
def replay_in_one_batch(spark, tmp_path, land, settings):
    """Provide a function that archives receipts and replays them into a store seeded with the given tables."""

    def replay(receipts: list[dict], **tables) -> Store:
        store = Store.adopt(
            spark,
            str(tmp_path / "adopted"),
            write_tables(tmp_path / "tables", **tables),
        )
        archive.write_archive(
            paginate_receipts(make_dataframe(spark, RECEIPTS, receipts)), store.archive
        )
        messages_df = archive.build_replay_messages(
            archive.read_pages(spark, store.archive), "own", RUN_TIME
        )
        reader = replay_queue.make_archive_reader(store.archive)
        replay_queue.start_replay_queue(
            store, land(QUEUE_MESSAGES, messages_df), reader, settings
        ).awaitTermination()
        return store

    return replay


def test_replay_batch_scans_each_table_once(replay_in_one_batch, written_plans):
    receipts = response(receipt("R1", invoiceNumber="A,B"))
    replay_in_one_batch(
        receipts, tickets=[ticket("R1")], invoice_links=links(("R1", "A"))
    )
    plans = "".join(written_plans)
    assert plans.count("/tickets.parquet") == plans.count("/invoice_links.parquet") == 1


def test_replay_batch_handles_null_duplicate_unmatched_and_overlong_values(
    replay_in_one_batch,
):
    long_number = "9" * 251
    invoice_lists = [
        ("R1", "A"),
        ("R1", "B"),
        ("R1", None),
        (None, "C"),
        ("R2", ""),
        ("unknown", "D"),
    ]
    invoice_lists.append(("Z1", f"E,{long_number}"))
    store = replay_in_one_batch(
        response(
            *(
                receipt(key, invoiceNumber=invoice_list)
                for key, invoice_list in invoice_lists
            )
        )
        * 2,
        tickets=[
            ticket(key, invoice_number="stored")
            for key in (None, "R1", "R2", "R3", "R3", "Z1")
        ],
        invoice_links=links(("R1", "A"), ("R1", None), ("Z1", "E")),
    )
    expected = [
        (None, "stored"),
        ("R1", "B"),
        ("R2", ""),
        ("R3", "stored"),
        ("R3", "stored"),
        ("Z1", "stored"),
    ]
    assert values(store.tickets.read(), "receipt_id", "invoice_number") == expected
    expected = [("R1", None), ("R1", "A"), ("R1", "B"), ("R2", ""), ("Z1", "E")]
    assert (
        values(store.invoice_links.read(), "receipt_id", "invoice_number") == expected
    )
    expected = [("invoice_link", long_number), ("invoice_list", f"E,{long_number}")]
    assert values(quarantine.read(store), "kind", "content") == expected


def test_replay_batch_without_invoice_lists_is_noop(replay_in_one_batch):
    store = replay_in_one_batch(response(receipt("R1")), tickets=[ticket("R1")])
    assert store.tickets.version == store.invoice_links.version == 0


def test_replay_table_splits_rows_with_same_arrival_time_into_micro_batches(spark):
    batches = []

    def start_query(stream_df, checkpoint: str):
        return StreamSettings(checkpoint).start(
            stream_df, lambda df: batches.append(values(df, "item_pos"))
        )

    replay_table(
        make_dataframe(spark, RECEIPTS, response(*[receipt("R")] * 30)),
        RECEIPTS,
        RECEIPT_ARRIVAL_ORDER,
        start_query,
    )
    assert len(batches) == 3 and sum(batches, []) == list(range(30))
