import csv
import uuid
from contextlib import closing
from datetime import UTC, datetime
from functools import partial

import pytest

from fieldtally.plans import log_load
from fieldtally.schemas import (
    INVOICE_LINKS,
    INVOICES,
    LEDGER_INVOICES,
    LEDGER_TICKETS,
    PARTIES,
    RECEIPTS,
    TEXT,
    TICKET_LOG,
    TICKETS,
    TableSpec,
)
from fieldtally.sinks import quarantine
from fieldtally.sinks.csv_export import read_csv, write_csv
from fieldtally.sinks.logs import LogTable
from fieldtally.sinks.store import Store
from fieldtally.sources.tables import read_table
from fieldtally.steps import run_concurrently
from tests.builders import (
    RUN_TIME,
    make_dataframe,
    receipt,
    response,
    ticket,
    write_tables,
)
from tests.compare import assert_same_rows, values

QUOTED_TEXTS = ['""', '"', 'a "b", c', "a\\", '\\"']
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a\nb",
    "a\r\nb",
    *QUOTED_TEXTS,
    "\r",
    " é\t",
    "#1",
    "null",
    "😀",
    "\0a\0",
]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    spec = TableSpec("pairs", {"first": TEXT, "last": TEXT})
    df = make_dataframe(
        spark,
        spec,
        [
            {"first": first, "last": last}
            for first in EDGE_CASE_TEXTS
            for last in EDGE_CASE_TEXTS
        ],
    )
    write_csv(df, str(tmp_path / "export"))
    assert_same_rows(read_csv(spark, str(tmp_path / "export"), spec.schema), df)

    parsed_rows = []
    for file in (tmp_path / "export").glob("*.csv"):
        with closing(file.open(newline="", encoding="utf-8")) as csv_file:
            parsed_rows += [
                (row["first"], row["last"]) for row in csv.DictReader(csv_file)
            ]
    assert sorted(parsed_rows) == sorted(
        (first or "", last or "") for first, last in values(df)
    )


def test_csv_export_fails_if_directory_exists(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        write_csv(spark.range(1), str(tmp_path))


def test_quarantine_supports_concurrent_writes_and_time_filtering(spark, store):
    def quarantine_missing_files(*file_keys: str) -> None:
        missing_df = spark.createDataFrame(zip(file_keys), "file_key string")
        quarantine.set_aside(store, quarantine.missing_workbooks(missing_df))

    assert quarantine.read(store).isEmpty()
    run_concurrently(
        spark,
        *(partial(quarantine_missing_files, "shared", file_key) for file_key in "abcd"),
    )
    cutoff = datetime.now(UTC)
    quarantine_missing_files("a", "e")
    assert values(quarantine.summary(store)) == [("workbook", "missing_file", 6)]
    assert values(quarantine.read(store, cutoff), "item") == [
        '{"file_key":"a"}',
        '{"file_key":"e"}',
    ]


def test_append_to_adopted_log_continues_id_sequence(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables", ticket_log=[{"log_id": 41, "ticket_number": "adopted"}]
    )
    store = Store.adopt(spark, str(tmp_path / "store"), data_dir)
    for number in ("first", "second"):
        log = log_load.open_log(store, TICKET_LOG, f"log_{uuid.uuid4().hex}")
        log_load.append_receipts(
            log,
            make_dataframe(
                spark, RECEIPTS, response(receipt("R1", receiptNumber=number))
            ),
        )
    log_rows = values(
        read_table(spark, store.root, TICKET_LOG), "log_id", "ticket_number"
    )
    assert log_rows == [(41, "adopted"), (42, "first"), (43, "second")]
    assert read_table(spark, data_dir, TICKET_LOG).count() == 1


def test_log_appends_and_schema_evolution_preserve_existing_files(spark, tmp_path):
    def open_log() -> LogTable:
        """Open the log under a new name to simulate a session with no catalog entry for the table."""
        return LogTable(
            spark, f"log_{uuid.uuid4().hex}", str(tmp_path / "a log"), TICKET_LOG
        )

    log_load.append_receipts(
        open_log(),
        make_dataframe(spark, RECEIPTS, response(receipt("R1", receiptNumber="first"))),
    )
    initial_files = {file: file.read_bytes() for file in tmp_path.glob("*/*.parquet")}
    log = open_log()
    log_load.append_receipts(
        log,
        make_dataframe(
            spark, RECEIPTS, response(receipt("R1", receiptNumber="second"))
        ),
    )
    for receipt_id in ("R2", "R3"):
        log_load.append_full_tickets(
            log, make_dataframe(spark, TICKETS, [ticket(receipt_id)]), RUN_TIME
        )

    assert values(
        log.read(), "log_id", "ticket_number", "receipt_id", "created_at"
    ) == [
        (None, "T-R2", "R2", None),
        (None, "T-R3", "R3", None),
        (1, "first", None, RUN_TIME),
        (2, "second", None, RUN_TIME),
    ]
    assert initial_files and all(
        file.read_bytes() == content for file, content in initial_files.items()
    )
