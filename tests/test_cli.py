import logging
import os
import re
import shlex

import pytest

from fieldtally import catalog, cli
from fieldtally.schemas import AUDIT_COLUMNS
from fieldtally.sinks.store import Store
from tests.builders import make_invoice_report, make_status_row
from tests.compare import assert_same_rows, run_sql, values


@pytest.fixture
def run(spark, monkeypatch, caplog, small_data_dir, tmp_path):
    """Run a CLI command on the test session, expanding DATA to small_data_dir and TMP to tmp_path."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    caplog.set_level(logging.INFO, "fieldtally")

    def run_command(line: str) -> None:
        cli.main(
            [
                arg.replace("DATA", small_data_dir).replace("TMP", str(tmp_path))
                for arg in shlex.split(line)
            ]
        )

    return run_command


def test_queries_command_lists_all_queries_with_descriptions(run, capsys):
    run("queries")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog.discover_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_archived_responses_support_field_backfill_and_replay(spark, run, tmp_path):
    run("adopt TMP/store --tables DATA")
    run("archive-responses TMP/store --responses DATA/service_responses.parquet")
    run("backfill-field TMP/store --field siteNote.text --column site_note")
    run("queue-replays TMP/store --to TMP/queue")
    run("stream-replays TMP/store --source TMP/queue --checkpoint TMP/checkpoint")
    backfilled_ticket = (
        Store(spark, str(tmp_path / "store"))
        .tickets.read()
        .dropna(subset="site_note")
        .first()
    )
    run(
        f"find-tickets TMP/store --ids {backfilled_ticket.receipt_id} unknown --to TMP/found"
    )
    assert values(spark.read.parquet(str(tmp_path / "found")), "site_note") == [
        backfilled_ticket.site_note
    ]


def test_run_logs_row_count_and_cleans_up_checkpoints(spark, run, tmp_path, caplog):
    checkpoints_before = set(os.listdir(spark.conf.get("spark.checkpoint.dir")))
    run("query invoice_link_cleanup DATA --to TMP/links")
    row_count = spark.read.parquet(str(tmp_path / "links")).count()
    assert row_count and re.search(
        f"Wrote {row_count} rows to .*/invoice_links/", caplog.text
    )
    assert set(os.listdir(spark.conf.get("spark.checkpoint.dir"))) == checkpoints_before


def test_sql_command_exposes_tables_and_current_and_legacy_reports(
    spark, run, small_data_dir, tmp_path
):
    run("adopt TMP/store --tables DATA")
    statement = """
        SELECT (SELECT count(*) FROM tickets) - (SELECT sum(ticket_count) FROM ticket_quarterly_scorecard) AS unscored,
               (SELECT count(*) FROM legacy_latest_tickets)
                   - (SELECT sum(ticket_count) FROM legacy_buyer_report) AS lost,
               (SELECT count(*) FROM quarantine) AS set_aside"""
    run(f"sql TMP/store --statement '{statement}' --to TMP/answer")
    assert values(spark.read.parquet(str(tmp_path / "answer"))) == [(0, 0, 0)]
    for name in ("joined_monthly_wide", "legacy_invoice_monthly_by_id"):
        assert_same_rows(
            spark.table(name), run_sql(small_data_dir, catalog.load_reference_sql(name))
        )


def test_rebuild_from_backfill_archive_matches_reference_sql(
    spark, run, small_data_dir, tmp_path
):
    input_args = "--service DATA/receipts.parquet --parties DATA/parties.parquet"
    run(f"backfill TMP/first {input_args} --start 2025-01-01 --end 2026-05-25")
    run("rebuild TMP/second --archive TMP/first/archive")
    rebuilt = Store(spark, str(tmp_path / "second")).tickets.read().drop(*AUDIT_COLUMNS)
    assert_same_rows(
        rebuilt,
        run_sql(small_data_dir, catalog.load_reference_sql("ticket_history_backfill")),
    )


def test_legacy_reports_read_store_logs(spark, run, tmp_path):
    run(
        "append-ticket-log TMP/store --create --receipts DATA/receipts.parquet --table command_line_tickets"
    )
    run(
        "append-invoice-log TMP/store --workbooks DATA/invoice_workbooks.parquet --table command_line_invoices"
    )
    run("refresh-legacy-reports TMP/store")
    for report in ("legacy_supplier_report", "legacy_invoice_monthly"):
        assert not spark.table(report).isEmpty()
        run(f"query {report} TMP/store --to TMP/{report} --format csv")
        assert not spark.read.csv(str(tmp_path / report), header=True).isEmpty()


@pytest.mark.parametrize(
    ("command", "source", "table"),
    [
        ("stream-tickets", "receipts", "tickets"),
        ("stream-invoices", None, "invoices"),
        ("stream-status-totals", "receipts", "ticket_status_totals"),
        ("stream-latest-invoices", "invoice_log", "latest_invoices"),
        (
            "stream-replays --files DATA/receipt_files.parquet",
            "queue_messages",
            "dead_letters",
        ),
    ],
)
def test_stream_command_populates_target_table(
    spark, run, small_data_dir, tmp_path, command, source, table
):
    if source:
        spark.read.parquet(f"{small_data_dir}/{source}.parquet").write.parquet(
            str(tmp_path / "landing")
        )
    else:
        (tmp_path / "landing").mkdir()
        (tmp_path / "landing" / "report.xlsx").write_bytes(
            make_invoice_report(make_status_row("1"))
        )
    run(
        f"{command} TMP/store --create --source TMP/landing --checkpoint TMP/checkpoint"
    )
    assert not spark.read.parquet(f"{tmp_path}/store/{table}/00000001-*").isEmpty()


def test_backlog_is_processed_in_micro_batches_oldest_first(spark, run, tmp_path):
    (tmp_path / "landing").mkdir()
    for mtime, status in enumerate(["Submitted", "Approved"], 1):
        report_path = tmp_path / "landing" / f"{status}.xlsx"
        report_path.write_bytes(make_invoice_report(make_status_row("1", status)))
        os.utime(report_path, (mtime, mtime))
    run(
        "stream-invoices TMP/store --create --source TMP/landing --checkpoint TMP/checkpoint --files-per-batch 1"
    )
    invoices = Store(spark, str(tmp_path / "store")).invoices
    assert (invoices.version, values(invoices.read(), "status")) == (2, ["Approved"])


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("refresh-reports TMP/mistyped", "no store"),
        (
            "load-tickets TMP/store --create --receipts DATA/tickets.parquet",
            "lacks fetched_at",
        ),
        (
            "sync TMP/store --create --service https://tickets.example/receipts",
            "certificate",
        ),
    ],
)
def test_invalid_arguments_fail_before_any_write(run, tmp_path, line, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(line)
    assert not list(tmp_path.iterdir())
