"""Compare the queries that read workbooks or assign IDs with row-by-row reference implementations."""

import pytest

from fieldtally import catalog
from fieldtally.plans import queries as plans
from fieldtally.schemas import INVOICES, TICKET_LOG
from fieldtally.streaming import queries as streaming
from tests import row_by_row
from tests.compare import (
    assert_same_rows,
    collect_records,
    run_sql,
    read_table_records,
    values,
)


@pytest.fixture
def workbooks(any_dir) -> dict[str, tuple[str, list[dict]]]:
    files = read_table_records(any_dir, "invoice_workbooks")
    return {file["file_key"]: row_by_row.read_workbook(file) for file in files}


def test_stream_invoice_ingest(spark, any_dir):
    assert_same_rows(
        streaming.stream_invoice_ingest(spark, any_dir),
        row_by_row.load_invoices(any_dir),
    )


def test_legacy_ticket_log_append(spark, any_dir):
    columns = ", ".join(list(TICKET_LOG.columns)[1:])
    raw_channel_sql = f"SELECT * REPLACE (raw_channel AS submission_source) FROM ({catalog.load_reference_sql('cleaned_receipts')})"
    appended = run_sql(
        any_dir, f"SELECT {columns} FROM ({raw_channel_sql}) ORDER BY arrival"
    )
    assert_appended(
        plans.legacy_ticket_log_append(spark, any_dir),
        read_table_records(any_dir, "ticket_log"),
        appended,
    )


def assert_appended(log_df, existing: list[dict], appended: list[dict]) -> None:
    """Assert that log IDs are unique and sort the existing rows first, then the appended rows in order."""
    rows = collect_records(log_df.orderBy("log_id"))
    assert len({row["log_id"] for row in rows}) == len(rows)
    assert_same_rows(rows[: len(existing)], existing)
    assert [
        {name: row[name] for name in appended[0]} for row in rows[len(existing) :]
    ] == appended
