import json

from fieldtally.plans import maintenance, reporting
from fieldtally.schemas import (
    INVOICE_LOG,
    INVOICE_WORKBOOKS,
    PARTIES,
    QUEUE_MESSAGES,
    RECEIPTS,
)
from fieldtally.sinks import quarantine
from fieldtally.sinks.store import Store
from tests.builders import (
    LATER_RUN_TIME,
    RUN_TIME,
    parse_utc,
    make_dataframe,
    make_invoice_report,
    receipt,
    response,
    make_status_row,
    upload,
)
from tests.compare import values


def workbooks(spark, *rows: list):
    return make_dataframe(
        spark, INVOICE_WORKBOOKS, [upload("report.xlsx", make_invoice_report(*rows))]
    )


def test_invoices_resolve_party_ids_discovered_in_same_run(spark, store):
    receipts = make_dataframe(spark, RECEIPTS, response(receipt("R1")))
    reporting.load_and_publish(
        store, receipts, workbooks(spark, make_status_row("1")), RUN_TIME
    )
    assert values(store.invoices.read(), "supplier_duns", "buyer_duns") == [
        ("007", "B-1")
    ]


def test_maintenance_jobs_are_idempotent(spark, awkward_dir, tmp_path):
    store = Store.adopt(spark, str(tmp_path), awkward_dir)

    def run_maintenance(run_time):
        maintenance.deduplicate_link_table(store)
        maintenance.relabel_invoice_channels(store, run_time)
        return values(store.invoice_links.read()), values(store.invoices.read())

    assert run_maintenance(RUN_TIME) == run_maintenance(LATER_RUN_TIME)
