"""Commands that publish reports, run SQL queries, and import or export tables."""

import json
from argparse import Namespace
from datetime import date
from pathlib import Path

from pyspark.sql.functions import col

from fieldtally import schemas
from fieldtally.commands.options import (
    OUTPUT_OPTIONS,
    RECEIPTS_OPTION,
    WORKBOOKS_OPTION,
    read_input_receipts,
    get_workbook_source,
    instant,
    job,
    optional,
    output,
    required,
)
from fieldtally.plans import exchange, lookups, reporting
from fieldtally.sinks.database import Database
from fieldtally.sinks.store import STORED_TABLES, Store

_STORED_SPECS_BY_NAME = {spec.name: spec for spec in STORED_TABLES}
_LEDGER_SPECS_BY_NAME = {spec.name: spec for spec in schemas.LEDGERS}

_DATABASE_OPTION = optional(
    "--database", "catalog database in which to publish views for other sessions"
)
_JDBC_OPTIONS = (
    required("--url", "JDBC URL"),
    optional(
        "--properties",
        "JSON file of JDBC properties, such as user and password",
        type=Path,
    ),
)


@job(_DATABASE_OPTION)
def refresh_reports(store: Store, args: Namespace) -> None:
    """Publish the nine current reports and show their control totals."""
    output(reporting.refresh_reports(store, args.database))


@job(_DATABASE_OPTION)
def refresh_legacy_reports(store: Store, args: Namespace) -> None:
    """Publish the legacy reports built on the append-only logs and show their control totals."""
    output(reporting.refresh_legacy_reports(store, args.database))


@job(
    required(
        "--since", "run time of the first load since the last refresh", type=instant
    ),
    _DATABASE_OPTION,
)
def update_scorecard(store: Store, args: Namespace) -> None:
    """Incrementally update the published monthly scorecard and show the changed rows."""
    changed_tickets_df = store.tickets.read().filter(col("last_updated") >= args.since)
    output(reporting.update_scorecard(store, changed_tickets_df, args.database))


@job(RECEIPTS_OPTION, WORKBOOKS_OPTION, _DATABASE_OPTION)
def load_and_publish(store: Store, args: Namespace) -> None:
    """Load receipts, then workbooks, and publish the dashboard's joined report."""
    inputs = (
        read_input_receipts(store, args),
        get_workbook_source(store, args).read_all(),
    )
    reporting.load_and_publish(store, *inputs, args.run_time, args.database)


@job(
    required("--statement", "Spark SQL; SHOW VIEWS lists what can be queried"),
    *OUTPUT_OPTIONS,
)
def sql(store: Store, args: Namespace) -> None:
    """Run SQL against the store's current tables and their report views."""
    reporting.register_live_views(store)
    output(store.spark.sql(args.statement), args.to, args.format)


@job(
    optional("--ids", "receipt ids", nargs="+"),
    optional("--supplier", "a supplier's exact name, with --month"),
    optional("--month", "any day of the month of creation", type=date.fromisoformat),
    *OUTPUT_OPTIONS,
)
def find_tickets(store: Store, args: Namespace) -> None:
    """Look up current tickets by id, or by supplier and month, using file pruning."""
    if args.ids:
        tickets_df = lookups.get_tickets_by_id(
            store, store.spark.createDataFrame(zip(args.ids), "receipt_id string")
        )
    elif args.supplier and args.month:
        tickets_df = lookups.get_tickets_by_supplier_month(
            store, args.supplier, args.month
        )
    else:
        raise SystemExit("Give --ids, or --supplier and --month.")
    output(tickets_df, args.to, args.format)


@job(required("--to", "a new folder for the CSV files"))
def export_audit(store: Store, args: Namespace) -> None:
    """Export the line-level view of tickets and invoices as CSV."""
    exchange.export_audit(store, args.to)


@job(
    *_JDBC_OPTIONS,
    optional(
        "--source",
        "the stored table; default: %(default)s",
        choices=_STORED_SPECS_BY_NAME,
        default=schemas.INVOICES.name,
    ),
    optional("--table", "its name in the database; default: the same"),
    optional(
        "--timestamp-type",
        "such as DATETIME(6); default: %(default)s",
        default=Database.timestamp_type,
    ),
)
def load_database(store: Store, args: Namespace) -> None:
    """Copy a stored table to a relational database."""
    database = Database(
        store.spark,
        args.url,
        _load_jdbc_properties(args),
        timestamp_type=args.timestamp_type,
    )
    exchange.copy_to_database(
        store, _STORED_SPECS_BY_NAME[args.source], database, args.table
    )


@job(
    *_JDBC_OPTIONS,
    required("--ledger", "which ledger this is", choices=_LEDGER_SPECS_BY_NAME),
    required("--table", "its name in the database"),
    required(
        "--slices",
        "SQL conditions that together cover every row once; one task reads each",
        nargs="+",
    ),
)
def import_ledger(store: Store, args: Namespace) -> None:
    """Import an external ledger into the store over JDBC for the reconciliation audits."""
    database = Database(store.spark, args.url, _load_jdbc_properties(args))
    exchange.import_ledger(
        store, _LEDGER_SPECS_BY_NAME[args.ledger], database, args.table, args.slices
    )


def _load_jdbc_properties(args: Namespace) -> dict[str, str]:
    return json.loads(args.properties.read_text()) if args.properties else {}
