"""Commands that load tickets and invoices into a store."""

from argparse import Namespace
from datetime import date

from fieldtally import schemas
from fieldtally.commands.options import (
    RECEIPTS_OPTION,
    WORKBOOKS_OPTION,
    read_input_messages,
    read_input_receipts,
    get_workbook_source,
    read_input_table,
    job,
    optional,
    output,
    required,
)
from fieldtally.plans import invoice_load, log_load, response_archive, ticket_load
from fieldtally.sinks.store import Store
from fieldtally.sources.live_service import HttpsTransport, LiveService
from fieldtally.sources.ticket_service import (
    LOOK_BACK_DAYS,
    RecordedService,
    TicketService,
)

_LOG_TABLE_OPTION = required(
    "--table", "catalog name of the log; it is created inside the store if absent"
)
_MESSAGES_OPTION = required("--messages", "Parquet table of queue messages")
_SERVICE_OPTIONS = (
    required(
        "--service",
        "https URL of the ticket service, or a Parquet table of receipts to answer from",
    ),
    optional("--certificate", "client certificate file, readable on every executor"),
    optional("--key", "the certificate's private key file"),
)


@job(required("--tables", "folder of existing <table>.parquet, which is never changed"))
def adopt(store: Store, args: Namespace) -> None:
    """Create a new store from existing tables, without copying them."""
    Store.adopt(store.spark, store.root, args.tables)


@job(RECEIPTS_OPTION)
def load_tickets(store: Store, args: Namespace) -> None:
    """Archive delivered receipts and merge them into tickets, links and parties."""
    ticket_load.load_receipts(store, read_input_receipts(store, args), args.run_time)


@job(
    *_SERVICE_OPTIONS,
    optional("--as-of", "default: the run's date", type=date.fromisoformat),
    optional(
        "--look-back-days", "default: %(default)s", type=int, default=LOOK_BACK_DAYS
    ),
)
def sync(store: Store, args: Namespace) -> None:
    """Fetch and load every supplier's recently changed tickets."""
    as_of = args.as_of or args.run_time.date()
    ticket_load.sync_recent(
        store,
        _create_ticket_service(store, args),
        as_of,
        args.run_time,
        args.look_back_days,
    )


@job(
    *_SERVICE_OPTIONS,
    required("--start", "first day", type=date.fromisoformat),
    required("--end", "last day", type=date.fromisoformat),
    optional(
        "--parties",
        "Parquet table that lists the suppliers; default: the store's parties",
    ),
)
def backfill(store: Store, args: Namespace) -> None:
    """Fetch and load every supplier's tickets for a date range, month by month."""
    parties = (
        read_input_table(store, args.parties, schemas.PARTIES)
        if args.parties
        else store.parties.read()
    )
    ticket_load.backfill_history(
        store,
        _create_ticket_service(store, args),
        parties,
        args.start,
        args.end,
        args.run_time,
    )


@job(*_SERVICE_OPTIONS, _MESSAGES_OPTION)
def fetch_queued(store: Store, args: Namespace) -> None:
    """Fetch and load the tickets requested by queued fetch messages."""
    ticket_load.fetch_queued(
        store,
        _create_ticket_service(store, args),
        read_input_messages(store, args),
        args.run_time,
    )


@job(*_SERVICE_OPTIONS, _MESSAGES_OPTION)
def refetch_gaps(store: Store, args: Namespace) -> None:
    """Fetch and load tickets for dates not covered by any previous fetch message."""
    ticket_load.refetch_gaps(
        store,
        _create_ticket_service(store, args),
        read_input_messages(store, args),
        args.run_time,
    )


@job(required("--responses", "Parquet table of recorded calls to the ticket service"))
def archive_responses(store: Store, args: Namespace) -> None:
    """Archive the raw responses of recorded calls, dead-letter permanently failed requests, and count the outcomes."""
    calls = read_input_table(store, args.responses, schemas.SERVICE_RESPONSES)
    output(response_archive.archive_calls(store, calls).groupBy("outcome").count())


@job(
    WORKBOOKS_OPTION,
    optional("--messages", "Parquet table of queue messages; default: load every file"),
)
def load_invoices(store: Store, args: Namespace) -> None:
    """Merge invoice workbooks into the invoice table."""
    workbooks = get_workbook_source(store, args)
    if args.messages:
        invoice_load.load_announced_workbooks(
            store, read_input_messages(store, args), workbooks, args.run_time
        )
    else:
        invoice_load.load_workbooks(store, workbooks.read_all(), args.run_time)


@job(required("--log", "Parquet table of logged invoice statuses"))
def migrate_invoice_log(store: Store, args: Namespace) -> None:
    """Merge the append-only invoice log into the invoice table."""
    log = read_input_table(store, args.log, schemas.INVOICE_LOG)
    invoice_load.migrate_invoice_log(store, log, args.run_time)


@job(RECEIPTS_OPTION, _LOG_TABLE_OPTION)
def append_ticket_log(store: Store, args: Namespace) -> None:
    """Append delivered receipts to the append-only ticket log."""
    log = log_load.open_log(store, schemas.TICKET_LOG, args.table)
    log_load.append_receipts(log, read_input_receipts(store, args))


@job(WORKBOOKS_OPTION, _LOG_TABLE_OPTION)
def append_invoice_log(store: Store, args: Namespace) -> None:
    """Append workbook rows to the append-only invoice log."""
    log = log_load.open_log(store, schemas.INVOICE_LOG, args.table)
    log_load.append_workbooks(log, store, get_workbook_source(store, args).read_all())


def _create_ticket_service(store: Store, args: Namespace) -> TicketService:
    if not args.service.startswith("https://"):
        return RecordedService(
            read_input_table(store, args.service, schemas.RECEIPTS), args.run_time
        )
    if not (args.certificate and args.key):
        raise SystemExit("The ticket service needs --certificate and --key.")
    return LiveService(HttpsTransport(args.service, args.certificate, args.key))
