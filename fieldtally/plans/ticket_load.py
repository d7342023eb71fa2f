"""Ticket ingestion jobs: receipt loads, the weekly sync and the historical backfill."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fieldtally.audits.coverage import find_coverage_gaps
from fieldtally.functions.times import MICROS_PER_SECOND
from fieldtally.operators.constraints import accepted
from fieldtally.operators.ids import with_surrogate_ids
from fieldtally.operators.links import (
    LINK_KEY,
    classify_link_candidates,
    explode_invoice_pairs,
)
from fieldtally.operators.narrowing import staged_keys
from fieldtally.operators.parties import (
    extract_parties,
    get_supplier_ids,
    get_new_parties,
)
from fieldtally.operators.tickets import validate_receipts
from fieldtally.operators.upsert import (
    TICKET_UPSERT,
    UpsertRule,
    compute_upsert_changes,
)
from fieldtally.schemas import RECEIPT_ARRIVAL_ORDER, TEXT
from fieldtally.scratch import staged
from fieldtally.sinks import quarantine
from fieldtally.sinks.archive import write_archive
from fieldtally.sinks.store import Store
from fieldtally.sources.messages import parse_fetch_requests
from fieldtally.sources.responses import paginate_receipts
from fieldtally.sources.ticket_service import (
    LOOK_BACK_DAYS,
    REQUEST_COLUMNS,
    TicketService,
    plan_monthly_requests,
    plan_recent_requests,
)
from fieldtally.steps import optional_step, run_concurrently


def sync_recent(
    store: Store,
    service: TicketService,
    as_of: date,
    run_time: datetime,
    look_back_days: int = LOOK_BACK_DAYS,
) -> None:
    """Fetch and load changes within the lookback window for every supplier in the store."""
    requests = plan_recent_requests(
        get_supplier_ids(store.parties.read()), as_of, look_back_days
    )
    fetch_and_load(store, service, requests, run_time)


def backfill_history(
    store: Store,
    service: TicketService,
    parties: DataFrame,
    start: date,
    end: date,
    run_time: datetime,
) -> None:
    """Fetch and load a date range, month by month, for every supplier in ``parties``."""
    fetch_and_load(
        store,
        service,
        plan_monthly_requests(get_supplier_ids(parties), start, end),
        run_time,
    )


def fetch_queued(
    store: Store, service: TicketService, messages: DataFrame, run_time: datetime
) -> None:
    """Fetch and load the data requested by queued messages. Invalid messages are quarantined."""
    with staged(parse_fetch_requests(messages)) as parsed:
        quarantine.set_aside(store, quarantine.invalid_messages(parsed))
        fetch_and_load(
            store,
            service,
            parsed.select(*REQUEST_COLUMNS).dropna(subset="duns").distinct(),
            run_time,
        )


def refetch_gaps(
    store: Store, service: TicketService, messages: DataFrame, run_time: datetime
) -> None:
    """Fetch and load only the days not covered by previous fetch messages, e.g. after a missed weekly sync."""
    requests = (
        find_coverage_gaps(messages)
        .select("duns", "gap_start", "gap_end")
        .toDF(*REQUEST_COLUMNS)
    )
    with staged(requests) as gaps:
        fetch_and_load(store, service, gaps, run_time)


def fetch_and_load(
    store: Store, service: TicketService, requests: DataFrame, run_time: datetime
) -> None:
    """Fetch and load the responses to ``requests``. Failed requests and malformed payloads are quarantined."""
    responses = service.fetch(requests)
    if responses.failed is not None:
        malformed_payloads = quarantine.malformed_payloads(responses.pages)
        quarantine.set_aside(
            store, quarantine.failed_requests(responses.failed), malformed_payloads
        )
    load_receipts(store, responses.receipts, run_time, pages=responses.pages)


def load_receipts(
    store: Store,
    receipts: DataFrame,
    run_time: datetime,
    *,
    pages: DataFrame | None = None
) -> None:
    """Merge receipts and archive them, or their raw ``pages`` if given. An archive failure only emits a warning."""

    def archive_responses() -> None:
        with optional_step("archive the responses"):
            write_archive(
                paginate_receipts(receipts) if pages is None else pages, store.archive
            )

    run_concurrently(
        store.spark,
        archive_responses,
        lambda: merge_receipts(store, receipts, run_time),
    )


def merge_receipts(store: Store, receipts: DataFrame, run_time: datetime) -> None:
    """Clean and validate receipts once, then merge the valid rows and quarantine the invalid ones."""
    with staged(validate_receipts(receipts)) as validated:
        merge_validated_receipts(store, validated, RECEIPT_ARRIVAL_ORDER, run_time)


def merge_validated_receipts(
    store: Store,
    validated: DataFrame,
    arrival: Sequence[str],
    run_time: datetime,
    *extra_quarantine_entries: DataFrame
) -> None:
    """Write tickets, then links, then parties, so that a link is never written before its ticket.

    Each write is derived from the batch rather than the previous write, so a rerun completes an interrupted run.
    This also allows new links and parties to be computed concurrently with the ticket write.
    """
    tickets = accepted(validated)

    def stage_link_candidates(stack: ExitStack) -> DataFrame:
        with compared_with_store(
            store, explode_invoice_pairs(tickets)
        ) as classified_pairs:
            return stack.enter_context(staged(classified_pairs))

    def stage_new_parties(stack: ExitStack) -> DataFrame | None:
        with optional_step("find the new parties"):
            return stack.enter_context(
                staged(new_parties(store, tickets, arrival, run_time))
            )
        return None

    def write_tables() -> None:
        with ExitStack() as stack:
            _, classified_pairs, parties = run_concurrently(
                store.spark,
                lambda: upsert_tickets(store, tickets, arrival, run_time),
                lambda: stage_link_candidates(stack),
                lambda: stage_new_parties(stack),
            )
            add_links(store, classified_pairs, run_time)
            if parties is not None:
                with optional_step("add the new parties"):
                    store.parties.insert(parties)

    def write_quarantine() -> None:
        invalid_receipts = quarantine.invalid_receipts(validated, arrival)
        quarantine.set_aside(
            store,
            invalid_receipts,
            quarantine.overlong_invoice_numbers(explode_invoice_pairs(tickets)),
            *extra_quarantine_entries
        )

    run_concurrently(store.spark, write_tables, write_quarantine)


def upsert_tickets(
    store: Store,
    tickets: DataFrame,
    arrival: Sequence[str],
    run_time: datetime,
    rule: UpsertRule = TICKET_UPSERT,
) -> DataFrame:
    """Upsert valid ticket rows and return the inserted or updated tickets."""
    added_columns = [
        name for name in store.tickets.spec.columns if name not in rule.table.columns
    ]
    batch = tickets.withColumns(dict.fromkeys(added_columns, lit(None).cast(TEXT)))
    with staged_keys(batch, rule.table.key) as keys:
        existing_tickets = store.tickets.read_keys(keys)
        changes = compute_upsert_changes(
            existing_tickets,
            batch,
            rule.widened_to(store.tickets.spec),
            arrival,
            run_time,
        )
        return store.tickets.upsert(changes)


@contextmanager
def compared_with_store(store: Store, pairs: DataFrame) -> Iterator[DataFrame]:
    """Yield the distinct pairs classified against the stored links. The result is valid only inside the context."""
    with staged_keys(pairs, LINK_KEY) as candidate_keys:
        yield classify_link_candidates(
            candidate_keys, store.invoice_links.read_keys(candidate_keys)
        )


def add_links(
    store: Store, classified_pairs: DataFrame, run_time: datetime
) -> DataFrame:
    """Insert pairs with outcome ``added`` and return the new links. Ids start at ``run_time`` in epoch microseconds."""
    new_links = classified_pairs.filter(col("outcome") == "added").withColumn(
        "created_at", lit(run_time)
    )
    id_lower_bound = int(run_time.timestamp()) * MICROS_PER_SECOND
    return store.invoice_links.insert(
        with_surrogate_ids(new_links, "id", store.invoice_links.read(), id_lower_bound)
    )


def new_parties(
    store: Store, tickets: DataFrame, arrival: Sequence[str], run_time: datetime
) -> DataFrame:
    """Return the parties referenced by valid ticket rows that are not yet in the store."""
    return get_new_parties(
        store.parties.read(), extract_parties(tickets, arrival), run_time
    )
