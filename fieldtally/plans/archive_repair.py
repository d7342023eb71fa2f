"""Jobs that repair and rebuild the store from the raw archive.

Each job takes parsed receipt files or parsed pages of the store's own archive, and stages them so parsing runs once.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from fieldtally.operators.links import explode_invoice_pairs, mark_orphans
from fieldtally.operators.narrowing import staged_keys
from fieldtally.operators.tickets import (
    validate_receipts,
    extract_invoice_list_patches,
    is_invoice_list_too_long,
    get_latest_invoice_lists,
    patch_invoice_lists,
)
from fieldtally.plans.ticket_load import (
    add_links,
    compared_with_store,
    merge_validated_receipts,
)
from fieldtally.schemas import ARCHIVE_ARRIVAL_ORDER, TICKETS
from fieldtally.scratch import stage, staged
from fieldtally.sinks import quarantine
from fieldtally.sinks.store import Store
from fieldtally.sources.receipt_files import filter_receipt_rows
from fieldtally.steps import run_concurrently

# The only receipt fields required by a replay or a link backfill.
REPLAY_FIELDS = ("itemID", "invoiceNumber")


def replay_archive(
    store: Store, parsed_archive: DataFrame, run_time: datetime
) -> DataFrame:
    """Patch stored tickets with their latest archived invoice list, add missing links, and return changed tickets."""
    with staged(parsed_archive) as archive, staged_keys(
        extract_invoice_list_patches(archive, ARCHIVE_ARRIVAL_ORDER), TICKETS.key
    ) as keys:
        invoice_lists = get_latest_invoice_lists(archive, ARCHIVE_ARRIVAL_ORDER)
        return apply_invoice_lists(
            store, archive, invoice_lists, store.tickets.read_keys(keys), run_time
        )


def apply_invoice_lists(
    store: Store,
    archive: DataFrame,
    invoice_lists: DataFrame,
    tickets: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Patch tickets with ``invoice_lists`` from ``archive``, add all archived links, and return the changed tickets.

    ``tickets`` must contain the stored rows for every id that has an invoice list in ``archive``.
    """
    patches = extract_invoice_list_patches(archive, ARCHIVE_ARRIVAL_ORDER)
    with compared_with_store(
        store, explode_invoice_pairs(patches)
    ) as link_candidates, staged(link_candidates) as classified_pairs:
        quarantine_entries = [
            quarantine.malformed_receipt_files(archive),
            quarantine.overlong_invoice_lists(
                patches.filter(is_invoice_list_too_long()), ARCHIVE_ARRIVAL_ORDER
            ),
            quarantine.overlong_invoice_numbers(classified_pairs),
        ]
        changed_tickets, _ = run_concurrently(
            store.spark,
            lambda: store.tickets.upsert(
                patch_invoice_lists(tickets, invoice_lists, run_time)
            ),
            lambda: quarantine.set_aside(store, *quarantine_entries),
        )
        add_links(
            store,
            mark_orphans(classified_pairs.filter("outcome = 'added'"), tickets),
            run_time,
        )
    return changed_tickets


def backfill_links(
    store: Store, parsed_archive: DataFrame, run_time: datetime
) -> DataFrame:
    """Insert the archived pairs that are new and have a stored ticket, and return every pair's ``outcome``."""
    with staged(parsed_archive) as archive:
        pairs = explode_invoice_pairs(
            extract_invoice_list_patches(archive, ARCHIVE_ARRIVAL_ORDER)
        )
        with staged_keys(pairs, TICKETS.key) as keys, compared_with_store(
            store, pairs
        ) as link_candidates:
            classified_pairs = stage(
                mark_orphans(link_candidates, store.tickets.read_keys(keys))
            )
        quarantine_entries = [
            quarantine.malformed_receipt_files(archive),
            quarantine.overlong_invoice_numbers(classified_pairs),
        ]
        run_concurrently(
            store.spark,
            lambda: add_links(store, classified_pairs, run_time),
            lambda: quarantine.set_aside(store, *quarantine_entries),
        )
    return classified_pairs


def rebuild_store(store: Store, parsed_archive: DataFrame, run_time: datetime) -> None:
    """Populate an empty store with the archive's tickets, links and parties, as if loaded in arrival order."""
    if not store.tickets.read().isEmpty():
        raise ValueError(
            f"{store.root} already holds tickets; rebuild into a new store."
        )
    with staged(validate_receipts(parsed_archive)) as validated:
        malformed_files = quarantine.malformed_receipt_files(validated)
        merge_validated_receipts(
            store,
            filter_receipt_rows(validated),
            ARCHIVE_ARRIVAL_ORDER,
            run_time,
            malformed_files,
        )
