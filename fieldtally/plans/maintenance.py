"""Compaction and one-off repairs of stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from fieldtally.audits.integrity import check_unique
from fieldtally.operators.invoices import fill_party_ids, relabel_channels
from fieldtally.operators.links import LINK_KEY, deduplicate_links
from fieldtally.scratch import stage
from fieldtally.sinks.store import STORED_TABLES, Store


def compact_store(store: Store) -> list[str]:
    """Compact each table into one snapshot in the store's layout, and return the superseded directories."""
    tables = [table for table in map(store.table, STORED_TABLES) if table.exists()]
    for table in tables:
        table.compact()
    return [directory for table in tables for directory in table.superseded()]


def deduplicate_link_table(store: Store) -> None:
    """Remove duplicate pairs from the link table, and verify uniqueness after the write."""
    written_links = store.invoice_links.replace(
        deduplicate_links(store.invoice_links.read())
    )
    if (
        duplicate_count := check_unique(written_links.select(*LINK_KEY))
        .first()
        .violating_rows
    ):
        raise RuntimeError(
            f"{duplicate_count} links still share their pair with another."
        )


def relabel_invoice_channels(store: Store, run_time: datetime) -> None:
    """Normalize the remaining raw channel values in the invoice table."""
    store.invoices.upsert(relabel_channels(store.invoices.read(), run_time))


def repair_party_ids(store: Store, run_time: datetime) -> DataFrame:
    """Backfill the ids of parties that arrived after their invoices, and return the repaired rows."""
    repaired = stage(
        fill_party_ids(store.invoices.read(), store.parties.read(), run_time)
    )
    store.invoices.upsert(repaired)
    return repaired
