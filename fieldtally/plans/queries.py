"""Trial runs of each job against a directory of input tables.

Each job writes to a new store in the shared scratch directory. The store is initialized from the input
tables and never modifies them. Results are read back from the written output.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from fieldtally.functions.times import utc_date
from fieldtally.operators.constraints import accepted
from fieldtally.operators.links import LINK_KEY, explode_invoice_pairs
from fieldtally.operators.skew import repartition_small_scan
from fieldtally.operators.tickets import validate_receipts
from fieldtally.operators.upsert import TICKET_STATUS_UPSERT
from fieldtally.plans import (
    archive_repair,
    field_backfill,
    log_load,
    lookups,
    maintenance,
    reporting,
    response_archive,
    ticket_load,
)
from fieldtally.schemas import (
    AUDIT_COLUMNS,
    INVOICE_LOG,
    INVOICE_WORKBOOKS,
    INVOICES,
    PARTIES,
    QUEUE_MESSAGES,
    RECEIPT_ARRIVAL_ORDER,
    RECEIPTS,
    SERVICE_RESPONSES,
    TICKET_LOG,
    TICKETS,
    TableSpec,
)
from fieldtally.scratch import new_scratch_path, staged
from fieldtally.sinks import archive, quarantine
from fieldtally.sinks.logs import LogTable
from fieldtally.sinks.store import Store
from fieldtally.sources.receipt_files import (
    parse_receipt_files,
    read_receipt_file_table,
)
from fieldtally.sources.tables import get_file_table, read_table
from fieldtally.sources.ticket_service import RecordedService
from fieldtally.trial import (
    HISTORY_START,
    LOOKUP_MONTH,
    RUN_TIME,
    SYNC_DATE,
    create_trial_store,
)


def ticket_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input receipts and return the ticket table."""
    store = create_trial_store(spark, data_dir)
    ticket_load.load_receipts(store, read_table(spark, data_dir, RECEIPTS), RUN_TIME)
    return store.tickets.read()


def ticket_weekly_sync(
    spark: SparkSession, data_dir: str, as_of: date = SYNC_DATE
) -> DataFrame:
    """Run a weekly sync against the recorded receipts and return the ticket table."""
    store = create_trial_store(spark, data_dir)
    ticket_load.sync_recent(
        store, _create_recorded_service(spark, data_dir), as_of, RUN_TIME
    )
    return store.tickets.read().drop(*AUDIT_COLUMNS)


def ticket_history_backfill(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = SYNC_DATE,
) -> DataFrame:
    """Backfill a new ticket table with monthly requests against the recorded receipts, and return it."""
    store = create_trial_store(spark)
    parties = read_table(spark, data_dir, PARTIES)
    ticket_load.backfill_history(
        store, _create_recorded_service(spark, data_dir), parties, start, end, RUN_TIME
    )
    return store.tickets.read().drop(*AUDIT_COLUMNS)


def ticket_gap_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in fetch coverage from the recorded receipts and return the ticket table."""
    store = create_trial_store(spark, data_dir)
    messages = read_table(spark, data_dir, QUEUE_MESSAGES)
    ticket_load.refetch_gaps(
        store, _create_recorded_service(spark, data_dir), messages, RUN_TIME
    )
    return store.tickets.read().drop(*AUDIT_COLUMNS)


def service_response_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the recorded ticket service calls and return each with its outcome and archived response summary."""
    return response_archive.archive_calls(
        create_trial_store(spark),
        repartition_small_scan(read_table(spark, data_dir, SERVICE_RESPONSES)),
    )


def ticket_store_lookup(
    spark: SparkSession,
    data_dir: str,
    fetched_on: date = SYNC_DATE,
    month: date = LOOKUP_MONTH,
) -> DataFrame:
    """Load receipts, then look up the tickets fetched on one day and the top supplier's tickets for ``month``."""
    store = create_trial_store(spark)
    receipts = read_table(spark, data_dir, RECEIPTS)
    store.tickets.replace(read_table(spark, data_dir, TICKETS))
    with staged(validate_receipts(receipts)) as validated:
        ticket_load.upsert_tickets(
            store, accepted(validated), RECEIPT_ARRIVAL_ORDER, RUN_TIME
        )
    ids = receipts.filter(utc_date("fetched_at") == fetched_on).select(
        col("receipt.itemID").alias("receipt_id")
    )
    by_id = lookups.get_tickets_by_id(store, ids).select(
        lit("by_id").alias("lookup"), "*"
    )
    by_supplier = lookups.get_tickets_by_supplier_month(
        store, lookups.get_top_supplier(store, month), month
    )
    return by_id.union(by_supplier.select(lit("by_supplier_month"), "*")).drop(
        *AUDIT_COLUMNS
    )


def ticket_upsert_status_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an upsert in which newer versions update only status, amount and version, and return the ticket table."""
    store = create_trial_store(spark, data_dir)
    with staged(validate_receipts(read_table(spark, data_dir, RECEIPTS))) as validated:
        ticket_load.upsert_tickets(
            store,
            accepted(validated),
            RECEIPT_ARRIVAL_ORDER,
            RUN_TIME,
            TICKET_STATUS_UPSERT,
        )
    return store.tickets.read().drop(*AUDIT_COLUMNS)


def invoice_links_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new ticket-to-invoice pairs from the input receipts and return all links with an ``is_new`` flag."""
    store = create_trial_store(spark, data_dir)
    existing_links = store.invoice_links.read()
    with (
        staged(explode_invoice_pairs(_read_valid_tickets(spark, data_dir))) as pairs,
        ticket_load.compared_with_store(store, pairs) as classified_pairs,
    ):
        new_links = ticket_load.add_links(store, classified_pairs, RUN_TIME)
        quarantine.set_aside(store, quarantine.overlong_invoice_numbers(pairs))
    return _union_with_new_flag(existing_links, new_links).select(*LINK_KEY, "is_new")


def parties_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new parties from the input receipts and return all parties with an ``is_new`` flag."""
    store = create_trial_store(spark, data_dir)
    existing_parties = store.parties.read()
    new_parties = ticket_load.new_parties(
        store, _read_valid_tickets(spark, data_dir), RECEIPT_ARRIVAL_ORDER, RUN_TIME
    )
    return _union_with_new_flag(
        existing_parties, store.parties.insert(new_parties)
    ).drop(*AUDIT_COLUMNS)


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return each ticket's invoice list with a ``changed`` flag."""
    store = create_trial_store(spark, data_dir)
    patched_tickets = archive_repair.replay_archive(
        store, _read_archived_invoice_lists(spark, data_dir), RUN_TIME
    )
    patch_flags = patched_tickets.select("receipt_id", lit(True).alias("is_patched"))
    is_changed = col("is_patched").isNotNull().alias("changed")
    flagged_tickets = store.tickets.read().join(patch_flags, "receipt_id", "left")
    return flagged_tickets.select(
        "receipt_id", "invoice_number", is_changed, "last_action_timestamp"
    )


def invoice_links_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill links and return every archived ticket-to-invoice pair with its outcome."""
    return archive_repair.backfill_links(
        create_trial_store(spark, data_dir),
        _read_archived_invoice_lists(spark, data_dir),
        RUN_TIME,
    )


def ticket_store_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store from the archive alone and return the ticket table."""
    store = create_trial_store(spark)
    archive_repair.rebuild_store(
        store, parse_receipt_files(read_receipt_file_table(spark, data_dir)), RUN_TIME
    )
    return store.tickets.read().drop(*AUDIT_COLUMNS)


def ticket_field_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new ``site_note`` column from the receipt files and archived calls, and return the ticket table."""
    store = create_trial_store(spark, data_dir)
    response_archive.archive_responses(
        store, repartition_small_scan(read_table(spark, data_dir, SERVICE_RESPONSES))
    )
    files = read_receipt_file_table(spark, data_dir)
    pages = archive.read_pages(spark, store.archive)
    field_backfill.backfill_field(
        store, files, pages, "siteNote.text", "site_note", RUN_TIME
    )
    return store.tickets.read()


def invoice_link_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the link table and return it."""
    store = create_trial_store(spark, data_dir)
    maintenance.deduplicate_link_table(store)
    return store.invoice_links.read()


def invoice_channel_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw channel values and return the invoice table."""
    store = create_trial_store(spark, data_dir)
    maintenance.relabel_invoice_channels(store, RUN_TIME)
    return store.invoices.read()


def invoice_party_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing party ids and return each invoice's ids with the number that were filled in."""
    store = create_trial_store(spark, data_dir)
    key = list(INVOICES.key)
    fill_counts = maintenance.repair_party_ids(store, RUN_TIME).select(
        *key, "ids_filled"
    )
    invoices = store.invoices.read().join(fill_counts, key, "left")
    return invoices.select(
        *key,
        "supplier_duns",
        "buyer_duns",
        zeroifnull("ids_filled").alias("ids_filled"),
    )


def legacy_ticket_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every input receipt to the ticket log and return the log."""
    log = _open_scratch_log(create_trial_store(spark, data_dir), TICKET_LOG)
    log_load.append_receipts(log, read_table(spark, data_dir, RECEIPTS))
    return log.read()


def ticket_log_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the ticket log's schema, append the stored tickets, and return old and new rows as one table."""
    log = _open_scratch_log(create_trial_store(spark, data_dir), TICKET_LOG)
    log_load.append_full_tickets(log, read_table(spark, data_dir, TICKETS), RUN_TIME)
    return log.read().select("log_id", *TICKETS.columns)


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each of the nine current reports under its name and return their control totals."""
    return reporting.refresh_reports(create_trial_store(spark, data_dir))


def legacy_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each legacy log-based report under its name and return their control totals."""
    return reporting.refresh_legacy_reports(create_trial_store(spark, data_dir))


def scorecard_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly scorecard, load the input receipts, and return the rows an incremental refresh changes."""
    store = create_trial_store(spark, data_dir)
    reporting.publish_scorecard(store)
    with staged(validate_receipts(read_table(spark, data_dir, RECEIPTS))) as validated:
        changed_tickets = ticket_load.upsert_tickets(
            store, accepted(validated), RECEIPT_ARRIVAL_ORDER, RUN_TIME
        )
    return reporting.update_scorecard(store, changed_tickets)


def _read_valid_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted(validate_receipts(read_table(spark, data_dir, RECEIPTS)))


def _create_recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    return RecordedService(read_table(spark, data_dir, RECEIPTS), RUN_TIME)


def _read_archived_invoice_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_receipt_files(
        read_receipt_file_table(spark, data_dir), archive_repair.REPLAY_FIELDS
    )


def _union_with_new_flag(existing_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    return existing_rows.withColumn("is_new", lit(False)).unionByName(
        new_rows.withColumn("is_new", lit(True))
    )


def _open_scratch_log(store: Store, spec: TableSpec) -> LogTable:
    return log_load.open_log(store, spec, f"{spec.name}_{uuid.uuid4().hex[:12]}")
