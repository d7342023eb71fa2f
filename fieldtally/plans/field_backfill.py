"""Backfill a new ticket column from a receipt field that exists only in the raw archives."""

import re
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exists,
    from_json,
    get,
    lit,
    max_by,
    posexplode_outer,
    schema_of_variant,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, VariantType

from fieldtally.functions.archive_names import archived_at
from fieldtally.operators.narrowing import staged_keys
from fieldtally.schemas import TICKETS, record
from fieldtally.scratch import staged
from fieldtally.sinks import quarantine
from fieldtally.sinks.store import Store
from fieldtally.sources.receipt_files import is_broken, parse_receipts
from fieldtally.sources.responses import has_receipts

# Nulls sort first, so a call takes precedence over a file with the same fetch time.
_CANDIDATE_ORDER = ("fetched_at", "is_call", "call_id", "file_key", "item_pos")


def backfill_field(
    store: Store,
    files: DataFrame,
    pages: DataFrame,
    field_path: str,
    column: str,
    run_time: datetime,
) -> DataFrame:
    """Backfill the string ``column`` from ``field_path`` (e.g. ``siteNote.text``) and return the changed tickets.

    The sources are receipt ``files`` and the archive's ``pages``. A value is a candidate only if it is a JSON
    string, and each ticket gets its latest candidate. No tickets are inserted, later loads preserve the column, and
    the backfill is idempotent. Malformed files are quarantined.
    """
    if column in TICKETS.columns or not re.fullmatch("[a-z][a-z0-9_]*", column):
        raise ValueError(
            f"{column!r} must be a plain lower-case name that no declared ticket column has."
        )
    path_parts = field_path.split(".")
    call_candidates = _extract_candidates(
        pages.filter(has_receipts()), col("payload"), path_parts
    ).select(
        "fetched_at",
        lit(True).alias("is_call"),
        "call_id",
        get("positions", "item_pos").alias("item_pos"),
        "offer",
    )
    with staged(_parse_file_candidates(files, path_parts)) as file_candidates:
        quarantine.set_aside(store, quarantine.malformed_receipt_files(file_candidates))
        latest_values = (
            file_candidates.unionByName(call_candidates, allowMissingColumns=True)
            .filter(col("offer.text").isNotNull())
            .groupBy("offer.receipt_id")
            .agg(max_by("offer.text", struct(*_CANDIDATE_ORDER)).alias("_offered"))
        )
        store.tickets.add_text_column(column)
        with staged(latest_values) as staged_values, staged_keys(
            staged_values, TICKETS.key
        ) as keys:
            matched_tickets = store.tickets.read_keys(keys).join(
                staged_values, "receipt_id"
            )
            stale_tickets = matched_tickets.filter(
                ~col("_offered").eqNullSafe(col(column))
            )
            updates = stale_tickets.withColumns(
                {column: col("_offered"), "last_updated": lit(run_time)}
            )
            return store.tickets.upsert(updates)


def _parse_file_candidates(files: DataFrame, path_parts: Sequence[str]) -> DataFrame:
    """Read each file once, returning one row per candidate value, or one row with ``broken_body`` if malformed."""
    body = col("body")
    is_malformed = col("is_broken")
    flagged_files = files.withColumn("is_broken", is_broken(body)).withColumn(
        "broken_body", when(is_malformed, body)
    )
    candidates = _extract_candidates(
        flagged_files, when(~is_malformed, body), path_parts
    ).filter(is_malformed | col("offer.text").isNotNull())
    return candidates.select(
        "file_key",
        archived_at("file_key").alias("fetched_at"),
        "item_pos",
        "offer",
        "broken_body",
    )


def _extract_candidates(
    df: DataFrame, receipts_json: Column, path_parts: Sequence[str]
) -> DataFrame:
    """Explode ``receipts_json`` into one row per receipt, with its ``item_pos`` and a candidate struct, ``offer``.

    An input row with no string at the path is kept with nulls. The field is parsed as a variant to distinguish
    strings from numbers. Ids require a second parse, so they are read only for rows that have a candidate value.
    """
    schema = reduce(
        lambda inner_type, name: record(**{name: inner_type}),
        reversed(path_parts),
        VariantType(),
    )

    def extract_text(receipt: Column) -> Column:
        value = reduce(lambda parent, name: parent[name], path_parts, receipt)
        return when(schema_of_variant(value) == "STRING", value.cast("string"))

    def build_candidate(receipt: Column, text: Column) -> Column:
        return struct(receipt.itemID.alias("receipt_id"), text.alias("text"))

    parsed = df.withColumn(
        "texts", transform(from_json(receipts_json, ArrayType(schema)), extract_text)
    )
    has_text = exists("texts", lambda text: text.isNotNull())
    candidates = when(
        has_text,
        zip_with(parse_receipts(receipts_json, ["itemID"]), "texts", build_candidate),
    )
    return parsed.select(
        *df.columns, posexplode_outer(candidates).alias("item_pos", "offer")
    )
