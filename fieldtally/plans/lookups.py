"""Lookups of current tickets that avoid a full table scan."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from fieldtally.scratch import stage
from fieldtally.sinks.store import Store


def get_tickets_by_id(store: Store, ids: DataFrame) -> DataFrame:
    """Return the tickets whose ``receipt_id`` is in ``ids``. Duplicate ids match once and unknown ids are ignored."""
    return store.tickets.read_keys(stage(ids.select("receipt_id").dropna().distinct()))


def get_tickets_by_supplier_month(
    store: Store, supplier: str | None, month: date
) -> DataFrame:
    """Return the tickets for an exact supplier name that were created in the UTC month of the given date."""
    return store.tickets.read_months([month.replace(day=1)]).filter(
        col("supplier") == supplier
    )


def get_top_supplier(store: Store, month: date) -> str | None:
    """Return the supplier with the most tickets created in ``month``, breaking ties by name in code point order."""
    suppliers = (
        store.tickets.read_months([month.replace(day=1)]).select("supplier").dropna()
    )
    top_row = (
        suppliers.groupBy("supplier").count().orderBy(desc("count"), "supplier").first()
    )
    return top_row and top_row.supplier
