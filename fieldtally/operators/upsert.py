"""Version-guarded upserts, computed as one aggregation instead of row by row.

Applying rows sequentially leaves each key with the immutable columns of its first row and the mutable
columns of its latest version. Both can be selected with ``min_by`` and ``max_by``, which are partially
aggregated before the shuffle, so even a key with a billion duplicates shuffles only one row per task.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_micros,
    when,
)

from fieldtally.schemas import INVOICES, TICKETS, TableSpec


@dataclass(frozen=True)
class UpsertRule:
    """Defines which columns of a table a newer version overwrites.

    A null version never overwrites, and a row whose version is null is never overwritten.
    """

    table: TableSpec
    version: str
    fixed: tuple[str, ...]
    ties_overwrite: bool = False

    @property
    def changing(self) -> list[str]:
        """The mutable columns, which a newer version overwrites."""
        return [
            name
            for name in self.table.data_columns
            if name not in (*self.table.key, *self.fixed)
        ]

    def widened_to(self, table: TableSpec) -> "UpsertRule":
        """Return a copy of this rule for a table with added columns, treating them as immutable."""
        added_columns = [
            name for name in table.columns if name not in self.table.columns
        ]
        return replace(self, table=table, fixed=(*self.fixed, *added_columns))

    def changing_only(self, *columns: str) -> "UpsertRule":
        """Return a copy of this rule that overwrites only the version column and ``columns``."""
        excluded_columns = [
            name for name in self.changing if name not in (self.version, *columns)
        ]
        return replace(self, fixed=(*self.fixed, *excluded_columns))


TICKET_UPSERT = UpsertRule(
    TICKETS,
    version="last_action_timestamp",
    fixed=(
        "ticket_number",
        "supplier",
        "supplier_duns",
        "buyer",
        "buyer_duns",
        "ticket_created_timestamp",
        "ticket_created_action",
        "ticket_created_name",
        "ticket_created_email",
        "submission_source",
        "href",
        "ingested_at",
    ),
)

# Some existing stores were loaded by a statement that only updated these columns.
TICKET_STATUS_UPSERT = TICKET_UPSERT.changing_only("ticket_status", "total_amount")

INVOICE_UPSERT = UpsertRule(
    INVOICES,
    version="status_date",
    fixed=("supplier_duns", "buyer_duns", "invoice_type"),
    ties_overwrite=True,
)


def compute_current_state(
    df: DataFrame, rule: UpsertRule, arrival: Sequence[str]
) -> DataFrame:
    """Return the result of upserting ``df`` into an empty table in ``arrival`` order. Supports streaming input."""
    aggregated = _aggregate_by_key(df, rule, arrival)
    state = aggregated.select(
        *rule.table.key, "fixed", coalesce("unversioned", "newest").alias("changing")
    )
    return state.select(*rule.table.key, "fixed.*", "changing.*").select(
        *rule.table.data_columns
    )


def compute_upsert_changes(
    current: DataFrame,
    batch: DataFrame,
    rule: UpsertRule,
    arrival: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Return the inserts and updates from upserting ``batch`` into ``current`` in ``arrival`` order.

    No-op updates are excluded. ``last_updated`` is set to ``run_time``, as is ``created_at`` for inserts.
    ``current`` only needs to contain the stored rows whose keys appear in the batch.
    """
    key = list(rule.table.key)
    # A strictly newer version always counts as a change, so the other mutable columns need not be read.
    comparison_columns = rule.changing if rule.ties_overwrite else [rule.version]
    existing = current.select(
        *key,
        struct(*rule.fixed).alias("stored_fixed"),
        struct(*comparison_columns).alias("stored"),
        "created_at",
    )
    is_new = col("stored").isNull()
    changes = (
        _aggregate_by_key(batch, rule, arrival)
        .join(existing, key, "left")
        .filter(is_new | _should_overwrite(rule))
    )
    merged = changes.select(
        *key,
        coalesce("stored_fixed", "fixed").alias("fixed"),
        coalesce(when(is_new, col("unversioned")), "newest").alias("changing"),
        when(is_new, lit(run_time)).otherwise(col("created_at")).alias("created_at"),
        lit(run_time).alias("last_updated"),
    )
    return merged.select("*", "fixed.*", "changing.*").select(*rule.table.columns)


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key when sorted by ``order_by`` ascending, nulls first.

    Spark keeps only each task's top-ranked row per key before the shuffle, so hot keys are safe.
    """
    window = Window.partitionBy(*key).orderBy(*map(desc_nulls_last, order_by))
    ranked = df.withColumn("_rank", row_number().over(window))
    return ranked.filter(col("_rank") == 1).drop("_rank")


def _aggregate_by_key(
    df: DataFrame, rule: UpsertRule, arrival: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per key with three struct columns.

    ``fixed`` comes from the first row to arrive and ``newest`` from the latest version. ``unversioned`` holds
    the first row's mutable columns if its version is null, because such a row is never updated once inserted.
    """
    version = col(rule.version)
    mutable_values = struct(*rule.changing)
    if rule.ties_overwrite:
        latest_values = max_by(
            mutable_values, when(version.isNotNull(), struct(version, *arrival))
        )
    else:
        latest_values = min_by(
            mutable_values,
            when(version.isNotNull(), struct(-unix_micros(version), *arrival)),
        )
    initial_values = struct(
        struct(*rule.fixed).alias("fixed"),
        when(version.isNull(), mutable_values).alias("unversioned"),
    )
    return (
        df.groupBy(*rule.table.key)
        .agg(
            min_by(initial_values, struct(*arrival)).alias("first"),
            latest_values.alias("newest"),
        )
        .select(*rule.table.key, "first.*", "newest")
    )


def _should_overwrite(rule: UpsertRule) -> Column:
    incoming = col("newest")
    existing = col("stored")
    if rule.ties_overwrite:
        return (
            incoming[rule.version] >= existing[rule.version]
        ) & ~incoming.eqNullSafe(existing)
    return incoming[rule.version] > existing[rule.version]
