"""Streaming aggregation of ticket counts and amounts by supplier, channel and status.

A status change must remove the ticket from its previous group, so the job stores each ticket's state.
Each batch adds the new states to the totals and retracts the states they replace.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from fieldtally.functions.numbers import flag, sum_money
from fieldtally.operators.constraints import accepted
from fieldtally.operators.narrowing import staged_keys
from fieldtally.operators.tickets import validate_receipts
from fieldtally.operators.upsert import UpsertRule, compute_upsert_changes
from fieldtally.schemas import (
    AUDIT_COLUMNS,
    MONEY_TOTAL,
    RECEIPT_ARRIVAL_ORDER,
    TEXT,
    TICKETS,
    TableSpec,
)
from fieldtally.scratch import staged
from fieldtally.sinks.store import Store
from fieldtally.streaming.running import StreamSettings

_GROUP_KEYS = ("supplier_duns", "submission_source", "ticket_status")
_STATE_COLUMNS = (
    "receipt_id",
    *_GROUP_KEYS,
    "last_action_timestamp",
    "total_amount",
    *AUDIT_COLUMNS,
)

TICKET_STATES = replace(
    TICKETS,
    name="ticket_states",
    columns={name: TICKETS.columns[name] for name in _STATE_COLUMNS},
    month_of=None,
)
# ``amount_count`` distinguishes a zero total from a group with no non-null amounts left. ``states_version`` is
# the version of the state table that the totals reflect.
STATUS_TOTALS = TableSpec(
    "ticket_status_totals",
    {
        **dict.fromkeys(_GROUP_KEYS, TEXT),
        "ticket_count": LongType(),
        "ticket_amount": MONEY_TOTAL,
        "amount_count": LongType(),
        "states_version": LongType(),
    },
)

_STATE_UPSERT_RULE = UpsertRule(
    TICKET_STATES, "last_action_timestamp", fixed=("supplier_duns", "submission_source")
)


def start_status_totals(
    store: Store, receipts: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Start a stream that updates the totals incrementally. Receipts must be delivered in arrival order."""
    return settings.start(
        receipts, lambda batch: update_totals(store, batch, settings.clock())
    )


def get_current_totals(store: Store) -> DataFrame:
    """Return the totals as of the last completed batch."""
    return store.table(STATUS_TOTALS).read().drop("amount_count", "states_version")


def update_totals(store: Store, receipts: DataFrame, run_time: datetime) -> None:
    """Apply one batch of receipts and publish the totals as the temp view ``ticket_status_totals``."""
    states = store.table(TICKET_STATES)
    totals = store.table(STATUS_TOTALS)
    required_columns = dict.fromkeys(
        [*TICKET_STATES.data_columns, *RECEIPT_ARRIVAL_ORDER, "is_valid"]
    )
    with (
        staged(validate_receipts(receipts).select(*required_columns)) as validated,
        staged_keys(accepted(validated), TICKET_STATES.key) as keys,
        staged(states.read_keys(keys)) as existing,
        staged(
            compute_upsert_changes(
                existing,
                accepted(validated),
                _STATE_UPSERT_RULE,
                RECEIPT_ARRIVAL_ORDER,
                run_time,
            )
        ) as changes,
    ):
        # Totals are written first. If they are ahead of the state table, the previous attempt at this batch
        # failed between the two writes, and the deltas must not be applied again.
        next_version = states.version + 1
        if (
            not changes.isEmpty()
            and totals.read().filter(col("states_version") == next_version).isEmpty()
        ):
            superseded = existing.join(changes, "receipt_id", "left_semi")
            new_totals = _apply_deltas(
                totals.read(),
                _build_signed_deltas(changes, 1),
                _build_signed_deltas(superseded, -1),
            )
            totals.replace(new_totals.withColumn("states_version", lit(next_version)))
        states.upsert(changes)
    get_current_totals(store).createOrReplaceTempView(STATUS_TOTALS.name)


def _build_signed_deltas(states: DataFrame, sign: int) -> DataFrame:
    amount = col("total_amount")
    return states.select(
        *_GROUP_KEYS, lit(sign), amount * sign, flag(amount.isNotNull()) * sign
    )


def _apply_deltas(
    totals: DataFrame, additions: DataFrame, retractions: DataFrame
) -> DataFrame:
    return (
        totals.drop("states_version")
        .union(additions)
        .union(retractions)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("ticket_count").alias("ticket_count"),
            when(F.sum("amount_count") > 0, sum_money("ticket_amount")).alias(
                "ticket_amount"
            ),
            F.sum("amount_count").alias("amount_count"),
        )
        .filter(col("ticket_count") > 0)
    )
