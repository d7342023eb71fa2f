"""Extract lifecycle events from a receipt's actions array without exploding it."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    lit,
    struct,
    transform,
    try_element_at,
)

CREATING_ACTIONS = ("SAVE", "SUBMIT")


def creation_action(actions: Column) -> Column:
    """Return the last ticket-creating action with sequence 0."""
    return _last_element(
        F.filter(
            actions,
            lambda entry: (entry.actionSequence == 0)
            & entry.action.isin(*CREATING_ACTIONS),
        )
    )


def cancelled_at(actions: Column) -> Column:
    """Return the timestamp string of the last cancellation by array position, regardless of sequence."""
    return _last_element(
        F.filter(actions, lambda entry: entry.action == "CANCEL")
    ).actionDatetime


def last_disputed_at(actions: Column) -> Column:
    """Return the timestamp string of the dispute with the highest sequence.

    A null sequence is treated as 0. Ties are broken by earliest array position.
    """
    ranked_disputes = transform(
        F.filter(actions, lambda entry: entry.action == "DISPUTE"),
        lambda entry, index: struct(
            coalesce(entry.actionSequence, lit(0)),
            -index,
            entry.actionDatetime.alias("time"),
        ),
    )
    return array_max(ranked_disputes).time


def _last_element(entries: Column) -> Column:
    return try_element_at(entries, lit(-1))
