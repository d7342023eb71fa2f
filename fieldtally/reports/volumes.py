"""Monthly ticket and invoice counts and amounts, reported separately and combined.

The joined reports union the ticket and invoice facts and aggregate once. This scans each table once and
needs a single shuffle, whereas a full outer join of two aggregates would need three.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fieldtally.functions.channels import AUTOMATED, MANUAL
from fieldtally.reports.facts import sum_measure

_TICKET_MEASURES = ("ticket_count", "ticket_amount")
_INVOICE_MEASURES = ("invoice_count", "invoice_amount")
_MONTHLY_KEYS = ("supplier", "month", "submission_type")
_MONTHLY_BY_BUYER_KEYS = (*_MONTHLY_KEYS, "buyer")

# Measure column names that dashboards expect in the by-buyer reports.
_BY_BUYER_ALIASES = {
    "invoice_count": "oi_buyer_count",
    "invoice_amount": "oi_amount",
    "ticket_count": "ot_buyer_count",
    "ticket_amount": "ot_amount",
}
# Channels to pivot on, mapped to their column suffixes.
_CHANNEL_SUFFIXES = {AUTOMATED: "auto", MANUAL: "direct_entry"}


def invoice_monthly(invoice_facts: DataFrame) -> DataFrame:
    """Return invoice count and amount per supplier, month and channel, regardless of status."""
    return _aggregate_measures(invoice_facts, _MONTHLY_KEYS, _INVOICE_MEASURES).orderBy(
        *_MONTHLY_KEYS
    )


def invoice_monthly_by_buyer(invoice_facts: DataFrame) -> DataFrame:
    """Return the invoice side of ``joined_monthly_by_buyer``."""
    return _aggregate_measures(
        invoice_facts, _MONTHLY_BY_BUYER_KEYS, _INVOICE_MEASURES
    ).withColumnsRenamed(_BY_BUYER_ALIASES)


def ticket_monthly_by_buyer(ticket_facts: DataFrame) -> DataFrame:
    """Return the ticket side of ``joined_monthly_by_buyer``."""
    return _aggregate_measures(
        ticket_facts, _MONTHLY_BY_BUYER_KEYS, _TICKET_MEASURES
    ).withColumnsRenamed(_BY_BUYER_ALIASES)


def joined_monthly(
    ticket_facts: DataFrame,
    invoice_facts: DataFrame,
    *,
    measure_null_keys: bool = False,
) -> DataFrame:
    """Return invoice and ticket totals per supplier, month and channel, with nulls for a side that has no rows.

    A key containing a null cannot be matched across the two systems, so its row has null measures.
    Set ``measure_null_keys`` to populate them, so that totals reconcile with the source tables.
    """
    condition = None if measure_null_keys else _all_keys_not_null(_MONTHLY_KEYS)
    facts = _union_facts(ticket_facts, invoice_facts)
    return _aggregate_measures(
        facts, _MONTHLY_KEYS, (*_INVOICE_MEASURES, *_TICKET_MEASURES), condition
    ).orderBy(*_MONTHLY_KEYS)


def joined_monthly_by_buyer(
    ticket_facts: DataFrame, invoice_facts: DataFrame
) -> DataFrame:
    """Return ``joined_monthly`` with buyer added to the grouping keys."""
    facts = _union_facts(ticket_facts, invoice_facts)
    measures = (*_INVOICE_MEASURES, *_TICKET_MEASURES)
    totals = _aggregate_measures(
        facts,
        _MONTHLY_BY_BUYER_KEYS,
        measures,
        _all_keys_not_null(_MONTHLY_BY_BUYER_KEYS),
    )
    return totals.withColumnsRenamed(_BY_BUYER_ALIASES)


def joined_monthly_wide(ticket_facts: DataFrame, invoice_facts: DataFrame) -> DataFrame:
    """Return ``joined_monthly`` pivoted by channel, with one row per supplier and month."""
    return _pivot_channels(
        _union_facts(ticket_facts, invoice_facts), ("supplier", "month")
    )


def joined_monthly_by_buyer_wide(
    ticket_facts: DataFrame, invoice_facts: DataFrame
) -> DataFrame:
    """Return ``joined_monthly_wide`` with buyer added to the grouping keys."""
    return _pivot_channels(
        _union_facts(ticket_facts, invoice_facts), ("supplier", "month", "buyer")
    )


def _union_facts(ticket_facts: DataFrame, invoice_facts: DataFrame) -> DataFrame:
    return ticket_facts.unionByName(invoice_facts, allowMissingColumns=True)


def _aggregate_measures(
    facts: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    grouped = facts.withColumnRenamed("channel", "submission_type").groupBy(*keys)
    return grouped.agg(*(sum_measure(name, condition).alias(name) for name in measures))


def _pivot_channels(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys_not_null = _all_keys_not_null(keys)
    pivot_columns = [
        sum_measure(name, keys_not_null & (col("channel") == channel)).alias(
            f"{name}_{suffix}"
        )
        for measures in (_TICKET_MEASURES, _INVOICE_MEASURES)
        for channel, suffix in _CHANNEL_SUFFIXES.items()
        for name in measures
    ]
    return facts.groupBy(*keys).agg(*pivot_columns).orderBy(*keys)


def _all_keys_not_null(keys: Sequence[str]) -> Column:
    return reduce(operator.and_, (col(key).isNotNull() for key in keys))
