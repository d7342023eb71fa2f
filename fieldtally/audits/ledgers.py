"""Reconciliation with another system's ticket and invoice ledgers.

A ledger row is matched on a number and both party ids, ignoring case and accents. Each ledger is first
collapsed to one row per such key, so repeated rows never multiply a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    replace,
    struct,
    when,
    zeroifnull,
)

from fieldtally.functions.channels import AUTOMATED
from fieldtally.functions.text import match_key, split_list
from fieldtally.operators.skew import lookup

_MATCH_KEY_COLUMNS = ("number_key", "supplier_key", "buyer_key")
_PARTY_COLUMNS = ("supplier", "buyer")


def aggregate_ticket_ledger(ledger: DataFrame) -> DataFrame:
    """Per match key, the number of ``ledger_rows`` and the greatest invoice operation as ``flipped_id``."""
    return ledger.groupBy(*_match_keys("number", "vendor_duns", "ship_to_duns")).agg(
        count("*").alias("ledger_rows"),
        F.max("invoice_operation_id").alias("flipped_id"),
    )


def aggregate_invoice_ledger(ledger: DataFrame) -> DataFrame:
    """Per match key, the number of ``ledger_rows``."""
    keys = _match_keys("number", "remit_to_duns", "bill_to_duns")
    return ledger.groupBy(*keys).agg(count("*").alias("ledger_rows"))


def reconcile(
    tickets: DataFrame,
    links: DataFrame,
    ticket_ledger: DataFrame,
    invoice_ledger: DataFrame,
) -> DataFrame:
    """Distinct ticket and invoice numbers in the store (``api_``) and the ledgers (``db_``), per party pair.

    Each number is reduced to a row of flags and the flags are counted. Seven distinct counts would
    instead copy every row seven times before the shuffle.
    """
    in_ledger = col("ledger_rows").isNotNull()
    ticket_flags = {
        "api_ticket_cnt": lit(True),
        "api_ticket_cnt_auto": col("submission_source") == AUTOMATED,
        "db_ticket_cnt_auto": in_ledger,
        "api_flipped_ticket_cnt": col("is_listed"),
        "db_flipped_ticket_cnt_auto": col("flipped_id").isNotNull(),
    }
    invoice_flags = {
        "api_flipped_invoice_cnt": lit(True),
        "db_flipped_invoice_cnt_auto": in_ledger,
    }
    counts = [*ticket_flags, *invoice_flags]

    is_listed = col("invoice_number").isNotNull().alias("is_listed")
    ticket_numbers = tickets.select(
        *_PARTY_COLUMNS, *_match_keys("ticket_number"), "submission_source", is_listed
    )
    invoice_numbers = (
        links.select("receipt_id", col("invoice_number").alias("linked_number"))
        .join(tickets, "receipt_id")
        .select(*_PARTY_COLUMNS, *_match_keys("linked_number"))
    )
    flagged_tickets = lookup(
        ticket_numbers, aggregate_ticket_ledger(ticket_ledger), _MATCH_KEY_COLUMNS
    )
    flagged_invoices = lookup(
        invoice_numbers, aggregate_invoice_ledger(invoice_ledger), _MATCH_KEY_COLUMNS
    )
    numbers = (
        flagged_tickets.withColumns(ticket_flags)
        .unionByName(
            flagged_invoices.withColumns(invoice_flags), allowMissingColumns=True
        )
        .groupBy(*_PARTY_COLUMNS, "number_key")
        .agg(*(bool_or(name).alias(name) for name in counts))
    )
    return numbers.groupBy(*_PARTY_COLUMNS).agg(
        *(count(when(col(name), col("number_key"))).alias(name) for name in counts)
    )


def flipped_counts(tickets: DataFrame, invoice_ledger: DataFrame) -> DataFrame:
    """Per party pair, the ledger invoices that tickets' lists point to.

    ``ticket_count`` counts a ticket once per matching ledger row, and once if it has none.
    """
    squeezed = replace("invoice_number", lit(" "))
    listed = tickets.filter(squeezed != "").select(
        "receipt_id", *_PARTY_COLUMNS, *_match_keys(squeezed)
    )
    pieces = listed.withColumn(
        "number_key", explode(array_distinct(split_list("number_key")))
    )
    matched = (
        lookup(
            pieces,
            aggregate_invoice_ledger(invoice_ledger),
            _MATCH_KEY_COLUMNS,
            "inner",
        )
        .groupBy("receipt_id", *_PARTY_COLUMNS)
        .agg(F.sum("ledger_rows").alias("matches"))
    )
    # Every ticket counts once; a matched one adds its further matches.
    both = matched.unionByName(
        tickets.select(*_PARTY_COLUMNS), allowMissingColumns=True
    )
    return (
        both.groupBy(*_PARTY_COLUMNS)
        .agg(
            zeroifnull(F.sum("matches")).alias("auto_flipped_count"),
            F.sum(coalesce(col("matches") - 1, lit(1))).alias("ticket_count"),
        )
        .orderBy(*_PARTY_COLUMNS)
    )


def find_ticket_exceptions(tickets: DataFrame, ticket_ledger: DataFrame) -> DataFrame:
    """Automated tickets that the ledger lacks, or that only one side knows as invoiced."""
    shown = ["receipt_id", "ticket_number", "supplier_duns", "buyer_duns"]
    automated = tickets.filter(col("submission_source") == AUTOMATED).select(
        *shown,
        *_match_keys("ticket_number"),
        col("invoice_number").isNotNull().alias("is_listed")
    )
    in_store = col("is_listed")
    in_ledger = col("flipped_id").isNotNull()
    problem = (
        when(col("ledger_rows").isNull(), "not_in_ledger")
        .when(in_store & ~in_ledger, "flipped_in_store_only")
        .when(in_ledger & ~in_store, "flipped_in_ledger_only")
    )
    return (
        lookup(automated, aggregate_ticket_ledger(ticket_ledger), _MATCH_KEY_COLUMNS)
        .select(
            *shown,
            problem.alias("problem"),
            zeroifnull("ledger_rows").alias("ledger_rows"),
            "flipped_id"
        )
        .filter(col("problem").isNotNull())
    )


def find_invoice_exceptions(
    tickets: DataFrame, links: DataFrame, invoice_ledger: DataFrame
) -> DataFrame:
    """Invoices of automated tickets that the ledger lacks, and ledger invoices that no ticket links to.

    Spellings that match are one invoice, shown by the smallest, with the ``row_count`` of its links or
    ledger rows. Both sides are stacked and aggregated, because a full outer join could not split a hot invoice.
    """
    shown = ("invoice_number", "supplier_duns", "buyer_duns")
    # The ledger need not know the invoices of manual tickets, but they do explain its rows.
    needs_match = (col("submission_source") == AUTOMATED).alias("needs_match")
    linked = (
        links.filter(col("invoice_number") != "")
        .join(tickets.drop("invoice_number"), "receipt_id")
        .select(*shown, needs_match, lit("not_in_ledger").alias("problem"))
    )
    booked = invoice_ledger.select(
        "number", "remit_to_duns", "bill_to_duns", lit(True), lit("not_in_store")
    )
    # An invoice with a null part matches nothing, so its two sides are kept apart.
    side = when(concat(*shown).isNull(), col("problem"))
    return (
        linked.union(booked)
        .groupBy(*_match_keys("invoice_number"), side)
        .agg(
            F.min(when(col("needs_match"), struct(*shown))).alias("shown"),
            when(F.min("problem") == F.max("problem"), F.min("problem")).alias(
                "problem"
            ),
            count_if("needs_match").alias("row_count"),
        )
        .dropna(subset=["shown", "problem"])
        .select("shown.*", "problem", "row_count")
    )


def _match_keys(
    number: Column | str, supplier: str = "supplier_duns", buyer: str = "buyer_duns"
) -> list[Column]:
    return [
        match_key(text).alias(name)
        for text, name in zip((number, supplier, buyer), _MATCH_KEY_COLUMNS)
    ]
