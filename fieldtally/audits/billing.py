"""Reconcile tickets with their invoices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    lit,
    to_json,
    when,
)

from fieldtally.functions.numbers import sum_money
from fieldtally.operators.components import connected_components
from fieldtally.operators.links import LINK_KEY
from fieldtally.operators.skew import lookup

_INVOICE_KEY = ["supplier", "buyer", "invoice_number"]


def join_tickets_to_invoices(
    tickets: DataFrame, links: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return one row per ticket and linked invoice, plus unmatched tickets and invoices.

    Spark cannot split a skewed key in a full outer join, so the three subsets are computed separately and unioned.
    """
    ticket_side = tickets.select(
        "receipt_id",
        "supplier",
        "buyer",
        "ticket_number",
        "ticket_status",
        col("total_amount").alias("ticket_amount"),
    )
    invoice_side = invoices.select(
        *_INVOICE_KEY,
        col("status").alias("invoice_status"),
        "invoice_date",
        col("amount").alias("invoice_amount"),
        lit(True).alias("has_invoice"),
    )
    non_null_links = links.select(*LINK_KEY).filter(col("invoice_number").isNotNull())
    linked_tickets = non_null_links.distinct().join(ticket_side, "receipt_id")
    unlinked_tickets = ticket_side.join(
        non_null_links.select("receipt_id").distinct(), "receipt_id", "left_anti"
    )
    unlinked_invoices = invoice_side.join(
        linked_tickets.select(*_INVOICE_KEY).distinct(), _INVOICE_KEY, "left_anti"
    )
    combined = (
        lookup(linked_tickets, invoice_side, _INVOICE_KEY)
        .unionByName(unlinked_tickets, allowMissingColumns=True)
        .unionByName(unlinked_invoices, allowMissingColumns=True)
    )
    match_status = (
        when(col("receipt_id").isNull(), "invoice_only")
        .when(col("has_invoice"), "matched")
        .otherwise("ticket_only")
    )
    return combined.select(
        *_INVOICE_KEY,
        "receipt_id",
        match_status.alias("match_status"),
        "ticket_number",
        "ticket_status",
        "ticket_amount",
        "invoice_status",
        "invoice_date",
        "invoice_amount",
    )


def aggregate_billing_clusters(
    tickets: DataFrame, links: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Aggregate totals per connected component of linked tickets and invoices, counting each record once."""
    edges = (
        links.select(*LINK_KEY)
        .filter(col("invoice_number") != "")
        .join(tickets.select("receipt_id", "supplier", "buyer").dropna(), "receipt_id")
    )
    # Invoice nodes sort by supplier, buyer and number, so a chain of linked nodes spans only a few batches.
    components = connected_components(
        edges.select(_invoice_node_id(), _ticket_node_id()).toDF("source", "target")
    )

    ticket_nodes = tickets.select(
        _ticket_node_id(), "receipt_id", "supplier", "buyer", "total_amount"
    )
    invoice_nodes = invoices.select(_invoice_node_id(), "invoice_number", "amount")
    nodes = ticket_nodes.unionByName(invoice_nodes, allowMissingColumns=True)
    return (
        components.join(nodes, "node", "left")
        .groupBy("component")
        .agg(
            F.min("receipt_id").alias("cluster_id"),
            F.min("supplier").alias("supplier"),
            F.min("buyer").alias("buyer"),
            count("receipt_id").alias("ticket_count"),
            count_if(col("receipt_id").isNull()).alias("invoice_count"),
            count("invoice_number").alias("stored_invoice_count"),
            sum_money("total_amount").alias("ticket_amount"),
            sum_money("amount").alias("invoice_amount"),
        )
        .drop("component")
    )


def _ticket_node_id() -> Column:
    return concat(lit("#"), "receipt_id").alias("node")


def _invoice_node_id() -> Column:
    return to_json(array(*_INVOICE_KEY)).alias("node")
