"""The many-to-many links between tickets and invoice numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, min_by, when

from fieldtally.functions.text import split_list, strip
from fieldtally.operators.skew import lookup
from fieldtally.schemas import INVOICE_LINKS

LINK_KEY = ["receipt_id", "invoice_number"]


def explode_invoice_pairs(tickets: DataFrame) -> DataFrame:
    """Explode each ticket's invoice list into one row per trimmed entry, keeping empty entries and duplicates."""
    exploded = tickets.select(
        "receipt_id", explode(split_list("invoice_number")).alias("piece")
    )
    return exploded.select("receipt_id", strip("piece").alias("invoice_number"))


def is_invoice_number_too_long() -> Column:
    """Check whether the invoice number exceeds its maximum length in the link table."""
    return length("invoice_number") > INVOICE_LINKS.widths["invoice_number"]


def classify_link_candidates(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Label distinct candidate pairs with the first ``outcome`` that applies: ``known``, ``too_long`` or ``added``.

    ``links`` only needs to contain the stored links that match a candidate pair.
    """
    existing_pairs = links.select(*LINK_KEY).distinct()
    outcome = (
        when(col("is_known"), "known")
        .when(is_invoice_number_too_long(), "too_long")
        .otherwise("added")
    )
    joined = candidates.join(
        existing_pairs.withColumn("is_known", lit(True)), LINK_KEY, "left"
    )
    return joined.select(*LINK_KEY, outcome.alias("outcome"))


def mark_orphans(classified_pairs: DataFrame, tickets: DataFrame) -> DataFrame:
    """Set ``outcome`` to ``orphan`` for pairs whose ticket is not in ``tickets``."""
    joined = lookup(
        classified_pairs,
        tickets.select("receipt_id", lit(True).alias("has_ticket")),
        ["receipt_id"],
    )
    outcome = when(col("has_ticket"), col("outcome")).otherwise("orphan")
    return joined.select(*LINK_KEY, outcome.alias("outcome"))


def deduplicate_links(links: DataFrame) -> DataFrame:
    """Keep the link with the lowest id for each pair. Links with a null invoice number are all kept."""
    null_invoice_key = when(col("invoice_number").isNull(), col("id"))
    return (
        links.groupBy(*LINK_KEY, null_invoice_key.alias("own_group"))
        .agg(min_by("created_at", "id").alias("created_at"), F.min("id").alias("id"))
        .select(*INVOICE_LINKS.columns)
    )
