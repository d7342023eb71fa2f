"""How long it takes from finished work to submission, approval and invoice."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    when,
)

from fieldtally.functions.numbers import sum_money
from fieldtally.functions.times import elapsed_days, fractional_hours
from fieldtally.schemas import INVOICES

PERCENTILES = (50, 90, 99)
# Percentiles are off by at most one part in this many of a group's tickets.
PERCENTILE_ACCURACY = 2_000


def ticket_turnaround(tickets: DataFrame) -> DataFrame:
    """Mean whole days from service to submission and on to approval, per supplier and channel."""
    to_submission = elapsed_days("service_date_to", "submitted_timestamp")
    to_approval = elapsed_days("submitted_timestamp", "approved_timestamp")
    return tickets.groupBy("supplier", "submission_source").agg(
        count("*").alias("ticket_count"),
        count(to_submission).alias("submission_lag_count"),
        avg(to_submission).alias("avg_service_to_submission_days"),
        count(to_approval).alias("approval_lag_count"),
        avg(to_approval).alias("avg_submission_to_approval_days"),
    )


def invoice_turnaround(invoices: DataFrame) -> DataFrame:
    """Mean whole days from invoice date to the current status, per supplier, channel and status."""
    lag = elapsed_days("invoice_date", "status_date")
    return invoices.groupBy("supplier", "submission_type", "status").agg(
        count("*").alias("invoice_count"),
        count(lag).alias("lag_count"),
        avg(lag).alias("avg_lag_days"),
    )


def approval_lag_percentiles(tickets: DataFrame) -> DataFrame:
    """Typical and slow-tail hours to approval per buyer and channel, from sketches of bounded size."""
    hours = fractional_hours("submitted_timestamp", "approved_timestamp")
    estimates = percentile_approx(
        hours, [rank / 100 for rank in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        tickets.filter(col("approved_timestamp") >= col("submitted_timestamp"))
        .groupBy("buyer", "submission_source")
        .agg(
            count("*").alias("ticket_count"),
            *(
                estimates[index].alias(f"p{rank}_hours")
                for index, rank in enumerate(PERCENTILES)
            ),
        )
    )


def service_to_invoice_cycle(
    tickets: DataFrame, links: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Mean whole days until approved work is first invoiced, per supplier and ticket channel."""
    group = ["supplier", "submission_source"]
    approved = _filter_approved_tickets(tickets)
    # Inner joins can be split on either side, so neither a hot ticket nor a hot invoice holds them up.
    billed = (
        approved.join(links.select("receipt_id", "invoice_number"), "receipt_id")
        .join(
            invoices.select(*INVOICES.key, "invoice_date").dropna(), list(INVOICES.key)
        )
        .groupBy("receipt_id", *group, "service_date_to", "approved_timestamp")
        .agg(F.min("invoice_date").alias("billed_at"))
    )
    both = billed.unionByName(approved.select(*group), allowMissingColumns=True)
    return both.groupBy(*group).agg(
        count_if(col("billed_at").isNull()).alias("approved_count"),
        count("billed_at").alias("invoiced_count"),
        avg(elapsed_days("service_date_to", "billed_at")).alias(
            "avg_service_to_invoice_days"
        ),
        avg(elapsed_days("approved_timestamp", "billed_at")).alias(
            "avg_approval_to_invoice_days"
        ),
    )


def uninvoiced_aging(
    tickets: DataFrame, links: DataFrame, as_of: datetime
) -> DataFrame:
    """Approved tickets with neither an invoice list nor a link, by the days since their approval."""
    age = elapsed_days("approved_timestamp", lit(as_of))
    band = (
        when(age <= 30, "up_to_30")
        .when(age <= 60, "31_to_60")
        .when(age <= 90, "61_to_90")
        .when(age > 90, "over_90")
        .otherwise("unknown")
    )
    linked = links.filter(col("invoice_number") != "").select("receipt_id").distinct()
    return (
        _filter_approved_tickets(tickets.filter(col("invoice_number").isNull()))
        .join(linked, "receipt_id", "left_anti")
        .groupBy("supplier", "buyer", band.alias("age_band"))
        .agg(
            count("*").alias("ticket_count"),
            sum_money("total_amount").alias("ticket_amount"),
        )
    )


def _filter_approved_tickets(tickets: DataFrame) -> DataFrame:
    return tickets.filter(col("ticket_status") == "APPROVED").drop("invoice_number")
