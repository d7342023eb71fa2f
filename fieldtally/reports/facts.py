"""Tickets and invoices as additive facts by supplier, buyer, month and channel.

Every measure is additive, so a report gives the same result on row-level facts as on pre-aggregated
facts. This lets a single table scan feed all of that table's periodic reports.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from fieldtally.functions.numbers import flag, sum_money
from fieldtally.functions.times import elapsed_days, month_start

DIMENSIONS = ("supplier", "buyer", "month", "channel")


def ticket_facts(tickets: DataFrame) -> DataFrame:
    """Return one fact row per ticket, assigned to its creation month."""
    status = col("ticket_status")
    ever_disputed = col("last_disputed_timestamp").isNotNull()
    creation_lag = _days_after_service("ticket_created_timestamp")
    approval_lag = _days_after_service("approved_timestamp")
    return tickets.select(
        "supplier",
        "buyer",
        month_start("ticket_created_timestamp").alias("month"),
        col("submission_source").alias("channel"),
        lit(1).alias("ticket_count"),
        col("total_amount").alias("ticket_amount"),
        creation_lag.alias("submission_lag_days"),
        flag(creation_lag.isNotNull()).alias("submission_lag_count"),
        approval_lag.alias("approval_lag_days"),
        flag(approval_lag.isNotNull()).alias("approval_lag_count"),
        flag(status == "CANCELLED").alias("canceled"),
        flag(ever_disputed).alias("disputed"),
        flag((status == "APPROVED") & ~ever_disputed).alias("approved_without_dispute"),
    )


def invoice_facts(invoices: DataFrame) -> DataFrame:
    """Return one fact row per invoice, assigned to the month of its invoice date."""
    return invoices.select(
        "supplier",
        "buyer",
        month_start("invoice_date").alias("month"),
        col("submission_type").alias("channel"),
        lit(1).alias("invoice_count"),
        col("amount").alias("invoice_amount"),
    )


def aggregate_facts(
    facts: DataFrame, group_keys: Sequence[Column | str] = DIMENSIONS
) -> DataFrame:
    """Sum every measure by ``group_keys``. Spark prunes measures that are unused downstream."""
    measures = [name for name in facts.columns if name not in DIMENSIONS]
    return facts.groupBy(*group_keys).agg(
        *(sum_measure(name).alias(name) for name in measures)
    )


def sum_measure(measure: str, condition: Column | None = None) -> Column:
    """Sum a measure, optionally filtered by ``condition``. The result is null if there are no non-null values."""
    value = col(measure) if condition is None else when(condition, col(measure))
    return sum_money(value) if measure.endswith("_amount") else F.sum(value)


def _days_after_service(timestamp_col: str) -> Column:
    """Return whole days from the service end date to ``timestamp_col``, or null unless it is strictly later."""
    return when(
        col(timestamp_col) > col("service_date_to"),
        elapsed_days("service_date_to", timestamp_col),
    )
