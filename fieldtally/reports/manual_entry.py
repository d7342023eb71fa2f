"""Manual ticket entry volumes by user and buyer, and their estimated payroll cost."""

from dataclasses import dataclass
from decimal import Decimal
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, months_between, trunc

from fieldtally.functions.channels import is_manual
from fieldtally.functions.numbers import percent
from fieldtally.functions.times import half_year_start, month_start, utc_date
from fieldtally.operators.skew import lookup
from fieldtally.reports.facts import aggregate_facts
from fieldtally.schemas import MONEY_TOTAL

_NAME = "ticket_created_name"
_EMAIL = "ticket_created_email"


@dataclass(frozen=True)
class EntryEffort:
    """Default time and cost assumptions for manual entry, used when a supplier-specific value is missing."""

    minutes_per_ticket: int = 8
    minutes_per_correction: int = 12
    hourly_cost: Decimal = Decimal("30.00")


def by_user(
    tickets: DataFrame, period: Literal["month", "quarter"] = "quarter"
) -> DataFrame:
    """Count manual tickets with a non-null name (``cn``) or email (``ce``) per supplier, period and creator."""
    period_start = trunc(utc_date("ticket_created_timestamp"), period).alias(period)
    return (
        filter_manual_tickets(tickets)
        .groupBy("supplier", period_start, _NAME, _EMAIL)
        .agg(count(_NAME).alias("cn"), count(_EMAIL).alias("ce"))
        .select("supplier", period, _NAME, "cn", _EMAIL, "ce")
        .orderBy("supplier", period, desc("cn"), _NAME, _EMAIL)
    )


def by_buyer(ticket_facts: DataFrame) -> DataFrame:
    """Return the count and amount of manual tickets per supplier, half-year and buyer."""
    group_keys = ["supplier", half_year_start("month").alias("semiannual"), "buyer"]
    return (
        aggregate_facts(ticket_facts.filter(is_manual("channel")), group_keys)
        .select("supplier", "semiannual", "buyer", "ticket_count", "ticket_amount")
        .orderBy("supplier", "semiannual", desc("ticket_count"), "buyer")
    )


def monthly_ranking(tickets: DataFrame) -> DataFrame:
    """Return each creator's rank and share of manual tickets per supplier and month. Ties share a rank.

    Ranks are computed from a histogram of ticket counts. A group of n tickets has fewer than sqrt(2n)
    distinct counts, which bounds the window partition size regardless of the number of creators.
    """
    group_keys = ["supplier", "month"]
    user_counts = (
        filter_manual_tickets(tickets)
        .groupBy(
            "supplier",
            month_start("ticket_created_timestamp").alias("month"),
            _NAME,
            _EMAIL,
        )
        .agg(count("*").alias("ticket_count"))
    )
    histogram = user_counts.groupBy(*group_keys, "ticket_count").agg(
        count("*").alias("users")
    )
    higher_ranked_users = F.sum("users").over(
        Window.partitionBy(*group_keys).orderBy(desc("ticket_count"))
    ) - col("users")
    group_total = F.sum(col("users") * col("ticket_count")).over(
        Window.partitionBy(*group_keys)
    )
    ranks = histogram.select(
        *group_keys,
        "ticket_count",
        percent(col("ticket_count"), group_total).alias("share_pct"),
        (higher_ranked_users + 1).cast("int").alias("user_rank"),
    )
    return lookup(
        user_counts, ranks, [*group_keys, "ticket_count"], "inner", match_nulls=True
    )


def payroll_cost(
    tickets: DataFrame, entry_costs: DataFrame, defaults: EntryEffort = EntryEffort()
) -> DataFrame:
    """Estimate each supplier's hours and payroll cost for entering manual tickets and correcting disputed ones.

    ``entry_costs`` provides minutes and hourly cost, joined on exact supplier ID. Missing values use ``defaults``.
    """
    month = month_start("ticket_created_timestamp")
    counts_by_supplier_id = (
        filter_manual_tickets(tickets)
        .groupBy("supplier", "supplier_duns")
        .agg(
            count("*").alias("typed"),
            count("last_disputed_timestamp").alias("corrected"),
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
        )
    )
    entry_minutes = col("typed") * coalesce(
        "ticket_minutes", lit(defaults.minutes_per_ticket)
    )
    correction_minutes = col("corrected") * coalesce(
        "correction_minutes", lit(defaults.minutes_per_correction)
    )
    cost = (
        F.sum(
            (entry_minutes + correction_minutes)
            * coalesce("hourly_cost", lit(defaults.hourly_cost))
        )
        / 60
    )
    months = (months_between(F.max("last_month"), F.min("first_month")) + 1).cast("int")
    return (
        lookup(counts_by_supplier_id, entry_costs, ["supplier_duns"])
        .groupBy("supplier")
        .agg(
            F.sum("typed").alias("manual_tickets"),
            F.sum("corrected").alias("corrected_tickets"),
            months.alias("months_spanned"),
            (F.sum(entry_minutes) / 60).alias("entry_hours"),
            (F.sum(correction_minutes) / 60).alias("correction_hours"),
            cost.cast(MONEY_TOTAL).alias("payroll_cost"),
            (cost / months).cast(MONEY_TOTAL).alias("payroll_cost_per_month"),
        )
    )


def filter_manual_tickets(tickets: DataFrame) -> DataFrame:
    """Return tickets from any non-automated channel, excluding those with a null channel."""
    return tickets.filter(is_manual("submission_source"))
