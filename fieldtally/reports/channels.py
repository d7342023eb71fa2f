"""Adoption and performance of automated versus manual submission channels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from fieldtally.functions.channels import is_manual
from fieldtally.functions.numbers import flag, percent
from fieldtally.functions.times import elapsed_days
from fieldtally.schemas import PARTY_ROLES


def channel_share(tickets: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return automated and manual ticket and invoice counts, and the automated share, per supplier and per buyer."""
    counts = _count_by_channel(tickets, "ticket", "submission_source").unionByName(
        _count_by_channel(invoices, "invoice", "submission_type"),
        allowMissingColumns=True,
    )
    roles = array(
        *(struct(lit(role), col(role).alias("party")) for role in PARTY_ROLES)
    )

    def build_share_columns(prefix: str) -> list[Column]:
        auto, manual = (
            zeroifnull(F.sum(f"{prefix}_{channel}")) for channel in ("auto", "manual")
        )
        auto_pct = percent(auto, auto + manual)
        return [
            auto.alias(f"{prefix}_auto"),
            manual.alias(f"{prefix}_manual"),
            auto_pct.alias(f"{prefix}_auto_pct"),
        ]

    return (
        counts.select("*", inline(roles).alias("party_role", "party"))
        .groupBy("party_role", "party")
        .agg(*build_share_columns("ticket"), *build_share_columns("invoice"))
    )


def channel_advantage(tickets: DataFrame) -> DataFrame:
    """Return the differences in rates and lag (manual minus automated) for suppliers that use both channels."""
    manual = is_manual("submission_source")

    def mean_difference(value: Column) -> Column:
        return avg(when(manual, value)) - avg(when(~manual, value))

    return (
        tickets.filter(col("submission_source").isNotNull())
        .groupBy("supplier")
        .agg(
            count_if(~manual).alias("auto_count"),
            count_if(manual).alias("manual_count"),
            mean_difference(
                flag(col("last_disputed_timestamp").isNotNull()) * 100
            ).alias("disputed_gap_pct"),
            mean_difference(
                flag(col("ticket_status").eqNullSafe("CANCELLED")) * 100
            ).alias("canceled_gap_pct"),
            mean_difference(
                elapsed_days("submitted_timestamp", "approved_timestamp")
            ).alias("approval_gap_days"),
        )
        .filter((col("auto_count") > 0) & (col("manual_count") > 0))
    )


def _count_by_channel(df: DataFrame, prefix: str, channel_col: str) -> DataFrame:
    manual = is_manual(channel_col)
    return (
        df.filter(col(channel_col).isNotNull())
        .groupBy(*PARTY_ROLES)
        .agg(
            count_if(~manual).alias(f"{prefix}_auto"),
            count_if(manual).alias(f"{prefix}_manual"),
        )
    )
