"""Estimate the effect of automation, controlling for the mix of suppliers and buyers.

A least-squares fit with trading-pair fixed effects has a closed form for a binary regressor: the average
of the within-pair differences in means, weighted by ``automated * manual / all`` ticket counts. Two
aggregations therefore replace a regression with a dummy variable for every pair.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fieldtally.functions.channels import is_manual
from fieldtally.functions.times import fractional_days

_TRADING_PAIR_KEY = ["supplier_duns", "buyer_duns"]


def estimate_channel_effects(tickets: DataFrame) -> DataFrame:
    """Return each outcome's unadjusted difference in means (automated minus manual) and within-pair effect."""
    outcomes = {
        "submission_days": fractional_days("service_date_to", "submitted_timestamp"),
        "approval_days": fractional_days("submitted_timestamp", "approved_timestamp"),
        "disputed": col("last_disputed_timestamp").isNotNull().cast("double"),
        "canceled": col("ticket_status").eqNullSafe("CANCELLED").cast("double"),
    }
    manual = is_manual("submission_source")
    agg_exprs = [
        agg_func(when(in_channel, value)).alias(
            f"{outcome}_{channel}_{agg_func.__name__}"
        )
        for outcome, value in outcomes.items()
        for channel, in_channel in (("auto", ~manual), ("manual", manual))
        for agg_func in (count, F.sum)
    ]
    pair_stats = (
        tickets.dropna(subset=[*_TRADING_PAIR_KEY, "submission_source"])
        .groupBy(*_TRADING_PAIR_KEY)
        .agg(*agg_exprs)
    )
    return pair_stats.select(
        array(*map(_estimate, outcomes)).alias("estimates")
    ).select(inline("estimates"))


def _estimate(outcome: str) -> Column:
    stats = [
        col(f"{outcome}_{suffix}")
        for suffix in ("auto_count", "auto_sum", "manual_count", "manual_sum")
    ]
    auto_count, _, manual_count, _ = stats
    weight = try_divide(auto_count, auto_count + manual_count) * manual_count
    return struct(
        lit(outcome).alias("outcome"),
        zeroifnull(F.sum(auto_count + manual_count)).alias("ticket_count"),
        _difference_in_means(*map(F.sum, stats)).alias("raw_gap"),
        try_divide(F.sum(weight * _difference_in_means(*stats)), F.sum(weight)).alias(
            "effect"
        ),
    )


def _difference_in_means(
    auto_count: Column, auto_sum: Column, manual_count: Column, manual_sum: Column
) -> Column:
    return try_divide(auto_sum, auto_count) - try_divide(manual_sum, manual_count)
