"""Supplier scorecards comparing the performance of automated and manual tickets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from fieldtally.functions.numbers import sum_money, percent, ratio
from fieldtally.functions.times import quarter_start
from fieldtally.operators.skew import lookup
from fieldtally.reports.facts import aggregate_facts, ticket_facts

MONTHLY_KEY = ("supplier", "month", "submission_source")
_GROUP_KEYS = ("supplier", "month", "channel")
_OUTCOMES = ("canceled", "disputed", "approved_without_dispute")


def monthly_scorecard(facts: DataFrame) -> DataFrame:
    """Compute count, amount, lags and outcome rates per supplier, month and channel from ticket facts."""
    return _compute_scorecard_metrics(facts).orderBy(*MONTHLY_KEY)


def quarterly_scorecard(monthly: DataFrame) -> DataFrame:
    """Roll the monthly scorecard up to quarters.

    Lags are averages of the rounded monthly means, weighted by each month's total ticket count, so the two
    scorecards can be reconciled manually. See ``turnaround.ticket_turnaround`` for unweighted means.
    """
    ticket_count = F.sum("ticket_count")

    def weighted_mean(name: str) -> Column:
        tenths = F.round(col(name) * 10).cast("long")
        return ratio(F.sum(tenths * col("ticket_count")), ticket_count * 10).alias(name)

    return monthly.groupBy(
        "supplier", quarter_start("month").alias("quarter"), "submission_source"
    ).agg(
        ticket_count.alias("ticket_count"),
        sum_money("ticket_amount").alias("ticket_amount"),
        weighted_mean("avg_submission_lag_days"),
        weighted_mean("avg_approved_days"),
        *(
            column
            for name in _OUTCOMES
            for column in _count_and_rate_columns(name, F.sum(name), ticket_count)
        ),
    )


def scorecard_changes(published: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the monthly rows that differ from ``published``, marked ``insert`` or ``update``.

    ``tickets`` only needs to cover the months affected by a load, but must be complete for those months.
    A ticket's grouping key never changes, so published rows are never deleted.
    """
    recomputed = _compute_scorecard_metrics(ticket_facts(tickets))
    measures = [name for name in recomputed.columns if name not in MONTHLY_KEY]
    previous = published.select(*MONTHLY_KEY, struct(*measures).alias("before"))
    change_type = when(col("before").isNull(), "insert").otherwise("update")
    return (
        lookup(recomputed, previous, MONTHLY_KEY, match_nulls=True)
        .filter(~struct(*measures).eqNullSafe(col("before")))
        .select(*MONTHLY_KEY, change_type.alias("change"), *measures)
    )


def _compute_scorecard_metrics(facts: DataFrame) -> DataFrame:
    return aggregate_facts(facts, _GROUP_KEYS).select(
        "supplier",
        "month",
        col("channel").alias("submission_source"),
        "ticket_count",
        "ticket_amount",
        ratio(col("submission_lag_days"), col("submission_lag_count")).alias(
            "avg_submission_lag_days"
        ),
        ratio(col("approval_lag_days"), col("approval_lag_count")).alias(
            "avg_approved_days"
        ),
        *(
            column
            for name in _OUTCOMES
            for column in _count_and_rate_columns(name, col(name), col("ticket_count"))
        ),
    )


def _count_and_rate_columns(
    name: str, count: Column, ticket_count: Column
) -> tuple[Column, Column]:
    return count.alias(name), percent(count, ticket_count).alias(f"{name}_pct")
