"""Exact arithmetic for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, when

from fieldtally.schemas import MONEY_TOTAL


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", dividend, divisor)


def ratio(dividend: Column, divisor: Column) -> Column:
    """Divide non-negative integers, rounding half up to one decimal place; null if the divisor is 0.

    Rounding uses integer arithmetic to avoid floating-point errors on ties.
    """
    return when(divisor > 0, integer_divide(dividend * 20 + divisor, divisor * 2) / 10)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded like ``ratio``."""
    return ratio(part * 100, total)


def flag(condition: Column) -> Column:
    """Cast a condition to 1, 0 or null for summing. The sum is null if the condition is null on every row."""
    return condition.cast("long")


def sum_money(amount: Column | str) -> Column:
    """Sum amounts or subtotals and cast to ``MONEY_TOTAL``, the type shared by all reports."""
    return F.sum(amount).cast(MONEY_TOTAL)
