"""Request planning and the client interface for the ticket service.

A request is a row of ``duns``, ``start_date`` and ``end_date`` (null if open-ended). It selects a supplier's
receipts whose last action falls within that inclusive UTC date range.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    last_day,
    least,
    lit,
    make_ym_interval,
    sequence,
)

from fieldtally.functions.parsing import parse_time
from fieldtally.functions.times import utc_date
from fieldtally.sources.responses import paginate_receipts

LOOK_BACK_DAYS = 7
REQUEST_COLUMNS = ("duns", "start_date", "end_date")


@dataclass(frozen=True)
class Responses:
    """The results of a set of requests.

    ``receipts`` has the schema of the receipts table. ``pages`` holds every response, including empty ones, in
    archive format. ``failed`` holds failed requests and their ``error_text``, if the source can fail.
    """

    receipts: DataFrame
    pages: DataFrame
    failed: DataFrame | None = None


class TicketService(Protocol):
    """Interface for fetching receipts from the remote service or from recorded data."""

    def fetch(self, requests: DataFrame) -> Responses:
        """Execute all requests. Failures are reported in the result rather than raised."""


@dataclass(frozen=True)
class RecordedService:
    """Serves requests from recorded receipts, preserving their original fetch timestamps."""

    receipts: DataFrame
    now: datetime

    def fetch(self, requests: DataFrame) -> Responses:
        dated_receipts = self.receipts.withColumn("action_date", last_action_date())
        supplier_dates = dated_receipts.select(
            "supplier_duns", "action_date"
        ).distinct()
        unmatched_requests = requests.join(
            supplier_dates, _request_join_condition(), "left_anti"
        )
        receipts = dated_receipts.join(
            requests, _request_join_condition(), "left_semi"
        ).drop("action_date")
        empty_responses = unmatched_requests.select("duns", lit(self.now)).toDF(
            "supplier_duns", "fetched_at"
        )
        return Responses(receipts, paginate_receipts(receipts, empty_responses))


def plan_recent_requests(
    suppliers: DataFrame, as_of: date, look_back_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Build one open-ended request per supplier, starting ``look_back_days`` before ``as_of``."""
    start = as_of - timedelta(days=look_back_days)
    return suppliers.select("duns", lit(start), lit(None).cast("date")).toDF(
        *REQUEST_COLUMNS
    )


def plan_monthly_requests(suppliers: DataFrame, start: date, end: date) -> DataFrame:
    """Build one request per supplier and calendar month, clamping the first and last month to the range."""
    if start > end:
        raise ValueError(f"The range starts on {start}, after its end on {end}.")
    months = sequence(
        lit(start.replace(day=1)), lit(end), make_ym_interval(months=lit(1))
    )
    return suppliers.select("duns", explode(months).alias("month")).select(
        "duns",
        greatest("month", lit(start)).alias("start_date"),
        least(last_day("month"), lit(end)).alias("end_date"),
    )


def compute_request_volumes(requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Count the receipts and distinct tickets matching each request. ``requests`` must have no duplicates."""
    dated_receipts = receipts.select(
        "supplier_duns", "receipt.itemID", last_action_date().alias("action_date")
    )
    volumes = (
        dated_receipts.join(requests, _request_join_condition())
        .groupBy(*REQUEST_COLUMNS)
        .agg(
            count("*").alias("receipt_count"),
            count_distinct("itemID").alias("ticket_count"),
        )
    )
    count_columns = ("receipt_count", "ticket_count")
    zero_counts = requests.withColumns(dict.fromkeys(count_columns, lit(0)))
    return (
        volumes.unionByName(zero_counts)
        .groupBy(*REQUEST_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )


def last_action_date() -> Column:
    """Return the UTC date of a receipt's last action, which the service filters on."""
    return utc_date(parse_time("receipt.lastActionDatetime"))


def _request_join_condition() -> Column:
    action_date = col("action_date")
    in_range = (action_date >= col("start_date")) & (
        col("end_date").isNull() | (action_date <= col("end_date"))
    )
    # As in skew.lookup, null-safe equality lets Spark split a skewed supplier's partition.
    return col("supplier_duns").eqNullSafe(col("duns")) & in_range
