"""Approximate distinct counts of tickets, invoices and creators, for dashboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from fieldtally.functions.times import month_start

# Log2 of the number of buckets per HyperLogLog (HLL) sketch. Gives a standard error of about 1.6%.
HLL_LG_CONFIG_K = 12

_DISTINCT_COUNT_COLUMNS = {
    "ticket_numbers": "ticket_number",
    "invoice_numbers": "invoice_number",
    "creators": "ticket_created_email",
}


def distinct_volumes(tickets: DataFrame, links: DataFrame) -> DataFrame:
    """Estimate distinct counts per buyer and month, and merge the monthly sketches for per-buyer totals."""
    tickets_with_month = tickets.withColumn(
        "month", month_start("ticket_created_timestamp")
    )
    ticket_rows = tickets_with_month.select(
        "buyer",
        "month",
        "ticket_number",
        "ticket_created_email",
        lit(1).alias("ticket"),
    )
    invoice_rows = links.select("receipt_id", "invoice_number").join(
        tickets_with_month.select("receipt_id", "buyer", "month"), "receipt_id"
    )
    monthly_sketches = (
        ticket_rows.unionByName(invoice_rows, allowMissingColumns=True)
        .groupBy("buyer", "month")
        .agg(
            count("ticket").alias("ticket_count"),
            *(
                _hll_sketch(column).alias(name)
                for name, column in _DISTINCT_COUNT_COLUMNS.items()
            ),
        )
    )
    sketches_by_grain = monthly_sketches.withColumn(
        "grain", explode(lit(["month", "all"]))
    )
    month = when(col("grain") == "month", col("month")).alias("month")
    return sketches_by_grain.groupBy("grain", "buyer", month).agg(
        F.sum("ticket_count").alias("ticket_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    )


def _hll_sketch(column: str) -> Column:
    # HLL sketches ignore empty strings, so hash the values first to count them.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), HLL_LG_CONFIG_K
    )
