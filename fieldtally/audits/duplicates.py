"""Detect duplicate ticket numbers and invoice links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fieldtally.operators.links import LINK_KEY
from fieldtally.operators.skew import SKEW_THRESHOLD_ROWS, lookup, add_group_row_numbers
from fieldtally.scratch import stage


def find_resubmissions(
    tickets: DataFrame, *, include_unnumbered: bool = True
) -> DataFrame:
    """Return every ticket with a duplicate number, with its group size and row number in creation order.

    Tickets with a null number form one group, or are excluded if ``include_unnumbered`` is false. Row numbers are
    computed on only three columns; the rest are joined back for the few tickets that are duplicates.
    """
    order_cols = ["ticket_created_timestamp", "receipt_id"]
    ticket_numbers = tickets.select("ticket_number", *order_cols)
    if not include_unnumbered:
        ticket_numbers = ticket_numbers.dropna(subset="ticket_number")
    duplicates = stage(
        add_group_row_numbers(ticket_numbers, ["ticket_number"], order_cols)
        .filter(col("group_size") > 1)
        .select(
            "receipt_id",
            col("group_size").alias("cnt"),
            col("position").cast("int").alias("created_order"),
        )
    )
    return _shuffle_and_sort(
        tickets.join(duplicates, "receipt_id"), "ticket_number", "created_order"
    )


def find_true_duplicates(
    tickets: DataFrame, *, rows_per_salt: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """For each group of tickets sharing a number and creation timestamp, return every ticket with that number.

    The join fans out to (tickets * groups) rows per number, which Spark cannot estimate. Tickets are therefore
    salted in proportion to that output size, and the groups are replicated for each salt.
    """
    group_sizes = tickets.groupBy("ticket_number", "ticket_created_timestamp").agg(
        count("*").alias("cnt")
    )
    is_duplicate = col("cnt") > 1
    num_salts = least(
        ceil(F.sum("cnt") / rows_per_salt * count_if(is_duplicate)), F.sum("cnt")
    )
    salt_counts = stage(
        group_sizes.groupBy("ticket_number")
        .agg(num_salts.alias("_salts"))
        .filter("_salts > 0")
    )

    replicated_groups = lookup(
        group_sizes.filter(is_duplicate), salt_counts, ["ticket_number"], "inner"
    ).select(
        "ticket_number",
        "cnt",
        explode(sequence(lit(0), col("_salts") - 1)).alias("_salt"),
    )
    num_partitions = int(tickets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_tickets = (
        lookup(tickets, salt_counts, ["ticket_number"], "inner")
        .withColumn("_salt", pmod(xxhash64("receipt_id"), "_salts"))
        .repartition(num_partitions, "ticket_number", "_salt")
    )
    duplicates = salted_tickets.join(
        replicated_groups, ["ticket_number", "_salt"]
    ).select(*tickets.columns, "cnt")
    return duplicates.orderBy("ticket_number", "receipt_id")


def resubmission_count(tickets: DataFrame) -> DataFrame:
    """Count the tickets that reuse a number. The count is null if there are none."""
    return (
        tickets.groupBy("ticket_number")
        .count()
        .select(_surplus_row_count().alias("resubmission_count"))
    )


def count_duplicate_links(links: DataFrame) -> DataFrame:
    """Count redundant link rows and pairs that occur exactly once. Each count is null if there are none."""
    singleton_count = F.sum(when(col("count") == 1, 1))
    pair_counts = links.groupBy(*LINK_KEY).count()
    return pair_counts.select(
        _surplus_row_count().alias("surplus_count"),
        singleton_count.alias("singleton_count"),
    )


def _shuffle_and_sort(df: DataFrame, *order_cols: str) -> DataFrame:
    """Repartition, then sort. A global sort reads its input twice, so shuffling first avoids rescanning all tickets."""
    return df.repartition("receipt_id").orderBy(*order_cols)


def _surplus_row_count() -> Column:
    return F.sum(when(col("count") > 1, col("count") - 1))
