"""Check integrity constraints that a database would enforce but Parquet does not."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, when, zeroifnull

from fieldtally.functions.channels import AUTOMATED, MANUAL
from fieldtally.operators.links import LINK_KEY, explode_invoice_pairs
from fieldtally.schemas import PARTY_ROLES


def audit_integrity(
    tickets: DataFrame, invoices: DataFrame, links: DataFrame, parties: DataFrame
) -> DataFrame:
    """Count the checked and violating rows for each rule. Rows with nulls in the checked columns are skipped."""
    channels = (AUTOMATED, MANUAL)
    party_ids = parties.select("duns")
    results = {
        "link_pair_unique": check_unique(links.select(*LINK_KEY)),
        "link_ticket_exists": check_foreign_key(
            links.select("receipt_id"), tickets.select("receipt_id")
        ),
        "party_type_allowed": check_allowed_values(
            parties.select("party_type"), PARTY_ROLES
        ),
        "ticket_supplier_known": check_foreign_key(
            tickets.select("supplier_duns"), party_ids
        ),
        "ticket_buyer_known": check_foreign_key(
            tickets.select("buyer_duns"), party_ids
        ),
        "ticket_channel_allowed": check_allowed_values(
            tickets.select("submission_source"), channels
        ),
        "invoice_channel_allowed": check_allowed_values(
            invoices.select("submission_type"), channels
        ),
    }
    labelled_results = (
        counts.select(lit(rule).alias("rule"), "*") for rule, counts in results.items()
    )
    return reduce(DataFrame.union, labelled_results)


def check_unique(df: DataFrame) -> DataFrame:
    """Check uniqueness, counting every occurrence of a duplicated row as a violation."""
    return _count_violations(_count_by_value(df), col("count") > 1)


def check_foreign_key(df: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Check that each value exists in ``parent_keys``, which must be unique. Both inputs must have one column."""
    joined = _count_by_value(df.toDF("value")).join(
        parent_keys.toDF("key"), col("value") == col("key"), "left"
    )
    return _count_violations(joined, col("key").isNull())


def check_allowed_values(df: DataFrame, allowed: tuple[str, ...]) -> DataFrame:
    """Check that each value of a single-column DataFrame is in ``allowed``."""
    return _count_violations(
        _count_by_value(df.toDF("value")), ~col("value").isin(*allowed)
    )


def find_link_drift(tickets: DataFrame, links: DataFrame) -> DataFrame:
    """Find ticket-invoice pairs that are listed on a ticket but missing from the link table, and vice versa."""
    expected = explode_invoice_pairs(tickets).withColumn("is_listed", lit(True))
    actual = links.select(*LINK_KEY).dropna().withColumn("is_listed", lit(False))
    problem = when(bool_and("is_listed"), "missing_link").when(
        ~bool_or("is_listed"), "stale_link"
    )
    return (
        expected.union(actual)
        .groupBy(*LINK_KEY)
        .agg(problem.alias("problem"))
        .dropna(subset="problem")
    )


def _count_by_value(df: DataFrame) -> DataFrame:
    """Count rows per non-null value. Pre-aggregating prevents skew in downstream joins."""
    return df.dropna().groupBy(*df.columns).count()


def _count_violations(value_counts: DataFrame, is_violation: Column) -> DataFrame:
    return value_counts.select(
        zeroifnull(F.sum("count")).alias("checked_rows"),
        zeroifnull(F.sum(when(is_violation, col("count")))).alias("violating_rows"),
    )
