"""Extract parties (suppliers and buyers) from tickets and resolve their ids by name."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, min_by, struct

from fieldtally.functions.text import strip
from fieldtally.operators.skew import lookup
from fieldtally.schemas import AUDIT_COLUMNS, PARTY_ROLES


def get_supplier_ids(parties: DataFrame) -> DataFrame:
    """Return the ids of the suppliers to fetch tickets for."""
    return parties.filter(col("party_type") == "supplier").select("duns")


def resolve_party_ids(df: DataFrame, parties: DataFrame) -> DataFrame:
    """Add ``supplier_duns`` and ``buyer_duns`` by exact match on the trimmed name. Ties go to the highest id."""
    ids_by_name = parties.groupBy(col("name").alias("_name")).agg(
        F.max("duns").alias("_duns")
    )
    for role in PARTY_ROLES:
        joined = lookup(df.withColumn("_name", strip(role)), ids_by_name, ["_name"])
        df = joined.drop("_name").withColumnRenamed("_duns", f"{role}_duns")
    return df


def extract_parties(tickets: DataFrame, arrival_order: Sequence[str]) -> DataFrame:
    """Return each party's first occurrence in the tickets. Within a response, suppliers rank before buyers."""
    *response_columns, position_column = arrival_order
    party_structs = [
        struct(
            col(f"{role}_duns").alias("duns"),
            col(role).alias("name"),
            lit(role).alias("party_type"),
            struct(*response_columns, lit(rank).alias("rank"), position_column).alias(
                "seen"
            ),
        )
        for rank, role in enumerate(PARTY_ROLES)
    ]
    return (
        tickets.select(inline(array(*party_structs)))
        .dropna(subset=["duns", "name"])
        .groupBy("duns")
        .agg(min_by(struct("name", "party_type"), "seen").alias("first"))
        .select("duns", "first.*")
    )


def get_new_parties(
    parties: DataFrame, candidates: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the rows to insert into the party table. An existing party's name and type are never updated."""
    new_parties = candidates.join(parties, "duns", "left_anti")
    return new_parties.withColumns(dict.fromkeys(AUDIT_COLUMNS, lit(run_time)))
