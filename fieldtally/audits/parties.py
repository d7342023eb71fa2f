"""Detect shared and misspelled company names that break name-based matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    max_by,
    struct,
    substr,
    when,
)

from fieldtally.functions.text import strip
from fieldtally.operators.components import connected_components
from fieldtally.operators.invoices import UNKNOWN_BUYER
from fieldtally.operators.similar_names import find_fuzzy_matches
from fieldtally.operators.skew import lookup
from fieldtally.schemas import PARTY_ROLES
from fieldtally.scratch import stage

_ID_NODE, _NAME_NODE = "id:", "name:"


def resolve_identity_groups(parties: DataFrame, tickets: DataFrame) -> DataFrame:
    """Assign each company id to a connected component of ids linked by shared names and renames."""
    mentions = [
        struct(col(f"{role}_duns").alias("duns"), col(role).alias("name"))
        for role in PARTY_ROLES
    ]
    id_name_pairs = tickets.select(inline(array(*mentions))).union(
        parties.select("duns", "name")
    )
    id_node = concat(lit(_ID_NODE), "duns")
    # An id without a name gets a self-loop, so it is still assigned a group.
    name_node = when(col("name") != "", concat(lit(_NAME_NODE), "name")).otherwise(
        id_node
    )
    edges = (
        id_name_pairs.dropna(subset="duns")
        .distinct()
        .select(name_node.alias("source"), id_node.alias("target"))
    )

    duns = when(
        col("node").startswith(_ID_NODE), substr("node", lit(len(_ID_NODE) + 1))
    )
    nodes = connected_components(edges).select("component", duns.alias("duns"))
    groups = nodes.groupBy("component").agg(
        F.min("duns").alias("group_id"),
        count("duns").alias("group_size"),
        count_if(col("duns").isNull()).alias("name_count"),
    )
    return lookup(nodes.dropna(), groups, ["component"], "inner").drop("component")


def suggest_party_names(invoices: DataFrame, parties: DataFrame) -> DataFrame:
    """Return unmatched invoice party names, each with the closest company within edit distance 2, if any."""
    name_counts = (
        invoices.select(explode(array(*PARTY_ROLES)).alias("name"))
        .groupBy("name")
        .count()
    )
    unmatched_names = stage(
        name_counts.groupBy(strip("name").alias("name"))
        .agg(F.sum("count").alias("mentions"))
        .filter(~col("name").isin("", UNKNOWN_BUYER))
        .join(parties.select("name").distinct(), "name", "left_anti")
        .withColumn("wanted", lower("name"))
    )
    companies = parties.groupBy(lower("name").alias("known")).agg(
        F.max(struct("duns", "name")).alias("party")
    )
    best_matches = (
        lookup(
            find_fuzzy_matches(unmatched_names, companies),
            companies,
            ["known"],
            "inner",
        )
        .groupBy("wanted")
        .agg(
            max_by("party", struct(-col("distance"), "party.duns")).alias("party"),
            F.min("distance").alias("distance"),
        )
    )
    return lookup(unmatched_names, best_matches, ["wanted"]).select(
        "name",
        "mentions",
        col("party.duns").alias("suggested_duns"),
        col("party.name").alias("suggested_name"),
        "distance",
    )
