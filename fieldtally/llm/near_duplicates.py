"""Near-duplicate clustering with b-bit MinHash and locality-sensitive hashing (LSH).

Identical texts are deduplicated into one node. Nodes that match on an LSH band share a bucket and form candidate
pairs. Candidates are filtered by their packed signatures and then verified against the full shingle sets.

A component only needs enough edges to connect it, so buckets are not expanded into all pairs. Members are first
compared with their bucket's most central member, which connects large sets of near duplicates in linear time. If a
bucket still spans several components, an exact prefix filter finds the few cross-component pairs that could match.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from fieldtally.llm.arrays import list_array, lengths_to_offsets, slices_by_size
from fieldtally.llm.frames import (
    BLOCK_BYTES,
    Columns,
    join_by_digest,
    deduplicate_texts,
    unused_column_name,
    map_texts,
    stage,
    text_digest,
    text_or_empty,
)
from fieldtally.llm.minhash import SKETCH_COLUMNS, MinHash
from fieldtally.operators.components import connected_components
from fieldtally.operators.skew import lookup

# Approximate number of nodes on each side of a tile in the per-shingle self-join.
TILE_SIZE = 512


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), *, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Cluster near duplicates, adding ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and ``kept`` flags rows with that id.

    Words are split on ASCII whitespace, with A-Z lowercased. Null texts and texts without words have no shingles
    and never match. Matching uses only the text, so rows that share an id may land in different components and
    duplicate rows get the same result. ``component_id`` is null only if every member's id is null. Long texts, empty
    input and other columns follow the package conventions.
    """
    nodes, labels = _cluster_texts(docs, minhash, tile_side)
    component_ids = _with_component_id(nodes.join(labels, "node")).select(
        "node", "component_id"
    )
    assignments = nodes.join(component_ids, "node", "left").select(
        "digest", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )
    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    clustered = join_by_digest(
        docs.drop("kept"), assignments, text_digest()
    ).withColumn("component_id", component_id)
    return clustered.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), *, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return exactly one row per ``group_near_duplicates`` component, with the columns of ``docs``.

    Ties on the smallest id are broken by hash. All rows without words are kept.
    """
    nodes, labels = _cluster_texts(docs, minhash, tile_side)
    matched_nodes = nodes.join(labels, "node")
    sort_key = struct(col("doc_id").isNull(), "doc_id", "digest")
    canonical_nodes = matched_nodes.groupBy("component").agg(
        min_by("node", sort_key).alias("node")
    )
    key_col = unused_column_name(docs, "digest")
    rank_col = unused_column_name(docs, "rank")
    near_duplicates = matched_nodes.join(canonical_nodes, "node", "left_anti").select(
        col("digest").alias(key_col)
    )

    # Texts are shuffled once, by digest, and each task emits only its top-ranked row per digest.
    has_words = text_or_empty().rlike(r"\S")
    dedup_window = Window.partitionBy(key_col).orderBy(
        asc_nulls_last("doc_id"), rank_col
    )
    tiebreaker = xxhash64(to_json(struct("*").dropFields("text")))
    keyed = docs.filter(has_words).withColumns(
        {key_col: text_digest(), rank_col: tiebreaker}
    )
    deduplicated = keyed.withColumn(rank_col, row_number().over(dedup_window)).filter(
        col(rank_col) == 1
    )
    return (
        deduplicated.join(near_duplicates, key_col, "left_anti")
        .drop(key_col, rank_col)
        .union(docs.filter(~has_words))
    )


def _cluster_texts(
    docs: DataFrame, minhash: MinHash, tile_side: int
) -> tuple[DataFrame, DataFrame]:
    """Build the similarity graph and return its nodes and component labels.

    There is one ``node`` per distinct text, with its row count (``rows``) and smallest ``doc_id``. Only nodes with
    an edge get a ``component`` label.
    """
    sketches = map_texts(
        docs.select("doc_id", text_digest().alias("digest"), "text"),
        SKETCH_COLUMNS,
        minhash.sketch,
    )
    nodes = stage(
        sketches.groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("rows"),
            *(first(name).alias(name) for name in ("n_shingles", "bands", "signature")),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    candidates = stage(_bucketed_nodes(nodes).join(deduplicate_texts(docs), "digest"))

    edges = stage(
        _confirm(_pairs_with_centres(candidates, minhash), candidates, minhash)
    )
    labels = connected_components(edges)
    unresolved = stage(_unresolved_nodes(_with_component(candidates, labels), minhash))
    if not unresolved.isEmpty():
        cross_component_pairs = _pairs_across_groups(
            stage(_rarest_shingles(unresolved, minhash)), minhash, tile_side
        )
        labels = connected_components(
            edges.unionByName(_confirm(cross_component_pairs, candidates, minhash))
        )
    return nodes.drop("bands", "signature"), labels


def _with_component_id(nodes: DataFrame) -> DataFrame:
    return lookup(
        nodes,
        nodes.groupBy("component").agg(F.min("doc_id").alias("component_id")),
        ["component"],
        "inner",
    )


def _bucketed_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes that share an LSH bucket, with those ``buckets`` and their total size as ``centrality``."""
    members = nodes.filter("n_shingles > 0").select(
        "node", explode("bands").alias("bucket")
    )
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    bucketed = (
        lookup(members, shared_buckets, ["bucket"], "inner")
        .groupBy("node")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
    )
    return bucketed.join(
        nodes.select("node", "digest", "n_shingles", "signature"), "node"
    )


def _with_component(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _filter_candidate_pairs(pairs: DataFrame, minhash: MinHash) -> DataFrame:
    """Filter (``member``, ``other``) pairs by overlap bound and signature, returning distinct (source, target) rows."""
    member, other = col("member"), col("other")
    min_overlap = minhash.needed_overlap(member.n_shingles, other.n_shingles)
    return (
        pairs.filter(least(member.most_shared, other.most_shared) >= min_overlap)
        .filter(
            minhash.estimate(member.signature, other.signature)
            >= minhash.lowest_plausible_estimate()
        )
        .select(
            least(member.node, other.node).alias("source"),
            greatest(member.node, other.node).alias("target"),
        )
        .distinct()
    )


def _pairs_with_centres(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    member = struct(
        "centrality",
        "node",
        "n_shingles",
        col("n_shingles").alias("most_shared"),
        "signature",
    )
    members = candidates.select(
        explode("buckets").alias("bucket"), member.alias("member")
    )
    centres = members.groupBy("bucket").agg(F.max("member").alias("other"))
    return _filter_candidate_pairs(
        lookup(members, centres, ["bucket"], "inner").filter(
            "member.node <> other.node"
        ),
        minhash,
    )


def _unresolved_nodes(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return nodes in buckets that still span several components, with their ``shingles`` and ``smallest_partner``."""
    members = candidates.select(
        explode("buckets").alias("bucket"), "node", "component", "n_shingles"
    )
    is_mixed = (F.min("component") < F.max("component")) & (count("*") > 2)
    buckets = members.groupBy("bucket").agg(
        is_mixed.alias("is_mixed"), F.min("n_shingles").alias("smallest")
    )
    unresolved = (
        lookup(members, buckets.filter("is_mixed"), ["bucket"], "inner")
        .groupBy("node")
        .agg(F.min("smallest").alias("smallest_partner"))
        .join(
            candidates.select("node", "component", "n_shingles", "signature", "text"),
            "node",
        )
    )

    def compute_shingles(texts: pa.Array) -> Columns:
        sets = minhash.shingle_sets(texts)
        return {
            "shingles": list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets(list(map(len, sets))),
            )
        }

    return map_texts(unresolved, "shingles array<long>", compute_shingles).drop("text")


def _rarest_shingles(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Build the prefix index: each ``shingle`` that could be the rarest a ``member`` shares with a near duplicate.

    ``most_shared`` is an upper bound on such a pair's overlap: that shingle plus the member's more frequent ones.
    Shingles common to a whole set of similar texts sort too late to generate pairs among texts that diverge from it.
    """
    postings = nodes.select("node", explode("shingles").alias("shingle"))
    by_frequency = (
        lookup(
            postings,
            postings.groupBy("shingle").count().filter("count > 1"),
            ["shingle"],
            "inner",
        )
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("count", "shingle"))).shingle.alias("shared")
        )
    )
    size = col("n_shingles")
    min_overlap = minhash.needed_overlap(
        size, greatest("smallest_partner", ceil(size * minhash.percent / 100))
    )
    prefix = F.slice(
        "shared", 1, greatest(F.size("shared") - min_overlap + 1, lit(0)).cast("int")
    )
    with_counts = by_frequency.withColumn("n_shared", F.size("shared")).join(
        nodes, "node"
    )
    prefixes = with_counts.select(
        "component", "node", size, "signature", "n_shared", posexplode(prefix)
    )
    member = struct(
        "component", "node", size, expr("n_shared - pos AS most_shared"), "signature"
    )
    return prefixes.select(col("col").alias("shingle"), member.alias("member"))


def _pairs_across_groups(
    prefix_index: DataFrame, minhash: MinHash, tile_side: int
) -> DataFrame:
    """Generate cross-component candidate pairs with a tiled self-join on ``shingle``.

    Each node outside a shingle's largest component is compared with that shingle's nodes in other components.
    """
    shingle_stats = (
        prefix_index.groupBy("shingle", "member.component")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "component")).alias("largest"),
        )
        .filter("size > largest.count")
    )
    postings = lookup(prefix_index, stage(shingle_stats), ["shingle"], "inner").select(
        "shingle",
        "member",
        expr("member.component <> largest.component").alias("is_outsider"),
        ceil(expr("size - largest.count") / tile_side).alias("tile_rows"),
        ceil(col("size") / tile_side).alias("tile_columns"),
    )

    def hash_salt(count_col: str) -> Column:
        return pmod(xxhash64("member.node"), count_col)

    def explode_salts(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    left = postings.filter("is_outsider").select(
        "shingle",
        hash_salt("tile_rows").alias("row"),
        explode_salts("tile_columns").alias("column"),
        "member",
    )
    right = postings.select(
        "shingle",
        explode_salts("tile_rows").alias("row"),
        hash_salt("tile_columns").alias("column"),
        "is_outsider",
        "member",
    )
    joined = left.join(
        right.withColumnRenamed("member", "other"), ["shingle", "row", "column"]
    )
    pairs = joined.filter(
        "member.component <> other.component AND (member.node < other.node OR NOT is_outsider)"
    )
    return _filter_candidate_pairs(pairs, minhash)


def _confirm(pairs: DataFrame, candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold.

    Texts are shuffled instead of shingle sets because they are smaller.
    """
    for side in ("source", "target"):
        pairs = lookup(
            pairs,
            candidates.select("node", "text").toDF(side, f"{side}_text"),
            [side],
            "inner",
        )

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = batch["source_text"], batch["target_text"]
            for rows in slices_by_size(
                sum(pc.binary_length(side).to_numpy() for side in sides), BLOCK_BYTES
            ):
                texts = pa.concat_arrays(
                    [side[rows] for side in sides]
                ).dictionary_encode()
                sets = minhash.shingle_sets(texts.dictionary)
                index_pairs = texts.indices.to_numpy().reshape(2, -1).T
                is_match = [
                    minhash.are_linked(sets[source], sets[target])
                    for source, target in index_pairs
                ]
                yield batch[rows].select(["source", "target"]).filter(is_match)

    return pairs.mapInArrow(verify_pairs, "source long, target long")
