"""Connected components by iterative graph contraction.

Each iteration sorts the edges to co-locate neighbours, computes local components within each bounded
batch of edges, and shuffles by node to find boundary nodes, which belong to several local components.
These connections form the much smaller graph of the next iteration. A local component is labelled with
its lowest-hash node, using a new seed in every iteration, so chains shrink by a constant factor per
iteration regardless of their node ids. The edges of a high-degree node are spread over many batches.
The algorithm stops when there are no boundary nodes or the edges fit in a single batch.
"""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from fieldtally.operators.skew import lookup
from fieldtally.scratch import stage, staged

# Approximate number of edges a task holds in memory at a time.
BATCH_EDGES = 500_000


def connected_components(edges: DataFrame, batch_edges: int = BATCH_EDGES) -> DataFrame:
    """Assign a ``component`` label to every ``node`` in the ``source`` and ``target`` columns.

    The label is an arbitrary node of the component. Fewer iterations are needed if related sources sort together.
    """
    return _label(edges.select("source", "target"), batch_edges, seed=0)


def _label(edges: DataFrame, batch_edges: int, seed: int) -> DataFrame:
    with ExitStack() as stack:
        edges = stack.enter_context(staged(edges))
        num_batches = edges.count() // batch_edges + 1
        local_components = _merge_edges_in_batches(
            edges, num_batches, batch_edges, seed
        )
        if num_batches == 1:
            return stage(local_components.toDF("node", "component"))
        local_components = stack.enter_context(staged(local_components))
        nodes = stage(
            local_components.groupBy("node").agg(
                F.min("piece").alias("component"),
                (F.min("piece") != F.max("piece")).alias("is_contact"),
            )
        )
        labels = nodes.select("node", "component")
        boundary_nodes = nodes.filter("is_contact")
        if boundary_nodes.isEmpty():
            return labels
        contracted_edges = (
            lookup(local_components, boundary_nodes, ["node"], "inner")
            .filter(col("piece") != col("component"))
            .select(col("piece").alias("source"), col("component").alias("target"))
            .distinct()
        )
        merged_components = _label(contracted_edges, batch_edges, seed + 1).toDF(
            "component", "merged"
        )
    relabelled = lookup(labels, merged_components, ["component"])
    return relabelled.select("node", coalesce("merged", "component").alias("component"))


def _merge_edges_in_batches(
    edges: DataFrame, num_batches: int, batch_edges: int, seed: int
) -> DataFrame:
    """Label each ``node`` with its local component (``piece``) per batch. Full batches minimize boundary nodes."""
    sorted_edges = edges.orderBy("source", "target").coalesce(num_batches)
    ranked = sorted_edges.select(
        "*",
        xxhash64(lit(seed), "source").alias("source_rank"),
        xxhash64(lit(seed), "target").alias("target_rank"),
    )
    node_type = edges.schema["source"].dataType.simpleString()
    return ranked.mapInArrow(
        lambda batches: map(_label_batch_components, _rebatch(batches, batch_edges)),
        f"node {node_type}, piece {node_type}",
    )


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        while len(pending) >= size:
            yield pending.slice(0, size)
            pending = pending.slice(size)
    if pending:
        yield pending


def _label_batch_components(edges: pa.Table) -> pa.RecordBatch:
    """Label each node in a batch of edges with the lowest-ranked node reachable within the batch."""
    endpoints = pa.concat_arrays(
        edges["source"].chunks + edges["target"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["source_rank"].to_numpy(), edges["target_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    sources, targets = np.split(np.argsort(rank_order)[codes], 2)

    root = np.arange(len(ranks))
    while (root[sources] != root[targets]).any():
        source_roots = root[sources]
        target_roots = root[targets]
        np.minimum.at(
            root,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while (root[root] != root).any():
            root = root[root]

    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch({"node": nodes, "piece": nodes.take(root)})
