"""A minimal perfect hash function, built by peeling a random 3-hypergraph (Botelho, Pagh and Ziviani).

Each key is an edge over three vertices. The sum of their 2-bit values, modulo 3, selects the vertex assigned to the
key, and that vertex's rank among all assigned vertices is the key's slot. This takes under four bits per key.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np

from fieldtally.llm.arrays import lengths_to_offsets
from fieldtally.llm.hashing import splitmix64

# With at least 1.23 vertices per edge, a random 3-hypergraph is peelable with high probability.
_VERTICES_PER_KEY = 1.25
_UNASSIGNED = 3


@dataclass(frozen=True)
class PerfectHash:
    """``table`` has one row per 64 vertices: their low bits, high bits and the count of preceding assigned vertices."""

    seed: int
    table: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a minimal perfect hash function for distinct 64-bit keys."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("A perfect hash function needs distinct keys.")
        n_vertices = 192 * (int(len(keys) * _VERTICES_PER_KEY) // 192 + 2)
        for seed in count():
            if (
                vertex_values := _assign_vertex_values(
                    _hash_to_vertices(keys, seed, n_vertices), n_vertices
                )
            ) is not None:
                break
        low, high = (
            np.packbits(vertex_values & bit, bitorder="little").view("<u8")
            for bit in (1, 2)
        )
        rank_offsets = lengths_to_offsets(np.bitwise_count(~(low & high)))[:-1].astype(
            "<u8"
        )
        return cls(seed, np.column_stack([low, high, rank_offsets]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Map each of the n known keys to a unique slot in [0, n). Unknown keys get an arbitrary slot in [0, n]."""
        vertices = _hash_to_vertices(keys, self.seed, 64 * len(self.table))
        low, high, rank_offsets = np.moveaxis(self.table[vertices >> 6], -1, 0)
        shifts = (vertices & 63).astype(np.uint64)
        positions = ((low >> shifts & 1) + 2 * (high >> shifts & 1)).sum(axis=1) % 3
        ranks = rank_offsets + np.bitwise_count(
            ~(low & high) & ((np.uint64(1) << shifts) - 1)
        )
        return ranks[np.arange(len(keys)), positions].astype(np.int64)


def _hash_to_vertices(keys: np.ndarray, seed: int, n_vertices: int) -> np.ndarray:
    """Hash each key to three vertices, one in each third of the graph."""
    salts = splitmix64(np.arange(3 * seed + 1, 3 * seed + 4, dtype=np.uint64))
    return (
        splitmix64(keys.view(np.uint64)[:, None] + salts) % (n_vertices // 3)
    ).astype(np.int64) + np.arange(3) * (n_vertices // 3)


def _assign_vertex_values(edges: np.ndarray, n_vertices: int) -> np.ndarray | None:
    """Return the 2-bit value of each vertex, or None if the graph cannot be fully peeled."""
    layers = []
    degrees = np.bincount(edges.ravel(), minlength=n_vertices)
    while len(edges):
        is_leaf = degrees[edges] == 1
        is_peelable = is_leaf.any(axis=1)
        if not is_peelable.any():
            return None
        layers.append((edges[is_peelable], is_leaf[is_peelable].argmax(axis=1)))
        np.subtract.at(degrees, edges[is_peelable].ravel(), 1)
        edges = edges[~is_peelable]

    vertex_values = np.full(n_vertices, _UNASSIGNED)
    for layer, positions in reversed(layers):
        vertex_values[layer[np.arange(len(layer)), positions]] = (
            positions - vertex_values[layer].sum(axis=1)
        ) % 3
    return vertex_values
