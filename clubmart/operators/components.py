"""Connected components by iterative graph contraction."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clubmart.operators.joins import join_lookup
from clubmart.session import written, written_alone

# Maximum number of Arrow edge batches that a task holds in memory at a time.
BATCHES_PER_CONTRACTION = 50

# Odd multiplier that hashes node IDs into a pseudorandom rank order.
_HASH_MULTIPLIER = np.int64(0x5851F42D4C957F2D)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the bigint ``edges`` (a, b) with the root node of its ``component``.

    In each iteration, every task contracts its local components into their lowest-ranked nodes.
    Roots that share a node are linked to form the next iteration's edges, until no edges remain.
    Paths shrink by a constant factor per iteration, converged components drop out, and a
    high-degree node emits one row per task rather than one per neighbour. Edges are sorted within
    partitions so that task retries produce the same roots. Only the final labels remain on disk.
    """
    return written_alone(edges.sparkSession, lambda: _label_components(edges))


def star_forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the int64 edges (src, dst) and each one's lowest-ranked connected node."""
    endpoints = np.concatenate([src, dst])
    _, first_idx, ranks = np.unique(
        endpoints * _HASH_MULTIPLIER, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_idx]
    edges = ranks.reshape(2, -1)
    parent = np.arange(len(first_idx))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parent]


def _label_components(edges: DataFrame) -> DataFrame:
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = written(
            edges.sortWithinPartitions("a", "b")
            .mapInArrow(_contract, "node bigint, root bigint, rank bigint")
            .groupBy("node")
            .agg(
                expr("min_by(root, rank) AS component"),
                expr("collect_set(root) AS roots"),
            )
        )
        mappings.append(mapping.drop("roots"))
        edges = mapping.selectExpr(
            "component AS a", "explode(array_remove(roots, component)) AS b"
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        root_labels = labels.selectExpr("node AS component", "component AS merged")
        labels = join_lookup(mapping, root_labels, ["component"]).selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return labels


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_CONTRACTION)):
        edges = pa.Table.from_batches(chunk)
        nodes, roots = star_forest(edges["a"].to_numpy(), edges["b"].to_numpy())
        yield pa.record_batch(
            {"node": nodes, "root": roots, "rank": roots * _HASH_MULTIPLIER}
        )
