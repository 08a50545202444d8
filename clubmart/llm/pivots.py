"""Near-duplicate detection for embeddings using a pivot-permutation index.

Similar vectors rank a set of reference points (pivots) in nearly the same order. Each vector's
signature lists its nearest pivots, and the vector is added to one posting list for each pair of its
top-ranked pivots. Vectors in the same posting list that share enough pivots become candidates, and
only candidates are joined with their embeddings to compute the exact cosine similarity.

The pivot count grows with the square root of the vector count, which keeps posting lists short.
Long lists are split into tiles, which emit link counts and a spanning forest instead of every link.

A large group of near duplicates gets a pivot near its centroid. The vectors within half the
threshold angle of a pivot form its cluster (the ``crowd`` column). By the triangle inequality they
are all linked, so their links are counted without enumerating pairs, and they are compared only
with vectors outside the cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from clubmart.llm.batches import (
    Columns,
    map_batches,
    repartition_for_compute,
    concat_results,
)
from clubmart.llm.corpus import with_block_ids
from clubmart.llm.vectors import (
    as_matrix,
    count_and_dimensions,
    is_valid_embedding,
    normalize_rows,
)
from clubmart.operators.components import connected_components, star_forest
from clubmart.operators.joins import join_lookup
from clubmart.session import written

# Number of vector-to-pivot cosine similarities a task holds in memory at a time.
COSINE_BATCH_SIZE = 1 << 21

# Safety margin on the cluster membership threshold, so rounding errors cannot create false links.
CLUSTER_MARGIN = 1e-9


@dataclass(frozen=True)
class PivotIndexConfig:
    """Configuration for the pivot-permutation index.

    Attributes:
        max_pivots: Maximum number of vectors to sample, collect and broadcast as pivots.
        signature: Number of nearest pivots in a vector's signature.
        posted: Number of nearest pivots whose pairs are used as posting list keys.
        min_shared: Minimum number of pivots two signatures must share to form a candidate pair.
        block_rows: Maximum number of vectors on one side of a tile.
    """

    max_pivots: int = 1 << 15
    signature: int = 16
    posted: int = 6
    min_shared: int = 7
    block_rows: int = 512


DEFAULT_INDEX_CONFIG = PivotIndexConfig()


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    index: PivotIndexConfig = DEFAULT_INDEX_CONFIG,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links`` (the number of linked rows), ``component_id`` and ``kept`` for
    each input row. ``component_id`` is the smallest id in the component, and ``kept`` flags the row
    with that id. It is null only if every id in the component is null.

    Rows with the same ``label`` are linked if the index retrieves them as candidates and their
    double-precision cosine similarity is at least ``min_cosine``. Exact duplicates, including
    duplicate rows, are always linked. Rows with a null label, or whose ``embedding`` is null, zero
    or contains non-finite values, are never linked. Short vectors are zero-padded, other columns
    are ignored, and empty input produces an empty result.
    """
    is_comparable = is_valid_embedding() & col("label").isNotNull()
    valid_rows = embeddings.filter(is_comparable).select("vec_id", "label", "embedding")
    nodes = written(
        valid_rows.groupBy("label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    pivots = _choose_pivots(nodes, min_cosine, index)
    index = _clamp_index_config(index, len(pivots))
    signatures = written(_compute_signatures(nodes, pivots, min_cosine, index))
    candidates = _candidates(_build_tiles(signatures, index), index)
    verified = _verify_candidates(candidates, nodes, pivots.shape[1], min_cosine)
    links = written(verified.unionByName(_intra_cluster_links(signatures)))

    components = connected_components(
        links.selectExpr("node AS a", "root AS b").filter("a != b")
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    joined = link_counts.join(components, "node").join(
        nodes.select("node", "first_id"), "node"
    )
    min_ids = joined.groupBy("component").agg(F.min("first_id").alias("leader"))
    linked_nodes = written(
        join_lookup(joined.drop("first_id"), min_ids, ["component"], "inner")
    )
    node_results = nodes.join(linked_nodes, "node", "left").selectExpr(
        "label",
        "embedding",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(leader, first_id) AS component_id",
    )

    invalid_rows = embeddings.filter(~is_comparable).selectExpr(
        "vec_id", "0L", "vec_id"
    )
    return (
        valid_rows.join(node_results, ["label", "embedding"])
        .select("vec_id", "n_links", "component_id")
        .union(invalid_rows)
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _choose_pivots(
    nodes: DataFrame, min_cosine: float, index: PivotIndexConfig
) -> np.ndarray:
    """Select well-separated pivots from sampled vectors, adding random directions if needed.

    Near duplicates would rank several pivots inside their group inconsistently, so sampled vectors
    that meet the similarity threshold are averaged into a single pivot.
    """
    count, dimensions = count_and_dimensions(nodes)
    n_target = min(index.max_pivots, 8 * index.signature + math.isqrt(16 * count))
    sample_hash = xxhash64("embedding")
    oversampled = nodes.filter(
        sample_hash / 2.0**64 + 0.5 <= 2 * n_target / max(count, 1)
    )
    sample = (
        oversampled.orderBy(sample_hash)
        .limit(n_target)
        .select("embedding")
        .toArrow()["embedding"]
    )
    random_vectors = np.random.default_rng(0).normal(size=(n_target, dimensions))
    candidates = np.vstack(
        [as_matrix(sample.combine_chunks(), dimensions), random_vectors]
    )

    max_pivot_cosine = min(max(2 * min_cosine**2 - 1, 0.5), 0.95)
    (seeds, sums), n_selected = np.empty((2, n_target, dimensions), np.float32), 0
    for vector in normalize_rows(candidates).astype(np.float32):
        cosines = seeds[:n_selected] @ vector
        if (cosines < max_pivot_cosine).all():
            seeds[n_selected] = sums[n_selected] = vector
            n_selected += 1
        elif cosines.max() >= min_cosine:
            sums[cosines.argmax()] += vector
        if n_selected == n_target:
            break
    return normalize_rows(sums[:n_selected])


def _clamp_index_config(index: PivotIndexConfig, n_pivots: int) -> PivotIndexConfig:
    """Cap the settings at ``n_pivots``, since a low-dimensional space may yield too few pivots."""
    names = ("signature", "posted", "min_shared")
    return replace(
        index, **{name: min(getattr(index, name), n_pivots) for name in names}
    )


def _compute_signatures(
    nodes: DataFrame, pivots: np.ndarray, min_cosine: float, index: PivotIndexConfig
) -> DataFrame:
    """Compute each node's ``signature`` of nearest pivots and its cluster (``crowd``), if any."""
    pivots_bc = nodes.sparkSession.sparkContext.broadcast(pivots)
    step = max(1, COSINE_BATCH_SIZE // len(pivots))
    dimensions = pivots.shape[1]
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2)
    node_cols = ("node", "label", "copies")

    @arrow_udf("signature array<int>, crowd int")
    def rank_pivots(embeddings: pa.Array) -> pa.Array:
        normalized = normalize_rows(as_matrix(embeddings, dimensions))
        signatures = np.empty((len(normalized), index.signature), np.int32)
        for start in range(0, len(normalized), step):
            distances = (
                -normalized[start : start + step].astype(np.float32) @ pivots_bc.value.T
            )
            nearest = np.argpartition(distances, index.signature - 1)[
                :, : index.signature
            ]
            order = np.argsort(np.take_along_axis(distances, nearest, axis=1))
            signatures[start : start + step] = np.take_along_axis(
                nearest, order, axis=1
            )
        centres = normalize_rows(pivots_bc.value[signatures[:, 0]].astype(np.float64))
        is_unclustered = (
            np.vecdot(normalized, centres) < half_angle_cosine + CLUSTER_MARGIN
        )
        offsets = np.arange(len(normalized) + 1) * index.signature
        columns = [
            pa.ListArray.from_arrays(offsets, signatures.ravel()),
            pa.array(signatures[:, 0], mask=is_unclustered),
        ]
        return pa.StructArray.from_arrays(columns, ["signature", "crowd"])

    return nodes.select(*node_cols, rank_pivots("embedding").alias("found")).select(
        *node_cols, "found.*"
    )


def _intra_cluster_links(signatures: DataFrame) -> DataFrame:
    """Return each clustered ``node`` with its intra-cluster ``links`` count and its ``root``."""
    members = signatures.filter("crowd IS NOT NULL").drop("signature")
    clusters = members.groupBy("label", "crowd").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    joined = join_lookup(members, clusters, ["label", "crowd"], "inner")
    return joined.selectExpr("node", "root", "size - copies AS links")


def _build_tiles(signatures: DataFrame, index: PivotIndexConfig) -> DataFrame:
    """Split posting lists into tiles of ``members``: one block, or two divided at ``split``.

    Blocks of the same cluster share a group id (``party``) and are never compared with each other.
    Every other block has its own group id.
    """
    pivot_pairs = ", ".join(
        f"struct(least(signature[{i}], signature[{j}]), greatest(signature[{i}], signature[{j}]))"
        for i, j in combinations(range(index.posted), 2)
    )
    key_cols = ["label", "low", "high"]
    postings = signatures.drop("copies").selectExpr(
        "*", f"inline(array({pivot_pairs})) AS (low, high)"
    )
    blocks = written(
        with_block_ids(postings, [*key_cols, "crowd", "node"], index.block_rows)
        .groupBy(*key_cols, "block", expr("coalesce(-1 - crowd, block) AS party"))
        .agg(expr("sort_array(collect_list(struct(node, signature))) AS members"))
        .drop("block")
    )
    right_blocks = blocks.selectExpr(
        *key_cols, "party AS later_party", "members AS later_members"
    )
    # Few posting lists have multiple groups, so find those before shuffling the member arrays.
    groups = blocks.drop("members").distinct()
    group_pairs = groups.join(
        groups.withColumnRenamed("party", "later_party"), key_cols
    )
    group_pairs = written(group_pairs.filter("party < later_party"))
    tile_expr = "struct(members[0].node AS first, {}[0].node AS other, low, high) AS tile".format
    intra_block = blocks.filter("party >= 0 AND size(members) > 1")
    intra_block = intra_block.selectExpr(tile_expr("members"), "0 AS split", "members")
    cross_block = (
        group_pairs.join(blocks, [*key_cols, "party"])
        .join(right_blocks, [*key_cols, "later_party"])
        .selectExpr(
            tile_expr("later_members"),
            "size(members)",
            "concat(members, later_members)",
        )
    )
    return repartition_for_compute(intra_block.union(cross_block), "tile")


def _candidates(tiles: DataFrame, index: PivotIndexConfig) -> DataFrame:
    """Return the members of each tile that have candidates, each with a bitmask of its candidates.

    Bits are ordered by node id. A pair appears in every posting list that contains both nodes, so
    it is deduplicated by counting it only in the list with the lowest pivot ids.
    """

    def build_pair_mask(signatures: np.ndarray, high: int, split: int) -> np.ndarray:
        pivots, columns = np.unique(signatures, return_inverse=True)
        rows = np.arange(len(signatures))[:, None]
        has_pivot, posted = np.zeros((2, len(signatures), len(pivots)), np.float32)
        has_pivot[rows, columns] = posted[rows, columns[:, : index.posted]] = 1
        posted = posted[:, pivots <= high]
        is_eligible = (rows < split) != (rows.T < split) if split else rows != rows.T
        return (
            is_eligible
            & (posted @ posted.T == 2)
            & (has_pivot @ has_pivot.T >= index.min_shared)
        )

    def find_candidates(batch: pa.RecordBatch) -> Columns:
        members = batch["members"].flatten()
        high_pivots = batch["tile"].field("high").to_pylist()
        signatures = (
            members.field("signature").flatten().to_numpy().reshape(len(members), -1)
        )
        node_ids = members.field("node").to_numpy()
        rows = []
        selected = []
        bitmasks = []
        for row, span in enumerate(_member_slices(batch)):
            pairs = build_pair_mask(
                signatures[span], high_pivots[row], batch["split"][row].as_py()
            )
            paired = np.flatnonzero(pairs.any(axis=1))
            paired = paired[np.argsort(node_ids[span][paired])]
            rows += [row] * len(paired)
            selected += (span.start + paired).tolist()
            bitmasks += map(bytes, np.packbits(pairs[paired][:, paired], axis=1))
        rows = np.array(rows, int)
        selected = np.array(selected, int)
        return {
            "tile": batch["tile"].take(rows),
            "node": node_ids[selected],
            "partners": bitmasks,
        }

    tile_type = "struct<first: bigint, other: bigint, low: int, high: int>"
    return map_batches(
        tiles, find_candidates, f"tile {tile_type}, node bigint, partners binary"
    )


def _verify_candidates(
    candidates: DataFrame, nodes: DataFrame, dimensions: int, min_cosine: float
) -> DataFrame:
    """Check exact cosines and return each linked ``node``, its ``root`` and ``links`` per tile."""
    tiles = (
        candidates.join(nodes, "node")
        .groupBy("tile")
        .agg(
            expr(
                "sort_array(collect_list(struct(node, partners, copies, embedding))) members"
            )
        )
    )

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        members = batch["members"].flatten()
        normalized = normalize_rows(as_matrix(members.field("embedding"), dimensions))
        node_ids = members.field("node").to_numpy()
        copies = members.field("copies").to_numpy()
        bitmasks = members.field("partners").to_pylist()
        results = []
        for span in _member_slices(batch):
            size = span.stop - span.start
            bits = np.frombuffer(b"".join(bitmasks[span]), np.uint8).reshape(size, -1)
            is_candidate = np.unpackbits(bits, axis=1, count=size).view(bool)
            is_linked = np.triu(
                is_candidate & (normalized[span] @ normalized[span].T >= min_cosine)
            )
            if is_linked.any():
                indices, roots = star_forest(*np.nonzero(is_linked))
                link_counts = ((is_linked | is_linked.T) @ copies[span])[indices]
                results.append(
                    (node_ids[span][indices], node_ids[span][roots], link_counts)
                )
        return concat_results(results, ("node", "root", "links"))

    return map_batches(
        tiles.select("members"), verify_batch, "node bigint, root bigint, links bigint"
    )


def _member_slices(batch: pa.RecordBatch) -> Iterator[slice]:
    """Return each row's slice into the batch's flattened ``members`` array."""
    stops = np.cumsum(batch["members"].value_lengths()).tolist()
    return map(slice, [0, *stops], stops)
