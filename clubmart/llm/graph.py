"""Per-shard directed search graph built with robust pruning (Subramanya et al., 2019).

Points are inserted in batches. Greedy search finds a new point's candidate neighbours, pruning
selects a diverse subset, and reverse edges are added. Searches in a batch run in lockstep so they
can be vectorized. Vectors are L2-normalized and compared by cosine distance.
"""

from dataclasses import dataclass

import numpy as np

from clubmart.llm.batches import concat_ranges

# Number of searches per batch, and number of points each search expands per step.
SEARCH_BATCH_SIZE = 256
EXPANDED_PER_STEP = 4

# Multiple entry points keep searches from getting stuck in a single dense cluster.
ENTRY_POINTS = 16

NO_EDGE = -1

# Beam entries are bit-packed to sort by distance: distance in the high 32 bits, then the point ID,
# then an "expanded" flag bit.
_EMPTY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphShape:
    """Graph construction parameters.

    Attributes:
        degree: Maximum out-degree after pruning. A point may reach 1.5 times this many edges
            before it is pruned again.
        build_beam: Beam width of the neighbour search during construction.
        alpha: An edge is pruned if a selected neighbour is this many times closer to its target.
    """

    degree: int = 32
    build_beam: int = 64
    alpha: float = 1.2


def build_graph(vectors: np.ndarray, config: GraphShape) -> np.ndarray:
    """Build adjacency lists, padded with ``NO_EDGE``, for randomly ordered float32 ``vectors``.

    Each point's last edge links to the next point, which guarantees that all points are reachable.
    """
    edges = np.full((len(vectors), config.degree * 3 // 2), NO_EDGE, np.int32)
    n_inserted = 1
    while n_inserted < len(vectors):
        stop = min(2 * n_inserted, n_inserted + SEARCH_BATCH_SIZE, len(vectors))
        points = np.arange(n_inserted, stop)
        candidates = beam_search(
            vectors[:n_inserted], edges, vectors[points], config.build_beam
        )
        _prune(vectors, edges, points, candidates, config)
        _add_reverse_edges(vectors, edges, points, config)
        n_inserted = stop
    return np.column_stack(
        [edges, np.roll(np.arange(len(vectors), dtype=np.int32), -1)]
    )


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the top ``beam_width`` points per query, nearest first, padded with ``NO_EDGE``."""
    # The extra column is a sentinel for NO_EDGE.
    is_unvisited = np.ones((len(queries), len(vectors) + 1), bool)
    is_unvisited[:, NO_EDGE] = False
    beams = np.full((len(queries), beam_width), _EMPTY)
    active = np.arange(len(queries))
    frontier = np.tile(np.arange(min(ENTRY_POINTS, len(vectors))), (len(queries), 1))
    while len(active):
        is_new = is_unvisited[active[:, None], frontier]
        is_new[:, 1:] &= frontier[:, 1:] != frontier[:, :-1]
        counts = is_new.sum(axis=1)
        is_valid = np.arange(counts.max()) < counts[:, None]
        points = np.zeros(is_valid.shape, np.int64)
        points[is_valid] = frontier[is_new]
        is_unvisited[active[:, None], points] = False

        distances = (
            _distances(vectors, points, queries[active]).view(np.int32).astype(np.int64)
        )
        entries = np.where(is_valid, distances << 32 | points << 1, _EMPTY)
        merged = np.sort(np.hstack([beams[active], entries]))[:, :beam_width]
        is_unexpanded = merged & 1 == 0
        rank = np.cumsum(is_unexpanded, axis=1, dtype=np.int16)
        expand = is_unexpanded & (rank <= EXPANDED_PER_STEP)
        beams[active] = merged | expand

        frontier = np.full(
            (len(active), EXPANDED_PER_STEP, edges.shape[1]), NO_EDGE, np.int32
        )
        frontier[np.nonzero(expand)[0], rank[expand] - 1] = edges[
            _decode_point_ids(merged[expand])
        ]
        is_active = rank[:, -1] > 0
        active, frontier = active[is_active], np.sort(
            frontier.reshape(len(active), -1)[is_active]
        )
    return np.where(beams == _EMPTY, NO_EDGE, _decode_point_ids(beams))


def _decode_point_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFF_FFFF) >> 1


def _distances(
    vectors: np.ndarray, points: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return the cosine distances from each query vector to its row of ``points``."""
    return np.abs(1 - (vectors.take(points, axis=0) @ queries[:, :, None])[:, :, 0])


def _prune(
    vectors: np.ndarray,
    edges: np.ndarray,
    points: np.ndarray,
    candidates: np.ndarray,
    config: GraphShape,
) -> None:
    """Set the edges of ``points`` to the ``candidates`` that no closer selected neighbour occludes.

    A strict pass runs first so that near-duplicates cannot use up all the edges. A relaxed pass
    then fills the remaining slots.
    """
    distances = _distances(vectors, candidates, vectors[points])
    distances[candidates == NO_EDGE] = np.inf
    order = np.argsort(distances)[:, : max(config.build_beam, 2 * config.degree)]
    candidates, distances = (
        np.take_along_axis(x, order, axis=1) for x in (candidates, distances)
    )
    candidate_vectors = vectors.take(candidates, axis=0)
    pairwise_distances = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)

    selected = np.zeros(candidates.shape, bool)
    free_slots = np.full(len(points), config.degree)
    for alpha in (1, config.alpha):
        occludes = pairwise_distances * np.float32(alpha**2) <= distances[:, None, :]
        is_eligible = (candidates != NO_EDGE) & ~selected
        for column in range(candidates.shape[1]):
            accepted = is_eligible[:, column] & (free_slots > 0)
            selected[:, column] |= accepted
            free_slots -= accepted
            is_eligible &= ~(selected[:, column, None] & occludes[:, column])
    new_edges = np.full((len(points), edges.shape[1]), NO_EDGE, np.int32)
    new_edges[np.arange(edges.shape[1]) < selected.sum(axis=1)[:, None]] = candidates[
        selected
    ]
    edges[points] = new_edges


def _add_reverse_edges(
    vectors: np.ndarray, edges: np.ndarray, points: np.ndarray, config: GraphShape
) -> None:
    """Add reverse edges for ``points`` and prune any adjacency lists that overflow."""
    rows, columns = np.nonzero(edges[points] != NO_EDGE)
    neighbours = edges[points[rows], columns]
    targets, n_added = np.unique(neighbours, return_counts=True)
    width = edges.shape[1]
    degrees = (edges[targets] != NO_EDGE).sum(axis=1)
    extended_edges = np.full((len(targets), width + n_added.max()), NO_EDGE, np.int32)
    extended_edges[:, :width] = edges[targets]
    slots = np.repeat(np.arange(len(targets)), n_added), concat_ranges(degrees, n_added)
    extended_edges[slots] = points[rows[np.argsort(neighbours, kind="stable")]]
    edges[targets] = extended_edges[:, :width]

    overflowing = np.flatnonzero(degrees + n_added > width)
    for start in range(0, len(overflowing), SEARCH_BATCH_SIZE):
        batch = overflowing[start : start + SEARCH_BATCH_SIZE]
        _prune(vectors, edges, targets[batch], extended_edges[batch], config)
