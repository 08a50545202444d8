"""Test both vector indexes against brute-force pairwise cosine similarity."""

from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest

from clubmart.llm import neighbours, pivots
from clubmart.llm.corpus import read_table
from clubmart.llm.graph import NO_EDGE, GraphShape, build_graph
from clubmart.llm.pivots import PivotIndexConfig, near_duplicate_vectors
from clubmart.llm.queries import embedding_components, nearest_neighbours
from tests.llm.support import (
    pairwise_cosine_similarity,
    make_degenerate_embeddings,
    find_component_min_ids,
)
from tests.support import assert_same_rows, collect_sorted_rows


def make_embedding_rows(vectors, labels=1):
    return [
        {"vec_id": vec_id, "embedding": vector, "label": vec_id % labels}
        for vec_id, vector in enumerate(np.float32(vectors).tolist())
    ]


def compute_reference_components(rows):
    labels = np.array([row["label"] for row in rows], float)
    is_linked = (pairwise_cosine_similarity(rows) >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(is_linked, False)
    ids = [row["vec_id"] for row in rows]
    component_ids = find_component_min_ids(ids, is_linked)
    return [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, degree, component_id in zip(
            ids, is_linked.sum(axis=1).tolist(), component_ids, strict=True
        )
    ]


def test_links_are_counted_once_for_clusters_chains_and_degenerate_rows(spark, corpus):
    rng = np.random.default_rng(0)
    bases = rng.normal(size=(200, 32))
    angles = np.arange(40) * 0.06
    cluster = bases[0] + rng.normal(0, 0.05, (120, 32))
    chain = np.outer(np.cos(angles), bases[1]) + np.outer(np.sin(angles), bases[2])
    rows = make_embedding_rows(
        [*bases, *cluster, *chain, *[bases[3]] * 30, 5 * bases[4]], labels=2
    )
    rows += [
        rows[5],
        rows[6] | {"vec_id": None},
        rows[7] | {"vec_id": 900, "label": None},
    ]
    rows += make_degenerate_embeddings(1000, 32) * 2
    embeddings_df = read_table(spark, corpus(embeddings=rows), "embeddings")
    result_df = near_duplicate_vectors(
        embeddings_df, index=PivotIndexConfig(block_rows=16)
    )
    assert_same_rows(collect_sorted_rows(result_df), compute_reference_components(rows))


def test_dense_cluster_avoids_pairwise_comparison_and_keeps_boundary_links(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(pivots, "_candidates", Mock(wraps=pivots._candidates))
    rng = np.random.default_rng(4)
    bases = rng.normal(size=(100, 32))
    cluster = bases[0] + rng.normal(0, 0.02, (1500, 32))
    boundary_vectors = (
        bases[0] + rng.normal(size=(30, 32)) * np.linspace(0.08, 0.25, 30)[:, None]
    )
    rows = make_embedding_rows([*bases, *cluster, *cluster[:20], *boundary_vectors])
    embeddings_df = read_table(spark, corpus(embeddings=rows), "embeddings")
    result_df = near_duplicate_vectors(
        embeddings_df, index=PivotIndexConfig(block_rows=64)
    )
    assert_same_rows(collect_sorted_rows(result_df), compute_reference_components(rows))

    tiles_df, _ = pivots._candidates.call_args.args
    pair_count_expr = (
        "if(split = 0, pow(size(members), 2) / 2, split * (size(members) - split))"
    )
    lists_per_vector = 15
    assert tiles_df.selectExpr(f"sum({pair_count_expr})").first()[
        0
    ] < 40 * lists_per_vector * len(rows)


@pytest.mark.parametrize("dimensions", [2, 64])
def test_links_near_threshold_have_high_recall_and_no_false_positives(
    spark, corpus, dimensions
):
    rng = np.random.default_rng(1)
    bases = np.linalg.qr(rng.normal(size=(600, dimensions, 2))).Q
    cosine = rng.choice([0.9799, 0.9801], 600)[:, None]
    paired_vectors = cosine * bases[:, :, 0] + np.sqrt(1 - cosine**2) * bases[:, :, 1]
    rows = make_embedding_rows([*bases[:, :, 0], *paired_vectors])
    actual = np.array(
        collect_sorted_rows(embedding_components(spark, corpus(embeddings=rows)))
    )[:, 1]
    expected = np.array(compute_reference_components(rows))[:, 1]
    assert (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum()


def test_pruning_limits_edges_into_dense_cluster():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 32))
    vectors[::3] = vectors[0] + rng.normal(0, 0.02, (300, 32))
    unit_vectors = np.float32(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    edges = build_graph(unit_vectors, GraphShape(degree=8, build_beam=32))
    degrees = (edges != NO_EDGE).sum(axis=1)
    assert 2 <= degrees.min() <= degrees.max() <= 8 + 4 + 1
    is_edge_to_cluster = (edges[1::3] != NO_EDGE) & (edges[1::3] % 3 == 0)
    assert is_edge_to_cluster.sum() < 0.05 * degrees[1::3].sum()


def test_sharded_search_has_high_recall_and_exact_scores(spark, corpus, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 100)
    monkeypatch.setattr(neighbours, "BLOCKS_PER_COPY", 3)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 64))
    vectors[::3] = vectors[0] + rng.normal(0, 0.05, (1000, 64))
    rows = make_embedding_rows(vectors * rng.uniform(0.1, 10, (3000, 1)))
    embeddings_df = read_table(spark, corpus(embeddings=rows), "embeddings")
    index = neighbours.GraphIndex.build(embeddings_df, shard_rows=1500)
    assert index.shards.selectExpr("sum(size(flatten(ids)))").first()[0] == 3000

    exact_scores = pairwise_cosine_similarity(rows)
    neighbour_ids = defaultdict(list)
    np.fill_diagonal(exact_scores, -2)
    for query, rank, vec_id, score in collect_sorted_rows(
        index.search(embeddings_df.filter("vec_id % 10 = 0"), k=5)
    ):
        neighbour_ids[query].append(vec_id)
        assert (rank, score) == (
            len(neighbour_ids[query]),
            pytest.approx(exact_scores[query, vec_id], abs=1e-14),
        )
    hits = sum(
        len(set(neighbour_ids[query]) & set(np.argsort(-exact_scores[query])[:5]))
        for query in neighbour_ids
    )
    assert hits >= 0.95 * 300 * 5


def test_search_breaks_ties_by_smallest_id_and_ignores_degenerate_vectors(
    spark, corpus
):
    rows = make_embedding_rows(
        [[1, 2, 3]] * 60 + [[2, 4, 6]] * 41
    ) + make_degenerate_embeddings(1000, 3)
    rows += [rows[1], rows[2] | {"vec_id": None}]
    actual = collect_sorted_rows(
        nearest_neighbours(spark, corpus(embeddings=rows)).drop("score")
    )
    assert actual == [
        (query_id, n + 1, n + (query_id == 0))
        for query_id in (0, 50, 100)
        for n in range(5)
    ]


def test_search_returns_all_candidates_when_fewer_than_k(spark, corpus):
    rows = [
        *make_embedding_rows([[1, 0], [-1, 0], [0, 1]]),
        {"vec_id": 3, "embedding": [4.0]},
    ]
    actual = collect_sorted_rows(nearest_neighbours(spark, corpus(embeddings=rows)))
    assert actual == [(0, 1, 3, 1.0), (0, 2, 2, 0.0), (0, 3, 1, -1.0)]


@pytest.mark.parametrize("count", [0, 40])
def test_index_save_and_load_preserves_search_results(spark, corpus, tmp_path, count):
    rows = make_embedding_rows(np.random.default_rng(5).normal(size=(40, 8)))
    embeddings_df = read_table(spark, corpus(embeddings=rows), "embeddings")
    index = neighbours.GraphIndex.build(
        embeddings_df.filter(f"vec_id < {count}"), shard_rows=15
    )
    index.save(str(tmp_path / "index"))
    actual = collect_sorted_rows(
        neighbours.GraphIndex.load(spark, str(tmp_path / "index")).search(
            embeddings_df, k=2
        )
    )
    assert len(actual) == 2 * count
    assert actual == collect_sorted_rows(index.search(embeddings_df, k=2))
