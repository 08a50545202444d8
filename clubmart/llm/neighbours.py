"""Approximate nearest neighbour search by cosine similarity over sharded robust-pruned graphs.

Vectors are hash-partitioned into shards of bounded size, and one task builds each shard's graph.
Queries are sent to every shard in blocks, and shards are replicated to bound the number of queries
per replica. Beam search finds candidates in each shard, the candidates are scored exactly, and a
top-k per query merges the results across shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from clubmart.llm.batches import (
    Columns,
    changes,
    map_tasks,
    sizes_to_offsets,
    concat_ranges,
    repartition_for_compute,
)
from clubmart.llm.graph import (
    NO_EDGE,
    SEARCH_BATCH_SIZE,
    GraphShape,
    beam_search,
    build_graph,
)
from clubmart.llm.vectors import (
    as_matrix,
    count_and_dimensions,
    is_valid_embedding,
    normalize_rows,
)
from clubmart.session import written

DEFAULT_SHAPE = GraphShape()

# Approximate number of queries per block, and number of blocks handled by each shard replica.
BLOCK_QUERIES = 4096
BLOCKS_PER_COPY = 32


@dataclass(frozen=True)
class GraphIndex:
    """An index with one row per ``shard``: node ``ids``, serialized unit ``vectors`` and ``edges``.

    Vectors with the same direction are deduplicated into one node with multiple IDs.
    """

    shards: DataFrame
    n_shards: int
    dimensions: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        shard_rows: int = 8192,
        shape: GraphShape = DEFAULT_SHAPE,
    ) -> "GraphIndex":
        """Build the index, skipping rows with a null ID or a null, zero or non-finite vector.

        Rows are deduplicated, and vectors are zero-padded to the length of the longest. Other
        columns are ignored, and empty input gives an index that returns no results.
        """
        valid_df = _filter_valid_embeddings(embeddings)
        n_rows, dimensions = count_and_dimensions(valid_df)
        n_shards = max(1, -(-n_rows // shard_rows))

        def build_shard(shard: pa.Table) -> pa.Table:
            batch = shard.sort_by("vec_id").to_batches()[0]
            unit_vectors = normalize_rows(as_matrix(batch["embedding"], dimensions))
            vectors, nodes = np.unique(unit_vectors, axis=0, return_inverse=True)
            permutation = np.random.default_rng(0).permutation(len(vectors))
            vectors = vectors[permutation]
            nodes = np.argsort(permutation)[nodes]
            ids = batch["vec_id"].take(np.argsort(nodes, kind="stable"))
            ids = pa.ListArray.from_arrays(sizes_to_offsets(np.bincount(nodes)), ids)
            graph = {
                "shard": batch["shard"][:1],
                "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
                "vectors": [vectors.tobytes()],
                "edges": [build_graph(vectors.astype(np.float32), shape).tobytes()],
            }
            return pa.table(graph)

        shard_id = expr(f"pmod(xxhash64(vec_id, embedding), {n_shards})")
        grouped = repartition_for_compute(
            valid_df.distinct().withColumn("shard", shard_id), "shard"
        ).groupBy("shard")
        schema = "shard bigint, ids array<array<bigint>>, vectors binary, edges binary"
        return cls(
            written(grouped.applyInArrow(build_shard, schema)), n_shards, dimensions
        )

    def save(self, path: str) -> None:
        """Save the index to a new directory so later jobs can search it without rebuilding."""
        self.shards.withColumn("dimensions", lit(self.dimensions)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GraphIndex":
        """Load an index written to ``path`` by ``save``."""
        shards = spark.read.parquet(path)
        max_shard_id, dimensions = shards.agg(
            F.max("shard"), F.max("dimensions")
        ).first()
        return cls(shards.drop("dimensions"), (max_shard_id or 0) + 1, dimensions or 1)

    def search(self, queries: DataFrame, k: int, beam_width: int = 128) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is double-precision cosine similarity, with ties broken by the smaller ID. Results
        exclude the query's own ID, and invalid rows are skipped as in ``build``. Different vectors
        with the same ID are separate candidates, but share one ranking when used as queries.
        """
        valid_df = _filter_valid_embeddings(queries)
        n_queries, dimensions = count_and_dimensions(valid_df)
        last_block = n_queries // BLOCK_QUERIES
        query_blocks = (
            valid_df.groupBy(
                expr(f"pmod(xxhash64(vec_id, embedding), {last_block + 1}) AS block")
            )
            .agg(expr("collect_set(struct(vec_id, embedding)) AS queries"))
            .selectExpr("queries", f"block DIV {BLOCKS_PER_COPY} AS copy")
            .selectExpr("*", f"explode(sequence(0L, {self.n_shards - 1}L)) AS shard")
        )
        replicas = self.shards.selectExpr(
            "*", f"explode(sequence(0L, {last_block // BLOCKS_PER_COPY}L)) AS copy"
        )
        padded_dims = max(dimensions, self.dimensions)
        index_dims = self.dimensions

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                shard = _Shard.of(row)
                query_block = row["queries"].values
                ids = query_block.field("vec_id").to_numpy()
                unit_vectors = normalize_rows(
                    as_matrix(query_block.field("embedding"), padded_dims)
                )[:, :index_dims]
                for start in range(0, len(ids), SEARCH_BATCH_SIZE):
                    chunk = slice(start, start + SEARCH_BATCH_SIZE)
                    yield shard.nearest(
                        ids[chunk], unit_vectors[chunk], k, max(beam_width, k + 1)
                    )

        # Force a sort-merge join: Spark's size estimates ignore the replication, so it might
        # otherwise broadcast either side.
        joined_df = repartition_for_compute(query_blocks, "shard", "copy").join(
            replicas.hint("merge"), ["shard", "copy"]
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            map_tasks(
                joined_df,
                search_partition,
                "query_id bigint, vec_id bigint, score double",
            )
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )


@dataclass(frozen=True)
class _Shard:
    """An in-memory shard. The ``ids`` of node i start at ``offsets[i]``, in ascending order."""

    ids: np.ndarray
    offsets: np.ndarray
    vectors: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, row: pa.StructScalar) -> "_Shard":
        ids = row["ids"].values
        return cls(
            ids.flatten().to_numpy(),
            sizes_to_offsets(ids.value_lengths().to_numpy()),
            np.frombuffer(row["vectors"].as_py()).reshape(len(ids), -1),
            np.frombuffer(row["edges"].as_py(), np.int32).reshape(len(ids), -1),
        )

    def nearest(
        self, query_ids: np.ndarray, unit_queries: np.ndarray, k: int, beam_width: int
    ) -> Columns:
        """Return the top ``k`` IDs from each query's final beam, excluding the query's own ID."""
        vectors = self.vectors.astype(np.float32)
        queries = unit_queries.astype(np.float32)
        candidates = beam_search(vectors, self.edges, queries, beam_width)
        query_rows = np.nonzero(candidates != NO_EDGE)[0]
        nodes = candidates[candidates != NO_EDGE]
        scores = (self.vectors[nodes] * unit_queries[query_rows]).sum(axis=1)

        id_counts = np.minimum(np.diff(self.offsets)[nodes], k + 1)
        ids = self.ids[concat_ranges(self.offsets[nodes], id_counts)]
        query_rows = np.repeat(query_rows, id_counts)
        scores = np.repeat(scores, id_counts)
        order = np.lexsort((ids, -scores, query_rows))
        order = order[ids[order] != query_ids[query_rows[order]]]
        group_starts = np.flatnonzero(changes(query_rows[order]))
        top_k = order[
            concat_ranges(
                group_starts, np.minimum(np.diff(group_starts, append=len(order)), k)
            )
        ]
        return {
            "query_id": query_ids[query_rows[top_k]],
            "vec_id": ids[top_k],
            "score": scores[top_k],
        }


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    valid_df = embeddings.filter(is_valid_embedding() & col("vec_id").isNotNull())
    return valid_df.selectExpr("bigint(vec_id) AS vec_id", "embedding")
