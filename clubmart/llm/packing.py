"""Pack pieces into training sequences with an island-model grouping genetic algorithm.

Pieces are hash-partitioned into shards of bounded size. Several islands, one task each, evolve
best-fit packings for every shard. Between epochs, a shuffle migrates each island's best packing to
the next island in a ring topology. Only lengths are sent to the islands; token ids are not.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from clubmart.llm.batches import (
    Columns,
    changes,
    map_tasks,
    sizes_to_offsets,
    repartition_for_compute,
)
from clubmart.llm.corpus import materialize_with_row_ids, unpack_rows
from clubmart.llm.genetic import Island
from clubmart.session import written


@dataclass(frozen=True)
class EvolutionConfig:
    """Search parameters for the genetic packing algorithm.

    Attributes:
        shard_pieces: Target number of pieces per shard. Each shard wastes about half a sequence.
        islands: Number of populations per shard.
        population: Number of candidate packings per island.
        epochs: Number of evolution rounds. The best packings migrate between rounds.
        children: Maximum number of offspring per island per epoch.
    """

    shard_pieces: int = 1 << 15
    islands: int = 4
    population: int = 4
    epochs: int = 3
    children: int = 30
    seed: int = 0


DEFAULT_EVOLUTION = EvolutionConfig()

_ISLAND_SCHEMA = """
    shard bigint, island int, lengths array<bigint>, packings array<binary>, n_bins bigint"""


def pack_pieces(
    pieces_df: DataFrame, capacity: int, config: EvolutionConfig = DEFAULT_EVOLUTION
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    A shard never uses more sequences than best-fit decreasing would. Duplicate rows are treated as
    separate pieces, and existing ``sequence_id`` and ``offset`` columns are overwritten. Both are
    null for rows whose ``length`` is null or outside the range 1 to ``capacity``. Pieces of equal
    length are placed in input order. Empty input returns an empty DataFrame.
    """
    indexed_df = materialize_with_row_ids(
        pieces_df, col("length").cast("bigint").alias("length")
    )
    short_pieces_df = indexed_df.filter(f"length BETWEEN 1 AND {capacity - 1}").select(
        "row_id", "length"
    )
    n_shards = max(1, -(-short_pieces_df.count() // config.shard_pieces))
    shards_df = written(
        short_pieces_df.groupBy(expr(f"pmod(xxhash64(row_id), {n_shards}) AS shard"))
        .agg(expr("sort_array(collect_list(struct(length, row_id))) AS items"))
        .selectExpr("shard", "items.length AS lengths", "items.row_id AS row_ids")
    )

    islands_df = shards_df.selectExpr(
        "shard",
        f"explode(sequence(0, {config.islands - 1})) AS island",
        "lengths",
        "cast(array() AS array<binary>) AS packings",
    )
    for epoch in range(config.epochs):
        populations_df = (
            _migrate_best_packings(islands_df, config.islands) if epoch else islands_df
        )
        islands_df = _evolve_islands(populations_df, capacity, config, epoch)
    best_df = islands_df.groupBy("shard").agg(
        expr("min_by(packings[0], (n_bins, island)) AS packing")
    )

    positions_df = _assign_sequence_positions(shards_df.join(best_df, "shard"))
    is_full = f"length <=> {capacity}"
    full_length_df = indexed_df.filter(is_full).selectExpr(
        "*", "row_id AS sequence_id", "0L AS offset"
    )
    remaining_df = indexed_df.filter(f"NOT {is_full}").join(
        positions_df, "row_id", "left"
    )
    return unpack_rows(
        full_length_df.unionByName(remaining_df), "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate piece ``ids`` per ``sequence_id`` and collect their ``doc_ids`` and ``offsets``."""
    return (
        packed_df.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (joined, part) -> concat(joined, part.ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _migrate_best_packings(islands_df: DataFrame, ring: int) -> DataFrame:
    """Keep each population and copy its best packing to the next island, modulo ``ring``."""
    return islands_df.selectExpr(
        "shard",
        "lengths",
        f"stack(2, island, packings, (island + 1) % {ring}, slice(packings, 1, 1))"
        " AS (island, packings)",
    )


def _evolve_islands(
    populations_df: DataFrame, capacity: int, config: EvolutionConfig, epoch: int
) -> DataFrame:
    """Run one epoch on every island, initializing its population if it is empty."""

    def evolve_island(group: pa.Table) -> pa.Table:
        shard_id = group["shard"][0].as_py()
        island_id = group["island"][0].as_py()
        rng = np.random.default_rng([config.seed, shard_id, island_id, epoch])
        island = Island(group["lengths"][0].values.to_numpy(), capacity, rng)
        serialized_packings = sorted(
            group["packings"].combine_chunks().flatten().to_pylist()
        )
        population = [
            np.frombuffer(packing, np.int32) for packing in serialized_packings
        ]
        population = population or island.founders(config.population)
        population = island.evolve(population, config.population, config.children)
        return (
            group.select(["shard", "island", "lengths"])[:1]
            .append_column(
                "packings", [[[packing.tobytes() for packing in population]]]
            )
            .append_column("n_bins", [[island.cost(population[0])[0]]])
        )

    island_groups = repartition_for_compute(populations_df, "shard", "island").groupBy(
        "shard", "island"
    )
    return island_groups.applyInArrow(evolve_island, _ISLAND_SCHEMA)


def _assign_sequence_positions(packings_df: DataFrame) -> DataFrame:
    """Compute each row's sequence and offset. A sequence's id is the ``row_id`` of its first row."""

    def compute_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for packing, lengths, row_ids in zip(*batch.columns, strict=True):
                bins = np.frombuffer(packing.as_py(), np.int32)
                order = np.argsort(bins, kind="stable")
                sorted_ids = row_ids.values.to_numpy()[order]
                starts = sizes_to_offsets(lengths.values.to_numpy()[order])[:-1]
                first_idx = np.flatnonzero(changes(bins[order]))[bins[order]]
                yield {
                    "row_id": sorted_ids,
                    "sequence_id": sorted_ids[first_idx],
                    "offset": starts - starts[first_idx],
                }

    schema = "row_id bigint, sequence_id bigint, offset bigint"
    return map_tasks(
        packings_df.select("packing", "lengths", "row_ids"), compute_positions, schema
    )
