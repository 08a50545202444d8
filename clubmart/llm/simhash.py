"""Near-duplicate detection with SimHash and a segment-popcount embedding.

Each of a fingerprint's 32 two-bit segments has a popcount of 0, 1 or 2, which maps the fingerprint
to a point in 32 dimensions. A differing bit changes one count by at most one, so the Manhattan
distance between two points is a lower bound on the Hamming distance between their fingerprints.

The axes are partitioned across ``max_distance // 2 + 1`` unit grids, so points within
``max_distance`` fall in the same or adjacent cells of at least one grid. A range join pairs those
cells, prunes candidates by the Manhattan bound, and verifies the rest by exact Hamming distance.
Large cells are split into blocks, and each task emits a spanning forest instead of all its edges.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, struct

from clubmart.llm.batches import (
    Columns,
    changes,
    map_tasks,
    sizes_to_offsets,
    concat_ranges,
    repartition_for_compute,
)
from clubmart.llm.corpus import DOCUMENT_KEY, document_key, with_block_ids, unpack_rows
from clubmart.operators.components import connected_components, star_forest
from clubmart.operators.joins import join_lookup
from clubmart.session import written

SEED = 42
AXES = 32

# Number of shingles and candidate pairs that a task holds in memory at a time.
SHINGLE_BATCH_SIZE = 1 << 15
PAIR_BATCH_SIZE = 1 << 18

_LOW_BITS = 0x5555_5555_5555_5555


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full, ASCII-lowercased text as a signed bigint.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, counting duplicates.
    Text with too few words forms a single shingle. Null or blank text has fingerprint 0.
    """

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        digests = [
            _fingerprint(text or b"", shingle_words) for text in texts.to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(digests), np.int64))

    return fingerprints((col(text) if isinstance(text, str) else text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_rows: int = 512,
) -> DataFrame:
    """Assign each row of ``docs`` to a near-duplicate group.

    Returns ``doc_id``, the document key, ``fingerprint``, ``component_id`` and ``kept`` per row.
    Rows are connected if their fingerprints differ in at most ``max_distance`` bits, so all null
    or blank texts share a group. ``component_id`` is the smallest ID in the connected component,
    and is null only if all its IDs are null. ``kept`` flags the group's first document by key,
    including any duplicates of that document.
    Text is never truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_df = written(docs.select("doc_id", *document_key(), fingerprint))
    first_doc = F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first")
    distinct_df = written(hashed_df.groupBy("fingerprint").agg(first_doc))

    components_df = connected_components(
        fingerprint_links(distinct_df, max_distance, block_rows)
    )
    labelled_df = distinct_df.join(
        components_df, expr("fingerprint = node"), "left"
    ).selectExpr(
        "fingerprint", "first", "coalesce(component, fingerprint) AS component"
    )
    canonical_df = labelled_df.groupBy("component").agg(F.min("first").alias("leader"))
    lookup_df = join_lookup(
        labelled_df.drop("first"), canonical_df, ["component"], "inner"
    )
    return join_lookup(hashed_df, lookup_df, ["fingerprint"], "inner").selectExpr(
        *hashed_df.columns,
        "leader.doc_id AS component_id",
        "sort_id = leader.sort_id AND version = leader.version AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping the smallest ``doc_id`` and all columns.

    Null IDs sort last, and ties on ID are broken by text hash.
    """
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_keys_df = groups_df.filter("kept").select(*DOCUMENT_KEY).distinct()
    deduped_df = docs.select(*document_key(), struct("*").alias("row")).dropDuplicates(
        DOCUMENT_KEY
    )
    return unpack_rows(deduped_df.join(canonical_keys_df, list(DOCUMENT_KEY), "semi"))


def fingerprint_links(
    distinct_df: DataFrame, max_distance: int, block_rows: int = 512
) -> DataFrame:
    """Return a reduced set of edges (a, b) between distinct fingerprints within ``max_distance``.

    The edges produce the same connected components as the full set of matching pairs.
    """
    num_grids = max_distance // 2 + 1
    blocks_df = written(_cell_blocks(distinct_df, num_grids, block_rows))
    # Adjacent cells differ by one in a single count. Decrementing a unary count clears its top bit.
    lower_cells = f"""transform(
        filter(sequence(0, {2 * AXES - 2}, 2), low -> getbit(cell, low) = 1),
        low -> cell ^ (1L << (low + getbit(cell, low + 1))))"""
    probes_df = blocks_df.selectExpr(
        "*", f"explode(array_append({lower_cells}, cell)) AS reached"
    )
    box_distance = (
        "bit_count(probe.least & ~home.most) + bit_count(home.least & ~probe.most)"
    )
    join_condition = f"""
        probe.grid = home.grid AND probe.reached = home.cell AND {box_distance} <= {max_distance}
        AND (probe.cell != home.cell OR probe.block < home.block
             OR probe.block = home.block AND size(home.members) > 1)"""
    tiles_df = (
        probes_df.alias("probe")
        .join(blocks_df.alias("home"), expr(join_condition))
        .selectExpr("probe.members AS probes", "home.members AS homes")
        .selectExpr("*", "xxhash64(probes[0], homes[0]) AS tile")
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for a, b in _pairs_in_range(batch["probes"], batch["homes"], max_distance):
                is_match = (np.bitwise_count(a ^ b) <= max_distance) & (a != b)
                nodes, roots = star_forest(
                    a[is_match].view(np.int64), b[is_match].view(np.int64)
                )
                yield {"a": roots[nodes != roots], "b": nodes[nodes != roots]}

    # The spanning forest depends on tile order, so sort to keep task retries deterministic.
    sorted_df = repartition_for_compute(tiles_df, "tile").sortWithinPartitions(
        "tile", "probes", "homes"
    )
    return map_tasks(sorted_df, build_edges, "a bigint, b bigint").distinct()


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _unary_counts(fingerprints: np.ndarray) -> np.ndarray:
    """Encode segment counts as 00, 01 or 11, making Manhattan distance the popcount of an XOR."""
    low = fingerprints & _LOW_BITS
    high = fingerprints >> 1 & _LOW_BITS
    return low | high | (low & high) << 1


def _cell_blocks(distinct_df: DataFrame, num_grids: int, block_rows: int) -> DataFrame:
    """Split each grid cell's fingerprints into blocks, with per-axis min and max counts."""
    low = f"(fingerprint & {_LOW_BITS})"
    high = f"(fingerprint >>> 1 & {_LOW_BITS})"
    masks = [
        sum(3 << 2 * axis for axis in range(grid, AXES, num_grids))
        for grid in range(num_grids)
    ]
    cells = ", ".join(
        f"counts & {mask}L" for mask in np.array(masks, np.uint64).view(np.int64)
    )
    points_df = distinct_df.selectExpr(
        "fingerprint", f"{low} | {high} | (({low} & {high}) << 1) AS counts"
    ).selectExpr("*", f"posexplode(array({cells})) AS (grid, cell)")
    return (
        with_block_ids(points_df, ["grid", "cell", "counts", "fingerprint"], block_rows)
        .groupBy("grid", "cell", "block")
        .agg(
            expr("sort_array(collect_list(fingerprint)) AS members"),
            expr("bit_and(counts) AS least"),
            expr("bit_or(counts) AS most"),
        )
    )


def _pairs_in_range(
    left_blocks: pa.Array, right_blocks: pa.Array, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's candidate pairs within the Manhattan bound, in batches to limit memory."""
    left, right = (
        side.flatten().to_numpy().view(np.uint64)
        for side in (left_blocks, right_blocks)
    )
    left_counts = _unary_counts(left)
    right_counts = _unary_counts(right)
    heights = left_blocks.value_lengths().to_numpy()
    widths = right_blocks.value_lengths().to_numpy()
    starts = np.repeat(sizes_to_offsets(widths)[:-1], heights)
    widths = np.repeat(widths, heights)
    batch_starts = np.flatnonzero(
        changes(sizes_to_offsets(widths)[:-1] // PAIR_BATCH_SIZE)
    )
    for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
        right_idx = concat_ranges(starts[batch], widths[batch])
        diff_bits = (
            np.repeat(left_counts[batch], widths[batch]) ^ right_counts[right_idx]
        )
        candidate_idx = np.flatnonzero(np.bitwise_count(diff_bits) <= max_distance)
        left_idx = np.searchsorted(
            np.cumsum(widths[batch]), candidate_idx, side="right"
        )
        yield left[batch][left_idx], right[right_idx[candidate_idx]]
