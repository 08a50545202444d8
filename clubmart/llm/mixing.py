"""Weighted source mixing by Sainte-Lague apportionment, using only DataFrame functions.

Each source's documents are concatenated in a seeded order, repeated up to the epoch limit, and
split into fixed-size blocks. A source's k-th block has the quotient ``target / (2k + 1)``, and
blocks are selected by descending quotient until the mix is full. Every prefix of that ranking is
itself a proportional apportionment, so each shard gets integer quotas close to the targets.

No step collects an entire source, or all sources, into a single partition or onto the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from clubmart.llm.batches import repartition_for_compute
from clubmart.llm.corpus import materialize_with_row_ids, unpack_rows, word_count
from clubmart.operators.joins import join_lookup
from clubmart.operators.sequences import Sequences, running_sum
from clubmart.session import written

# Block size is reduced until the average source has this many blocks, to limit rounding error.
MIN_BLOCKS_PER_SOURCE = 1000

# Candidate blocks are generated in ranges of this size to spread large sources across tasks.
BIDS_PER_RANGE = 1024


@dataclass(frozen=True)
class Mix:
    """The result of ``mix_sources``.

    Attributes:
        rows: The input as ``row_id``, ``row``, ``source`` and ``size``.
        sources: Each ``source`` with its ``source_size`` and ``target``.
        blocks: Each ``block`` allocated to a ``source``, with its rank (``seat``) and ``shard``.
        slices: The contents of the allocated blocks: ``length`` tokens from offset ``start`` of
            document ``row_id``, in the given ``epoch`` of its source.
    """

    rows: DataFrame
    sources: DataFrame
    blocks: DataFrame
    slices: DataFrame

    def quotas(self) -> DataFrame:
        """Count the ``blocks`` per ``shard`` and ``source``."""
        return self.blocks.groupBy("shard", "source").agg(count("*").alias("blocks"))

    def usage(self) -> DataFrame:
        """Return all input rows with ``size``, ``source_size``, ``target`` and tokens ``taken``."""
        sampled_tokens = self.slices.groupBy("row_id").agg(
            F.sum("length").alias("taken")
        )
        usage_df = self.rows.join(sampled_tokens, "row_id", "left").fillna({"taken": 0})
        usage_df = join_lookup(usage_df, self.sources, ["source"], "inner")
        return unpack_rows(usage_df, "size", "source_size", "target", "taken")

    def documents(self) -> DataFrame:
        """Return each input row once per epoch in which at least half its tokens are sampled."""
        sampled_tokens = self.slices.groupBy("row_id").agg(
            F.sum("length").alias("taken")
        )
        copies = expr("explode(array_repeat(row, int(round(taken / size)))) AS row")
        return unpack_rows(
            self.rows.filter("size > 0").join(sampled_tokens, "row_id").select(copies)
        )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` (code point order, nulls last)."""
    sources = docs.selectExpr(
        "string(source) AS source", "source IS NULL AS unnamed"
    ).distinct()
    weights = lit([float(weight) for weight in pattern])
    return _with_global_rank(sources, ["unnamed", "source"]).select(
        "source", weights[(col("rank") % len(pattern)).cast("int")].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    max_block_size: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mix:
    """Sample ``docs`` so that each ``source`` contributes in proportion to its ``weight``.

    Null is treated as a regular source, and sources without a positive weight are not sampled.
    Duplicate rows are separate documents, and empty documents are never sampled. Quotient ties are
    broken by source order. The result is deterministic for the same rows and ``seed``, and empty
    input gives an empty mix. All columns of ``docs`` are preserved, except that the columns added
    by ``usage`` overwrite any with the same name.

    Args:
        size: Token count per document; defaults to the word count of ``text``. Null counts as 0.
        share: The size of the mix relative to the total size of all documents.
        max_epochs: Maximum number of times a document may be sampled. This caps each source's
            target, and the excess is redistributed among the other sources by weight.
        max_block_size: Maximum tokens per block; reduced as needed for ``MIN_BLOCKS_PER_SOURCE``.
        shard_blocks: Blocks per shard.
    """
    size = greatest(word_count() if size is None else size, lit(0)).cast("bigint")
    sort_key = xxhash64(lit(seed), struct("*").cast("string"))
    source = col("source").cast("string").alias("source")
    indexed_docs = materialize_with_row_ids(
        docs, source, size.alias("size"), sort_key.alias("draw")
    )

    source_sizes = indexed_docs.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    weighted_sources = join_lookup(source_sizes, weights, ["source"]).selectExpr(
        "source", "source_size", "greatest(weight, 0D) AS weight"
    )
    sources = _with_targets(written(weighted_sources), share, max_epochs)

    mean_target = sources.agg(avg("target")).first()[0] or 0
    block_size = max(1, min(max_block_size, int(mean_target / MIN_BLOCKS_PER_SOURCE)))
    blocks = written(_allocate_blocks(sources, block_size, max_epochs, shard_blocks))
    candidate_slices = _split_into_blocks(indexed_docs, sources, block_size, max_epochs)
    # Force a sort-merge join: blocks grow with the corpus, but compress so well that Spark would
    # otherwise broadcast them.
    slices = join_lookup(
        candidate_slices, blocks.hint("merge"), ["source", "block"], "inner"
    )
    return Mix(
        indexed_docs.drop("draw"), sources, blocks, slices.drop("source", "block")
    )


def _with_global_rank(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Add a zero-based global ``rank``, ordered by ``order_cols``."""
    global_sequence = Sequences.of(
        df.withColumn("everything", lit(0)), "everything", order_cols
    )
    ranked_df = global_sequence.scan(running={"rank": running_sum("1L")}).rows
    return ranked_df.drop("everything").withColumn("rank", col("rank") - 1)


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Compute capped targets by water-filling: raise tokens per weight until the mix is full."""
    cap = col("source_size") * max_epochs
    weight = col("weight")
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= weight * tokens_per_weight
        remaining_tokens, uncapped_weight = sources.agg(
            F.sum("source_size") * share - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_tokens / uncapped_weight <= tokens_per_weight
        ):
            target = least(cap.cast("double"), weight * tokens_per_weight)
            return sources.select("source", "source_size", target.alias("target"))
        tokens_per_weight = remaining_tokens / uncapped_weight


def _allocate_blocks(
    sources: DataFrame, block_size: int, max_epochs: int, shard_blocks: int
) -> DataFrame:
    """Select blocks by highest quotient. A capped source also counts its final partial block."""
    active_sources = sources.filter("target > 0").selectExpr(
        "source",
        f"ceil(source_size * {max_epochs} / {block_size}) AS stock",
        f"if(target < source_size * {max_epochs}, target / {block_size}, stock) AS votes",
    )
    n_blocks = math.floor((active_sources.agg(F.sum("votes")).first()[0] or 0) + 0.5)
    range_starts = active_sources.selectExpr(
        "*", f"explode(sequence(0, stock - 1, {BIDS_PER_RANGE})) AS start"
    )
    range_end_expr = f"least(start + {BIDS_PER_RANGE}, stock) - 1"
    candidate_blocks = (
        repartition_for_compute(range_starts, "source", "start")
        .selectExpr("*", f"explode(sequence(start, {range_end_expr})) AS block")
        .selectExpr("source", "block", "-votes / (2 * block + 1) AS negated_quotient")
    )
    return (
        _with_global_rank(candidate_blocks, ["negated_quotient", "source", "block"])
        .filter(f"rank < {n_blocks}")
        .selectExpr(
            "source", "block", "rank AS seat", f"rank DIV {shard_blocks} AS shard"
        )
    )


def _split_into_blocks(
    docs: DataFrame, sources: DataFrame, block_size: int, max_epochs: int
) -> DataFrame:
    """Split each source into blocks, returning one row per document slice in each block."""
    nonempty_docs = docs.filter("size > 0").select("row_id", "source", "size", "draw")
    running_totals = Sequences.of(nonempty_docs, "source", ["draw", "row_id"]).scan(
        running={"reach": running_sum("size")}
    )
    blocks_expr = f"sequence(begin DIV {block_size}, (stop - 1) DIV {block_size})"
    return (
        join_lookup(running_totals.rows, sources, ["source"], "inner")
        .selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .selectExpr("*", "epoch * source_size + reach AS stop", "stop - size AS begin")
        .selectExpr("*", f"explode({blocks_expr}) AS block")
        .selectExpr(
            "source",
            "block",
            "row_id",
            "epoch",
            f"greatest(block * {block_size} - begin, 0) AS start",
            f"least((block + 1) * {block_size}, stop) - begin - start AS length",
        )
    )
