"""Test source mixing targets and block allocation against sequential reference implementations."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import col

from clubmart.llm import mixing
from clubmart.llm.queries import source_mix
from tests.llm.support import make_edge_case_documents, read_table_rows, words
from tests.support import assert_same_rows, collect_sorted_rows


def compute_reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, budget, targets = (
        dict(zip(sources, cycle([5, 2, 1]))),
        sum(sizes.values()),
        {},
    )
    while True:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source], budget = 3.0 * sizes[source], budget - 3 * sizes[source]
            del weights[source]


def run_mix_sources(spark, doc_sizes, weights, partitions=2, **options):
    rows = [
        (n, source, size)
        for source, sizes in doc_sizes.items()
        for n, size in enumerate(sizes)
    ]
    docs = spark.createDataFrame(rows, "doc_id int, source string, tokens int")
    weights = spark.createDataFrame(list(weights.items()), "source string, weight int")
    return mixing.mix_sources(
        docs.repartition(partitions), weights, col("tokens"), **options
    )


def test_targets_match_reference_and_sampled_sizes_are_within_tolerance(
    spark, corpus, medium_dir
):
    small_sources = {"": "a b", "Z": "c", "￿": "d e f", "😀": "g", "silent": None}
    docs = [
        {"doc_id": 5000, "source": source, "text": text}
        for source, text in small_sources.items()
    ]
    docs += [*read_table_rows(medium_dir, "documents"), *make_edge_case_documents()]
    doc_sizes = [
        (doc.get("doc_id"), len(words(doc.get("text"))), doc.get("source"))
        for doc in docs
    ]
    sizes, sampled_sizes = Counter(), Counter()
    for _, size, source in doc_sizes:
        sizes[source] += size
    targets = compute_reference_targets(sizes)

    rows = source_mix(spark, corpus(documents=docs)).collect()
    expected = [
        (doc_id, size, sizes[source], targets[source])
        for doc_id, size, source in doc_sizes
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.005)


def test_block_allocation_follows_sainte_lague_and_balances_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MIN_BLOCKS_PER_SOURCE", 1)
    monkeypatch.setattr(mixing, "BIDS_PER_RANGE", 7)
    weights = {"a": 9, "b": 3, "c": 3, "d": 1}
    allocated = Counter()
    order = []
    for _ in range(64):
        order.append(
            max(
                weights,
                key=lambda source: Fraction(weights[source], 2 * allocated[source] + 1),
            )
        )
        allocated[order[-1]] += 1

    doc_sizes = dict.fromkeys(weights, [7, 33, 1, 19, 100])
    mix = run_mix_sources(spark, doc_sizes, weights, max_block_size=10, shard_blocks=16)
    assert collect_sorted_rows(mix.blocks, "seat", "source") == list(enumerate(order))
    assert collect_sorted_rows(mix.quotas()) == [
        (n, *quota) for n in range(4) for quota in weights.items()
    ]
    assert collect_sorted_rows(mix.slices.groupBy("seat").sum("length")) == [
        (seat, 10) for seat in range(64)
    ]


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    doc_sizes = {
        "hot": [10] * 100,
        "rare": [10] * 4 + [0, None],
        "unweighted": [10] * 6,
    }

    def sample_documents(**options):
        mix = run_mix_sources(
            spark, doc_sizes, {"hot": 1, "rare": 1, "absent": 9}, share=0.5, **options
        )
        return collect_sorted_rows(mix.documents())

    baseline = sample_documents(partitions=1)
    assert Counter(source for _, source, _ in baseline) == {"hot": 43, "rare": 12}
    assert baseline == sample_documents(partitions=5)
    assert baseline != sample_documents(seed=1)
