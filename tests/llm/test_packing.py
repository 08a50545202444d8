"""Test token pieces against the reference tokenizer, and sequence packing against known bounds."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clubmart.llm import packing, tokens
from clubmart.llm.corpus import read_table
from clubmart.llm.genetic import Island
from clubmart.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from clubmart.llm.queries import (
    PACKING_TOKENIZER,
    packed_pieces,
    tokenizer_file,
    training_pieces,
)
from tests.llm.support import make_edge_case_documents, generate_text, read_table_rows
from tests.support import assert_same_rows, collect_sorted_rows


def compute_reference_pieces(docs, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc in docs:
        token_ids = [
            *tokenizer.encode(doc.get("text") or "", add_special_tokens=False).ids,
            0,
        ]
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            piece = np.array(token_ids[start : start + max_length], "<u4")
            yield doc.get("doc_id"), piece_index, start, len(piece), piece.tobytes()


def validate_and_count_sequences(placements, capacity):
    """Check (sequence, offset, length) rows for gaps and overflow; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_triplet_lengths(n_bins):
    """Return lengths that form triplets summing to 1000, a hard case for best-fit decreasing."""
    rng = np.random.default_rng(1)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


def test_pieces_match_tokenizer_and_pack_into_minimum_sequences(
    spark, corpus, small_dir
):
    boundary_docs = [
        {"doc_id": 2000 + size, "text": "a " * size}
        for size in (2046, 2047, 2048, 4095)
    ]
    docs = [
        *read_table_rows(small_dir, "documents"),
        *make_edge_case_documents(),
        *boundary_docs,
    ]
    rows = packed_pieces(spark, corpus(documents=docs)).collect()
    expected = compute_reference_pieces(docs, PACKING_TOKENIZER, 2048)
    assert_same_rows(
        [row[:5] for row in rows], [(*p[:4], zlib.crc32(p[4])) for p in expected]
    )
    n_sequences = validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 2048
    )
    assert n_sequences == -(-sum(row.length for row in rows) // 2048)


def test_splitting_at_every_boundary_preserves_token_ids(spark, corpus, monkeypatch):
    monkeypatch.setattr(tokens, "CHARACTERS_PER_CALL", 0)
    fragments = [
        *"aZs07か山ΣİÅ\u0958\u0301\u0338\u3099\u20e3\xa0'\"()+,./:;=[]{}、。，<|>-"
    ]
    fragments += ["'ll", "the", "<|endoftext|>"]
    docs = [
        {"doc_id": n, "text": generate_text(n, 400, fragments).replace(" ", "")}
        for n in range(100)
    ]
    pieces = training_pieces(read_table(spark, corpus(documents=docs), "documents"))
    actual = [(*row[:4], bytes(row.ids)) for row in pieces.collect()]
    assert_same_rows(
        actual, list(compute_reference_pieces(docs, PACKING_TOKENIZER, 2048))
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_assembled_sequences_preserve_all_pieces(spark, corpus, monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 30)
    monkeypatch.setattr(tokens, "RUN_BYTES", 300)
    docs = [{"doc_id": n, "text": generate_text(n, n)} for n in range(60)]
    docs_df = read_table(spark, corpus(documents=docs), "documents")
    pieces = tokens.token_pieces(
        docs_df, tokenizer_file(name), 64, 0, name == PACKING_TOKENIZER
    )
    packed_df = pack_pieces(pieces, 64, EvolutionConfig(shard_pieces=25, epochs=1))
    actual = [
        (doc_id, bytes(row.ids[4 * start : 4 * stop]))
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 64], strict=True
        )
    ]
    assert_same_rows(
        actual,
        [(piece[0], piece[4]) for piece in compute_reference_pieces(docs, name, 64)],
    )


def test_genetic_packing_beats_best_fit_decreasing_and_skips_invalid_lengths(spark):
    lengths = make_triplet_lengths(60)
    invalid_lengths = [None, -1, 0, 1001]
    island = Island(lengths, 1000, np.random.default_rng(0))
    n_greedy_bins, _ = island.cost(island.founders(1)[0])
    rows = [(length, "clash") for length in [*lengths.tolist(), *invalid_lengths]]
    packed_df = pack_pieces(
        spark.createDataFrame(rows, "length int, offset string"), 1000
    )
    placements = collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    assert placements[:4] == [(None, None, length) for length in invalid_lengths]
    assert 60 <= validate_and_count_sequences(placements[4:], 1000) <= n_greedy_bins - 4


def test_crossover_inherits_whole_bins_and_assigns_each_item_once():
    lengths = make_triplet_lengths(30)
    island = Island(lengths, 1000, np.random.default_rng(0))
    recipient = island.founders(1)[0]
    donor = np.tile(np.arange(30, dtype=np.int32), 3)

    def group_by_bin(bin_ids):
        return {frozenset(np.flatnonzero(bin_ids == bin_id)) for bin_id in set(bin_ids)}

    for _ in range(20):
        child = island.crossed(recipient, donor)
        assert child.min() == 0
        assert np.bincount(child, lengths).max() <= 1000
        assert group_by_bin(child) & group_by_bin(donor) - group_by_bin(recipient)


def test_best_packing_migrates_to_next_island(spark):
    rows = [
        (0, island, [1], [f"best {island}", f"other {island}"]) for island in range(3)
    ]
    islands = spark.createDataFrame(rows, ["shard", "island", "lengths", "packings"])
    migrated_df = packing._migrate_best_packings(islands, ring=3).selectExpr(
        "island", "explode(packings)"
    )
    assert collect_sorted_rows(migrated_df.filter("island = 0")) == [
        (0, "best 0"),
        (0, "best 2"),
        (0, "other 0"),
    ]
