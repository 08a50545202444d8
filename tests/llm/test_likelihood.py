"""Test lattice sums against brute-force segmentation, and word counts against a reference."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from clubmart.llm.corpus import read_table
from clubmart.llm.lattice import LongLattice, Vocabulary
from clubmart.llm.likelihood import (
    PRIOR_PIECES,
    SubwordModel,
    fit_subword_model,
    score_likelihood,
)
from clubmart.llm.queries import likelihood_scores
from tests.llm.support import (
    get_fold,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    words,
)
from tests.support import assert_same_rows, collect_sorted_rows

SCORES = {
    b" ": -2,
    b"a": -2,
    b"b": -3,
    b" a": -2.5,
    b"ab": -1,
    b"bab": -4,
    "é".encode(): -5,
}
PIECES = [
    *SCORES,
    *(bytes([byte]) for byte in range(256) if bytes([byte]) not in SCORES),
]
VOCABULARY = Vocabulary.of(SCORES)


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def compute_reference_expectations(word, piece_probs):
    """Return a word's marginal probability and the expected count of each subword piece."""
    paths = list(enumerate_segmentations(f" {word}".encode()))
    path_probs = [piece_probs[path].prod() for path in paths]
    piece_counts = [np.bincount(path, minlength=len(piece_probs)) for path in paths]
    return sum(path_probs), np.average(piece_counts, axis=0, weights=path_probs)


def test_forward_backward_matches_brute_force():
    sample_words = [
        "".join(letters)
        for size in (1, 2, 5)
        for letters in product("abé", repeat=size)
    ]
    counts = np.arange(len(sample_words))
    prior = np.exp(VOCABULARY.log_probs)
    word_probs, piece_counts = zip(
        *(compute_reference_expectations(word, prior) for word in sample_words),
        strict=True,
    )
    ((_, lattice),) = VOCABULARY.lattices(pa.array(sample_words))
    assert lattice.log_likelihoods(VOCABULARY.log_probs) == pytest.approx(
        np.log(word_probs)
    )
    assert lattice.expected_counts(VOCABULARY.log_probs, counts) == pytest.approx(
        counts @ piece_counts
    )


@pytest.mark.parametrize("run_bytes", [1, 2, 3, 7, 40])
def test_long_words_preserve_segmentations_across_chunks(monkeypatch, run_bytes):
    sample_words = [
        generate_text(n, 1 + n % 9, ("a", "b", "bab", "é")).replace(" ", "")
        for n in range(40)
    ]
    counts = np.arange(1, len(sample_words) + 1)
    log_probs = VOCABULARY.log_probs
    ((_, full_lattice),) = VOCABULARY.lattices(pa.array(sample_words))

    monkeypatch.setattr("clubmart.llm.lattice.RUN_BYTES", run_bytes)
    lattices = list(VOCABULARY.lattices(pa.array(sample_words)))
    assert any(isinstance(lattice, LongLattice) for _, lattice in lattices)
    likelihoods = np.concatenate(
        [lattice.log_likelihoods(log_probs) for _, lattice in lattices]
    )
    piece_counts = sum(
        lattice.expected_counts(log_probs, counts[batch]) for batch, lattice in lattices
    )
    assert likelihoods == pytest.approx(full_lattice.log_likelihoods(log_probs))
    assert piece_counts == pytest.approx(
        full_lattice.expected_counts(log_probs, counts)
    )


@pytest.mark.parametrize("common_words", [0, 5])
def test_scores_match_reference_after_one_em_iteration(spark, common_words):
    texts = [generate_text(n, n, ("a", "B", "ab", "é")) for n in range(12)]
    prior = np.exp(VOCABULARY.log_probs)
    counts = PRIOR_PIECES * prior + sum(
        compute_reference_expectations(w, prior)[1] for t in texts[:8] for w in words(t)
    )
    piece_probs = counts / (counts.sum() + 9)
    eos_prob = 9 / (counts.sum() + 9)
    expected = [
        (
            doc_id,
            math.log10(eos_prob)
            + sum(
                math.log10(compute_reference_expectations(w, piece_probs)[0])
                for w in words(text)
            ),
        )
        for doc_id, text in enumerate(texts)
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    scores = score_likelihood(docs, VOCABULARY, col("doc_id") < 8, 1, common_words)
    assert_same_rows(collect_sorted_rows(scores, "doc_id", "score"), expected)


def test_counts_match_reference_and_reversed_text_scores_lower(
    spark, corpus, small_dir
):
    sample = read_table_rows(small_dir, "documents")
    held_out_doc = max(
        (doc for doc in sample if get_fold(doc["doc_id"], 5) == 1),
        key=lambda d: d["n_chars"],
    )
    reversed_id = next(
        doc_id for doc_id in range(3000, 4000) if get_fold(doc_id, 5) == 1
    )
    docs = [
        *sample,
        *make_edge_case_documents(),
        {"doc_id": reversed_id, "text": held_out_doc["text"][::-1]},
    ]
    tokenized = [(doc.get("doc_id"), [*words(doc.get("text")), None]) for doc in docs]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if get_fold(doc_id, 5) != 1
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            get_fold(doc_id, 5) == 1,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in tokenized
    ]
    rows = likelihood_scores(spark, corpus(documents=docs)).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(-math.inf < row.score < 0 for row in rows)
    scores = {row.doc_id: row.score for row in rows}
    assert scores[reversed_id] < 1.3 * scores[held_out_doc["doc_id"]]


def test_loaded_model_score_column_matches_score_likelihood(spark, corpus, tmp_path):
    docs = read_table(spark, corpus(documents=make_edge_case_documents()), "documents")
    is_training = col("doc_id") > 1005
    fit_subword_model(docs.filter(is_training), VOCABULARY).save(
        spark, str(tmp_path / "model")
    )
    score_col = SubwordModel.load(spark, str(tmp_path / "model")).score("text")
    expected = collect_sorted_rows(
        score_likelihood(docs, VOCABULARY, is_training), "doc_id", "score"
    )
    assert_same_rows(collect_sorted_rows(docs.select("doc_id", score_col)), expected)
    null_text_df = docs.filter("doc_id = 1000").select("doc_id", score_col)
    assert_same_rows(
        collect_sorted_rows(null_text_df), [row for row in expected if row[0] == 1000]
    )


def test_empty_training_set_yields_no_known_tokens(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    (row,) = score_likelihood(docs, VOCABULARY, lit(None).cast("boolean")).collect()
    assert row[:5] == (1, 3, 0, 0, 0.0)
    assert -math.inf < row.score < 0
