"""Test the quality classifier and language identifier on held-out documents."""

from dataclasses import replace
from unittest.mock import Mock, patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clubmart.llm import language, linear, quality
from clubmart.llm.corpus import read_table
from clubmart.llm.language import (
    LanguageIdentifier,
    fit_language_identifier,
    filter_by_language_score,
)
from clubmart.llm.linear import SparseRows, fit_svm
from clubmart.llm.quality import QualityClassifier, fit_quality_classifier
from clubmart.llm.queries import predicted_languages, quality_scores
from tests.llm.support import (
    get_fold,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows

# Synthetic languages; the three Slavic ones differ by only one syllable.
SYLLABLES = {
    "bs": ("pra", "vo", "ni", "ko", "sti", "hva"),
    "hr": ("pra", "vo", "ni", "ko", "sti", "ije"),
    "sr": ("pra", "vo", "ni", "ko", "sti", "ću"),
    "fi": ("kä", "ssa", "inen", "uu", "llo"),
    "zz": ("语", "言", "文", "字"),
}


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 3)).astype(np.float32)
    labels = np.sign(features @ [1, -2, 0.5] + rng.normal(size=200))
    rows = SparseRows(np.arange(0, 601, 3), np.tile([0, 1, 2], 200), features.ravel())
    rows = rows.normalized(rows.values)

    def objective(weights):
        return (
            weights @ weights / 2
            + np.maximum(1 - labels * rows.margins(weights), 0).sum()
        )

    weights = fit_svm(rows, labels, cost=1, max_epochs=500, tolerance=1e-6)
    for _ in range(100):
        perturbed = weights.copy()
        perturbed[[0, 1, 2, -1]] += rng.normal(0, 0.05, 4)
        assert objective(perturbed) > objective(weights) - 1e-3


@pytest.mark.parametrize("grams", [language.LETTER_NGRAMS, quality.TOKEN_NGRAMS])
@settings(deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 60))
def test_chunking_preserves_ngram_counts(grams, seed, chunk_bytes):
    rng = np.random.default_rng(seed)
    fragments = ["a", "a ", "B", "Ab ", "é", "7", "!", " ", "\n\n", " " * 70, "x" * 70]
    texts = pa.array(
        ["".join(rng.choice(fragments, size)) for size in (150, 0, 3, 60, 1)]
    )
    with patch.object(linear, "RUN_BYTES", chunk_bytes):
        batches = list(linear.featurize(texts, grams))
    expected = grams.count(texts)
    for name in ("features", "values"):
        actual = pa.concat_arrays(
            [batch.as_lists(getattr(batch, name)) for batch in batches]
        )
        assert actual.equals(expected.as_lists(getattr(expected, name)))


@pytest.mark.parametrize(
    ("grams", "unit"),
    [(language.LETTER_NGRAMS, "山川草木。"), (quality.TOKEN_NGRAMS, "12.5,307;")],
)
def test_long_texts_without_spaces_are_chunked(grams, unit):
    count_spy = Mock(wraps=grams.count)
    list(linear.featurize(pa.array([unit * 100_000]), replace(grams, count=count_spy)))
    assert (
        max(call.args[0].nbytes for call in count_spy.call_args_list)
        < 2 * linear.RUN_BYTES
    )


def test_quality_classifier_generalizes_without_label_leakage(
    spark, corpus, medium_dir
):
    docs = [*read_table_rows(medium_dir, "documents"), *make_edge_case_documents()]
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    edge_case_labels = [
        (None, 1),
        (1001, None),
        (1002, 7),
        (1100, 1),
        (1100, 1),
        (99_999, 0),
    ]

    def collect_scores(flip):
        labels = [
            (key, label ^ (flip and get_fold(key, 5) == 0))
            for key, label in true_labels.items()
        ]
        labels = [
            {"doc_id": key, "quality": label}
            for key, label in labels + edge_case_labels
        ]
        return quality_scores(spark, corpus(documents=docs, labels=labels)).collect()

    rows = collect_scores(flip=False)
    assert len(rows) == len(docs)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert all(row.held_out == (get_fold(row.doc_id, 5) == 0) for row in rows)
    for label in (0, 1):
        test_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in test_rows]) >= 0.85
    assert_same_rows(collect_scores(flip=True), rows)


@pytest.mark.parametrize(
    ("label", "low", "high"), [("NULL", 0.5, 0.5), (0, 0, 0.3), (1, 0.7, 1)]
)
def test_quality_classifier_handles_fewer_than_two_classes(
    spark, corpus, label, low, high
):
    data_dir = corpus(
        documents=[{"doc_id": n, "text": generate_text(n, 30)} for n in range(40)]
    )
    docs = read_table(spark, data_dir, "documents")
    labels = docs.selectExpr("doc_id", f"int({label}) AS label")
    classifier = fit_quality_classifier(docs, labels, shard_examples=15)
    assert all(
        low <= score <= high
        for (score,) in collect_sorted_rows(docs.select(classifier.score("text")))
    )


def test_language_identifier_generalizes_without_label_leakage(
    spark, corpus, medium_dir
):
    docs_by_id = {
        doc["doc_id"]: doc for doc in read_table_rows(medium_dir, "documents")
    }
    docs = [
        doc | {"lang": "leak"} if get_fold(key, 4) == 2 else doc
        for key, doc in docs_by_id.items()
    ]
    rows = predicted_languages(
        spark, corpus(documents=docs + make_edge_case_documents())
    ).collect()
    assert len(rows) == len(docs + make_edge_case_documents())
    assert all(
        0 <= row.score <= 1 and row.held_out == (get_fold(row.doc_id, 4) == 2)
        for row in rows
    )
    assert {row.lang_pred for row in rows} == {"de", "en", "es", "fr", "und"}
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {
        None,
        1000,
        1001,
        1002,
        1005,
    }
    test_rows = [row for row in rows if row.held_out and row.doc_id in docs_by_id]
    assert (
        np.mean([row.lang_pred == docs_by_id[row.doc_id]["lang"] for row in test_rows])
        >= 0.97
    )


def test_distinguishes_similar_languages_within_a_family(spark):
    def make_docs(seeds):
        rows = [
            (lang, generate_text(n, 40, syllables))
            for lang, syllables in SYLLABLES.items()
            for n in seeds
        ]
        rows += [("fi", "1234"), ("fi", None)]
        return spark.createDataFrame(rows, "lang string, text string")

    identifier = fit_language_identifier(make_docs(range(60)), examples_per_language=30)
    assert identifier.languages == ["bs", "fi", "hr", "sr", "zz"]
    assert identifier.families == [(0, 2, 3), (1,), (4,)]
    assert len(identifier.machines) == 3 + 3
    filtered_df = filter_by_language_score(make_docs(range(100, 120)), identifier)
    actual = collect_sorted_rows(
        filtered_df.select("lang", identifier.identify("text")["lang"].alias("found"))
    )
    assert actual == [(lang, lang) for lang in sorted(SYLLABLES) for _ in range(20)]


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("fi", ("fi", 1.0))]
)
def test_language_identifier_handles_fewer_than_two_classes(spark, lang, expected):
    docs = spark.createDataFrame([(lang, "some words")], "lang string, text string")
    identifier = fit_language_identifier(docs)
    assert tuple(docs.select(identifier.identify("text")).first()[0]) == expected
    assert filter_by_language_score(docs, identifier).count() == 1


def test_rejects_too_many_languages(spark):
    docs = spark.range(language.MAX_LANGUAGES + 1).selectExpr(
        "id AS lang", "'word' AS text"
    )
    with pytest.raises(ValueError, match="languages"):
        fit_language_identifier(docs)


def test_region_and_script_variants_use_base_language_family(spark):
    labels = ["ES", "pt-BR", "zh-Hans", "zh_Hant"]
    docs = spark.createDataFrame(
        [(lang, generate_text(lang, 20)) for lang in labels], ["lang", "text"]
    )
    assert fit_language_identifier(docs).families == [(0, 1), (2, 3)]


@pytest.mark.parametrize("learned", ["true", "false"])
def test_save_and_load_preserves_predictions(spark, small_dir, tmp_path, learned):
    docs = read_table(spark, small_dir, "documents")
    labels = read_table(spark, small_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    identifier = fit_language_identifier(docs.filter(learned))
    classifier = fit_quality_classifier(docs, labels.filter(learned))
    identifier.save(spark, str(tmp_path / "language"))
    classifier.save(spark, str(tmp_path / "quality"))
    actual_df = docs.select(
        LanguageIdentifier.load(spark, str(tmp_path / "language")).identify("text"),
        QualityClassifier.load(spark, str(tmp_path / "quality")).score("text"),
    )
    expected_df = docs.select(identifier.identify("text"), classifier.score("text"))
    assert actual_df.collect() == expected_df.collect()
