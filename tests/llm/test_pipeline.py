"""Test the end-to-end corpus pipeline and behavior common to all queries."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from clubmart.llm import queries
from clubmart.llm.__main__ import main
from clubmart.llm.corpus import read_table
from clubmart.session import written
from tests.llm.support import make_edge_case_documents, read_table_rows
from tests.support import assert_survives_lost_shuffles, collect_sorted_rows

EXPECTED_SCHEMAS = {
    queries.packed_pieces: "doc_id bigint, piece int, start bigint, length bigint, "
    "ids_crc32 bigint, sequence_id bigint, offset bigint",
    queries.simhash_components: "doc_id bigint, fingerprint string, component_id bigint",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.embedding_components: "vec_id bigint, n_links bigint, component_id bigint, "
    "kept boolean",
    queries.likelihood_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "train_tokens bigint, base_score double, score double",
    queries.predicted_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.repeat_removals: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
    "kept_sha256 string",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, "
    "taken bigint, source string",
    queries.nearest_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.secret_findings: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, "
    "base_sha256 string, spans string",
}
EXPECTED_SCHEMAS[corpus_pipeline.run] = (
    EXPECTED_SCHEMAS[queries.packed_pieces] + ", ids binary"
)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_empty_result_with_expected_schema(spark, corpus, query):
    result = query(spark, corpus())
    assert ", ".join(map(" ".join, result.dtypes)) == EXPECTED_SCHEMAS[query]
    assert result.collect() == []


@pytest.mark.parametrize("query", [queries.source_mix, queries.secret_findings])
def test_mixing_and_secret_scans_avoid_python_udfs_and_cross_joins(
    spark, small_dir, capsys, query
):
    query(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query", [queries.packed_pieces, queries.source_mix, queries.nearest_neighbours]
)
def test_randomized_queries_are_deterministic_after_shuffle_loss(
    spark, small_dir, query
):
    assert_survives_lost_shuffles(spark, lambda: query(spark, small_dir))


def test_cli_writes_output_and_leaves_no_checkpoints(
    spark, small_dir, shared, tmp_path
):
    main(["source_mix", "--data", small_dir, "--out", str(tmp_path / "out")])
    output_count = spark.read.parquet(str(tmp_path / "out")).count()
    assert output_count == len(read_table_rows(small_dir, "documents"))
    assert not list(shared.iterdir())


def test_restart_skips_completed_stages(
    spark, small_dir, shared, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        raise ConnectionError

    columns = ("doc_id", "piece", "ids_crc32")
    expected = collect_sorted_rows(corpus_pipeline.run(spark, small_dir), *columns)
    assert len(list(shared.iterdir())) == 1

    original_stages = corpus_pipeline.STAGES
    failing_stages = [(name, failing_stage) for name, _ in original_stages]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", original_stages[:3] + failing_stages[3:]
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", failing_stages[:3] + original_stages[3:]
    )
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, small_dir, str(tmp_path)), *columns
        )
        == expected
    )
    assert len(list(shared.iterdir())) == 1


def test_each_stage_applies_its_transformation(spark, corpus, small_dir):
    sample = read_table_rows(small_dir, "documents")
    original = max(sample, key=lambda doc: doc["n_chars"])
    # Dummy password, used only in this test.
    secret_doc = original | {
        "doc_id": 501,
        "text": f"{original['text'][:900]} password: madeup1234",
    }
    injected_docs = [
        original | {"doc_id": 500, "text": f"{original['text']} more"},
        secret_doc,
    ]
    data_dir = corpus(documents=[*sample, *injected_docs, *make_edge_case_documents()])

    docs = read_table(spark, data_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == read_table(spark, data_dir, "documents").dtypes
        docs = written(stage(spark, docs, data_dir))
        results.append(docs.collect())
    filtered, deduplicated, redacted, mixed, _ = (
        Counter(r.doc_id for r in rows) for rows in results
    )

    assert set(filtered) >= {doc["doc_id"] for doc in sample + injected_docs}
    assert not set(filtered) & {1000, 1001, 1002, 1005}
    assert (deduplicated[original["doc_id"]], deduplicated[500], deduplicated[501]) == (
        1,
        0,
        1,
    )
    assert redacted == deduplicated
    assert next(row for row in results[2] if row.doc_id == 501).text.endswith(
        " [REDACTED]"
    )
    assert all(row.n_chars == len(row.text) for row in results[2])
    assert set(results[3]) < set(results[2])
    assert max(Counter(results[3]).values()) == 3
    assert Counter(row.doc_id for row in results[4] if row.piece == 0) == mixed
