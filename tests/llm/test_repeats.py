"""Test suffix arrays and exact substring deduplication against brute-force references."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clubmart.llm import repeats
from clubmart.llm.queries import repeat_removals
from clubmart.llm.suffixes import suffix_array
from tests.llm.support import make_edge_case_documents, generate_text, read_table_rows
from tests.support import assert_same_rows, collect_sorted_rows


def compute_reference_removals(docs, width):
    """Return (doc_id, size, removed spans, retained bytes) per row; duplicates share a result."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0])):
        data = (text or "").encode()
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                is_removed[start : start + width] = True
            seen.add(window)
        spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        retained = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        results[doc_id, text] = len(data), list(map(tuple, spans.tolist())), retained
    return [(doc[0], *results[doc]) for doc in docs]


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.sampled_from([1, 1, 1, 2, 2, 3, 2**30]), max_size=90))
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, int)).tolist() == expected


def test_removals_match_sliding_window_reference(spark, corpus, small_dir):
    passage = generate_text("passage", 60)
    edge_cases = [
        passage[:99],
        f"é{passage[:99]}é",
        passage[:100],
        f"é{passage[:100]}é",
        "ab" * 51,
    ]
    edge_cases += [
        passage[200:250],
        passage[250:300],
        passage[200:300],
        "y" * 100,
        "z" * 101,
    ]
    docs = [{"doc_id": 2000 + i, "text": text} for i, text in enumerate(edge_cases)]
    docs += [*read_table_rows(small_dir, "documents"), *make_edge_case_documents()]
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in compute_reference_removals(
            [(doc.get("doc_id"), doc.get("text")) for doc in docs], 100
        )
    ]
    assert_same_rows(
        collect_sorted_rows(repeat_removals(spark, corpus(documents=docs))), expected
    )


@pytest.mark.parametrize("width", [1, 13, 100])
def test_deduplicates_frequent_passages_across_split_buckets_and_segments(
    spark, monkeypatch, width
):
    monkeypatch.setattr(repeats, "SEGMENT_WINDOWS", 64)
    rng = random.Random(width)
    passage = generate_text("hot", 50)

    def generate_noise():
        return "".join(rng.choices("ab\x00", k=rng.randint(0, 150)))

    texts = [
        generate_noise() + passage[rng.randint(0, 60) :] + generate_noise()
        for _ in range(150)
    ]
    docs = list(zip(rng.sample(range(-500, 500), 200), texts + texts[:50], strict=True))
    docs_df = spark.createDataFrame(docs, "doc_id int, text string")
    rows = repeats.remove_repeats(docs_df, width, bucket_bytes=500).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(retained))
        for doc_id, size, spans, retained in rows
    ]
    assert sorted(actual) == sorted(compute_reference_removals(docs, width))


def test_near_duplicates_across_partitions_retain_one_passage_and_all_edits(spark):
    passage = generate_text("copied", 120)
    near_duplicates = (
        f"{passage[:pos]}<{pos}>{passage[pos:]}" for pos in range(0, 600, 7)
    )
    docs = list(enumerate([*near_duplicates, *[passage] * 200]))
    docs_df = spark.createDataFrame(docs[::-1], "doc_id int, text string")
    removals = repeats.remove_repeats(docs_df, bucket_bytes=2000)
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(retained))
        for doc_id, size, spans, retained in removals.collect()
    ]
    assert sorted(actual) == compute_reference_removals(docs, 100)
