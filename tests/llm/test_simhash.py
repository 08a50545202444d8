"""Test SimHash near-duplicate detection against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from clubmart.llm.corpus import read_table
from clubmart.llm.queries import simhash_components
from clubmart.llm.simhash import drop_near_duplicates, fingerprint_links
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    find_component_min_ids,
    read_table_rows,
    words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def compute_reference_fingerprint(text):
    tokens = words(text)
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def is_within_hamming_distance(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def test_components_match_brute_force(spark, corpus, medium_dir):
    base_text = generate_text("base", 400)
    near_duplicates = [
        {"doc_id": 5000 + n, "text": f"{base_text} {generate_text(n, 8)}"}
        for n in range(150)
    ]
    docs = [
        *read_table_rows(medium_dir, "documents"),
        *make_edge_case_documents(),
        *near_duplicates,
    ]
    ids = [doc.get("doc_id") for doc in docs]
    fingerprints = [compute_reference_fingerprint(doc.get("text")) for doc in docs]
    components = find_component_min_ids(
        ids, is_within_hamming_distance(fingerprints, 3)
    )
    expected = list(
        zip(ids, (f"{value:016x}" for value in fingerprints), components, strict=True)
    )
    assert_same_rows(
        collect_sorted_rows(simhash_components(spark, corpus(documents=docs))), expected
    )


@pytest.mark.parametrize("max_distance", [1, 3, 6])
def test_grid_join_preserves_components_with_skewed_cells(spark, max_distance):
    rng, fingerprints = random.Random(1), set()
    for _ in range(400):
        value = rng.choice([0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))])
        for _ in range(3):
            fingerprints.add(value)
            flipped_bits = rng.sample(
                range(rng.choice([12, 64])), max_distance + rng.randint(0, 1)
            )
            value ^= sum(1 << bit for bit in flipped_bits)
    signed_values = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint bigint"
    )

    adjacency = np.zeros((len(signed_values), len(signed_values)), bool)
    for a, b in fingerprint_links(
        fingerprints_df, max_distance, block_rows=4
    ).collect():
        adjacency[signed_values.index(a), signed_values.index(b)] = True
    expected = find_component_min_ids(
        signed_values, is_within_hamming_distance(sorted(fingerprints), max_distance)
    )
    assert find_component_min_ids(signed_values, adjacency | adjacency.T) == expected


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark, corpus):
    text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    null_id_text = generate_text(3, 300)
    rows = [
        (7, text),
        (3, text.upper()),
        (None, text),
        (5, other_text),
        (5, other_text),
        (9, ""),
        (8, None),
    ]
    rows += [(None, null_id_text)] * 2
    data_dir = corpus(
        documents=[{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    docs = read_table(spark, data_dir, "documents")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(None, null_id_text), (3, text.upper()), (5, other_text), (8, None)]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected
