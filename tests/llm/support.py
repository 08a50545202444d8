"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import random
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

# Added to every table to expose name collisions with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row row_id sort_id version data size draw block shard score hits spans length node weight "
    "rank taken target fingerprint component held_out is_training found piece start"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two words",
    "12 34 !!",
    "İstanbul ΣΟΦΟΣ Straße é ́x 😀😀 a b c d e\x1cf\x85g \x00",
    "it's <|endoftext|> we'll<|startoftext|>see ▁ 2024",
    "x" * 5000,
]


def generate_text(
    seed, n_words, syllables=("ta", "ri", "mon", "el", "shu", "ka", "do", "ven", "ip")
):
    """Generate a string of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_documents(first_id=1000):
    """Return rows covering unusual and very long texts, duplicates, a reused ID and null IDs."""
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 60_000)]
    rows = [{"doc_id": first_id + i, "text": text} for i, text in enumerate(texts)]
    duplicate = {"doc_id": first_id + 100, "text": generate_text("twin", 80)}
    same_id_doc = {"doc_id": first_id + 100, "text": generate_text("namesake", 80)}
    return [
        *rows,
        duplicate,
        duplicate,
        same_id_doc,
        {"text": generate_text("nameless", 80)},
        {},
    ]


def write_corpus(output_dir, **tables):
    """Write each table as multiple Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        for column in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(column, pa.repeat("clash", len(table)))
        Path(output_dir, f"{name}.parquet").mkdir()
        for part in range(3):
            rows = table.take(np.arange(part, len(table), 3))
            pq.write_table(rows, f"{output_dir}/{name}.parquet/part-{part}.parquet")
    return str(output_dir)


def read_table_rows(data_dir, table_name):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def words(text):
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def get_fold(doc_id, n_folds):
    """Return the CRC32-based fold for a document ID, or None if the ID is null."""
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_folds


def find_component_min_ids(ids, adjacency):
    """Return the minimum non-null ID in each row's connected component, or None if all are null."""
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    while (
        (expanded := reachable.astype(np.float32) @ reachable > 0) != reachable
    ).any():
        reachable = expanded
    components = ([ids[i] for i in np.flatnonzero(row)] for row in reachable)
    return [
        min((key for key in keys if key is not None), default=None)
        for keys in components
    ]


def pairwise_cosine_similarity(rows):
    """Return the cosine similarity matrix, with NaN for null, empty, zero or non-finite vectors."""
    matrix = np.zeros((len(rows), max(len(row["embedding"] or []) for row in rows)))
    for vector, row in zip(matrix, rows, strict=True):
        embedding = row["embedding"] or []
        vector[: len(embedding)] = np.array(embedding, float)
    with np.errstate(invalid="ignore"):
        normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        return np.array(
            [(normalized * unit_vector).sum(axis=1) for unit_vector in normalized]
        )


def make_degenerate_embeddings(first_id, dimensions):
    """Return rows whose embeddings cannot be normalized (null, empty, zero or non-finite)."""
    ones = [1.0] * (dimensions - 1)
    vectors = [
        None,
        [],
        [0.0] * dimensions,
        *([x, *ones] for x in (None, np.nan, np.inf, -np.inf)),
    ]
    return [
        {"vec_id": first_id + 50 * i, "embedding": vector, "label": 0}
        for i, vector in enumerate(vectors)
    ]
