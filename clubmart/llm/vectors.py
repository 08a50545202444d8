"""Embedding validation, conversion and normalization helpers for the vector operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size


def is_valid_embedding() -> Column:
    """Check that ``embedding`` is non-null, non-zero and has only finite components."""
    is_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    return expr(f"({is_finite} AND exists(embedding, x -> x != 0)) IS TRUE")


def count_and_dimensions(vectors_df: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum ``embedding`` length."""
    count, dimensions = vectors_df.agg(F.count("*"), F.max(size("embedding"))).first()
    return count, dimensions or 1


def as_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Convert non-null embeddings to the rows of a float64 matrix, zero-padding short ones."""
    matrix = np.zeros((len(embeddings), dimensions))
    has_value = np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]
    matrix[has_value] = embeddings.flatten().to_numpy()
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling first to avoid overflow and underflow."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=-1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)
