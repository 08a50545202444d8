"""Sparse feature hashing and linear support vector machines fitted by dual coordinate descent."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from clubmart.llm.batches import changes, sizes_to_offsets, chunk_slices

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS

# Texts are featurized in chunks small enough to fit in the CPU cache.
RUN_BYTES = 1 << 17

# Value of the implicit intercept feature in every row. The rows themselves have unit L2 norm.
INTERCEPT_VALUE = 0.3


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row i spans ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, row_indices: np.ndarray, hashes: np.ndarray, n_rows: int
    ) -> "SparseRows":
        """Build per-row feature counts from the uint32 row indices and hashes of n-grams."""
        features = hashes * np.uint32(0x9E3779B1) >> (32 - FEATURE_BITS)
        keys = np.sort(row_indices << FEATURE_BITS | features)
        group_starts = np.flatnonzero(changes(keys))
        counts = np.diff(group_starts, append=len(keys)).astype(np.float32)
        keys = keys[group_starts]
        offsets = np.searchsorted(
            keys >> FEATURE_BITS, np.arange(n_rows + 1, dtype=np.uint32)
        )
        return cls(offsets, (keys & (FEATURES - 1)).astype(np.int32), counts)

    @classmethod
    def from_lists(
        cls, features: pa.Array, values: pa.Array | None = None
    ) -> "SparseRows":
        """Build rows from Arrow list arrays. ``values`` defaults to 1 for every listed feature."""
        flat_features = features.flatten().to_numpy()
        flat_values = (
            np.ones(len(flat_features), np.float32)
            if values is None
            else values.flatten().to_numpy()
        )
        return cls(
            sizes_to_offsets(features.value_lengths().to_numpy()),
            flat_features,
            flat_values,
        )

    def as_lists(self, entries: np.ndarray) -> pa.Array:
        """Convert ``features`` or ``values`` to one Arrow list per row."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), entries)

    def normalized(self, values: np.ndarray) -> "SparseRows":
        """Return a copy with the given ``values``, L2-normalized per row."""
        norms = np.maximum(np.sqrt(self._row_sums(values * values)), 1e-12)
        return replace(self, values=values / np.repeat(norms, np.diff(self.offsets)))

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's signed margin, given the ``weights`` from ``fit_svm``."""
        products = weights.take(self.features) * self.values
        return (
            self._row_sums(products).astype(np.float64) + weights[-1] * INTERCEPT_VALUE
        )

    def _row_sums(self, entries: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.offsets) - 1, entries.dtype)
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        sums[nonempty_rows] = np.add.reduceat(entries, self.offsets[nonempty_rows])
        return sums


@dataclass(frozen=True)
class NgramSpec:
    """An n-gram ``count`` function and a pattern for a chunk ``overlap`` longer than any n-gram."""

    count: Callable[[pa.Array], SparseRows]
    overlap: re.Pattern[bytes]


def featurize(texts: pa.Array, ngram_spec: NgramSpec) -> Iterator[SparseRows]:
    """Yield n-gram counts one chunk at a time. ``texts`` must not contain nulls."""
    for chunk_slice in chunk_slices(
        texts, RUN_BYTES, max_rows=(1 << 32 - FEATURE_BITS) - 1
    ):
        chunk = texts[chunk_slice]
        if (first_text := chunk[0].as_buffer()).size > RUN_BYTES:
            yield _count_ngrams_in_chunks(first_text.to_pybytes(), ngram_spec)
            chunk = chunk[1:]
        if len(chunk):
            yield ngram_spec.count(chunk)


def _count_ngrams_in_chunks(text: bytes, ngram_spec: NgramSpec) -> SparseRows:
    """Count a long text's n-grams exactly by summing overlapping chunks and subtracting overlaps.

    An overlap shares its boundaries with its two chunks, so spurious boundary n-grams cancel out.
    """
    counts, start = np.zeros(FEATURES), 0
    while start < len(text):
        overlap = ngram_spec.overlap.match(text, start + RUN_BYTES)
        overlap_start, stop = overlap.span() if overlap else (len(text), len(text))
        rows = ngram_spec.count(pa.array([text[start:stop], text[overlap_start:stop]]))
        np.add.at(
            counts,
            rows.features,
            np.repeat([1, -1], np.diff(rows.offsets)) * rows.values,
        )
        start = overlap_start
    features = np.flatnonzero(counts).astype(np.int32)
    return SparseRows(
        np.array([0, len(features)]), features, counts[features].astype(np.float32)
    )


def fit_svm(
    rows: SparseRows,
    labels: np.ndarray,
    cost: float,
    max_epochs: int = 30,
    tolerance: float = 0.05,
) -> np.ndarray:
    """Return the weights (intercept last) that minimize ``|w|^2/2 + cost * sum(hinge losses)``.

    Uses dual coordinate descent (Hsieh et al., 2008): each step solves exactly for one row's dual
    variable and updates the weights to match. ``labels`` are 1, -1, or 0 to skip a row.
    """
    weights = np.zeros(FEATURES, np.float32)
    intercept = 0.0
    duals = [0.0] * len(labels)
    offsets = rows.offsets.tolist()
    labeled_rows = np.flatnonzero(labels)
    curvature = 1 + INTERCEPT_VALUE**2
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for row in rng.permutation(labeled_rows).tolist():
            row_slice = slice(offsets[row], offsets[row + 1])
            label = float(labels[row])
            features = rows.features[row_slice]
            values = rows.values[row_slice]
            margin = (
                float(weights.take(features) @ values) + intercept * INTERCEPT_VALUE
            )
            step = (
                min(max(duals[row] + (1 - label * margin) / curvature, 0.0), cost)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[features] += step * label * values
                intercept += step * label * INTERCEPT_VALUE
                max_step = max(max_step, abs(step))
        if max_step < tolerance:
            break
    return np.append(weights, np.float32(intercept))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
