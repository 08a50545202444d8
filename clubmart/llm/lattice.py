"""Segmentation lattices representing every way to split words into vocabulary pieces."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece

from clubmart.llm.batches import (
    concat_text_bytes,
    sizes_to_offsets,
    concat_ranges,
    chunk_slices,
)

# Size in bytes of each chunk of words that a task builds a lattice over.
RUN_BYTES = 1 << 17

_NO_PIECE = -1

# A selection of lattice nodes, and their log-weights (a shared scalar or one per node).
Nodes = np.ndarray | slice
Totals = np.ndarray | float


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces stored as a byte trie, with ``log_probs`` from the model file.

    ``edges[n]`` encodes the edge into node n + 1 as ``parent * 256 + byte``, and ``ends[n]`` is the
    ID of the piece ending at that node. A space marks the start of a word.
    """

    edges: np.ndarray
    ends: np.ndarray
    log_probs: np.ndarray

    @classmethod
    def of(cls, log_probs: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary in input order, appending missing bytes at the lowest probability."""
        min_log_prob = min(log_probs.values())
        log_probs = log_probs | {
            piece: min_log_prob
            for byte in range(256)
            if (piece := bytes([byte])) not in log_probs
        }
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(log_probs)}
        prefixes = {
            piece[:size] for piece in log_probs for size in range(1, len(piece) + 1)
        }
        paths = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {path: node_id for node_id, path in enumerate([b"", *paths])}
        scores = np.array(list(log_probs.values()))
        return cls(
            np.array([node_ids[path[:-1]] << 8 | path[-1] for path in paths]),
            np.array([piece_ids.get(path, _NO_PIECE) for path in paths]),
            scores - np.logaddexp.reduce(scores),
        )

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load the vocabulary from a SentencePiece model.

        Unigram scores are log-probabilities. BPE scores are integer frequency ranks, which are
        converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = [model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        return cls.of(dict(zip(pieces, scores, strict=True)))

    @property
    def longest_piece(self) -> int:
        """Maximum piece length in bytes, which equals the depth of the trie's last node."""
        node, depth = len(self.edges), 0
        while node:
            node, depth = self.edges[node - 1] >> 8, depth + 1
        return depth

    def lattices(
        self, words: pa.Array
    ) -> Iterator[tuple[slice, "Lattice | LongLattice"]]:
        """Yield a slice and its lattice for each small chunk of ``words`` or single long word."""
        for chunk in chunk_slices(words, RUN_BYTES, len(words)):
            first = slice(chunk.start, chunk.start + 1)
            rest = slice(chunk.start + 1, chunk.stop)
            data, sizes = concat_text_bytes(words[chunk], b" ", b" ")
            if sizes[0] > RUN_BYTES:
                yield first, LongLattice(self, data[: sizes[0]])
                chunk = rest
                data = data[sizes[0] :]
                sizes = sizes[1:]
            if len(sizes):
                yield chunk, self.lattice(data, sizes, len(data))

    def lattice(self, data: np.ndarray, sizes: np.ndarray, limit: int) -> "Lattice":
        """Build a lattice of arcs starting before ``limit`` over concatenated words of ``sizes``.

        Each word's last byte is only an end marker. The trie is traversed from all offsets at once.
        """
        positions = concat_ranges(np.zeros_like(sizes), sizes)
        is_end = positions == np.repeat(sizes - 1, sizes)
        starts = np.flatnonzero(~is_end[:limit])
        # Sort by the first two bytes to improve the memory locality of edge lookups.
        prefixes = data[starts].astype(np.uint16) << 8 | data[starts + 1]
        starts = stops = starts[np.argsort(prefixes, kind="stable")]
        nodes, arcs = np.zeros_like(starts), []
        while len(starts):
            edge_keys = nodes << 8 | data[stops]
            edges = np.minimum(
                np.searchsorted(self.edges, edge_keys), len(self.edges) - 1
            )
            found = self.edges[edges] == edge_keys
            pieces = self.ends[edges]
            stops = stops + 1
            matches = np.flatnonzero(found & (pieces != _NO_PIECE))
            arcs.append((starts[matches], stops[matches], pieces[matches]))
            active = np.flatnonzero(found & ~is_end[stops])
            starts = starts[active]
            stops = stops[active]
            nodes = edges[active] + 1
        return Lattice(
            sizes_to_offsets(sizes),
            positions,
            *map(np.concatenate, zip(*arcs, strict=True)),
        )


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice with arcs from ``starts`` to ``stops``, labelled with ``pieces``.

    Word i spans nodes ``offsets[i]:offsets[i + 1]``. ``places`` is each node's index in its word.
    """

    offsets: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    pieces: np.ndarray

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's natural log-probability, marginalized over all segmentations."""
        return self.forward(log_probs, self.offsets[:-1])[self.offsets[1:] - 1]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts, weighting each segmentation by its probability."""
        end_nodes = self.offsets[1:] - 1
        forward = self.forward(log_probs, self.offsets[:-1])
        arc_scores = self.through(
            log_probs, forward, self.backward(log_probs, end_nodes)
        )
        word_ids = np.repeat(np.arange(len(end_nodes)), np.diff(self.offsets))[
            self.starts
        ]
        posteriors = np.exp(arc_scores - forward[end_nodes][word_ids])
        return np.bincount(
            self.pieces, posteriors * word_counts[word_ids], len(log_probs)
        )

    def forward(
        self, log_probs: np.ndarray, sources: Nodes, initial: Totals = 0.0
    ) -> np.ndarray:
        """Return each node's forward log-weight, with ``sources`` initialized to ``initial``."""
        steps = self.places[self.starts]
        return self._sweep(log_probs, sources, initial, self.starts, self.stops, steps)

    def backward(
        self, log_probs: np.ndarray, sinks: Nodes, initial: Totals = 0.0
    ) -> np.ndarray:
        """Return each node's backward log-weight, with ``sinks`` initialized to ``initial``."""
        steps = self.places.max() - self.places[self.stops]
        return self._sweep(log_probs, sinks, initial, self.stops, self.starts, steps)

    def through(
        self, log_probs: np.ndarray, forward: np.ndarray, backward: np.ndarray
    ) -> np.ndarray:
        """Return the log of the total weight of all paths through each arc."""
        return forward[self.starts] + log_probs[self.pieces] + backward[self.stops]

    def _sweep(
        self,
        log_probs: np.ndarray,
        sources: Nodes,
        initial: Totals,
        tails: np.ndarray,
        heads: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        """Propagate log-weights along the arcs in ``steps`` order, vectorized across words."""
        scores = np.full(len(self.places), -np.inf)
        scores[sources] = initial
        order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")
        tails = tails[order]
        heads = heads[order]
        weights = log_probs[self.pieces[order]]
        bounds = sizes_to_offsets(np.bincount(steps)).tolist()
        for arcs in map(slice, bounds, bounds[1:]):
            targets = heads[arcs]
            scores[targets] = np.logaddexp(
                scores[targets], scores[tails[arcs]] + weights[arcs]
            )
        return scores


@dataclass(frozen=True)
class LongLattice:
    """Lattice for a word whose arcs do not fit in memory, such as a text without spaces.

    It is built one chunk at a time. Adjacent chunks overlap by one node per byte of the longest
    piece, and the log-weights of those nodes are carried over, so no segmentation is lost.
    """

    vocabulary: Vocabulary
    data: np.ndarray

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the word's natural log-probability as a single-element array."""
        return self._forward(log_probs)[1]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts, recomputing forward scores during the backward pass."""
        checkpoints, log_likelihood = self._forward(log_probs)
        counts = np.zeros(len(log_probs))
        carry = np.zeros(1)
        for start, checkpoint in reversed(checkpoints.items()):
            chunk = self._stretch(start)
            forward = chunk.forward(log_probs, slice(len(checkpoint)), checkpoint)
            backward = chunk.backward(log_probs, slice(-len(carry), None), carry)
            posteriors = np.exp(
                chunk.through(log_probs, forward, backward) - log_likelihood
            )
            counts += np.bincount(chunk.pieces, posteriors, len(log_probs))
            carry = backward[: self.vocabulary.longest_piece]
        return counts * word_counts[0]

    def _forward(
        self, log_probs: np.ndarray
    ) -> tuple[dict[int, np.ndarray], np.ndarray]:
        """Return each chunk's initial forward log-weights and the word's log-likelihood."""
        checkpoints, carry = {}, np.zeros(1)
        for start in range(0, len(self.data) - 1, RUN_BYTES):
            checkpoints[start] = carry
            scores = self._stretch(start).forward(log_probs, slice(len(carry)), carry)
            carry = scores[RUN_BYTES:].copy()
        return checkpoints, scores[-1:]

    def _stretch(self, start: int) -> Lattice:
        data = self.data[start : start + RUN_BYTES + self.vocabulary.longest_piece]
        return self.vocabulary.lattice(data, np.array([len(data)]), RUN_BYTES)
