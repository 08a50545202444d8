"""Per-island grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing maps each item to a bin ID. Each gene is a whole bin.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

from clubmart.llm.batches import sizes_to_offsets

UNASSIGNED = -1

# Maximum number of bins injected per crossover and repacked per mutation.
INJECTED_BINS = 4
MUTATED_BINS = 64


@dataclass(frozen=True)
class Island:
    """Evolves packings of items whose ``lengths`` range from 1 to ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, then increasingly noisy orderings."""
        unassigned = np.full(len(self.lengths), UNASSIGNED, np.int32)
        noises = (
            self.random.normal(0, 0.02 * i, len(self.lengths)) for i in range(size)
        )
        return [
            self.best_fit(unassigned, self.lengths * (1 + noise)) for noise in noises
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, n_children: int
    ) -> list[np.ndarray]:
        """Return the top ``size`` evolved packings, best first. Stops early at the lower bound."""
        ranked = sorted(
            ((self.cost(bins), bins) for bins in population), key=_cost_key
        )[:size]
        min_bins = -(-int(self.lengths.sum()) // self.capacity)
        for _ in range(n_children):
            if ranked[0][0][0] == min_bins:
                break
            parent_idx, donor_idx = np.sort(self.random.integers(len(ranked), size=3))[
                [0, -1]
            ]
            child = self.mutated(
                self.crossed(ranked[parent_idx][1], ranked[donor_idx][1])
            )
            insort(ranked, (self.cost(child), child), key=_cost_key)
            del ranked[size:]
        return [bins for _, bins in ranked]

    def cost(self, bins: np.ndarray) -> tuple[int, int]:
        """Return a cost favouring fewer bins, then uneven loads, which make a bin easier to empty."""
        loads = self._fills(bins)
        return len(loads), -int(loads @ loads)

    def crossed(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled ``donor`` bins, drop the ``parent`` bins that now
        contain duplicates, and reinsert the displaced items with best fit.

        The injected bins are the fullest of those containing items from underfilled parent bins.
        """
        parent_loads = self._fills(parent)
        donor_loads = self._fills(donor)
        gains = (donor_loads[donor] - parent_loads[parent]) * self.random.random(
            len(parent)
        )
        candidates = np.unique(donor[np.argsort(-gains)[: 2 * INJECTED_BINS]])
        n_injected = self.random.integers(1, INJECTED_BINS + 1)
        is_injected = np.isin(
            donor, candidates[np.argsort(-donor_loads[candidates])[:n_injected]]
        )
        child = np.where(np.isin(parent, parent[is_injected]), UNASSIGNED, parent)
        child[is_injected] = donor[is_injected] + len(parent_loads)
        return self.best_fit(child, self.lengths)

    def mutated(self, bins: np.ndarray) -> np.ndarray:
        """Apply mutation: empty underfilled and random bins, then repack their items tightly."""
        slack = self.capacity - self._fills(bins)
        underfilled_bins = np.argsort(-slack * self.random.random(len(slack)))[
            : MUTATED_BINS // 2
        ]
        random_bins = bins[self.random.integers(len(bins), size=MUTATED_BINS // 2)]
        items = np.flatnonzero(np.isin(bins, np.append(underfilled_bins, random_bins)))
        items = items[np.argsort(-self.lengths[items], kind="stable")].tolist()
        lengths = self.lengths[items].tolist()
        child = bins.copy()
        bin_id = len(slack)
        while items:
            for idx in _find_best_bin_fill(lengths, self.capacity):
                child[items.pop(idx)] = bin_id
                del lengths[idx]
            bin_id += 1
        return _renumber_bins(child)

    def best_fit(self, bins: np.ndarray, priorities: np.ndarray) -> np.ndarray:
        """Place each unassigned item, by descending priority, in the fullest bin that fits it."""
        bins = _renumber_bins(bins)
        slack = self.capacity - self._fills(bins)
        open_ids = np.flatnonzero(slack)
        open_bins = sorted(
            zip(slack[open_ids].tolist(), open_ids.tolist(), strict=True)
        )
        items = np.flatnonzero(bins == UNASSIGNED)
        items = items[np.argsort(-priorities[items], kind="stable")]
        assignments, n_bins = [], len(slack)
        for length in self.lengths[items].tolist():
            idx = bisect_left(open_bins, (length,))
            space, bin_id = (
                open_bins.pop(idx) if idx < len(open_bins) else (self.capacity, n_bins)
            )
            n_bins = max(n_bins, bin_id + 1)
            assignments.append(bin_id)
            if space > length:
                insort(open_bins, (space - length, bin_id))
        bins[items] = assignments
        return bins

    def _fills(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins - UNASSIGNED, self.lengths)[1:].astype(np.int64)


def _cost_key(entry: tuple[tuple[int, int], np.ndarray]) -> tuple[int, int]:
    return entry[0]


def _renumber_bins(bins: np.ndarray) -> np.ndarray:
    """Return the same packing with consecutive bin IDs starting at 0."""
    in_use = np.bincount(bins - UNASSIGNED)[1:] > 0
    return (sizes_to_offsets(in_use) + UNASSIGNED).astype(np.int32)[bins - UNASSIGNED]


def _find_best_bin_fill(lengths: list[int], capacity: int) -> list[int]:
    """Return the indices, descending, of the first item and the items that best fill its bin.

    Solves subset sum with a bitset of reachable totals. Earlier items are preferred, which saves
    the short ones for later bins.
    """
    reachable = [1 << lengths[0]]
    capacity_mask = (2 << capacity) - 1
    for length in lengths[1:]:
        if reachable[-1] >> capacity:
            break
        reachable.append((reachable[-1] | reachable[-1] << length) & capacity_mask)
    total = reachable[-1].bit_length() - 1
    indices = []
    for idx in range(len(reachable) - 1, 0, -1):
        if not reachable[idx - 1] >> total & 1:
            indices.append(idx)
            total -= lengths[idx]
    return [*indices, 0]
