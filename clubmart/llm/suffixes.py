"""Suffix array construction with the DC3 (skew) algorithm (Kärkkäinen and Sanders, 2003)."""

import numpy as np

from clubmart.llm.batches import changes

# Number of adjacent suffixes compared per batch.
COMPARISON_BATCH_SIZE = 1 << 12


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes of ``symbols`` (positive integers).

    Positions not divisible by three form the sample. Their triples are sorted and ranked, and
    recursing on those ranks orders the sampled suffixes. Any two suffixes reach sampled positions
    within two steps, so the sample ranks suffice to sort the remaining suffixes and merge them in.
    """
    size = len(symbols)
    if size < 3:
        return size - 1 - np.argsort(symbols[::-1], kind="stable")
    num_mod0 = (size + 2) // 3
    text = np.zeros(3 * num_mod0 + 3, np.int64)
    text[:size] = symbols
    # If the text ends right after a mod-1 triple, a sentinel triple separates the sample's halves.
    sample = np.concatenate([np.arange(1, 3 * num_mod0, 3), np.arange(2, size, 3)])

    base = int(text.max()) + 1
    pairs = text[:-1] * base + text[1:]
    if base * base * max(base, size + 2) >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]
    triples = pairs[sample] * base + text[sample + 2]
    order = np.argsort(triples)
    triple_ranks = np.empty(len(sample), np.int32)
    triple_ranks[order] = np.cumsum(changes(triples[order]), dtype=np.int32)
    if triple_ranks[order[-1]] < len(sample):
        del triples, order
        order = suffix_array(triple_ranks)
    sample = sample[order][int(size % 3 == 1) :]

    ranks = np.zeros(len(text) + 1, np.int32)
    ranks[sample] = np.arange(1, len(sample) + 1, dtype=np.int32)
    symbol_keys = text * (size + 2) + ranks[1:]
    pair_keys = pairs * (size + 2) + ranks[2:]
    non_sample = 3 * np.argsort(symbol_keys[:size:3])
    is_mod1 = sample % 3 == 1
    merge_idx = (
        np.arange(num_mod0)
        + np.searchsorted(symbol_keys[sample[is_mod1]], symbol_keys[non_sample])
        + np.searchsorted(pair_keys[sample[~is_mod1]], pair_keys[non_sample])
    )
    merged = np.empty(size, np.int64)
    is_sampled = np.ones(size, bool)
    is_sampled[merge_idx] = False
    merged[merge_idx], merged[is_sampled] = non_sample, sample
    return merged


def repeated_windows(data: np.ndarray, is_window: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the ``width``-byte windows that duplicate an earlier window.

    Only windows starting at positions flagged in ``is_window`` are considered. Equal windows are
    adjacent in the suffix array, so they can be grouped by comparing neighbours.
    """
    suffixes = suffix_array(data.astype(np.int16) + 1)
    suffixes = suffixes[is_window[suffixes]]
    windows = np.ndarray(len(data) - width + 1, f"S{width}", data, strides=1)
    is_group_start = np.ones(len(suffixes), bool)
    for start in range(1, len(suffixes), COMPARISON_BATCH_SIZE):
        prefixes = windows[suffixes[start - 1 : start + COMPARISON_BATCH_SIZE]]
        is_group_start[start : start + COMPARISON_BATCH_SIZE] = (
            prefixes[1:] != prefixes[:-1]
        )
    is_duplicate = is_window.copy()
    is_duplicate[np.minimum.reduceat(suffixes, np.flatnonzero(is_group_start))] = False
    return is_duplicate
