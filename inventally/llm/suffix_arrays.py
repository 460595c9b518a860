"""Longest previous factor (LPF) computation over a single task's block of bytes (Crochemore and Ilie, 2008)."""

from __future__ import annotations

import numpy as np


def longest_previous_factors(
    text: np.ndarray, positions: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source index of each position's longest match with an earlier entry in ``positions``.

    ``positions`` must be ascending, each at least ``max_length`` bytes from the end of the text. Matches are capped
    at ``max_length``. The best match is the nearest earlier suffix on either side in suffix array order.
    """
    ranks = _compute_prefix_ranks(text, max_length)
    suffix_order = np.argsort(ranks[-1][positions])
    lengths = np.zeros(len(positions), np.int64)
    sources = np.full(len(positions), -1)
    for suffixes in (suffix_order, suffix_order[::-1]):
        nearest = previous_smaller(suffixes)
        later = suffixes[nearest >= 0]
        earlier = suffixes[nearest[nearest >= 0]]
        lcp = _common_prefix_lengths(
            ranks, positions[later], positions[earlier], max_length
        )
        is_longer = lcp > lengths[later]
        lengths[later[is_longer]], sources[later[is_longer]] = (
            lcp[is_longer],
            earlier[is_longer],
        )
    return lengths, sources


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1. ``values`` must be distinct and non-negative.

    Uses a sparse table of range minima, skipping ranges of halving width whose minimum exceeds the value.
    """
    values = np.concatenate([[-1], values]).astype(np.int32)
    minima = [values]
    while (width := 2 ** (len(minima) - 1)) < len(values):
        minima.append(
            np.concatenate(
                [
                    minima[-1][:width],
                    np.minimum(minima[-1][width:], minima[-1][:-width]),
                ]
            )
        )
    nearest = np.arange(len(values) - 1)
    unresolved_idx = np.flatnonzero(values[:-1] > values[1:])
    search_idx = unresolved_idx.copy()
    targets = values[unresolved_idx + 1]
    for level in reversed(range(len(minima) - 1)):
        search_idx -= (minima[level][search_idx] > targets) * 2**level
    nearest[unresolved_idx] = search_idx
    return nearest - 1


def _compute_prefix_ranks(text: np.ndarray, max_length: int) -> list[np.ndarray]:
    """Rank suffixes by prefix doubling: entry ``k`` uses the first ``2**k`` bytes, until ``2**k > max_length``."""
    ranks = [
        np.concatenate([text, np.zeros(2 * max_length, np.uint8)]).astype(np.uint32)
    ]
    n_ranks = 256
    while True:
        width = 2 ** (len(ranks) - 1)
        keys = ranks[-1].astype(np.uint64) * np.uint64(n_ranks)
        keys[:-width] += ranks[-1][width:]
        if 2 * width > max_length:
            return [*ranks, keys]
        n_ranks **= 2
        if n_ranks > 2**32:
            unique_keys, keys = np.unique(keys, return_inverse=True)
            n_ranks = len(unique_keys)
        ranks.append(keys.astype(np.uint32))


def _common_prefix_lengths(
    ranks: list[np.ndarray], left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    lcp = np.zeros(len(left), np.int64)
    for level in reversed(range(len(ranks) - 1)):
        lcp += (ranks[level][left + lcp] == ranks[level][right + lcp]) * 2**level
    return np.minimum(lcp, max_length)
