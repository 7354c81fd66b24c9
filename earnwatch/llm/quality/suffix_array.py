"""Repeat detection in integer sequences using a suffix array and linear memory."""

from __future__ import annotations

import numpy as np


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of repeats of at least ``min_length`` not nested in a longer one.

    Suffixes that start with a repeat form a suffix array interval whose longest common prefix (LCP)
    is at least the repeat length. The longest repeat starting at a suffix is therefore given by the
    larger of its LCPs with its two neighbours. Symbols must be non-negative.
    """
    terminated_symbols = np.append(symbols, -1)
    suffix_array = build_suffix_array(terminated_symbols)
    lcp = build_lcp_array(terminated_symbols, suffix_array)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero(
        (repeat_lengths >= min_length) & (repeat_lengths >= np.roll(repeat_lengths, 1))
    )
    return starts, starts + repeat_lengths[starts]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes. The last symbol must be a unique sentinel.

    Uses prefix doubling, re-sorting only suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    size = len(symbols)
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    keys, prefix_length = symbols, 1
    while slots.size:
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        suffix_array[slots] = suffixes
        rank[suffixes] = np.maximum.accumulate(slots * is_group_start)
        tied_indices = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[tied_indices]
        suffixes = suffixes[tied_indices]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    If both are preceded by the same symbol, their LCP is one less than that of the pair starting
    there, so only the remaining pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    positions = np.arange(len(symbols))
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    irreducible = np.flatnonzero(np.roll(symbols, 1) != symbols[predecessors - 1])
    match_ends = positions.copy()
    match_ends[irreducible] += _compute_match_lengths(
        symbols, irreducible, predecessors[irreducible]
    )
    return (np.maximum.accumulate(match_ends) - positions)[suffix_array]


def _compute_match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute LCP lengths for pairs of distinct suffixes in bulk, doubling the window each pass."""
    lengths = np.zeros(len(left), np.int64)
    pending, window_size = np.arange(len(left)), 1
    while pending.size:
        window = np.arange(window_size - 1, 2 * window_size - 1)[:, None]
        left_symbols, right_symbols = (
            symbols.take(starts[pending] + window, mode="clip")
            for starts in (left, right)
        )
        matches = left_symbols == right_symbols
        is_full_match = matches.all(axis=0)
        lengths[pending] += np.where(is_full_match, window_size, matches.argmin(axis=0))
        pending, window_size = pending[is_full_match], 2 * window_size
    return lengths
