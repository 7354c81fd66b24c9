"""Vectorized BPE merges over a batch of words, using an index of pair occurrences."""

from __future__ import annotations

import heapq

import numpy as np


class MergeTable:
    """A vocabulary's merge rules as ``(left, right, merged)`` id rows, ordered by rank."""

    def __init__(self, merges: np.ndarray, vocabulary_size: int) -> None:
        self.merges = merges
        self.blank = vocabulary_size
        ranks = np.arange(len(merges))
        creation_ranks = np.full(vocabulary_size, -1)
        np.maximum.at(creation_ranks, merges[:, 2], ranks)
        if (creation_ranks[merges[:, :2]] >= ranks[:, None]).any():
            raise ValueError(
                "every merge must come after those that make its two parts"
            )
        keys = self._key(merges[:, 0], merges[:, 1])
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, -1)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or -1 if it has no merge rule."""
        keys = self._key(left, right)
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], -1)

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.blank + 1) + right


class PairIndex:
    """Stores words as linked lists of symbols and indexes the positions of all mergeable pairs.

    A merge only creates pairs of a later rank, so each rank is applied once across all words. The
    number of steps is therefore bounded by the number of merge rules, regardless of word length.
    """

    def __init__(
        self, table: MergeTable, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Index the words in ``symbols`` delimited by ``offsets``. Words must be non-empty."""
        size = len(symbols)
        self._table, self._bounds = table, offsets
        # A sentinel in the last position acts as the neighbor at both ends of every word.
        self._symbols = np.append(symbols, table.blank).astype(np.int32)
        self._next = np.append(np.arange(1, size + 1), size)
        self._previous = np.arange(-1, size)
        self._next[offsets[1:] - 1] = self._previous[offsets[:-1]] = size
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._enter(np.arange(size))

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges in ascending rank order and return the ids and updated word offsets."""
        while self._active:
            self._apply(heapq.heappop(self._active))
        remaining = np.flatnonzero(self._symbols != self._table.blank)
        return self._symbols[remaining], np.searchsorted(remaining, self._bounds)

    def _apply(self, rank: int) -> None:
        left, right, merged = self._table.merges[rank].tolist()
        symbols, next_pos = self._symbols, self._next
        positions = np.concatenate(self._positions.pop(rank))
        # Lazy deletion: drop positions that earlier merges have made stale.
        positions = positions[
            (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
        ]
        if not positions.size:
            return
        if left == right:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = next_pos[positions]
        symbols[positions], symbols[right_positions] = merged, self._table.blank
        next_pos[positions] = next_pos[right_positions]
        self._previous[next_pos[positions]] = positions
        self._enter(np.concatenate([self._previous[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _enter(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs starting at ``positions`` by rank."""
        ranks = self._table.ranks_of(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        order = ranks.argsort()[np.count_nonzero(ranks < 0) :]
        if not order.size:
            return
        positions, ranks = positions[order], ranks[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:stop])
