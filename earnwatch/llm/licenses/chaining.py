"""Collinear chaining of exact template matches into spans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple


class Anchor(NamedTuple):
    """An exact match of ``length`` words at text offset ``start`` and template offset ``place``."""

    start: int
    place: int
    length: int


class Chain(NamedTuple):
    """Anchors spanning text offsets ``start`` to ``end``, ending at template offset ``reached``."""

    start: int
    end: int
    reached: int
    covered: int


def find_best_chains(anchors: Iterable[Anchor], max_gap: int) -> Iterator[Chain]:
    """For each anchor, yield the chain ending there that covers the most template words.

    A chain advances in both the text and the template, skipping at most ``max_gap`` words in either
    between anchors. Overlapping words are counted once. Ties go to the shortest chain.
    """
    active_chains: list[Chain] = []
    for start, template_start, length in sorted(anchors):
        active_chains = [
            chain for chain in active_chains if start - chain.end <= max_gap
        ]
        best = (length, start)
        for chain in active_chains:
            overlap = max(0, chain.end - start, chain.reached - template_start)
            if overlap < length and template_start - chain.reached <= max_gap:
                best = max(best, (chain.covered + length - overlap, chain.start))
        covered, chain_start = best
        active_chains.append(
            Chain(chain_start, start + length, template_start + length, covered)
        )
        yield active_chains[-1]
