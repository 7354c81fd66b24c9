"""Exact Hamming distance self-join of 64-bit fingerprints using the pigeonring principle.

The bits are divided into a ring of segments. If two fingerprints are within a distance threshold,
there is a chain of consecutive segments in which every prefix stays within its proportional share
of that threshold (Qin and Xiao, 2018). With threshold + 1 segments, the chain's first segment
matches exactly, its first two differ in at most one bit, and so on. Only a few half-segments of the
chain can therefore differ, and the rest form a join key much longer than a single segment.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnwatch.llm.components import union_pairs
from earnwatch.scale.joins import lookup
from earnwatch.scale.snapshots import snapshot

_BUCKET_KEY = ("probe", "key")
_MEMBERS_PER_BATCH = 1024 * 1024


class Probe(NamedTuple):
    """Bit masks for finding candidate pairs: the join key (``equal``) and chain ``prefixes``."""

    equal: int
    prefixes: tuple[int, ...]


@dataclass(frozen=True)
class PigeonringConfig:
    """Pigeonring search settings. Only ``max_distance`` affects the result.

    Attributes:
        max_distance: Maximum Hamming distance between near-duplicate fingerprints.
        chain_length: Number of segments per chain. At distance 3, chains of 2, 3 and 4 segments
            give each fingerprint 8 keys of 24 bits, 20 of 32 bits and 56 of 40 bits, respectively.
        bucket_size: Maximum number of fingerprints compared pairwise in one task.
    """

    max_distance: int = 3
    chain_length: int = 3
    bucket_size: int = 2048

    def __post_init__(self) -> None:
        if self.max_distance < 0 or self.chain_length < 1:
            raise ValueError("the distance cannot be negative, nor the chain empty")
        if self.bucket_size < 2**self.max_distance:
            raise ValueError(
                "a bucket must hold at least 2 ** max_distance fingerprints"
            )

    def budgets(self) -> list[int]:
        """Return the maximum Hamming distance allowed for each chain prefix."""
        n_segments = self.max_distance + 1
        lengths = range(1, min(self.chain_length, n_segments) + 1)
        return [length * self.max_distance // n_segments for length in lengths]

    def probes(self, fixed_mask: int = 0) -> Iterator[Probe]:
        """Yield probes covering all near-duplicate pairs that match on the ``fixed_mask`` bits."""
        free_bits = [1 << pos for pos in range(64) if not fixed_mask >> pos & 1]
        n_segments = self.max_distance + 1
        budgets = self.budgets()
        bounds = (
            index * len(free_bits) // n_segments for index in range(n_segments + 1)
        )
        segments = [free_bits[lo:hi] for lo, hi in pairwise(bounds)]
        for start in range(n_segments):
            chain = [
                segments[(start + step) % n_segments] for step in range(len(budgets))
            ]
            prefixes = tuple(accumulate(map(sum, chain)))
            half_masks = [
                sum(segment[parity::2]) for segment in chain for parity in (0, 1)
            ]
            for differing in combinations(range(len(half_masks)), budgets[-1]):
                if all(n <= budgets[half // 2] for n, half in enumerate(differing, 1)):
                    yield Probe(
                        fixed_mask
                        + prefixes[-1]
                        - sum(half_masks[h] for h in differing),
                        prefixes,
                    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, ring: PigeonringConfig = PigeonringConfig()
) -> DataFrame:
    """Return ``(source, target)`` edges with the same connectivity as all near-duplicate pairs.

    The ``fingerprint`` column must contain distinct longs. Each task emits a spanning forest
    instead of every matching pair. Buckets too large for one task are subdivided using a new ring
    over the bits outside their key. This terminates because the number of free bits bounds the
    bucket size.
    """
    fan_out = len(list(ring.probes()))
    members_df = fingerprints_df.select("fingerprint", F.lit(0).alias("parent"))
    parent_masks, edge_dfs = [0], []
    while True:
        probes = [probe for mask in parent_masks for probe in ring.probes(mask)]
        first_probe = F.col("parent") * fan_out
        key = F.col("fingerprint").bitwiseAND(
            _long_array_literal([p.equal for p in probes])[F.col("probe")]
        )
        keyed_df = members_df.select(
            "fingerprint",
            F.explode(F.sequence(first_probe, first_probe + fan_out - 1)).alias(
                "probe"
            ),
        ).withColumn("key", key)
        sizes_df = keyed_df.groupBy(*_BUCKET_KEY).count()
        oversized_keys = snapshot(
            sizes_df.filter(F.col("count") > ring.bucket_size).select(*_BUCKET_KEY)
        )
        within_limit_df = lookup(
            keyed_df,
            oversized_keys.frame,
            _BUCKET_KEY,
            "left_anti",
            oversized_keys.size,
        )
        edge_dfs.append(_compare_within_buckets(within_limit_df, probes, ring))
        if not oversized_keys.count:
            return reduce(DataFrame.union, edge_dfs)
        probe_ids = sorted(
            row.probe
            for row in oversized_keys.frame.select("probe").distinct().collect()
        )
        parent_masks = [probes[index].equal for index in probe_ids]
        parent_index = (
            F.array_position(
                _long_array_literal(probe_ids), F.col("probe").cast("long")
            )
            - 1
        )
        overflow_df = lookup(
            keyed_df,
            oversized_keys.frame,
            _BUCKET_KEY,
            "left_semi",
            oversized_keys.size,
        )
        members_df = snapshot(
            overflow_df.select("fingerprint", parent_index.cast("int").alias("parent"))
        ).frame


def _long_array_literal(values: Sequence[int]) -> Column:
    signed = np.array(values, np.uint64).view(np.int64)
    return F.expr(f"array({', '.join(f'{value}L' for value in signed)})")


def _compare_within_buckets(
    keyed_df: DataFrame, probes: Sequence[Probe], ring: PigeonringConfig
) -> DataFrame:
    # Nearly all buckets have one member, so map-side aggregation would not reduce the shuffle.
    buckets_df = (
        keyed_df.repartition(*_BUCKET_KEY)
        .groupBy(*_BUCKET_KEY)
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )
    prefixes = np.array([probe.prefixes for probe in probes], np.uint64)
    build_edges = partial(_build_spanning_edges, prefixes=prefixes, ring=ring)
    return buckets_df.select("probe", "members").mapInArrow(
        build_edges, "source long, target long"
    )


def _build_spanning_edges(
    batches: Iterator[pa.RecordBatch], prefixes: np.ndarray, ring: PigeonringConfig
) -> Iterator[pa.RecordBatch]:
    """Connect each fingerprint to the smallest one in its component within the bucket.

    A bucket's edges depend only on its members, so the output is deterministic across task retries.
    """
    budgets = ring.budgets()
    batch_rows = max(1, _MEMBERS_PER_BATCH // ring.bucket_size)
    for batch in (
        b.slice(i, batch_rows) for b in batches for i in range(0, len(b), batch_rows)
    ):
        sizes = batch["members"].value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        probe_ids = np.repeat(batch["probe"].to_numpy(), sizes)
        members = batch["members"].flatten().to_numpy()
        members = members[np.lexsort((members, bucket_ends))]
        bits = members.view(np.uint64)
        roots = np.arange(len(members))
        pending = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = pending = pending[pending + offset < bucket_ends[pending]]
            diff_bits = bits[left] ^ bits[left + offset]
            for prefix_index, budget in enumerate(budgets):
                is_viable = (
                    np.bitwise_count(
                        diff_bits & prefixes[probe_ids[left], prefix_index]
                    )
                    <= budget
                )
                left = left[is_viable]
                diff_bits = diff_bits[is_viable]
            left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
            union_pairs(roots, left, left + offset)
        is_non_root = members != members[roots]
        yield pa.record_batch(
            {"source": members[roots][is_non_root], "target": members[is_non_root]}
        )
