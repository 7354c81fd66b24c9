"""Connected components by block-wise graph contraction, for nodes of any sortable type."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnwatch.graphs.components import EDGE_COLUMNS, join_node_attributes
from earnwatch.scale.joins import lookup
from earnwatch.scale.snapshots import Snapshot, snapshot

BLOCK_LINKS = 250_000


def connected_components(links: DataFrame, block_links: int = BLOCK_LINKS) -> Snapshot:
    """Map each ``node`` of the ``(source, target)`` edges to its ``component`` representative.

    Each iteration hash-partitions the edges into blocks of about ``block_links``, which spreads
    high-degree nodes across all blocks to avoid skew. Each node is merged into the first node, in
    pseudorandom order, that it is connected to in any block. This removes a constant fraction of
    the nodes on average, and the next iteration runs on the contracted graph. Self-loops and edges
    with a null endpoint are ignored.
    """
    edges = snapshot(_deduplicate_edges(links))
    mappings: list[Snapshot] = []
    while True:
        n_blocks = max(1, math.ceil(edges.count / block_links))
        mapping = snapshot(
            _find_representatives(edges.frame, n_blocks, seed=len(mappings))
        )
        if n_blocks == 1:
            break
        mappings.append(mapping)
        joined_df = join_node_attributes(edges.frame, mapping.frame, mapping.size)
        contracted_df = joined_df.select(
            *(F.col(f"{col}_component").alias(col) for col in EDGE_COLUMNS)
        )
        edges = edges.advance(_deduplicate_edges(contracted_df))
    edges.discard()

    for prev_mapping in reversed(mappings):
        final_df = mapping.frame.toDF("component", "final")
        resolved_df = lookup(
            prev_mapping.frame, final_df, ["component"], "left", mapping.size
        )
        mapping = mapping.advance(
            resolved_df.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        )
        prev_mapping.discard()
    return mapping


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` maps each index to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    valid_df = links.filter(F.col("source") != F.col("target"))
    return (
        valid_df.select(F.least(*EDGE_COLUMNS), F.greatest(*EDGE_COLUMNS))
        .toDF(*EDGE_COLUMNS)
        .distinct()
    )


def _find_representatives(links: DataFrame, n_blocks: int, seed: int) -> DataFrame:
    node_type = links.schema["source"].dataType.simpleString()
    sort_keys = {f"{col}_place": F.xxhash64(col, F.lit(seed)) for col in EDGE_COLUMNS}
    candidates_df = (
        links.withColumns(
            {"block": F.pmod(F.xxhash64(*EDGE_COLUMNS), F.lit(n_blocks)), **sort_keys}
        )
        .groupBy("block")
        .applyInArrow(
            _find_block_representatives, f"node {node_type}, leader {node_type}"
        )
    )
    min_candidate = F.min(F.struct(F.xxhash64("leader", F.lit(seed)), "leader"))
    return candidates_df.groupBy("node").agg(min_candidate["leader"].alias("component"))


def _find_block_representatives(links: pa.Table) -> pa.Table:
    endpoints = pa.concat_tables(
        links.select([col, f"{col}_place"]).rename_columns(["node", "place"])
        for col in EDGE_COLUMNS
    )
    nodes = endpoints.sort_by([("place", "ascending"), ("node", "ascending")])[
        "node"
    ].unique()
    roots = np.arange(len(nodes))
    union_pairs(roots, *pc.index_in(endpoints["node"], nodes).to_numpy().reshape(2, -1))
    return pa.table({"node": nodes, "leader": nodes.take(roots)})
