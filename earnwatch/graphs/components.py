"""Connected and strongly connected components of ``(source, target)`` edges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnwatch.graphs.shuffling import add_hash_prefix, strip_hash_prefix
from earnwatch.scale.joins import partitioned_lookup
from earnwatch.scale.snapshots import Snapshot, snapshot

EDGE_COLUMNS = ("source", "target")

# Trimming continues while an iteration retains at most this fraction of the edges.
_MIN_TRIM_FRACTION = 0.3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the id of its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into the minimum of itself and its neighbours in a pseudo-random order, removing a constant
    fraction of the nodes on average, until no edges remain.
    """
    remaining_edges = snapshot(_to_undirected(edges))
    mappings: list[Snapshot] = []
    while remaining_edges.count or not mappings:
        mapping = snapshot(
            _find_min_neighbours(remaining_edges.frame, seed=len(mappings))
        )
        mappings.append(mapping)
        labelled_edges = join_node_attributes(
            remaining_edges.frame, mapping.frame, mapping.size
        )
        contracted = labelled_edges.select(
            *(
                F.col(f"{endpoint}_component").alias(endpoint)
                for endpoint in EDGE_COLUMNS
            )
        )
        remaining_edges = remaining_edges.advance(_to_undirected(contracted))
    remaining_edges.discard()

    # Compose the mappings in reverse order so each large table is joined only once.
    components = mappings.pop().frame
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = partitioned_lookup(
            mapping.frame, final_labels, ["component"], "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return components


def strongly_connected_components(edges: Snapshot) -> DataFrame:
    """Label each ``node`` on a cycle with the id of its strongly connected ``component``.

    Each node is labelled with its minimum ancestor and minimum descendant in a pseudo-random order.
    If the two labels match, they identify its component. An edge whose endpoints differ on either
    label cannot be inside a component and is dropped. The process repeats on the unresolved edges.
    """
    upstream = F.col("source_upstream")
    downstream = F.col("source_downstream")
    labels_match = (upstream == F.col("target_upstream")) & (
        downstream == F.col("target_downstream")
    )
    is_unresolved = F.col("component").isNull()
    remaining_edges = _trim_edges(edges)
    components: list[DataFrame] = []
    while True:
        min_labels = _propagate_min_labels(remaining_edges, seed=len(components))
        labelled_edges = min_labels.advance(
            join_node_attributes(
                remaining_edges, _pivot_by_direction(min_labels.frame), min_labels.size
            )
            .filter(labels_match)
            .select(
                *EDGE_COLUMNS,
                F.when(upstream == downstream, upstream).alias("component"),
            ),
            unsolved=is_unresolved,
        )
        components.append(
            labelled_edges.frame.filter(~is_unresolved).select(
                F.col("source").alias("node"), "component"
            )
        )
        if not labelled_edges.tallies["unsolved"]:
            return reduce(DataFrame.union, components).distinct()
        remaining_edges = labelled_edges.frame.filter(is_unresolved).select(
            *EDGE_COLUMNS
        )


def join_node_attributes(
    edges: DataFrame, nodes: DataFrame, nodes_size: int
) -> DataFrame:
    """Inner join node attributes to both edge endpoints as ``source_*`` and ``target_*``."""
    joined = edges
    for endpoint in EDGE_COLUMNS:
        renamed = nodes.toDF(
            *(
                endpoint if name == "node" else f"{endpoint}_{name}"
                for name in nodes.columns
            )
        )
        joined = partitioned_lookup(
            joined, renamed, [endpoint], "inner", nodes_size, edges
        )
    return joined


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.select(*EDGE_COLUMNS).filter(F.col("source") != F.col("target"))


def _to_undirected(edges: DataFrame) -> DataFrame:
    ordered = _drop_self_loops(edges).select(
        F.least(*EDGE_COLUMNS), F.greatest(*EDGE_COLUMNS)
    )
    return ordered.toDF(*EDGE_COLUMNS).distinct()


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, with ``forward`` true for the original direction."""

    def make_edge(forward: bool, source: str, target: str) -> Column:
        return F.struct(
            F.lit(forward).alias("forward"),
            F.col(source).alias("source"),
            F.col(target).alias("target"),
        )

    return edges.select(
        F.inline(
            F.array(
                make_edge(True, *EDGE_COLUMNS),
                make_edge(False, *reversed(EDGE_COLUMNS)),
            )
        )
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_node = F.least(add_hash_prefix("node", seed), F.col("first_neighbour"))
    return (
        _add_reverse_edges(edges)
        .groupBy(F.col("source").alias("node"))
        .agg(F.min(add_hash_prefix("target", seed)).alias("first_neighbour"))
        .select("node", strip_hash_prefix(min_node).alias("component"))
    )


def _trim_edges(edges: Snapshot) -> DataFrame:
    """Prune edges of nodes with zero in- or out-degree until an iteration removes too few."""
    input_edges = edges
    while True:
        filtered = _drop_self_loops(edges.frame)
        for endpoint, opposite in (EDGE_COLUMNS, reversed(EDGE_COLUMNS)):
            valid_nodes = edges.frame.select(F.col(opposite).alias(endpoint)).distinct()
            filtered = partitioned_lookup(
                filtered, valid_nodes, [endpoint], "left_semi", edges.size, edges.frame
            )
        trimmed = (
            snapshot(filtered) if edges is input_edges else edges.advance(filtered)
        )
        if not 0 < trimmed.count <= _MIN_TRIM_FRACTION * edges.count:
            return trimmed.frame
        edges = trimmed


def _propagate_min_labels(edges: DataFrame, seed: int) -> Snapshot:
    """Find each node's minimum ancestor (``first``) per direction, omitting nodes no cycle reaches.

    A node receives labels from its neighbours, its current ``first`` node and ``top``, which does
    pointer doubling along chains of nodes with in-degree one. A node is pruned once its ``top`` or
    all its neighbours are, so a dangling chain is removed in a logarithmic number of iterations.
    """
    directed_edges = _add_reverse_edges(
        edges.select(
            *(
                add_hash_prefix(endpoint, seed).alias(endpoint)
                for endpoint in EDGE_COLUMNS
            )
        )
    )
    directed_edges = directed_edges.withColumnRenamed("target", "node")
    # Put the node first in the keys: sorting is only fast with a high-cardinality leading key.
    state = snapshot(
        directed_edges.groupBy("node", "forward").agg(
            F.least(F.min("source"), "node").alias("first"),
            F.when(F.count("*") == 1, F.min("source"))
            .otherwise(F.col("node"))
            .alias("top"),
        )
    )
    pointer = F.col("pointer")
    while True:
        pointers = state.frame.withColumn("held", F.col("first")).unpivot(
            ["forward", "node", "held"], ["first", "top"], "pointer", "source"
        )
        messages = partitioned_lookup(
            pointers.unionByName(directed_edges, allowMissingColumns=True),
            state.frame.select(
                "forward", F.col("node").alias("source"), "first", "top"
            ),
            ["source", "forward"],
            table_size=state.size,
        )
        next_state = messages.groupBy("node", "forward").agg(
            F.least(F.min("first"), F.min("held")).alias("first"),
            F.min(F.when(pointer == "top", F.col("top"))).alias("top"),
            F.bool_or(pointer.isNull()).alias("has_neighbour"),
            (F.min("first") < F.min("held")).alias("changed"),
        )
        is_active = F.col("has_neighbour") & F.col("top").isNotNull()
        state = state.advance(next_state.filter(is_active), changed=F.col("changed"))
        if not state.tallies["changed"]:
            return state


def _pivot_by_direction(min_labels: DataFrame) -> DataFrame:
    """Pivot labels into ``upstream`` and ``downstream`` columns, keeping nodes that have both."""
    forward = F.col("forward")
    min_label = F.col("first")
    return (
        min_labels.groupBy(strip_hash_prefix(F.col("node")).alias("node"))
        .agg(
            F.min(F.when(forward, min_label)).alias("upstream"),
            F.min(F.when(~forward, min_label)).alias("downstream"),
        )
        .dropna()
    )
