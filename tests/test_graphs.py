"""Test graph algorithms against breadth-first search on long chains, large cycles and random graphs."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest
from earnwatch.graphs.components import (
    connected_components,
    strongly_connected_components,
)
from earnwatch.scale.snapshots import Snapshot, snapshot

pytestmark = pytest.mark.slow

LONG_PATH_LENGTH = 700


def make_chain(prefix: str, length: int) -> list[tuple[str, str]]:
    return [(f"{prefix}{n:04d}", f"{prefix}{n + 1:04d}") for n in range(length)]


def make_cycle(prefix: str, length: int) -> list[tuple[str, str]]:
    return [
        *make_chain(prefix, length - 1),
        (f"{prefix}{length - 1:04d}", f"{prefix}0000"),
    ]


def make_edges_df(spark, edges, column_names=("source", "target")):
    return spark.createDataFrame(pa.table(dict(zip(column_names, zip(*edges)))))


def reference_distances(edges) -> dict[str, dict[str, int]]:
    """Return the shortest-path distance from each node to every reachable node (0 to itself)."""
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    distances_by_node = {node: {node: 0} for edge in edges for node in edge}
    for start, distances in distances_by_node.items():
        queue = [start]
        for node in queue:
            for target in set(adjacency[node]) - distances.keys():
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances_by_node


def groups(components_df) -> list[list[str]]:
    nodes_by_component = defaultdict(list)
    for row in components_df.collect():
        nodes_by_component[row.component].append(row.node)
    return sorted(map(sorted, nodes_by_component.values()))


def reference_strong_components(edges) -> list[list[str]]:
    reachable = reference_distances(edges)
    components = {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }
    return sorted(sorted(component) for component in components if len(component) > 1)


@pytest.fixture
def passes(monkeypatch) -> list[int]:
    """Record one row count per iteration by spying on Snapshot.advance."""
    row_counts = []
    original_advance = Snapshot.advance

    def advance_spy(self, *args, **kwargs):
        row_counts.append(self.count)
        return original_advance(self, *args, **kwargs)

    monkeypatch.setattr(Snapshot, "advance", advance_spy)
    return row_counts


@pytest.fixture(scope="module")
def parents() -> dict[str, str]:
    rng = Random(0)
    parent_map = dict(
        [
            *make_chain("c", LONG_PATH_LENGTH),
            *make_cycle("r", 100),
            *make_cycle("two", 2),
            *make_cycle("four", 4),
        ]
    )
    parent_map |= {f"leaf{n}": "hub" for n in range(400)}
    for i in range(300):
        parent_map[f"branch{i}"] = rng.choice(
            [n for n in parent_map if n.startswith(("r", "b"))]
        )
    for group in range(30):
        size = rng.randint(2, 25)
        for n in range(size):
            parent_map[f"g{group}.{n}"] = (
                f"g{group}.{(n + rng.randrange(1, size)) % size}"
            )
    return parent_map


@pytest.fixture(scope="module")
def tangle() -> list[tuple[str, str]]:
    rng = Random(1)
    edges = [(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(420)]
    edges += [
        *make_chain("c", LONG_PATH_LENGTH),
        *make_cycle("r", LONG_PATH_LENGTH),
        ("r0005", "c0000"),
        ("alone", "alone"),
    ]
    edges += [("n0", f"leaf{n}") for n in range(500)]
    for i in range(25):
        edges += [*make_cycle(f"bead{i}.", 3), (f"bead{i}.0000", f"bead{i + 1}.0001")]
    return edges + edges[:50]


def test_connected_components(spark, tangle, passes):
    undirected_edges = tangle + [(target, source) for source, target in tangle]
    assert groups(
        connected_components(make_edges_df(spark, tangle))
    ) == reference_strong_components(undirected_edges)
    assert len(passes) <= 20


def test_strongly_connected_components(spark, tangle, passes):
    assert groups(
        strongly_connected_components(snapshot(make_edges_df(spark, tangle)))
    ) == reference_strong_components(tangle)
    assert len(passes) <= LONG_PATH_LENGTH / 10
