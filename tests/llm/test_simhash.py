"""Tests for SimHash fingerprints, the Hamming join and connected components against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from earnwatch.llm import queries
from earnwatch.llm.components import connected_components
from earnwatch.llm.dedup.pigeonring import PigeonringConfig, find_near_duplicate_edges
from earnwatch.llm.dedup.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bits = "".join(
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    )
    return sum(
        (2 * bits[63 - n :: 64].count("1") > len(shingles)) << n for n in range(64)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def reference_groups(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


@pytest.mark.parametrize("chain_length, keys", [(1, 4), (2, 8), (3, 20), (4, 56)])
def test_probes_and_chain_filters_cover_all_three_bit_differences(chain_length, keys):
    config = PigeonringConfig(chain_length=chain_length)
    probes = list(config.probes())
    budgets = config.budgets()
    assert len(probes) == keys
    for bit_positions in combinations(range(64), 3):
        diff_mask = sum(1 << bit for bit in bit_positions)
        assert any(
            all(
                (diff_mask & p).bit_count() <= budget
                for p, budget in zip(probe.prefixes, budgets)
            )
            for probe in probes
            if not diff_mask & probe.equal
        )


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(),
        PigeonringConfig(3, 2, bucket_size=24),
        PigeonringConfig(5, 2),
        PigeonringConfig(0),
    ],
)
def test_edges_yield_same_components_as_all_pairs_comparison(spark, ring):
    rng, fingerprints = random.Random(3), {0, 2**63, 2**64 - 1}
    for _ in range(12):
        fingerprint = rng.getrandbits(64)
        for _ in range(20):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))
            )
            fingerprints.add(fingerprint)
    cluster_center = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 24)
    fingerprints |= {
        cluster_center ^ sum(1 << bit for bit in rng.sample(variable_bits, 4))
        for _ in range(300)
    }
    signed_to_unsigned = {
        value - 2**64 * (value >= 2**63): value for value in fingerprints
    }
    edges = find_near_duplicate_edges(
        table(spark, zip(signed_to_unsigned), "fingerprint long"), ring
    ).collect()
    assert reference_connected_components(
        signed_to_unsigned, edges
    ) == reference_groups(signed_to_unsigned, ring.max_distance)


def test_components_are_independent_of_block_size(spread):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 160)]
        + [(200, 201)] * 3
    )
    edges_df = table(
        spread, [*edges, (300, 300), (None, 1)], "source long, target long"
    )
    actual = connected_components(edges_df, block_links=20).frame.collect()
    nodes = {node for edge in edges for node in edge}
    assert len(actual) == len(nodes) and len({row.component for row in actual}) == 3
    assert reference_connected_components(
        nodes, actual
    ) == reference_connected_components(nodes, edges)


def test_fingerprints_and_groups_match_reference_on_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(100_000, 1),
        generate_text(100_001, 1).upper(),
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    docs_df = with_conflicting_columns(
        documents(spark, texts), "fingerprint", "component"
    )
    rows = find_near_duplicate_groups(docs_df).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == fingerprints
    assert {row.doc_id: row.component_id for row in rows} == reference_groups(
        fingerprints
    )
    assert reference_groups(fingerprints)[len(texts) - 1] == len(texts) - 2


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spread):
    a, b, c, d, e = (generate_text(3000, seed) for seed in range(5))
    retained_rows = [(1, a), (4, b), (None, c), (6, d), (6, e), (7, None)]
    rows = [
        *retained_rows,
        (2, a + " more"),
        (None, a),
        (4, b),
        (5, b),
        (None, c),
        (8, ""),
    ]
    extra_cols = ("leads", "shared", "_salt", "_key", "fingerprint", "row", "a.b")
    docs_df = with_conflicting_columns(
        table(spread, rows, "doc_id long, text string"), *extra_cols
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    expected = [(*row, *["theirs"] * len(extra_cols)) for row in retained_rows]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)


def test_near_duplicates_on_sample_and_empty_input(
    spark, sample_dir, sample_texts, empty_corpus
):
    fingerprints = {
        doc_id: plain_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", component_id)
        for n, component_id in reference_groups(fingerprints).items()
    ]
    assert sorted(queries.near_duplicates(spark, sample_dir).collect()) == sorted(
        expected
    )
    assert queries.near_duplicates(spark, empty_corpus).collect() == []
