"""Tests for exact vector search against brute-force scoring of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from earnwatch.llm import queries
from earnwatch.llm.search.va_file import Grid, VectorFile, refine_candidates
from tests.llm.support import run_sql, table, with_conflicting_columns


def reference_search(
    rows, query_rows, k: int, exclude_self: bool = True
) -> list[tuple]:
    hits = []
    for query_id, query in query_rows:
        candidates = [row for row in rows if not (exclude_self and row[0] == query_id)]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in candidates
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(hits)


def test_error_bounds_hold_and_prune_most_candidates():
    vectors = np.random.default_rng(1).integers(-100, 101, (5000, 32))
    grid = Grid(np.full(32, -100.0), np.full(32, 200 / 64), 64)
    query = vectors[0]
    estimates = grid.centres(grid.cells_of(vectors)) @ query
    error_bound = grid.slack(query)
    assert (np.abs(vectors @ query - estimates) <= error_bound).all()
    top_ids, _, num_reads = refine_candidates(
        query, vectors, np.arange(5000), estimates + error_bound, k=5
    )
    assert (
        top_ids.tolist() == np.argsort(-(vectors @ query), kind="stable")[:5].tolist()
    )
    assert num_reads < 50


@pytest.mark.parametrize(
    "bits, kind, scale", [(1, "long", 1), (6, "long", 10**8), (8, "double", 0.5)]
)
def test_search_handles_multiple_blocks_ties_and_duplicates(spark, bits, kind, scale):
    values = np.random.default_rng(bits).integers(-3, 4, (300, 6)) * scale
    values[::3] = values[0]
    rows = list(enumerate(values.tolist(), -20))
    vectors_df = table(spark, rows, f"vec_id long, vector array<{kind}>")
    hits_df = VectorFile.build(vectors_df, bits).search(
        vectors_df, k=7, block_values=600
    )
    assert sorted(hits_df.collect()) == reference_search(rows, rows, 7)


@pytest.mark.parametrize("skip_own", [True, False])
def test_search_handles_ragged_and_invalid_vectors(spark, skip_own):
    valid_rows = [(1, [2, 1]), (2, []), (3, [-1]), (4, [1, 1, 5])]
    invalid_rows = [(5, None), (6, [1, None]), (None, [9, 9]), (7, [2**40, 1])]
    input_df = table(
        spark,
        [*valid_rows, valid_rows[0], *invalid_rows],
        "vec_id long, vector array<long>",
    )
    vectors_df = with_conflicting_columns(input_df, "cells", "score", "file_block")
    hits_df = VectorFile.build(vectors_df).search(vectors_df, k=9, skip_own=skip_own)
    assert sorted(hits_df.collect()) == reference_search(
        [*valid_rows, valid_rows[0]], valid_rows, 9, skip_own
    )


def test_nearest_embeddings_on_sample_edge_case_and_empty_input(
    spark, sample_dir, empty_corpus, tmp_path
):
    edge_cases = [
        [0.5, -0.001],
        [math.nan, 1],
        [math.inf, 1],
        [None, 1],
        None,
        [0, 0],
        [9e4, 1],
    ]
    rows = [(25 * n, vector) for n, vector in enumerate(edge_cases * 2, -2)]
    embeddings_df = table(spark, rows, "vec_id long, embedding array<float>")
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    for data_dir in (sample_dir, str(tmp_path), empty_corpus):
        actual = queries.nearest_embeddings(spark, data_dir).collect()
        assert sorted(actual) == run_sql("nearest_embeddings", data_dir, "embeddings")
