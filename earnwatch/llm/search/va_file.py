"""Exact top-k inner product search using a vector-approximation file (Weber et al., 1998)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from earnwatch.llm.blocks import to_byte_buffer, from_byte_buffer
from earnwatch.scale.ordering import get_top_n_per_group
from earnwatch.scale.snapshots import Snapshot, snapshot

BLOCK_VALUES = 512 * 1024

_BOUNDS_PER_BATCH = 2 * 1024 * 1024
# Pads the score bounds by a margin well above double-precision rounding error.
_ROUNDING_TOLERANCE = 1e-9


class Grid(NamedTuple):
    """Uniform quantisation grid: the lower bound, cell width and cell count per dimension."""

    low: np.ndarray
    width: np.ndarray
    cells: int

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell index of each vector component."""
        scaled = (vectors - self.low) / np.where(self.width > 0, self.width, 1)
        return scaled.clip(0, self.cells - 1).astype(np.uint8)

    def centres(self, cells: np.ndarray) -> np.ndarray:
        """Return the centre of each cell."""
        return self.low + (cells + 0.5) * self.width

    def slack(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's maximum score error when a cell centre approximates a vector."""
        extent = np.abs(self.low) + self.cells * self.width
        return np.abs(queries) @ (self.width / 2 + _ROUNDING_TOLERANCE * extent)


@dataclass(frozen=True)
class VectorFile:
    """A searchable index of valid vectors and their grid cells, stored in the shared folder.

    A row is excluded if its id or vector is null, if a component is null or not finite, or if its
    squared norm would overflow. Vectors with fewer dimensions are treated as zero-padded. Integer
    vectors produce exact long scores, and all others produce double scores.
    """

    stored: Snapshot
    grid: Grid

    @classmethod
    def build(cls, vectors: DataFrame, bits: int = 6) -> VectorFile:
        """Index rows of ``vec_id`` and ``vector``, with ``2 ** bits`` cells in each dimension.

        The grid spans the value range of all rows. Other columns are ignored, and rows are not
        deduplicated.
        """
        if not 1 <= bits <= 8:
            raise ValueError("a cell number has from 1 to 8 bits")
        valid_df = _filter_valid_vectors(vectors)
        components_df = valid_df.select(
            F.posexplode("vector").alias("dimension", "value")
        )
        ranges = (
            components_df.groupBy("dimension")
            .agg(F.min("value"), F.max("value"))
            .collect()
        )
        _, low, high = np.array(sorted(ranges), float).reshape(-1, 3).T
        # Include zero in the range because shorter vectors are zero-padded.
        low, high = np.minimum(low, 0), np.maximum(high, 0)
        grid = Grid(low, (high - low) / 2**bits, 2**bits)

        @F.arrow_udf("binary")
        def quantise(list_array: pa.Array) -> pa.Array:
            cells = grid.cells_of(_to_padded_matrix(list_array, len(low)))
            return from_byte_buffer(
                cells.tobytes(), np.arange(len(list_array) + 1) * len(low), pa.binary()
            )

        return cls(snapshot(valid_df.withColumn("cells", quantise("vector"))), grid)

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own: bool = True,
        block_values: int = BLOCK_VALUES,
    ) -> DataFrame:
        """Return the top ``k`` matches per query by inner product, or all if there are fewer.

        The index and queries are hash-partitioned into blocks of about ``block_values`` components,
        and each block pair is searched by one task. Nothing is broadcast, so both sides can be any
        size. Ties are broken by smallest id. An empty index or query set returns no rows.

        Args:
            queries: DataFrame with ``vec_id`` and ``vector``. Deduplicated by id, keeping the
                lexicographically smallest vector.
            skip_own: Whether to exclude indexed rows with the same id as the query.

        Returns:
            DataFrame with ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
        """
        if k < 1:
            raise ValueError("k must be positive")
        query_snapshot = snapshot(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        grid = self.grid
        rows_per_block = max(1, block_values // max(1, len(self.grid.low)))
        n_index_blocks, n_query_blocks = (
            max(1, math.ceil(side.count / rows_per_block))
            for side in (self.stored, query_snapshot)
        )
        both_integral = _is_integral(self.stored.frame) and _is_integral(
            query_snapshot.frame
        )
        score_type = pa.int64() if both_integral else pa.float64()
        arrow_schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
        )

        def search_block_pair(index_block: pa.Table, query_block: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(
                list(_search_block(grid, index_block, query_block, k, skip_own)),
                arrow_schema,
            )

        index_df = self.stored.frame.withColumn(
            "file_block", _assign_block_id(n_index_blocks)
        )
        index_df = index_df.withColumn(
            "query_block", _explode_block_ids(n_query_blocks)
        )
        query_df = query_snapshot.frame.withColumn(
            "query_block", _assign_block_id(n_query_blocks)
        )
        query_df = query_df.withColumn("file_block", _explode_block_ids(n_index_blocks))
        group_keys = ("file_block", "query_block")
        schema = from_arrow_schema(arrow_schema)
        hits_df = (
            index_df.groupBy(*group_keys)
            .cogroup(query_df.groupBy(*group_keys))
            .applyInArrow(search_block_pair, schema)
        )
        top_k_df = get_top_n_per_group(
            hits_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return top_k_df.select("query_id", "rank", "vec_id", "score")


def refine_candidates(
    query: np.ndarray,
    vectors: np.ndarray,
    candidates: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Score candidates exactly, highest bound first, until none left can enter the top ``k``.

    The score ``upper_bounds`` are the equivalent of distance lower bounds. Returns the top row
    indices (ties broken by smallest index), their scores and the number of vectors read.
    """
    order = np.argsort(-upper_bounds)
    top_rows = candidates[:0]
    scores = vectors[:0] @ query
    n_read = 0
    while n_read < len(order) and (
        len(top_rows) < k or upper_bounds[order[n_read]] >= scores[-1]
    ):
        batch = candidates[order[n_read : 2 * n_read + k]]
        top_rows = np.append(top_rows, batch)
        scores = np.append(scores, (vectors[batch] * query).sum(axis=1))
        top_k_order = np.lexsort((top_rows, -scores))[:k]
        top_rows = top_rows[top_k_order]
        scores = scores[top_k_order]
        n_read = n_read + len(batch)
    return top_rows, scores, n_read


def _search_block(
    grid: Grid, index_block: pa.Table, query_block: pa.Table, k: int, skip_own: bool
) -> Iterator[dict]:
    if not (len(index_block) and len(query_block)):
        return
    index_block, n_dims = index_block.sort_by("vec_id"), len(grid.low)
    vec_ids = index_block["vec_id"].to_numpy()
    query_ids = query_block["vec_id"].to_pylist()
    vectors, queries = (
        _to_padded_matrix(t["vector"].combine_chunks(), n_dims)
        for t in (index_block, query_block)
    )
    centres = grid.centres(
        to_byte_buffer(index_block["cells"].combine_chunks())[0].reshape(vectors.shape)
    )
    error_bounds = grid.slack(queries)
    batch_size = max(1, _BOUNDS_PER_BATCH // len(index_block))
    kth = max(0, len(index_block) - k)
    for start in range(0, len(query_block), batch_size):
        for row, approx_scores in enumerate(
            queries[start : start + batch_size] @ centres.T, start
        ):
            if skip_own:
                approx_scores[vec_ids == query_ids[row]] = -np.inf
            # At least k vectors reach this score, so prune cells whose upper bound is below it.
            threshold = np.partition(approx_scores, kth)[kth] - error_bounds[row]
            upper_bounds = approx_scores + error_bounds[row]
            candidates = np.flatnonzero(
                (upper_bounds >= threshold) & (upper_bounds > -np.inf)
            )
            top_rows, scores, _ = refine_candidates(
                queries[row], vectors, candidates, upper_bounds[candidates], k
            )
            for vec_id, score in zip(vec_ids[top_rows].tolist(), scores.tolist()):
                yield {"query_id": query_ids[row], "vec_id": vec_id, "score": score}


def _is_integral(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["vector"].dataType.elementType, IntegralType)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    element_type, max_squared_norm = (
        ("long", 9e18) if _is_integral(vectors) else ("double", 1e300)
    )
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast(f"array<{element_type}>")
    )
    # A null component makes the sum null and Spark orders NaN above every number, so both are dropped.
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed_df.where(
        F.col("vec_id").isNotNull() & (squared_norm < max_squared_norm)
    )


def _assign_block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _to_padded_matrix(list_array: pa.Array, n_dims: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``n_dims``.

    Truncation is safe because components beyond the index dimensions are only multiplied by zero.
    """
    lengths = list_array.value_lengths().to_numpy()
    values = list_array.flatten().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=n_dims)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :n_dims]
