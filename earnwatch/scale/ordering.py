"""Sorting, top-k and running aggregates over groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from earnwatch.scale.snapshots import snapshot

_SLICE = "_slice"
_CARRY_OVER = "_carried"


def sort_evenly(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort rows while allowing a skewed sort key to span multiple partitions.

    Range partitioning never splits equal keys. Using the input partition ID as a tiebreaker allows
    a split, even between duplicate rows, and keeps it stable across task retries.
    """
    return rows.orderBy(*order, F.spark_partition_id())


def get_top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark pushes a ``row_number`` limit down to each input partition before the shuffle, up to a
    configured threshold. For larger limits, that pre-filter is applied explicitly.
    """

    def take_top_n(candidates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = rows.withColumn(_SLICE, F.spark_partition_id())
        rows = take_top_n(with_partition_id, [*keys, _SLICE]).drop(_SLICE)
    return take_top_n(rows, keys)


def get_last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key. Partial aggregation shuffles one row per key per task."""
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    last_rows = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_cols)).alias("last")
    )
    return last_rows.select(*keys, "last.*").select(*rows.columns)


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions over groups of any size.

    The rows are range-partitioned into evenly sized slices. Each function is computed within the
    slices and then corrected where a group crosses a slice boundary. At most one group crosses each
    boundary, so there are fewer corrections than shuffle partitions and they are safe to broadcast.

    Attributes:
        sliced: The input rows with their slice ID. Value expressions refer to these columns.
        rows: The same rows with the columns added so far.
    """

    sliced: DataFrame
    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Group rows by non-null ``keys`` and sort by ``order``, which must be unique per group."""
        partitioned = rows.repartitionByRange(*keys, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
        # Range boundaries are sampled, so materialize the slices before two plans depend on them.
        sliced = snapshot(partitioned).frame
        return cls(sliced, sliced, tuple(keys), tuple(order))

    def running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the group's cumulative sum of a non-null value, including the current row."""
        preceding_slices = self._across().rowsBetween(Window.unboundedPreceding, -1)
        local_sum = F.sum(value).over(
            self._within().rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._add(
            name,
            per_slice=F.sum(value),
            carried=F.sum(_CARRY_OVER).over(preceding_slices),
            result=local_sum + F.coalesce(_CARRY_OVER, F.lit(0)),
        )

    def earlier_max(self, name: str, value: Column) -> OrderedGroups:
        """Add the maximum value over the group's preceding rows; null for its first row."""
        preceding_slices = self._across().rowsBetween(Window.unboundedPreceding, -1)
        local_max = F.max(value).over(
            self._within().rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._add(
            name,
            per_slice=F.max(value),
            carried=F.max(_CARRY_OVER).over(preceding_slices),
            result=F.greatest(local_max, _CARRY_OVER),
        )

    def next_in_order(self, name: str) -> OrderedGroups:
        """Add the next row's value of the first sort column; null for a group's last row."""
        first_sort_col = self.order[0]
        return self._add(
            name,
            per_slice=F.min(first_sort_col),
            carried=F.lead(_CARRY_OVER).over(self._across()),
            result=F.coalesce(F.lead(first_sort_col).over(self._within()), _CARRY_OVER),
        )

    def to_frame(self) -> DataFrame:
        """Return the rows with the columns added so far."""
        return self.rows.drop(_SLICE)

    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)

    def _at_cuts(self) -> DataFrame:
        """Return the rows of groups that start a slice, as only these can cross a boundary."""
        if not self.keys:
            return self.sliced
        first_keys = self.sliced.groupBy(_SLICE).agg(
            F.min(F.struct(*self.keys)).alias("key")
        )
        return self.sliced.join(
            F.broadcast(first_keys.select("key.*")), list(self.keys), "left_semi"
        )

    def _add(
        self, name: str, per_slice: Column, carried: Column, result: Column
    ) -> OrderedGroups:
        slice_keys = [*self.keys, _SLICE]
        corrections = (
            self._at_cuts()
            .groupBy(*slice_keys)
            .agg(per_slice.alias(_CARRY_OVER))
            .withColumn(_CARRY_OVER, carried)
            .filter(F.col(_CARRY_OVER).isNotNull())
        )
        joined = self.rows.join(F.broadcast(corrections), slice_keys, "left")
        return replace(self, rows=joined.withColumn(name, result).drop(_CARRY_OVER))
