"""A current-state table that supports inserts, updates and deletes from micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from earnwatch import columns as c
from earnwatch.scale.snapshots import snapshot
from earnwatch.sources.changes import TableTransaction
from earnwatch.sources.folders import Folder
from earnwatch.sources.monthly import month_partition
from earnwatch.sources.warehouse import Table

PART = "part"

# Part of the storage layout: changing this value requires rebuilding existing tables.
_PARTS_PER_MONTH = 4


class PartitionedStateTable:
    """Streaming state per earner-month, and the published table derived from it.

    Both are partitioned by month and earner hash bucket, and a batch rewrites only the affected
    partitions. The published table contains only current rows, so any Parquet reader can use it.
    """

    def __init__(
        self,
        warehouse: Folder,
        name: str,
        state_schema: StructType,
        publish: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.folder = warehouse / name
        partitioned_schema = StructType(
            [*state_schema, StructField(PART, StringType())]
        )
        self._state = Table(
            warehouse / f"stream_state/{name}", partitioned_schema, [PART]
        )
        self._published = Table(self.folder, publish(self._state.read()).schema, [PART])
        self._publish = publish

    def update(
        self,
        keys_df: DataFrame,
        update_state: Callable[[DataFrame], DataFrame],
        txn: TableTransaction,
    ) -> None:
        """Apply ``update_state`` to the partitions containing the given earner-months and rewrite them."""
        partitions = [
            row[0] for row in keys_df.select(_partition_key()).distinct().collect()
        ]
        if partitions:
            state_df = (
                self._state.read().filter(F.col(PART).isin(partitions)).drop(PART)
            )
            updated_df = snapshot(
                update_state(state_df).withColumn(PART, _partition_key())
            ).frame
            self._state.replace_partitions(updated_df, partitions, txn)
            self._published.replace_partitions(
                self._publish(updated_df), partitions, txn
            )

    def read(self) -> DataFrame:
        """Read the published table without its partition column."""
        return self._published.read().drop(PART)


def _partition_key() -> Column:
    return F.concat_ws(
        "_", month_partition(), F.pmod(F.xxhash64(c.EARNER), _PARTS_PER_MONTH)
    )
