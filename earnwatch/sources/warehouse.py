"""Parquet tables maintained by jobs, each stored under a fixed name in a warehouse directory.

Tables are plain partitioned Parquet, readable without this library. Each table supports one writer
at a time, and a failed write leaves it unchanged.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earnwatch.sources.changes import TableTransaction, changing
from earnwatch.sources.folders import Folder, shared_folder

log = logging.getLogger(__name__)


def open_warehouse(spark: SparkSession, warehouse_dir: str | None) -> Folder:
    """Return the given warehouse folder, or a new one under the shared folder for an ad hoc run."""
    if warehouse_dir:
        return Folder(spark, warehouse_dir)
    warehouse = shared_folder(spark) / f"earnwatch-warehouse-{uuid.uuid4().hex}"
    log.info("no warehouse given; writing to %s", warehouse.path)
    return warehouse


def save(
    folder: Folder, rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table in ``folder`` with ``rows`` and read it back."""
    table = Table(folder, rows.schema, partition_by)
    table.replace(rows)
    return table.read()


@dataclass(frozen=True)
class Table:
    """A Parquet table with a fixed schema.

    Writes commit immediately, or as part of the ``change`` transaction if one is passed.
    """

    folder: Folder
    schema: StructType
    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has not been written yet."""
        spark = self.folder.spark
        if not self.folder.exists():
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return spark.range(1).select(*null_cols).limit(0)
        return (
            spark.read.schema(self.schema)
            .parquet(self.folder.path)
            .select(*self.schema.names)
        )

    def append(self, rows: DataFrame, change: TableTransaction | None = None) -> None:
        """Append ``rows`` to the table."""
        with changing(self.folder, change) as change:
            self._write(change.addition(self.folder), rows)

    def replace(self, rows: DataFrame, change: TableTransaction | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        with changing(self.folder, change) as change:
            self._write(change.replacement(self.folder), rows)

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_values: Collection = (),
        change: TableTransaction | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows`` or listed in ``partition_values``.

        Listed partitions with no new rows are cleared. Files in all other partitions are untouched.
        """
        (partition_col,) = self.partition_by
        with changing(self.folder, change) as change:
            staging_dir = change.replacement_parts(self.folder)
            self._write(staging_dir, rows)
            written = staging_dir.visible_names()
            to_clear = {
                f"{partition_col}={value}" for value in partition_values
            }.difference(written)
            if (
                to_clear
                and not written
                and to_clear.issuperset(self.folder.visible_names())
            ):
                # External readers need at least one file to infer the schema.
                empty_df = rows.select(*self.schema.names).drop(partition_col).limit(0)
                empty_df.write.parquet((staging_dir / min(to_clear)).path)
            for name in to_clear:
                (staging_dir / name).create()

    def _write(self, folder: Folder, rows: DataFrame) -> None:
        rows = rows.select(*self.schema.names)
        if self.partition_by:
            # Coalesce small partitions and split large ones so file count depends on data volume, not task count.
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.partitionBy(*self.partition_by).parquet(folder.path)
