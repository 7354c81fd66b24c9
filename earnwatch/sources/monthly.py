"""Tables partitioned by month, so each month can be read or overwritten independently.

The partition key is a derived ``month`` column. The original period stays in the data files, so
empty, padded and malformed values are preserved without each creating its own partition.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from earnwatch import columns as c
from earnwatch.functions.periods import is_valid_period
from earnwatch.sources.changes import TableTransaction, changing, recover_transactions
from earnwatch.sources.folders import Folder, WorkFolder, shared_folder
from earnwatch.sources.warehouse import Table

MONTH = "month"
UNDATED = "undated"
SMALL_FILE_BYTES = 4 * 1024 * 1024

# Prefix of the empty version marker file in a month partition. Spark ignores the file on read.
_VERSION_PREFIX = "_VERSION."


def month_partition() -> Column:
    """Return a row's partition value: its period, or ``undated`` if missing or malformed."""
    return F.when(is_valid_period(), F.col(c.PERIOD)).otherwise(UNDATED)


def in_months(months: Collection[str]) -> Column:
    """Build a filter for the given months that allows predicate pushdown where possible."""
    return (month_partition() if UNDATED in months else F.col(c.PERIOD)).isin(
        list(months)
    )


def collect_distinct_months(rows: DataFrame) -> list[str]:
    """Collect the distinct months. Their number is bounded by the calendar, not by data volume."""
    return sorted(row[0] for row in rows.select(month_partition()).distinct().collect())


def compute_month_checksums(*inputs: DataFrame) -> dict[str, str]:
    """Compute an order-independent checksum of the input rows for each month."""

    def hash_rows(rows: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null flag for each column.
        row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns))
        return rows.select(month_partition().alias(MONTH), row_hash.alias("digest"))

    checksums = (
        reduce(DataFrame.union, map(hash_rows, inputs))
        .groupBy(MONTH)
        .agg(F.count("*"), F.sum(F.col("digest").cast("decimal(28,0)")))
    )
    return {
        month: f"{row_count}.{checksum}"
        for month, row_count, checksum in checksums.collect()
    }


class MonthlyTable:
    """A table with a ``period`` column, partitioned by month."""

    def __init__(self, folder: Folder, schema: StructType) -> None:
        partitioned_schema = StructType([*schema, StructField(MONTH, StringType())])
        self._table = Table(folder, partitioned_schema, [MONTH])

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._table.read().drop(MONTH)

    def read_months(self, months: Collection[str]) -> DataFrame:
        """Read the given months, using partition pruning to skip the rest."""
        return self._table.read().filter(F.col(MONTH).isin(list(months))).drop(MONTH)

    def months(self) -> list[str]:
        """List the months that have a partition."""
        return [
            name.removeprefix(f"{MONTH}=")
            for name in self._table.folder.visible_names()
        ]

    def append(self, rows: DataFrame, change: TableTransaction | None = None) -> None:
        """Append rows to the table."""
        self._table.append(_with_month(rows), change)

    def replace(self, rows: DataFrame, change: TableTransaction | None = None) -> None:
        """Overwrite the entire table."""
        self._table.replace(_with_month(rows), change)

    def replace_months(
        self,
        rows: DataFrame,
        months: Collection[str] = (),
        change: TableTransaction | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and clear any others in ``months``."""
        self._table.replace_partitions(_with_month(rows), months, change)

    def replace_month(self, month: str, rows: DataFrame) -> None:
        """Overwrite one partition without a shuffle. All rows must belong to ``month``."""
        with changing(self._table.folder) as transaction:
            staged_dir = (
                transaction.replacement_parts(self._table.folder) / f"{MONTH}={month}"
            )
            rows.write.parquet(staged_dir.path)

    def rewrite_months(
        self, months: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the given months' rows and overwrite each partition once."""
        with changing(self._table.folder) as transaction:
            self.replace_months(
                transform(self.read_months(months)), months, transaction
            )

    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> list[str]:
        """Compact partitions with multiple files of small average size, and return their months."""

        def is_fragmented(month: str) -> bool:
            folder = self._month_folder(month)
            file_count = len(folder.visible_names())
            return file_count > 1 and folder.size() < file_count * small_file_bytes

        recover_transactions(self._table.folder)
        if months := list(filter(is_fragmented, self.months())):
            self.replace_months(self.read_months(months))
        return months

    def stale_months(self, versions: Mapping[str, str]) -> list[str]:
        """Return the months in ``versions`` that are missing or were built from different inputs.

        Args:
            versions: The expected checksum for each month, from :func:`compute_month_checksums`.
        """
        recover_transactions(self._table.folder)
        markers = {
            m: self._month_folder(m) / (_VERSION_PREFIX + v)
            for m, v in versions.items()
        }
        return sorted(month for month, marker in markers.items() if not marker.exists())

    def mark_version(self, month: str, version: str) -> None:
        """Record a month's input version in a marker file, which an overwrite removes."""
        self._month_folder(month).mark(_VERSION_PREFIX + version)

    def _month_folder(self, month: str) -> Folder:
        return self._table.folder / f"{MONTH}={month}"


@contextmanager
def laid_out_by_month(rows: DataFrame) -> Iterator[MonthlyTable]:
    """Yield a temporary copy of the rows, partitioned by month for efficient per-month reads."""
    temp_dir = WorkFolder(shared_folder(rows.sparkSession))
    try:
        table = MonthlyTable(temp_dir / "rows", rows.schema)
        table.append(rows)
        yield table
    finally:
        temp_dir.remove()


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH, month_partition())
