"""Materialized intermediate results that are computed once and survive executor loss."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from earnwatch.functions.names import quoted_col
from earnwatch.sources.folders import WorkFolder, shared_folder

_BYTES_PER_VALUE = 16

_temporary_folders: ContextVar[list[WorkFolder]] = ContextVar("temporary_folders")


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame materialized in the shared folder, with metrics collected during the write.

    Attributes:
        frame: The DataFrame read back from the written files, with its lineage truncated.
        count: The number of rows.
        sizes: The estimated in-memory size of each column, in bytes.
        tallies: The number of rows matching each condition passed to :func:`snapshot`.
    """

    frame: DataFrame
    count: int
    sizes: Mapping[str, int]
    tallies: Mapping[str, int]
    folder: WorkFolder

    @property
    def size(self) -> int:
        """The estimated in-memory size of all rows, in bytes."""
        return sum(self.sizes.values())

    def size_of(self, columns: Iterable[str]) -> int:
        """Return the estimated in-memory size of the given columns, in bytes."""
        return sum(self.sizes[name] for name in columns)

    def discard(self) -> None:
        """Delete the snapshot's files early. ``frame`` must not be read afterwards."""
        self.folder.remove()

    def advance(self, rows: DataFrame, **conditions: Column) -> Snapshot:
        """Snapshot the next iteration's state, then discard this snapshot."""
        next_snapshot = snapshot(rows, **conditions)
        self.discard()
        return next_snapshot


def snapshot(rows: DataFrame, **conditions: Column) -> Snapshot:
    """Materialize rows as Parquet in the shared folder.

    The files are kept until the enclosing :func:`temporary_snapshots` block exits or, if there is
    none, until the application exits.
    """
    spark = rows.sparkSession
    folder = WorkFolder(shared_folder(spark))
    _temporary_folders.get([]).append(folder)
    observation = Observation()
    size_exprs = dict(_variable_size_columns(rows.schema))
    rows.observe(
        observation,
        F.count("*").alias("count"),
        *(
            F.sum(size).alias(f"size_{index}")
            for index, size in enumerate(size_exprs.values())
        ),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    ).write.parquet(folder.path)
    folder.remove_at_exit()
    metrics = observation.get
    count = metrics.pop("count")
    sizes = dict.fromkeys(rows.columns, count * _BYTES_PER_VALUE)
    for index, name in enumerate(size_exprs):
        sizes[name] += metrics.pop(f"size_{index}") or 0
    frame = spark.read.schema(rows.schema).parquet(folder.path)
    return Snapshot(frame, count, sizes, metrics, folder)


def checkpoint_ordered(rows: DataFrame) -> DataFrame:
    """Checkpoint rows in the shared folder. Unlike a Parquet round trip, this preserves order."""
    checkpoint_dir = shared_folder(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir.path)
    return rows.checkpoint()


@contextmanager
def temporary_snapshots() -> Iterator[None]:
    """Delete a block's or function's snapshots on exit. Its result must not depend on them."""
    folders: list[WorkFolder] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows on the executors for the duration of a block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _variable_size_columns(schema: StructType) -> Iterator[tuple[str, Column]]:
    """Yield each variable-size column's name and byte size, excluding fixed per-value overhead."""
    for field in schema:
        data_type = field.dataType
        value = quoted_col(field.name)
        if isinstance(data_type, (StringType, BinaryType)):
            yield field.name, F.octet_length(value)
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            yield field.name, F.array_size(value).cast("long") * _BYTES_PER_VALUE
        elif isinstance(data_type, (ArrayType, MapType, StructType)):
            yield field.name, F.octet_length(F.to_json(value))
