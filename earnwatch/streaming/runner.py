"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from earnwatch.scale.snapshots import cached, temporary_snapshots
from earnwatch.sources.changes import TableTransaction, changing
from earnwatch.sources.folders import Folder

# For state that grows with the data: store it off-heap in RocksDB and use changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a stream. They do not affect results.

    Attributes:
        files_per_batch: Maximum input files per micro-batch. Defaults to all available files.
        interval: Processing-time trigger interval for a long-running stream, such as
            ``"1 minute"``. If unset, the stream stops after processing all available input.
    """

    files_per_batch: int | None = None
    interval: str | None = None


CATCH_UP_TRIGGER = TriggerConfig()


def run_stream(
    writer: DataStreamWriter,
    warehouse: Folder,
    name: str,
    trigger_config: TriggerConfig,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run a streaming query until it catches up or is stopped, propagating any failure."""
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    checkpoint = warehouse / f"checkpoints/{name}"
    with _apply_default_settings(warehouse.spark, settings or {}):
        query = (
            writer.option("checkpointLocation", checkpoint.path)
            .trigger(**trigger_kwargs)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int, TableTransaction], None],
    table_dir: Folder,
    name: str,
    trigger_config: TriggerConfig,
) -> None:
    """Apply each micro-batch to a warehouse table exactly once.

    The batch ID is committed in the same transaction as its writes, so a replayed batch is skipped.
    """
    warehouse = table_dir.parent()
    commit_marker_dir = warehouse / f"checkpoints/{name}/written"

    @temporary_snapshots()
    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with changing(table_dir) as txn, cached(batch_df):
            if str(batch_id) not in commit_marker_dir.names():
                process_batch(batch_df, batch_id, txn)
                txn.replacement(commit_marker_dir).mark(str(batch_id))

    run_stream(
        stream_df.writeStream.foreachBatch(process_batch_once),
        warehouse,
        name,
        trigger_config,
    )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not already set on the session. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
