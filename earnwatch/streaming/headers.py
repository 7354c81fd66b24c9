"""Match CSV data lines to their file's header when they arrive in different micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from earnwatch import columns as c
from earnwatch.operators.validation import LINE_KEYS, is_header, reject_headerless_lines
from earnwatch.plans.ledger_store import REJECTED_LINES_SCHEMA, in_file_name_range
from earnwatch.scale.joins import lookup
from earnwatch.scale.snapshots import snapshot
from earnwatch.sources.changes import TableTransaction
from earnwatch.sources.folders import Folder
from earnwatch.sources.inputs import CSV_LINES, make_fields
from earnwatch.sources.warehouse import Table

BATCH = "batch"


class HeaderTracker:
    """Persists every header and quarantines a file's data lines until its header arrives."""

    def __init__(self, warehouse: Folder) -> None:
        quarantine_schema = StructType(
            [*REJECTED_LINES_SCHEMA, *make_fields(LongType(), BATCH)]
        )
        self._headers = Table(warehouse / "stream_state/headers", CSV_LINES.schema)
        self._waiting = Table(
            warehouse / "quarantine/headerless_lines", quarantine_schema, [BATCH]
        )

    def admit(
        self, lines: DataFrame, batch_id: int, txn: TableTransaction
    ) -> DataFrame:
        """Return the new and quarantined lines that can now be parsed, along with their headers.

        Lines whose header has arrived are released from quarantine. New lines without a header are
        quarantined.
        """
        in_range = in_file_name_range(lines)
        batch_files = lines.select(c.FILE_NAME).distinct()
        stored_headers = (
            self._headers.read()
            .filter(in_range)
            .join(batch_files, c.FILE_NAME, "left_semi")
        )
        headers = snapshot(
            lines.filter(is_header())
            .withColumn("new", F.lit(True))
            .unionByName(stored_headers.withColumn("new", F.lit(False)))
            .groupBy(*LINE_KEYS)
            .agg(F.min(F.struct("new", c.LINE_TEXT)).alias("first_seen"))
            .select(*LINE_KEYS, "first_seen.*")
        )
        new_headers = headers.frame.filter("new").drop("new")

        def filter_data_lines(
            lines_df: DataFrame, headers_df: DataFrame, how: str
        ) -> DataFrame:
            file_names = headers_df.select(c.FILE_NAME)
            return lookup(
                lines_df.filter(~is_header()),
                file_names,
                [c.FILE_NAME],
                how,
                headers.size,
            )

        quarantined = self._waiting.read()
        released = filter_data_lines(
            quarantined.filter(in_range), new_headers, "left_semi"
        )
        affected_batches = [
            row[0] for row in released.select(BATCH).distinct().collect()
        ]
        still_pending = filter_data_lines(
            quarantined.filter(F.col(BATCH).isin(affected_batches)),
            new_headers,
            "left_anti",
        )
        new_pending = reject_headerless_lines(
            filter_data_lines(lines, headers.frame, "left_anti")
        )
        pending = still_pending.unionByName(
            new_pending.withColumn(BATCH, F.lit(batch_id))
        )
        self._waiting.replace_partitions(pending, [*affected_batches, batch_id], txn)
        self._headers.append(new_headers, txn)
        return (
            headers.frame.drop("new")
            .unionByName(filter_data_lines(lines, headers.frame, "left_semi"))
            .unionByName(released.select(*CSV_LINES.schema.names))
        )
