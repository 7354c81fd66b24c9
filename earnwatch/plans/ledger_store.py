"""Storage for the ledger, its quarantine table and its ingestion log.

All three are updated in one transaction, so every operation is idempotent and safe to rerun after
a failure or by mistake. Ingestion state is never inferred from the ledger's rows, because later
corrections may have deleted them.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from earnwatch import columns as c
from earnwatch.functions.csv_text import NULL_TOKENS
from earnwatch.operators import corrections, validation
from earnwatch.operators.validation import LINE_KEYS, REASON
from earnwatch.scale.joins import lookup
from earnwatch.scale.snapshots import Snapshot, cached, snapshot, temporary_snapshots
from earnwatch.sources.changes import (
    TableTransaction,
    changing,
    recover_transactions,
    list_pending_transactions,
)
from earnwatch.sources.folders import Folder
from earnwatch.sources.inputs import CSV_LINES, LEDGER, conform_ledger, make_fields
from earnwatch.sources.monthly import MonthlyTable, collect_distinct_months
from earnwatch.sources.warehouse import Table, save

_FILE_NAME, _LINE_NO, _LINE_TEXT = CSV_LINES.schema
_STORED_LEDGER_SCHEMA = StructType([_FILE_NAME, _LINE_NO, *LEDGER.schema])
REJECTED_LINES_SCHEMA = StructType(
    [_FILE_NAME, _LINE_NO, *make_fields(StringType(), REASON), _LINE_TEXT]
)

# An ingestion log entry with only a file name marks the whole file as applied. One with a period
# covers the file's rows for that month, and one with a block holds a bitmap of streamed lines.
_APPLIED_FILES_SCHEMA = (
    StructType([_FILE_NAME])
    .add(c.PERIOD, "string")
    .add("block", "long")
    .add("streamed", "binary")
)


class _Delivery(NamedTuple):
    """A delivery's raw lines, validated lines, ingestion log entries and open transaction."""

    lines: DataFrame
    checked: DataFrame
    applied: Snapshot
    change: TableTransaction


class LedgerStore:
    """A warehouse's ledger table. Ingested rows keep their source file name and line number."""

    def __init__(
        self, warehouse: Folder, null_tokens: Collection[str] = NULL_TOKENS
    ) -> None:
        self.folder = warehouse / "ledger"
        self._warehouse = warehouse
        self._null_tokens = null_tokens
        self._rows = MonthlyTable(self.folder, _STORED_LEDGER_SCHEMA)
        self._quarantine = Table(
            warehouse / "quarantine/csv_lines", REJECTED_LINES_SCHEMA
        )
        self._applied = Table(warehouse / "delivered_files", _APPLIED_FILES_SCHEMA)

    def exists(self) -> bool:
        """Return whether a ledger is stored or has a pending transaction."""
        return self.folder.exists() or bool(list_pending_transactions(self.folder))

    def read(self) -> DataFrame:
        """Read the full ledger."""
        return self.read_traced().select(*c.LEDGER_COLUMNS)

    def read_traced(self) -> DataFrame:
        """Read the full ledger with file and line lineage (null for rows not from a delivery)."""
        return self._settled_rows().read()

    def read_month(self, period: str) -> DataFrame:
        """Read one month's partition without scanning the others."""
        return self._settled_rows().read_months([period]).select(*c.LEDGER_COLUMNS)

    def read_quarantine(self) -> DataFrame:
        """Read the quarantined CSV lines."""
        return self._quarantine.read()

    def start_from(self, ledger: DataFrame) -> None:
        """Initialize the store from ``ledger``, unless a ledger already exists."""
        recover_transactions(self.folder)
        if not self.exists():
            self._rows.replace(
                _with_missing_columns(conform_ledger(ledger), _STORED_LEDGER_SCHEMA)
            )

    @temporary_snapshots()
    def load(self, lines: DataFrame) -> None:
        """Run a full load, overwriting the ledger, quarantine table and ingestion log."""
        headers = validation.parse_headers(lines)
        validated_lines = validation.validate_lines(lines, self._null_tokens, headers)
        with changing(self.folder) as change, cached(validated_lines):
            rejected_lines = validation.get_rejected_lines(validated_lines)
            # Every non-empty file has a header or is rejected, so listing names needs no scan.
            file_names = headers.frame.select(c.FILE_NAME).union(
                rejected_lines.select(c.FILE_NAME)
            )
            self._rows.replace(validation.get_accepted_rows(validated_lines), change)
            self._quarantine.replace(rejected_lines, change)
            self._applied.replace(
                _with_missing_columns(file_names.distinct(), _APPLIED_FILES_SCHEMA),
                change,
            )

    def append(self, lines: DataFrame) -> None:
        """Append whole files, skipping lines already ingested by a load, reload or stream."""
        with self._receiving(lines) as delivery:
            self._append_files(delivery)

    def append_lines(self, lines: DataFrame, change: TableTransaction) -> None:
        """Append partial files, each with its header, whose remaining lines may arrive later."""
        with self._receiving(lines, change) as delivery:
            self._append_new_lines(delivery)
            blocks = _with_block(delivery.checked).groupBy(c.FILE_NAME, "block")
            line_bitmap = F.bitmap_construct_agg(F.bitmap_bit_position(c.LINE_NO))
            self._record(blocks.agg(line_bitmap.alias("streamed")), change)

    def reload_month(self, lines: DataFrame, period: str) -> None:
        """Overwrite one month's partition if the delivery has rows for that month.

        Rows for other months are left for a later append.
        """
        with self._receiving(lines) as delivery:
            self._replace_month(delivery, period)
            self._set_aside(
                delivery.checked, delivery, known=delivery.applied.count > 0
            )

    def take_delivery(self, lines: DataFrame, period: str) -> None:
        """Overwrite one month's partition from the delivery and append its rows for other months.

        The overwrite is skipped if earlier reloads already applied all its rows for that month.
        """
        is_reissued = F.col(REASON).isNull() & F.col(c.PERIOD).eqNullSafe(period)
        with self._receiving(lines) as delivery:
            if not _exclude_reloaded_periods(
                delivery.checked.filter(is_reissued), delivery.applied
            ).isEmpty():
                self._replace_month(delivery, period)
            self._append_files(
                delivery._replace(checked=delivery.checked.filter(~is_reissued))
            )

    @temporary_snapshots()
    def merge_corrections(
        self, feed: DataFrame, opening: DataFrame | None = None
    ) -> None:
        """Merge the cumulative corrections feed, rewriting only the affected month partitions.

        Args:
            opening: The initial ledger to use if none is stored. Corrections are applied before
                it is written, which avoids writing it twice.
        """
        quarantine_invalid_corrections(self._warehouse, feed)
        latest_corrections = snapshot(corrections.get_latest_corrections(feed))
        apply_corrections = partial(
            corrections.apply_corrections, standing=latest_corrections
        )
        if opening is None or self.exists():
            self._rows.rewrite_months(
                collect_distinct_months(latest_corrections.frame), apply_corrections
            )
        else:
            self.start_from(apply_corrections(conform_ledger(opening)))

    def compact(self) -> list[str]:
        """Compact the small files left by appends and batches, and return the months rewritten."""
        return self._rows.compact()

    def _settled_rows(self) -> MonthlyTable:
        if list_pending_transactions(self.folder):
            raise RuntimeError(
                f"{self.folder.path} is half changed; let its writer run to the end"
            )
        return self._rows

    @contextmanager
    def _receiving(
        self, lines: DataFrame, outer_transaction: TableTransaction | None = None
    ) -> Iterator[_Delivery]:
        with temporary_snapshots(), changing(self.folder, outer_transaction) as change:
            records = self._applied.read()
            if self._applied.folder.exists():
                records_in_range = records.filter(in_file_name_range(lines))
                records = lookup(
                    records_in_range,
                    _get_distinct_file_names(lines),
                    [c.FILE_NAME],
                    "left_semi",
                )
            count_conditions = {
                "reloaded": F.isnotnull(c.PERIOD),
                "streamed": F.isnotnull("block"),
            }
            ingestion_log = snapshot(
                records, whole=_is_whole_file(), **count_conditions
            )
            with cached(
                validation.validate_lines(lines, self._null_tokens)
            ) as validated_lines:
                yield _Delivery(lines, validated_lines, ingestion_log, change)

    def _replace_month(self, delivery: _Delivery, period: str) -> None:
        reissued_rows = validation.get_accepted_rows(delivery.checked).filter(
            F.col(c.PERIOD) == period
        )
        self._rows.replace_months(reissued_rows, change=delivery.change)
        file_names = _get_distinct_file_names(delivery.lines)
        self._record(file_names.withColumn(c.PERIOD, F.lit(period)), delivery.change)

    def _append_files(self, delivery: _Delivery) -> None:
        pending_files = _exclude_applied_files(
            _get_distinct_file_names(delivery.lines), delivery.applied
        )
        if not (delivery.applied.tallies["whole"] and pending_files.isEmpty()):
            self._append_new_lines(delivery)
            self._record(pending_files, delivery.change)

    def _append_new_lines(self, delivery: _Delivery) -> None:
        ingestion_log = delivery.applied
        new_lines = _exclude_streamed_lines(
            _exclude_applied_files(delivery.checked, ingestion_log), ingestion_log
        )
        self._rows.append(
            _exclude_reloaded_periods(
                validation.get_accepted_rows(new_lines), ingestion_log
            ),
            delivery.change,
        )
        self._set_aside(
            new_lines, delivery, known=ingestion_log.tallies["reloaded"] > 0
        )

    def _set_aside(
        self, validated_lines: DataFrame, delivery: _Delivery, known: bool
    ) -> None:
        """Quarantine rejected lines. If ``known`` is true, skip those already quarantined."""
        rejected_lines = validation.get_rejected_lines(validated_lines)
        if known:
            rejected_lines = rejected_lines.join(
                self._quarantine.read(), [*LINE_KEYS, c.LINE_TEXT], "left_anti"
            )
        self._quarantine.append(rejected_lines, delivery.change)

    def _record(self, records: DataFrame, change: TableTransaction) -> None:
        self._applied.append(
            _with_missing_columns(records, _APPLIED_FILES_SCHEMA), change
        )


def quarantine_invalid_corrections(warehouse: Folder, feed: DataFrame) -> None:
    """Write the feed's invalid corrections to quarantine with their rejection reasons."""
    save(
        warehouse / "quarantine/corrections", corrections.get_invalid_corrections(feed)
    )


def in_file_name_range(lines: DataFrame) -> Column:
    """Build a min/max file name filter from ``lines`` for data skipping via Parquet statistics."""
    min_name, max_name = lines.agg(F.min(c.FILE_NAME), F.max(c.FILE_NAME)).first()
    return F.col(c.FILE_NAME).between(min_name, max_name)


def _get_distinct_file_names(lines: DataFrame) -> DataFrame:
    return lines.select(c.FILE_NAME).distinct()


def _with_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    missing_fields = [field for field in schema if field.name not in df.columns]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def _with_block(lines: DataFrame) -> DataFrame:
    return lines.withColumn("block", F.bitmap_bucket_number(c.LINE_NO))


def _is_whole_file() -> Column:
    return F.isnull(c.PERIOD) & F.isnull("block")


def _exclude_applied_files(df: DataFrame, ingestion_log: Snapshot) -> DataFrame:
    if not ingestion_log.tallies["whole"]:
        return df
    return lookup(
        df,
        ingestion_log.frame.filter(_is_whole_file()),
        [c.FILE_NAME],
        "left_anti",
        ingestion_log.size,
    )


def _exclude_reloaded_periods(df: DataFrame, ingestion_log: Snapshot) -> DataFrame:
    if not ingestion_log.tallies["reloaded"]:
        return df
    return lookup(
        df,
        ingestion_log.frame,
        [c.FILE_NAME, c.PERIOD],
        "left_anti",
        ingestion_log.size,
    )


def _exclude_streamed_lines(
    validated_lines: DataFrame, ingestion_log: Snapshot
) -> DataFrame:
    if not ingestion_log.tallies["streamed"]:
        return validated_lines
    join_keys = [c.FILE_NAME, "block"]
    bitmaps = ingestion_log.frame.groupBy(*join_keys).agg(
        F.bitmap_or_agg("streamed").alias("streamed")
    )
    bit_position = F.bitmap_bit_position(c.LINE_NO).cast("int")
    byte = F.conv(
        F.hex(F.substr("streamed", F.shiftright(bit_position, 3) + 1, F.lit(1))), 16, 10
    )
    lines_with_bitmaps = lookup(
        _with_block(validated_lines), bitmaps, join_keys, "left", ingestion_log.size
    )
    return lines_with_bitmaps.filter(
        F.zeroifnull(F.getbit(byte.cast("int"), bit_position % 8)) == 0
    )
