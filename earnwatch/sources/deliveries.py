"""Read delivered CSV files as numbered lines or as ledger rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch.operators.validation import (
    LINE_KEYS,
    REASON,
    get_accepted_rows,
    validate_lines,
    get_rejected_lines,
)
from earnwatch.scale.joins import lookup
from earnwatch.scale.ordering import OrderedGroups
from earnwatch.scale.snapshots import snapshot
from earnwatch.sources.folders import Folder
from earnwatch.sources.warehouse import save

MAX_RECORD_LINES = 10_000


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 files at a path as rows of ``file_name``, ``line_no`` and ``line_text``.

    Large files are read in parallel blocks. Each task numbers its own lines, which are then offset
    by the line counts of the preceding blocks to give per-file line numbers. ``file_name`` is the
    full path, so files with the same name in different folders do not collide.
    """
    block_keys = [c.FILE_NAME, "block_start"]
    lines = snapshot(
        spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias(c.FILE_NAME),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias(c.LINE_TEXT),
        )
    ).frame
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy(c.FILE_NAME).orderBy("block_start")
    )
    block_offsets = (
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(*block_keys, (cumulative_lines - F.col("last_position")).alias("shift"))
    )
    return lookup(lines, block_offsets, block_keys).select(
        c.FILE_NAME, (F.col("position") + F.col("shift")).alias(c.LINE_NO), c.LINE_TEXT
    )


def scan_csv_files(
    spark: SparkSession,
    path: str,
    warehouse_dir: str | None = None,
    max_record_lines: int = MAX_RECORD_LINES,
) -> DataFrame:
    """Parse the CSV files at a path into ledger rows, mapping columns by each file's own header.

    Quoted fields may contain line breaks. Nothing is dropped silently: an invalid header or record
    raises an error or, if ``warehouse_dir`` is set, is written to its ``quarantine/last_scan`` with
    the rejection reason.

    Args:
        max_record_lines: The maximum number of lines a record may span. A quote left open for
            longer is treated as unmatched, and its line as malformed.

    Raises:
        ValueError: If a record cannot be parsed and ``warehouse_dir`` is not set.
    """
    records = _merge_multiline_records(
        read_delivered_files(spark, path), max_record_lines
    )
    validated = snapshot(validate_lines(records), rejected=F.col(REASON).isNotNull())
    if warehouse_dir:
        save(
            Folder(spark, warehouse_dir) / "quarantine/last_scan",
            get_rejected_lines(validated.frame),
        )
    elif rejected_count := validated.tallies["rejected"]:
        file_name, line_no, reason, _ = (
            get_rejected_lines(validated.frame).orderBy(*LINE_KEYS).first()
        )
        raise ValueError(
            f"{rejected_count} unreadable records; the first is {reason} at {file_name}:{line_no}"
        )
    return get_accepted_rows(validated.frame).select(*c.LEDGER_COLUMNS)


def _merge_multiline_records(lines: DataFrame, max_record_lines: int) -> DataFrame:
    """Merge each multiline record into a single row that keeps its first line number.

    The first and last lines of such a record contain an odd number of quotes. Only those lines are
    sorted, so a large file never has to be processed by a single task.
    """
    text = F.col(c.LINE_TEXT)
    line_no = F.col(c.LINE_NO)
    quote_count = F.length(text) - F.length(F.replace(text, F.lit('"')))
    odd_quote_lines = snapshot(lines.filter(quote_count % 2 == 1).select(*LINE_KEYS))
    if not odd_quote_lines.count:
        return lines
    ordered = OrderedGroups.of(odd_quote_lines.frame, [c.FILE_NAME], [c.LINE_NO])
    record_lines = snapshot(
        ordered.running_sum("place", F.lit(1))
        .next_in_order("closing")
        .to_frame()
        .filter(
            (F.col("place") % 2 == 1) & (F.col("closing") - line_no < max_record_lines)
        )
        .select(c.FILE_NAME, line_no, F.explode(F.sequence(line_no, "closing")))
        .toDF(c.FILE_NAME, "opening", c.LINE_NO)
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct(line_no, text)))[c.LINE_TEXT]
    merged = (
        lookup(lines, record_lines.frame, LINE_KEYS, "inner", record_lines.size)
        .groupBy(c.FILE_NAME, "opening")
        .agg(F.array_join(sorted_texts, "\n"))
    )
    return lookup(
        lines, record_lines.frame, LINE_KEYS, "left_anti", record_lines.size
    ).union(merged)
