"""Parallel reading of compressed WARC files by byte range, without an index."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from earnwatch.llm.warc.records import (
    GZIP_MAGIC,
    SUFFIX,
    InvalidRecordError,
    Record,
    resolve_filesystem,
    read_record,
    parse_message,
)

SPLIT_BYTES = 4 * 1024 * 1024
TASK_BYTES = 128 * 1024 * 1024

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
    }
)

_SCAN_BYTES = 64 * 1024
_BUFFER_BYTES = 1024 * 1024
_BATCH_BYTES = 4 * 1024 * 1024
_BATCH_ROWS = 2048

# Maximum size of a stored (uncompressed) DEFLATE block.
_MAX_STORED_BLOCK_BYTES = 65_535


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``path``, returning each record exactly once.

    Files are split into ranges of ``split_bytes``, so a large file is read by many tasks. Each task
    scans its range for the gzip magic bytes and starts at the first candidate that decodes to a
    WARC record. It reads every record that starts in the range, even if the record ends beyond it.

    Empty files and directories produce no rows. To avoid silent data loss, corrupt files fail the
    job with the file path and byte offset, as do files that were not compressed per record.

    Returns:
        One row per record with the compressed record's ``path``, ``offset`` and ``length``; its
        ``record_type`` and ``url``; its ``headers`` and, for HTTP messages, ``http_headers``, both
        keyed by lowercase name; and the raw ``payload`` that follows the headers.
    """
    reader = spark.read.options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    ranges_df = (
        reader.load(path, "binaryFile")
        .where(F.col("length") > 0)
        .select("_metadata.file_path", "length")
        .withColumn("start", F.explode(starts))
        .withColumn("stop", F.col("start") + split_bytes)
    )
    num_ranges = ranges_df.count()
    num_tasks = max(
        math.ceil(num_ranges * split_bytes / TASK_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    repartitioned_df = ranges_df.repartition(max(1, min(num_tasks, num_ranges)))
    return repartitioned_df.mapInArrow(_read_ranges, from_arrow_schema(_RECORD_SCHEMA))


def iter_records_in_range(
    stream: BinaryIO, file_size: int, start: int, stop: int
) -> Iterator[tuple[int, Record]]:
    """Yield ``(offset, record)`` for each record starting in the byte range ``[start, stop)``."""
    stop = min(stop, file_size)
    offset = _find_first_record_offset(stream, file_size, start, stop) if start else 0
    if offset is None:
        return
    while offset < stop:
        record = read_record(stream, offset)
        yield offset, record
        offset = record.end
    # Validate the next boundary here; the next range's scan would silently skip a corrupt record.
    _validate_record_boundary(stream, file_size, offset)


def _find_first_record_offset(
    stream: BinaryIO, file_size: int, start: int, stop: int
) -> int | None:
    for window_start in range(start, stop, _SCAN_BYTES):
        stream.seek(window_start)
        buffer = stream.read(
            min(_SCAN_BYTES, stop - window_start) + len(GZIP_MAGIC) - 1
        )
        position = buffer.find(GZIP_MAGIC)
        while position >= 0:
            try:
                _validate_record_boundary(stream, file_size, window_start + position)
            except InvalidRecordError:
                position = buffer.find(GZIP_MAGIC, position + 1)
            else:
                return window_start + position
    return None


def _validate_record_boundary(stream: BinaryIO, file_size: int, offset: int) -> None:
    """Raise :class:`InvalidRecordError` unless ``offset`` is at EOF or starts a top-level record.

    A payload that is itself an archive may be stored uncompressed, so its nested records also
    decode. However, a run of nested records cannot exceed one stored block or extend to EOF.
    """
    lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, file_size)
    while offset < lookahead_end:
        offset = read_record(stream, offset).end


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for byte_range in batch.to_pylist():
            for row in _read_range(**byte_range):
                rows.append(row)
                buffered_bytes += len(row["payload"])
                if buffered_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_range(file_path: str, length: int, start: int, stop: int) -> Iterator[dict]:
    filesystem, path = resolve_filesystem(file_path)
    with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as stream:
        try:
            for offset, (headers, block, end) in iter_records_in_range(
                stream, length, start, stop
            ):
                is_http = headers.get("content-type", "").startswith("application/http")
                http_headers, payload = (
                    parse_message(block) if is_http else (None, block)
                )
                yield {
                    "path": file_path,
                    "offset": offset,
                    "length": end - offset,
                    "record_type": headers["warc-type"],
                    "url": headers.get("warc-target-uri"),
                    "headers": headers,
                    "http_headers": http_headers,
                    "payload": payload,
                }
        except InvalidRecordError as error:
            raise OSError(f"{file_path} is damaged: {error}") from error
