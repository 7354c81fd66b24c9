"""Write web pages to WARC files, deduplicating identical payloads."""

from __future__ import annotations

import base64
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnwatch.llm.blocks import sanitize_text
from earnwatch.llm.warc.records import (
    SUFFIX,
    compress_record,
    serialize_headers,
    resolve_filesystem,
)
from earnwatch.scale.joins import lookup
from earnwatch.scale.snapshots import snapshot
from earnwatch.sources.folders import Folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BATCH_ROWS = 256


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression: int = 6,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and one file per task.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the page with the
    smallest id is written as a ``response`` and the rest as ``revisit`` records that reference it.
    Each file is written to a temporary path and renamed on completion, so readers never see
    partial output from a failed task.

    ``html`` may be a string (stored as UTF-8) or binary; null is treated as empty. A null or empty
    URL is written as ``about:blank``, and characters that are invalid in a header are
    percent-encoded. Duplicate rows produce duplicate records, and a page with a null id is always
    a response. Empty input produces an empty folder. Other columns are ignored.

    Returns:
        A DataFrame with the ``path``, ``records`` and ``bytes`` of each file.

    Raises:
        FileExistsError: If the folder is not empty.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(
        "page_id",
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        # Deduplicate on SHA-256 because the SHA-1 used in the header has known collisions.
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals = (
        captures.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .filter(F.col("original") < F.col("last"))
        .drop("last")
    )
    is_revisit = F.col("original") < F.col("page_id")
    records = lookup(captures, originals, ["content"], "left").select(
        "page_id",
        "url",
        "size",
        F.unhex(F.sha1("payload")).alias("sha1"),
        F.when(is_revisit, F.col("original")).alias("original"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )
    utc_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    write = partial(
        _write_file, folder=target.uri(), date=f"{utc_time:%FT%TZ}", level=compression
    )
    return snapshot(
        records.mapInArrow(write, "path string, records long, bytes long")
    ).frame


def extract_page_id(record_id: Column) -> Column:
    """Parse the page id from a :func:`write_archives` record id; other formats yield null."""
    return F.regexp_extract(record_id, r"^<urn:earnwatch:page:(-?\d+):", 1).try_cast(
        "long"
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    members = (
        compress_record(*_record(date, **page), level)
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
        for page in batch.slice(start, _BATCH_ROWS).to_pylist()
    )
    if (first := next(members, None)) is None:
        return
    fs, path = resolve_filesystem(folder)
    filename = f"part-{TaskContext.get().partitionId():05d}{SUFFIX}"
    temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
    record_count = bytes_written = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1024 * 1024
    ) as out:
        for member in chain([first], members):
            record_count, bytes_written = record_count + 1, bytes_written + out.write(
                member
            )
    fs.move(temp_path, f"{path}/{filename}")
    file_uri = f"{folder.rstrip('/')}/{filename}"
    yield pa.record_batch(
        {"path": [file_uri], "records": [record_count], "bytes": [bytes_written]}
    )


def _record(
    date: str,
    page_id: int | None,
    url: str,
    size: int,
    sha1: bytes,
    original: int | None,
    payload: bytes,
) -> tuple[dict[str, str], bytes]:
    digest = base64.b32encode(sha1).decode()

    def format_record_id(page: int | None) -> str:
        return f"<urn:earnwatch:page:{'' if page is None else page}:{digest}:{date}>"

    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": format_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original is not None:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": format_record_id(original),
        }
    # A revisit omits the payload but keeps the HTTP headers, including the original Content-Length.
    http_headers = {"Content-Type": "text/html; charset=utf-8", "Content-Length": size}
    return headers, serialize_headers("HTTP/1.1 200 OK", http_headers) + payload
