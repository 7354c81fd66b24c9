"""Tests for writing WARC archives and reading them back with arbitrary split boundaries."""

from __future__ import annotations

import gzip
import io
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from earnwatch.llm import queries
from earnwatch.llm.warc.reader import read_archives, iter_records_in_range
from earnwatch.llm.warc.records import GZIP_MAGIC, InvalidRecordError, compress_record
from earnwatch.llm.warc.writer import extract_page_id, write_archives
from tests.llm.support import generate_text, run_sql, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_archive(blocks: list[bytes], level: int) -> bytes:
    return b"".join(
        compress_record({"WARC-Type": "resource"}, b, level) for b in blocks
    )


def read_in_splits(data: bytes, split_bytes: int) -> list[bytes]:
    return [
        record.block
        for start in range(0, len(data), split_bytes)
        for _, record in iter_records_in_range(
            io.BytesIO(data), len(data), start, start + split_bytes
        )
    ]


@pytest.mark.parametrize("split", [1, 2, 7, 100, 10_000])
def test_reads_each_record_exactly_once_when_payloads_resemble_records(split):
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        gzip.compress(b"WARC/1.1\r\n"),
        make_archive([b"a", b"b"], 6),
    ] * 2
    assert read_in_splits(make_archive(blocks, level=0), split) == blocks


def test_large_nested_archive_is_read_as_payload():
    rng = random.Random(1)
    blocks = [
        b"first",
        make_archive([rng.randbytes(3000) for _ in range(80)], 6),
        b"last",
    ]
    assert read_in_splits(make_archive(blocks, level=0), 20_000) == blocks


@pytest.mark.parametrize("split", [1, 50, 10_000])
def test_raises_on_corrupt_record_at_any_position(split):
    members = [make_archive([bytes([n]) * 40], 6) for n in range(4)]
    for index, member in enumerate(members):
        # Corrupt the gzip member's magic number or truncate its last byte.
        for corrupted in (b"x" + member[1:], member[:-1]):
            with pytest.raises(InvalidRecordError):
                read_in_splits(
                    b"".join([*members[:index], corrupted, *members[index + 1 :]]),
                    split,
                )


@pytest.mark.parametrize(
    "least, revisits", [(0, {2: 1, 5: -3, 6: -3}), (1, {5: -3, 6: -3})]
)
def test_edge_case_pages_round_trip(spread, tmp_path, least, revisits):
    # Synthetic data, including a URL and a page body that attempt header injection.
    injection_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    rows = [
        (1, None, None),
        (2, "", ""),
        (5, "http://a.example/\r\nWARC-Type: x", injection_html),
        (-3, "http://a.example/é" + "x" * 100_000, injection_html),
        *[(6, "http://b.example/", injection_html)] * 2,
        (None, "http://c.example/", injection_html),
        (7, "http://d.example/", generate_text(200_000, 1)),
    ]
    output_dir = str(tmp_path / "crawl é 100%")
    pages_df = with_conflicting_columns(
        table(spread, rows, PAGES_SCHEMA), "payload", "original", "size"
    )
    files = write_archives(pages_df, output_dir, least).collect()
    assert sum(file.records for file in files) == len(rows)
    records_df = read_archives(spread, output_dir, split_bytes=50_000).select(
        extract_page_id(F.col("headers")["warc-record-id"]),
        "record_type",
        extract_page_id(F.col("headers")["warc-refers-to"]),
        F.col("payload").cast("string"),
    )
    expected = [
        (
            (page_id, "revisit", revisits[page_id], "")
            if page_id in revisits
            else (page_id, "response", None, html or "")
        )
        for page_id, _, html in rows
    ]
    assert sorted(map(tuple, records_df.collect()), key=str) == sorted(
        expected, key=str
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_reads_third_party_archives_and_skips_temporary_files(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: a\r\n b\r\nContent-Length: 2"
    record = header + b"\r\n\r\nok\r\n\r\n"
    for name in ("other.warc.gz", ".part-00000.warc.gz.0f"):
        (tmp_path / name).write_bytes(gzip.compress(record))
    (tmp_path / "empty.warc.gz").touch()
    (row,) = read_archives(spark, str(tmp_path), split_bytes=16).collect()
    assert (row.record_type, row.headers["x-note"], row.payload) == (
        "warcinfo",
        "a b",
        b"ok",
    )

    (tmp_path / "solid.warc.gz").write_bytes(gzip.compress(record * 2))
    with pytest.raises(PythonException, match="solid.warc.gz is damaged"):
        read_archives(spark, str(tmp_path)).collect()


def test_archived_pages_on_sample_duplicate_and_empty_input(
    spark, sample_dir, empty_corpus, tmp_path
):
    duplicate_pages = [
        (n, "http://a.example/", html)
        for n, html in enumerate(["é", None, "é", "", "x"])
    ]
    table(spark, duplicate_pages, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    for data_dir in (sample_dir, str(tmp_path), empty_corpus):
        actual = queries.archived_pages(spark, data_dir).collect()
        assert sorted(actual) == run_sql("archived_pages", data_dir, "pages")
