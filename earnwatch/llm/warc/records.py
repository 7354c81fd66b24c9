"""Parsing and serialization of WARC records (ISO 28500), each in its own gzip member."""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem

GZIP_MAGIC = b"\x1f\x8b\x08"
SUFFIX = ".warc.gz"

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_WARC_MAGIC = b"WARC/"
_READ_BYTES = 16 * 1024


class InvalidRecordError(ValueError):
    """Raised when no valid WARC record starts at the given offset."""


class Record(NamedTuple):
    """A WARC record's headers (keyed by lowercase name), content block and end offset."""

    headers: dict[str, str]
    block: bytes
    end: int


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="%/:@"))


def serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP start line and headers, terminated by a blank line."""
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its headers (keyed by lowercase name) and body.

    Folded lines are unfolded, and the values of repeated headers are joined with commas.
    """
    raw_headers, *body = re.split(rb"\n\r?\n", message, maxsplit=1)
    headers: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\n"
    )[1:]:
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers, b"".join(body)


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a WARC record and compress it as a single gzip member."""
    record = (
        serialize_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
    return compressor.compress(record) + compressor.flush()


def read_record(stream: BinaryIO, offset: int) -> Record:
    """Read the record whose gzip member starts at ``offset``.

    Raises:
        InvalidRecordError: If the member is corrupt or does not contain exactly one complete record.
    """
    stream.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    content = bytearray()
    while not decompressor.eof:
        if not (compressed := stream.read(_READ_BYTES)):
            raise InvalidRecordError(f"the member at byte {offset} is cut short")
        try:
            content += decompressor.decompress(compressed)
        except zlib.error as error:
            raise InvalidRecordError(
                f"no sound gzip member begins at byte {offset}"
            ) from error
        if not _WARC_MAGIC.startswith(content[: len(_WARC_MAGIC)]):
            raise InvalidRecordError(
                f"the member at byte {offset} is not a WARC record"
            )
    headers, body = parse_message(bytes(content))
    block = body.removesuffix(_BLANK_LINE)
    length = headers.get("content-length", "")
    if (
        "warc-type" not in headers
        or not length.isdecimal()
        or int(length) != len(block)
    ):
        raise InvalidRecordError(
            f"the member at byte {offset} does not hold exactly one record"
        )
    return Record(headers, block, stream.tell() - len(decompressor.unused_data))
