"""Parse lines of delivered CSV files into typed ledger rows, or reject them with a reason.

Each file has its own header. Lines are joined to their header rather than grouped by file, so a
file of any size is parsed in parallel across all the partitions that hold its lines.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch.functions import csv_text
from earnwatch.functions.rules import first_match
from earnwatch.scale.joins import lookup
from earnwatch.scale.snapshots import Snapshot, snapshot

REASON = "reason"
BAD_HEADER = "BAD_HEADER"
MALFORMED_LINE = "MALFORMED_LINE"
BAD_AMOUNT = "BAD_AMOUNT"
BAD_DATE = "BAD_DATE"

LINE_KEYS = (c.FILE_NAME, c.LINE_NO)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_PARSERS = {
    **dict.fromkeys(c.STRING_COLUMNS, csv_text.parse_text),
    **dict.fromkeys(c.AMOUNT_COLUMNS, csv_text.parse_amount),
    **dict.fromkeys(c.DATE_COLUMNS, csv_text.parse_date),
}


def is_header() -> Column:
    """Return whether a line is the first in its file."""
    return F.col(c.LINE_NO) == 1


def parse_headers(lines: DataFrame) -> Snapshot:
    """Return each header's ``width`` (null if invalid) and column ``positions`` (-1 if absent)."""
    names = F.col("names")
    ledger_names = F.lit(list(c.LEDGER_COLUMNS))
    # The intersection drops both unknown and duplicate column names.
    valid_name_count = F.array_size(F.array_intersect(names, ledger_names))
    width = F.when(valid_name_count == F.array_size(names), valid_name_count)
    positions = F.transform(
        ledger_names, lambda n: (F.array_position(names, n) - 1).cast("int")
    )
    return snapshot(
        lines.filter(is_header())
        .withColumn("record", _record())
        .withColumn("names", csv_text.split_record(F.col("record")))
        .select(c.FILE_NAME, width.alias("width"), positions.alias("positions"))
    )


def validate_lines(
    lines: DataFrame,
    null_tokens: Collection[str] = csv_text.NULL_TOKENS,
    headers: Snapshot | None = None,
) -> DataFrame:
    """Parse lines into ledger columns and tag invalid lines with a rejection reason.

    Empty lines and valid headers are skipped. An entire file is rejected if its header is missing,
    is malformed or has duplicate or unknown column names. Columns absent from the header are null.

    Args:
        headers: The result of :func:`parse_headers` for these lines, if already computed.
    """
    headers = headers or parse_headers(lines)
    has_bad_header = F.col("width").isNull()
    fields = F.col("fields")
    ordered_fields = F.transform(
        "positions",
        lambda index: csv_text.replace_null_tokens(F.get(fields, index), null_tokens),
    )
    reason = first_match(
        [
            (has_bad_header, BAD_HEADER),
            (~F.col("found").eqNullSafe(F.col("width")), MALFORMED_LINE),
            (_has_parse_error(c.AMOUNT_COLUMNS), BAD_AMOUNT),
            (_has_parse_error(c.DATE_COLUMNS), BAD_DATE),
        ]
    )
    return (
        lookup(
            lines,
            headers.frame.filter(~has_bad_header),
            [c.FILE_NAME],
            "left",
            headers.size,
        )
        .filter(~_is_empty() & (has_bad_header | ~is_header()))
        .withColumn("record", _record())
        .withColumn("fields", csv_text.split_record(F.col("record")))
        .withColumns({"found": F.array_size(fields), "bound": ordered_fields})
        .withColumns(
            {name: parse(_get_field(name)) for name, parse in _PARSERS.items()}
        )
        .withColumn(REASON, _prevent_filter_pushdown(reason))
        .withColumn(c.LINE_TEXT, F.when(F.col(REASON).isNotNull(), F.col(c.LINE_TEXT)))
        .select(*LINE_KEYS, *c.LEDGER_COLUMNS, REASON, c.LINE_TEXT)
    )


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the ledger rows that passed validation, with their file name and line number."""
    return validated.filter(F.col(REASON).isNull()).select(
        *LINE_KEYS, *c.LEDGER_COLUMNS
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and rejection reason."""
    return validated.filter(F.col(REASON).isNotNull()).select(
        *LINE_KEYS, REASON, c.LINE_TEXT
    )


def reject_headerless_lines(lines: DataFrame) -> DataFrame:
    """Reject non-empty lines of known headerless files, as :func:`get_rejected_lines` would."""
    return lines.filter(~_is_empty()).select(
        *LINE_KEYS, F.lit(BAD_HEADER).alias(REASON), c.LINE_TEXT
    )


def _record() -> Column:
    """Strip one trailing carriage return from a line, and the byte-order mark from a header."""
    text = F.col(c.LINE_TEXT)
    bom_len = (is_header() & text.startswith(_BYTE_ORDER_MARK)).cast("int")
    trim_len = bom_len + text.endswith("\r").cast("int")
    return F.when(trim_len == 0, text).otherwise(
        text.substr(bom_len + 1, F.length(text) - trim_len)
    )


def _is_empty() -> Column:
    text = F.col(c.LINE_TEXT)
    is_bom_only = text.isin(_BYTE_ORDER_MARK, f"{_BYTE_ORDER_MARK}\r")
    return text.isin("", "\r") | (is_header() & is_bom_only)


def _get_field(name: str) -> Column:
    return F.get("bound", c.LEDGER_COLUMNS.index(name))


def _has_parse_error(names: Sequence[str]) -> Column:
    return reduce(
        or_, (F.isnull(name) & _get_field(name).isNotNull() for name in names)
    )


def _prevent_filter_pushdown(value: Column) -> Column:
    """Wrap a column to block predicate pushdown without changing its value.

    A pushed-down filter duplicates the parsing expressions for each value it references. The
    condition is always true, but Spark treats it as nondeterministic and won't push filters past it.
    """
    return F.when(F.spark_partition_id() >= 0, value)
