"""Strict parsing of RFC 4180 CSV records and their field values.

Spark's CSV reader repairs malformed quoting and its casts accept padding and exponents. An audit
must quarantine such lines instead, so the accepted formats are defined explicitly here.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from earnwatch.functions.money import AMOUNT_TYPE

# Field values treated as null by default, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r'[^",]*+'
_RECORD_PATTERN = rf'\A(?:(?:"{_QUOTED_PATTERN}"|{_UNQUOTED_PATTERN}),)++\z'
_FIELD_CONTENT_PATTERN = rf'"?+((?<="){_QUOTED_PATTERN}|{_UNQUOTED_PATTERN})"?,'
_AMOUNT_PATTERN = r"\A-?[0-9]++(?:[.][0-9]++)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_record(record: Column) -> Column:
    """Split a record into fields and strip enclosing quotes; null if the quoting is malformed."""
    terminated = F.concat(record, F.lit(","))
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        terminated.rlike(_RECORD_PATTERN),
        F.regexp_extract_all(terminated, F.lit(_FIELD_CONTENT_PATTERN), 1),
    )


def replace_null_tokens(field: Column, null_tokens: Collection[str]) -> Column:
    """Replace any value in ``null_tokens`` with null."""
    return F.when(~field.isin(list(null_tokens)), field)


def parse_text(field: Column) -> Column:
    """Parse a text field, unescaping doubled quotes."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def parse_amount(field: Column) -> Column:
    """Parse a plain decimal number to the nearest cent; null on invalid input or overflow."""
    return F.when(field.rlike(_AMOUNT_PATTERN), field.try_cast(AMOUNT_TYPE))


def parse_date(field: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date; null if it is malformed or not a valid calendar date."""
    return F.when(field.rlike(_DATE_PATTERN), field.try_cast("date"))
