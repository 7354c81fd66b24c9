"""CSV ingestion tests using a character-level reference parser. All invalid lines are synthetic."""

from __future__ import annotations

import gzip
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch.operators import validation
from earnwatch.sources.deliveries import read_delivered_files, scan_csv_files
from earnwatch.sources.exports import write_csv
from earnwatch.sources.inputs import CSV_LINES, LEDGER, conform_ledger
from tests import awkward
from tests.support import to_multiset, make_delivery, frame, money, make_statement


def parse_csv_reference(record: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in record:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += "" if character == '"' else character
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "bare"
    return None if state == "quoted" else fields


def validate_line_reference(header: list[str], line: str) -> tuple | str:
    """Return a data line's parsed ledger values, or its rejection reason."""
    fields = parse_csv_reference(line.removesuffix("\r"))
    if fields is None or len(fields) != len(header):
        return validation.MALFORMED_LINE
    row = {
        n: f
        for n, f in zip(header, fields)
        if f not in ("", "NA", "N/A", "NaN", "NULL", "null")
    }
    for name in set(row) & set(c.AMOUNT_COLUMNS):
        if not re.fullmatch("-?[0-9]+([.][0-9]+)?", row[name]):
            return validation.BAD_AMOUNT
        row[name] = Decimal(row[name]).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(99)
        )
        if abs(row[name]) > awkward.MAX_AMOUNT:
            return validation.BAD_AMOUNT
    for name in set(row) & set(c.DATE_COLUMNS):
        matches = re.findall(r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\Z", row[name])
        try:
            row[name] = date(*map(int, matches[0]))
        except (IndexError, ValueError):
            return validation.BAD_DATE
    return tuple(row.get(name) for name in c.LEDGER_COLUMNS)


def get_validation_results(spark, lines: list[dict]) -> dict[int, tuple | str]:
    validated_rows = validation.validate_lines(frame(spark, CSV_LINES, lines)).collect()
    return {
        row[c.LINE_NO]: row.reason or tuple(row[n] for n in c.LEDGER_COLUMNS)
        for row in validated_rows
    }


def test_random_quoting_matches_reference_parser(spark):
    rng, header = Random(0), [c.CATEGORY, c.EARNER]
    tokens = ['"', '"', '""', ",", '","', "a", " ", "NA", "\r", "\N{LINE SEPARATOR}"]
    lines = ["".join(rng.choices(tokens, k=rng.randint(0, 7))) for _ in range(5000)]
    expected = {
        n: validate_line_reference(header, line)
        for n, line in enumerate(lines, 2)
        if line not in ("", "\r")
    }
    assert sum(isinstance(result, tuple) for result in expected.values()) > 200
    assert (
        get_validation_results(spark, make_delivery("f", ",".join(header), *lines))
        == expected
    )


def test_edge_case_values_match_reference_parser(spark):
    lines = [
        row
        for row in awkward.generate_rows(CSV_LINES, seed=1)
        if row[c.FILE_NAME] == "narrow.csv"
    ]
    expected = {
        row[c.LINE_NO]: validate_line_reference(
            [c.GROSS, c.PERIOD, c.PAYOUT_DATE], row[c.LINE_TEXT]
        )
        for row in lines
        if row[c.LINE_NO] > 1 and row[c.LINE_TEXT] not in ("", "\r")
    }
    assert get_validation_results(spark, lines) == expected


def test_very_long_lines_are_not_truncated(spark):
    long_id = '""x,' * 100_000
    many_fields = '"",' * 100_000
    results = get_validation_results(
        spark, make_delivery("f", c.EARNER, f'"{long_id}"', f'"{long_id}', many_fields)
    )
    assert results[2][0] == '"x,' * 100_000
    assert results[3] == results[4] == validation.MALFORMED_LINE


def test_line_numbers_are_consecutive_across_file_splits(spread, tmp_path):
    session = spread.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    lines = [f"line {number}\r" if number % 7 else "" for number in range(1, 2001)]
    (tmp_path / "later").mkdir()
    (tmp_path / "a.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "later" / "a.csv").write_bytes("\n".join(lines[:9]).encode() + b"\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress("\n".join(lines[:20]).encode()))

    rows = read_delivered_files(session, str(tmp_path)).collect()
    actual = {
        (row[0].removeprefix(f"file:{tmp_path}/"), row[1]): row[2] for row in rows
    }
    line_counts = {"a.csv": 2000, "later/a.csv": 9, "b.csv.gz": 20}
    assert len(rows) == len(actual)
    assert actual == {
        (f, n + 1): lines[n] for f, count in line_counts.items() for n in range(count)
    }


def test_scan_uses_per_file_headers_and_raises_or_quarantines_invalid_records(
    spark, tmp_path
):
    (input_dir := tmp_path / "inbox").mkdir()
    # Synthetic input with an unparseable amount and a misspelled header.
    csv_with_bom = (
        "\N{BYTE ORDER MARK}earner_uuid,tips_amount\r\na,1.005\r\nb,NA\r\nc,abc\r\n"
    )
    (input_dir / "one.csv").write_bytes(csv_with_bom.encode())
    (input_dir / "two.csv").write_text('tips_amount,earner_uuid\n"2", d \n3,"open\n')
    (input_dir / "three.csv").write_text("earner_uuid,tip\ne,3\n")
    with pytest.raises(ValueError, match="4 unreadable records.*BAD_AMOUNT.*one.csv:4"):
        scan_csv_files(spark, str(input_dir))

    rows = to_multiset(
        scan_csv_files(spark, str(input_dir), str(tmp_path)), c.EARNER, c.TIPS
    )
    assert rows == {("a", money("1.01")): 1, ("b", None): 1, (" d ", money(2)): 1}
    reasons = to_multiset(
        spark.read.parquet(str(tmp_path / "quarantine/last_scan")), validation.REASON
    )
    assert reasons == {("BAD_AMOUNT",): 1, ("MALFORMED_LINE",): 1, ("BAD_HEADER",): 2}


def test_quoted_newlines_are_preserved_across_file_splits(spread, warehouse):
    session = spread.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    ids = ["plain", "a\nb", "\n", 'a"\r\n\n"",b', "x\ny\n"] * 3
    df = frame(
        session, LEDGER, [make_statement(text, category=text, gross=1) for text in ids]
    )
    write_csv(df.coalesce(1), warehouse)
    assert to_multiset(scan_csv_files(session, warehouse.path)) == to_multiset(df)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conform_parses_null_tokens_and_rejects_invalid_values_in_any_ansi_mode(
    spark, ansi
):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)

    def conform_value(text: str):
        df = session.range(1).select(
            *(F.lit(text).alias(n) for n in (c.EARNER, c.TIPS))
        )
        return conform_ledger(df).select(c.EARNER, c.TIPS).first()

    assert conform_value("NA") == ("NA", None) and conform_value("1.005") == (
        "1.005",
        money("1.01"),
    )
    with pytest.raises(Exception, match="unreadable tips_amount: abc"):
        conform_value("abc")
