"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import itertools
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from earnwatch import columns as c
from earnwatch.catalog import get_sql_definition
from earnwatch.scale.joins import BROADCAST_SETTING
from earnwatch.sources import inputs
from earnwatch.sources.inputs import InputTable

TABLES = (
    inputs.LEDGER,
    inputs.CSV_LINES,
    inputs.CORRECTIONS,
    inputs.PAYOUT_ENTRIES,
    inputs.REFERRALS,
    inputs.ACCOUNT_LINKS,
    inputs.ACCOUNT_IDENTIFIERS,
    inputs.POLICIES,
)

_COLUMN_ALIASES = {
    "gross": c.GROSS,
    "service": c.SERVICE,
    "tips": c.TIPS,
    "referrals": c.REFERRALS,
    "promotions": c.PROMOTIONS,
    "cash": c.CASH,
    "iva": c.IVA,
    "isr": c.ISR,
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def create_scale_test_session(spark: SparkSession) -> SparkSession:
    """Create a session that runs large-scale code paths on small data, in a time zone far from UTC.

    Size-based broadcasting and partition coalescing are disabled, so joins are salted and
    ordered groups are actually split across partitions.
    """
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "America/Tijuana")
    return session


@contextmanager
def stopping_after(owner: type, method: str, calls: int = 1) -> Iterator[None]:
    """Inject a crash after ``method`` completes ``calls`` times and assert that the block raises."""
    original = getattr(owner, method)
    counter = itertools.count(1)

    def call_then_crash(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(counter) == calls:
            raise SimulatedCrash("stopped on purpose")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, method, call_then_crash)
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows read from files, based on Spark task metrics."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    stages = {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stages = (stage for stage in stages if tracker.getStageInfo(stage))
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in tracked_stages
    )


def list_data_files(folder: Path | str) -> set[Path]:
    """Recursively list the data files in a directory. Spark never reuses file names."""
    return set(Path(folder).rglob("part-*"))


def money(value: object) -> Decimal | None:
    """Convert a number or string to a Decimal rounded to two places, preserving None."""
    return None if value is None else round(Decimal(str(value)), 2)


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_statement(earner="e", period="2026-03", category="X", **values) -> dict:
    """Build a ledger row. Amounts use short column aliases, and omitted columns are null."""
    row = {c.EARNER: earner, c.PERIOD: period, c.CATEGORY: category}
    for name, value in values.items():
        row[_COLUMN_ALIASES.get(name, name)] = (
            money(value) if name in _COLUMN_ALIASES else value
        )
    return row


def make_correction(
    correction_id: int, issued: str, change: str = "UPSERT", **values
) -> dict:
    """Build a correction feed row."""
    timestamps = {
        "issued_at": utc_timestamp(issued),
        "received_at": utc_timestamp(issued),
    }
    return {
        "correction_id": correction_id,
        "change_type": change,
        **timestamps,
        **make_statement(**values),
    }


def make_payout(
    entry_id: int, day: int, amount, earner="e", iva=None, posted: int = 0
) -> dict:
    """Build a service payout earned on ``day`` of March 2026. ``posted`` defaults to the same day."""
    earned_at, posted_at = (
        utc_timestamp(f"2026-03-{d:02d}") for d in (day, posted or day)
    )
    row = {
        "entry_id": entry_id,
        c.EARNER: earner,
        "earned_at": earned_at,
        "posted_at": posted_at,
    }
    return {**row, "entry_type": "SERVICE", "amount": money(amount), c.IVA: money(iva)}


def make_delivery(file_name: str, *lines: str) -> list[dict]:
    """Build one row per line of a delivered file, numbered from 1."""
    return [
        {c.FILE_NAME: file_name, c.LINE_NO: line_no, c.LINE_TEXT: line}
        for line_no, line in enumerate(lines, 1)
    ]


def frame(spark: SparkSession, table: InputTable, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from rows using an input table's schema."""
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def append_input_file(
    data_dir: Path, table: InputTable, rows: Iterable[Mapping]
) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        _to_arrow_table(table, rows), table_dir / f"part-{part_number:03d}.parquet"
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) into a multiset of row tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(table.path(data_dir))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_definition(result_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that column names, types and rows match a SQL definition, ignoring row order."""
    expected = run_sql(get_sql_definition(name), str(data_dir))
    actual = result_df.toArrow()
    assert _schema_signature(actual) == _schema_signature(expected)
    float_cols = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]

    def split_float_columns(table: pa.Table) -> list[tuple[str, list]]:
        exact_rows = table.drop_columns(float_cols).to_pylist()
        float_rows = (
            table.select(float_cols).to_pylist()
            if float_cols
            else [{}] * len(exact_rows)
        )
        pairs = (
            (repr(list(a.values())), list(b.values()))
            for a, b in zip(exact_rows, float_rows)
        )
        return sorted(pairs, key=lambda pair: pair[0])

    expected_pairs = split_float_columns(expected)
    actual_pairs = split_float_columns(actual.cast(expected.schema))
    expected_rows, actual_rows = (
        Counter(row for row, _ in rows) for rows in (expected_pairs, actual_pairs)
    )
    missing = list(expected_rows - actual_rows)
    extra = list(actual_rows - expected_rows)
    assert not missing and not extra, f"missing {missing[:3]}, unexpected {extra[:3]}"
    for (row, expected_floats), (_, actual_floats) in zip(expected_pairs, actual_pairs):
        expected_approx = [
            x if x is None else pytest.approx(x, rel=1e-9, abs=1e-12)
            for x in expected_floats
        ]
        assert actual_floats == expected_approx, row


def _to_arrow_table(table: InputTable, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{normalize_type(data_type.value_type)}>"
        return str(data_type).replace(" not null", "")

    return [(field.name, normalize_type(field.type)) for field in table.schema]
