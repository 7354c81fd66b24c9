"""The input tables, each a Parquet file or folder named ``<table>.parquet`` in a data folder."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from earnwatch import columns as c
from earnwatch.functions.csv_text import NULL_TOKENS
from earnwatch.functions.money import AMOUNT_TYPE, RATE_TYPE
from earnwatch.sources.folders import Folder


@dataclass(frozen=True)
class InputTable:
    """An input table with an explicit schema, so reads skip schema inference."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a streaming DataFrame that picks up files as they arrive."""
        if not Folder(spark, self.path(data_dir)).exists():
            raise FileNotFoundError(self.path(data_dir))
        # The default maxFileAge would skip files more than a week older than the newest one.
        reader = spark.readStream.schema(self.schema).option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a folder unless the path is a glob pattern.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


def make_fields(data_type: DataType, *names: str) -> list[StructField]:
    """Build nullable schema fields of the same data type."""
    return [StructField(name, data_type) for name in names]


_LEDGER_FIELDS = (
    make_fields(StringType(), *c.STRING_COLUMNS)
    + make_fields(AMOUNT_TYPE, *c.AMOUNT_COLUMNS)
    + make_fields(DateType(), *c.DATE_COLUMNS)
)

LEDGER = InputTable("earnings_core", StructType(_LEDGER_FIELDS))

CSV_LINES = InputTable(
    "earnings_csv_lines",
    StructType(
        make_fields(StringType(), c.FILE_NAME)
        + make_fields(LongType(), c.LINE_NO)
        + make_fields(StringType(), c.LINE_TEXT)
    ),
)

CORRECTIONS = InputTable(
    "earnings_corrections",
    StructType(
        make_fields(LongType(), "correction_id")
        + make_fields(StringType(), "change_type")
        + make_fields(TimestampType(), "issued_at", "received_at")
        + _LEDGER_FIELDS
        + make_fields(StringType(), "note")
    ),
)

PAYOUT_ENTRIES = InputTable(
    "payout_entries",
    StructType(
        make_fields(LongType(), "entry_id")
        + make_fields(StringType(), c.EARNER, c.CATEGORY, "entry_type")
        + make_fields(AMOUNT_TYPE, "amount", c.IVA, c.ISR)
        + make_fields(TimestampType(), "earned_at", "posted_at")
    ),
)

REFERRALS = InputTable(
    "earner_referrals",
    StructType(
        make_fields(LongType(), "referral_id")
        + make_fields(StringType(), "referrer_uuid", "referred_uuid")
        + make_fields(TimestampType(), "referred_at")
        + make_fields(StringType(), "bonus_period")
        + make_fields(AMOUNT_TYPE, "bonus_amount")
    ),
)

ACCOUNT_LINKS = InputTable(
    "account_links",
    StructType(make_fields(StringType(), c.EARNER, "linked_uuid", "link_reason")),
)

ACCOUNT_IDENTIFIERS = InputTable(
    "account_identifiers",
    StructType(
        make_fields(LongType(), "record_id")
        + make_fields(StringType(), c.EARNER, "identifier_type", "identifier_value")
    ),
)

POLICIES = InputTable(
    "policy_parameters",
    StructType(
        make_fields(LongType(), "policy_id")
        + make_fields(StringType(), "policy_name", "effective_period")
        + make_fields(AMOUNT_TYPE, c.THRESHOLD)
        + make_fields(
            RATE_TYPE,
            "category_a_multiplier",
            "category_b_multiplier",
            "category_c_multiplier",
        )
        + make_fields(
            RATE_TYPE,
            "default_multiplier",
            c.TOLERANCE,
            c.IVA_RATE,
            "presumptive_multiple",
        )
    ),
)


def conform_ledger(
    rows: DataFrame, null_tokens: Collection[str] = NULL_TOKENS
) -> DataFrame:
    """Conform a DataFrame to the 14-column ledger schema, matching columns by exact name.

    Missing columns become null. Unknown or duplicate columns raise an error, because silently
    dropping them could hide a misspelled deduction. When a column needs a cast, null tokens become
    null and any other unparseable value fails the job, regardless of ANSI mode.
    """
    input_cols = rows.columns
    invalid_cols = sorted(
        {
            name
            for name in input_cols
            if name not in c.LEDGER_COLUMNS or input_cols.count(name) > 1
        }
    )
    if invalid_cols:
        raise ValueError(
            f"unknown or repeated ledger columns: {', '.join(invalid_cols)}"
        )

    def conform_column(field: StructField) -> Column:
        if field.name not in input_cols:
            return F.lit(None).cast(field.dataType)
        raw_value = F.col(field.name)
        if rows.schema[field.name].dataType == field.dataType:
            return raw_value
        text = raw_value.cast("string")
        cast_error = F.raise_error(F.concat(F.lit(f"unreadable {field.name}: "), text))
        cast_value = F.coalesce(raw_value.try_cast(field.dataType), cast_error)
        return F.when(raw_value.isNotNull() & ~text.isin(list(null_tokens)), cast_value)

    return rows.select(
        *(conform_column(field).alias(field.name) for field in LEDGER.schema)
    )
