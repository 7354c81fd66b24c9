"""Edge-case texts and helpers for building small test DataFrames."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earnwatch.llm.queries import get_sql_definition

# Synthetic test data; some values are deliberately corrupted.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "two WORDS",
    "two WORDS",
    "  padded  on both\tsides \n",
    "ÉCOLE École e\u0301cole ΟΔΟΣ İstanbul straße ǅ \u212a",
    "no\u00a0break \u00a0 a\u2003 b\u3000 c\u0085 d\u1680 e\u2028 f\x1c g\x00 h",
    "漢字かな 🙂👩‍👩‍👧 \U0010ffff ١٢٣ ½",
    "it's we'LL don't 'quoted' a.b,c ..., x.'s 12,345.60",
    "a <|endoftext|> b<|startoftext|>c <|ENDOFTEXT|> <|endoftext",
    "line\nline\n\n \n \nline\r\nline\r\n#*$%&|<> line",
    "echo " * 50,
    "a" * 5001,
]

HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def generate_text(num_words: int, seed: int) -> str:
    """Generate text from random words with very few duplicates."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrd", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema))
    ).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns set to the literal ``theirs`` to test name collisions with an operator's columns."""
    return df.withColumns(dict.fromkeys(column_names, F.lit("theirs")))


def run_sql(job: str, data_dir: str, table_name: str) -> list[tuple]:
    """Run a job's SQL definition against one table in DuckDB and return the sorted rows."""
    with duckdb.connect() as conn:
        conn.register(table_name, pq.read_table(f"{data_dir}/{table_name}.parquet"))
        return sorted(conn.sql(get_sql_definition(job)).fetchall())
