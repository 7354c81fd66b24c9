"""CSV and JSON exports for consumers outside Spark. A failed export keeps the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from earnwatch.sources.changes import replacing
from earnwatch.sources.folders import Folder

# RFC 4180 quoting without whitespace trimming. Null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_export_folder(warehouse: Folder, name: str) -> Folder:
    """Return the warehouse folder for the named export."""
    return warehouse / f"exports/{name}"


def write_csv(rows: DataFrame, folder: Folder) -> None:
    """Write rows as CSV, overwriting the previous export.

    Every part file has a header, and an empty export contains only the header. Reading the part
    files in name order preserves the row order.
    """
    with replacing(folder) as staged_dir:
        rows.write.options(**_CSV_OPTIONS).csv(staged_dir.path)


def read_csv(folder: Folder, schema: StructType) -> DataFrame:
    """Read a CSV export, failing if its header or a value does not match the schema."""
    reader = folder.spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        folder.path,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue="\0",
    )


def write_json(rows: DataFrame, folder: Folder) -> None:
    """Write rows as JSON Lines with explicit nulls, overwriting the previous export."""
    with replacing(folder) as staged_dir:
        rows.write.json(staged_dir.path, ignoreNullFields=False)


def read_json(folder: Folder, schema: StructType) -> DataFrame:
    """Read a JSON export, failing if a record does not match the schema."""
    return folder.spark.read.json(folder.path, schema, mode="FAILFAST")
