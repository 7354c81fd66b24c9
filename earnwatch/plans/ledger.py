"""Jobs that build and maintain the stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch.functions.money import total
from earnwatch.operators import entries, quality, validation
from earnwatch.plans.ledger_store import LedgerStore
from earnwatch.policy import DEFAULT_POLICY, Policy
from earnwatch.sources.inputs import (
    CORRECTIONS,
    CSV_LINES,
    LEDGER,
    PAYOUT_ENTRIES,
    conform_ledger,
)
from earnwatch.sources.monthly import MonthlyTable
from earnwatch.sources.warehouse import open_warehouse, save


def ledger_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger with its Parquet schema and conform it to the fourteen typed columns."""
    return conform_ledger(spark.read.parquet(LEDGER.path(data_dir)))


def ledger_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored ledger with the delivered CSV files, and return it."""
    store = LedgerStore(open_warehouse(spark, warehouse_dir))
    store.load(CSV_LINES.read(spark, data_dir))
    return store.read()


def ledger_load_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the delivered files without loading them; quarantine and return rejected lines."""
    validated_lines = validation.validate_lines(CSV_LINES.read(spark, data_dir))
    quarantine_folder = (
        open_warehouse(spark, warehouse_dir) / "quarantine/last_validation"
    )
    return save(quarantine_folder, validation.get_rejected_lines(validated_lines))


def ledger_append(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Idempotently append delivered files to the ledger, and return control totals per period."""
    store = _open_ledger_store(spark, data_dir, warehouse_dir)
    store.append(CSV_LINES.read(spark, data_dir))
    return (
        store.read_traced()
        .groupBy(c.PERIOD)
        .agg(
            F.count("*").alias("row_count"),
            F.count(c.LINE_NO).alias("appended_rows"),
            total(c.GROSS).alias("gross_total"),
            total(c.IVA).alias("iva_total"),
        )
    )


def ledger_period_reload(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Overwrite the audit month's partition with reissued data, and return the ledger."""
    store = _open_ledger_store(spark, data_dir, warehouse_dir)
    store.reload_month(CSV_LINES.read(spark, data_dir), policy.period)
    return store.read()


def ledger_corrections_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the latest correction per earner-month into the stored ledger; return the ledger."""
    store = LedgerStore(open_warehouse(spark, warehouse_dir))
    store.merge_corrections(
        CORRECTIONS.read(spark, data_dir), opening=LEDGER.read(spark, data_dir)
    )
    return store.read()


def ledger_deduplicate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the ledger to one row per statement, then store and return the result."""
    statements = quality.deduplicate(LEDGER.read(spark, data_dir))
    folder = open_warehouse(spark, warehouse_dir) / "deduplicated_ledger"
    table = MonthlyTable(folder, statements.schema)
    table.replace(statements)
    return table.read()


def ledger_from_entries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate payout entries into ledger rows and overwrite the matching month partitions."""
    warehouse = open_warehouse(spark, warehouse_dir)
    payout_entries = PAYOUT_ENTRIES.read(spark, data_dir)
    save(
        warehouse / "quarantine/payout_entries",
        entries.get_invalid_entries(payout_entries),
    )
    ledger = entries.build_ledger_from_entries(payout_entries)
    table = MonthlyTable(warehouse / "ledger_from_entries", ledger.schema)
    table.replace_months(ledger)
    return table.read()


def _open_ledger_store(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> LedgerStore:
    """Open the warehouse's ledger store, initializing it from the input ledger on first use."""
    store = LedgerStore(open_warehouse(spark, warehouse_dir))
    store.start_from(LEDGER.read(spark, data_dir))
    return store
