"""Streaming jobs that incrementally update warehouse tables and return them once caught up.

No job uses a watermark: late and duplicate rows are legally significant, so late data is never
dropped. Results are independent of arrival order and micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch.operators import audit_views, corrections, crossings, entries, summaries
from earnwatch.operators.classification import classify
from earnwatch.plans.ledger_store import LedgerStore
from earnwatch.policy import DEFAULT_POLICY, Policy
from earnwatch.scale.ordering import get_last_per_key
from earnwatch.scale.snapshots import snapshot
from earnwatch.sources.changes import TableTransaction
from earnwatch.sources.folders import Folder
from earnwatch.sources.inputs import CORRECTIONS, CSV_LINES, LEDGER, PAYOUT_ENTRIES
from earnwatch.sources.warehouse import Table, open_warehouse
from earnwatch.streaming.headers import HeaderTracker
from earnwatch.streaming.runner import (
    CATCH_UP_TRIGGER,
    LARGE_STATE_SETTINGS,
    TriggerConfig,
    run_batches,
    run_stream,
)
from earnwatch.streaming.tables import PartitionedStateTable


def stream_ledger_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Stream CSV lines into the ledger table, recording each row's source file and line."""
    warehouse = open_warehouse(spark, warehouse_dir)
    store = LedgerStore(warehouse)
    header_tracker = HeaderTracker(warehouse)

    def process_batch(
        batch_df: DataFrame, batch_id: int, txn: TableTransaction
    ) -> None:
        store.append_lines(header_tracker.admit(batch_df, batch_id, txn), txn)

    stream_df = CSV_LINES.stream(spark, data_dir, pace.files_per_batch)
    run_batches(stream_df, process_batch, store.folder, "ledger_load", pace)
    return store.read_traced()


def stream_audit_routing(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Classify incoming ledger rows and append each to every matching case list."""
    warehouse = open_warehouse(spark, warehouse_dir)
    stream_df = LEDGER.stream(spark, data_dir, pace.files_per_batch)
    cases = audit_views.route_to_case_lists(classify(stream_df, policy))
    table = Table(warehouse / "case_lists", cases.schema, ["case_list"])
    writer = cases.writeStream.format("parquet").partitionBy("case_list")
    run_stream(writer.option("path", table.folder.path), warehouse, "case_lists", pace)
    return table.read()


def stream_scenario_counts(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Aggregate head counts and net income by month and scenario from the ledger stream."""
    totals = summaries.aggregate_scenario_totals(
        LEDGER.stream(spark, data_dir, pace.files_per_batch), policy
    )
    return _run_summary_stream(
        totals, open_warehouse(spark, warehouse_dir), "scenario_totals", pace
    )


def stream_daily_withholding(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Aggregate daily payout and tax withholding totals from deduplicated entries."""
    stream_df = PAYOUT_ENTRIES.stream(spark, data_dir, pace.files_per_batch)
    totals = entries.aggregate_daily_withholding(stream_df, policy)
    warehouse = open_warehouse(spark, warehouse_dir)
    return _run_summary_stream(
        totals, warehouse, "daily_withholding", pace, LARGE_STATE_SETTINGS
    )


def stream_corrections_upsert(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert the latest status of each corrected earner-month from the corrections stream.

    A delete removes the row from the output table but leaves a tombstone in the stream's state, so
    an older correction cannot reinsert that earner-month.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    stream_df = CORRECTIONS.stream(spark, data_dir, pace.files_per_batch)
    quarantine = Table(
        warehouse / "quarantine/streamed_corrections",
        corrections.get_invalid_corrections(stream_df).schema,
    )
    status_table = PartitionedStateTable(
        warehouse,
        "corrected_statuses",
        corrections.corrected_statuses(stream_df, policy).schema,
        publish=lambda state_df: state_df.filter(corrections.is_upsert()).drop(
            "change_type"
        ),
    )

    def process_batch(batch_df: DataFrame, _: int, txn: TableTransaction) -> None:
        def merge_statuses(state_df: DataFrame) -> DataFrame:
            combined_df = state_df.unionByName(
                corrections.corrected_statuses(batch_df, policy)
            )
            return get_last_per_key(
                combined_df, c.EARNER_MONTH_KEY, corrections.ISSUE_ORDER
            )

        invalid_df = corrections.get_invalid_corrections(batch_df)
        quarantine.append(
            invalid_df.join(quarantine.read(), "correction_id", "left_anti"), txn
        )
        status_table.update(
            corrections.get_valid_corrections(batch_df), merge_statuses, txn
        )

    run_batches(
        stream_df, process_batch, status_table.folder, "corrected_statuses", pace
    )
    return status_table.read()


def stream_threshold_crossings(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Track the payout at which each earner's month-to-date net income first reaches the threshold.

    A late entry can move or cancel a crossing, so entries are stored in a table partitioned by day
    and each batch recomputes the earner-days it affects. Keyed state would cause skew by sending
    an entire fleet to a single task.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    stream_df = PAYOUT_ENTRIES.stream(spark, data_dir, pace.files_per_batch)
    income_df = entries.get_income_entries(stream_df, policy)
    entries_table = Table(
        warehouse / "stream_state/income_entries", income_df.schema, [entries.DAY]
    )
    crossings_table = PartitionedStateTable(
        warehouse,
        "threshold_crossings",
        crossings.MONTH_STATE_SCHEMA,
        crossings.crossed,
    )

    def process_batch(batch_df: DataFrame, _: int, txn: TableTransaction) -> None:
        stored_entries = entries_table.read()
        day_col = F.col(entries.DAY)
        same_day_entries = stored_entries.filter(
            day_col.isin(crossings.collect_distinct_days(batch_df))
        )
        new_entries = snapshot(
            batch_df.distinct().join(same_day_entries, "entry_id", "left_anti")
        ).frame

        def get_entries_for_days(days: list[str]) -> DataFrame:
            return stored_entries.unionByName(new_entries).filter(day_col.isin(days))

        def update_state(state_df: DataFrame) -> DataFrame:
            return crossings.update_month_state(
                state_df, new_entries, get_entries_for_days, policy
            )

        entries_table.append(new_entries, txn)
        crossings_table.update(new_entries, update_state, txn)

    run_batches(
        income_df, process_batch, crossings_table.folder, "threshold_crossings", pace
    )
    return crossings_table.read()


def _run_summary_stream(
    totals: DataFrame,
    warehouse: Folder,
    name: str,
    pace: TriggerConfig,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite a table with the complete streaming aggregate after each micro-batch.

    The aggregate's size is bounded by the number of calendar periods.
    """
    table = Table(warehouse / name, totals.schema)
    writer = totals.writeStream.outputMode("complete")
    writer = writer.foreachBatch(
        lambda batch_df, _: table.replace(batch_df.repartition(1))
    )
    run_stream(writer, warehouse, name, pace, settings)
    return table.read()
