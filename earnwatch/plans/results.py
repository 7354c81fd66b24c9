"""Jobs that maintain the stored classification results and the correction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch.functions.periods import is_valid_period
from earnwatch.operators import corrections, policies
from earnwatch.operators.classification import (
    classify,
    final_results,
    with_policy_parameters,
)
from earnwatch.plans.ledger_store import quarantine_invalid_corrections
from earnwatch.policy import DEFAULT_POLICY, Policy
from earnwatch.scale.snapshots import snapshot, temporary_snapshots
from earnwatch.sources.inputs import CORRECTIONS, LEDGER, POLICIES
from earnwatch.sources.monthly import (
    MonthlyTable,
    in_months,
    laid_out_by_month,
    compute_month_checksums,
    collect_distinct_months,
)
from earnwatch.sources.warehouse import open_warehouse, save


def results_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill and return each month's results using the policy in effect for that month.

    A stored month is reclassified only if its rows or its policy have changed. One scan of the
    ledger finds the stale months and a second stages them by partition. Each month is committed
    separately, so an interrupted run keeps its progress. Months missing from the ledger are kept.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    ledger = LEDGER.read(spark, data_dir)
    ledger_checksums = compute_month_checksums(ledger.drop(*c.DATE_COLUMNS))
    months = spark.range(1).select(
        F.explode(F.lit(list(ledger_checksums)).cast("array<string>"))
    )
    monthly_policies = policies.build_policy_calendar(
        months.toDF(c.PERIOD), POLICIES.read(spark, data_dir)
    )
    calendar = snapshot(monthly_policies)
    versions = {
        m: f"{ledger_checksums[m]}.{policy_checksum}"
        for m, policy_checksum in compute_month_checksums(calendar.frame).items()
    }

    schema = policies.classify_by_calendar(ledger.limit(0), calendar).schema
    table = MonthlyTable(warehouse / "results_by_policy", schema)
    stale_months = table.stale_months(versions)
    months_without_policy = ledger_checksums.keys() - versions.keys()
    reason = F.when(is_valid_period(), "NO_POLICY").otherwise("INVALID_PERIOD")
    with laid_out_by_month(
        ledger.filter(in_months([*stale_months, *months_without_policy]))
    ) as staging_table:
        unclassified_rows = staging_table.read_months(months_without_policy).withColumn(
            "reason", reason
        )
        save(warehouse / "quarantine/unclassified_rows", unclassified_rows)
        for month in stale_months:
            month_rows = staging_table.read_months([month])
            table.replace_month(
                month, policies.classify_by_calendar(month_rows, calendar)
            )
            table.mark_version(month, versions[month])
    return table.read_months(versions)


def results_refresh(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored results with corrections, and return the status changes.

    Only months whose rows, latest corrections or policy have changed are rewritten. Months that
    are no longer in the ledger are cleared.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    ledger = LEDGER.read(spark, data_dir).drop(*c.DATE_COLUMNS)
    feed = CORRECTIONS.read(spark, data_dir)
    quarantine_invalid_corrections(warehouse, feed)
    latest_corrections = snapshot(corrections.get_latest_corrections(feed))
    table = MonthlyTable(warehouse / "results", final_results(ledger, policy).schema)
    versions = compute_month_checksums(
        with_policy_parameters(ledger, policy),
        with_policy_parameters(latest_corrections.frame, policy),
    )
    stale_months = table.stale_months(versions)
    if months_to_replace := [*stale_months, *(table.months() - versions.keys())]:
        is_stale = in_months(stale_months)
        corrected_rows = corrections.apply_corrections(
            ledger.filter(is_stale), latest_corrections
        ).filter(is_stale)
        table.replace_months(classify(corrected_rows, policy), months_to_replace)
        for month in stale_months:
            table.mark_version(month, versions[month])
    affected_month_rows = ledger.filter(
        in_months(collect_distinct_months(latest_corrections.frame))
    )
    return corrections.compute_status_changes(
        affected_month_rows, latest_corrections, policy
    )


def correction_history(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Merge corrections into the stored version history, and return it.

    Versions in the affected months are renumbered, so late-arriving corrections are ordered
    correctly among those already stored.
    """
    folder = open_warehouse(spark, warehouse_dir) / "correction_history"
    table = MonthlyTable(folder, corrections.HISTORY_SCHEMA)
    incoming_versions = corrections.extract_versions(
        CORRECTIONS.read(spark, data_dir), policy
    )

    def merge_versions(stored_versions: DataFrame) -> DataFrame:
        return corrections.build_version_history(
            incoming_versions.union(stored_versions.select(*incoming_versions.columns))
        )

    with temporary_snapshots():
        table.rewrite_months(collect_distinct_months(incoming_versions), merge_versions)
    return table.read()
