"""The end-to-end monthly audit pipeline, plus a standalone job for each report.

Reports read the ledger from the warehouse if it exists, and fall back to the input ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earnwatch.operators import reports
from earnwatch.operators.classification import final_results, filter_audit_month
from earnwatch.operators.reports import ALL_REPORTS, REPORTS, Audit, select_reports
from earnwatch.plans.audit_run import (
    CONTROL_TOTAL,
    report_stored_ledger,
    run_monthly_audit,
    load_stored_audit,
    write_reports,
)
from earnwatch.plans.ledger_store import LedgerStore
from earnwatch.policy import DEFAULT_POLICY, Policy
from earnwatch.scale.snapshots import checkpoint_ordered, snapshot, temporary_snapshots
from earnwatch.sources import exports
from earnwatch.sources.inputs import CORRECTIONS, CSV_LINES, LEDGER
from earnwatch.sources.warehouse import open_warehouse


def monthly_audit_run(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
    report: str = ALL_REPORTS,
) -> DataFrame:
    """Load the delivery, classify the month, publish the views and write the reports."""
    lines = CSV_LINES.read(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    return run_monthly_audit(lines, warehouse, policy, report).drop(CONTROL_TOTAL)


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
    report: str = ALL_REPORTS,
) -> DataFrame:
    """Apply deliveries and corrections to the stored ledger, then generate reports from it.

    Delivered rows for the audit month overwrite that month, and all other rows are appended.
    Corrections are merged last, so they take precedence over both. Returns the row count and
    control total of each report.
    """
    selected_reports = select_reports(report)
    warehouse = open_warehouse(spark, warehouse_dir)
    store = LedgerStore(warehouse)
    store.start_from(LEDGER.read(spark, data_dir))
    store.take_delivery(CSV_LINES.read(spark, data_dir), policy.period)
    store.merge_corrections(CORRECTIONS.read(spark, data_dir))
    return report_stored_ledger(warehouse, policy, selected_reports)


def report_bundle(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
    report: str = ALL_REPORTS,
) -> DataFrame:
    """Write the reports for an already loaded ledger and return their row counts."""
    selected_reports = select_reports(report)
    warehouse = open_warehouse(spark, warehouse_dir)
    if LedgerStore(warehouse).exists():
        return report_stored_ledger(warehouse, policy, selected_reports).drop(
            CONTROL_TOTAL
        )
    ledger = LEDGER.read(spark, data_dir)
    with temporary_snapshots():
        # Materialize the audit month once to avoid a full ledger scan for each report.
        month_rows = snapshot(filter_audit_month(ledger, policy)).frame
        audit = Audit(ledger, final_results(month_rows, policy), policy)
        return write_reports(audit, selected_reports, warehouse).drop(CONTROL_TOTAL)


def csv_export(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Export the month's full results as CSV and return the rows read back from the export."""
    results = _load_audit(spark, data_dir, policy, warehouse_dir).results
    folder = exports.get_export_folder(
        open_warehouse(spark, warehouse_dir), "final_results"
    )
    exports.write_csv(results, folder)
    return exports.read_csv(folder, results.schema)


def report_raw(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the full ledger, ordered by earner."""
    return reports.raw(_load_audit(spark, data_dir, DEFAULT_POLICY, warehouse_dir))


def report_cleansed(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Show the month's income before and after tips and cash adjustments, by earner."""
    return reports.cleansed(_load_audit(spark, data_dir, policy, warehouse_dir))


def report_vehicle(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Show the month's income before and after the vehicle multiplier, by earner."""
    return reports.vehicle(_load_audit(spark, data_dir, policy, warehouse_dir))


def classification_counts(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Count the month's mandatory and independent rows."""
    return reports.status_counts(_load_audit(spark, data_dir, policy, warehouse_dir))


def scenario_counts(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Count the month's rows per strategy scenario, ordered by descending count."""
    return reports.scenario_counts(_load_audit(spark, data_dir, policy, warehouse_dir))


def report_iva_clean(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Export and return the month's clean sample."""
    return _export_report(
        "iva", _load_audit(spark, data_dir, policy, warehouse_dir), warehouse_dir
    )


def report_referrals(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Export and return the month's referral cases."""
    return _export_report(
        "referrals", _load_audit(spark, data_dir, policy, warehouse_dir), warehouse_dir
    )


def report_presumptive(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Export and return the month's presumptive risk cases."""
    return _export_report(
        "presumptive",
        _load_audit(spark, data_dir, policy, warehouse_dir),
        warehouse_dir,
    )


def report_tax_alerts(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Export and return the month's VAT alerts."""
    return _export_report(
        "tax_alerts", _load_audit(spark, data_dir, policy, warehouse_dir), warehouse_dir
    )


def report_edge_cases(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Export and return the month's ten cases nearest the threshold."""
    return _export_report(
        "edge_cases", _load_audit(spark, data_dir, policy, warehouse_dir), warehouse_dir
    )


def _load_audit(
    spark: SparkSession, data_dir: str, policy: Policy, warehouse_dir: str | None
) -> Audit:
    if (
        warehouse_dir
        and LedgerStore(warehouse := open_warehouse(spark, warehouse_dir)).exists()
    ):
        return load_stored_audit(warehouse, policy)
    return Audit.of(LEDGER.read(spark, data_dir), policy)


def _export_report(name: str, audit: Audit, warehouse_dir: str | None) -> DataFrame:
    report = REPORTS[name]
    report_df = checkpoint_ordered(report.build(audit))
    warehouse = open_warehouse(report_df.sparkSession, warehouse_dir)
    exports.write_csv(
        report_df, exports.get_export_folder(warehouse, report.export_name)
    )
    return report_df
