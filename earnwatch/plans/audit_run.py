"""Monthly audit pipeline for raw CSV lines from any source."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from earnwatch.functions.money import TOTAL_TYPE, total
from earnwatch.operators.audit_views import publish_views
from earnwatch.operators.classification import final_results
from earnwatch.operators.reports import ALL_REPORTS, Audit, Report, select_reports
from earnwatch.plans.ledger_store import LedgerStore
from earnwatch.policy import Policy
from earnwatch.sources import exports
from earnwatch.sources.changes import replacing
from earnwatch.sources.folders import Folder

CONTROL_TOTAL = "control_total"

_MAX_CONCURRENT_REPORTS = 5


def run_monthly_audit(
    lines: DataFrame, warehouse: Folder, policy: Policy, report: str = ALL_REPORTS
) -> DataFrame:
    """Overwrite the stored ledger from ``lines``, publish views and write one or all reports."""
    reports = select_reports(report)
    LedgerStore(warehouse).load(lines)
    return report_stored_ledger(warehouse, policy, reports)


def report_stored_ledger(
    warehouse: Folder, policy: Policy, reports: Mapping[str, Report]
) -> DataFrame:
    """Publish views and write reports from the stored ledger without modifying it."""
    audit = load_stored_audit(warehouse, policy)
    publish_views(audit.ledger, audit.results)
    return write_reports(audit, reports, warehouse)


def load_stored_audit(warehouse: Folder, policy: Policy) -> Audit:
    """Build an audit from the stored ledger. Its results scan only the audit month's partition."""
    store = LedgerStore(warehouse)
    return Audit(
        store.read(), final_results(store.read_month(policy.period), policy), policy
    )


def write_reports(
    audit: Audit, reports: Mapping[str, Report], warehouse: Folder
) -> DataFrame:
    """Write reports, preserving row order, and return the row count and control total of each.

    Reports with an export name are written as CSV under ``exports``, the rest as Parquet under
    ``reports``. Writes run concurrently so that small reports do not leave the cluster idle.
    """
    spark = warehouse.spark

    def write_report(name: str, report: Report) -> dict:
        observation = Observation()
        metrics = F.count("*").alias("rows"), total(report.control).cast(
            "string"
        ).alias("total")
        df = report.build(audit).observe(observation, *metrics)
        if report.export_name:
            exports.write_csv(
                df, exports.get_export_folder(warehouse, report.export_name)
            )
        else:
            with replacing(warehouse / f"reports/{name}") as staging_folder:
                df.write.parquet(staging_folder.path)
        return observation.get

    with ThreadPoolExecutor(_MAX_CONCURRENT_REPORTS) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(write_report), name, report
            )
            for name, report in reports.items()
        }
    summary_structs = (
        F.struct(
            F.lit(name).alias("report"),
            F.lit(futures[name].result()["rows"]).cast("long").alias("row_count"),
            F.lit(futures[name].result()["total"])
            .cast(TOTAL_TYPE)
            .alias(CONTROL_TOTAL),
            F.lit(report.export_name).cast("string").alias("export_name"),
        )
        for name, report in reports.items()
    )
    return spark.range(1).select(F.inline(F.array(*summary_structs)))
