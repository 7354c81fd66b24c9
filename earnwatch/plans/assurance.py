"""Jobs for ledger data quality checks, tax withholding checks and audit sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earnwatch.operators import (
    cutoff,
    entries,
    previews,
    quality,
    sampling,
    validation,
    withholding,
)
from earnwatch.policy import DEFAULT_POLICY, Policy
from earnwatch.sources.inputs import CORRECTIONS, CSV_LINES, LEDGER, PAYOUT_ENTRIES


def iva_gap_exposure(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Sum under- and over-withheld VAT on rows with alerts."""
    return withholding.iva_gap_exposure(LEDGER.read(spark, data_dir), policy)


def iva_alert_causes(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Diagnose each of the month's VAT alerts by inferring the tax base used for withholding."""
    return withholding.iva_alert_causes(LEDGER.read(spark, data_dir), policy)


def repeat_alert_earners(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find earners with VAT alerts in three or more months, which suggests a systematic error."""
    return withholding.repeat_alert_earners(LEDGER.read(spark, data_dir), policy)


def withholding_rate_fit(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Fit effective VAT and income tax withholding rates to validate the assumed rate."""
    return withholding.withholding_rate_fit(LEDGER.read(spark, data_dir), policy)


def ledger_quality_profile(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the data quality issues per period that classification would silently accept."""
    return quality.profile_data_quality(LEDGER.read(spark, data_dir), policy)


def split_row_consolidation(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Consolidate statements per earner and month to find earners mandatory only in aggregate."""
    return quality.split_row_consolidation(LEDGER.read(spark, data_dir), policy)


def service_period_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find earners with overlapping service periods, which suggests double-counted income."""
    return quality.service_period_overlaps(LEDGER.read(spark, data_dir))


def ledger_entry_reconciliation(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Reconcile each earner's gross and VAT for the month with the underlying payout entries."""
    payout_entries = PAYOUT_ENTRIES.read(spark, data_dir)
    return entries.reconcile_with_ledger(
        payout_entries, LEDGER.read(spark, data_dir), policy
    )


def delivery_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accepted and rejected totals per delivered file, to reconcile with its sender."""
    return previews.delivery_control_totals(CSV_LINES.read(spark, data_dir))


def reissue_differences(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Preview the earners that loading the reissued month would add, remove or change."""
    reissue = validation.get_accepted_rows(
        validation.validate_lines(CSV_LINES.read(spark, data_dir))
    )
    return previews.reissue_differences(LEDGER.read(spark, data_dir), reissue, policy)


def restated_head_counts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each month's coverage before and after corrections to identify filings to amend."""
    ledger = LEDGER.read(spark, data_dir)
    return previews.restated_head_counts(
        ledger, CORRECTIONS.read(spark, data_dir), policy
    )


def audit_sample(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Draw a reproducible stratified sample of 25 clean earners per category and status."""
    return sampling.audit_sample(LEDGER.read(spark, data_dir), policy)


def monetary_unit_sample(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Sample earners for a withholding audit, weighted by VAT withheld."""
    return sampling.monetary_unit_sample(LEDGER.read(spark, data_dir), policy)


def income_cutoff_review(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find months whose status depends on attributing income by period, payout or days worked."""
    return cutoff.income_cutoff_review(LEDGER.read(spark, data_dir), policy)
