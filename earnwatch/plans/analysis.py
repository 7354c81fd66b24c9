"""Jobs for classification summaries and sensitivity analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earnwatch.operators import distribution, policies, sensitivity, sketches, summaries
from earnwatch.policy import DEFAULT_POLICY, Policy
from earnwatch.sources.inputs import LEDGER, POLICIES


def scenario_summaries(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize the month by scenario and vehicle category, with subtotals and a grand total."""
    return summaries.scenario_summaries(LEDGER.read(spark, data_dir), policy)


def audit_view_overlap(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the monthly overlap between the four audit views, to avoid reviewing a case twice."""
    return summaries.audit_view_overlap(LEDGER.read(spark, data_dir), policy)


def monthly_status_trend(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Track mandatory rows, referral cases and VAT alerts month over month."""
    return summaries.monthly_status_trend(LEDGER.read(spark, data_dir), policy)


def exclusion_waterfall(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Show how much income and how many rows each exclusion removes from coverage."""
    return summaries.exclusion_waterfall(LEDGER.read(spark, data_dir), policy)


def presumptive_overstatement(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Measure how much flat-rate presumptive income would misstate actual net income."""
    return summaries.presumptive_overstatement(LEDGER.read(spark, data_dir), policy)


def policy_what_if(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare the month's counts under each enacted or proposed policy with the given baseline."""
    ledger = LEDGER.read(spark, data_dir)
    return policies.policy_what_if(ledger, POLICIES.read(spark, data_dir), policy)


def threshold_sweep(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the month's coverage at thresholds from 5,000 to 15,000 pesos."""
    return sensitivity.threshold_sweep(LEDGER.read(spark, data_dir), policy)


def tolerance_sweep(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the alerts that would need review at VAT tolerances from 0 to 25 percent."""
    return sensitivity.tolerance_sweep(LEDGER.read(spark, data_dir), policy)


def threshold_headroom(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the smallest change in gross that would flip the status of each row in the month."""
    return sensitivity.threshold_headroom(LEDGER.read(spark, data_dir), policy)


def threshold_histogram(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build a net income histogram with bins aligned to the threshold to show bunching below it."""
    return distribution.threshold_histogram(LEDGER.read(spark, data_dir), policy)


def edge_cases_by_group(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List the ten cases nearest the threshold on each side, per month and category."""
    return distribution.edge_cases_by_group(LEDGER.read(spark, data_dir), policy)


def net_income_percentiles(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute exact net income percentiles and the percentile rank of the threshold."""
    return distribution.net_income_percentiles(LEDGER.read(spark, data_dir), policy)


def approx_net_quantiles(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate percentiles 1 to 99 of defense and conservative net income in one scan."""
    return sketches.estimate_net_quantiles(LEDGER.read(spark, data_dir), policy)


def approx_distinct_earners(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate monthly, rolling three-month and cumulative distinct earners per status."""
    return sketches.estimate_distinct_earners(LEDGER.read(spark, data_dir), policy)


def approx_frequent_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find earner IDs, such as fleet accounts, that make up more than 0.2% of ledger rows."""
    return sketches.find_frequent_earners(LEDGER.read(spark, data_dir))
