"""Jobs that train a model on the ledger and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earnwatch.models import anomalies, bunching, categories, outlook, segments
from earnwatch.policy import DEFAULT_POLICY, Policy
from earnwatch.sources.inputs import LEDGER


def next_month_status_model(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Predict each earner's probability of mandatory status in the audit month from history."""
    return outlook.next_month_status(LEDGER.read(spark, data_dir), policy)


def net_income_forecast(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Forecast each earner's net income in the audit month from history, for budgeting."""
    return outlook.net_income_forecast(LEDGER.read(spark, data_dir), policy)


def outlook_backtest(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Backtest status and income forecasts on the audit month to validate them for budgeting."""
    return outlook.backtest(LEDGER.read(spark, data_dir), policy)


def vehicle_category_model(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Predict the month's vehicle categories from amounts to impute missing and unknown values."""
    return categories.repair_categories(LEDGER.read(spark, data_dir), policy)


def earner_segments(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Cluster earners into five segments, so that a defense can be chosen for each."""
    return segments.cluster_earners(LEDGER.read(spark, data_dir), policy)


def earnings_anomaly_model(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank all statements for review by how anomalous their mix of income and tax is."""
    return anomalies.rank_anomalies(LEDGER.read(spark, data_dir), policy)


def threshold_bunching_estimate(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate how many earners bunch just below the threshold, with a confidence interval."""
    return bunching.estimate_bunching(LEDGER.read(spark, data_dir), policy)
