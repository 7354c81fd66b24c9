"""Jobs that show the calculation for one classification rule at a time.

Each returns the month's rows with only the rule's input and output columns, so an auditor can
verify the rule manually. Spark prunes the columns that are not needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earnwatch import columns as c
from earnwatch.operators.classification import (
    classify,
    filter_audit_month,
    with_policy_parameters,
)
from earnwatch.policy import DEFAULT_POLICY, Policy
from earnwatch.sources.inputs import LEDGER


def period_filter(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Show the ledger rows for the audit month."""
    return filter_audit_month(LEDGER.read(spark, data_dir), policy)


def attach_parameters(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Show each row with the policy parameters that apply to it."""
    return with_policy_parameters(period_filter(spark, data_dir, policy), policy)


def cleanse_income(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Show gross income before and after deducting tips and cash adjustments."""
    return _select_classified_columns(
        spark, data_dir, policy, c.GROSS, c.TIPS, c.CASH, c.CLEANSED_INCOME
    )


def clean_sample_flag(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Show which rows have neither referral bonuses nor promotions."""
    return _select_classified_columns(
        spark, data_dir, policy, c.REFERRALS, c.PROMOTIONS, c.BONUS_FREE
    )


def referral_bases(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Show income excluding and including referral bonuses."""
    columns = (c.CLEANSED_INCOME, c.REFERRALS, c.INCOME, c.CONSERVATIVE_INCOME)
    return _select_classified_columns(spark, data_dir, policy, *columns)


def vehicle_multiplier(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Show the multiplier for each row's vehicle category."""
    return _select_classified_columns(spark, data_dir, policy, c.CATEGORY, c.MULTIPLIER)


def net_defense(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Show net income excluding referral bonuses."""
    return _select_classified_columns(
        spark, data_dir, policy, c.INCOME, c.MULTIPLIER, c.NET
    )


def net_conservative(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Show net income including referral bonuses."""
    columns = (c.CONSERVATIVE_INCOME, c.MULTIPLIER, c.CONSERVATIVE_NET)
    return _select_classified_columns(spark, data_dir, policy, *columns)


def net_presumptive(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Show net income derived from the flat presumed income."""
    return _select_classified_columns(
        spark, data_dir, policy, c.PRESUMED_INCOME, c.MULTIPLIER, c.PRESUMPTIVE_NET
    )


def status_defense(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Show the status from comparing defense net income with the threshold."""
    return _select_classified_columns(
        spark, data_dir, policy, c.NET, c.THRESHOLD, c.STATUS
    )


def status_conservative(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Show the status from comparing conservative net income with the threshold."""
    columns = (c.CONSERVATIVE_NET, c.THRESHOLD, c.CONSERVATIVE_STATUS)
    return _select_classified_columns(spark, data_dir, policy, *columns)


def status_presumptive(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Show the status from comparing presumptive net income with the threshold."""
    return _select_classified_columns(
        spark, data_dir, policy, c.PRESUMPTIVE_NET, c.THRESHOLD, c.PRESUMPTIVE_STATUS
    )


def iva_reference_base(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Show the income implied by the VAT withheld."""
    return _select_classified_columns(
        spark, data_dir, policy, c.IVA, c.IVA_RATE, c.IVA_BASE
    )


def iva_consistency(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Show whether the VAT withheld reconciles with defense net income."""
    return _select_classified_columns(
        spark, data_dir, policy, c.NET, c.IVA, c.IVA_RATE, c.TOLERANCE, c.IVA_CHECK
    )


def referral_flag(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Show which independent rows would be mandatory under the conservative position."""
    return _select_classified_columns(
        spark, data_dir, policy, c.STATUS, c.CONSERVATIVE_STATUS, c.REFERRAL_FLAG
    )


def presumptive_flag(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Show which independent rows would be mandatory under the presumptive position."""
    return _select_classified_columns(
        spark, data_dir, policy, c.STATUS, c.PRESUMPTIVE_STATUS, c.PRESUMPTIVE_FLAG
    )


def primary_scenario(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Show how the flags and the VAT check determine each row's scenario."""
    columns = (
        c.BONUS_FREE,
        c.IVA_CHECK,
        c.REFERRAL_FLAG,
        c.PRESUMPTIVE_FLAG,
        c.SCENARIO,
    )
    return _select_classified_columns(spark, data_dir, policy, *columns)


def _select_classified_columns(
    spark: SparkSession, data_dir: str, policy: Policy, *shown: str
) -> DataFrame:
    return classify(period_filter(spark, data_dir, policy), policy).select(
        c.EARNER, *shown
    )
