"""Jobs that analyze earner history, referral networks and linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earnwatch.operators import history, networks
from earnwatch.policy import DEFAULT_POLICY, Policy
from earnwatch.sources import exports
from earnwatch.sources.inputs import (
    ACCOUNT_IDENTIFIERS,
    ACCOUNT_LINKS,
    LEDGER,
    REFERRALS,
)
from earnwatch.sources.warehouse import open_warehouse, save


def enrollment_movements(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List who must be enrolled in, or withdrawn from, full social security in each month."""
    return history.enrollment_movements(LEDGER.read(spark, data_dir), policy)


def status_transitions(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count month-over-month transitions between mandatory, independent and absent."""
    return history.status_transitions(LEDGER.read(spark, data_dir), policy)


def coverage_spells(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find each earner's spells (consecutive months) of mandatory coverage."""
    return history.coverage_spells(LEDGER.read(spark, data_dir), policy)


def rolling_net_status(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each month's status with the status based on a three-month rolling average."""
    return history.rolling_net_status(LEDGER.read(spark, data_dir), policy)


def vehicle_category_changes(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find vehicle category changes and flag those that alone changed the status."""
    return history.vehicle_category_changes(LEDGER.read(spark, data_dir), policy)


def cohort_first_mandatory(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Show how long each monthly cohort of new earners takes to first reach the threshold."""
    return history.cohort_first_mandatory(LEDGER.read(spark, data_dir), policy)


def income_spikes(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Detect each earner's monthly net income outliers and flag those that change the status."""
    return history.income_spikes(LEDGER.read(spark, data_dir), policy)


def annual_earner_statements(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write annual earner statements partitioned by tax year, overwriting previous output."""
    statements = history.build_annual_statements(LEDGER.read(spark, data_dir), policy)
    folder = open_warehouse(spark, warehouse_dir) / "annual_statements"
    return save(folder, statements, partition_by=["tax_year"])


def earner_case_files(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Export a JSON case file for each earner with a referral case or VAT alert this month."""
    case_files = history.build_case_files(LEDGER.read(spark, data_dir), policy)
    folder = exports.get_export_folder(
        open_warehouse(spark, warehouse_dir), "earner_case_files"
    )
    exports.write_json(case_files, folder)
    return exports.read_json(folder, case_files.schema)


def referral_bonus_support(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check whether the bonuses in each referral case are backed by recorded referrals."""
    ledger = LEDGER.read(spark, data_dir)
    return networks.referral_bonus_support(
        ledger, REFERRALS.read(spark, data_dir), policy
    )


def referral_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root recruiter of each earner's referral chain."""
    return networks.referral_chain_roots(REFERRALS.read(spark, data_dir))


def referral_downline_totals(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the size of each recruiter's full downline and its referral bonuses for the month."""
    ledger = LEDGER.read(spark, data_dir)
    return networks.referral_downline_totals(
        REFERRALS.read(spark, data_dir), ledger, policy
    )


def referral_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find earners in referral cycles, whose bonuses would not be defensible in an audit."""
    return networks.referral_rings(REFERRALS.read(spark, data_dir))


def linked_account_status(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Group accounts by holder and find who reaches the threshold only on combined income."""
    ledger = LEDGER.read(spark, data_dir)
    return networks.linked_account_status(
        ACCOUNT_LINKS.read(spark, data_dir), ledger, policy
    )


def own_account_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referral bonuses paid for recruiting another account of the same holder."""
    tables = (REFERRALS, ACCOUNT_LINKS, ACCOUNT_IDENTIFIERS)
    return networks.own_account_referrals(
        *(table.read(spark, data_dir) for table in tables)
    )


def referral_defense_review(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Reassess referral defenses, counting unrecorded, own-account and ring bonuses as income."""
    tables = (LEDGER, REFERRALS, ACCOUNT_LINKS, ACCOUNT_IDENTIFIERS)
    return networks.referral_defense_review(
        *(t.read(spark, data_dir) for t in tables), policy
    )
