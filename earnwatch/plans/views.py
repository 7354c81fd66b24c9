"""Jobs that expose the month's results and audit views as DataFrames and SQL views."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnwatch.operators import audit_views, classification
from earnwatch.policy import DEFAULT_POLICY, Policy
from earnwatch.sources.inputs import LEDGER

# Analyst query: tax discrepancy cases in one category at or above a minimum net income, with each
# earner's ledger row count. Only earners with a case are counted. Salting spreads a fleet's cases,
# even identical ones, across tasks in the final join, and makes Spark compute the cases once.
ALERTS_WITH_HISTORY = """
WITH cases AS (
    SELECT earner_uuid, net_income_defense_position, iva_reference_base,
           spark_partition_id() AS salt
    FROM view_tax_discrepancy_cases
    WHERE vehicle_category = :category AND net_income_defense_position >= :minimum_net
),
salted_earners AS (SELECT DISTINCT earner_uuid, salt FROM cases),
history AS (
    SELECT earner_uuid, count(*) AS ledger_rows
    FROM earnings_core LEFT SEMI JOIN salted_earners USING (earner_uuid)
    GROUP BY earner_uuid
),
salted_history AS (SELECT * FROM salted_earners JOIN history USING (earner_uuid))
SELECT earner_uuid, net_income_defense_position, iva_reference_base,
       coalesce(ledger_rows, 0) AS ledger_rows
FROM cases LEFT JOIN salted_history USING (earner_uuid, salt)
"""
ALERTS_WITH_HISTORY_DEFAULTS = {"category": "B", "minimum_net": Decimal("5000.00")}


def final_results(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Classify the month under three positions, reconcile it with VAT and assign scenarios."""
    return classification.final_results(LEDGER.read(spark, data_dir), policy)


def view_iva_clean_sample(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List the month's rows that have no bonuses and pass the VAT reconciliation."""
    return audit_views.IVA_CLEAN_SAMPLE.of(final_results(spark, data_dir, policy))


def view_referral_defense_cases(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List the month's rows that are mandatory only if referral bonuses count as income."""
    return audit_views.REFERRAL_DEFENSE.of(final_results(spark, data_dir, policy))


def view_presumptive_risk_cases(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List the month's independent rows that a presumed income would make mandatory."""
    return audit_views.PRESUMPTIVE_RISK.of(final_results(spark, data_dir, policy))


def view_tax_discrepancy_cases(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List the month's rows that fail the VAT reconciliation."""
    return audit_views.TAX_DISCREPANCY.of(final_results(spark, data_dir, policy))


def register_views(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Register the ledger, results and audit views for SQL; return their row and column counts."""
    ledger_view, results_view, *_ = _publish(spark, data_dir, policy)

    def build_stats_struct(name: str, row_count: Column) -> Column:
        return F.struct(
            F.lit(name).alias("view_name"),
            row_count.alias("row_count"),
            F.lit(len(spark.table(name).columns)).alias("column_count"),
        )

    def aggregate_stats(name: str, *derived_view_stats: Column) -> DataFrame:
        return spark.table(name).agg(
            F.array(build_stats_struct(name, F.count("*")), *derived_view_stats).alias(
                "sizes"
            )
        )

    # The ledger count reads no columns, and all other counts share one pass over the month.
    audit_view_stats = (
        build_stats_struct(view.name, F.count_if(view.holds()))
        for view in audit_views.AUDIT_VIEWS
    )
    return (
        aggregate_stats(ledger_view)
        .union(aggregate_stats(results_view, *audit_view_stats))
        .select(F.inline("sizes"))
    )


def sql_over_views(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    sql: str = ALERTS_WITH_HISTORY,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Publish the views and run a SQL query against them, binding its ``:name`` parameters."""
    _publish(spark, data_dir, policy)
    defaults = ALERTS_WITH_HISTORY_DEFAULTS if sql == ALERTS_WITH_HISTORY else {}
    return spark.sql(sql, args={**defaults, **(parameters or {})})


def _publish(spark: SparkSession, data_dir: str, policy: Policy) -> list[str]:
    ledger = LEDGER.read(spark, data_dir)
    return audit_views.publish_views(
        ledger, classification.final_results(ledger, policy)
    )
