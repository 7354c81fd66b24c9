"""Head counts and totals of the classified ledger. Each needs one scan and a small shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch import labels
from earnwatch.functions import rules
from earnwatch.functions.money import or_zero, total
from earnwatch.functions.periods import month_number
from earnwatch.operators.classification import (
    classify,
    filter_valid_periods,
    filter_audit_month,
    with_net_income,
)
from earnwatch.policy import Policy


def aggregate_scenario_totals(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Aggregate head count and net income per month and scenario. Supports streaming input."""
    return (
        classify(filter_valid_periods(ledger), policy)
        .groupBy(c.PERIOD, c.SCENARIO)
        .agg(
            F.count("*").alias(c.HEAD_COUNT),
            F.count_if(rules.is_mandatory()).alias("mandatory_rows"),
            total(c.NET).alias("net_total"),
        )
    )


def scenario_summaries(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Summarize the month by scenario and category, with ``ALL`` subtotals and a grand total."""
    count_exprs = {
        c.HEAD_COUNT: F.count("*"),
        "mandatory_rows": F.count_if(rules.is_mandatory()),
    }
    sum_columns = {"gross_total": c.GROSS, "net_total": c.NET, "iva_total": c.IVA}
    pre_aggregated = (
        classify(filter_audit_month(ledger, policy), policy)
        .groupBy(c.SCENARIO, rules.category_group(policy))
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            *(total(source).alias(name) for name, source in sum_columns.items()),
        )
    )
    # The cube expands each input row into four, so run it on pre-aggregated rows, not the ledger.
    return (
        pre_aggregated.cube(c.SCENARIO, c.GROUP)
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            *(total(n).alias(n) for n in sum_columns),
        )
        .fillna(labels.ALL, [c.SCENARIO, c.GROUP])
    )


def audit_view_overlap(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Count rows per month and combination of audit views, including rows in no view."""
    return (
        classify(filter_valid_periods(ledger), policy)
        .groupBy(
            c.PERIOD,
            rules.is_clean_case().alias("in_iva_clean"),
            rules.is_referral_case().alias("in_referral_defense"),
            rules.is_presumptive_case().alias("in_presumptive_risk"),
            rules.is_alert().alias("in_tax_discrepancy"),
        )
        .agg(F.count("*").alias(c.HEAD_COUNT))
    )


def monthly_status_trend(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Compute monthly counts and the month-over-month change in mandatory rows.

    The change is null if the previous calendar month has no rows.
    """
    monthly_counts = (
        classify(filter_valid_periods(ledger), policy)
        .groupBy(c.PERIOD)
        .agg(
            F.count("*").alias(c.HEAD_COUNT),
            F.count_if(rules.is_mandatory()).alias("mandatory_defense"),
            F.count_if(rules.is_mandatory(c.CONSERVATIVE_STATUS)).alias(
                "mandatory_conservative"
            ),
            F.count_if(rules.is_referral_case()).alias("referral_cases"),
            F.count_if(rules.is_alert()).alias("tax_alerts"),
        )
    )
    mandatory_count = F.col("mandatory_defense")
    # An unpartitioned window is safe here: the input has only one row per month.
    prev_month_window = Window.orderBy(month_number()).rangeBetween(-1, -1)
    return monthly_counts.withColumns(
        {
            "mandatory_share": mandatory_count / F.col(c.HEAD_COUNT),
            "mandatory_change": mandatory_count
            - F.max(mandatory_count).over(prev_month_window),
        }
    )


def exclusion_waterfall(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Compute the month's income and coverage per category after each successive exclusion."""
    stages = {
        "gross": F.col(c.GROSS),
        "tips": F.col(c.GROSS) - or_zero(c.TIPS),
        "cash": rules.cleansed_income(),
        "referrals": rules.defense_income(),
        "vehicle": F.col(c.NET),
    }
    covered = [income >= policy.threshold for income in stages.values()]
    prev_covered = [covered[0], *covered[:-1]]
    stage_metrics = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            total(stages[stage]).alias("income_total"),
            F.count_if(is_covered).alias("rows_reaching"),
            F.count_if(was_covered & ~is_covered).alias("rows_dropped"),
            F.count_if(is_covered & ~was_covered).alias("rows_lifted"),
        )
        for stage_no, (stage, was_covered, is_covered) in enumerate(
            zip(stages, prev_covered, covered), 1
        )
    ]
    return (
        with_net_income(filter_audit_month(ledger, policy), policy)
        .groupBy(rules.category_group(policy))
        .agg(F.array(*stage_metrics).alias("stages"))
        .select(c.GROUP, F.inline("stages"))
    )


def presumptive_overstatement(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Sum how much presumptive net over- and understates actual net, per month and category."""
    excess = F.col(c.PRESUMPTIVE_NET) - F.col(c.NET)
    return (
        classify(
            filter_valid_periods(ledger).filter(F.col(c.GROSS).isNotNull()), policy
        )
        .groupBy(c.PERIOD, rules.category_group(policy))
        .agg(
            F.count("*").alias(c.HEAD_COUNT),
            F.count_if(rules.is_presumptive_case()).alias("risk_rows"),
            total(c.NET).alias("net_total"),
            total(c.PRESUMPTIVE_NET).alias("presumptive_total"),
            total(F.when(excess > 0, excess)).alias("overstated_total"),
            total(F.when(excess < 0, -excess)).alias("understated_total"),
        )
    )
