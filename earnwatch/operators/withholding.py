"""VAT alert analysis: exposure, root causes and effective withholding rates."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch.functions import rules
from earnwatch.functions.money import rate_literal, round_to_cents, total
from earnwatch.functions.periods import month_number, period_label
from earnwatch.operators.classification import (
    filter_non_null_earners,
    classify,
    filter_valid_periods,
    filter_audit_month,
    with_net_income,
)
from earnwatch.policy import Policy


def iva_gap_exposure(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Sum under- and over-withheld VAT on rows with alerts, per month and category."""
    eligible_rows = filter_valid_periods(ledger).filter(
        F.col(c.GROSS).isNotNull() & F.col(c.IVA).isNotNull()
    )
    expected_iva = round_to_cents(F.col(c.NET) * F.col(c.IVA_RATE))
    shortfall = F.col("shortfall")
    return (
        classify(eligible_rows, policy)
        .withColumn("shortfall", F.when(rules.is_alert(), expected_iva - F.col(c.IVA)))
        .groupBy(c.PERIOD, rules.category_group(policy))
        .agg(
            F.count("*").alias("checked_rows"),
            F.count(shortfall).alias("tax_alerts"),
            total(F.when(shortfall > 0, shortfall)).alias("under_withheld"),
            total(F.when(shortfall < 0, -shortfall)).alias("over_withheld"),
        )
    )


def iva_alert_causes(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Label each of the month's alerts with the first withholding error that would explain it."""
    income = F.col(c.INCOME)
    multiplier = F.col(c.MULTIPLIER)

    def matches_iva(tax_base: Column) -> Column:
        return ~rules.has_iva_discrepancy(
            tax_base, F.col(c.IVA_RATE), F.col(c.TOLERANCE)
        )

    matches_any_category = reduce(
        or_,
        (
            matches_iva(round_to_cents(income * rate_literal(rate)))
            for rate in policy.multipliers.values()
        ),
    )
    cause = rules.first_match(
        [
            (F.col(c.NET) < 0, "NEGATIVE_NET"),
            (F.col(c.IVA) == 0, "NOTHING_WITHHELD"),
            (matches_iva(F.col(c.CONSERVATIVE_NET)), "REFERRALS_TAXED"),
            (matches_iva(round_to_cents(F.col(c.GROSS) * multiplier)), "GROSS_TAXED"),
            (matches_iva(income), "NO_VEHICLE_EXCLUSION"),
            (matches_any_category, "OTHER_CATEGORY"),
        ],
        otherwise="UNEXPLAINED",
    )
    alerts = classify(filter_audit_month(ledger, policy), policy).filter(
        rules.is_alert()
    )
    return alerts.select(c.EARNER, c.CATEGORY, c.NET, c.IVA, cause.alias("cause"))


def repeat_alert_earners(
    ledger: DataFrame, policy: Policy, min_months: int = 3
) -> DataFrame:
    """Find earners with alerts in at least ``min_months`` months, and their longest streak."""
    month = F.col(c.MONTH_NO)
    has_alert = F.col("alerted")
    earner_months = (
        classify(filter_non_null_earners(filter_valid_periods(ledger)), policy)
        .groupBy(c.EARNER, month_number().alias(c.MONTH_NO))
        .agg(F.bool_or(rules.is_alert()).alias("alerted"))
    )
    # Gaps and islands: over consecutive alert months, the month number and the running alert
    # count increase together, so their difference identifies the run.
    running_alert_count = F.count_if(has_alert).over(
        Window.partitionBy(c.EARNER).orderBy(month)
    )
    runs = (
        earner_months.withColumn("run", F.when(has_alert, month - running_alert_count))
        .groupBy(c.EARNER, "run")
        .agg(
            F.count("*").alias("months"),
            F.count_if(has_alert).alias("alerts"),
            F.min(F.when(has_alert, month)).alias("first"),
            F.max(F.when(has_alert, month)).alias("last"),
        )
    )
    return (
        runs.groupBy(c.EARNER)
        .agg(
            F.sum("months").cast("int").alias("active_months"),
            F.sum("alerts").cast("int").alias("alert_months"),
            period_label(F.min("first")).alias("first_alert"),
            period_label(F.max("last")).alias("last_alert"),
            F.max("alerts").cast("int").alias("longest_run"),
        )
        .filter(F.col("alert_months") >= min_months)
    )


def withholding_rate_fit(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Fit each tax's rate on net income by least squares with no intercept, and report R-squared."""

    def aggregate_moments(tax_name: str, tax_column: str) -> Column:
        tax = F.col(tax_column).cast("double")
        net = F.when(tax.isNotNull(), F.col(c.NET).cast("double"))
        return F.struct(
            F.lit(tax_name).alias("tax"),
            F.count(tax).alias("fitted_rows"),
            F.sum(net * tax).alias("net_tax"),
            F.sum(net * net).alias("net_net"),
            F.sum(tax * tax).alias("tax_tax"),
        )

    return (
        with_net_income(filter_valid_periods(ledger), policy)
        .groupBy(c.PERIOD, rules.category_group(policy))
        .agg(
            F.array(
                aggregate_moments("IVA", c.IVA), aggregate_moments("ISR", c.ISR)
            ).alias("taxes")
        )
        .select(c.PERIOD, c.GROUP, F.inline("taxes"))
        .filter(F.col("fitted_rows") > 0)
        .select(
            c.PERIOD,
            c.GROUP,
            "tax",
            "fitted_rows",
            F.try_divide("net_tax", "net_net").alias("rate"),
            F.try_divide(
                F.pow("net_tax", 2), F.col("net_net") * F.col("tax_tax")
            ).alias("r_squared"),
        )
    )
