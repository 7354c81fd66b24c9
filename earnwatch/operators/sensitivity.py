"""Sensitivity analysis for changes in the threshold, the tolerance or an earner's income.

Sweeps avoid evaluating every row against every parameter value. They compute the range of values
that each row qualifies for once, then aggregate those ranges.
"""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch.functions import rules
from earnwatch.functions.money import (
    AMOUNT_TYPE,
    CENT,
    INCOME_TYPE,
    TOTAL_TYPE,
    amount_literal,
    floor_divide,
    rate_literal,
    total,
)
from earnwatch.operators.classification import (
    classify,
    filter_valid_periods,
    filter_audit_month,
    with_net_income,
)
from earnwatch.policy import Policy


def threshold_sweep(
    ledger: DataFrame,
    policy: Policy,
    min_threshold: Decimal = Decimal(5000),
    max_threshold: Decimal = Decimal(15000),
    step: Decimal = Decimal(10),
) -> DataFrame:
    """Compute the month's mandatory counts, referral cases and covered net at each threshold."""
    if step <= 0 or max_threshold < min_threshold:
        raise ValueError("a sweep needs a positive step and lowest <= highest")
    max_level = int((max_threshold - min_threshold) // step)

    def highest_level_reached(net: Column) -> Column:
        level = floor_divide(
            F.least(net, amount_literal(max_threshold)) - amount_literal(min_threshold),
            amount_literal(step),
        )
        return F.when(net >= min_threshold, level)

    pre_aggregated = (
        classify(filter_audit_month(ledger, policy), policy)
        .groupBy(
            highest_level_reached(F.col(c.NET)).alias("defense"),
            highest_level_reached(F.col(c.CONSERVATIVE_NET)).alias("conservative"),
        )
        .agg(F.count("*").alias("rows"), F.sum(c.NET).alias("net"))
    )
    defense = F.col("defense")
    conservative = F.col("conservative")
    common_level = F.when(defense <= conservative, defense).when(
        conservative < defense, conservative
    )
    upper_bounds = pre_aggregated.withColumn("both", common_level).unpivot(
        ["rows", "net"], ["defense", "conservative", "both"], "position", "level"
    )
    grid = ledger.sparkSession.range(max_level + 1).withColumnRenamed("id", "level")

    def value_for(position: str, column: str = "rows") -> Column:
        return F.when(F.col("position") == position, F.col(column)).otherwise(0)

    level_totals = (
        upper_bounds.filter(F.col("level").isNotNull())
        .unionByName(grid, allowMissingColumns=True)
        .groupBy("level")
        .agg(
            *(
                F.sum(value_for(name)).alias(name)
                for name in ("defense", "conservative", "both")
            ),
            total(value_for("defense", "net")).alias("net"),
        )
    )
    # An unpartitioned window is safe here: the input has only one row per threshold.
    cumulative_window = Window.orderBy(F.desc("level"))
    return level_totals.select(
        (amount_literal(min_threshold) + F.col("level").cast("int") * step)
        .cast(AMOUNT_TYPE)
        .alias(c.THRESHOLD),
        F.sum(defense).over(cumulative_window).alias("mandatory_defense"),
        F.sum(conservative).over(cumulative_window).alias("mandatory_conservative"),
        F.sum(conservative - F.col("both"))
        .over(cumulative_window)
        .alias("referral_cases"),
        F.sum("net")
        .over(cumulative_window)
        .cast(TOTAL_TYPE)
        .alias("covered_net_total"),
    )


def tolerance_sweep(
    ledger: DataFrame, policy: Policy, max_percent: int = 25
) -> DataFrame:
    """Count VAT alerts per month at each whole-percent tolerance from 0 to ``max_percent``."""
    net = F.col(c.NET)
    gap = rules.iva_discrepancy(net, rate_literal(policy.iva_rate))
    one_percent = net * (policy.iva_rate * CENT)
    # A row with a positive net alerts at tolerances below gap / one_percent, so the ceiling of
    # that ratio is the first whole percent with no alert.
    gap_percent_ceil = -floor_divide(-gap, one_percent)
    min_passing_percent = rules.first_match(
        [
            (F.lit(not policy.iva_rate), 0),
            ((net < 0) | (gap > one_percent * max_percent), max_percent + 1),
            (net > 0, gap_percent_ceil),
        ],
        otherwise=0,
    )
    pre_aggregated = (
        with_net_income(filter_valid_periods(ledger), policy)
        .filter(F.col(c.IVA).isNotNull())
        .groupBy(
            c.PERIOD, (gap == 0).alias("exact"), min_passing_percent.alias("quiet_from")
        )
        .agg(F.count("*").alias("rows"))
    )
    percent = F.col("tolerance_percent")
    is_alert = (percent < F.col("quiet_from")) & ~(F.col("exact") & (percent == 0))
    return (
        pre_aggregated.withColumn(
            "tolerance_percent", F.explode(F.sequence(F.lit(0), F.lit(max_percent)))
        )
        .groupBy(c.PERIOD, percent)
        .agg(
            F.sum("rows").alias("checked_rows"),
            F.sum(F.when(is_alert, F.col("rows")).otherwise(0)).alias("tax_alerts"),
        )
        .withColumn("alert_share", F.col("tax_alerts") / F.col("checked_rows"))
    )


def threshold_headroom(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Compute the smallest change in gross that would flip the status of each row in the month.

    The change is null if a zero multiplier makes the threshold unreachable.
    """
    min_mandatory_income = rules.first_match(
        (
            (
                F.col(c.CATEGORY) == category,
                _compute_min_mandatory_income(policy.threshold, multiplier),
            )
            for category, multiplier in policy.multipliers.items()
        ),
        otherwise=_compute_min_mandatory_income(
            policy.threshold, policy.default_multiplier
        ),
    )
    shortfall = min_mandatory_income - rules.defense_income()
    gross_change = F.when(shortfall > 0, shortfall).otherwise(shortfall - CENT)
    return with_net_income(filter_audit_month(ledger, policy), policy).select(
        c.EARNER,
        c.CATEGORY,
        c.GROSS,
        c.NET,
        rules.classify_status(F.col(c.NET), policy.threshold).alias(c.STATUS),
        gross_change.cast(INCOME_TYPE).alias("gross_change_to_flip"),
    )


def _compute_min_mandatory_income(
    threshold: Decimal, multiplier: Decimal
) -> Decimal | None:
    """Return the minimum income whose net meets the threshold, or None for a zero multiplier.

    Net income is rounded to the nearest cent first, so half a cent below the threshold qualifies.
    """
    if not multiplier:
        return None
    return (
        math.ceil(Fraction(threshold - CENT / 2) / Fraction(multiplier * CENT)) * CENT
    )
