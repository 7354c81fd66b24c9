"""Classify ledger rows against the social-security threshold and reconcile them with VAT.

All transformations are filters or projections, so they need no shuffle and support streaming.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch import labels
from earnwatch.functions import rules
from earnwatch.functions.money import (
    amount_literal,
    or_zero,
    rate_literal,
    round_to_cents,
)
from earnwatch.functions.periods import is_valid_period
from earnwatch.policy import DEFAULT_POLICY, Policy


class IncomePosition(NamedTuple):
    """The income, net and status column names for one interpretation of what counts as income."""

    income: str
    net: str
    status: str


DEFENSE = IncomePosition(c.INCOME, c.NET, c.STATUS)
CONSERVATIVE = IncomePosition(
    c.CONSERVATIVE_INCOME, c.CONSERVATIVE_NET, c.CONSERVATIVE_STATUS
)
PRESUMPTIVE = IncomePosition(c.PRESUMED_INCOME, c.PRESUMPTIVE_NET, c.PRESUMPTIVE_STATUS)
POSITIONS = (DEFENSE, CONSERVATIVE, PRESUMPTIVE)


def filter_audit_month(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Return rows whose period exactly matches the audit month."""
    return ledger.filter(F.col(c.PERIOD) == policy.period)


def filter_valid_periods(ledger: DataFrame) -> DataFrame:
    """Return rows whose period is a valid calendar month."""
    return ledger.filter(is_valid_period())


def filter_non_null_earners(ledger: DataFrame) -> DataFrame:
    """Return rows with a non-null earner."""
    return ledger.filter(F.col(c.EARNER).isNotNull())


def with_net_income(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Drop rows with null gross income and add the net income column."""
    return ledger.filter(F.col(c.GROSS).isNotNull()).withColumn(
        c.NET, rules.defense_net(policy)
    )


def with_policy_parameters(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Add the policy parameters as literal columns that Spark can constant-fold into the rules."""
    threshold = amount_literal(policy.threshold)
    return ledger.withColumns(
        {
            c.MULTIPLIER: rules.vehicle_multiplier(policy),
            c.THRESHOLD: threshold,
            c.TOLERANCE: rate_literal(policy.tolerance),
            c.IVA_RATE: rate_literal(policy.iva_rate),
            c.PRESUMED_INCOME: threshold * rate_literal(policy.presumptive_multiple),
        }
    )


def apply_rules(df: DataFrame) -> DataFrame:
    """Classify ledger rows using each row's own policy parameter columns."""
    for stage in _build_rule_stages(df.sparkSession):
        df = df.withColumns(stage)
    return df


def classify(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Classify every row under a single policy, regardless of period."""
    return apply_rules(with_policy_parameters(ledger, policy))


def final_results(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the audit month's published results: one row per ledger row, including duplicates."""
    return classify(filter_audit_month(ledger, policy), policy).select(
        *c.RESULT_COLUMNS
    )


@lru_cache(maxsize=1)
def _build_rule_stages(spark: SparkSession) -> tuple[dict[str, Column], ...]:
    """Build rule stages in dependency order. They are policy-independent, so cached per session."""
    return (
        _build_income_columns(),
        _build_net_columns(),
        _build_status_columns(),
        _build_flag_columns(),
        {c.SCENARIO: _build_scenario_column()},
    )


def _build_income_columns() -> dict[str, Column]:
    cleansed = rules.cleansed_income()
    return {
        c.CLEANSED_INCOME: cleansed,
        c.CONSERVATIVE_INCOME: cleansed,
        c.INCOME: rules.defense_income(),
        c.BONUS_FREE: ((or_zero(c.REFERRALS) == 0) & (or_zero(c.PROMOTIONS) == 0)).cast(
            "int"
        ),
    }


def _build_net_columns() -> dict[str, Column]:
    net_columns = {
        p.net: round_to_cents(F.col(p.income) * F.col(c.MULTIPLIER)) for p in POSITIONS
    }
    return {**net_columns, c.IVA_BASE: round_to_cents(F.try_divide(c.IVA, c.IVA_RATE))}


def _build_status_columns() -> dict[str, Column]:
    statuses = {
        p.status: rules.classify_status(F.col(p.net), F.col(c.THRESHOLD))
        for p in POSITIONS
    }
    is_alert = rules.has_iva_discrepancy(
        F.col(c.NET), F.col(c.IVA_RATE), F.col(c.TOLERANCE)
    )
    return {
        **statuses,
        c.IVA_CHECK: F.when(is_alert, labels.ALERT).otherwise(labels.CONSISTENT),
    }


def _build_flag_columns() -> dict[str, Column]:
    def flag_contested(
        position: IncomePosition, flag_label: str, default_label: str
    ) -> Column:
        is_contested = rules.is_mandatory(position.status) & ~rules.is_mandatory(
            DEFENSE.status
        )
        return F.when(is_contested, flag_label).otherwise(default_label)

    return {
        c.REFERRAL_FLAG: flag_contested(
            CONSERVATIVE, labels.REFERRAL_CASE, labels.NO_REFERRAL_IMPACT
        ),
        c.PRESUMPTIVE_FLAG: flag_contested(
            PRESUMPTIVE, labels.PRESUMPTIVE_RISK, labels.NO_PRESUMPTIVE_DELTA
        ),
    }


def _build_scenario_column() -> Column:
    return rules.first_match(
        [
            (rules.is_clean_case(), labels.SCENARIO_CLEAN),
            (rules.is_referral_case(), labels.SCENARIO_REFERRAL),
            (rules.is_presumptive_case(), labels.SCENARIO_PRESUMPTIVE),
        ],
        otherwise=labels.SCENARIO_STANDARD,
    )
