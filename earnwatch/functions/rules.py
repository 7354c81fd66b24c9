"""Business rules, each defined once as a column expression."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch import labels
from earnwatch.functions.money import INCOME_TYPE, or_zero, rate_literal, round_to_cents
from earnwatch.policy import Policy


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN from ordered (condition, value) pairs. Null conditions count as false."""
    first, *rest = cases
    expr = F.when(*first)
    for case in rest:
        expr = expr.when(*case)
    return expr.otherwise(otherwise)


def cleansed_income() -> Column:
    """Compute gross income minus tips and the cash adjustment, which every position excludes.

    Null deductions count as zero, a null gross yields null, and the result may be negative.
    """
    return (F.col(c.GROSS) - or_zero(c.TIPS) - or_zero(c.CASH)).cast(INCOME_TYPE)


def defense_income() -> Column:
    """Compute cleansed income minus referral bonuses, which the defense does not treat as wages."""
    return (cleansed_income() - or_zero(c.REFERRALS)).cast(INCOME_TYPE)


def vehicle_multiplier(policy: Policy, category_col: str = c.CATEGORY) -> Column:
    """Look up the share of income left after vehicle costs by exact, case-sensitive category."""
    return first_match(
        (
            (F.col(category_col) == name, rate_literal(multiplier))
            for name, multiplier in policy.multipliers.items()
        ),
        otherwise=rate_literal(policy.default_multiplier),
    )


def category_group(policy: Policy) -> Column:
    """Return the vehicle category if the policy lists it, otherwise ``OTHER``."""
    category = F.col(c.CATEGORY)
    return (
        F.when(category.isin(policy.categories), category)
        .otherwise(labels.OTHER)
        .alias(c.GROUP)
    )


def defense_net(policy: Policy) -> Column:
    """Compute a ledger row's net income under the defense position."""
    return round_to_cents(defense_income() * vehicle_multiplier(policy))


def meets_threshold(net: Column, threshold: Column | Decimal) -> Column:
    """Check whether net income is at or above the threshold; false for null input."""
    return F.coalesce(net >= threshold, F.lit(False))


def classify_status(net: Column, threshold: Column | Decimal) -> Column:
    """Return the social-security status for a net income."""
    return F.when(net >= threshold, labels.MANDATORY).otherwise(labels.INDEPENDENT)


def classify_status_if_present(
    is_present: Column, net: Column, policy: Policy
) -> Column:
    """Return the status for a net income if the earner is present, otherwise ``ABSENT``."""
    return F.when(is_present, classify_status(net, policy.threshold)).otherwise(
        labels.ABSENT
    )


def straddles_threshold(net_a: Column, net_b: Column, threshold: Decimal) -> Column:
    """Check whether exactly one of two net incomes meets the threshold."""
    return meets_threshold(net_a, threshold) != meets_threshold(net_b, threshold)


def meets_threshold_only_combined(
    max_net: Column, total_net: Column, threshold: Decimal
) -> Column:
    """Check whether combined income meets the threshold while no individual income does."""
    return meets_threshold(total_net, threshold) & ~meets_threshold(max_net, threshold)


def distance_to_threshold(policy: Policy) -> Column:
    """Compute the absolute difference between a classified row's net income and the threshold."""
    return F.abs(F.col(c.NET) - policy.threshold).cast(INCOME_TYPE).alias(c.DISTANCE)


def iva_discrepancy(net: Column, iva_rate: Column) -> Column:
    """Compute the exact absolute difference between VAT due on net income and VAT withheld."""
    return F.abs(net * iva_rate - F.col(c.IVA))


def has_iva_discrepancy(net: Column, iva_rate: Column, tolerance: Column) -> Column:
    """Check whether the income implied by VAT withheld is outside the tolerance around ``net``.

    Comparing tax amounts instead of incomes avoids division, so the check is exact for every rate.
    A zero rate is never flagged; otherwise, a negative net income is always out of tolerance.
    Null net income or VAT yields null unless the rate is zero.
    """
    return (iva_rate != 0) & (
        iva_discrepancy(net, iva_rate) > net * (tolerance * F.abs(iva_rate))
    )


def is_mandatory(status_col: str = c.STATUS) -> Column:
    """Check whether a classified row requires full social security under the given position."""
    return F.col(status_col) == labels.MANDATORY


def is_clean_case() -> Column:
    """Check whether a classified row has no bonuses and passes the VAT reconciliation."""
    return (F.col(c.BONUS_FREE) == 1) & (F.col(c.IVA_CHECK) == labels.CONSISTENT)


def is_referral_case() -> Column:
    """Check whether a classified row is mandatory only when referral bonuses are included."""
    return F.col(c.REFERRAL_FLAG) == labels.REFERRAL_CASE


def is_presumptive_case() -> Column:
    """Check whether a classified row is independent but would be mandatory on presumed income."""
    return F.col(c.PRESUMPTIVE_FLAG) == labels.PRESUMPTIVE_RISK


def is_alert() -> Column:
    """Check whether a classified row fails the VAT reconciliation."""
    return F.col(c.IVA_CHECK) == labels.ALERT
