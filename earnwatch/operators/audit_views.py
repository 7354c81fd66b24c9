"""Define the four audit case lists and register them as SQL temp views."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch.functions import rules


@dataclass(frozen=True)
class AuditView:
    """A case list, defined by a predicate on classified rows and the supporting columns to select.

    Case lists can overlap. For example, every referral case is also a presumptive risk by default.
    """

    name: str
    case_list: str
    holds: Callable[[], Column]
    columns: tuple[str, ...]

    def of(self, results: DataFrame) -> DataFrame:
        """Filter and project classified rows for this view, without sorting or deduplicating."""
        return results.filter(self.holds()).select(*c.STRING_COLUMNS, *self.columns)


IVA_CLEAN_SAMPLE = AuditView(
    name="view_iva_clean_sample",
    case_list="iva_clean_sample",
    holds=rules.is_clean_case,
    columns=(
        c.GROSS,
        c.SERVICE,
        c.TIPS,
        c.REFERRALS,
        c.PROMOTIONS,
        c.NET,
        c.IVA_BASE,
        c.IVA_CHECK,
        c.STATUS,
    ),
)

REFERRAL_DEFENSE = AuditView(
    name="view_referral_defense_cases",
    case_list="referral_defense",
    holds=rules.is_referral_case,
    columns=(
        c.GROSS,
        c.TIPS,
        c.REFERRALS,
        c.CONSERVATIVE_INCOME,
        c.INCOME,
        c.CONSERVATIVE_NET,
        c.NET,
        c.CONSERVATIVE_STATUS,
        c.STATUS,
        c.REFERRAL_FLAG,
    ),
)

PRESUMPTIVE_RISK = AuditView(
    name="view_presumptive_risk_cases",
    case_list="presumptive_risk",
    holds=rules.is_presumptive_case,
    columns=(
        c.GROSS,
        c.NET,
        c.PRESUMPTIVE_NET,
        c.STATUS,
        c.PRESUMPTIVE_STATUS,
        c.PRESUMPTIVE_FLAG,
    ),
)

TAX_DISCREPANCY = AuditView(
    name="view_tax_discrepancy_cases",
    case_list="tax_discrepancy",
    holds=rules.is_alert,
    columns=(c.NET, c.IVA_BASE, c.IVA_CHECK),
)

AUDIT_VIEWS = (IVA_CLEAN_SAMPLE, REFERRAL_DEFENSE, PRESUMPTIVE_RISK, TAX_DISCREPANCY)


def publish_views(ledger: DataFrame, results: DataFrame) -> list[str]:
    """Register the ledger, its results and the audit views as temp views and return their names."""
    views = {"earnings_core": ledger, "final_results": results}
    views.update({view.name: view.of(results) for view in AUDIT_VIEWS})
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def route_to_case_lists(results: DataFrame) -> DataFrame:
    """Explode each classified row into one row per matching case list, in a single pass."""
    matches = F.array(*(F.when(view.holds(), view.case_list) for view in AUDIT_VIEWS))
    routed = results.select(
        F.explode(matches).alias("case_list"), *c.STRING_COLUMNS, c.NET, c.IVA
    )
    return routed.filter(F.col("case_list").isNotNull())
