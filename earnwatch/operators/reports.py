"""The ten monthly audit reports. Strings sort by code point, and nulls sort lowest."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch.functions import rules
from earnwatch.operators import audit_views
from earnwatch.operators.classification import final_results
from earnwatch.policy import Policy
from earnwatch.scale.ordering import sort_evenly


@dataclass(frozen=True)
class Audit:
    """Report inputs: a ledger, a policy and one month's results under that policy."""

    ledger: DataFrame
    results: DataFrame
    policy: Policy

    @classmethod
    def of(cls, ledger: DataFrame, policy: Policy) -> Audit:
        """Create the audit for the policy's month."""
        return cls(ledger, final_results(ledger, policy), policy)


def raw(audit: Audit) -> DataFrame:
    """Return the ledger rows for all periods, sorted by earner."""
    df = audit.ledger.select(c.EARNER, c.CATEGORY, c.GROSS, *c.COMPONENT_COLUMNS, c.IVA)
    return sort_evenly(df, c.EARNER)


def cleansed(audit: Audit) -> DataFrame:
    """Return the breakdown from gross to cleansed income, sorted by earner."""
    df = audit.results.select(c.EARNER, c.GROSS, c.TIPS, c.CASH, c.CLEANSED_INCOME)
    return sort_evenly(df, c.EARNER)


def vehicle(audit: Audit) -> DataFrame:
    """Return the breakdown from income to net income, sorted by earner."""
    df = audit.results.select(c.EARNER, c.CATEGORY, c.INCOME, c.MULTIPLIER, c.NET)
    return sort_evenly(df, c.EARNER)


def status_counts(audit: Audit) -> DataFrame:
    """Count the month's rows per status, sorted by descending count."""
    return _count_by_label(audit.results, c.STATUS)


def scenario_counts(audit: Audit) -> DataFrame:
    """Count the month's rows per scenario, sorted by descending count."""
    return _count_by_label(audit.results, c.SCENARIO)


def iva_clean(audit: Audit) -> DataFrame:
    """Return the clean VAT sample, sorted by category and descending net."""
    return _sort_by_category(
        audit_views.IVA_CLEAN_SAMPLE.of(audit.results).drop(c.PERIOD), c.NET
    )


def referrals(audit: Audit) -> DataFrame:
    """Return the referral cases, sorted by category and descending bonus."""
    df = audit.results.filter(rules.is_referral_case()).select(
        c.EARNER,
        c.CATEGORY,
        c.GROSS,
        c.SERVICE,
        c.TIPS,
        c.REFERRALS,
        c.CONSERVATIVE_NET,
        c.NET,
        c.CONSERVATIVE_STATUS,
        c.STATUS,
    )
    return _sort_by_category(df, c.REFERRALS)


def presumptive(audit: Audit) -> DataFrame:
    """Return the presumptive risk cases, sorted by category and descending presumptive net."""
    df = audit_views.PRESUMPTIVE_RISK.of(audit.results).drop(
        c.PERIOD, c.PRESUMPTIVE_FLAG
    )
    return _sort_by_category(df, c.PRESUMPTIVE_NET)


def tax_alerts(audit: Audit) -> DataFrame:
    """Return the VAT alerts, sorted by earner."""
    return sort_evenly(
        audit_views.TAX_DISCREPANCY.of(audit.results).drop(c.PERIOD), c.EARNER
    )


def edge_cases(audit: Audit, limit: int = 10) -> DataFrame:
    """Return the rows nearest the threshold. Null nets sort first, as their distance is unknown."""
    distance = rules.distance_to_threshold(audit.policy)
    df = audit.results.select(c.EARNER, c.CATEGORY, c.NET, c.STATUS, distance)
    return df.orderBy(c.DISTANCE, c.EARNER, c.CATEGORY, c.NET).limit(limit)


@dataclass(frozen=True)
class Report:
    """A report definition: its builder, optional CSV export name and control total column."""

    build: Callable[[Audit], DataFrame]
    export_name: str | None = None
    control: str = c.NET


REPORTS = {
    "raw": Report(raw, control=c.GROSS),
    "cleansed": Report(cleansed, control=c.CLEANSED_INCOME),
    "vehicle": Report(vehicle),
    "classification": Report(status_counts, control=c.HEAD_COUNT),
    "mapping": Report(scenario_counts, control=c.HEAD_COUNT),
    "iva": Report(iva_clean, "scenario_1_iva_clean_sample"),
    "referrals": Report(referrals, "scenario_2_referral_defense"),
    "presumptive": Report(presumptive, "scenario_3_presumptive_risk"),
    "tax_alerts": Report(tax_alerts, "tax_discrepancy_alerts"),
    "edge_cases": Report(edge_cases, "threshold_edge_cases"),
}

ALL_REPORTS = "all"


def select_reports(name: str) -> dict[str, Report]:
    """Return the named report, or every report if ``name`` is :data:`ALL_REPORTS`."""
    if name == ALL_REPORTS:
        return dict(REPORTS)
    if name not in REPORTS:
        raise ValueError(
            f"unknown report {name!r}; choose {ALL_REPORTS} or {', '.join(REPORTS)}"
        )
    return {name: REPORTS[name]}


def _count_by_label(results: DataFrame, label_column: str) -> DataFrame:
    counts = results.groupBy(label_column).agg(F.count("*").alias(c.HEAD_COUNT))
    return counts.orderBy(F.desc(c.HEAD_COUNT), label_column)


def _sort_by_category(df: DataFrame, amount_column: Column | str) -> DataFrame:
    return sort_evenly(df, c.CATEGORY, F.desc(amount_column), c.EARNER)
