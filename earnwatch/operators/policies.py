"""Classify the ledger using a table of policy versions instead of a single policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch import labels
from earnwatch.functions import rules
from earnwatch.functions.periods import is_valid_period
from earnwatch.operators.classification import (
    apply_rules,
    filter_valid_periods,
    filter_audit_month,
)
from earnwatch.policy import Policy
from earnwatch.scale.joins import lookup
from earnwatch.scale.ordering import get_last_per_key
from earnwatch.scale.snapshots import Snapshot

POLICY_ID = "policy_id"

# Maps each category group to its multiplier column in the policy table.
_MULTIPLIER_COLUMNS = {
    "A": "category_a_multiplier",
    "B": "category_b_multiplier",
    "C": "category_c_multiplier",
    labels.OTHER: "default_multiplier",
}


def build_policy_calendar(ledger: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the effective parameters per category group for each ledger month that has a policy.

    Each month uses the latest policy effective as of that month, with ties broken by highest id.
    Drafts, which have no valid effective period, are excluded.
    """
    enacted = policies.filter(is_valid_period("effective_period"))
    policy_starts = get_last_per_key(enacted, ["effective_period"], [POLICY_ID]).select(
        F.col("effective_period").alias(c.PERIOD), F.struct("*").alias("policy")
    )
    months = filter_valid_periods(ledger.select(c.PERIOD).distinct()).withColumn(
        "in_ledger", F.lit(True)
    )
    # An unpartitioned window is safe here: both join sides have at most one row per month.
    effective_policy = F.last("policy", ignorenulls=True).over(Window.orderBy(c.PERIOD))
    monthly_policies = (
        months.join(policy_starts, c.PERIOD, "full")
        .withColumn("policy", effective_policy)
        .filter(F.col("in_ledger") & F.col("policy").isNotNull())
        .select(c.PERIOD, "policy.*")
    )
    return _unpivot_policy_parameters(monthly_policies, c.PERIOD)


def classify_by_calendar(ledger: DataFrame, calendar: Snapshot) -> DataFrame:
    """Classify each month in a :func:`build_policy_calendar` result under its effective policy."""
    join_keys = [c.PERIOD, c.GROUP]
    joined = lookup(
        _with_category_group(ledger),
        calendar.frame,
        join_keys,
        table_size=calendar.size,
    )
    return apply_rules(joined).select(POLICY_ID, *c.RESULT_COLUMNS)


def policy_what_if(
    ledger: DataFrame, policies: DataFrame, baseline: Policy
) -> DataFrame:
    """Compute audit month counts under each policy, including status changes from the baseline.

    Rows are joined to each policy's parameters for their category and counted within the scan
    stage, so the ledger is read once regardless of the number of policies.
    """
    audit_rows = _with_category_group(filter_audit_month(ledger, baseline)).withColumn(
        "was_mandatory",
        rules.meets_threshold(rules.defense_net(baseline), baseline.threshold),
    )
    was_mandatory = F.col("was_mandatory")
    is_mandatory = rules.is_mandatory()
    measures = {
        "mandatory_defense": is_mandatory,
        "mandatory_conservative": rules.is_mandatory(c.CONSERVATIVE_STATUS),
        "mandatory_presumptive": rules.is_mandatory(c.PRESUMPTIVE_STATUS),
        "tax_alerts": rules.is_alert(),
        "newly_mandatory": is_mandatory & ~was_mandatory,
        "newly_independent": was_mandatory & ~is_mandatory,
    }
    counts = (
        apply_rules(lookup(audit_rows, _unpivot_policy_parameters(policies), [c.GROUP]))
        .groupBy(POLICY_ID)
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in measures.items())
        )
    )
    policy_counts = policies.select(POLICY_ID, "policy_name").join(
        counts, POLICY_ID, "left"
    )
    return policy_counts.fillna(0, list(measures))


def _with_category_group(ledger: DataFrame) -> DataFrame:
    category = F.col(c.CATEGORY)
    group = F.when(category.isin(list(_MULTIPLIER_COLUMNS)), category).otherwise(
        labels.OTHER
    )
    return ledger.withColumn(c.GROUP, group)


def _unpivot_policy_parameters(policies: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot to one row of parameters per policy and category group."""
    multipliers = (
        F.struct(F.lit(group).alias(c.GROUP), F.col(column).alias(c.MULTIPLIER))
        for group, column in _MULTIPLIER_COLUMNS.items()
    )
    return policies.select(
        *extra_columns,
        POLICY_ID,
        F.inline(F.array(*multipliers)),
        c.THRESHOLD,
        c.TOLERANCE,
        c.IVA_RATE,
        (F.col(c.THRESHOLD) * F.col("presumptive_multiple")).alias(c.PRESUMED_INCOME),
    )
