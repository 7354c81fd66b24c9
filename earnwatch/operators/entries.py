"""Payout entries underlying the ledger. The feed contains duplicates; each id is counted once."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch.functions import rules
from earnwatch.functions.money import total
from earnwatch.functions.periods import period_of, utc_date, utc_month_start
from earnwatch.operators.classification import (
    filter_non_null_earners,
    filter_audit_month,
)
from earnwatch.policy import Policy

# Maps each entry type to the ledger column it is summed into.
COMPONENT_BY_ENTRY_TYPE = {
    "SERVICE": c.SERVICE,
    "TIP": c.TIPS,
    "REFERRAL": c.REFERRALS,
    "PROMOTION": c.PROMOTIONS,
    "CASH": c.CASH,
}

# Entry types that count as income under the defense position.
INCOME_TYPES = ("SERVICE", "PROMOTION")

LATE_AFTER = timedelta(hours=72)

DAY = "earned_day"


def get_invalid_entries(entries: DataFrame) -> DataFrame:
    """Return the distinct entries that fail validation, with a rejection ``reason``."""
    return (
        entries.withColumn("reason", _rejection_reason())
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def build_ledger_from_entries(entries: DataFrame) -> DataFrame:
    """Build one ledger row per earner and UTC month, using the month's latest non-null category."""
    amount = F.col("amount")
    first_day = F.col("first_day")
    timestamped_category = F.when(
        F.col(c.CATEGORY).isNotNull(), F.struct("earned_at", "entry_id", c.CATEGORY)
    )
    return (
        entries.filter(_rejection_reason().isNull())
        .drop("posted_at")
        .distinct()
        .groupBy(c.EARNER, F.trunc(utc_date("earned_at"), "month").alias("first_day"))
        .agg(
            F.max(timestamped_category)[c.CATEGORY].alias(c.CATEGORY),
            total(amount).alias(c.GROSS),
            *(
                total(F.when(F.col("entry_type") == entry_type, amount)).alias(
                    component
                )
                for entry_type, component in COMPONENT_BY_ENTRY_TYPE.items()
            ),
            total(c.IVA).alias(c.IVA),
            total(c.ISR).alias(c.ISR),
        )
        .withColumns(
            {
                c.PERIOD: period_of(first_day),
                c.PAYOUT_DATE: F.last_day(first_day),
                c.SERVICE_START: first_day,
                c.SERVICE_END: F.last_day(first_day),
            }
        )
        .select(*c.LEDGER_COLUMNS)
    )


def reconcile_with_ledger(
    entries: DataFrame,
    ledger: DataFrame,
    policy: Policy,
    iva_tolerance: Decimal = Decimal(1),
) -> DataFrame:
    """Reconcile each earner's gross and VAT for the audit month between the ledger and entries.

    Tax is rounded to the cent on every entry, so VAT totals may differ by up to ``iva_tolerance``.
    """
    earned_at = F.col("earned_at")
    earned_in_month = (earned_at >= utc_month_start(policy.month_no)) & (
        earned_at < utc_month_start(policy.month_no + 1)
    )
    ledger_totals = (
        filter_non_null_earners(filter_audit_month(ledger, policy))
        .groupBy(c.EARNER)
        .agg(total(c.GROSS).alias("ledger_gross"), total(c.IVA).alias("ledger_iva"))
    )
    entry_totals = (
        filter_non_null_earners(entries.filter(earned_in_month))
        .select("entry_id", c.EARNER, "amount", c.IVA)
        .distinct()
        .groupBy(c.EARNER)
        .agg(total("amount").alias("entry_gross"), total(c.IVA).alias("entry_iva"))
    )
    outcome = rules.first_match(
        [
            (F.col("entry_gross").isNull(), "LEDGER_ONLY"),
            (F.col("ledger_gross").isNull(), "ENTRIES_ONLY"),
            (F.col("ledger_gross") != F.col("entry_gross"), "GROSS_DIFFERS"),
            (
                F.abs(F.col("ledger_iva") - F.col("entry_iva")) > iva_tolerance,
                "IVA_DIFFERS",
            ),
        ],
        otherwise="MATCHED",
    )
    return ledger_totals.join(entry_totals, c.EARNER, "full").select(
        c.EARNER,
        "ledger_gross",
        "entry_gross",
        "ledger_iva",
        "entry_iva",
        outcome.alias("outcome"),
    )


def get_income_entries(entries: DataFrame, policy: Policy) -> DataFrame:
    """Return entries that count as net income, with their UTC month, day and exact ``value``."""
    income_entries = entries.filter(
        _rejection_reason().isNull() & F.col("entry_type").isin(*INCOME_TYPES)
    )
    return income_entries.select(
        c.EARNER,
        period_of(utc_date("earned_at")).alias(c.PERIOD),
        utc_date("earned_at").cast("string").alias(DAY),
        "earned_at",
        "entry_id",
        (F.col("amount") * rules.vehicle_multiplier(policy)).alias("value"),
    )


def aggregate_daily_withholding(entries: DataFrame, policy: Policy) -> DataFrame:
    """Aggregate payouts and taxes per UTC day and category. Accepts batch or streaming input."""
    delay_micros = F.unix_micros("posted_at") - F.unix_micros("earned_at")
    return (
        entries.filter(F.col("earned_at").isNotNull())
        .select(
            "entry_id",
            utc_date("earned_at").alias(DAY),
            rules.category_group(policy),
            (delay_micros > LATE_AFTER // timedelta(microseconds=1)).alias("late"),
            "amount",
            c.IVA,
            c.ISR,
        )
        .dropDuplicates(["entry_id"])
        .groupBy(DAY, c.GROUP)
        .agg(
            F.count("*").alias("entries"),
            F.count_if("late").alias("late_entries"),
            total("amount").alias("amount_total"),
            total(c.IVA).alias("iva_total"),
            total(c.ISR).alias("isr_total"),
        )
    )


def _rejection_reason() -> Column:
    is_known_type = F.coalesce(
        F.col("entry_type").isin(*COMPONENT_BY_ENTRY_TYPE), F.lit(False)
    )
    return rules.first_match(
        [
            (F.col(c.EARNER).isNull(), "MISSING_EARNER"),
            (F.col("earned_at").isNull(), "MISSING_TIME"),
            (F.col("amount").isNull(), "MISSING_AMOUNT"),
            (~is_known_type, "UNKNOWN_TYPE"),
        ]
    )
