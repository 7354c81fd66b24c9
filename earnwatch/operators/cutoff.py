"""Check whether a month's status depends on the basis used to assign income to periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch.functions.money import from_integer_cents, total
from earnwatch.functions.periods import period_of
from earnwatch.functions.rules import first_match
from earnwatch.operators.classification import filter_valid_periods, with_net_income
from earnwatch.operators.quality import get_distinct_statements
from earnwatch.policy import Policy

# Each statement is exploded into steps: these two sentinels, then one per service month from 0.
_STATED, _PAID = -2, -1


def income_cutoff_review(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Return the earner-months that reach the threshold under some, but not all, date bases.

    Each distinct statement's net is allocated on three bases: to its stated period, to its payout
    month, and across its service months prorated by days. A basis falls back to the stated period
    when its dates are missing or reversed.
    """
    start = F.col(c.SERVICE_START)
    end = F.col(c.SERVICE_END)
    step = F.col("step")
    month_diff = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    steps = F.sequence(F.lit(_STATED), F.when(start <= end, month_diff).otherwise(0))
    is_prorated = (step >= 0) & (start <= end)
    month_start = F.add_months(F.trunc(start, "month"), step)
    days = (
        F.date_diff(
            F.least(end, F.last_day(month_start)), F.greatest(start, month_start)
        )
        + 1
    )
    prorated_net = _prorate_net(F.col(c.NET), days, F.date_diff(end, start) + 1)
    booking_date = first_match(
        [(step == _PAID, F.col(c.PAYOUT_DATE)), (is_prorated, month_start)]
    )
    bases = {
        "stated_net": step == _STATED,
        "paid_net": step == _PAID,
        "worked_net": step >= 0,
    }
    return (
        with_net_income(get_distinct_statements(filter_valid_periods(ledger)), policy)
        .withColumn("step", F.explode(steps))
        .withColumn("booked", F.when(is_prorated, prorated_net).otherwise(F.col(c.NET)))
        .groupBy(
            c.EARNER, F.coalesce(period_of(booking_date), c.PERIOD).alias(c.PERIOD)
        )
        .agg(
            *(
                total(F.when(condition, F.col("booked"))).alias(name)
                for name, condition in bases.items()
            )
        )
        .filter(
            (F.greatest(*bases) >= policy.threshold)
            & (F.least(*bases) < policy.threshold)
        )
    )


def _prorate_net(net: Column, days: Column, total_days: Column) -> Column:
    """Prorate a net amount to the nearest cent, using integer division to avoid double rounding."""
    cents = F.call_function("div", F.abs(net) * 200 * days + total_days, 2 * total_days)
    return from_integer_cents(F.when(net < 0, -cents).otherwise(cents))
