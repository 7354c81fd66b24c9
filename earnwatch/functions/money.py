"""Exact decimal arithmetic on pesos."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# These precisions keep every product in the rules within Spark's 38-digit limit for exact results.
AMOUNT_TYPE = DecimalType(18, 2)
INCOME_TYPE = DecimalType(20, 2)
TOTAL_TYPE = DecimalType(38, 2)
RATE_TYPE = DecimalType(7, 6)

CENT = Decimal("0.01")


def amount_literal(value: Decimal) -> Column:
    """Create a literal column for a monetary amount."""
    return F.lit(value).cast(AMOUNT_TYPE)


def rate_literal(value: Decimal) -> Column:
    """Create a literal column for a rate or multiplier."""
    return F.lit(value).cast(RATE_TYPE)


def or_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def round_to_cents(value: Column, data_type: DecimalType = INCOME_TYPE) -> Column:
    """Round to the nearest cent, with ties rounded away from zero."""
    return F.round(value, 2).cast(data_type)


def total(value: Column | str) -> Column:
    """Sum an amount column, returning zero for empty or all-null input."""
    return or_zero(F.sum(value)).cast(TOTAL_TYPE)


def to_integer_cents(value: Column) -> Column:
    """Convert income to integer cents. Any fraction of gross less three deductions fits 64 bits."""
    return (value * 100).cast("long")


def from_integer_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal income. Inverse of :func:`to_integer_cents`."""
    return (cents * CENT).cast(INCOME_TYPE)


def floor_divide(value: Column, divisor: Column) -> Column:
    """Compute the exact floor division of ``value`` by a positive ``divisor``.

    ``floor(value / divisor)`` is inexact because Spark first rounds the quotient to a fixed scale,
    and decimal modulo is slow. Quotients that fit an int are therefore estimated with doubles and
    then corrected with one exact multiplication.
    """
    estimate = F.rint(value.cast("double") / divisor.cast("double"))
    quotient = estimate.try_cast("int")
    return F.coalesce(
        quotient.cast("long") - (value < quotient * divisor).cast("long"),
        F.call_function("div", value - F.pmod(value, divisor), divisor),
    )
