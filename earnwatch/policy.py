"""Classification policy parameters."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal, InvalidOperation

from pyspark.sql.types import DecimalType

from earnwatch.functions.money import AMOUNT_TYPE, RATE_TYPE
from earnwatch.functions.periods import parse_period


@dataclass(frozen=True)
class Policy:
    """The audit month and the parameters used to classify it.

    Numbers may be strings, integers, floats or decimals; all are converted to exact decimals.

    Attributes:
        period: The audit month, as ``YYYY-MM``.
        threshold: Monthly net income, in pesos, at which full social security becomes mandatory.
        multipliers: The fraction of income counted as net, by vehicle category (exact match).
        default_multiplier: The multiplier for an unknown or missing category.
        tolerance: Maximum deviation of VAT-implied income from net income, as a fraction of net.
        iva_rate: The VAT rate expected on net income. Zero disables the reconciliation.
        presumptive_multiple: The flat income an authority may presume, as a threshold multiple.
    """

    period: str = "2026-03"
    threshold: Decimal = Decimal("9582.47")
    multipliers: Mapping[str, Decimal] = field(
        default_factory=lambda: {
            "A": Decimal("0.52"),
            "B": Decimal("0.68"),
            "C": Decimal("0.97"),
        }
    )
    default_multiplier: Decimal = Decimal("1")
    tolerance: Decimal = Decimal("0.05")
    iva_rate: Decimal = Decimal("0.08")
    presumptive_multiple: Decimal = Decimal("4")

    def __post_init__(self) -> None:
        parse_period(self.period)
        normalized = {
            name: _to_exact_decimal(name, getattr(self, name), RATE_TYPE)
            for name in (
                "default_multiplier",
                "tolerance",
                "iva_rate",
                "presumptive_multiple",
            )
        }
        normalized["threshold"] = _to_exact_decimal(
            "threshold", self.threshold, AMOUNT_TYPE
        )
        normalized["multipliers"] = {
            category: _to_exact_decimal(f"multiplier {category}", value, RATE_TYPE)
            for category, value in sorted(self.multipliers.items())
        }
        if not normalized["threshold"]:
            raise ValueError("threshold must be above zero")
        if not normalized["multipliers"]:
            raise ValueError("multipliers must name at least one vehicle category")
        if (
            max(normalized["default_multiplier"], *normalized["multipliers"].values())
            > 1
        ):
            raise ValueError("a multiplier is a share of income and cannot exceed 1")
        for name, value in normalized.items():
            object.__setattr__(self, name, value)

    @property
    def categories(self) -> list[str]:
        """The vehicle categories with an explicit multiplier, sorted alphabetically."""
        return list(self.multipliers)

    @property
    def month_no(self) -> int:
        """The audit month as a month index, counted from January of year 0."""
        return parse_period(self.period)


def _to_exact_decimal(name: str, value: object, dtype: DecimalType) -> Decimal:
    """Convert a parameter to a decimal, raising unless it is non-negative and fits ``dtype``."""
    try:
        number = Decimal(str(value))
    except InvalidOperation:
        raise ValueError(f"{name} is not a number: {value!r}") from None
    limit = 10 ** (dtype.precision - dtype.scale)
    if (
        not number.is_finite()
        or not 0 <= number < limit
        or number != round(number, dtype.scale)
    ):
        raise ValueError(
            f"{name} must be at least 0, below {limit} and have at most {dtype.scale} decimals, "
            f"not {value!r}"
        )
    return round(number, dtype.scale)


DEFAULT_POLICY = Policy()
