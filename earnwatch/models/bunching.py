"""Estimate how many earners keep their net income just under the threshold.

Follows Chetty et al. (2011) and Kleven and Waseem (2013): fit a polynomial to the net income
histogram, excluding bands near the threshold, and compare the observed counts in those bands with
the fitted counterfactual.

A least-squares fit is linear in the counts, so each income band has a fixed weight that can be
precomputed, and an estimate is the sum of the weights over all statements. Spark aggregates the
weights, and their squares give the standard error without resampling.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch import labels
from earnwatch.operators.classification import filter_valid_periods, with_net_income
from earnwatch.operators.distribution import net_band_index
from earnwatch.operators.quality import get_distinct_statements
from earnwatch.policy import Policy

_Z_95 = 1.959964


@dataclass(frozen=True)
class BunchingConfig:
    """Settings for the histogram and polynomial fit.

    Attributes:
        band_width: Width of each net income band, in pesos.
        fitted_bands: Number of bands included on each side of the threshold.
        affected_bands: Number of those bands, on each side, that may be distorted by bunching and
            are excluded from the fit.
        degree: Degree of the polynomial.
    """

    band_width: Decimal = Decimal(100)
    fitted_bands: int = 40
    affected_bands: int = 5
    degree: int = 3

    def __post_init__(self) -> None:
        if (
            self.affected_bands < 1
            or 2 * (self.fitted_bands - self.affected_bands) <= self.degree
        ):
            raise ValueError(
                "the design needs affected bands and more others than its degree"
            )

    def surplus_weights(self, first_band: int, last_band: int) -> np.ndarray:
        """Return per-band statement weights for the observed minus fitted count in a band range."""
        bands = np.arange(-self.fitted_bands, self.fitted_bands)
        basis = np.polynomial.legendre.legvander(
            (bands + 0.5) / self.fitted_bands, self.degree
        )
        fit_mask = np.abs(bands + 0.5) > self.affected_bands
        in_range = (first_band <= bands) & (bands <= last_band)
        weights = in_range.astype(float)
        weights[fit_mask] -= basis[in_range].sum(axis=0) @ np.linalg.pinv(
            basis[fit_mask]
        )
        return weights


def estimate_bunching(
    ledger: DataFrame, policy: Policy, design: BunchingConfig = BunchingConfig()
) -> DataFrame:
    """Estimate excess distinct statements just below the threshold, per month and for ``ALL``.

    ``excess_low`` and ``excess_high`` bound the 95% confidence interval, and ``missing_above`` is
    the shortfall just above the threshold. Multiple statements in one earner-month are treated as
    separate workers, as in a fleet.

    For ``ALL``, these estimates are monthly averages, and the standard error accounts for
    within-earner correlation across months. Its statement counts and ``excess_earner_months`` are
    totals over all ``months``.
    """
    band = F.col("band")
    half_width = design.band_width * design.fitted_bands
    net = F.col(c.NET)
    in_range = (net >= policy.threshold - half_width) & (
        net < policy.threshold + half_width
    )

    def band_weight(first_band: int, last_band: int) -> Column:
        weights = F.lit(design.surplus_weights(first_band, last_band))
        return F.get(weights, (band + design.fitted_bands).cast("int"))

    weight_below = band_weight(-design.affected_bands, -1)
    earner_months = (
        with_net_income(
            get_distinct_statements(
                with_net_income(filter_valid_periods(ledger), policy).filter(in_range)
            ),
            policy,
        )
        .withColumn("band", net_band_index(policy, design.band_width))
        .groupBy(*c.EARNER_MONTH_KEY)
        .agg(
            F.count("*").alias("statements"),
            F.count_if(band.between(-design.affected_bands, -1)).alias(
                "observed_below"
            ),
            F.sum(weight_below).alias("excess"),
            F.sum(-band_weight(0, design.affected_bands - 1)).alias("missing_above"),
            F.sum(weight_below * weight_below).alias("variance"),
        )
    )
    count_columns = ("statements", "observed_below", "excess", "missing_above")
    is_single_statement = F.col("statements") == 1
    earner_totals = earner_months.groupBy(c.EARNER).agg(
        F.lit(labels.ALL).alias(c.PERIOD),
        *(F.sum(name).alias(name) for name in count_columns),
        (
            F.pow(F.sum(F.when(is_single_statement, F.col("excess")).otherwise(0)), 2)
            + F.sum(F.when(is_single_statement, 0).otherwise(F.col("variance")))
        ).alias("variance"),
    )
    # The unpartitioned window is safe because its input is already aggregated to one row per period.
    num_months = F.count("*").over(Window.partitionBy()) - 1
    excess = F.col("excess") / F.col("months")
    std_error = F.sqrt("variance") / F.col("months")
    expected = F.col("observed_below") - F.col("excess")
    return (
        earner_months.unionByName(earner_totals)
        .groupBy(c.PERIOD)
        .agg(*(F.sum(name).alias(name) for name in (*count_columns, "variance")))
        .withColumn(
            "months", F.when(F.col(c.PERIOD) == labels.ALL, num_months).otherwise(1)
        )
        .select(
            c.PERIOD,
            "months",
            "statements",
            "observed_below",
            expected.alias("expected_below"),
            excess.alias("excess_earners"),
            std_error.alias("standard_error"),
            (excess - _Z_95 * std_error).alias("excess_low"),
            (excess + _Z_95 * std_error).alias("excess_high"),
            F.when(expected > 0, F.col("excess") / expected).alias("excess_share"),
            (F.col("missing_above") / F.col("months")).alias("missing_above"),
            F.col("excess").alias("excess_earner_months"),
        )
    )
