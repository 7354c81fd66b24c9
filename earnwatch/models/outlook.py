"""Forecast status and net income for the audit month from earlier months.

Incomes are modelled as levels: the inverse hyperbolic sine of net income, centred on the threshold.
The transform is approximately logarithmic for typical amounts and remains smooth for zero and
negative ones. Each past month with data for the next month is a training example with
point-in-time features. A few weighted pseudo-observations encode a prior, so the same model works
at any data volume: it reduces to the prior with no data, and the data dominates as it grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch.operators.classification import filter_audit_month
from earnwatch.operators.history import earner_months, earner_month_window
from earnwatch.policy import Policy
from earnwatch.scale.snapshots import snapshot

# Each model's features, mapped to their prior coefficients.
_SWING_PRIOR = {"swing": 0.0, "previous_swing": 0.0, "novelty": 0.0}
_STATUS_PRIOR = {
    **_SWING_PRIOR,
    "standing": 4.0,
    "unproven_standing": 0.0,
    "mandatory_share": 0.0,
}


@dataclass(frozen=True)
class OutlookConfig:
    """Feature engineering settings. Clipping applies to features and labels, not to the history.

    Attributes:
        linear_share: Fraction of the threshold below which levels are linear, not logarithmic.
        largest_swing: Maximum deviation of a month's level from the earner's baseline, the median
            of all their months to date. Limits the effect of data entry errors.
        largest_standing: Maximum distance of the baseline from the threshold. Larger distances
            are clipped because they add no information about the status.
        prior_weight: Sample weight of each pseudo-observation, relative to a real example.
    """

    linear_share: float = 0.01
    largest_swing: float = 0.5
    largest_standing: float = 1.5
    prior_weight: float = 1.0


def next_month_status(
    ledger: DataFrame, policy: Policy, design: OutlookConfig = OutlookConfig()
) -> DataFrame:
    """Predict the probability of mandatory audit-month status for each previous-month earner."""
    history = _build_history_features(ledger, policy, design)
    probability = _fit_probability(history, design)
    return _filter_previous_month(history, policy).select(
        c.EARNER, "last_net", probability
    )


def net_income_forecast(
    ledger: DataFrame, policy: Policy, design: OutlookConfig = OutlookConfig()
) -> DataFrame:
    """Forecast audit-month net income for each previous-month earner."""
    history = _build_history_features(ledger, policy, design)
    forecast = _fit_forecast(history, policy, design)
    return _filter_previous_month(history, policy).select(
        c.EARNER, "last_net", "history_months", forecast
    )


def backtest(
    ledger: DataFrame, policy: Policy, design: OutlookConfig = OutlookConfig()
) -> DataFrame:
    """Evaluate both models on the audit month against a naive last-value forecast.

    Returns one row per history length, plus an overall row with a null length. Status errors are
    Brier scores. Net errors are symmetric mean absolute percentage errors (sMAPE, as a fraction),
    which prevents a single mistyped amount from dominating the metric.
    """
    history = _build_history_features(ledger, policy, design)
    predictions = _filter_previous_month(history, policy).select(
        "*", _fit_probability(history, design), _fit_forecast(history, policy, design)
    )
    actual = F.col(c.MONTH_NET)
    naive = F.col("last_net")

    def brier_score(probability: Column) -> Column:
        return F.avg(
            F.pow(probability - (actual >= policy.threshold).cast("double"), 2)
        )

    def smape(forecast: Column) -> Column:
        relative_error = F.try_divide(
            2 * F.abs(forecast - actual), F.abs(forecast) + F.abs(actual)
        )
        return F.avg(F.coalesce(relative_error, F.lit(0.0)))

    return (
        predictions.join(
            earner_months(filter_audit_month(ledger, policy), policy), c.EARNER
        )
        .rollup("history_months")
        .agg(
            F.count("*").alias("earners"),
            brier_score(F.col("probability")).alias("status_error"),
            brier_score((naive >= policy.threshold).cast("double")).alias(
                "repeat_status_error"
            ),
            smape(F.col("forecast_net")).alias("net_error"),
            smape(naive.cast("double")).alias("repeat_net_error"),
        )
    )


def _fit_probability(history: DataFrame, design: OutlookConfig) -> Column:
    prior_prob = _logistic(F.col("label"))
    outcomes = F.explode(
        F.create_map(F.lit(1.0), prior_prob, F.lit(0.0), 1 - prior_prob)
    )
    prior = _build_prior_examples(history, _STATUS_PRIOR).select("features", outcomes)
    prior = prior.select("features", "key", F.col("value") * design.prior_weight)
    observed = _build_training_examples(
        history, _STATUS_PRIOR, F.col("next_mandatory").cast("double")
    )
    estimator = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-5)
    model = estimator.fit(observed.union(prior))
    return _logistic(_linear_score(model, _STATUS_PRIOR)).alias("probability")


def _fit_forecast(history: DataFrame, policy: Policy, design: OutlookConfig) -> Column:
    """Forecast net income from the baseline level plus a regression on recent deviations."""
    label = _clip(F.col("next_level") - F.col("usual"), design.largest_swing)
    prior = _build_prior_examples(history, _SWING_PRIOR).withColumn(
        "weight", F.lit(design.prior_weight)
    )
    estimator = LinearRegression(weightCol="weight", regParam=1e-4, solver="normal")
    model = estimator.fit(
        _build_training_examples(history, _SWING_PRIOR, label).union(prior)
    )
    level = F.col("usual") + _linear_score(model, _SWING_PRIOR)
    threshold_ratio = (
        F.sinh(level + math.asinh(1 / design.linear_share)) * design.linear_share
    )
    return (threshold_ratio * float(policy.threshold)).alias("forecast_net")


def _build_history_features(
    ledger: DataFrame, policy: Policy, design: OutlookConfig
) -> DataFrame:
    """Build features and next-month labels for every earner-month before the audit month."""
    month = F.col(c.MONTH_NO)
    level = F.col("level")
    baseline = F.col("usual")
    threshold_ratio = F.col(c.MONTH_NET).cast("double") / float(policy.threshold)
    scale = design.linear_share
    clipped_baseline = _clip(baseline, design.largest_standing)
    expanding_window = earner_month_window().rowsBetween(Window.unboundedPreceding, 0)
    is_mandatory = F.col(c.MONTH_NET) >= policy.threshold
    has_next_month = F.lead(month).over(earner_month_window()) == month + 1
    levels, size = F.col("levels"), F.size("levels")

    def clipped_deviation(value: Column) -> Column:
        return _clip(value - baseline, design.largest_swing)

    median = (
        F.get(levels, F.shiftright(size - 1, 1)) + F.get(levels, F.shiftright(size, 1))
    ) / 2
    features = (
        earner_months(ledger.filter(F.col(c.PERIOD) < policy.period), policy)
        .withColumn("level", F.asinh(threshold_ratio / scale) - math.asinh(1 / scale))
        .withColumns(
            {
                "history_months": F.count("*").over(expanding_window).cast("int"),
                "mandatory_share": F.avg(is_mandatory.cast("int")).over(
                    expanding_window
                ),
                "levels": F.sort_array(F.collect_list(level).over(expanding_window)),
                "previous_level": F.coalesce(
                    F.lag(level).over(earner_month_window()), level
                ),
                "next_level": F.when(
                    has_next_month, F.lead(level).over(earner_month_window())
                ),
                "next_mandatory": F.lead(is_mandatory).over(earner_month_window()),
            }
        )
        .withColumn("usual", median)
        .select(
            c.EARNER,
            month,
            F.col(c.MONTH_NET).alias("last_net"),
            "history_months",
            "next_level",
            "next_mandatory",
            baseline,
            clipped_deviation(level).alias("swing"),
            clipped_deviation(F.col("previous_level")).alias("previous_swing"),
            (1 / size).alias("novelty"),
            clipped_baseline.alias("standing"),
            (clipped_baseline / size).alias("unproven_standing"),
            "mandatory_share",
        )
    )
    return snapshot(features).frame


def _filter_previous_month(history: DataFrame, policy: Policy) -> DataFrame:
    return history.filter(F.col(c.MONTH_NO) == policy.month_no - 1)


def _build_training_examples(
    history: DataFrame, features: Iterable[str], label: Column
) -> DataFrame:
    labelled = history.filter(F.col("next_level").isNotNull()).withColumn(
        "label", label
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(labelled).select(
        "features", "label", F.lit(1.0).alias("weight")
    )


def _build_prior_examples(history: DataFrame, prior: Mapping[str, float]) -> DataFrame:
    """Build pseudo-observations at +/-0.5 on each feature axis, labelled with the prior's score."""
    points = (
        F.struct(
            F.lit([step * (name == feature) for name in prior]).alias("point"),
            F.lit(step * weight).alias("label"),
        )
        for feature, weight in prior.items()
        for step in (-0.5, 0.5)
    )
    df = history.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*points))
    )
    return df.select(array_to_vector("point").alias("features"), "label")


def _logistic(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


def _linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Iterable[str]
) -> Column:
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.lit(-limit), F.least(value, F.lit(limit)))
