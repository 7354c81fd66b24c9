"""Infer a statement's vehicle category from its amounts.

Taxes are withheld on net income, so the tax-to-income ratio identifies the multiplier. A decision
tree learns the split thresholds for those ratios, and which ratio to use when others are missing
or reflect tax withheld on an incorrect base.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch.functions import rules
from earnwatch.functions.money import or_zero
from earnwatch.operators.classification import filter_valid_periods, filter_audit_month
from earnwatch.policy import Policy

log = logging.getLogger(__name__)

# Sentinel for an undefined ratio. The tree can separate it from all valid ratios.
_MISSING_RATIO = -1.0


def repair_categories(ledger: DataFrame, policy: Policy, seed: int = 0) -> DataFrame:
    """Predict a category for each audit-month row and impute missing or unknown categories.

    The tree is trained on earlier months only. If they have no labelled rows, every prediction
    falls back to the category that excludes the least income.
    """
    categories = F.lit(policy.categories)
    is_known = F.col(c.CATEGORY).isin(policy.categories)
    train_df = filter_valid_periods(ledger).filter(
        is_known & (F.col(c.PERIOD) < policy.period)
    )
    audit_df = filter_audit_month(ledger, policy)
    if len(policy.categories) == 1 or train_df.isEmpty():
        fallback = max(policy.categories, key=policy.multipliers.get)
        log.warning(
            "there is nothing to learn categories from; every prediction is %s",
            fallback,
        )
        predicted = F.lit(fallback)
    else:
        metadata = {"ml_attr": {"type": "nominal", "vals": policy.categories}}
        label = (F.array_position(categories, F.col(c.CATEGORY)) - 1.0).alias(
            "label", metadata=metadata
        )
        tree = DecisionTreeClassifier(
            maxDepth=6, maxBins=128, minInstancesPerNode=5, seed=seed
        )
        model = tree.fit(_with_features(train_df).select("features", label))
        audit_df = (
            model.setProbabilityCol("")
            .setRawPredictionCol("")
            .transform(_with_features(audit_df))
        )
        predicted = F.get(categories, F.col("prediction").cast("int"))
    return audit_df.select(
        c.EARNER,
        c.CATEGORY,
        c.GROSS,
        c.IVA,
        predicted.alias("predicted_category"),
        F.when(is_known, F.col(c.CATEGORY))
        .otherwise(predicted)
        .alias("repaired_category"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    bases = {
        "income": rules.defense_income(),
        "work": or_zero(c.SERVICE) + or_zero(c.PROMOTIONS),
        "gross": F.col(c.GROSS),
    }
    ratios = {
        f"{tax}_over_{name}": F.coalesce(
            F.try_divide(F.col(tax).cast("double"), base.cast("double")),
            F.lit(_MISSING_RATIO),
        )
        for tax in (c.IVA, c.ISR)
        for name, base in bases.items()
    }
    assembler = VectorAssembler(inputCols=list(ratios), outputCol="features")
    return assembler.transform(df.withColumns(ratios))
