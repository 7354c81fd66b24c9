"""Cluster earners by income composition and how often they reach the threshold."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch.functions.money import or_zero
from earnwatch.operators.classification import filter_non_null_earners, with_net_income
from earnwatch.policy import Policy
from earnwatch.scale.snapshots import snapshot

log = logging.getLogger(__name__)

_SHARE_FEATURES = {
    "tips_share": c.TIPS,
    "referral_share": c.REFERRALS,
    "promotion_share": c.PROMOTIONS,
    "cash_share": c.CASH,
}
FEATURES = (*_SHARE_FEATURES, "mandatory_share")


def build_earner_profiles(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Compute each component's share of gross and the fraction of mandatory rows per earner."""

    def share_of_gross(component: str) -> Column:
        share = or_zero(F.sum(component)).cast("double") / F.sum(c.GROSS).cast("double")
        return F.greatest(F.lit(0.0), F.least(share, F.lit(1.0)))

    return (
        with_net_income(
            filter_non_null_earners(ledger).filter(F.col(c.GROSS) > 0), policy
        )
        .groupBy(c.EARNER)
        .agg(
            *(
                share_of_gross(component).alias(name)
                for name, component in _SHARE_FEATURES.items()
            ),
            F.avg((F.col(c.NET) >= policy.threshold).cast("int")).alias(
                "mandatory_share"
            ),
        )
    )


def cluster_earners(
    ledger: DataFrame,
    policy: Policy,
    num_segments: int = 5,
    seed: int = 0,
    max_iter: int = 300,
) -> DataFrame:
    """Return earner profiles with a k-means ``segment``, numbered by ascending mandatory share.

    Iterates until the centroids converge, and logs a warning if ``max_iter`` is reached.
    """
    profiles = snapshot(build_earner_profiles(ledger, policy))
    if not profiles.count:
        return profiles.frame.withColumn("segment", F.lit(0))
    features_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(profiles.frame)
    # The block solver fails when there are fewer distinct profiles than segments.
    estimator = KMeans(k=num_segments, maxIter=max_iter, seed=seed, solver="row")
    model = estimator.fit(features_df.select("features"))
    if model.summary.numIter >= max_iter:
        log.warning("the segments had not settled after %d passes", max_iter)
    mandatory_shares = [centroid[-1] for centroid in model.clusterCenters()]
    cluster_order = sorted(
        range(len(mandatory_shares)), key=mandatory_shares.__getitem__
    )
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return model.transform(features_df).select(
        c.EARNER, *FEATURES, segment.cast("int").alias("segment")
    )
