"""Deterministic audit sampling. No random numbers are used, so samples are reproducible."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch.functions import rules
from earnwatch.functions.money import TOTAL_TYPE, amount_literal, floor_divide
from earnwatch.operators.classification import (
    filter_non_null_earners,
    classify,
    filter_audit_month,
)
from earnwatch.policy import Policy
from earnwatch.scale.ordering import OrderedGroups, get_top_n_per_group


def audit_sample(ledger: DataFrame, policy: Policy, per_stratum: int = 25) -> DataFrame:
    """Sample clean earners per category and status, ranked by SHA-256 of ``<period>:<earner>``."""
    stratum_keys = [c.GROUP, c.STATUS]
    population = (
        classify(filter_non_null_earners(filter_audit_month(ledger, policy)), policy)
        .filter(rules.is_clean_case())
        .select(rules.category_group(policy), c.STATUS, c.EARNER)
        .distinct()
    )
    sort_key = F.sha2(
        F.concat(F.lit(f"{policy.period}:"), c.EARNER).cast("binary"), 256
    )
    sample = get_top_n_per_group(
        population, stratum_keys, [sort_key], per_stratum, "draw_no"
    )
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_earners")
    )
    # Safe to broadcast: there are only two strata per category group in the policy.
    return sample.join(F.broadcast(stratum_sizes), stratum_keys).select(
        *stratum_keys, "draw_no", c.EARNER, "stratum_earners"
    )


def monetary_unit_sample(
    ledger: DataFrame,
    policy: Policy,
    interval: Decimal = Decimal(10000),
    first_point: Decimal = Decimal(5000),
) -> DataFrame:
    """Sample earners at fixed intervals of the month's cumulative VAT, ordered by earner ID."""
    if not 0 < first_point <= interval:
        raise ValueError("the first selection point must lie within the first interval")

    def last_point_index(running_total: Column) -> Column:
        return floor_divide(
            running_total - amount_literal(first_point), amount_literal(interval)
        )

    earner_totals = (
        filter_non_null_earners(filter_audit_month(ledger, policy))
        .filter(F.col(c.IVA) > 0)
        .groupBy(c.EARNER)
        .agg(F.sum(c.IVA).cast(TOTAL_TYPE).alias("iva_total"))
    )
    earner_iva = F.col("iva_total")
    cumulative_iva = F.col("running_total")
    return (
        OrderedGroups.of(earner_totals, keys=[], order=[c.EARNER])
        .running_sum("running_total", earner_iva)
        .to_frame()
        .withColumn(
            "hits",
            last_point_index(cumulative_iva)
            - last_point_index(cumulative_iva - earner_iva),
        )
        .filter(F.col("hits") > 0)
    )
