"""Ledger-wide statistics computed from fixed-size sketches, without shuffling the ledger."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch import labels
from earnwatch.functions import rules
from earnwatch.functions.money import to_integer_cents, from_integer_cents
from earnwatch.functions.periods import month_number
from earnwatch.operators.classification import (
    filter_non_null_earners,
    classify,
    filter_valid_periods,
)
from earnwatch.policy import Policy
from earnwatch.scale.joins import find_heavy_buckets, key_bucket

_MERGE_BUCKETS = 256


def estimate_net_quantiles(
    ledger: DataFrame, policy: Policy, sketch_size: int = 4096
) -> DataFrame:
    """Estimate percentiles 1 to 99 of defense and conservative net, per month and for ``ALL``.

    Each estimate is an observed value taken from a KLL sketch. At the default sketch size, the rank
    error is within 0.1% with 99% confidence. Months with fewer rows than that size are exact.
    """
    net_columns = {"defense": c.NET, "conservative": c.CONSERVATIVE_NET}
    merge_exprs = [
        F.kll_merge_agg_bigint(position, sketch_size).alias(position)
        for position in net_columns
    ]
    probabilities = F.lit(np.arange(1, 100) / 100)
    return (
        classify(
            filter_valid_periods(ledger).filter(F.col(c.GROSS).isNotNull()), policy
        )
        .select(
            c.PERIOD,
            _merge_bucket(),
            *(to_integer_cents(F.col(net)).alias(p) for p, net in net_columns.items()),
        )
        .groupBy(c.PERIOD, "branch")
        .agg(
            *(
                F.kll_sketch_agg_bigint(position, sketch_size).alias(position)
                for position in net_columns
            )
        )
        .groupBy(c.PERIOD)
        .agg(*merge_exprs)
        .rollup(c.PERIOD)
        .agg(*merge_exprs)
        .unpivot(c.PERIOD, list(net_columns), "income_position", "sketch")
        .select(
            F.coalesce(c.PERIOD, F.lit(labels.ALL)).alias(c.PERIOD),
            "income_position",
            F.kll_sketch_get_n_bigint("sketch").alias(c.HEAD_COUNT),
            F.kll_sketch_get_quantile_bigint("sketch", probabilities).alias(
                "estimates"
            ),
        )
        .select("*", F.posexplode("estimates").alias("index", "cents"))
        .select(
            c.PERIOD,
            "income_position",
            (F.col("index") + 1).alias("percentile"),
            c.HEAD_COUNT,
            from_integer_cents(F.col("cents")).alias("net_estimate"),
        )
    )


def estimate_distinct_earners(
    ledger: DataFrame, policy: Policy, precision_bits: int = 15
) -> DataFrame:
    """Estimate monthly, rolling three-month and cumulative distinct earners per status.

    One HyperLogLog sketch is built per month and status, then merged for the longer windows. The
    standard error is about 0.6% at 15 bits of precision.
    """
    # Null IDs must be filtered out: the sketch skips nulls, but the hash of a null is not null.
    earner_hash = F.xxhash64(c.EARNER).alias(c.EARNER)
    status = rules.classify_status(rules.defense_net(policy), policy.threshold)
    status_window = Window.partitionBy(c.STATUS).orderBy(month_number())

    def estimate_earners_since(month_offset: int) -> Column:
        merged = F.hll_union_agg("sketch").over(
            status_window.rangeBetween(month_offset, 0)
        )
        return F.hll_sketch_estimate(merged)

    return (
        filter_non_null_earners(filter_valid_periods(ledger))
        .select(c.PERIOD, status.alias(c.STATUS), _merge_bucket(), earner_hash)
        .groupBy(c.PERIOD, c.STATUS, "branch")
        .agg(F.hll_sketch_agg(c.EARNER, precision_bits).alias("sketch"))
        .groupBy(c.PERIOD, c.STATUS)
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select(
            c.PERIOD,
            c.STATUS,
            F.hll_sketch_estimate("sketch").alias("earners_in_month"),
            estimate_earners_since(-2).alias("earners_in_three_months"),
            estimate_earners_since(Window.unboundedPreceding).alias("earners_to_date"),
        )
    )


def find_frequent_earners(ledger: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: earner IDs that account for more than ``min_share`` of the rows.

    The first pass counts rows per hash bucket. The second counts individual IDs only in the few
    buckets large enough to contain a heavy hitter. Counts are exact, with no false negatives.
    """
    earner_ids = filter_non_null_earners(ledger).select(c.EARNER)
    heavy_buckets, row_count = find_heavy_buckets(earner_ids, [c.EARNER], min_share)
    return (
        earner_ids.filter(key_bucket([c.EARNER]).isin(list(heavy_buckets)))
        .groupBy(c.EARNER)
        .agg(F.count("*").alias("rows_estimate"))
        .filter(F.col("rows_estimate") > row_count * min_share)
        .withColumn("ledger_rows", F.lit(row_count).cast("long"))
    )


def _merge_bucket() -> Column:
    """Return a salt that distributes the merge of a month's per-partition sketches across tasks."""
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("branch")
