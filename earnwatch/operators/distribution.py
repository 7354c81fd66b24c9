"""Exact distribution of net income relative to the threshold, per month and category."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch.functions import rules
from earnwatch.functions.money import INCOME_TYPE, amount_literal, floor_divide
from earnwatch.operators.classification import filter_valid_periods, with_net_income
from earnwatch.policy import Policy
from earnwatch.scale.joins import lookup
from earnwatch.scale.ordering import get_top_n_per_group

_GROUP_KEYS = (c.PERIOD, c.GROUP)

# A band of this width holds at most 10,000 distinct net values, regardless of its row count.
_SEARCH_BAND_WIDTH = Decimal(100)


def net_band_index(policy: Policy, width: Decimal) -> Column:
    """Return the net income's band index. Band 0 starts at the threshold; -1 ends just below it."""
    return floor_divide(F.col(c.NET) - policy.threshold, amount_literal(width)).alias(
        "band"
    )


def threshold_histogram(
    ledger: DataFrame, policy: Policy, width: Decimal = Decimal(250)
) -> DataFrame:
    """Count rows per net income band, with each band's share of its month and category."""
    band_counts = _count_by_band(_select_net_incomes(ledger, policy), policy, width)
    return band_counts.select(
        *_GROUP_KEYS,
        "band",
        (F.col("band") * width + policy.threshold)
        .cast(INCOME_TYPE)
        .alias("band_start"),
        F.col("rows").alias(c.HEAD_COUNT),
        (F.col("rows") / F.sum("rows").over(Window.partitionBy(*_GROUP_KEYS))).alias(
            "share"
        ),
    )


def edge_cases_by_group(
    ledger: DataFrame, policy: Policy, limit: int = 10
) -> DataFrame:
    """Return the rows nearest the threshold on each side, breaking ties by earner."""
    distances = _select_net_incomes(ledger, policy).select(
        "*",
        rules.classify_status(F.col(c.NET), policy.threshold).alias(c.STATUS),
        rules.distance_to_threshold(policy),
    )
    nearest = get_top_n_per_group(
        distances, [*_GROUP_KEYS, c.STATUS], [c.DISTANCE, c.EARNER], limit, "place"
    )
    return nearest.select(*_GROUP_KEYS, c.STATUS, "place", c.EARNER, c.NET, c.DISTANCE)


def net_income_percentiles(
    ledger: DataFrame,
    policy: Policy,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute exact nearest-rank percentiles of net income and the share below the threshold.

    To avoid a large sort, a histogram locates the band containing each target rank, and a second
    scan counts individual values within those bands only.
    """
    net_incomes = _select_net_incomes(ledger, policy)
    row_count = F.col("rows")
    group_window = Window.partitionBy(*_GROUP_KEYS)
    group_size = F.sum(row_count).over(group_window)
    count_below = F.sum(F.when(F.col("band") < 0, row_count).otherwise(0)).over(
        group_window
    )
    rank = -floor_divide(-F.col(c.HEAD_COUNT) * F.col("percent"), F.lit(100))
    target_bands = (
        _count_by_band(net_incomes, policy, _SEARCH_BAND_WIDTH)
        .withColumns(
            {
                c.HEAD_COUNT: group_size,
                "share_below_threshold": count_below / group_size,
                "rows_before": F.sum(row_count).over(group_window.orderBy("band"))
                - row_count,
            }
        )
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .withColumn("rank_in_band", rank - F.col("rows_before"))
        .filter(F.col("rank_in_band").between(1, row_count))
        .drop("rows", "rows_before")
    )
    group_columns = (*_GROUP_KEYS, c.HEAD_COUNT, "share_below_threshold")
    banded = net_incomes.select(
        *_GROUP_KEYS, c.NET, net_band_index(policy, _SEARCH_BAND_WIDTH)
    )
    running_count = F.sum(row_count).over(
        Window.partitionBy(*_GROUP_KEYS, "percent").orderBy(c.NET)
    )
    percentile_exprs = {
        f"p{p}": F.min(F.when(F.col("percent") == p, F.col(c.NET))) for p in percentiles
    }
    return (
        lookup(banded, target_bands, [*_GROUP_KEYS, "band"])
        .groupBy(*group_columns, "percent", "rank_in_band", c.NET)
        .agg(F.count("*").alias("rows"))
        .withColumn("so_far", running_count)
        .filter(F.col("so_far") >= F.col("rank_in_band"))
        .groupBy(*group_columns)
        .agg(*(expr.alias(name) for name, expr in percentile_exprs.items()))
        .select(*_GROUP_KEYS, c.HEAD_COUNT, *percentile_exprs, "share_below_threshold")
    )


def _select_net_incomes(ledger: DataFrame, policy: Policy) -> DataFrame:
    return with_net_income(filter_valid_periods(ledger), policy).select(
        c.PERIOD, rules.category_group(policy), c.EARNER, c.NET
    )


def _count_by_band(net_incomes: DataFrame, policy: Policy, width: Decimal) -> DataFrame:
    return net_incomes.groupBy(*_GROUP_KEYS, net_band_index(policy, width)).agg(
        F.count("*").alias("rows")
    )
