"""Incrementally track the payout at which an earner's monthly net first reaches the threshold.

The state for each month stores every day's total and peak intraday running sum, which is enough to
identify the day of the first crossing. New entries therefore require sorting only their own
earner-days and the days of any crossings they may have shifted, never a whole month.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StructType

from earnwatch import columns as c
from earnwatch.functions.money import TOTAL_TYPE, or_zero, round_to_cents
from earnwatch.operators.entries import DAY
from earnwatch.policy import Policy
from earnwatch.scale.joins import lookup
from earnwatch.scale.ordering import OrderedGroups, get_last_per_key
from earnwatch.scale.snapshots import Snapshot, snapshot

_EXACT_DECIMAL = DecimalType(36, 8)
_EARNER_DAY_KEYS = (*c.EARNER_MONTH_KEY, DAY)
_DAY_SUMMARY_SCHEMA = (
    StructType()
    .add(DAY, "string")
    .add("total", _EXACT_DECIMAL)
    .add("peak", _EXACT_DECIMAL)
)

MONTH_STATE_SCHEMA = (
    StructType()
    .add(c.EARNER, "string")
    .add(c.PERIOD, "string")
    .add("entry_id", "long")
    .add("crossed_at", "timestamp")
    .add("net_at_crossing", TOTAL_TYPE)
    .add("month_net", TOTAL_TYPE)
    .add("days", ArrayType(_DAY_SUMMARY_SCHEMA))
)

# Returns all entries for the given days, both existing and new, deduplicated.
EntryReader = Callable[[list[str]], DataFrame]


def collect_distinct_days(df: DataFrame) -> list[str]:
    """Collect distinct days to the driver. Their count is bounded by the calendar, not data size."""
    return [row[0] for row in df.select(DAY).distinct().collect()]


def crossed(months: DataFrame) -> DataFrame:
    """Return the threshold crossings from rows matching :data:`MONTH_STATE_SCHEMA`."""
    return months.filter(F.col("entry_id").isNotNull()).drop("days")


def update_month_state(
    state: DataFrame, new_entries: DataFrame, read_entries: EntryReader, policy: Policy
) -> DataFrame:
    """Merge new entries into :data:`MONTH_STATE_SCHEMA` rows, leaving other months unchanged."""
    keys = list(c.EARNER_MONTH_KEY)
    affected_days = snapshot(new_entries.select(*_EARNER_DAY_KEYS).distinct())
    new_days = (
        _with_running_sum(affected_days, read_entries)
        .groupBy(*_EARNER_DAY_KEYS)
        .agg(
            F.sum("value").cast(_EXACT_DECIMAL).alias("total"),
            F.max("running").alias("peak"),
        )
    )
    old_days = state.join(affected_days.frame, keys, "left_semi").select(
        *keys, F.inline("days")
    )
    days = old_days.withColumn("new", F.lit(False)).union(
        new_days.withColumn("new", F.lit(True))
    )
    months = snapshot(
        _aggregate_months(get_last_per_key(days, _EARNER_DAY_KEYS, ["new"]), policy)
    ).frame

    needs_recompute = F.col(DAY) >= F.col("first_new_day")
    unchanged = state.join(months.filter(~needs_recompute), keys, "left_semi")
    crossing_days = snapshot(
        months.filter(needs_recompute).select(*_EARNER_DAY_KEYS, "carried")
    )
    recomputed = _find_first_crossing(
        _with_running_sum(crossing_days, read_entries), policy
    )
    updated = months.join(
        recomputed.union(unchanged.select(*recomputed.columns)), keys, "left"
    )
    return state.join(months, keys, "left_anti").union(
        updated.select(*MONTH_STATE_SCHEMA.names)
    )


def _with_running_sum(days: Snapshot, read_entries: EntryReader) -> DataFrame:
    """Read the entries for the given earner-days and add an intraday ``running`` sum."""
    entries = lookup(
        read_entries(collect_distinct_days(days.frame)),
        days.frame,
        _EARNER_DAY_KEYS,
        "inner",
        days.size,
    )
    ordered = OrderedGroups.of(entries, _EARNER_DAY_KEYS, ["earned_at", "entry_id"])
    running_sums = ordered.running_sum("running", F.col("value")).to_frame()
    return running_sums.withColumn("running", F.col("running").cast(_EXACT_DECIMAL))


def _aggregate_months(days: DataFrame, policy: Policy) -> DataFrame:
    """Return each month's net, daily summaries, crossing day and the sum ``carried`` into it."""
    month_window = Window.partitionBy(*c.EARNER_MONTH_KEY).orderBy(DAY)
    opening_balance = or_zero(
        F.sum("total").over(month_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    crossing_candidate = F.when(
        _cumulative_net("peak") >= policy.threshold, F.struct(DAY, "carried")
    )
    return (
        days.withColumn("carried", opening_balance.cast(_EXACT_DECIMAL))
        .groupBy(*c.EARNER_MONTH_KEY)
        .agg(
            round_to_cents(F.sum("total"), TOTAL_TYPE).alias("month_net"),
            F.collect_list(F.struct(*_DAY_SUMMARY_SCHEMA.names)).alias("days"),
            F.min(F.when(F.col("new"), F.col(DAY))).alias("first_new_day"),
            F.min(crossing_candidate).alias("crossing"),
        )
        .select("*", "crossing.*")
        .drop("crossing")
    )


def _find_first_crossing(entries: DataFrame, policy: Policy) -> DataFrame:
    net = _cumulative_net("running")
    crossing = F.struct(
        F.col("earned_at").alias("crossed_at"), "entry_id", net.alias("net_at_crossing")
    )
    first_crossing = F.min(F.when(net >= policy.threshold, crossing)).alias("first")
    return (
        entries.groupBy(*c.EARNER_MONTH_KEY)
        .agg(first_crossing)
        .select(*c.EARNER_MONTH_KEY, "first.*")
    )


def _cumulative_net(intraday_column: str) -> Column:
    return round_to_cents(F.col("carried") + F.col(intraday_column), TOTAL_TYPE)
