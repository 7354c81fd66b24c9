"""Data quality checks for ledger defects that classification would silently accept."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch.functions import rules
from earnwatch.functions.money import or_zero, total
from earnwatch.functions.periods import is_valid_period, month_number
from earnwatch.operators.classification import (
    filter_non_null_earners,
    filter_valid_periods,
    with_net_income,
)
from earnwatch.policy import Policy


def get_distinct_statements(ledger: DataFrame) -> DataFrame:
    """Return rows with a non-null earner, deduplicated on all fourteen ledger columns."""
    return filter_non_null_earners(ledger).select(*c.LEDGER_COLUMNS).distinct()


def profile_data_quality(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Count each defect per raw period value, including null and malformed periods."""
    checks = _build_quality_checks(policy)
    copy_count = F.col("copies")
    earner_counts = (
        ledger.groupBy(*c.LEDGER_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy(c.PERIOD, c.EARNER)
        .agg(
            F.sum(copy_count).alias("rows"),
            F.count("*").alias("distinct_rows"),
            *(
                F.sum(F.when(failed, copy_count).otherwise(0)).alias(name)
                for name, failed in checks.items()
            ),
        )
    )
    is_repeated = F.col(c.EARNER).isNotNull() & (F.col("rows") > 1)
    return earner_counts.groupBy(c.PERIOD).agg(
        F.coalesce(is_valid_period(), F.lit(False)).alias("valid_period"),
        F.sum("rows").alias("row_count"),
        *(F.sum(name).alias(name) for name in checks),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("surplus_copies"),
        F.count_if(is_repeated).alias("repeated_earners"),
    )


def deduplicate(ledger: DataFrame) -> DataFrame:
    """Keep one complete row per statement, with a count of its source rows.

    A statement is keyed by earner, period and service date range. Its versions are ranked by latest
    payout date, then highest amounts, then category. Rows with a null earner cannot be matched as
    versions of one statement, so only their exact duplicates are merged.
    """
    statement_keys = (c.EARNER, c.PERIOD, c.SERVICE_START, c.SERVICE_END)
    source_rows = F.count("*").alias("source_rows")
    latest_versions = (
        filter_non_null_earners(ledger)
        .groupBy(*statement_keys)
        .agg(
            F.max(F.struct(c.PAYOUT_DATE, *c.AMOUNT_COLUMNS, c.CATEGORY)).alias("kept"),
            source_rows,
        )
        .select(*statement_keys, "kept.*", "source_rows")
    )
    null_earner_rows = (
        ledger.filter(F.col(c.EARNER).isNull())
        .groupBy(*c.LEDGER_COLUMNS)
        .agg(source_rows)
    )
    return null_earner_rows.unionByName(latest_versions)


def split_row_consolidation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Sum multi-statement earner-months, flagging those that reach the threshold only combined."""
    is_hidden_mandatory = rules.meets_threshold_only_combined(
        F.col("highest_net"), F.col("combined_net"), policy.threshold
    )
    return (
        with_net_income(get_distinct_statements(filter_valid_periods(ledger)), policy)
        .groupBy(*c.EARNER_MONTH_KEY)
        .agg(
            F.count("*").alias("statements"),
            F.max(c.NET).alias("highest_net"),
            total(c.NET).alias("combined_net"),
        )
        .filter(F.col("statements") > 1)
        .withColumn("hidden_mandatory", is_hidden_mandatory)
    )


def service_period_overlaps(ledger: DataFrame) -> DataFrame:
    """Find earners whose statements have overlapping service periods.

    Uses a sweep line instead of a self-join. Each statement emits +1 on its first day and -1 after
    its last. Events are summed per day, so even a fleet reduces to one row per calendar day.
    """
    statements = get_distinct_statements(
        ledger.filter(F.col(c.SERVICE_START) <= F.col(c.SERVICE_END))
    )
    events = F.array(
        F.struct(F.unix_date(c.SERVICE_START).alias("day"), F.lit(1).alias("change")),
        F.struct(
            (F.unix_date(c.SERVICE_END) + 1).alias("day"), F.lit(-1).alias("change")
        ),
    )
    earner_window = Window.partitionBy(c.EARNER).orderBy("day")
    intervals = (
        statements.select(c.EARNER, F.inline(events))
        .groupBy(c.EARNER, "day")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("opened"),
        )
        .withColumns(
            {
                "open": F.sum("change").over(earner_window),
                "days": F.lead("day").over(earner_window) - F.col("day"),
            }
        )
    )
    is_covered = F.col("open") >= 1
    is_overlapping = F.col("open") >= 2
    return (
        intervals.groupBy(c.EARNER)
        .agg(
            F.sum("opened").alias("statements"),
            F.sum(F.when(is_covered, F.col("days"))).alias("covered_days"),
            F.sum(F.when(is_overlapping, F.col("days"))).alias("overlap_days"),
            F.date_from_unix_date(F.min(F.when(is_overlapping, F.col("day")))).alias(
                "first_overlap"
            ),
            F.max("open").alias("peak_statements"),
        )
        .filter(F.col("peak_statements") >= 2)
    )


def _build_quality_checks(policy: Policy) -> dict[str, Column]:
    earner = F.col(c.EARNER)
    category = F.col(c.CATEGORY)
    start = F.col(c.SERVICE_START)
    end = F.col(c.SERVICE_END)

    def is_outside_period(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day) - 1 != month_number()

    has_period_mismatch = (
        is_outside_period(start) | is_outside_period(end)
    ) & is_valid_period()
    return {
        "missing_earners": earner.isNull() | (earner == ""),
        "unknown_categories": category.isNull() | ~category.isin(policy.categories),
        "null_gross": F.col(c.GROSS).isNull(),
        "null_iva": F.col(c.IVA).isNull(),
        "negative_amounts": F.least(*c.AMOUNT_COLUMNS) < 0,
        "gross_mismatches": F.col(c.GROSS)
        != reduce(add, map(or_zero, c.COMPONENT_COLUMNS)),
        "bad_service_dates": start.isNull()
        | end.isNull()
        | (start > end)
        | has_period_mismatch,
    }
