"""Preview the effect of a delivery or corrections feed before applying it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch.functions import rules
from earnwatch.functions.money import total
from earnwatch.operators import corrections, validation
from earnwatch.operators.classification import (
    classify,
    filter_valid_periods,
    filter_audit_month,
)
from earnwatch.policy import Policy
from earnwatch.scale.snapshots import snapshot

_REJECT_COUNTS = {
    "bad_header_lines": validation.BAD_HEADER,
    "malformed_lines": validation.MALFORMED_LINE,
    "bad_amount_lines": validation.BAD_AMOUNT,
    "bad_date_lines": validation.BAD_DATE,
}


def delivery_control_totals(lines: DataFrame) -> DataFrame:
    """Compute accepted row counts and amounts, and rejected line counts, per delivered file."""
    reason = F.col(validation.REASON)
    is_valid = reason.isNull()
    totals = (
        validation.validate_lines(lines)
        .groupBy(c.FILE_NAME)
        .agg(
            F.count_if(is_valid).alias("accepted_rows"),
            *(
                F.count_if(reason == code).alias(name)
                for name, code in _REJECT_COUNTS.items()
            ),
            total(F.when(is_valid, F.col(c.GROSS))).alias("gross_total"),
            total(F.when(is_valid, F.col(c.IVA))).alias("iva_total"),
        )
    )
    return (
        lines.select(c.FILE_NAME).distinct().join(totals, c.FILE_NAME, "left").fillna(0)
    )


def reissue_differences(
    ledger: DataFrame, reissue: DataFrame, policy: Policy
) -> DataFrame:
    """Return the earners whose audit month rows a reissue would add, drop or change in any column.

    Rows with a null earner are compared as one group. The two sides are unioned and aggregated
    rather than joined, which avoids a many-to-many join on a fleet's rows.
    """
    old, new = (
        filter_audit_month(df, policy).select(
            *c.LEDGER_COLUMNS, F.lit(is_new).alias("is_new")
        )
        for df, is_new in ((ledger, False), (reissue, True))
    )
    rows_before = F.col("rows_before")
    rows_after = F.col("rows_after")
    net = rules.defense_net(policy)
    change_type = rules.first_match(
        [(rows_before == 0, "ADDED"), (rows_after == 0, "DROPPED")], "CHANGED"
    )
    return (
        old.union(new)
        .groupBy(*c.LEDGER_COLUMNS)
        .agg(
            F.count_if(~F.col("is_new")).alias("rows_before"),
            F.count_if("is_new").alias("rows_after"),
        )
        .groupBy(c.EARNER)
        .agg(
            F.bool_or(rows_before != rows_after).alias("differs"),
            F.sum(rows_before).alias("rows_before"),
            F.sum(rows_after).alias("rows_after"),
            F.max(F.when(rows_before > 0, net)).alias("net_before"),
            F.max(F.when(rows_after > 0, net)).alias("net_after"),
        )
        .filter("differs")
        .drop("differs")
        .withColumns(
            {
                "status_before": rules.classify_status_if_present(
                    rows_before > 0, F.col("net_before"), policy
                ),
                "status_after": rules.classify_status_if_present(
                    rows_after > 0, F.col("net_after"), policy
                ),
                "change": change_type,
            }
        )
    )


def restated_head_counts(
    ledger: DataFrame, feed: DataFrame, policy: Policy
) -> DataFrame:
    """Compute monthly row counts, mandatory counts and covered net, as filed and as restated."""
    latest_corrections = snapshot(
        corrections.get_latest_corrections(filter_valid_periods(feed))
    )
    classified = classify(
        corrections.combine_filed_and_restated(
            filter_valid_periods(ledger), latest_corrections
        ),
        policy,
    )

    def build_aggregates(version: str) -> list[Column]:
        is_covered = F.col(version) & rules.is_mandatory()
        return [
            F.count_if(version).alias(f"{version}_rows"),
            F.count_if(is_covered).alias(f"{version}_mandatory"),
            total(F.when(is_covered, F.col(c.NET))).alias(f"{version}_covered_net"),
        ]

    return classified.groupBy(c.PERIOD).agg(
        *build_aggregates("filed"), *build_aggregates("restated")
    )
