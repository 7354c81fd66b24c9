"""Process the ledger's change feed. Each correction upserts or deletes an entire earner-month.

The feed contains duplicate and out-of-order corrections. The latest correction is determined only
by issue time, with the correction id as a tiebreaker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earnwatch import columns as c
from earnwatch.functions import rules
from earnwatch.functions.money import INCOME_TYPE
from earnwatch.policy import Policy
from earnwatch.scale.joins import lookup, anti_join
from earnwatch.scale.ordering import OrderedGroups, get_last_per_key
from earnwatch.scale.snapshots import Snapshot

UPSERT = "UPSERT"
DELETE = "DELETE"
ISSUE_ORDER = ("issued_at", "correction_id")

HISTORY_SCHEMA = (
    StructType()
    .add("correction_id", "long")
    .add(c.EARNER, "string")
    .add(c.PERIOD, "string")
    .add("version_no", "integer")
    .add("change_type", "string")
    .add("valid_from", "timestamp")
    .add("valid_to", "timestamp")
    .add("is_current", "boolean")
    .add(c.MONTH_NET, INCOME_TYPE)
)


def is_upsert() -> Column:
    """Return whether a correction is an upsert, which supplies a new statement."""
    return F.col("change_type") == UPSERT


def get_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Return corrections with a non-null earner and period and a known change type."""
    return corrections.filter(_rejection_reason().isNull())


def get_invalid_corrections(corrections: DataFrame) -> DataFrame:
    """Return deduplicated invalid corrections with a rejection ``reason``."""
    return (
        corrections.withColumn("reason", _rejection_reason())
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction for each earner-month."""
    valid_df = get_valid_corrections(corrections).select(
        *ISSUE_ORDER, "change_type", *c.LEDGER_COLUMNS
    )
    return get_last_per_key(valid_df, c.EARNER_MONTH_KEY, ISSUE_ORDER)


def corrected_statuses(corrections: DataFrame, policy: Policy) -> DataFrame:
    """Return the latest corrections, including deletes, with their net income and status."""
    net = rules.defense_net(policy)
    statuses = get_valid_corrections(corrections).select(
        *c.EARNER_MONTH_KEY,
        "correction_id",
        "issued_at",
        "change_type",
        c.CATEGORY,
        net.alias(c.NET),
        rules.classify_status(net, policy.threshold).alias(c.STATUS),
    )
    return get_last_per_key(statuses, c.EARNER_MONTH_KEY, ISSUE_ORDER)


def apply_corrections(ledger: DataFrame, standing: Snapshot) -> DataFrame:
    """Drop all rows of each corrected earner-month and append the upserted statements."""
    unchanged = anti_join(ledger, standing, c.EARNER_MONTH_KEY)
    upserts = standing.frame.filter(is_upsert())
    return unchanged.unionByName(upserts, allowMissingColumns=True).select(
        *ledger.columns
    )


def combine_filed_and_restated(ledger: DataFrame, standing: Snapshot) -> DataFrame:
    """Union the pre- and post-correction rows, flagged as ``filed``, ``restated`` or both."""
    keys = standing.frame.select(*c.EARNER_MONTH_KEY, F.lit(False).alias("restated"))
    size = standing.size_of(c.EARNER_MONTH_KEY)
    filed = lookup(ledger, keys, c.EARNER_MONTH_KEY, "left", size).fillna(
        {"restated": True}
    )
    upserts = standing.frame.filter(is_upsert()).select(
        *c.LEDGER_COLUMNS, F.lit(True).alias("restated")
    )
    return filed.withColumn("filed", F.lit(True)).unionByName(
        upserts.withColumn("filed", F.lit(False))
    )


def compute_status_changes(
    ledger: DataFrame, standing: Snapshot, policy: Policy
) -> DataFrame:
    """Compare each earner-month's net income and status before and after its latest correction."""
    net = rules.defense_net(policy)
    keys = standing.frame.select(*c.EARNER_MONTH_KEY)
    size = standing.size_of(c.EARNER_MONTH_KEY)
    before = (
        lookup(ledger, keys, c.EARNER_MONTH_KEY, "left_semi", size)
        .groupBy(*c.EARNER_MONTH_KEY)
        .agg(F.count("*").alias("rows_before"), F.max(net).alias("net_before"))
    )
    status_before = rules.classify_status_if_present(
        F.col("rows_before") > 0, F.col("net_before"), policy
    )
    return (
        standing.frame.join(before, list(c.EARNER_MONTH_KEY), "left")
        .select(
            *c.EARNER_MONTH_KEY,
            "correction_id",
            F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
            "net_before",
            status_before.alias("status_before"),
            F.when(is_upsert(), net).alias("net_after"),
            rules.classify_status_if_present(is_upsert(), net, policy).alias(
                "status_after"
            ),
        )
        .withColumn("status_changed", F.col("status_before") != F.col("status_after"))
    )


def extract_versions(corrections: DataFrame, policy: Policy) -> DataFrame:
    """Convert valid corrections to unordered version records for the history table."""
    return get_valid_corrections(corrections).select(
        "correction_id",
        *c.EARNER_MONTH_KEY,
        "change_type",
        F.col("issued_at").alias("valid_from"),
        F.when(is_upsert(), rules.defense_net(policy)).alias(c.MONTH_NET),
    )


def build_version_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per earner-month from :func:`extract_versions` output.

    Versions are deduplicated, numbered and assigned a validity interval.
    """
    ordered = OrderedGroups.of(
        versions.distinct(), c.EARNER_MONTH_KEY, ["valid_from", "correction_id"]
    )
    return (
        ordered.running_sum("version_no", F.lit(1))
        .next_in_order("valid_to")
        .to_frame()
        .withColumn("version_no", F.col("version_no").cast("int"))
        .withColumn("is_current", F.col("valid_to").isNull() & is_upsert())
        .select(*HISTORY_SCHEMA.names)
    )


def _rejection_reason() -> Column:
    is_known_type = F.coalesce(F.col("change_type").isin(UPSERT, DELETE), F.lit(False))
    return rules.first_match(
        [
            (F.col(c.EARNER).isNull(), "MISSING_EARNER"),
            (F.col(c.PERIOD).isNull(), "MISSING_PERIOD"),
            (~is_known_type, "UNKNOWN_TYPE"),
        ]
    )
