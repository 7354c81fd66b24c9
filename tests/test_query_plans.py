"""Physical plan checks for performance regressions that would only show at scale."""

from __future__ import annotations

import re

import pytest

from earnwatch import DEFAULT_POLICY
from earnwatch import columns as c
from earnwatch.catalog import get_jobs
from earnwatch.operators import reports, validation
from earnwatch.plans.audit_run import load_stored_audit
from earnwatch.plans.ledger_store import LedgerStore
from earnwatch.scale.snapshots import cached
from earnwatch.sources.inputs import CSV_LINES, LEDGER
from tests.support import get_physical_plan, count_rows_read


@pytest.fixture(scope="module")
def plan_of(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return lambda name: get_physical_plan(get_jobs()[name](session, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "final_results",
        "view_iva_clean_sample",
        "iva_alert_causes",
        "threshold_headroom",
    ],
)
def test_row_level_jobs_push_down_filters_and_avoid_shuffles(plan_of, name):
    plan = plan_of(name)
    assert "EqualTo(period,2026-03)" in plan
    assert not re.search("Exchange|Join|Python", plan)


def test_classification_counts_prunes_unused_columns(plan_of):
    read_schema = re.search(
        "ReadSchema: struct<(.*)>", plan_of("classification_counts")
    )[1]
    required_columns = {c.PERIOD, c.CATEGORY, c.GROSS, c.TIPS, c.REFERRALS, c.CASH}
    assert set(re.findall(r"(\w+):", read_schema)) == required_columns


@pytest.mark.parametrize(
    "name",
    [
        "scenario_summaries",
        "exclusion_waterfall",
        "threshold_sweep",
        "tolerance_sweep",
        "policy_what_if",
        "ledger_quality_profile",
        "service_period_overlaps",
        "status_transitions",
        "approx_net_quantiles",
        "approx_distinct_earners",
    ],
)
def test_summaries_scan_ledger_once_without_cross_joins(plan_of, name):
    plan = plan_of(name)
    assert plan.count("earnings_core.parquet") == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "name, passes",
    [
        ("register_views", 2),
        ("sql_over_views", 2),
        ("results_backfill", 3),
        ("results_refresh", 3),
    ],
)
def test_scan_count_across_ledger_and_intermediate_copies(
    spark, sample_dir, name, passes
):
    rows_read = count_rows_read(
        spark, lambda: get_jobs()[name](spark, sample_dir).limit(1).collect()
    )
    assert rows_read // LEDGER.read(spark, sample_dir).count() == passes


def test_sql_over_views_salts_by_partition_id_and_semi_joins_before_counting(plan_of):
    plan = plan_of("sql_over_views")
    assert "SPARK_PARTITION_ID() AS salt" in plan
    assert re.search(r"partial_count.*LeftSemi", plan, re.DOTALL)


def test_exported_report_is_not_sorted_again(plan_of):
    assert not re.search("Exchange|Sort|earnings_core", plan_of("report_tax_alerts"))


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    audit = reports.Audit.of(LEDGER.read(spark, sample_dir), DEFAULT_POLICY)
    assert "TakeOrderedAndProject" in get_physical_plan(reports.edge_cases(audit))
    assert re.search("WindowGroupLimit .* Partial", plan_of("edge_cases_by_group"))
    assert re.search("WindowGroupLimit .* Partial", plan_of("audit_sample"))


def test_payout_entry_month_filter_is_pushed_down(plan_of):
    assert "GreaterThanOrEqual(earned_at," in plan_of("ledger_entry_reconciliation")


def test_csv_lines_are_parsed_once(spark, awkward_dir):
    validated_df = validation.validate_lines(CSV_LINES.read(spark, awkward_dir))
    assert (
        get_physical_plan(validation.get_rejected_lines(validated_df)).count(
            "regexp_extract_all"
        )
        == 1
    )
    with cached(validated_df):
        assert "InMemoryTableScan" in get_physical_plan(
            validation.get_accepted_rows(validated_df)
        )


def test_stored_audit_prunes_partitions_by_month(spark, awkward_dir, warehouse):
    LedgerStore(warehouse).start_from(LEDGER.read(spark, awkward_dir))
    plan = get_physical_plan(load_stored_audit(warehouse, DEFAULT_POLICY).results)
    assert re.search(r"PartitionFilters: \[[^]]*month#\d+ = 2026-03", plan)
