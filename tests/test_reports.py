"""Tests for report ordering, exports, registered views and the end-to-end monthly audit."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from earnwatch import Policy
from earnwatch import columns as c
from earnwatch.catalog import get_jobs, get_sql_definition
from earnwatch.operators.reports import REPORTS
from earnwatch.plans import audit, views
from earnwatch.plans.ledger_store import LedgerStore
from earnwatch.sources import changes, exports
from earnwatch.sources.inputs import LEDGER
from earnwatch.sources.warehouse import Table
from tests.support import (
    to_multiset,
    list_data_files,
    frame,
    run_sql,
    make_statement,
    stopping_after,
)

SORT_KEYS = {
    "report_raw": [c.EARNER],
    "report_cleansed": [c.EARNER],
    "report_vehicle": [c.EARNER],
    "scenario_counts": [c.HEAD_COUNT, c.SCENARIO],
    "report_iva_clean": [c.CATEGORY, c.NET, c.EARNER],
    "report_referrals": [c.CATEGORY, c.REFERRALS, c.EARNER],
    "report_presumptive": [c.CATEGORY, c.PRESUMPTIVE_NET, c.EARNER],
    "report_tax_alerts": [c.EARNER],
    "report_edge_cases": [c.DISTANCE, c.EARNER, c.CATEGORY, c.NET],
}
EXPORTS = [report.export_name for report in REPORTS.values() if report.export_name]


def read_exported_rows(
    warehouse_dir: Path | str, export_name: str
) -> list[dict[str, str]]:
    """Read a CSV export as an external consumer would, with part files in name order."""
    rows = []
    for part_file in sorted(
        list_data_files(Path(warehouse_dir, "exports", export_name))
    ):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@pytest.mark.parametrize("name", SORT_KEYS)
def test_report_order_matches_sql_definition(spread, awkward_dir, name):
    expected = run_sql(get_sql_definition(name), awkward_dir).select(SORT_KEYS[name])
    actual = get_jobs()[name](spread, awkward_dir).toArrow().select(SORT_KEYS[name])
    assert actual.to_pylist() == expected.to_pylist()


def test_export_preserves_row_order_and_overwrites_previous_export(
    spread, awkward_dir, empty_dir, tmp_path
):
    export_name = "scenario_1_iva_clean_sample"
    report_df = audit.report_iva_clean(spread, awkward_dir, warehouse_dir=str(tmp_path))
    keys = SORT_KEYS["report_iva_clean"]
    expected = [
        ["" if r[key] is None else str(r[key]) for key in keys]
        for r in report_df.collect()
    ]
    assert len(list_data_files(tmp_path)) > 1
    assert [
        [row[key] for key in keys] for row in read_exported_rows(tmp_path, export_name)
    ] == expected

    (tmp_path / "notes.txt").write_text("kept")
    audit.report_iva_clean(spread, empty_dir, warehouse_dir=str(tmp_path))
    assert [part.read_text() for part in list_data_files(tmp_path)] == [
        ",".join(report_df.columns) + "\n"
    ]
    assert (tmp_path / "notes.txt").exists()


def test_csv_and_json_exports_round_trip(spark, warehouse):
    ids = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\\",
        "#a",
        "NULL",
        "ñ",
    ]
    df = frame(
        spark,
        LEDGER,
        [make_statement(earner_id, gross="-0.10") for earner_id in ids] + [{}],
    )
    exports.write_csv(df, warehouse / "csv")
    exports.write_json(df, warehouse / "json")
    assert to_multiset(exports.read_csv(warehouse / "csv", df.schema)) == to_multiset(
        df
    )
    assert to_multiset(exports.read_json(warehouse / "json", df.schema)) == to_multiset(
        df
    )


@pytest.mark.parametrize(
    "write, read",
    [(exports.write_csv, exports.read_csv), (exports.write_json, exports.read_json)],
    ids=["csv", "json"],
)
def test_export_survives_failed_overwrite_and_is_archived_by_later_run(
    spark, warehouse, monkeypatch, write, read
):
    folder = warehouse / "cases"
    df = spark.range(3, numPartitions=1)
    write(df, folder)
    original_files = {part.name for part in list_data_files(folder.path)}
    with pytest.raises(Exception, match="unwritable"):
        write(df.select(F.raise_error("unwritable").cast("long").alias("id")), folder)
    assert to_multiset(read(folder, df.schema)) == to_multiset(df)

    monkeypatch.setattr(changes, "_own_folders", {})
    write(df.filter("id = 2"), folder)
    assert to_multiset(read(folder, df.schema)) == {(2,): 1}
    assert {
        part.name for part in list_data_files((warehouse / "_replaced").path)
    } == original_files


def test_audit_is_idempotent_after_crash_and_reports_written_row_counts(
    spark, awkward_dir, warehouse
):
    def run_audit():
        summary_df = audit.monthly_audit_run(
            spark, awkward_dir, warehouse_dir=warehouse.path
        )
        exported_rows = {
            name: sorted(map(str, read_exported_rows(warehouse.path, name)))
            for name in EXPORTS
        }
        return (
            summary_df.collect(),
            exported_rows,
            to_multiset(LedgerStore(warehouse).read()),
        )

    summary, exported_rows, ledger_rows = first_result = run_audit()
    reported_counts = {
        row.export_name: row.row_count for row in summary if row.export_name
    }
    assert reported_counts == {name: len(rows) for name, rows in exported_rows.items()}
    assert to_multiset(spark.table("earnings_core")) == ledger_rows
    assert (
        spark.read.parquet((warehouse / "reports/raw").path).count()
        == ledger_rows.total()
    )

    with stopping_after(Table, "replace"):
        run_audit()
    assert run_audit() == first_result


def test_single_report_can_be_run_by_name(spark, awkward_dir, tmp_path):
    summary_df = audit.report_bundle(
        spark, awkward_dir, Policy(), str(tmp_path), "edge_cases"
    )
    assert to_multiset(summary_df) == {("edge_cases", 10, "threshold_edge_cases"): 1}
    assert {part.parent.name for part in list_data_files(tmp_path)} == {
        "threshold_edge_cases"
    }


def test_unknown_report_raises_before_writing(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="unknown report"):
        audit.monthly_audit_run(
            spark, awkward_dir, Policy(), str(tmp_path), "everything"
        )
    assert not list(tmp_path.iterdir())


def test_register_views_replaces_existing_views(spark, awkward_dir):
    views.register_views(spark, awkward_dir)
    views.register_views(spark, awkward_dir, Policy(period="2026-01"))
    assert set(to_multiset(spark.table("view_tax_discrepancy_cases"), c.PERIOD)) == {
        ("2026-01",)
    }


def test_sql_parameters_are_bound_as_values(spark, awkward_dir):
    def count_matches(earner_id: str) -> int:
        sql = "SELECT * FROM final_results WHERE earner_uuid = :who"
        return views.sql_over_views(
            spark, awkward_dir, sql=sql, parameters={"who": earner_id}
        ).count()

    assert count_matches("fleet") > 0
    # Simulate a SQL injection attempt.
    assert count_matches("x' OR '1' = '1") == 0
