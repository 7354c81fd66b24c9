"""End-to-end CLI tests, from CSV input files to printed and stored results."""

from __future__ import annotations

import pytest

from earnwatch.catalog import get_jobs
from earnwatch.cli import main
from tests.support import to_multiset, list_data_files

HEADER = "earner_uuid,period,vehicle_category,gross_monthly_income\n"


@pytest.fixture
def command(spark, capsys):
    def run(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_audit_then_append_then_query(command, tmp_path):
    input_dir = tmp_path / "inbox"
    warehouse = tmp_path / "warehouse"
    path_args = ("--deliveries", input_dir, "--warehouse", warehouse)
    input_dir.mkdir()
    with pytest.raises(SystemExit, match="nothing has been delivered"):
        command("audit", *path_args)

    # The earners and the malformed amount are synthetic test data.
    (input_dir / "one.csv").write_text(
        HEADER + "ana,2026-03,A,20000\nbo,2026-03,A,lots\n"
    )
    stdout = command("audit", *path_args, "--report", "edge_cases")
    assert "10400.00" in stdout and "BAD_AMOUNT: 1" in stdout
    assert list_data_files(warehouse / "exports" / "threshold_edge_cases")

    (input_dir / "two.csv").write_text(HEADER + "cy,2026-03,A,100\n")
    assert "rows in the ledger: 2" in command("load", *path_args)
    assert "months compacted: 2026-03" in command("compact", "--warehouse", warehouse)
    assert "20100.00" in command("report", "--warehouse", warehouse, "--report", "raw")

    query = (
        "SELECT net_income_defense_position FROM final_results WHERE earner_uuid = :who"
    )
    query_args = ("--param", "who=cy", "--multiplier", "A=0.25")
    assert "25.00" in command("sql", query, "--warehouse", warehouse, *query_args)


def test_run_applies_policy_options(spark, command, awkward_dir, tmp_path):
    output_dir = tmp_path / "result"
    path_args = ("--data", awkward_dir, "--output", output_dir)
    command("run", "period_filter", *path_args, "--period", "2025-12")
    assert set(to_multiset(spark.read.parquet(str(output_dir)), "period")) == {
        ("2025-12",)
    }


def test_lists_all_jobs_with_descriptions(command):
    descriptions = dict(line.split(maxsplit=1) for line in command("jobs").splitlines())
    assert descriptions.keys() == get_jobs().keys()


@pytest.mark.parametrize(
    "arguments",
    [
        ["audit", "--deliveries", "in", "--warehouse", "out", "--report", "everything"],
        ["run", "no_such_job", "--data", "in"],
        ["run", "final_results", "--data", "in", "--period", "March"],
        ["sql", "SELECT 1", "--warehouse", "nowhere"],
    ],
)
def test_rejects_invalid_arguments(command, arguments):
    with pytest.raises(SystemExit) as exc_info:
        command(*arguments)
    assert exc_info.value.code
