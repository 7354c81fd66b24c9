"""Test idempotency and crash recovery for warehouse table writes."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from earnwatch import classify
from earnwatch import columns as c
from earnwatch.plans import audit, ledger, results
from earnwatch.plans.ledger_store import LedgerStore
from earnwatch.sources import changes
from earnwatch.sources.folders import Folder
from earnwatch.sources.inputs import (
    CORRECTIONS,
    CSV_LINES,
    LEDGER,
    PAYOUT_ENTRIES,
    POLICIES,
)
from earnwatch.sources.monthly import MonthlyTable
from earnwatch.sources.warehouse import Table, save
from earnwatch.streaming.jobs import stream_ledger_load
from tests import awkward
from tests.support import (
    assert_matches_definition,
    to_multiset,
    make_correction,
    list_data_files,
    append_input_file,
    make_delivery,
    frame,
    utc_timestamp,
    money,
    get_physical_plan,
    make_statement,
    stopping_after,
)

# Two synthetic deliveries. The first contains a malformed amount.
HEADER = "earner_uuid,period,gross_monthly_income"
FIRST_DELIVERY = make_delivery(
    "first.csv", HEADER, "a,2026-03,1", "a,2026-03,1", "b,2026-02,2", "c,2026-03,?"
)
SECOND_DELIVERY = make_delivery("second.csv", HEADER, "a,2026-03,1", "d,,3")
INITIAL_ROWS = [
    make_statement("old", "2026-03"),
    make_statement("old", "2026-01"),
    make_statement("old", ""),
]
REISSUE = make_delivery(
    "f.csv", HEADER, "a,2026-03,100", "b,2026-03,200", "c,2026-04,300", "d,,?"
)
CORRECTION_ROWS = [
    make_correction(1, "2026-04-01", "DELETE", earner="a"),
    make_correction(2, "2026-04-01", earner="b", gross=999),
]


@pytest.fixture
def store(spark, warehouse) -> LedgerStore:
    ledger_store = LedgerStore(warehouse)
    ledger_store.start_from(frame(spark, LEDGER, INITIAL_ROWS))
    return ledger_store


def read_earner_periods(store: LedgerStore) -> list[str]:
    return sorted(f"{row[c.EARNER]} {row[c.PERIOD]}" for row in store.read().collect())


def get_month_folder(warehouse: Folder, month: str) -> Path:
    return Path(warehouse.path, "ledger", f"month={month}")


def test_ledger_initialization_is_atomic(spark, warehouse):
    store = LedgerStore(warehouse)
    initial_df = frame(spark, LEDGER, INITIAL_ROWS)
    with stopping_after(Table, "_write"):
        store.start_from(initial_df)
    assert not store.exists()
    store.start_from(initial_df)
    assert to_multiset(store.read()) == to_multiset(initial_df)


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, store, warehouse
):
    store.append(frame(spark, CSV_LINES, FIRST_DELIVERY))
    expected_rows = to_multiset(store.read_traced())
    january_files = list_data_files(get_month_folder(warehouse, "2026-01"))
    with stopping_after(Folder, "move_to"):
        store.compact()
    assert store.compact() == []
    assert len(list_data_files(get_month_folder(warehouse, "2026-03"))) == 1
    assert list_data_files(get_month_folder(warehouse, "2026-01")) == january_files
    store.append(frame(spark, CSV_LINES, FIRST_DELIVERY))
    assert to_multiset(store.read_traced()) == expected_rows


def test_load_records_files_without_rows_and_scans_input_twice(spark, warehouse):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf
    def count_reads(file_name):
        read_count.add(1)
        return file_name

    headerless_lines = make_delivery("headerless.csv", HEADER, "a,2026-03,1")[1:]
    lines = [
        *SECOND_DELIVERY,
        *make_delivery("bare.csv", HEADER),
        *make_delivery("bad.csv", "what"),
        *headerless_lines,
    ]
    file_name_col = count_reads.asNondeterministic()(c.FILE_NAME)
    LedgerStore(warehouse).load(
        frame(spark, CSV_LINES, lines).withColumn(c.FILE_NAME, file_name_col)
    )
    delivered_files_df = spark.read.parquet((warehouse / "delivered_files").path)
    assert to_multiset(delivered_files_df, c.FILE_NAME) == {
        (line[c.FILE_NAME],): 1 for line in lines
    }
    assert read_count.value == 2 * len(lines)


def test_load_overwrites_ledger_and_marks_files_as_processed(spark, store):
    store.append(frame(spark, CSV_LINES, SECOND_DELIVERY))
    store.load(frame(spark, CSV_LINES, FIRST_DELIVERY))
    assert read_earner_periods(store) == ["a 2026-03", "a 2026-03", "b 2026-02"]
    store.start_from(frame(spark, LEDGER, INITIAL_ROWS))
    store.append(frame(spark, CSV_LINES, FIRST_DELIVERY + SECOND_DELIVERY))
    assert read_earner_periods(store) == ["a 2026-03"] * 3 + ["b 2026-02", "d None"]


@pytest.mark.parametrize(
    "stop",
    [
        pytest.param((Table, "append", 1), marks=pytest.mark.slow),
        pytest.param((Table, "append", 2), marks=pytest.mark.slow),
        (Table, "append", 3),
        (Folder, "mark", 1),
        *(
            pytest.param((Folder, "move_to", num_moves), marks=pytest.mark.slow)
            for num_moves in (2, 3, 4)
        ),
    ],
)
def test_append_retry_after_crash_writes_rows_exactly_once(spark, store, stop):
    with stopping_after(*stop):
        store.append(frame(spark, CSV_LINES, FIRST_DELIVERY))
    store.append(frame(spark, CSV_LINES, FIRST_DELIVERY + SECOND_DELIVERY))
    appended_rows = [
        row for row in read_earner_periods(store) if not row.startswith("old")
    ]
    assert appended_rows == ["a 2026-03"] * 3 + ["b 2026-02", "d None"]
    assert to_multiset(store.read_quarantine()) == {
        ("first.csv", 5, "BAD_AMOUNT", "c,2026-03,?"): 1
    }


def test_append_recovers_from_partial_commit(spark, store):
    with stopping_after(Folder, "move_to"):
        store.append(frame(spark, CSV_LINES, FIRST_DELIVERY))
    with pytest.raises(RuntimeError, match="half changed"):
        store.read()
    store.append(frame(spark, CSV_LINES, FIRST_DELIVERY))
    assert read_earner_periods(store)[:4] == [
        "a 2026-03",
        "a 2026-03",
        "b 2026-02",
        "old ",
    ]


@pytest.mark.parametrize("route", ["reload", "stream"])
def test_redelivered_file_does_not_revert_corrections(
    spark, warehouse, tmp_path, route
):
    store = LedgerStore(warehouse)
    lines_df = frame(spark, CSV_LINES, REISSUE)
    if route == "reload":
        store.reload_month(lines_df, "2026-03")
    else:
        append_input_file(tmp_path, CSV_LINES, REISSUE[:3] + REISSUE[4:])
        stream_ledger_load(spark, str(tmp_path), warehouse.path)
    store.merge_corrections(frame(spark, CORRECTIONS, CORRECTION_ROWS))
    for _ in range(2):
        store.append(lines_df)
        assert to_multiset(store.read(), c.EARNER, c.GROSS) == {
            ("b", 999): 1,
            ("c", 300): 1,
        }
    assert store.read_quarantine().count() == 1


def test_append_skips_lines_already_ingested_by_stream(spread, tmp_path):
    line_numbers = [*range(2, 20), 32768, 32769, 32770, 10**12]
    header, *_ = make_delivery("long.csv", c.EARNER)
    lines = [
        {**header, c.LINE_NO: line_no, c.LINE_TEXT: "e"} for line_no in line_numbers
    ]
    store = LedgerStore(Folder(spread, tmp_path))
    with changes.changing(store.folder) as transaction:
        store.append_lines(frame(spread, CSV_LINES, [header, *lines[::3]]), transaction)
    store.append(frame(spread, CSV_LINES, [header, *lines]))
    assert sorted(row.line_no for row in store.read_traced().collect()) == line_numbers


def test_month_end_close_is_retry_safe_and_reports_use_stored_data(
    spark, warehouse, tmp_path
):
    def run_close(run_name: str, corrections: list[dict]) -> tuple:
        for table, rows in (
            (LEDGER, INITIAL_ROWS),
            (CSV_LINES, REISSUE),
            (CORRECTIONS, corrections),
        ):
            append_input_file(tmp_path / run_name, table, rows)
        return audit.month_end_close(
            spark, str(tmp_path / run_name), report="raw", **job_kwargs
        ).first()

    job_kwargs = {"warehouse_dir": warehouse.path}
    with stopping_after(Folder, "move_to", 2):
        run_close("stopped", CORRECTION_ROWS)
    assert (
        run_close("restarted", CORRECTION_ROWS)
        == run_close("repeated", [])
        == ("raw", 4, 1299, None)
    )

    bundle_df = audit.report_bundle(
        spark, "no input is read", report="presumptive", **job_kwargs
    )
    assert to_multiset(bundle_df, "row_count") == {(1,): 1}
    assert to_multiset(
        audit.report_edge_cases(spark, "", **job_kwargs), c.EARNER, c.NET
    ) == {("b", 999): 1}
    assert "= 2026-03)], Pushed" in get_physical_plan(
        audit.report_vehicle(spark, "", **job_kwargs)
    )


def test_failed_overwrite_preserves_existing_table(spark, warehouse):
    save(warehouse / "table", spark.range(3))
    with pytest.raises(Exception, match="on purpose"):
        save(
            warehouse / "table",
            spark.range(1).filter(F.raise_error("on purpose").isNull()),
        )
    assert spark.read.parquet((warehouse / "table").path).count() == 3


def test_overwrite_deletes_only_files_from_current_run(spark, warehouse, monkeypatch):
    save(warehouse / "table", spark.range(3))
    previous_file_names = {file.name for file in list_data_files(warehouse.path)}
    monkeypatch.setattr(changes, "_own_folders", {})
    for num_rows in (4, 5):
        assert save(warehouse / "table", spark.range(num_rows)).count() == num_rows
    retained_files = list_data_files(warehouse.path) - list_data_files(
        (warehouse / "table").path
    )
    assert {file.name for file in retained_files} == previous_file_names


def test_output_file_count_is_independent_of_task_count(spark, sample_dir, warehouse):
    LedgerStore(warehouse).start_from(LEDGER.read(spark, sample_dir).repartition(16))
    files = list_data_files(warehouse.path)
    assert len(files) == len({file.parent for file in files})


def test_null_tokens_are_configurable(spark, warehouse):
    store = LedgerStore(warehouse, null_tokens=["?"])
    store.load(
        frame(spark, CSV_LINES, make_delivery("f.csv", HEADER, "NA,,?", "b,2026-03,NA"))
    )
    assert to_multiset(store.read(), c.EARNER, c.PERIOD, c.GROSS) == {
        ("NA", "", None): 1
    }


def test_reload_overwrites_only_target_partition(spark, store, warehouse):
    other_files = list_data_files(warehouse.path) - list_data_files(
        get_month_folder(warehouse, "2026-03")
    )
    for period in ("2026-03", "2026-03", "2026-01"):
        store.reload_month(frame(spark, CSV_LINES, FIRST_DELIVERY), period)
        assert read_earner_periods(store) == [
            "a 2026-03",
            "a 2026-03",
            "old ",
            "old 2026-01",
        ]
    assert other_files <= list_data_files(warehouse.path)
    assert store.read_quarantine().count() == 1


def test_merge_can_empty_partition_and_skips_unaffected_partitions(
    spark, store, warehouse
):
    corrections = [
        make_correction(1, "2026-04-02", "DELETE", earner="old", period="2026-03"),
        make_correction(2, "2026-04-01", earner="old", period="2026-03"),
        make_correction(3, "2026-04-01", earner="new", period="soon"),
        make_correction(4, "2026-04-01", "HOLD", earner="old", period="2026-01"),
    ]
    january_files = list_data_files(get_month_folder(warehouse, "2026-01"))
    for _ in range(2):
        store.merge_corrections(frame(spark, CORRECTIONS, corrections + corrections))
        assert read_earner_periods(store) == ["new soon", "old ", "old 2026-01"]
    assert list_data_files(get_month_folder(warehouse, "2026-01")) == january_files
    assert not list_data_files(Path(warehouse.path, "_staging"))
    quarantine_df = spark.read.parquet((warehouse / "quarantine/corrections").path)
    assert to_multiset(quarantine_df, "correction_id", "reason") == {
        (4, "UNKNOWN_TYPE"): 1
    }


def test_merge_into_stored_ledger_matches_sql_definition(spread, awkward_dir, tmp_path):
    LedgerStore(Folder(spread, tmp_path)).start_from(LEDGER.read(spread, awkward_dir))
    merged_df = ledger.ledger_corrections_merge(spread, awkward_dir, str(tmp_path))
    assert_matches_definition(merged_df, "ledger_corrections_merge", awkward_dir)


def test_merge_retry_recovers_partition_missing_after_crash(spark, store, warehouse):
    corrections_df = frame(
        spark, CORRECTIONS, [make_correction(1, "2026-04-01", earner="new")]
    )
    with stopping_after(Folder, "move_to", 2):
        store.merge_corrections(corrections_df)
    assert not get_month_folder(warehouse, "2026-03").exists()
    LedgerStore(warehouse).merge_corrections(corrections_df)
    assert read_earner_periods(store) == [
        "new 2026-03",
        "old ",
        "old 2026-01",
        "old 2026-03",
    ]


def test_backfill_resumes_with_missing_partitions(spark, awkward_dir, warehouse):
    table_path = Path(warehouse.path, "results_by_policy")
    with stopping_after(MonthlyTable, "replace_month", 2):
        results.results_backfill(spark, awkward_dir, warehouse.path)
    august_files = list_data_files(table_path / "month=2025-08")
    assert august_files and not list_data_files(table_path / "month=2026-03")

    stored_df = results.results_backfill(spark, awkward_dir, warehouse.path)
    assert_matches_definition(stored_df, "results_backfill", awkward_dir)
    assert list_data_files(table_path / "month=2025-08") == august_files
    quarantine_df = spark.read.parquet(
        (warehouse / "quarantine/unclassified_rows").path
    )
    assert (
        quarantine_df.count() + stored_df.count()
        == LEDGER.read(spark, awkward_dir).count()
    )
    assert set(to_multiset(quarantine_df, "reason")) == {
        ("NO_POLICY",),
        ("INVALID_PERIOD",),
    }


def test_backfill_recomputes_only_partitions_with_changed_rows_or_policy(
    spark, tmp_path, warehouse
):
    def run_backfill(
        run_name: str, ledger_rows: list[dict], policy_rows: list[dict]
    ) -> set[Path]:
        append_input_file(tmp_path / run_name, LEDGER, ledger_rows)
        append_input_file(tmp_path / run_name, POLICIES, policy_rows)
        stored_df = results.results_backfill(
            spark, str(tmp_path / run_name), warehouse.path
        )
        assert_matches_definition(stored_df, "results_backfill", tmp_path / run_name)
        return list_data_files(Path(warehouse.path, "results_by_policy"))

    policies = awkward.generate_rows(POLICIES)
    new_policy = {**policies[0], "policy_id": 99, "effective_period": "2026-03"}
    unchanged_rows = [
        make_statement(period="2025-12", gross=1),
        make_statement(period="2026-03", gross=1),
    ]
    removed_row = make_statement(period="2026-02")
    files_before = run_backfill(
        "a",
        [*unchanged_rows, removed_row, make_statement(period="2026-01", tips=5)],
        policies,
    )
    files_after = run_backfill(
        "b",
        [*unchanged_rows, make_statement(period="2026-01", cash=5)],
        [*policies, new_policy],
    )
    rewritten_months = {
        file.parent.name.removeprefix("month=") for file in files_after - files_before
    }
    assert rewritten_months == {"2026-01", "2026-03"}
    assert {file.parent.name for file in files_after & files_before} == {
        "month=2025-12",
        "month=2026-02",
    }


def test_incremental_refresh_matches_full_recompute(spark, tmp_path, warehouse):
    def run_refresh() -> set[Path]:
        results.results_refresh(spark, str(tmp_path), warehouse_dir=warehouse.path)
        return list_data_files(Path(warehouse.path, "results"))

    append_input_file(tmp_path, LEDGER, awkward.generate_rows(LEDGER))
    append_input_file(tmp_path, CORRECTIONS, awkward.generate_rows(CORRECTIONS))
    initial_files = run_refresh()
    assert run_refresh() == initial_files
    append_input_file(
        tmp_path,
        CORRECTIONS,
        [make_correction(1000, "2026-05-01", earner=awkward.FLEET_EARNER_ID, gross=7)],
    )
    assert {file.parent.name for file in run_refresh() - initial_files} == {
        "month=2026-03"
    }

    merged_df = ledger.ledger_corrections_merge(spark, str(tmp_path))
    stored_df = spark.read.parquet((warehouse / "results").path)
    assert to_multiset(stored_df, *c.RESULT_COLUMNS) == to_multiset(
        classify(merged_df), *c.RESULT_COLUMNS
    )


def test_refresh_clears_months_removed_from_ledger(spark, tmp_path, warehouse):
    for periods in (["2026-02", "2026-03"], ["2026-03"], []):
        input_dir = tmp_path / str(len(periods))
        append_input_file(
            input_dir, LEDGER, [make_statement(period=period) for period in periods]
        )
        append_input_file(input_dir, CORRECTIONS, [])
        results.results_refresh(spark, str(input_dir), warehouse_dir=warehouse.path)
        stored_df = spark.read.parquet((warehouse / "results").path)
        assert sorted(row.period for row in stored_df.collect()) == periods


def test_history_handles_late_arriving_corrections(spark, awkward_dir, tmp_path):
    corrections = awkward.generate_rows(CORRECTIONS)
    for batch_name, batch in {
        "early": corrections[:200],
        "late": corrections[150:],
    }.items():
        append_input_file(tmp_path / batch_name, CORRECTIONS, batch)
        history_df = results.correction_history(
            spark, str(tmp_path / batch_name), warehouse_dir=str(tmp_path / "warehouse")
        )
    assert_matches_definition(history_df, "correction_history", awkward_dir)


def test_ledger_from_entries_overwrites_only_affected_partitions(spark, tmp_path):
    def make_entry(day: str, amount: int) -> dict:
        values = {
            "entry_type": "TIP",
            "amount": money(amount),
            "earned_at": utc_timestamp(day),
        }
        return {"entry_id": amount, c.EARNER: "e", **values}

    batches = {
        "a": [make_entry("2026-02-01", 1), make_entry("2026-03-01", 2)],
        "b": [make_entry("2026-03-09", 3)],
    }
    for batch_name, batch in batches.items():
        append_input_file(tmp_path / batch_name, PAYOUT_ENTRIES, batch)
        ledger_df = ledger.ledger_from_entries(
            spark, str(tmp_path / batch_name), str(tmp_path / "warehouse")
        )
    assert to_multiset(ledger_df, c.PERIOD, c.TIPS) == {
        ("2026-02", 1): 1,
        ("2026-03", 3): 1,
    }
