"""Streaming tests with out-of-order rows across micro-batches, crashes and restarts."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from earnwatch import columns as c
from earnwatch.plans.ledger_store import LedgerStore
from earnwatch.scale import snapshots
from earnwatch.sources import changes
from earnwatch.sources.folders import Folder
from earnwatch.sources.inputs import CORRECTIONS, CSV_LINES, LEDGER, PAYOUT_ENTRIES
from earnwatch.sources.warehouse import Table
from earnwatch.streaming import jobs
from earnwatch.streaming.runner import LARGE_STATE_SETTINGS, TriggerConfig
from tests import awkward
from tests.support import (
    assert_matches_definition,
    to_multiset,
    make_correction,
    list_data_files,
    append_input_file,
    make_delivery,
    utc_timestamp,
    make_payout,
    count_rows_read,
    make_statement,
    stopping_after,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

INPUTS = {
    "stream_ledger_load": CSV_LINES,
    "stream_audit_routing": LEDGER,
    "stream_scenario_counts": LEDGER,
    "stream_corrections_upsert": CORRECTIONS,
    "stream_threshold_crossings": PAYOUT_ENTRIES,
    "stream_daily_withholding": PAYOUT_ENTRIES,
}


@pytest.fixture
def catch_up(spark, tmp_path, warehouse):
    """Return a helper that appends input files and runs a stream over all available data."""

    def run_stream(name: str, *files: list[dict]):
        for rows in files:
            append_input_file(tmp_path, INPUTS[name], rows)
        job = getattr(jobs, name)
        return job(
            spark, str(tmp_path), warehouse_dir=warehouse.path, pace=ONE_FILE_PER_BATCH
        )

    return run_stream


def delete_checkpoint_commit(warehouse, batch_id: int) -> None:
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    commits = list(Path(warehouse.path).glob(f"checkpoints/*/commits/*{batch_id}*"))
    assert commits
    for commit in commits:
        commit.unlink()


@pytest.mark.slow
@pytest.mark.parametrize("name", INPUTS)
def test_batching_replays_and_restarts_do_not_change_result(
    spark, catch_up, warehouse, tmp_path, monkeypatch, name
):
    rows = awkward.generate_rows(INPUTS[name])
    shared_dir = Folder(spark, tmp_path / "shared")
    monkeypatch.setattr(snapshots, "shared_folder", lambda _: shared_dir)
    assert_matches_definition(catch_up(name, rows[0::3], rows[1::3]), name, tmp_path)
    delete_checkpoint_commit(warehouse, 1)
    assert_matches_definition(catch_up(name, rows[2::3]), name, tmp_path)
    assert not any(spark.conf.get(setting, None) for setting in LARGE_STATE_SETTINGS)
    assert not shared_dir.names()


@pytest.mark.slow
def test_every_line_is_loaded_or_quarantined_when_headers_arrive_last(
    spark, catch_up, warehouse, tmp_path
):
    lines = awkward.generate_rows(CSV_LINES)
    name = "stream_ledger_load"
    assert catch_up(name, [line for line in lines if line[c.LINE_NO] > 1]).count() == 0
    with stopping_after(Table, "append", 2):
        catch_up(name, [line for line in lines if line[c.LINE_NO] == 1])
    assert_matches_definition(catch_up(name), name, tmp_path)
    headerless_df = spark.read.parquet((warehouse / "quarantine/headerless_lines").path)
    quarantined_df = (
        LedgerStore(warehouse)
        .read_quarantine()
        .unionByName(headerless_df.drop("batch"))
    )
    assert_matches_definition(quarantined_df, "ledger_load_rejects", tmp_path)


def test_lines_are_quarantined_until_header_arrives(spark, catch_up, warehouse):
    def read_headerless_lines() -> list[str]:
        headerless_df = spark.read.parquet(
            (warehouse / "quarantine/headerless_lines").path
        )
        return sorted(row.line_text for row in headerless_df.collect())

    lines_a = make_delivery("one.csv", c.EARNER, "a")
    lines_b = make_delivery("other.csv", c.EARNER, "b")
    with stopping_after(changes, "_publish"):
        catch_up("stream_ledger_load", [lines_a[1], lines_b[1]])
    assert read_headerless_lines() == ["a", "b"]
    assert to_multiset(catch_up("stream_ledger_load", [lines_a[0]]), c.EARNER) == {
        ("a",): 1
    }
    assert read_headerless_lines() == ["b"]


def test_stored_statuses_are_current_after_each_batch(spark, catch_up, warehouse):
    def upsert_and_get_ids(*corrections: dict) -> list[int]:
        result_df = catch_up("stream_corrections_upsert", list(corrections))
        stored_df = spark.read.parquet((warehouse / "corrected_statuses").path)
        assert to_multiset(stored_df, *result_df.columns) == to_multiset(result_df)
        return sorted(row.correction_id for row in stored_df.collect())

    invalid_correction = make_correction(9, "2026-04-09", "HOLD")
    january = {"period": "2026-01"}
    assert upsert_and_get_ids(make_correction(1, "2026-04-01"), invalid_correction) == [
        1
    ]
    assert (
        upsert_and_get_ids(
            make_correction(3, "2026-04-03", "DELETE"), invalid_correction
        )
        == []
    )
    assert upsert_and_get_ids(
        make_correction(2, "2026-04-02"), make_correction(4, "2026-04-01", **january)
    ) == [4]
    january_files = {
        part
        for part in list_data_files(warehouse.path)
        if "2026-01" in part.parent.name
    }
    delete_checkpoint_commit(warehouse, 2)
    assert upsert_and_get_ids(make_correction(5, "2026-04-05")) == [4, 5]
    assert january_files and january_files <= list_data_files(warehouse.path)
    quarantined_df = spark.read.parquet(
        (warehouse / "quarantine/streamed_corrections").path
    )
    assert to_multiset(quarantined_df, "correction_id") == {(9,): 1}


def test_late_entries_update_and_retract_stored_threshold_crossing(
    spark, catch_up, warehouse
):
    def ingest_and_get_crossings(*entries: dict) -> list[tuple]:
        catch_up("stream_threshold_crossings", list(entries))
        stored_df = spark.read.parquet((warehouse / "threshold_crossings").path)
        return list(
            to_multiset(
                stored_df, "entry_id", "net_at_crossing", "month_net"
            ).elements()
        )

    payouts_with_same_day_refund = [
        make_payout(1, 10, 6000),
        make_payout(2, 20, 4000),
        make_payout(3, 20, -1000),
    ]
    assert ingest_and_get_crossings(*payouts_with_same_day_refund) == [(2, 10000, 9000)]
    assert ingest_and_get_crossings(make_payout(4, 25, 500)) == [(2, 10000, 9500)]
    delete_checkpoint_commit(warehouse, 1)
    assert ingest_and_get_crossings(
        make_payout(5, 5, 5000), make_payout(2, 20, 4000)
    ) == [(1, 11000, 14500)]
    assert ingest_and_get_crossings(make_payout(6, 1, -9000)) == []


@pytest.mark.slow
@pytest.mark.parametrize("name", ["stream_ledger_load", "stream_threshold_crossings"])
def test_rows_read_per_batch_do_not_grow_with_history(spark, catch_up, name):
    def make_batch(day: int) -> list[dict]:
        if name == "stream_ledger_load":
            lines = make_delivery(
                "large.csv", c.EARNER, *map(str, range(1000 * day - 1))
            )
            return lines[-1000:] + make_delivery(f"large.csv.{day:02d}", c.EARNER, "a")
        return [make_payout(1000 * day + n, day, 1, f"e{n % 20}") for n in range(1000)]

    rows_read = [
        count_rows_read(spark, partial(catch_up, name, make_batch(day)))
        for day in range(1, 8)
    ]
    assert rows_read[-1] <= 1.1 * rows_read[2], rows_read


def test_file_with_old_modification_time_is_ingested(catch_up, tmp_path):
    assert catch_up("stream_audit_routing", [make_statement(gross=20000)]).count() == 1
    append_input_file(tmp_path, LEDGER, [make_statement(gross=30000)])
    old_timestamp = utc_timestamp("2001-01-01").timestamp()
    os.utime(
        max(list_data_files(LEDGER.path(str(tmp_path)))), (old_timestamp, old_timestamp)
    )
    assert catch_up("stream_audit_routing").count() == 2


def test_missing_input_raises_file_not_found(catch_up):
    with pytest.raises(FileNotFoundError):
        catch_up("stream_scenario_counts")
