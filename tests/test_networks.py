"""Test that earner graphs stay on the executors regardless of the number of iterations."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnwatch.plans.earners import referral_defense_review
from earnwatch.scale.joins import BROADCAST_SETTING
from earnwatch.scale.snapshots import snapshot
from earnwatch.sources.inputs import (
    ACCOUNT_IDENTIFIERS,
    ACCOUNT_LINKS,
    LEDGER,
    REFERRALS,
)
from tests.support import (
    to_multiset,
    append_input_file,
    utc_timestamp,
    money,
    make_statement,
)

MONTH = "2026-03"
EARNERS = [f"e{i:03d}" for i in range(100)]
BROADCAST_LIMIT = 100_000


def write_network_inputs(folder: Path) -> None:
    """Write input tables in which each earner refers four accounts.

    These are a self-owned account, a referral ring partner, an account that is both, and a
    legitimate recruit.
    """
    # The accounts and their phone numbers are synthetic test data.
    bonuses = {"own": 400, "ring": 200, "both": 50, "recruit": 300}
    referrals = [
        (e, f"{e}.{role}", bonus) for e in EARNERS for role, bonus in bonuses.items()
    ]
    referrals += [(f"{e}.{role}", e, 1) for e in EARNERS for role in ("ring", "both")]
    phones = [(account, "PHONE", e) for e in EARNERS for account in (e, f"{e}.both")]
    referred_at = utc_timestamp("2026-01-01")
    rows_by_table = {
        REFERRALS: [
            (n, src, dst, referred_at, MONTH, money(bonus))
            for n, (src, dst, bonus) in enumerate(referrals)
        ],
        ACCOUNT_LINKS: [(e, f"{e}.own") for e in EARNERS],
        ACCOUNT_IDENTIFIERS: [(n, *phone) for n, phone in enumerate(phones)],
    }
    for table, rows in rows_by_table.items():
        append_input_file(
            folder, table, (dict(zip(table.schema.names, row)) for row in rows)
        )
    append_input_file(
        folder,
        LEDGER,
        (make_statement(e, MONTH, gross=10000, referrals=1000) for e in EARNERS),
    )


def test_referral_review_does_not_broadcast_graphs_on_every_iteration(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    broadcast_sizes = []
    original_broadcast = F.broadcast

    def broadcast_spy(df: DataFrame) -> DataFrame:
        broadcast_sizes.append(snapshot(df).size)
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    # Each table in the review fits under the broadcast threshold, but their combined size exceeds it.
    session.conf.set(BROADCAST_SETTING, BROADCAST_LIMIT)
    write_network_inputs(tmp_path)
    review_rows = to_multiset(referral_defense_review(session, str(tmp_path)))
    assert review_rows == {
        (e, MONTH, 1000, 300, 650, 700, 9000, 9700, False): 1 for e in EARNERS
    }
    assert sum(broadcast_sizes) < BROADCAST_LIMIT / 4
