"""Tests that compare job output on small synthetic inputs with hand-calculated results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from earnwatch import columns as c
from earnwatch import labels
from earnwatch.catalog import get_jobs
from earnwatch.sources.inputs import (
    ACCOUNT_IDENTIFIERS,
    ACCOUNT_LINKS,
    CORRECTIONS,
    CSV_LINES,
    LEDGER,
    PAYOUT_ENTRIES,
    POLICIES,
    REFERRALS,
)
from tests.support import (
    make_correction,
    append_input_file,
    make_delivery,
    utc_timestamp,
    make_payout,
    make_statement,
)

DEC = "2025-12"
JAN = "2026-01"
FEB = "2026-02"
MAR = "2026-03"
FULL = labels.MANDATORY
FREE = labels.INDEPENDENT
ABSENT = labels.ABSENT
CLEAN = labels.SCENARIO_CLEAN
DEFENSE = labels.SCENARIO_REFERRAL


def make_rows(table, *rows: tuple) -> list[dict]:
    return [dict(zip(table.schema.names, row)) for row in rows]


def make_referrals(*records: tuple[str, str, int]) -> list[dict]:
    referred_at = utc_timestamp("2026-01-01")
    indexed_records = enumerate(records, 1)
    return make_rows(
        REFERRALS,
        *((n, a, b, referred_at, MAR, Decimal(x)) for n, (a, b, x) in indexed_records),
    )


def statement_with_service_period(start_date: date, end_date: date, **values) -> dict:
    return make_statement(**values) | {
        c.SERVICE_START: start_date,
        c.SERVICE_END: end_date,
    }


# Earner a nets 10,400 (clean scenario). Earner b nets 9,000, or 10,000 including the
# referral bonus on which VAT was withheld.
MARCH_STATEMENTS = [
    make_statement("a", category="A", gross=21000, tips=1000, iva=832),
    make_statement("b", gross=10000, referrals=1000, iva=800),
    make_statement("c"),
]
NET_BY_PERIOD = {
    "2025-10": 9000,
    "2025-11": 9100,
    DEC: 10000,
    JAN: 30000,
    FEB: 9000,
    MAR: 9200,
}
STATEMENT_HISTORY = [
    make_statement("a", period, gross=net) for period, net in NET_BY_PERIOD.items()
] + [
    make_statement("a", FEB, gross=100),
    make_statement("b", JAN, gross=12000),
    make_statement("b", "2026-2", gross=12000),
    make_statement(None, gross=12000),
]
RISING_EARNINGS_STATEMENTS = [
    make_statement("a", FEB, gross=1),
    make_statement("a", gross=10000),
    make_statement("b", FEB, gross=1),
]
PAYOUTS = [make_payout(1, 2, 21000, "a", iva=831)] * 2 + [
    make_payout(2, 2, 5, "z", posted=6)
]
RESTATEMENT_INPUTS = {
    LEDGER: [make_statement(gross=10000)] * 2,
    CORRECTIONS: [make_correction(1, "2026-04-01", gross=9600)],
}
# Earner b is connected to x through an account link and a shared phone number, and forms a
# referral cycle with r. No account link or identifier connects b to y.
REFERRAL_NETWORK_INPUTS = {
    LEDGER: [*MARCH_STATEMENTS, make_statement("m", gross=1000)],
    REFERRALS: make_referrals(
        ("b", "x", 600), ("b", "y", 300), ("b", "r", 50), ("r", "b", 1), ("b", "b", 50)
    ),
    ACCOUNT_LINKS: make_rows(ACCOUNT_LINKS, ("m", "b")),
    ACCOUNT_IDENTIFIERS: make_rows(
        ACCOUNT_IDENTIFIERS,
        *((1, "m", "PHONE", "1"), (2, "x", "PHONE", "1"), (3, "y", "NATIONAL_ID", "1")),
        *((4, "b", "PHONE", ""), (5, "y", "PHONE", "")),
    ),
}
REFERRAL_CHAIN_INPUTS = {
    LEDGER: [make_statement("y", referrals=7)],
    REFERRALS: make_referrals(("b", "x", 1), ("x", "y", 1)),
}
TERMS = map(Decimal, ("9000", "0.4", "0.5", "0.6", "1", "0.2", "0.08", "2"))

EXAMPLES = {
    "scenario_summaries": (
        {LEDGER: MARCH_STATEMENTS},
        [
            (CLEAN, "A", 1, 1, 21000, 10400, 832),
            (CLEAN, "OTHER", 1, 0, 0, 0, 0),
            (CLEAN, "ALL", 2, 1, 21000, 10400, 832),
            (DEFENSE, "OTHER", 1, 0, 10000, 9000, 800),
            (DEFENSE, "ALL", 1, 0, 10000, 9000, 800),
            ("ALL", "A", 1, 1, 21000, 10400, 832),
            ("ALL", "OTHER", 2, 0, 10000, 9000, 800),
            ("ALL", "ALL", 3, 1, 31000, 19400, 1632),
        ],
    ),
    "audit_view_overlap": (
        {LEDGER: MARCH_STATEMENTS},
        [
            (MAR, True, False, False, False, 1),
            (MAR, False, True, True, True, 1),
            (MAR, True, False, True, False, 1),
        ],
    ),
    "monthly_status_trend": (
        {LEDGER: [*MARCH_STATEMENTS, make_statement(period=FEB, gross=1)]},
        [(FEB, 1, 0, 0, 0, 0, 0, None), (MAR, 3, 1, 2, 1, 1, 1 / 3, 1)],
    ),
    "exclusion_waterfall": (
        {
            LEDGER: [
                make_statement(
                    category="B", gross=10000, tips=500, cash=-200, referrals=100
                )
            ]
        },
        [
            ("B", 1, "gross", 10000, 1, 0, 0),
            ("B", 2, "tips", 9500, 0, 1, 0),
            ("B", 3, "cash", 9700, 1, 0, 1),
            ("B", 4, "referrals", 9600, 1, 0, 0),
            ("B", 5, "vehicle", 6528, 0, 1, 0),
        ],
    ),
    "presumptive_overstatement": (
        {LEDGER: [*MARCH_STATEMENTS, make_statement(category="A", gross=40000)]},
        [
            (MAR, "A", 2, 0, 31200, 39863.08, 9531.54, 868.46),
            (MAR, "OTHER", 1, 1, 9000, 38329.88, 29329.88, 0),
        ],
    ),
    "policy_what_if": (
        {
            LEDGER: MARCH_STATEMENTS,
            POLICIES: make_rows(POLICIES, (7, "draft", None, *TERMS)),
        },
        [(7, "draft", 1, 1, 2, 1, 1, 1)],
    ),
    "threshold_sweep": (
        {LEDGER: MARCH_STATEMENTS},
        [(threshold, 2, 2, 0, 19400) for threshold in range(5000, 9001, 10)]
        + [(threshold, 1, 2, 1, 10400) for threshold in range(9010, 10001, 10)]
        + [(threshold, 1, 1, 0, 10400) for threshold in range(10010, 10401, 10)]
        + [(threshold, 0, 0, 0, 0) for threshold in range(10410, 15001, 10)],
    ),
    "tolerance_sweep": (
        {LEDGER: MARCH_STATEMENTS},
        [(MAR, percent, 2, 1, 0.5) for percent in range(12)]
        + [(MAR, percent, 2, 0, 0) for percent in range(12, 26)],
    ),
    "threshold_headroom": (
        {LEDGER: MARCH_STATEMENTS},
        [
            ("a", "A", 21000, 10400, FULL, -1572.19),
            ("b", "X", 10000, 9000, FREE, 582.47),
        ],
    ),
    "threshold_histogram": (
        {LEDGER: MARCH_STATEMENTS},
        [(MAR, "A", 3, 10332.47, 1, 1), (MAR, "OTHER", -3, 8832.47, 1, 1)],
    ),
    "edge_cases_by_group": (
        {
            LEDGER: [
                *MARCH_STATEMENTS,
                *[make_statement("z", gross=9500)] * 9,
                make_statement("y", gross=1),
            ]
        },
        [
            (MAR, "A", FULL, 1, "a", 10400, 817.53),
            (MAR, "OTHER", FREE, 10, "b", 9000, 582.47),
        ]
        + [(MAR, "OTHER", FREE, rank, "z", 9500, 82.47) for rank in range(1, 10)],
    ),
    "net_income_percentiles": (
        {LEDGER: [make_statement(gross=1000 * n) for n in range(1, 11)]},
        [(MAR, "OTHER", 10, 1000, 3000, 5000, 8000, 9000, 10000, 0.9)],
    ),
    "iva_gap_exposure": (
        {LEDGER: MARCH_STATEMENTS},
        [(MAR, "A", 1, 0, 0, 0), (MAR, "OTHER", 1, 1, 0, 80)],
    ),
    "iva_alert_causes": (
        {
            LEDGER: [
                *MARCH_STATEMENTS,
                make_statement("d", category="A", gross=1000, iva=80),
            ]
        },
        [
            ("b", "X", 9000, 800, "REFERRALS_TAXED"),
            ("d", "A", 520, 80, "NO_VEHICLE_EXCLUSION"),
        ],
    ),
    "withholding_rate_fit": (
        {
            LEDGER: [
                make_statement(gross=100, iva=10),
                make_statement(gross=200, iva=10),
            ]
        },
        [(MAR, "OTHER", "IVA", 2, 0.06, 0.9)],
    ),
    "repeat_alert_earners": (
        {
            LEDGER: [
                *STATEMENT_HISTORY,
                *(make_statement("a", p, gross=1, iva=0) for p in (DEC, JAN, MAR)),
            ]
        },
        [("a", 6, 3, DEC, MAR, 2)],
    ),
    "ledger_quality_profile": (
        {
            LEDGER: [
                MARCH_STATEMENTS[0],
                MARCH_STATEMENTS[0],
                make_statement(None, tips=-1),
            ]
        },
        [(MAR, True, 3, 1, 1, 1, 1, 1, 2, 3, 1, 1)],
    ),
    "ledger_deduplicate": (
        {LEDGER: [make_statement(gross=gross) for gross in (1, 2, 2)]},
        [("e", MAR, "X", 2, *[None] * 10, 3)],
    ),
    "split_row_consolidation": (
        {LEDGER: [make_statement(gross=gross) for gross in (5000, 5000, 4600)]},
        [("e", MAR, 2, 5000, 9600, True)],
    ),
    "service_period_overlaps": (
        {
            LEDGER: [
                statement_with_service_period(date(2026, 3, a), date(2026, 3, b))
                for a, b in [(1, 5), (3, 5), (6, 9)]
            ]
        },
        [("e", 3, 9, 3, date(2026, 3, 3), 2)],
    ),
    "income_cutoff_review": (
        {
            LEDGER: [
                statement_with_service_period(
                    date(2026, 2, 26), date(2026, 3, 7), gross="10000.05"
                ),
                statement_with_service_period(
                    date(2026, 5, 2), date(2026, 5, 1), earner="reversed", gross=10000
                ),
                *[make_statement("late", gross=10000, payout_date=date(2026, 4, 2))]
                * 2,
            ]
        },
        [
            ("e", MAR, 10000.05, 10000.05, 7000.04),
            ("late", MAR, 10000, 0, 10000),
            ("late", "2026-04", 0, 10000, 0),
        ],
    ),
    "audit_sample": (
        {LEDGER: MARCH_STATEMENTS * 2},
        [("A", FULL, 1, "a", 1), ("OTHER", FREE, 1, "c", 1)],
    ),
    "monetary_unit_sample": (
        {
            LEDGER: [
                make_statement(earner_id, iva=iva)
                for earner_id, iva in zip("abcd", (4999, 1, 20000, 5))
            ]
        },
        [("b", 1, 5000, 1), ("c", 20000, 25000, 2)],
    ),
    "ledger_entry_reconciliation": (
        {LEDGER: MARCH_STATEMENTS[:2], PAYOUT_ENTRIES: PAYOUTS},
        [
            ("a", 21000, 21000, 832, 831, "MATCHED"),
            ("b", 10000, None, 800, None, "LEDGER_ONLY"),
            ("z", None, 5, None, 0, "ENTRIES_ONLY"),
        ],
    ),
    "enrollment_movements": (
        {LEDGER: STATEMENT_HISTORY},
        [
            ("a", DEC, "ENROLL", 9100, 10000),
            ("a", FEB, "WITHDRAW", 30000, 9000),
            ("b", JAN, "ENROLL", None, 12000),
            ("b", FEB, "WITHDRAW", 12000, None),
        ],
    ),
    "coverage_spells": (
        {LEDGER: STATEMENT_HISTORY},
        [("a", DEC, JAN, 2, 40000), ("b", JAN, JAN, 1, 12000)],
    ),
    "income_spikes": (
        {LEDGER: STATEMENT_HISTORY},
        [("a", DEC, 10000, 9100, 100, True), ("a", JAN, 30000, 9100, 100, True)],
    ),
    "annual_earner_statements": (
        {LEDGER: STATEMENT_HISTORY * 2},
        [
            ("a", 2025, 3, 1, 28100, 28100, 0, 0),
            ("a", 2026, 3, 1, 48300, 48300, 0, 0),
            ("b", 2026, 1, 1, 12000, 12000, 0, 0),
        ],
    ),
    "status_transitions": (
        {LEDGER: RISING_EARNINGS_STATEMENTS},
        [
            (FEB, ABSENT, FREE, 2, 1),
            (MAR, FREE, FULL, 1, 0.5),
            (MAR, FREE, ABSENT, 1, 0.5),
        ],
    ),
    "cohort_first_mandatory": (
        {LEDGER: RISING_EARNINGS_STATEMENTS},
        [(FEB, 0, 2, 0, 0), (FEB, 1, 2, 1, 0.5)],
    ),
    "rolling_net_status": (
        {
            LEDGER: [
                make_statement("e", p, gross=g)
                for p, g in [(DEC, 30000), (FEB, 2), (MAR, "2.01")]
            ]
        },
        [
            ("e", DEC, 30000, 1, 30000, FULL, FULL),
            ("e", FEB, 2, 2, 15001, FREE, FULL),
            ("e", MAR, 2.01, 2, 2.01, FREE, FREE),
        ],
    ),
    "vehicle_category_changes": (
        {
            LEDGER: [
                make_statement("e", JAN, "A", gross=1),
                make_statement("e", MAR, "C", gross=10000),
            ]
        },
        [("e", MAR, "C", JAN, "A", 9700, 5200, True)],
    ),
    "earner_case_files": (
        {LEDGER: [*MARCH_STATEMENTS, make_statement("b", JAN)]},
        [("b", 1, 1, [(JAN, 1, None, 0), (MAR, 1, 9000, 1)])],
    ),
    "correction_history": (
        {
            CORRECTIONS: [
                make_correction(0, "2026-04-02", "DELETE"),
                *RESTATEMENT_INPUTS[CORRECTIONS],
            ]
        },
        [
            (
                1,
                "e",
                MAR,
                1,
                "UPSERT",
                utc_timestamp("2026-04-01"),
                utc_timestamp("2026-04-02"),
                False,
                9600,
            ),
            (0, "e", MAR, 2, "DELETE", utc_timestamp("2026-04-02"), None, False, None),
        ],
    ),
    "sql_over_views": (
        {
            LEDGER: RISING_EARNINGS_STATEMENTS
            + [
                make_statement(e, MAR, "B", gross=10000, iva=8)
                for e in ("b", "b", None)
            ]
        },
        [("b", 6800, 100, 3), ("b", 6800, 100, 3), (None, 6800, 100, 0)],
    ),
    "delivery_control_totals": (
        {
            CSV_LINES: make_delivery("f", f"{c.GROSS},{c.IVA}", "5,1", "x,1", "7")
            + make_delivery("g", c.IVA)
        },
        [("f", 1, 0, 1, 1, 0, 5, 1), ("g", 0, 0, 0, 0, 0, 0, 0)],
    ),
    "reissue_differences": (
        {
            LEDGER: [
                make_statement(e, MAR, None, gross=g)
                for e, g in zip("abs", (10000, 1, 1))
            ],
            CSV_LINES: make_delivery(
                "f",
                f"{c.EARNER},{c.PERIOD},{c.GROSS}",
                f"a,{MAR},9",
                f"c,{MAR},2",
                f"s,{MAR},1",
            ),
        },
        [
            ("a", 1, 1, 10000, 9, FULL, FREE, "CHANGED"),
            ("b", 1, 0, 1, None, FREE, ABSENT, "DROPPED"),
            ("c", 0, 1, None, 2, ABSENT, FREE, "ADDED"),
        ],
    ),
    "restated_head_counts": (RESTATEMENT_INPUTS, [(MAR, 2, 2, 20000, 1, 1, 9600)]),
    "results_refresh": (
        RESTATEMENT_INPUTS,
        [("e", MAR, 1, 2, 10000, FULL, 9600, FULL, False)],
    ),
    "referral_bonus_support": (
        REFERRAL_NETWORK_INPUTS,
        [("b", MAR, 1, 1000, 950, 3, 50)],
    ),
    "referral_rings": (REFERRAL_NETWORK_INPUTS, [("b", "b", 2, 50), ("r", "b", 2, 1)]),
    "linked_account_status": (
        REFERRAL_NETWORK_INPUTS,
        [("b", 2, 2, 9000, 10000, True)],
    ),
    "own_account_referrals": (
        REFERRAL_NETWORK_INPUTS,
        [(1, "b", "x", MAR, 600, "b", 3)],
    ),
    "referral_defense_review": (
        REFERRAL_NETWORK_INPUTS,
        [("b", MAR, 1000, 300, 650, 700, 9000, 9700, False)],
    ),
    "referral_chain_roots": (
        REFERRAL_CHAIN_INPUTS,
        [("b", None, "b", 0), ("x", "b", "b", 1), ("y", "x", "b", 2)],
    ),
    "referral_downline_totals": (
        REFERRAL_CHAIN_INPUTS,
        [("b", 1, 2, 2, 7), ("x", 1, 1, 1, 7)],
    ),
    "stream_scenario_counts": (
        {LEDGER: MARCH_STATEMENTS},
        [(MAR, CLEAN, 2, 1, 10400), (MAR, DEFENSE, 1, 0, 9000)],
    ),
    "stream_daily_withholding": (
        {PAYOUT_ENTRIES: PAYOUTS},
        [(date(2026, 3, 2), "OTHER", 2, 1, 21005, 831, 0)],
    ),
}


def plain(value):
    """Normalize a value for comparison: containers to tuples, decimals and floats to rounded floats."""
    if isinstance(value, (dict, list, tuple)):
        return tuple(map(plain, value.values() if isinstance(value, dict) else value))
    return round(float(value), 9) if isinstance(value, (Decimal, float)) else value


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected examples concurrently, since one small job leaves most cores idle."""
    root = tmp_path_factory.mktemp("worked")

    def run_example(name: str) -> list[dict]:
        for table, rows in EXAMPLES[name][0].items():
            append_input_file(root / name, table, rows)
        return (
            get_jobs()[name](spark.newSession(), str(root / name)).toArrow().to_pylist()
        )

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_example, name)
        for item in module_items
        for name in item.callspec.params.values()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_calculated_result(results, name):
    assert Counter(plain(results[name].result())) == Counter(plain(EXAMPLES[name][1]))
