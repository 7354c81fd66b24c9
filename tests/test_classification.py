"""Test the classification rules against hand-calculated expected values."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from earnwatch import Policy, final_results, labels
from earnwatch import columns as c
from earnwatch.functions.money import floor_divide
from earnwatch.operators import audit_views, sensitivity
from earnwatch.operators.classification import classify, filter_valid_periods
from earnwatch.sources.inputs import LEDGER, conform_ledger
from tests.support import to_multiset, frame, money, make_statement

MAND, IND = labels.MANDATORY, labels.INDEPENDENT
OK, ALERT = labels.CONSISTENT, labels.ALERT
CLEAN = labels.SCENARIO_CLEAN
REFERRAL = labels.SCENARIO_REFERRAL
PRESUMED = labels.SCENARIO_PRESUMPTIVE
STANDARD = labels.SCENARIO_STANDARD

# Each case holds the input category and amounts, then the expected net, status, VAT check and scenario.
CASES = {
    "less tips": ("A", dict(gross=8500, tips=500, iva=332.8), 4160, IND, OK, CLEAN),
    "less cash": (
        "B",
        dict(gross=14900, tips=500, cash=200, iva=772.48),
        9656,
        MAND,
        OK,
        CLEAN,
    ),
    "bonus decides": (
        "A",
        dict(gross=23000, referrals=7000, iva=665.6),
        8320,
        IND,
        OK,
        REFERRAL,
    ),
    "bonus moot": (
        "B",
        dict(gross=21500, referrals=4500, iva=924.8),
        11560,
        MAND,
        OK,
        STANDARD,
    ),
    "promotions": (
        "B",
        dict(gross=14000, promotions=3000, iva=761.6),
        9520,
        IND,
        OK,
        PRESUMED,
    ),
    "too little VAT": ("B", dict(gross=15500, iva=200), 10540, MAND, ALERT, STANDARD),
    "too much VAT": ("A", dict(gross=9000, iva=1000), 4680, IND, ALERT, PRESUMED),
    "on the threshold": ("X", dict(gross=9582.47, iva=766.6), 9582.47, MAND, OK, CLEAN),
    "lifted by the cent": (
        "A",
        dict(gross=18427.82, iva=766.6),
        9582.47,
        MAND,
        OK,
        CLEAN,
    ),
    "a cent below": ("A", dict(gross=18427.81, iva=766.6), 9582.46, IND, OK, CLEAN),
    "on the tolerance": ("X", dict(gross=10000, iva=840), 10000, MAND, OK, CLEAN),
    "over the tolerance": (
        "X",
        dict(gross=10000, iva=840.01),
        10000,
        MAND,
        ALERT,
        STANDARD,
    ),
    "exact quotient": (
        "X",
        dict(gross=10000.12, iva=840.01),
        10000.12,
        MAND,
        OK,
        CLEAN,
    ),
    "half a cent": ("C", dict(gross=1000.50, iva=77.64), 970.49, IND, OK, CLEAN),
    "minus half a cent": ("C", dict(gross=-1000.50), -970.49, IND, OK, CLEAN),
    "no gross": ("A", dict(iva=100), None, IND, OK, CLEAN),
    "no VAT": ("B", dict(gross=10000), 6800, IND, OK, CLEAN),
    "lower case": ("a", dict(gross=10000, iva=800), 10000, MAND, OK, CLEAN),
    "no category": (None, dict(gross=10000, iva=800), 10000, MAND, OK, CLEAN),
    "negative net": (
        "A",
        dict(gross=100, tips=600, iva=-20.8),
        -260,
        IND,
        ALERT,
        PRESUMED,
    ),
    "all zero": ("A", dict(gross=0, iva=0), 0, IND, OK, CLEAN),
    "three lists": (
        "B",
        dict(gross=20000, referrals=8000, iva=100),
        8160,
        IND,
        ALERT,
        REFERRAL,
    ),
    "bonus undone": (
        "X",
        dict(gross=9000, referrals=-1000, iva=800),
        10000,
        MAND,
        OK,
        STANDARD,
    ),
}

OTHER_POLICY = Policy(
    period="2026-02",
    threshold="7000.01",
    multipliers={"B": "0.333333", "D": "0.9"},
    default_multiplier="0.75",
    tolerance="0.11",
    iva_rate="0.07",
)


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [
        make_statement(name, "2026-03", case[0], **case[1])
        for name, case in CASES.items()
    ]
    return frame(spark, LEDGER, rows)


@pytest.fixture(scope="module")
def results(ledger):
    return collect_by_earner(final_results(ledger))


def collect_by_earner(df):
    return {row[c.EARNER]: row for row in df.collect()}


@pytest.mark.parametrize("name", CASES)
def test_classification_matches_expected_values(results, name):
    expected_net, *expected_labels = CASES[name][2:]
    row = results[name]
    assert row[c.NET] == money(expected_net)
    assert [row[c.STATUS], row[c.IVA_CHECK], row[c.SCENARIO]] == expected_labels


def test_alternative_positions_and_implied_income(results):
    assert results["bonus decides"][c.CONSERVATIVE_NET] == 11960
    assert results["bonus undone"][c.CONSERVATIVE_STATUS] == IND
    assert results["bonus undone"][c.REFERRAL_FLAG] == labels.NO_REFERRAL_IMPACT
    assert results["exact quotient"][c.IVA_BASE] == money("10500.13")
    presumptive_nets = {row[c.PRESUMPTIVE_NET] for row in results.values()}
    assert presumptive_nets == set(
        map(money, ["19931.54", "26064.32", "37179.98", "38329.88"])
    )


def test_row_can_be_routed_to_three_case_lists(ledger):
    routed_df = audit_views.route_to_case_lists(final_results(ledger))
    case_lists = to_multiset(
        routed_df.filter(F.col(c.EARNER) == "three lists"), "case_list"
    )
    assert set(case_lists) == {
        ("referral_defense",),
        ("presumptive_risk",),
        ("tax_discrepancy",),
    }


def test_filters_to_exact_period_and_keeps_duplicates(spark):
    periods = ["2026-03", "2026-03", "2026-02", "2026-03 ", None]
    ledger = frame(spark, LEDGER, [make_statement(period=period) for period in periods])
    assert final_results(ledger).count() == 2
    assert final_results(ledger, Policy(period="2026-02")).count() == 1


def test_presumptive_income_scales_with_threshold_and_can_fall_below_it(ledger):
    rows = collect_by_earner(
        final_results(ledger, Policy(threshold=4000, presumptive_multiple=1))
    )
    scaled = rows["less tips"]
    unscaled = rows["no category"]
    assert (
        scaled[c.STATUS],
        scaled[c.PRESUMPTIVE_NET],
        scaled[c.PRESUMPTIVE_STATUS],
    ) == (MAND, 2080, IND)
    assert (unscaled[c.PRESUMPTIVE_NET], unscaled[c.PRESUMPTIVE_STATUS]) == (4000, MAND)
    assert rows["negative net"][c.SCENARIO] == STANDARD


def test_zero_iva_rate_disables_reconciliation(ledger):
    policy = Policy(iva_rate=0)
    assert set(to_multiset(final_results(ledger, policy), c.IVA_BASE, c.IVA_CHECK)) == {
        (None, OK)
    }
    assert set(
        to_multiset(sensitivity.tolerance_sweep(ledger, policy), "tax_alerts")
    ) == {(0,)}


def test_sweeps_match_classification_under_custom_policy(spark, awkward_dir):
    policy = OTHER_POLICY
    referral_case = make_statement(
        period=policy.period, category="D", gross=8000, referrals=900
    )
    ledger = LEDGER.read(spark, awkward_dir).union(
        frame(spark, LEDGER, [referral_case])
    )
    threshold_sweep_df = sensitivity.threshold_sweep(
        ledger, policy, policy.threshold - 1, policy.threshold + 1, Decimal("0.25")
    )
    sweep_row = threshold_sweep_df.filter(
        F.col(c.THRESHOLD) == policy.threshold
    ).first()
    results_df = final_results(ledger, policy)
    assert sweep_row.mandatory_defense == to_multiset(results_df, c.STATUS)[MAND,] > 0
    assert (
        sweep_row.referral_cases
        == to_multiset(results_df, c.REFERRAL_FLAG)[labels.REFERRAL_CASE,]
        > 0
    )

    tolerance_sweep_df = sensitivity.tolerance_sweep(ledger, policy).filter(
        "tolerance_percent = 11"
    )
    iva_check_counts = to_multiset(
        classify(filter_valid_periods(ledger), policy), c.IVA_CHECK
    )
    assert (
        sum(row.tax_alerts for row in tolerance_sweep_df.collect())
        == iva_check_counts[ALERT,]
    )


def test_headroom_is_minimum_change_that_flips_status(spark, awkward_dir):
    rows = sensitivity.threshold_headroom(
        LEDGER.read(spark, awkward_dir)
        .drop(c.TIPS, c.CASH, c.REFERRALS)
        .transform(conform_ledger),
        OTHER_POLICY,
    ).collect()

    def get_adjusted_statuses(shortfall: Decimal) -> list[str]:
        deltas = (row[-1] - shortfall.copy_sign(row[-1]) for row in rows)
        adjusted_rows = [
            make_statement(category=row[c.CATEGORY], gross=row[c.GROSS] + delta)
            for row, delta in zip(rows, deltas)
        ]
        return [
            r[c.STATUS]
            for r in classify(
                frame(spark, LEDGER, adjusted_rows), OTHER_POLICY
            ).collect()
        ]

    original_statuses = [row[c.STATUS] for row in rows]
    assert set(original_statuses) == {MAND, IND}
    assert get_adjusted_statuses(Decimal("0.01")) == original_statuses
    assert get_adjusted_statuses(Decimal(0)) == [
        IND if status == MAND else MAND for status in original_statuses
    ]


def test_floor_divide_is_exact_near_multiples(spark):
    step = Decimal("250.00")
    multiples = [0, 1, -1, 3, -7, 2**31 - 1, -(2**31), 2**31, 10**15, -(10**15)]
    values = [
        step * n + Decimal(offset)
        for n in multiples
        for offset in ("-0.01", "0", "0.01", "125")
    ]
    df = spark.range(1).select(F.explode(F.lit(values)).alias("value"))
    for value, quotient in df.select(
        "value", floor_divide(df.value, F.lit(step))
    ).collect():
        assert quotient * step <= value < (quotient + 1) * step


@pytest.mark.parametrize(
    "terms",
    [
        {"period": "2026-3"},
        {"period": "2026-03\n"},
        {"threshold": 0},
        {"threshold": "1.005"},
        {"tolerance": -0.1},
        {"iva_rate": "NaN"},
        {"iva_rate": "eight"},
        {"multipliers": {}},
        {"multipliers": {"A": 1.2}},
    ],
    ids=str,
)
def test_policy_rejects_invalid_parameters(terms):
    with pytest.raises(ValueError):
        Policy(**terms)


def test_conform_ledger_resolves_columns_by_name(spark):
    raw_df = spark.sql("SELECT '12.345' AS tips_amount, 'e' AS earner_uuid")
    conformed_df = conform_ledger(raw_df)
    assert conformed_df.dtypes == frame(spark, LEDGER, []).dtypes
    assert to_multiset(conformed_df, c.EARNER, c.TIPS, c.GROSS) == {
        ("e", money("12.35"), None): 1
    }
    with pytest.raises(ValueError, match="tip_amount"):
        conform_ledger(raw_df.withColumnRenamed(c.TIPS, "tip_amount"))
