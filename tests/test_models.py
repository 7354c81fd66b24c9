"""Test the models on a holdout month and on synthetic data with injected effects."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from earnwatch import DEFAULT_POLICY
from earnwatch import columns as c
from earnwatch.catalog import get_sql_definition
from earnwatch.models import anomalies, bunching, categories, outlook, segments
from earnwatch.sources.inputs import LEDGER
from tests.support import to_multiset, frame, run_sql, make_statement

THRESHOLD = float(DEFAULT_POLICY.threshold)


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="module")
def ledger(spark, data_dir):
    return LEDGER.read(spark, data_dir)


@pytest.fixture(scope="module")
def nets(data_dir):
    return pivot_nets_by_month(data_dir)


def pivot_nets_by_month(data_dir):
    """Return net income pivoted to one row per earner and one column per month."""
    monthly_pdf = run_sql(get_sql_definition("earner_months"), data_dir).to_pandas()
    return monthly_pdf.astype({"net": float}).pivot(
        index=c.EARNER, columns=c.PERIOD, values="net"
    )


def join_march_actuals(predictions_df, nets):
    pdf = (
        predictions_df.toArrow()
        .to_pandas()
        .astype({"last_net": float})
        .set_index(c.EARNER)
    )
    assert pdf.index.is_unique and pdf.notna().all(axis=None)
    assert pdf.last_net.to_dict() == nets["2026-02"].dropna().to_dict()
    return pdf.assign(march=nets["2026-03"]).dropna()


def test_status_probabilities_beat_naive_baseline(ledger, nets):
    pdf = join_march_actuals(outlook.next_month_status(ledger, DEFAULT_POLICY), nets)
    y_true = pdf.march >= THRESHOLD
    baseline_error = (y_true != (pdf.last_net >= THRESHOLD)).mean()
    assert pdf.probability.between(0, 1).all()
    assert ((pdf.probability - y_true) ** 2).mean() <= 0.8 * baseline_error


def test_forecasts_beat_naive_baseline(ledger, nets):
    pdf = join_march_actuals(outlook.net_income_forecast(ledger, DEFAULT_POLICY), nets)
    assert (pdf.history_months == nets.loc[pdf.index, :"2026-02"].count(axis=1)).all()
    baseline_error = (pdf.last_net - pdf.march).abs().median()
    assert (pdf.forecast_net - pdf.march).abs().median() <= 0.97 * baseline_error


def test_backtest_metrics_match_prediction_errors(spark, awkward_dir):
    ledger = LEDGER.read(spark, awkward_dir)
    nets = pivot_nets_by_month(awkward_dir)
    status_pdf = join_march_actuals(
        outlook.next_month_status(ledger, DEFAULT_POLICY), nets
    )
    forecast_pdf = join_march_actuals(
        outlook.net_income_forecast(ledger, DEFAULT_POLICY), nets
    )
    y_true = (forecast_pdf.march >= THRESHOLD).astype(float)
    expected = [
        *(
            ((p - y_true) ** 2).mean()
            for p in (status_pdf.probability, forecast_pdf.last_net >= THRESHOLD)
        ),
        *(
            (2 * abs(net - forecast_pdf.march) / (abs(net) + abs(forecast_pdf.march)))
            .fillna(0)
            .mean()
            for net in (forecast_pdf.forecast_net, forecast_pdf.last_net)
        ),
    ]
    metrics = {
        row[0]: row[1:] for row in outlook.backtest(ledger, DEFAULT_POLICY).collect()
    }
    assert metrics.pop(None) == pytest.approx((len(forecast_pdf), *expected), rel=1e-6)
    assert {
        n: row[0] for n, row in metrics.items()
    } == forecast_pdf.history_months.value_counts().to_dict()


@pytest.mark.parametrize(
    "predict", [outlook.next_month_status, outlook.net_income_forecast]
)
def test_no_data_leakage_from_target_or_later_months(spark, awkward_dir, predict):
    ledger = LEDGER.read(spark, awkward_dir)
    with_future, without_future = (
        {row[0]: row[-1] for row in predict(df, DEFAULT_POLICY).collect()}
        for df in (ledger, ledger.where(F.col(c.PERIOD) < "2026-03"))
    )
    assert np.isfinite(list(without_future.values())).all()
    assert with_future == pytest.approx(without_future, rel=1e-6)


def test_models_fall_back_without_training_data(spark):
    rows = [
        make_statement("a", "2026-02", gross=20000),
        make_statement("a", "2026-03", None),
    ]
    ledger = frame(spark, LEDGER, rows)
    prior_probability = pytest.approx(1 / (1 + (THRESHOLD / 20000) ** 4), abs=0.005)
    assert (
        outlook.next_month_status(ledger, DEFAULT_POLICY).first().probability
        == prior_probability
    )
    assert outlook.net_income_forecast(ledger, DEFAULT_POLICY).first()[
        -1
    ] == pytest.approx(20000)
    assert (
        categories.repair_categories(ledger, DEFAULT_POLICY).first().repaired_category
        == "C"
    )
    assert segments.cluster_earners(ledger, DEFAULT_POLICY).first().segment == 0


def test_predictions_are_stable_when_one_training_example_is_added(spark):
    def get_predictions(num_examples: int) -> list[float]:
        rows = [make_statement("watched", "2026-02", gross=9000)] + [
            make_statement(f"e{n}", period, gross=(5000 + 200 * n) * growth)
            for n in range(num_examples)
            for period, growth in (("2025-11", 1), ("2025-12", 1.2))
        ]
        models = (outlook.next_month_status, outlook.net_income_forecast)
        return [
            model(frame(spark, LEDGER, rows), DEFAULT_POLICY).first()[-1]
            for model in models
        ]

    probability, forecast = baseline = get_predictions(29)
    assert 0.5 < probability < 0.99 and 9500 < forecast < 10800
    assert get_predictions(30) == pytest.approx(baseline, rel=0.02)


def test_forecasts_use_full_history_and_can_be_negative(spark):
    periods = [f"{2024 + n // 12}-{n % 12 + 1:02d}" for n in range(26)]
    nets = {
        "negative": [-500] * 26,
        "zero": [0] * 26,
        "once higher": [9000] * 14 + [5000] * 12,
    }
    rows = [
        make_statement(e, p, gross=net)
        for e, history in nets.items()
        for p, net in zip(periods, history)
    ]
    ledger = frame(spark, LEDGER, rows)
    prior_only_config = outlook.OutlookConfig(prior_weight=1e9)
    forecasts = outlook.net_income_forecast(
        ledger, DEFAULT_POLICY, prior_only_config
    ).collect()
    expected = {"negative": -500, "zero": 0, "once higher": 9000}
    assert {row[0]: row[-1] for row in forecasts} == pytest.approx(expected, abs=0.01)
    fitted_df = outlook.net_income_forecast(ledger, DEFAULT_POLICY)
    assert fitted_df.where(F.col(c.EARNER) == "negative").first().forecast_net < 0


def test_categories_are_imputed_from_amounts_alone(ledger):
    is_march = F.col(c.PERIOD) == "2026-03"
    # Mask March's categories and keep the true labels in the ID column, which is not a model feature.
    masked_df = ledger.withColumns(
        {c.EARNER: F.col(c.CATEGORY), c.CATEGORY: F.when(~is_march, F.col(c.CATEGORY))}
    )
    pdf = categories.repair_categories(masked_df, DEFAULT_POLICY).toArrow().to_pandas()
    assert len(pdf) == ledger.where(is_march).count()
    assert set(pdf.predicted_category) == set("ABC")
    assert pdf.repaired_category.equals(pdf.predicted_category)
    labelled_pdf = pdf[pdf[c.EARNER].isin(list("ABC"))]
    assert (labelled_pdf.predicted_category == labelled_pdf[c.EARNER]).mean() >= 0.85


def test_repair_preserves_known_categories(spark, awkward_dir):
    repaired_df = categories.repair_categories(
        LEDGER.read(spark, awkward_dir), DEFAULT_POLICY
    )
    for original, predicted, repaired in to_multiset(
        repaired_df, c.CATEGORY, *repaired_df.columns[-2:]
    ):
        assert predicted in ("A", "B", "C")
        assert repaired == (original if original in ("A", "B", "C") else predicted)


def test_clusters_are_compact_and_earners_are_assigned_to_nearest_centroid(ledger):
    pdf = segments.cluster_earners(ledger, DEFAULT_POLICY).toArrow().to_pandas()
    features = pdf[list(segments.FEATURES)]
    centroids = features.groupby(pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    within_cluster_sse = squared_distances[np.arange(len(pdf)), pdf.segment].sum()
    assert (
        within_cluster_sse <= 0.2 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_profile_shares_use_positive_gross_and_are_clipped_to_unit_interval(spark):
    rows = [
        make_statement(gross=20000, tips=2000, referrals=-5),
        make_statement(period=None, gross=5000, tips=500, cash=90000),
        make_statement(gross=0, promotions=70),
        make_statement(None, gross=5),
    ]
    profiles_df = segments.build_earner_profiles(
        frame(spark, LEDGER, rows), DEFAULT_POLICY
    )
    assert to_multiset(profiles_df) == {("e", 0.1, 0.0, 0.0, 1.0, 0.5): 1}


def test_injected_anomalies_rank_first_with_expected_reasons(spark):
    rng = Random(0)

    def make_row(
        earner: str,
        service: float,
        tip_rate: float = 0.04,
        iva_rate=0.08,
        isr_rate=0.06,
        extra=0,
    ):
        service, tip = round(service), round(service * tip_rate)
        amounts = {
            "service": service,
            "tips": tip,
            "iva": service * iva_rate,
            "isr": service * isr_rate,
        }
        return make_statement(earner, gross=service + tip + extra, **amounts)

    inliers = [
        make_row(f"e{n}", rng.uniform(6000, 14000), rng.uniform(0.03, 0.06), *rates)
        for n in range(1500)
        for rates in [(0.08, 0.06), (0.16, 0.12)]
    ]
    outliers = {
        "tips_share": make_row("tips_share", 6000, tip_rate=0.9),
        "gross_level": make_row("gross_level", 900_000),
        "unexplained_share": make_row("unexplained_share", 9000, extra=90),
        # Each rate is common on its own; only the combination is anomalous.
        "mixed rates": make_row("mixed rates", 9000, iva_rate=0.08, isr_rate=0.12),
    }
    ledger = frame(
        spark, LEDGER, [*inliers, *outliers.values(), make_statement("blank")]
    )
    ranked_rows = (
        anomalies.rank_anomalies(ledger, DEFAULT_POLICY)
        .orderBy("review_rank")
        .collect()
    )

    reasons = {row[c.EARNER]: row.main_reason for row in ranked_rows[:5]}
    assert reasons.pop("blank") and reasons.pop("mixed rates") in (
        "iva_rate",
        "isr_rate",
    )
    assert reasons == {
        name: name for name in ("tips_share", "gross_level", "unexplained_share")
    }
    scores = [row.anomaly_score for row in ranked_rows]
    assert len(scores) == len(inliers) + 5 and scores == sorted(scores, reverse=True)
    assert [row.review_rank for row in ranked_rows] == [
        scores.index(score) + 1 for score in scores
    ]


@pytest.mark.parametrize("moved", [0, 300])
def test_bunching_recovers_injected_effect_and_matches_numpy_fit(spark, moved):
    nets = np.random.default_rng(0).lognormal(np.log(8000), 0.5, 20_000)
    just_above_indices = np.flatnonzero((nets >= THRESHOLD) & (nets < THRESHOLD + 450))
    nets[just_above_indices[:moved]] -= 460
    rows = [make_statement(f"e{n}", gross=net) for n, net in enumerate(nets.round(2))]
    dirty_rows = [
        *rows[:500],
        make_statement(None, gross=9500),
        make_statement(period="?", gross=9500),
        {},
    ]
    estimates_df = bunching.estimate_bunching(
        frame(spark, LEDGER, rows + dirty_rows), DEFAULT_POLICY
    )
    monthly, overall = estimates_df.orderBy(c.PERIOD).collect()

    assert (
        monthly.excess_low < moved < monthly.excess_high and monthly.standard_error < 50
    )
    assert monthly.missing_above == pytest.approx(moved, abs=3 * monthly.standard_error)
    assert overall.period == "ALL" and overall[1:] == pytest.approx(monthly[1:])

    bins = np.arange(-40, 40)
    counts, _ = np.histogram(
        nets.round(2), THRESHOLD - 0.005 + 100 * np.arange(-40, 41)
    )
    fit_mask = (bins < -5) | (bins >= 5)
    counterfactual = np.polynomial.Polynomial.fit(bins[fit_mask], counts[fit_mask], 3)
    assert monthly.excess_earners == pytest.approx(
        (counts - counterfactual(bins))[35:40].sum()
    )


def test_overall_bunching_counts_each_earner_once_across_months(spark):
    periods = ("2026-01", "2026-02", "2026-03")
    rows = [
        make_statement(f"e{n}", period, gross=9500)
        for n in range(300)
        for period in periods
    ]
    estimates_df = bunching.estimate_bunching(
        frame(spark, LEDGER, rows), DEFAULT_POLICY
    )
    *_, monthly, overall = estimates_df.orderBy(c.PERIOD).collect()
    assert (overall.months, overall.excess_earners, overall.excess_earner_months) == (
        3,
        300,
        900,
    )
    assert overall.standard_error == pytest.approx(monthly.standard_error)
