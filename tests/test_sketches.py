"""Tests that compare approximate aggregations with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from earnwatch.catalog import get_sql_definition
from earnwatch.functions.periods import parse_period
from earnwatch.plans import analysis
from tests.support import run_sql


@pytest.fixture(scope="module", params=["large", "awkward"])
def data_dir(request, samples, awkward_dir) -> str:
    return str(samples / "sf0.1") if request.param == "large" else awkward_dir


@pytest.fixture(scope="module")
def dated_rows(data_dir) -> list[dict]:
    scored_sql = get_sql_definition("scored_ledger")
    sql = f"SELECT earner_uuid, period, status, net, wide_net FROM ({scored_sql}) WHERE valid"
    return run_sql(sql, data_dir).to_pylist()


def test_approx_quantile_rank_error_is_within_half_a_percent(
    spark, data_dir, dated_rows
):
    net_incomes = defaultdict(list)
    for row in dated_rows:
        for period in (row["period"], "ALL") if row["net"] is not None else ():
            net_incomes[period, "defense"].append(row["net"])
            net_incomes[period, "conservative"].append(row["wide_net"])
    quantiles_by_group = defaultdict(list)
    for row in sorted(analysis.approx_net_quantiles(spark, data_dir).collect()):
        quantiles_by_group[row.period, row.income_position].append(row)

    assert quantiles_by_group.keys() == net_incomes.keys()
    for key, quantiles in quantiles_by_group.items():
        exact = sorted(net_incomes[key])
        estimates = [row.net_estimate for row in quantiles]
        assert [row.percentile for row in quantiles] == list(range(1, 100))
        assert {row.total_earners for row in quantiles} == {len(exact)}
        assert estimates == sorted(estimates) and set(estimates) <= set(exact)
        for percentile, estimate in enumerate(estimates, 1):
            assert (
                bisect_left(exact, estimate)
                <= (percentile / 100 + 0.005) * len(exact) + 1
            )
            assert (
                bisect_right(exact, estimate)
                >= (percentile / 100 - 0.005) * len(exact) - 1
            )


def test_approx_distinct_earner_counts_are_within_five_percent(
    spark, data_dir, dated_rows
):
    earners = defaultdict(set)
    for row in dated_rows:
        if row["earner_uuid"] is not None:
            earners[parse_period(row["period"]), row["status"]].add(row["earner_uuid"])
    estimates = analysis.approx_distinct_earners(spark, data_dir).collect()

    assert sorted((parse_period(row[0]), row[1]) for row in estimates) == sorted(
        earners
    )
    for period, status, *counts in estimates:
        month = parse_period(period)
        for start_month, count in zip((month, month - 2, 0), counts):
            id_sets = [
                ids
                for (m, s), ids in earners.items()
                if s == status and start_month <= m <= month
            ]
            assert count == pytest.approx(len(set().union(*id_sets)), rel=0.05, abs=2)
