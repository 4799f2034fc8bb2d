"""Tests that check risk parity, PCA, GARCH and the optimizer against their mathematical definitions."""

import random
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from factorloom.models import optimizer, principal_components, risk_parity
from factorloom.plans.analytics import jobs as analytics
from factorloom.plans.learning import jobs as learning
from factorloom.plans.portfolios import jobs as portfolios
from factorloom.plans.strategies import jobs as strategies
from tests.comparison import get_expected_rows
from tests.frames import make_return_series, day, values


@pytest.fixture(scope="module")
def returns(awkward_market):
    """Pivot the `awkward_market` returns within +/-25% to one row per date and one column per stock."""
    returns_pdf = get_expected_rows(awkward_market, "simple_returns").query(
        "-0.25 <= simple_return <= 0.25"
    )
    return returns_pdf.pivot(
        index="trade_date", columns="ts_code", values="simple_return"
    )


def assert_equal_risk_contributions(weights, lookback_pdf):
    return_matrix = lookback_pdf[weights.index].fillna(0).to_numpy()
    covariance = return_matrix.T @ return_matrix * (0.9 + 0.1 * np.eye(len(weights)))
    contributions = weights.to_numpy() * (covariance @ weights.to_numpy())
    assert (weights > 0).all() and weights.sum() == pytest.approx(1)
    assert contributions / contributions.mean() == pytest.approx(1, rel=1e-8)


def test_risk_contributions_are_equal_within_every_basket(
    either_spark, awkward_market, returns
):
    result_pdf = portfolios.risk_parity_weights(either_spark, awkward_market).toPandas()
    weights_by_basket = dict(list(result_pdf.groupby(["portfolio_id", "trade_date"])))
    assert len(weights_by_basket) > 100
    long_positions_pdf = get_expected_rows(awkward_market, "basket_lines").query(
        "weight > 0"
    )
    for key, basket_pdf in long_positions_pdf.groupby(["portfolio_id", "trade_date"]):
        lookback_pdf = returns.loc[key[1] - timedelta(89) : key[1]].reindex(
            columns=basket_pdf.ts_code
        )
        eligible_codes = lookback_pdf.columns[
            (lookback_pdf.count() >= 20) & (lookback_pdf.abs().sum() > 0)
        ]
        if len(eligible_codes):
            weights = weights_by_basket.pop(key).set_index("ts_code").parity_weight
            assert sorted(weights.index) == sorted(eligible_codes)
            assert_equal_risk_contributions(weights, lookback_pdf)
    assert not weights_by_basket


def test_basket_too_large_for_one_matrix_is_solved_in_shards(spark):
    rng = np.random.default_rng(0)
    return_matrix = 0.02 * (
        rng.normal(size=(40, 1)) * rng.uniform(-0.3, 1.5, 1500)
        + rng.normal(size=(40, 1500))
    )
    lookback_pdf = pd.DataFrame(return_matrix).add_prefix("S")
    targets_df = make_return_series(spark, lookback_pdf).selectExpr(
        "1L AS portfolio_id",
        "date_from_unix_date(39) AS trade_date",
        "ts_code",
        "1D AS weight",
    )
    result_pdf = risk_parity.compute_parity_weights(
        targets_df, make_return_series(spark, lookback_pdf)
    ).toPandas()
    weights = result_pdf.set_index("ts_code").parity_weight
    assert len(weights) == 1500
    assert_equal_risk_contributions(weights, lookback_pdf)


def test_principal_components_match_numpy_svd(spark, awkward_market, returns):
    result_pdf = analytics.principal_risk_factors(spark, awkward_market).toPandas()
    loadings, singular_values, _ = np.linalg.svd((returns - returns.mean()).fillna(0).T)
    assert len(result_pdf) == 3 * len(returns.columns)
    for component, pdf in result_pdf.set_index("ts_code").groupby("component"):
        expected_loadings = loadings[:, component - 1] * np.sign(
            loadings[:, component - 1].sum()
        )
        assert pdf.loading[returns.columns].to_numpy() == pytest.approx(
            expected_loadings, abs=1e-9
        )
        assert pdf.singular_value.to_numpy() == pytest.approx(
            singular_values[component - 1]
        )
        assert pdf.explained_share.to_numpy() == pytest.approx(
            singular_values[component - 1] ** 2 / (singular_values**2).sum()
        )


@pytest.mark.parametrize(
    ("moves", "components"), [([0.1, -0.2, 0.05, 0.0], [1, 1]), ([0.0] * 4, [])]
)
def test_components_with_negligible_variance_are_dropped(spark, moves, components):
    series_df = make_return_series(spark, pd.DataFrame({"A": moves, "B": moves}))
    assert (
        values(principal_components.compute_principal_factors(series_df), "component")
        == components
    )


def reference_garch(stock_returns, alpha, beta):
    """Return the GARCH(1,1) loss and one-step variance forecast. `alpha` and `beta` may be scalars or arrays."""
    variance = long_run_variance = np.mean(stock_returns**2)
    loss = 0
    for daily_return in stock_returns:
        loss += (daily_return**2 / variance + np.log(variance)) / len(stock_returns)
        variance = (
            (1 - alpha - beta) * long_run_variance
            + alpha * daily_return**2
            + beta * variance
        )
    return loss, variance


def test_garch_fit_is_at_least_as_good_as_grid_search(spark, awkward_market, returns):
    forecasts = learning.volatility_forecast(spark, awkward_market).collect()
    assert {row.ts_code for row in forecasts} == set(
        returns.columns[(returns.count() >= 60) & (returns.abs().sum() > 0)]
    )
    alphas, betas = np.array(
        [(a / 50, b / 50) for a in range(50) for b in range(50 - a)]
    ).T
    for row in forecasts:
        stock_returns = returns[row.ts_code].dropna().to_numpy()
        assert (row.observations, row.long_variance) == pytest.approx(
            (len(stock_returns), np.mean(stock_returns**2))
        )
        assert (row.loss, row.next_vol**2) == pytest.approx(
            reference_garch(stock_returns, row.alpha, row.beta), rel=1e-10
        )
        assert (
            row.alpha + row.beta <= 0.99
            and row.loss
            <= reference_garch(stock_returns, alphas, betas)[0].min() + 1e-5
        )


@pytest.mark.parametrize("seed", [0, 1])
def test_optimizer_finds_best_feasible_portfolio_on_every_date(spark, seed):
    rng = random.Random(seed)
    industries = dict(zip("ABCDEF", ["x", "x", "x", "y", None, None]))
    mandate = optimizer.Mandate(
        3 / 8, 4 / 8, max_turnover=2 / 8, risk_aversion=10, min_volatility=0, lots=8
    )
    signals = {
        (day(n), code): (rng.uniform(-1, 3), -rng.uniform(0.01, 0.05))
        for n, code in product(range(12), industries)
        if rng.random() < 0.9
    }
    scored_df = spark.createDataFrame(
        [(*key, *signal) for key, signal in signals.items()],
        "trade_date date, ts_code string, composite_score double, low_vol double",
    )
    profiles_df = spark.createDataFrame(
        list(industries.items()), "ts_code string, industry string"
    )
    holdings_df = optimizer.optimize_weights(
        scored_df, profiles_df, mandate, span_dates=5
    )
    lots_by_key = {row[:2]: round(row.weight * 8) for row in holdings_df.collect()}

    def compute_utility(trade_date, lots):
        date_signals = [signals.get((trade_date, code), (0, 0)) for code in industries]
        return sum(
            score * n / 8 - 5 * 252 * (low_vol * n / 8) ** 2
            for n, (score, low_vol) in zip(lots, date_signals)
        )

    def compute_turnover(old_lots, new_lots):
        return (
            sum(abs(a - b) for a, b in zip(old_lots, new_lots))
            + abs(sum(old_lots) - sum(new_lots))
        ) / 2

    candidates = [
        lots
        for lots in product(range(4), repeat=6)
        if sum(lots) <= 8 and max(sum(lots[:3]), sum(lots[4:])) <= 4
    ]
    previous_lots = None
    for trade_date in map(day, range(12)):
        actual_lots = tuple(
            lots_by_key.get((trade_date, code), 0) for code in industries
        )
        feasible = [
            lots
            for lots in candidates
            if previous_lots is None or compute_turnover(previous_lots, lots) <= 2
        ]
        assert actual_lots in feasible
        assert compute_utility(trade_date, actual_lots) == pytest.approx(
            max(compute_utility(trade_date, lots) for lots in feasible)
        )
        previous_lots = actual_lots


def test_optimized_holdings_satisfy_mandate_constraints(spark, awkward_market):
    result_pdf = strategies.constrained_portfolio_optimizer(
        spark, awkward_market
    ).toPandas()
    assert set(result_pdf.trade_date) == set(
        get_expected_rows(awkward_market, "rebalance_dates").trade_date
    )
    assert result_pdf.weight.between(0.01, 0.1).all()
    assert (
        result_pdf.groupby(["trade_date", "industry"], dropna=False).weight.sum().max()
        <= 0.3 + 1e-9
    )
    weights_pdf = result_pdf.pivot(
        index="trade_date", columns="ts_code", values="weight"
    ).fillna(0)
    weights_pdf["cash"] = 1 - weights_pdf.sum(axis=1)
    turnover = weights_pdf.diff().abs().sum(axis=1).iloc[1:] / 2
    assert weights_pdf.cash.min() >= -1e-9 and turnover.max() <= 0.2 + 1e-9
    assert result_pdf.groupby("trade_date").turnover.max().iloc[
        1:
    ].to_numpy() == pytest.approx(turnover.to_numpy())
