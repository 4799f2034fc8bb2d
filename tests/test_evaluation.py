"""Test portfolio accounting against hand-computed cases and a daily ledger of cash and shares."""

import logging

import pytest

from factorloom.operators import commission, performance
from factorloom.operators.evaluation import Evaluation
from factorloom.plans.market import Market
from factorloom.plans.research import jobs
from tests.comparison import get_expected_rows
from tests.frames import day, collect_sorted_tuples, values
from tests.markets import make_dirty_tables, write_market


def run_evaluation(spark, targets, prices, benchmark_closes):
    """Evaluate (stock, day, weight) targets using (stock, day, open, close) prices and benchmark closes from day 1."""
    return Evaluation.of_holdings(
        spark.createDataFrame(
            [(s, day(d), w) for s, d, w in targets],
            "ts_code string, trade_date date, weight double",
        ),
        spark.createDataFrame(
            [(s, day(d), o, c) for s, d, o, c in prices],
            "ts_code string, trade_date date, open double, close double",
        ),
        spark.createDataFrame(
            [(day(n), c) for n, c in enumerate(benchmark_closes, 1)],
            "trade_date date, close double",
        ),
        capital=1000,
    )


def reference_portfolio_values(targets, prices, benchmark_dates, commission_rate):
    """Return one portfolio's NAV by date, computed from a daily ledger of cash and shares."""
    prices = prices[prices.ts_code.isin(targets.ts_code)]
    start_date = max(
        [min(benchmark_dates), *prices.groupby("ts_code").trade_date.min()]
    )
    bars_by_date = dict(list(prices.groupby("trade_date")))
    baskets_by_date = dict(list(targets.groupby("trade_date")))
    cash, shares, last_closes, basket, nav_by_date = 1e7, {}, {}, None, {}
    for trade_date in sorted({*bars_by_date, *benchmark_dates}):
        daily_bars = (
            list(bars_by_date[trade_date].itertuples())
            if trade_date in bars_by_date
            else []
        )
        last_closes |= {bar.ts_code: bar.close for bar in daily_bars}
        if basket is not None:
            fill_prices = last_closes | {
                bar.ts_code: bar.open for bar in daily_bars if bar.open > 0
            }
            nav = cash + sum(
                quantity * fill_prices[code] for code, quantity in shares.items()
            )
            target_shares = {
                code: nav * w / fill_prices[code]
                for code, w in zip(basket.ts_code, basket.weight)
                if code in fill_prices
            }
            trade_values = [
                (target_shares.get(code, 0) - shares.get(code, 0)) * fill_prices[code]
                for code in {*target_shares, *shares}
            ]
            cash, shares = (
                cash
                - sum(trade_values)
                - commission_rate * sum(map(abs, trade_values)),
                target_shares,
            )
        if trade_date >= start_date:
            nav_by_date[trade_date] = cash + sum(
                quantity * last_closes[code] for code, quantity in shares.items()
            )
            basket = baskets_by_date.get(trade_date)
    return nav_by_date


def test_signal_executes_at_next_open_and_missing_prices_use_last_close(spark):
    prices = [("A", 1, 9.0, 9.0), ("A", 2, 10.0, 12.0), ("A", 4, 7.0, 8.0)]
    curves_df = run_evaluation(
        spark, [("A", 1, 0.5)], prices, [200.0, 202.0, 204.0, 210.0]
    ).curves()
    assert values(curves_df, "nav", "trade_date") == pytest.approx(
        [1000, 1100, 1100, 900]
    )
    assert values(curves_df, "excess", "trade_date") == pytest.approx([0, 9, 8, -15])
    returns = collect_sorted_tuples(
        performance.summarize(curves_df),
        "return_pct",
        "benchmark_return_pct",
        "excess_return_pct",
    )
    assert returns == [pytest.approx((-10, 5, -15))]


def test_rebalancing_restores_target_weights_after_drift(spark):
    price_paths = {"A": [1.0, 1.0, 2.0, 2.0], "B": [1.0] * 4, "C": [1.0] * 4}
    prices = [
        (code, n, price, price)
        for code, path in price_paths.items()
        for n, price in enumerate(path, 1)
    ]
    evaluation = run_evaluation(
        spark,
        [("A", 1, 0.5), ("B", 1, 0.5), ("A", 3, 0.5), ("C", 3, 0.5)],
        prices,
        [1.0] * 4,
    )
    drifted_df = evaluation.statements().where(f"trade_date = DATE '{day(3)}'")
    assert values(drifted_df, "drifted_weight", "ts_code") == pytest.approx(
        [2 / 3, 1 / 3]
    )
    trades_df = evaluation.trades().where(f"execution_date = DATE '{day(4)}'")
    assert collect_sorted_tuples(trades_df, "ts_code", "action", "trade_value") == [
        ("A", "resize", -250),
        ("B", "exit", -500),
        ("C", "enter", 750),
    ]


def test_insolvent_portfolio_pays_commission_to_close_position(spark):
    prices = [
        ("A", n, price, price) for n, price in enumerate([8.0, 8.0, 5.0, 5.0, 5.0], 1)
    ]
    evaluation = run_evaluation(
        spark, [("A", 1, 2.0), ("A", 2, 1.0), ("A", 3, 1.0)], prices, [1.0] * 5
    )
    net_df = commission.compute_net_values(evaluation, rate=0.125)
    assert values(net_df, "net_nav", "trade_date") == [
        1000,
        750,
        -156.25,
        -175.78125,
        -175.78125,
    ]
    assert values(net_df, "fees_paid", "trade_date") == [
        0,
        250,
        406.25,
        425.78125,
        425.78125,
    ]


def test_curve_is_flat_without_holdings_and_empty_without_benchmark(spark):
    assert values(run_evaluation(spark, [], [], [5.0, 6.0]).curves(), "nav") == [
        1000,
        1000,
    ]
    assert (
        run_evaluation(spark, [("A", 1, 1.0)], [("A", 1, 1.0, 1.0)], [None])
        .curves()
        .isEmpty()
    )


def test_zero_initial_benchmark_logs_warning_and_yields_null_returns(
    spark, tmp_path, caplog
):
    tables = make_dirty_tables()
    tables["index_daily"] = [row | {"close": 0.0} for row in tables["index_daily"]]
    with caplog.at_level(logging.WARNING, "factorloom"):
        summary = jobs.performance_summary(
            spark, write_market(tmp_path, **tables), capital=5000
        ).first()
    assert (summary.initial_text, summary.return_pct, summary.excess_text) == (
        "5,000.00",
        None,
        None,
    )
    assert "returns are undefined" in caplog.text


def test_nav_matches_reference_ledger_when_fees_reverse_trade_direction(
    spark, awkward_market
):
    rate = 0.08
    actual = commission.compute_net_values(
        Market(spark, awkward_market).evaluation(), rate
    ).toPandas()
    prices = get_expected_rows(awkward_market, "prices")
    dates = list(get_expected_rows(awkward_market, "benchmark_closes").trade_date)
    for portfolio_id, targets in get_expected_rows(
        awkward_market, "basket_lines"
    ).groupby("portfolio_id"):
        curve = actual[actual.portfolio_id == portfolio_id].set_index("trade_date")
        assert curve.gross_nav.to_dict() == pytest.approx(
            reference_portfolio_values(targets, prices, dates, 0), rel=1e-10
        )
        assert curve.net_nav.to_dict() == pytest.approx(
            reference_portfolio_values(targets, prices, dates, rate), rel=1e-10
        )
