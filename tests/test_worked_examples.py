"""Test jobs on small synthetic markets against expected values calculated by hand, independently of the SQL."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from factorloom.concurrency import run_concurrently
from factorloom.models import overfitting
from factorloom.operators import diagnostics, performance
from factorloom.plans import catalog, stages
from factorloom.schemas import STAGE_TABLES
from factorloom.sources.tables import OutputFolder
from tests.frames import day, collect_sorted_tuples, values
from tests.markets import write_market

JOBS = catalog.jobs()
BASE_FETCH_TIME = datetime(2025, 12, 1)


def make_fetch_row(code, day_number, days_later=0, **measures):
    fetched_at = BASE_FETCH_TIME + timedelta(days_later)
    return dict(
        row_id=0,
        ts_code=code,
        index_symbol=code,
        trade_date=day(day_number),
        fetched_at=fetched_at,
        **measures,
    )


def make_market(folder, closes, targets=(), **overrides):
    """Write a test market from closing prices starting on day 1, with open = close and a daily amount of 100 million."""
    bars = [
        make_fetch_row(
            code,
            day_number,
            open=close,
            close=close,
            volume=1,
            amount=1e8,
            pe_ttm=20.0,
            pb=2.0,
        )
        for code, prices in closes.items()
        for day_number, close in enumerate(prices, 1)
        if close
    ]
    index_rows = [
        make_fetch_row("sh000300", day_number, close=50.0)
        for day_number in range(1, max(map(len, closes.values())) + 1)
    ]
    target_rows = [
        {
            **make_fetch_row(code, day_number),
            "portfolio_id": portfolio_id,
            "weight": weight,
        }
        for portfolio_id, code, day_number, weight in targets
    ]
    default_tables = dict(
        stock_daily=bars,
        valuation=bars,
        index_daily=index_rows,
        portfolio_targets=target_rows,
    )
    return write_market(folder, **default_tables | overrides)


def collect_job_rows(spark, job_name, market, *columns, **parameters):
    result_df = JOBS[job_name](spark, market, **parameters)
    return collect_sorted_tuples(result_df, *(columns or result_df.columns))


def make_landing_files(*file_specs):
    """Build provider file rows from (feed, code, days after BASE_FETCH_TIME, *lines) tuples."""
    return [
        dict(
            file_id=file_id,
            feed=feed,
            file_name=code,
            fetched_at=BASE_FETCH_TIME + timedelta(days_later),
            body="\n".join(lines),
        )
        for file_id, (feed, code, days_later, *lines) in enumerate(file_specs)
    ]


def make_nav_curve(spark, first_day, navs, benchmark_closes):
    rows = [
        (1, day(first_day + n), float(nav), float(close))
        for n, (nav, close) in enumerate(zip(navs, benchmark_closes))
    ]
    return spark.createDataFrame(
        rows, "portfolio_id long, trade_date date, nav double, benchmark_close double"
    )


def test_value_at_risk_increases_with_losses_and_covers_every_basket(spark, tmp_path):
    drop_rates = {"crash1": 0.24, "crash2": 0.30}
    closes = {
        code: [100 * (1 - drop_rate) ** (n // 15) for n in range(60)]
        for code, drop_rate in drop_rates.items()
    }
    targets = [(1, "crash1", 60, 1.0), (2, "crash2", 60, 1.0), (2, "absent", 60, 0.5)]
    market = make_market(
        tmp_path, closes, [*targets, (3, "crash2", 5, 0.4), (4, "absent", 60, 1.0)]
    )
    actual = collect_job_rows(spark, "basket_value_at_risk", market)
    expected = [
        (59, 1, 0.24, 0.24),
        (59, 1, 0.30, 0.30),
        (4, 0.4, None, None),
        (0, 0, None, None),
    ]
    assert [row[2:] for row in actual] == list(map(pytest.approx, expected))


def test_net_order_flow_uses_traded_amount_of_bars_dropped_by_cleaning(spark, tmp_path):
    ratios = [make_fetch_row("traded", 1, pe_ttm=20.0, pb=2.0)]
    targets = [(1, "traded", 1, 0.5), (2, "traded", 1, -0.2)]
    market = make_market(tmp_path, {"traded": [10, 10]}, targets, valuation=ratios)
    assert [row[2:] for row in collect_job_rows(spark, "net_order_flow", market)] == [
        pytest.approx((2, 5e6, 2e6, 3e6, 0.03))
    ]


def test_price_adjustments_are_detected_and_classified(spark, tmp_path):
    bars = [
        make_fetch_row(
            code, day_number, days_later, close=price, high=price, volume=1, amount=1.0
        )
        for code, day_numbers in (("mature", (1, 2, 3)), ("recent", (3,)))
        for day_number in day_numbers
        for days_later, price in enumerate((10.0, 9.0))
    ]
    market = write_market(tmp_path, stock_daily=bars)
    actual = collect_job_rows(
        spark, "price_adjustments", market, "bars", "price_factor", "kind"
    )
    assert actual == [(1, 0.9, "uncertain"), (3, 0.9, "adjustment")]


def test_position_exits_coverage_gaps_and_evaluation_calendar(spark, tmp_path):
    targets = [(1, "steady", 1, 0.5), (1, "steady", 2, 0.4), (1, "paused", 4, 1.0)]
    market = make_market(
        tmp_path, {"steady": [1] * 5, "paused": [None, 1, None, None, 1]}, targets
    )
    assert collect_job_rows(spark, "position_exits", market) == [
        (1, day(4), "steady", day(2), 0.4, day(1))
    ]
    assert [row[:4] for row in collect_job_rows(spark, "coverage_gaps", market)] == [
        ("paused", day(3), day(4), 2)
    ]
    calendar = collect_job_rows(
        spark, "evaluation_calendar", market, "trade_date", "signal_date"
    )
    assert calendar == [
        (day(2), None),
        (day(3), day(2)),
        (day(4), None),
        (day(5), day(4)),
    ]


def test_volatility_scope_determines_selection_between_otherwise_equal_stocks(
    spark, tmp_path
):
    """On day 11, the volatile stock's day 6 drop is outside its own ten-row table window but inside the other stock's."""
    closes = {"A-calm": [10] * 12 + [11], "B-jump": [10] * 4 + [20] + [10] * 7 + [15]}
    market = make_market(tmp_path, closes)
    job_specs = [
        (
            "evaluate_table_order_strategy",
            ["trade_date", "nav", "per_stock_nav"],
            {"top_n": 1},
        ),
        (
            "performance_summary",
            ["return_text"],
            {"top_n": 1, "volatility_scope": "table"},
        ),
        ("volatility_scope_holdings", [], {"top_n": 1}),
        ("rebalance_candidates", ["ts_code", "composite_score"], {}),
        ("held_stock_bars", ["ts_code", "close"], {"top_n": 1}),
        ("date_grid", ["date_text", "candidates"], {"step_days": 2}),
        ("stage_counts", ["step", "row_count"], {}),
    ]
    navs, summary, scope_holdings, scores, held_bars, grid, counts = run_concurrently(
        spark,
        *(
            lambda spec=spec: collect_job_rows(
                spark, spec[0], market, *spec[1], **spec[2]
            )
            for spec in job_specs
        ),
    )
    assert [row[1:] for row in navs] == [(1e7, 1e7)] * 12 + [
        pytest.approx((1.5e7, 1.1e7))
    ]
    assert summary == [("50.00%",)]
    assert scope_holdings == [
        (day(11), "A-calm", "stock_only"),
        (day(11), "B-jump", "table_only"),
    ]
    assert dict(scores) == pytest.approx(
        {"A-calm": math.sqrt(0.5), "B-jump": -math.sqrt(0.5)}
    )
    assert held_bars == [("A-calm", close) for close in closes["A-calm"]]
    assert grid == [("2025-06-11", 2), ("2025-06-13", 2)]
    assert dict(counts) == dict(
        fetched=26, current=26, paired=26, clean=26, factors=6, holdings=2
    )


def test_files_to_performance_computes_total_and_excess_return(spark, tmp_path):
    daily_closes = list(enumerate([10] * 12 + [15], 1))
    file_contents = {
        ("bars", "1.csv"): [
            "日期,股票代码,开盘,收盘,成交量",
            *(f"{day(n)},1,{close},{close},1" for n, close in daily_closes),
        ],
        ("valuation", "1.csv"): [
            "trade_date,pe_ttm,pb",
            *(f"{day(n)},20,2" for n, _ in daily_closes),
        ],
        ("index", "sh000300.csv"): ["date,close", f"{day(1)},100", f"{day(13)},104"],
    }
    files = [
        dict(
            file_id=file_id,
            feed=feed,
            file_name=name,
            fetched_at=BASE_FETCH_TIME,
            body="\n".join(lines),
        )
        for file_id, ((feed, name), lines) in enumerate(file_contents.items())
    ]
    constituents = [
        dict(index_code="000300", snapshot_date=day(1), list_pos=1, code="1")
    ]
    market = write_market(
        tmp_path, provider_files=files, index_constituents=constituents
    )
    assert collect_job_rows(
        spark, "files_to_performance", market, "return_text", "excess_text"
    ) == [("10.00%", "6.00%")]


def test_standalone_stage_keeps_last_row_for_duplicate_keys(spark, tmp_path):
    prices = [(2, 99), *enumerate([10, 10, 11, 12, 13], 1), (3, 11)]
    tables = {
        "portfolio_holding": [
            f"000001,{day(1)},0.9",
            f"1,{day(1)},0.5",
            f"1,{day(1)},0.5",
        ],
        "clean_data": [
            f"1,{day(day_number)},{price},{price}" + "," * 11
            for day_number, price in prices
        ],
        "benchmark": [f"{day(day_number)},,,,50," for day_number in range(1, 6)],
    }
    for name, lines in tables.items():
        header = ",".join(
            map(STAGE_TABLES[name].header, STAGE_TABLES[name].schema.names)
        )
        (tmp_path / f"{name}.csv").write_text("\n".join([header, *lines]))
    output = OutputFolder(spark, str(tmp_path))
    stages.evaluate(output)
    assert values(output.read("value_curve"), "nav", "trade_date") == pytest.approx(
        [1e7, 1e7, 1.05e7, 1.1e7, 1.15e7]
    )


def test_roll_forward_applies_restated_ratios_and_adds_new_day_without_warm_up(
    spark, tmp_path
):
    files = make_landing_files(
        (
            "valuation",
            "second",
            1,
            "trade_date,pe_ttm,pb",
            f"{day(12)},10,2",
            f"{day(13)},20,2",
        ),
        ("valuation", "second", -1, "trade_date,pe_ttm,pb", f"{day(11)},10,2"),
        ("bars", "second", 1, "日期,股票代码,收盘,成交量", f"{day(13)},second,10,1"),
        ("bars", "favour", 1, "<html>busy</html>"),
    )
    market = make_market(
        tmp_path, {"favour": [10.0] * 12, "second": [10.0] * 12}, provider_files=files
    )
    assert collect_job_rows(
        spark, "roll_strategy_forward", market, top_n=1, step_days=1
    ) == [
        (day(11), "favour", "kept", 0, 1),
        (day(12), "favour", "removed", None, None),
        (day(12), "second", "added", pytest.approx(math.sqrt(0.5)), 1),
        (day(13), "second", "added", 0, 1),
    ]


def test_extra_columns_are_preserved_verbatim_from_latest_records(spark, tmp_path):
    files = make_landing_files(
        (
            "bars",
            "1",
            0,
            "日期,股票代码,收盘,成交量,old,note",
            f"{day(2)},1,9,5,lost,lost",
        ),
        (
            "bars",
            "1",
            1,
            "日期,股票代码,收盘,成交量,ts_code,note,blank,note",
            f"{day(2)},1,10,5,1, 007,,second",
        ),
        (
            "valuation",
            "1",
            0,
            "trade_date,pe,pe_ttm,pb,note",
            f"{day(2)},1e1,20,2,ratio",
        ),
    )
    constituents = [
        dict(index_code="000300", snapshot_date=day(1), list_pos=1, code="1")
    ]
    market = write_market(
        tmp_path, provider_files=files, index_constituents=constituents
    )
    (row,) = JOBS["carry_extra_columns"](spark, market).collect()
    assert (row.close, row.bar_extras, row.ratio_extras) == (
        10,
        {"note": " 007"},
        {"pe": "1e1", "note": "ratio"},
    )


def test_risk_decomposition_matches_numpy_reference(spark, tmp_path):
    log_returns = np.random.default_rng(0).normal(0, 0.02, (41, 8))
    closes = pd.DataFrame(
        10 * np.exp(log_returns.cumsum(axis=0)),
        range(1, 42),
        [f"stock{n}" for n in range(8)],
    )
    pe_ratios = pd.Series(range(10, 18), closes.columns, float)
    returns = closes.pct_change()
    factors = (
        0 * closes + 1 / pe_ratios,
        np.log(closes / closes.shift(10)),
        -returns.rolling(10).std(),
    )
    z_scores = [
        factor.sub(factor.mean(axis=1), axis=0).div(factor.std(axis=1), axis=0)
        for factor in factors
    ]
    design_matrices = {
        n: np.column_stack([np.ones(8), *(scores.loc[n] for scores in z_scores)])
        for n in range(11, 42)
    }
    factor_returns = {
        n: np.linalg.lstsq(design_matrices[n - 1], returns.loc[n])[0]
        for n in range(12, 42)
    }
    weights = np.array([0.5, -0.2, 0.3, 0, 0, 0, 0, 0])
    factor_variance = np.var(
        [weights @ design_matrices[41] @ coefs for coefs in factor_returns.values()],
        ddof=1,
    )
    specific_variance = weights**2 @ np.mean(
        [
            (returns.loc[n] - design_matrices[n - 1] @ coefs) ** 2
            for n, coefs in factor_returns.items()
        ],
        axis=0,
    )

    ratios = [
        make_fetch_row(code, n, pe_ttm=pe, pb=2.0)
        for code, pe in pe_ratios.items()
        for n in closes.index
    ]
    targets = [
        (1, code, 41, weight)
        for code, weight in [*zip(closes, weights[:3]), ("absent", -0.1)]
    ]
    market = make_market(tmp_path, closes.to_dict("list"), targets, valuation=ratios)
    (actual,) = collect_job_rows(spark, "basket_risk_decomposition", market)
    assert actual[2:] == pytest.approx(
        (
            30,
            factor_variance,
            specific_variance,
            0.1,
            math.sqrt(252 * (factor_variance + specific_variance)),
        )
    )


def test_attribution_separates_allocation_and_selection_effects(spark, tmp_path):
    """Steel and banks each make up half the market and return 10% and -10%, so the market return is zero."""
    closes = {
        "steel1": [10, 10, 12],
        "steel2": [10, 10, 10],
        "banker": [20, 20, 18],
        "nobody": [10, 10, 15],
    }
    bars = [
        make_fetch_row(code, n, close=c, volume=1, turnover=1)
        for code in closes
        for n, c in enumerate(closes[code], 1)
    ]
    profiles = [
        dict(ts_code=code, industry=name)
        for code, name in zip(closes, ["steel", "steel", "banks"])
    ]
    targets = [(1, "steel1", 1, 0.8), (1, "nobody", 1, 0.1)]
    market = make_market(
        tmp_path, closes, targets, stock_daily=bars, stock_profile=profiles
    )
    expected = [
        (1, None, 0.1, 0, 0.05),
        (1, "banks", -0.5, 0.05, 0),
        (1, "steel", 0.3, 0.03, 0.08),
    ]
    assert collect_job_rows(spark, "allocation_selection_effects", market) == list(
        map(pytest.approx, expected)
    )


def test_best_in_sample_portfolio_ranked_last_out_of_sample_is_overfit(spark):
    histories = {
        1: (0.03, -0.01),
        2: (0.01, 0.02),
        3: (0.0, 0.02 + 1e-13),
        4: (0.5, None),
    }
    rows = [
        (portfolio_id, day(n), excess)
        for portfolio_id, history in histories.items()
        for n, excess in enumerate(history)
    ]
    returns_df = spark.createDataFrame(
        rows, "portfolio_id long, trade_date date, excess_return double"
    )
    actual = sorted(
        overfitting.cross_validate(returns_df, blocks=2, min_returns=1).collect()
    )
    assert actual == [(1, 3, 1, 0.03, -0.01, 3, True), (2, 3, 2, 0.02, 0.01, 2, False)]


def test_join_fan_out_counts_joined_rows_and_unmatched_dates(spark, tmp_path):
    bars, ratios = (
        [make_fetch_row("1", n) for n in days]
        for days in ([1, 2, 2, 3, 3, 3, 4], [2, 2, 2, 3, 3, 4, 5, 6])
    )
    market = write_market(
        tmp_path, stock_daily=[*bars, make_fetch_row("2", 1)], valuation=ratios
    )
    expected = [("000001", 3, 1, 2, 13, 6, day(2)), ("000002", 0, 1, 0, 0, 0, None)]
    assert collect_job_rows(spark, "join_fan_out", market) == expected


def test_drawdowns_monthly_returns_and_risk_metrics(spark):
    drawdown_nav_df = make_nav_curve(spark, 1, [100, 90, 80, 100, 98, 120, 90], [1] * 7)
    episodes = collect_sorted_tuples(
        performance.find_drawdown_episodes(drawdown_nav_df),
        "peak_date",
        "trough_date",
        "recovery_date",
        "depth",
    )
    assert episodes == [
        (day(1), day(3), day(4), pytest.approx(0.2)),
        (day(6), day(7), None, 0.25),
    ]

    # Daily returns are 20%, -10% and 20% for the portfolio, and 10%, -5% and 10% for the benchmark.
    leveraged_nav_df = make_nav_curve(
        spark, 29, [100, 120, 108, 129.6], [100, 110, 104.5, 114.95]
    )
    monthly_returns = collect_sorted_tuples(
        performance.compute_monthly_returns(leveraged_nav_df),
        "month_start",
        "excess_return_pct",
    )
    assert dict(monthly_returns) == pytest.approx(
        {date(2025, 6, 1): 20 - 10, date(2025, 7, 1): 8 - 4.5}
    )
    risk_metrics = collect_sorted_tuples(
        performance.compute_risk_metrics(leveraged_nav_df),
        "volatility",
        "sharpe",
        "beta",
        "max_drawdown",
    )
    assert risk_metrics == [
        pytest.approx((math.sqrt(252 * 0.03), math.sqrt(252 / 3), 2, 0.1))
    ]


def test_rank_correlation_with_one_swapped_pair(spark):
    rows = [
        (str(rank), day(1), rank**3.0, forward_return)
        for rank, forward_return in enumerate([-0.5, 0.2, 0.1, 9.0])
    ]
    df = spark.createDataFrame(
        rows, "ts_code string, trade_date date, value double, forward_1 double"
    )
    assert values(diagnostics.rank_ic(df, ["value"], [1]), "rank_ic") == pytest.approx(
        [1 - 6 * 2 / (4 * 15)]
    )
