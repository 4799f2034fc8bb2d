"""Tests for cleaning, factors, scoring and selection, covering hand-computed cases and general invariants."""

import math
from datetime import date

import pandas as pd
import pytest

from factorloom.operators import (
    calendars,
    cleaning,
    factors,
    scoring,
    selection,
    series,
)
from factorloom.plans.market import Market
from factorloom.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.frames import make_clean_rows, day, collect_sorted_tuples, values
from tests.markets import get_weekdays

FACTOR_SCHEMA = (
    "trade_date date, ts_code string, value double, momentum double, low_vol double"
)


def make_single_date_rows(spark, ratios, turnover=2.0):
    rows = [
        (f"S{n}", day(1), 10.0, 1000, turnover, pe, pb)
        for n, (pe, pb) in enumerate(ratios)
    ]
    schema = "ts_code string, trade_date date, close double, volume long, turnover double, pe_ttm double, pb double"
    return spark.createDataFrame(rows, schema)


def make_ranked_factor_rows(spark, *rankings):
    """Build factor rows for dates three days apart. Each ranking lists one date's single-letter codes, best first."""
    rows = [
        (day(3 * n), code, -float(rank), 0.0, 0.0)
        for n, codes in enumerate(rankings)
        for rank, code in enumerate(codes)
    ]
    return spark.createDataFrame(rows, FACTOR_SCHEMA)


@pytest.fixture(scope="module")
def clean(spark, awkward_market):
    return materialize(Market(spark, awkward_market).clean())


@pytest.mark.parametrize(
    ("ratios", "kept"),
    [
        pytest.param(
            [(pe, 1.0) for pe in (-5.0, 10.0, 20.0, 500.0, None)],
            [10, 15, 20],
            id="outliers count in median",
        ),
        pytest.param(
            [(pe, 1.0) for pe in (10.0, 200.0, 300.0, None)],
            [10],
            id="filled value is rejected",
        ),
        pytest.param([(10.0, None), (20.0, None)], [], id="date without any pb"),
        pytest.param(
            [(0.0, 1.0), (100.0, 1.0), (10.0, 0.0), (10.0, 20.0)],
            [],
            id="bounds are exclusive",
        ),
    ],
)
def test_cleaning(spark, ratios, kept):
    assert (
        values(cleaning.clean(make_single_date_rows(spark, ratios)), "pe_ttm") == kept
    )


@pytest.mark.parametrize(
    ("turnover", "market_cap"), [(2.0, 500_000.0), (0.0, None), (None, None)]
)
def test_market_cap(spark, turnover, market_cap):
    assert values(
        cleaning.with_market_cap(make_single_date_rows(spark, [(1.0, 1.0)], turnover)),
        "market_cap",
    ) == [market_cap]


def test_value_factor_is_null_for_non_positive_pe(spark):
    df = make_single_date_rows(
        spark, [(20.0, 1.0), (0.0, 1.0), (-4.0, 1.0)]
    ).withColumn("value", factors.value())
    assert values(df, "value", "ts_code") == [0.05, None, None]


def test_lags_are_row_based_and_span_date_gaps(spark):
    factors_df = factors.factor_table(
        make_clean_rows(
            spark, step=5, A=[2**n for n in range(11)], B=[1, 2] * 5 + [1], C=[1] * 10
        )
    )
    assert collect_sorted_tuples(factors_df, "ts_code", "momentum", "low_vol") == [
        ("A", pytest.approx(6.931472), 0.0),
        ("B", 0.0, pytest.approx(-0.790569)),
    ]


@pytest.mark.parametrize(("scope", "low_vol"), [("stock", 0.0), ("table", -0.527046)])
def test_volatility_scope(spark, scope, low_vol):
    factors_df = factors.factor_table(
        make_clean_rows(spark, A=[2**n for n in range(11)], B=[7] * 11),
        volatility_scope=scope,
    )
    assert values(factors_df, "low_vol") == pytest.approx([low_vol] * 2)


def test_zero_close_invalidates_only_windows_that_divide_by_it(spark):
    factors_df = factors.factor_table(
        make_clean_rows(spark, A=[5] * 11 + [0] + [5] * 12)
    )
    assert values(factors_df, "trade_date") == [day(11), day(23), day(24)]


def test_rebalance_dates_without_data_are_skipped_not_shifted(spark):
    rows = [
        (trade_date, "A", 1.0, 1.0, 1.0)
        for trade_date in get_weekdays(date(2025, 6, 17), date(2025, 6, 30))
    ]
    calendar_df = calendars.build_rebalance_calendar(
        spark.createDataFrame(rows, FACTOR_SCHEMA)
    )
    assert collect_sorted_tuples(calendar_df, "period", "trade_date") == [
        (1, day(17)),
        (2, day(20)),
        (3, day(23)),
        (4, day(26)),
    ]


def test_z_scores_for_distinct_constant_and_single_values(spark):
    samples = [(1.0, 2.0, 3.0), (0.1, 0.1, 0.1, None), (5.0,)]
    rows = [
        (day(n), f"S{i}", x)
        for n, sample in enumerate(samples)
        for i, x in enumerate(sample)
    ]
    scored_df = scoring.standardize(
        spark.createDataFrame(rows, "trade_date date, ts_code string, x double"), ["x"]
    )
    assert values(scored_df, "standardized_x", "trade_date", "ts_code") == [
        -1,
        0,
        1,
        0,
        0,
        0,
        None,
        None,
    ]


def test_ties_break_by_lowest_code_and_single_stock_is_selected(spark):
    rows = [(day(1), code, 1.0, 1.0, 1.0) for code in "FEDCBA"] + [
        (day(4), "Z", 1.0, 1.0, 1.0)
    ]
    factors_df = spark.createDataFrame(rows, FACTOR_SCHEMA)
    assert collect_sorted_tuples(
        selection.build_portfolio(factors_df), "ts_code", "weight"
    ) == [(code, 0.2) for code in "ABCDEZ"]
    assert values(
        selection.build_weighted_portfolio(factors_df, {"value": 1.0}), "ts_code"
    ) == list("ABCDE")


def test_basket_size_and_rebalance_interval_are_configurable(spark):
    holdings_df = selection.build_portfolio(
        make_ranked_factor_rows(spark, "ABC", "CBA", "BCA"), top_n=2, step_days=6
    )
    assert collect_sorted_tuples(holdings_df, "trade_date", "ts_code") == [
        (day(0), "A"),
        (day(0), "B"),
        (day(6), "B"),
        (day(6), "C"),
    ]
    assert set(values(holdings_df, "weight")) == {0.5}


def test_custom_calendar_overrides_default_rebalance_dates(spark):
    dates_df = spark.createDataFrame(
        [(day(3),), (day(3),), (day(4),)], "trade_date date"
    )
    holdings_df = selection.build_portfolio(
        make_ranked_factor_rows(spark, "ABC", "CBA"), top_n=1, dates=dates_df
    )
    assert collect_sorted_tuples(holdings_df, "trade_date", "ts_code") == [
        (day(3), "C")
    ]


def test_buffered_portfolio_holds_stock_until_rank_exceeds_keep_rank(spark):
    holdings_df = selection.build_buffered_portfolio(
        make_ranked_factor_rows(spark, "ABC", "BAC", "BCA", "AC"), top_n=1, keep_rank=2
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            holdings_df, "trade_date", "ts_code", "score_rank", "held_since"
        )
    ] == [
        ("A", 1, day(0)),
        ("A", 2, day(0)),
        ("B", 1, day(6)),
        ("A", 1, day(9)),
    ]


@pytest.mark.parametrize("parameters", [{"top_n": 0}, {"step_days": 0}])
def test_rejects_non_positive_parameters(spark, parameters):
    with pytest.raises(ValueError, match="must be positive"):
        selection.build_portfolio(make_ranked_factor_rows(spark, "A"), **parameters)


def test_holdings_have_no_lookahead_bias(clean):
    is_before_cutoff = "trade_date < DATE '2025-02-01'"
    expected_df = selection.build_portfolio(factors.factor_table(clean)).where(
        is_before_cutoff
    )
    assert_same_rows(
        selection.build_portfolio(factors.factor_table(clean.where(is_before_cutoff))),
        expected_df,
    )


def test_factors_are_invariant_to_row_order_and_price_scale(clean):
    rescaled_df = clean.withColumn("close", clean.close * 1000).repartition(7)
    assert_same_rows(factors.factor_table(rescaled_df), factors.factor_table(clean))


@pytest.mark.parametrize("decay", [0.94, 0.01])
def test_ewma_volatility_matches_recursive_definition_over_long_histories(spark, decay):
    prices = pd.Series([20 + math.sin(n * n) for n in range(900)])
    variances = (
        (prices.pct_change().dropna() ** 2).ewm(alpha=1 - decay, adjust=False).mean()
    )
    ewma_df = series.compute_ewma_volatility(make_clean_rows(spark, A=prices), decay)
    assert values(ewma_df, "ewma_vol", "trade_date") == pytest.approx(
        list(variances**0.5), rel=1e-10
    )
