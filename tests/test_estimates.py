"""Test that sketch-based and bootstrap estimates stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from factorloom.operators import bars, scoring
from factorloom.plans.portfolios import jobs as portfolios
from factorloom.plans.quality import jobs as quality
from factorloom.plans.strategies import jobs as strategies
from tests.comparison import assert_same_rows, get_expected_rows


def assert_close_percentiles(pdf, column):
    for _, date_pdf in pdf.sort_values(column).groupby("trade_date"):
        assert (
            date_pdf.percentile - date_pdf[column].rank(method="max", pct=True)
        ).abs().max() <= 0.005
        assert date_pdf.percentile.is_monotonic_increasing
        assert date_pdf.groupby(column).percentile.nunique().max() == 1


def test_approx_score_percentiles_are_within_tolerance(spark, awkward_market):
    actual = strategies.approx_score_percentiles(spark, awkward_market).toPandas()
    assert len(actual) == len(get_expected_rows(awkward_market, "composite_scores"))
    assert_close_percentiles(actual, "composite_score")


def test_approx_percentiles_are_within_tolerance_when_group_exceeds_sketch_size(spark):
    df = spark.range(60_000).selectExpr(
        "DATE '2025-06-01' AS trade_date", "IF(id % 3 = 0, 1D, exp(3 * randn(1))) AS x"
    )
    assert_close_percentiles(
        scoring.with_approximate_percentile(df, "x").toPandas(), "x"
    )


def test_approx_coverage_counts_are_within_tolerance(spark, awkward_market):
    actual = (
        quality.approx_coverage_counts(spark, awkward_market)
        .toPandas()
        .set_index(["source", "period"])
    )
    for source, name in (
        ("stock_daily", "bar_fetches"),
        ("valuation", "ratio_fetches"),
    ):
        fetches_pdf = get_expected_rows(awkward_market, name)
        periods = [
            ("all", fetches_pdf),
            *fetches_pdf.groupby(
                pd.to_datetime(fetches_pdf.trade_date).dt.strftime("%Y-%m")
            ),
        ]
        assert len(actual.loc[source]) == len(periods)
        for period, period_pdf in periods:
            row_count, *estimates = actual.loc[source, period]
            assert row_count == len(period_pdf)
            exact_counts = [
                period_pdf.ts_code.nunique(),
                period_pdf.groupby(["ts_code", "trade_date"]).ngroups,
            ]
            assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_coverage_estimates_handle_high_cardinality_and_ignore_duplicates(spark):
    df = spark.range(150_000).selectExpr(
        "string(id DIV 3) AS ts_code", "DATE '2025-06-01' + int(id % 3) AS trade_date"
    )
    counts_df = bars.estimate_coverage(
        {"once": df, "twice": df.union(df).repartition(3)}
    )
    (estimates,) = {(row.stocks, row.stock_days) for row in counts_df.collect()}
    assert estimates == pytest.approx((50_000, 150_000), rel=0.05)


def test_bootstrap_intervals_are_accurate_and_deterministic(spark, awkward_market):
    intervals_df = portfolios.bootstrap_excess_interval(spark, awkward_market)
    actual = intervals_df.toPandas().set_index("portfolio_id")
    daily_returns = (
        get_expected_rows(awkward_market, "curve_steps")
        .dropna(subset="r")
        .groupby("portfolio_id")
    )
    assert len(actual) == (daily_returns.size() >= 20).sum() > 10
    for portfolio_id, row in actual.iterrows():
        excess = daily_returns.get_group(portfolio_id).eval("r - b").to_numpy()
        means = (
            np.random.default_rng(0).choice(excess, (20_000, len(excess))).mean(axis=1)
        )
        assert (row.days, row.mean_excess) == pytest.approx(
            (len(excess), excess.mean())
        )
        assert 0.01 < (means < row.lower_bound).mean() < 0.05
        assert 0.95 < (means < row.upper_bound).mean() < 0.99
    assert_same_rows(
        portfolios.bootstrap_excess_interval(spark, awkward_market), intervals_df
    )
