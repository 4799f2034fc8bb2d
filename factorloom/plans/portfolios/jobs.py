"""Jobs that process all portfolios in ``portfolio_targets`` at once. Each portfolio is evaluated independently."""

import logging

from pyspark.sql import DataFrame, SparkSession

from factorloom.concurrency import run_concurrently
from factorloom.defaults import CAPITAL, COMMISSION
from factorloom.models import (
    bootstrap,
    factor_risk,
    overfitting,
    risk_parity,
    scenarios,
)
from factorloom.operators import (
    attribution,
    baskets,
    commission,
    factors,
    overlap,
    performance,
    scoring,
    series,
)
from factorloom.operators.evaluation import Evaluation
from factorloom.plans.market import Market
from factorloom.sources.scratch import materialize

log = logging.getLogger(__name__)


def holdings_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each portfolio's targets into one stock-to-weight map per signal date.

    Keeps the last record per stock and treats missing weights as 0. ``invested`` is the sum of the weights.
    """
    return baskets.collect_basket_maps(Market(spark, data_dir).targets())


def position_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the positions that must be closed because a new basket drops them.

    A stock is dropped if it had a nonzero weight and is now absent or has weight 0. Prices are not used.
    """
    return baskets.position_exits(Market(spark, data_dir).targets())


def evaluation_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's earliest evaluation date and its counts of dropped targets and signals.

    Targets are dropped if their stock has no price. Signals are dropped if they are not in the portfolio's calendar
    or fall on its last date.
    """
    return Market(spark, data_dir).evaluation().windows()


def evaluation_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's calendar, with the last benchmark close and the basket executed on each date."""
    timeline = Market(spark, data_dir).evaluation().timeline
    return timeline.select(
        "portfolio_id", "trade_date", "benchmark_close", "signal_date"
    )


def execution_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each target's execution date and price, using the next open after its signal.

    If that date has no positive open, the last close is used and flagged as a ``stale_price``.
    """
    legs = Market(spark, data_dir).evaluation().legs()
    return legs.select(
        "portfolio_id",
        "signal_date",
        "ts_code",
        "execution_date",
        "weight",
        "execution_price",
        "stale_price",
    )


def compound_periods(
    spark: SparkSession, data_dir: str, *, capital: float = CAPITAL
) -> DataFrame:
    """Compound each portfolio's holding period returns, reinvesting its full value at every rebalance.

    Returns one row per executed basket. ``start_value`` times ``growth`` gives the next period's ``start_value``.
    """
    return Market(spark, data_dir).evaluation(capital).periods().drop("day")


def evaluate_target_portfolios(
    spark: SparkSession, data_dir: str, *, capital: float = CAPITAL
) -> DataFrame:
    """Compute each portfolio's daily net asset value (NAV) alongside the benchmark.

    Returns one row per portfolio and date in its own calendar. See ``evaluation.Evaluation`` for the rules.
    """
    return Market(spark, data_dir).evaluation(capital).curves()


def holdings_asof(
    spark: SparkSession, data_dir: str, *, capital: float = CAPITAL
) -> DataFrame:
    """Produce daily position statements with shares held, market value and drifted weight.

    Returns one row per portfolio, date and held stock, from the first execution onward.
    """
    return Market(spark, data_dir).evaluation(capital).statements()


def rebalance_trades(
    spark: SparkSession, data_dir: str, *, capital: float = CAPITAL
) -> DataFrame:
    """Produce the trade list for each rebalance: entries, resizes and exits with their notional values.

    ``trade_value`` is positive for a buy. A stock in both the old and new baskets is a 'resize' even if nothing
    trades.
    """
    return Market(spark, data_dir).evaluation(capital).trades()


def net_order_flow(
    spark: SparkSession, data_dir: str, *, capital: float = CAPITAL
) -> DataFrame:
    """Net all portfolios' trades per stock and date, and compare them with the market's traded amount.

    A high ``participation`` indicates that the combined orders could not have filled at the assumed price.
    It is populated whenever the latest bar has a positive amount, even if cleaning drops that bar.
    """
    market = Market(spark, data_dir)
    return performance.compute_order_flow(
        market.evaluation(capital).trades(), market.current_bars("amount")
    )


def nav_with_commission(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = COMMISSION,
    capital: float = CAPITAL
) -> DataFrame:
    """Compute each portfolio's NAV net of commission on all trades.

    Positions are sized before fees, which are then deducted from cash. ``gross_nav`` is the NAV without fees.
    """
    return commission.compute_net_values(
        Market(spark, data_dir).evaluation(capital), rate
    )


def portfolio_leaderboard(
    spark: SparkSession, data_dir: str, *, capital: float = CAPITAL
) -> DataFrame:
    """Rank all portfolios by excess return, with their total return and turnover.

    Ties share a ``place``. ``turnover`` is the traded value divided by twice the mean NAV.
    """
    evaluation = Market(spark, data_dir).evaluation(capital)
    return performance.build_leaderboard(evaluation.values(), evaluation.trades())


def portfolio_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each portfolio's risk: volatility, Sharpe ratio, beta, tracking error and maximum drawdown.

    Metrics use daily returns, a 252-day year for annualization and a zero risk-free rate. They are null
    when there are too few observations or the variance is zero.
    """
    return performance.compute_risk_metrics(
        Market(spark, data_dir).evaluation().values()
    )


def monthly_excess_returns(
    spark: SparkSession, data_dir: str, *, capital: float = CAPITAL
) -> DataFrame:
    """Compute each portfolio's return relative to the benchmark by calendar month.

    Each month is measured from the last NAV before it, so monthly returns compound to the total return.
    """
    return performance.compute_monthly_returns(
        Market(spark, data_dir).evaluation(capital).values()
    )


def drawdown_episodes(
    spark: SparkSession, data_dir: str, *, min_depth: float = 0.05
) -> DataFrame:
    """List each portfolio's drawdowns of at least ``min_depth``, with their peak, trough and recovery.

    ``recovery_date`` is null if the portfolio is still below the peak at the end.
    """
    return performance.find_drawdown_episodes(
        Market(spark, data_dir).evaluation().values(), min_depth
    )


def bootstrap_excess_interval(
    spark: SparkSession, data_dir: str, *, level: float = 0.95
) -> DataFrame:
    """Bootstrap a confidence interval for each portfolio's mean daily excess return to assess its significance.

    Days are resampled independently. Portfolios with fewer than 20 days are excluded.
    """
    return bootstrap.bootstrap_excess_intervals(
        Market(spark, data_dir).evaluation().values(), level
    )


def profit_attribution(
    spark: SparkSession, data_dir: str, *, capital: float = CAPITAL
) -> DataFrame:
    """Attribute each portfolio's profit to the stocks it held, labelled by industry.

    ``profit`` includes unrealized P&L on open positions, so it sums to the portfolio's total P&L.
    """
    market = Market(spark, data_dir)
    profits = (
        market.evaluation(capital)
        .profits()
        .join(market.table("stock_profile"), "ts_code", "left")
    )
    return profits.select(
        "portfolio_id", "ts_code", "industry", "entries", "final_value", "profit"
    )


def allocation_selection_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's Brinson allocation and selection effects against the value-weighted market.

    Returns one row per portfolio and industry that it held or that was in the market on any of its dates. Each day uses
    the holdings at the previous close. ``active_weight`` is the mean of portfolio weight minus market weight.
    """
    market = Market(spark, data_dir)
    clean_df = market.clean("open", "turnover", shared=True)
    profiles = market.table("stock_profile")
    overnight_moves, industry_returns = run_concurrently(
        spark,
        lambda: Evaluation.prepare(
            market.targets(), clean_df, market.benchmark()
        ).overnight_moves(),
        lambda: materialize(series.compute_industry_returns(clean_df, profiles)),
    )
    return attribution.compute_brinson_attribution(
        overnight_moves, industry_returns, profiles
    )


def backtest_overfitting(
    spark: SparkSession, data_dir: str, *, blocks: int = 16, min_returns: int = 20
) -> DataFrame:
    """For each split of the history into halves, select the best portfolio in sample and rank it out of sample.

    Portfolios are ranked by mean daily excess return over the benchmark. Logs the fraction of splits whose winner falls
    below the median; near or above 50%, choosing the best backtest is no better than chance.
    """
    returns = performance.with_daily_returns(
        Market(spark, data_dir).evaluation().curves()
    )
    splits = materialize(overfitting.cross_validate(returns, blocks, min_returns))
    num_overfit, num_splits = splits.selectExpr("count_if(overfit)", "count(*)").first()
    log.info(
        "%d of %d splits are overfit (%.1f%%)",
        num_overfit,
        num_splits,
        100 * num_overfit / max(num_splits, 1),
    )
    return splits


def portfolio_factor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basket's exposure to the value, momentum and low-volatility factors.

    Uses each stock's latest z-scores as of the basket date. Stocks without z-scores are not covered.
    """
    market = Market(spark, data_dir)
    return baskets.compute_factor_exposure(
        *run_concurrently(spark, lambda: materialize(market.targets()), market.scores)
    )


def basket_value_at_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    tail: float = 0.05,
    max_return: float | None = None
) -> DataFrame:
    """Estimate each basket's one-day value at risk from the trailing 90 days of returns as of the basket date.

    Outlier returns are included unless ``max_return`` is set to filter out bad prices. Returns one row per basket.
    Losses are null with fewer than 20 days of history, and ``covered_weight`` is the weight of stocks with any history.
    """
    market = Market(spark, data_dir)
    targets, clean_df = run_concurrently(
        spark, lambda: materialize(market.targets()), market.clean
    )
    return scenarios.value_at_risk(
        targets, factors.collect_return_series(clean_df, max_return), tail
    )


def basket_risk_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each basket's predicted risk into systematic risk from the three factors and idiosyncratic risk.

    The model is fitted per date, outliers included, and each basket uses the fits from the 90 days up to its date.
    With fewer than 20 fits, its variances and ``predicted_vol`` are null.
    """
    market = Market(spark, data_dir)
    targets, clean_df = run_concurrently(
        spark, lambda: materialize(market.targets()), market.clean
    )
    factors_df = factors.factor_table(
        factors.with_next_return(clean_df), keep=["next_return", "next_date"]
    )
    return factor_risk.decompose_risk(
        targets, materialize(scoring.composite_scores(materialize(factors_df)))
    )


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight each basket so that its stocks have equal risk contributions.

    Includes only long targets with at least 20 returns in the 90 days up to the basket date.
    """
    market = Market(spark, data_dir)
    targets, clean_df = run_concurrently(
        spark, lambda: materialize(market.targets()), market.clean
    )
    return risk_parity.compute_parity_weights(
        targets, factors.collect_return_series(clean_df)
    )


def portfolio_overlap(
    spark: SparkSession, data_dir: str, *, min_overlap: float = 0.5
) -> DataFrame:
    """Find all pairs of portfolios with similar holdings, to detect near-duplicate strategies.

    ``overlap`` is the Jaccard similarity of the sets of stocks that the two portfolios ever held long.
    """
    return overlap.find_similar_portfolios(
        Market(spark, data_dir).targets(), min_overlap
    )


def crowded_stocks(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequently picked stocks across portfolios for each month.

    A pick is a positive weight in one basket. Stocks with at least ``min_share`` of a month's picks are
    listed.
    """
    return baskets.find_crowded_stocks(Market(spark, data_dir).targets(), min_share)
