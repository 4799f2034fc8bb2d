"""Performance reports on NAV curves and trades.

``curves`` has a ``nav`` and a ``benchmark_close`` per ``portfolio_id`` and ``trade_date``. Reports
keyed by portfolio reuse the output partitioning of the evaluation step.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from factorloom.functions.numbers import double, percent_change
from factorloom.functions.text import money_text, percent_text
from factorloom.operators.ordering import with_ranks
from factorloom.schemas import PANEL_KEY

TRADING_DAYS_PER_YEAR = 252

_OVER_PORTFOLIO = "OVER (PARTITION BY portfolio_id ORDER BY trade_date)"
# A standard deviation below this is floating-point noise.
_EPSILON = 1e-12


def summarize(curves: DataFrame) -> DataFrame:
    """Compute each portfolio's initial, final and mean NAV, and its total, benchmark and excess return in percent.

    The returns are null unless both curves start above zero.
    """
    curve_stats = curves.groupBy("portfolio_id").agg(
        expr("min(trade_date) AS start_date"),
        expr("max(trade_date) AS end_date"),
        expr("min_by(nav, trade_date) AS initial_value"),
        expr("max_by(nav, trade_date) AS final_value"),
        expr("avg(nav) AS mean_value"),
        expr("min_by(benchmark_close, trade_date) AS first_close"),
        expr("max_by(benchmark_close, trade_date) AS last_close"),
    )
    returns = {
        "return_pct": percent_change(
            "final_value", "IF(first_close > 0, initial_value, NULL)"
        ),
        "benchmark_return_pct": percent_change(
            "last_close", "IF(initial_value > 0, first_close, NULL)"
        ),
    }
    summary = curve_stats.withColumns(returns).drop("first_close", "last_close")
    return summary.selectExpr(
        "*", "return_pct - benchmark_return_pct AS excess_return_pct"
    )


def with_display_text(summary: DataFrame) -> DataFrame:
    """Add human-readable text columns for the metrics from ``summarize``."""
    return summary.withColumns(
        {
            "initial_text": money_text("initial_value"),
            "final_text": money_text("final_value"),
            "return_text": percent_text("return_pct"),
            "benchmark_text": percent_text("benchmark_return_pct"),
            "excess_text": percent_text("excess_return_pct"),
        }
    )


def build_leaderboard(curves: DataFrame, trades: DataFrame) -> DataFrame:
    """Return portfolio summaries with turnover and a rank (``place``) by excess return rounded to four decimals."""
    traded_values = trades.groupBy("portfolio_id").agg(
        expr("sum(abs(trade_value)) AS traded_value")
    )
    summary = (
        summarize(curves)
        .join(traded_values, "portfolio_id", "left")
        .fillna(0, ["traded_value"])
    )
    metrics = summary.selectExpr(
        "* EXCEPT (initial_value, mean_value)",
        "IF(mean_value > 0, traded_value / (2 * mean_value), NULL) AS turnover",
        "coalesce(0 - round(excess_return_pct, 4), double('Infinity')) AS shortfall",
    )
    ranked = with_ranks(metrics, [], "shortfall", ["portfolio_id"])
    return ranked.selectExpr(
        "* EXCEPT (shortfall, rank_from, rank_to)",
        "IF(excess_return_pct IS NULL, NULL, rank_from) AS place",
    )


def with_daily_returns(curves: DataFrame) -> DataFrame:
    """Add ``nav_return``, ``benchmark_return`` and ``excess_return``, null unless both previous values are positive."""
    lagged = curves.selectExpr(
        "*",
        f"lag(nav) {_OVER_PORTFOLIO} AS _nav",
        f"lag(benchmark_close) {_OVER_PORTFOLIO} AS _close",
    )
    returns = lagged.selectExpr(
        *curves.columns,
        "IF(_nav > 0 AND _close > 0, nav / _nav - 1, NULL) AS nav_return",
        "IF(_nav > 0 AND _close > 0, benchmark_close / _close - 1, NULL) AS benchmark_return",
    )
    return returns.selectExpr("*", "nav_return - benchmark_return AS excess_return")


def compute_risk_metrics(curves: DataFrame) -> DataFrame:
    """Compute annualized volatility, Sharpe ratio, tracking error and information ratio, plus beta and max drawdown."""
    daily_returns = with_daily_returns(curves).selectExpr(
        "*", f"max(nav) {_OVER_PORTFOLIO} AS peak"
    )
    stddev_exprs = (
        expr(
            f"IF(stddev_samp({name}_return) < {double(_EPSILON)}, 0, stddev_samp({name}_return)) AS {name}_sd"
        )
        for name in ("nav", "benchmark", "excess")
    )
    moments = daily_returns.groupBy("portfolio_id").agg(
        expr("count(nav_return) AS days"),
        expr("avg(nav_return) AS nav_mean"),
        expr("avg(excess_return) AS excess_mean"),
        expr("covar_samp(nav_return, benchmark_return) AS covariance"),
        expr("max(1 - try_divide(nav, peak)) AS max_drawdown"),
        *stddev_exprs,
    )
    annualization_factor = f"sqrt({TRADING_DAYS_PER_YEAR})"
    return moments.selectExpr(
        "portfolio_id",
        "days",
        f"{annualization_factor} * nav_sd AS volatility",
        f"{annualization_factor} * try_divide(nav_mean, nav_sd) AS sharpe",
        f"{annualization_factor} * excess_sd AS tracking_error",
        f"{annualization_factor} * try_divide(excess_mean, excess_sd) AS information_ratio",
        "try_divide(covariance, benchmark_sd * benchmark_sd) AS beta",
        "max_drawdown",
    )


def compute_monthly_returns(curves: DataFrame) -> DataFrame:
    """Compute calendar-month returns in percent from the previous month's last row, or the first row if none exists."""
    values_struct = "struct(nav, benchmark_close)"
    monthly = curves.groupBy(
        "portfolio_id", expr("trunc(trade_date, 'month') AS month_start")
    ).agg(
        expr("count(*) AS days"),
        expr(f"min_by({values_struct}, trade_date) AS opening"),
        expr(f"max_by({values_struct}, trade_date) AS closing"),
    )
    base_expr = "coalesce(lag(closing) OVER (PARTITION BY portfolio_id ORDER BY month_start), opening) AS base"
    returns = monthly.selectExpr("*", base_expr).select(
        "portfolio_id",
        "month_start",
        "days",
        expr("closing.nav AS end_value"),
        percent_change("closing.nav", "base.nav").alias("return_pct"),
        percent_change("closing.benchmark_close", "base.benchmark_close").alias(
            "benchmark_return_pct"
        ),
    )
    return returns.selectExpr(
        "*", "return_pct - benchmark_return_pct AS excess_return_pct"
    )


def find_drawdown_episodes(curves: DataFrame, min_depth: float = 0.05) -> DataFrame:
    """Return drawdown episodes with a depth of at least ``min_depth``, using NAV rounded to cents."""
    daily = curves.selectExpr(
        "portfolio_id", "trade_date", "round(nav, 2) AS nav"
    ).selectExpr(
        "*",
        f"max(nav) {_OVER_PORTFOLIO} AS peak",
        f"lead(trade_date) {_OVER_PORTFOLIO} AS next_date",
    )
    with_peak_date = daily.selectExpr(
        "*", f"max(IF(nav = peak, trade_date, NULL)) {_OVER_PORTFOLIO} AS peak_date"
    )
    episodes = (
        with_peak_date.filter("nav < peak")
        .groupBy("portfolio_id", "peak_date")
        .agg(
            expr("min(struct(nav, trade_date)).trade_date AS trough_date"),
            expr("max_by(next_date, trade_date) AS recovery_date"),
            expr("1 - try_divide(min(nav), max(peak)) AS depth"),
            expr("count(*) AS days_under"),
        )
    )
    return episodes.filter(f"depth >= {double(min_depth)}")


def compute_order_flow(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute net order flow across portfolios per stock and date, and its share of that day's traded ``amount``."""
    orders = trades.groupBy("ts_code", expr("execution_date AS trade_date")).agg(
        expr("count(*) AS portfolios"),
        expr("sum(greatest(trade_value, 0)) AS bought"),
        expr("sum(greatest(0 - trade_value, 0)) AS sold"),
    )
    amounts = bars.filter("amount > 0").select(*PANEL_KEY, "amount")
    return orders.join(amounts, list(PANEL_KEY), "left").selectExpr(
        *orders.columns,
        "bought - sold AS net_value",
        "abs(bought - sold) / amount AS participation",
    )
