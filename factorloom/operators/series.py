"""Stock and industry time series: rolling beta, EWMA volatility and index levels."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, product

from factorloom.defaults import CURVE_BASE
from factorloom.functions.numbers import double
from factorloom.operators import rolling
from factorloom.operators.calendars import (
    build_benchmark_calendar,
    broadcast_join_by_date,
)
from factorloom.operators.factors import STOCK_WINDOW, with_returns
from factorloom.schemas import PANEL_KEY


def rolling_beta(
    clean_panel: DataFrame, benchmark: DataFrame, window: int = 60
) -> DataFrame:
    """Fit a rolling OLS regression of each stock's last ``window`` returns on same-period benchmark returns."""
    if window < 3:
        raise ValueError(f"window must be at least 3, not {window}")
    levels = build_benchmark_calendar(clean_panel, benchmark).filter(
        "benchmark_close > 0"
    )
    joined = broadcast_join_by_date(
        clean_panel, levels.selectExpr("trade_date", "benchmark_close AS level"), "left"
    )
    returns = with_returns(joined).selectExpr(
        *PANEL_KEY,
        "simple_return AS r",
        f"level / lag(level) OVER ({STOCK_WINDOW}) - 1 AS b",
    )
    moments = rolling.with_rolling_moments(
        returns.filter("r IS NOT NULL AND b IS NOT NULL"),
        ["r", "b"],
        [window],
        STOCK_WINDOW,
    )
    r_mean, b_mean = (rolling.mean(name, window) for name in "rb")
    ss_rr, ss_rb, ss_bb = (
        rolling.scatter(*pair, window) for pair in ("rr", "rb", "bb")
    )
    fits = moments.filter(f"{r_mean} IS NOT NULL").selectExpr(
        "*", f"try_divide({ss_rb}, {ss_bb}) AS beta"
    )
    return fits.selectExpr(
        *PANEL_KEY,
        "beta",
        f"{r_mean} - beta * {b_mean} AS alpha",
        f"sqrt(abs({ss_rr} - beta * {ss_rb}) / {window - 2}) AS residual_vol",
    )


def compute_ewma_volatility(clean_panel: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute EWMA volatility, where ``variance = decay * previous_variance + (1 - decay) * return ** 2``.

    The recursion is unrolled into a cumulative sum of terms scaled by ``decay ** -n``. To avoid overflow,
    the sum restarts in blocks, each seeded with the previous block's final variance. Blocks are sized so that
    the carried-over variance has decayed by a factor of about 1e-200 by the end of the block.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, not {decay}")
    decay_literal = double(decay)
    block_size = max(1, int(-200 / math.log10(decay)))
    returns = with_returns(clean_panel).filter("simple_return IS NOT NULL")
    numbered = returns.selectExpr(
        "*", f"bigint(row_number() OVER ({STOCK_WINDOW})) AS observations"
    ).selectExpr(
        *PANEL_KEY,
        "observations",
        f"(observations - 1) DIV {block_size} AS block",
        f"(observations - 1) % {block_size} + 1 AS step",
        f"IF(observations = 1, 1, 1 - {decay_literal}) * simple_return * simple_return AS term",
    )
    block_window = "OVER (PARTITION BY ts_code, block ORDER BY trade_date)"
    block_variances = numbered.selectExpr(
        "*",
        f"pow({decay_literal}, step) * sum(term / pow({decay_literal}, step)) {block_window} AS own",
    )
    carryover_expr = (
        f"lag(IF(step = {block_size}, own, NULL)) IGNORE NULLS OVER ({STOCK_WINDOW})"
    )
    return block_variances.selectExpr(
        *PANEL_KEY,
        f"sqrt(own + pow({decay_literal}, step) * coalesce({carryover_expr}, 0)) AS ewma_vol",
        "observations",
    )


def compute_industry_returns(clean_panel: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each industry's daily return weighted by lagged market cap, and its total lagged market cap."""
    lagged = clean_panel.selectExpr(
        *PANEL_KEY,
        "close",
        f"lag(close) OVER ({STOCK_WINDOW}) AS before",
        f"lag(market_cap) OVER ({STOCK_WINDOW}) AS weight",
    )
    industries = profiles.filter("industry IS NOT NULL").select("ts_code", "industry")
    return (
        lagged.filter("close > 0 AND before > 0 AND weight > 0")
        .join(industries, "ts_code")
        .groupBy("industry", "trade_date")
        .agg(
            expr("count(*) AS stocks"),
            expr("count_if(close > before) AS advancers"),
            expr("sum(weight * (close / before - 1)) / sum(weight) AS index_return"),
            expr("sum(weight) AS market_value"),
        )
    )


def build_industry_indexes(
    clean_panel: DataFrame, profiles: DataFrame, base: float = CURVE_BASE
) -> DataFrame:
    """Compound the returns from ``compute_industry_returns`` into index levels."""
    growth = product(expr("1 + index_return")).over(
        Window.partitionBy("industry").orderBy("trade_date")
    )
    return (
        compute_industry_returns(clean_panel, profiles)
        .drop("market_value")
        .withColumn("index_level", growth * base)
    )
