"""Compute returns and factors from each stock's cleaned rows.

Lags count rows, not days, so they span any gaps left by cleaning. All windows here share the same
partitioning and ordering, so any number of factors costs one shuffle and one sort.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import count, expr, stddev_samp, when

from factorloom.defaults import FACTORS, LOOKBACK, RETURN_LIMIT
from factorloom.functions.numbers import double
from factorloom.operators import rolling
from factorloom.operators.ordering import with_global_lookback
from factorloom.partitioning import repartition_by_keys
from factorloom.schemas import PANEL_KEY

FORWARD_HORIZONS = (1, 5, 10, 20)
LIBRARY_HORIZONS = (5, 10, 20, 60, 120)

STOCK_WINDOW = "PARTITION BY ts_code ORDER BY trade_date"


def value() -> Column:
    """Return the earnings yield, or null for a company without positive earnings."""
    return expr("IF(pe_ttm > 0, 1 / pe_ttm, NULL)")


def momentum(lookback: int = LOOKBACK) -> Column:
    """Return the log return over ``lookback`` rows, or null if the ratio of closes is not positive."""
    return expr(f"ln(try_divide(close, lag(close, {lookback}) OVER ({STOCK_WINDOW})))")


def low_vol(lookback: int = LOOKBACK, order: WindowSpec | None = None) -> Column:
    """Return the negated sample standard deviation of the last ``lookback`` returns, or null if any is missing."""
    window = (order or Window.partitionBy("ts_code").orderBy("trade_date")).rowsBetween(
        1 - lookback, 0
    )
    is_full_window = count("simple_return").over(window) == lookback
    return when(is_full_window, 0.0 - stddev_samp("simple_return").over(window))


def with_returns(clean: DataFrame) -> DataFrame:
    """Add ``simple_return`` since the stock's previous row, and that row's date as ``previous_date``."""
    return repartition_by_keys(clean, "ts_code").selectExpr(
        "*",
        f"lag(trade_date) OVER ({STOCK_WINDOW}) AS previous_date",
        f"try_divide(close, lag(close) OVER ({STOCK_WINDOW})) - 1 AS simple_return",
    )


def with_forward_returns(
    clean: DataFrame, horizons: Sequence[int] = FORWARD_HORIZONS
) -> DataFrame:
    """Add ``forward_<h>``, the return over the next h rows, and ``forward_<h>_date``, the date it is realized."""
    forward_exprs = []
    for horizon in horizons:
        future_close = (
            f"lead(IF(close > 0, close, NULL), {horizon}) OVER ({STOCK_WINDOW})"
        )
        forward_exprs.append(
            f"IF(close > 0, {future_close} / close - 1, NULL) AS forward_{horizon}"
        )
        forward_exprs.append(
            f"lead(trade_date, {horizon}) OVER ({STOCK_WINDOW}) AS forward_{horizon}_date"
        )
    return repartition_by_keys(clean, "ts_code").selectExpr("*", *forward_exprs)


def with_next_return(clean: DataFrame) -> DataFrame:
    """Add the simple return and date of the stock's next row as ``next_return`` and ``next_date``."""
    return repartition_by_keys(clean, "ts_code").selectExpr(
        "*",
        f"try_divide(lead(close) OVER ({STOCK_WINDOW}), close) - 1 AS next_return",
        f"lead(trade_date) OVER ({STOCK_WINDOW}) AS next_date",
    )


def collect_return_series(
    clean: DataFrame, max_abs_return: float | None = RETURN_LIMIT
) -> DataFrame:
    """Return one row per stock, with date-ordered arrays of ``returns`` and ``days`` since the Unix epoch.

    Returns whose magnitude exceeds ``max_abs_return`` usually come from bad prices and are dropped.
    Pass None to keep them.
    """
    is_valid = (
        "simple_return IS NOT NULL"
        if max_abs_return is None
        else f"abs(simple_return) <= {double(max_abs_return)}"
    )
    valid_returns = with_returns(clean).where(is_valid)
    points = expr(
        "sort_array(collect_list(struct(unix_date(trade_date) AS day, simple_return))) AS points"
    )
    series = valid_returns.groupBy("ts_code").agg(points)
    return series.selectExpr(
        "ts_code", "points.day AS days", "points.simple_return AS returns"
    )


def series_to_matrix(series: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    """Convert a ``collect_return_series`` batch to a stock-by-day matrix, with NaN for missing returns.

    ``days`` defines the columns and must be sorted.
    """
    matrix = np.full((len(series), len(days)), np.nan)
    row_indices = np.repeat(np.arange(len(series)), series["days"].map(len))
    col_indices = np.searchsorted(days, np.concatenate(series["days"].tolist()))
    matrix[row_indices, col_indices] = np.concatenate(series["returns"].tolist())
    return matrix


def get_series_days(series: pd.DataFrame) -> np.ndarray:
    """Return the sorted distinct days in a ``collect_return_series`` batch."""
    return np.unique(np.concatenate(series["days"].tolist()))


def factor_table(
    clean: DataFrame,
    lookback: int = LOOKBACK,
    volatility_scope: str = "stock",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return value, momentum and low volatility for rows where all three are defined, plus the ``keep`` columns.

    With ``volatility_scope="table"``, volatility is computed over adjacent rows of the entire table in
    date and code order, regardless of stock. This reproduces results computed with an ungrouped rolling
    window over a sorted file.
    """
    if lookback < 2:
        raise ValueError(f"lookback must be at least 2, not {lookback}")
    df = with_returns(clean).withColumns(
        {"value": value(), "momentum": momentum(lookback)}
    )
    if volatility_scope == "stock":
        df = df.withColumn("low_vol", low_vol(lookback))
    elif volatility_scope == "table":
        df = with_global_lookback(
            df.select(*PANEL_KEY, "value", "momentum", "simple_return", *keep),
            major="trade_date",
            minor="ts_code",
            columns=lambda global_window: {"low_vol": low_vol(lookback, global_window)},
            inputs=["simple_return"],
            reach=lookback - 1,
        )
    else:
        raise ValueError(
            f"volatility_scope must be 'stock' or 'table', not {volatility_scope!r}"
        )
    return df.dropna(subset=list(FACTORS)).select(
        "trade_date", "ts_code", *FACTORS, *keep
    )


def build_factor_library(
    clean: DataFrame, horizons: Sequence[int] = LIBRARY_HORIZONS
) -> DataFrame:
    """Compute momentum and low volatility at every horizon for which a row has enough history."""
    stack_args = ", ".join(
        f"{h}, momentum_{h}, 0 - sqrt({rolling.scatter('r', 'r', h)} / {h - 1})"
        for h in horizons
    )
    returns = with_returns(clean).select(
        *PANEL_KEY,
        expr("simple_return AS r"),
        expr(f"row_number() OVER ({STOCK_WINDOW}) - 1 AS earlier_rows"),
        *(momentum(h).alias(f"momentum_{h}") for h in horizons),
    )
    long_df = rolling.with_rolling_moments(
        returns, ["r"], horizons, STOCK_WINDOW
    ).selectExpr(
        *PANEL_KEY,
        "earlier_rows",
        f"stack({len(horizons)}, {stack_args}) AS (horizon, momentum, low_vol)",
    )
    return long_df.where("earlier_rows >= horizon").drop("earlier_rows")


def diff_factors(
    before: DataFrame, after: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return the rows 'inserted', 'deleted' or 'updated' between two factor tables, with their new values."""
    old_df, new_df = (
        table.selectExpr(*PANEL_KEY, f"struct({', '.join(FACTORS)}) AS {name}")
        for name, table in (("old", before), ("new", after))
    )
    is_changed = " OR ".join(
        f"abs(new.{name} - old.{name}) > {double(tolerance)}" for name in FACTORS
    )
    action = f"CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' WHEN {is_changed} THEN 'updated' END"
    diff_df = old_df.join(new_df, list(PANEL_KEY), "full").selectExpr(
        *PANEL_KEY, f"{action} AS action", "new.*"
    )
    return diff_df.where("action IS NOT NULL")
