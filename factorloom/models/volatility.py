"""Per-stock GARCH(1,1) volatility models, fitted in parallel with NumPy.

The variance is initialized to the mean squared return v and then follows

    h' = (1 - alpha - beta) * v + alpha * return ** 2 + beta * h

so h = v + alpha * g, where g depends only on beta. One recursion per beta can therefore be reused for every
alpha, which allows an exhaustive grid search with no risk of stopping at a local optimum.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

# Alpha and beta are multiples of 1 / _GRID_SIZE whose sum is below 1.
_GRID_SIZE = 50
_GRID_VALUES = np.arange(_GRID_SIZE) / _GRID_SIZE
_ALPHAS, _BETAS = np.nonzero(
    np.add.outer(np.arange(_GRID_SIZE), np.arange(_GRID_SIZE)) < _GRID_SIZE
)
_LOG_BATCH_DAYS = 24
_FIT_COLUMNS = ["long_variance", "alpha", "beta", "loss", "next_vol"]


def forecast_volatility(series_df: DataFrame, min_returns: int = 60) -> DataFrame:
    """Fit each stock's parameters by Gaussian maximum likelihood and forecast its volatility one step ahead.

    ``series_df`` is the output of ``factors.collect_return_series``.
    """

    @pandas_udf(", ".join(f"{name} double" for name in _FIT_COLUMNS))
    def fit_garch_udf(returns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_fit_garch(stock_returns) for stock_returns in returns],
            columns=_FIT_COLUMNS,
        )

    valid_df = series_df.where(
        f"size(returns) >= {min_returns} AND exists(returns, r -> r != 0)"
    )
    fitted_df = valid_df.withColumn("fit", fit_garch_udf("returns"))
    return fitted_df.selectExpr(
        "ts_code", "bigint(size(returns)) AS observations", "fit.*"
    )


def _fit_garch(returns: np.ndarray) -> tuple[float, ...]:
    long_run_variance = np.mean(returns**2)
    scaled_squares = returns**2 / long_run_variance
    excess_variances = _compute_excess_variances(scaled_squares)
    # Single precision is sufficient for selecting the best grid point.
    best_idx = np.argmin(
        _compute_grid_losses(
            scaled_squares.astype(np.float32), excess_variances[:-1].astype(np.float32)
        )
    )
    alpha = _GRID_VALUES[_ALPHAS[best_idx]]
    beta = _GRID_VALUES[_BETAS[best_idx]]
    variances = long_run_variance * (1 + alpha * excess_variances[:, _BETAS[best_idx]])
    loss = np.mean(returns**2 / variances[:-1] + np.log(variances[:-1]))
    return long_run_variance, alpha, beta, loss, np.sqrt(variances[-1])


def _compute_excess_variances(scaled_squares: np.ndarray) -> np.ndarray:
    """Compute g / v per beta for every observed day and the forecast day, using a recursive-doubling prefix scan."""
    excess_variances = np.append(0, scaled_squares - 1)[:, None] * np.ones(_GRID_SIZE)
    lag = 1
    while lag < len(excess_variances):
        excess_variances[lag:] += _GRID_VALUES**lag * excess_variances[:-lag]
        lag *= 2
    return excess_variances


def _compute_grid_losses(
    scaled_squares: np.ndarray, excess_variances: np.ndarray
) -> np.ndarray:
    """Compute the total loss of every (alpha, beta) pair, up to a constant, taking one logarithm per batch of days."""
    alphas = _GRID_VALUES[_ALPHAS].astype(excess_variances.dtype)
    losses = np.zeros(len(_ALPHAS))
    for start in range(0, len(scaled_squares), _LOG_BATCH_DAYS):
        days = slice(start, start + _LOG_BATCH_DAYS)
        variances = 1 + alphas * excess_variances[days].take(_BETAS, axis=1)
        losses += scaled_squares[days] @ (1 / variances) + np.log(
            variances.prod(axis=0, dtype=float)
        )
    return losses
