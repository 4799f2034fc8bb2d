"""Jobs for factor evaluation and stock co-movement analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from factorloom.defaults import STEP_DAYS
from factorloom.models import principal_components
from factorloom.operators import correlation, diagnostics, factors, series
from factorloom.plans.market import Market


def multi_horizon_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: Sequence[int] = factors.LIBRARY_HORIZONS
) -> DataFrame:
    """Build a library of momentum and low-volatility factors over several lookback horizons.

    Returns one row per stock, date and horizon with sufficient history, even if a factor is
    undefined.
    """
    return factors.build_factor_library(Market(spark, data_dir).clean(), horizons)


def factor_rank_ic(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: Sequence[int] = factors.FORWARD_HORIZONS
) -> DataFrame:
    """Compute each factor's daily rank information coefficient (IC) against forward returns at several horizons.

    ``rank_ic`` is the Spearman correlation across stocks with a forward return, and requires at least
    three such stocks.
    """
    return diagnostics.rank_ic(
        Market(spark, data_dir).factors(*horizons), horizons=horizons
    )


def factor_ic_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: Sequence[int] = factors.FORWARD_HORIZONS
) -> DataFrame:
    """Summarize each factor's predictive power, stability and decay across horizons.

    ``ic_ratio`` is the mean daily rank IC divided by its standard deviation, and ``hit_rate`` is the fraction
    of days with a positive IC.
    """
    return diagnostics.summarize_ic(factor_rank_ic(spark, data_dir, horizons=horizons))


def score_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stocks into score quintiles on each date and compare their forward returns.

    Quintile 1 has the highest scores. Returns cover the next five rows, and ``excess_return`` is relative to
    the cross-sectional mean.
    """
    return diagnostics.compute_quintile_returns(Market(spark, data_dir).scores(5))


def factor_correlations(
    spark: SparkSession, data_dir: str, *, step_days: int = STEP_DAYS
) -> DataFrame:
    """Compute factor correlations to measure redundancy and persistence between consecutive rebalances.

    When ``periods_back`` is 1, ``factor_b`` is taken from the previous rebalance date.
    """
    return diagnostics.compute_factor_correlations(
        Market(spark, data_dir).factors(), step_days=step_days
    )


def rolling_beta(spark: SparkSession, data_dir: str, *, window: int = 60) -> DataFrame:
    """Estimate each stock's rolling beta to the benchmark and its residual volatility.

    Returns one row per stock and date with a full window of returns. Values are not annualized.
    """
    market = Market(spark, data_dir)
    return series.rolling_beta(market.clean(), market.benchmark(), window)


def ewma_volatility(
    spark: SparkSession, data_dir: str, *, decay: float = 0.94
) -> DataFrame:
    """Compute exponentially weighted volatility per stock, a smoother variant of the low-volatility factor.

    The variance is seeded with the stock's first squared return and incorporates its entire history.
    """
    return series.compute_ewma_volatility(Market(spark, data_dir).clean(), decay)


def industry_index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build industry indexes weighted by estimated market cap, for use as additional benchmarks.

    Levels compound from 100. Each stock's return is weighted by the market cap from its previous row.
    """
    market = Market(spark, data_dir)
    return series.build_industry_indexes(
        market.clean("turnover"), market.table("stock_profile")
    )


def correlated_pairs(
    spark: SparkSession, data_dir: str, *, min_correlation: float = 0.7
) -> DataFrame:
    """Find all pairs of stocks in the same industry with highly correlated daily returns.

    A pair requires at least 120 dates on which both stocks have an absolute return of at most 25 percent.
    """
    market = Market(spark, data_dir)
    returns = factors.collect_return_series(market.clean())
    return correlation.find_pairs_within_industries(
        returns, market.table("stock_profile"), min_correlation
    )


def approx_correlated_pairs(
    spark: SparkSession, data_dir: str, *, min_correlation: float = 0.8
) -> DataFrame:
    """Run an approximate search for highly correlated stock pairs across all industries.

    Some pairs may be missed, but there are no false positives and the reported statistics are exact.
    """
    return correlation.find_pairs_across_market(
        factors.collect_return_series(Market(spark, data_dir).clean()), min_correlation
    )


def correlation_clusters(
    spark: SparkSession, data_dir: str, *, min_correlation: float = 0.7
) -> DataFrame:
    """Cluster highly correlated stocks so that a portfolio can avoid redundant exposures.

    Clusters are the connected components of the ``correlated_pairs`` graph. Each is identified by its lowest
    stock code and may contain a single stock.
    """
    market = Market(spark, data_dir)
    clean_panel = market.clean(shared=True)
    stocks = clean_panel.select("ts_code").distinct()
    returns = factors.collect_return_series(clean_panel)
    return correlation.find_clusters_within_industries(
        stocks, returns, market.table("stock_profile"), min_correlation
    )


def principal_risk_factors(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Extract the leading statistical risk factors and each stock's loadings on them.

    The factors are principal components of the centred returns; ``explained_share`` is the explained
    variance ratio.
    """
    return principal_components.compute_principal_factors(
        factors.collect_return_series(Market(spark, data_dir).clean()), count
    )
