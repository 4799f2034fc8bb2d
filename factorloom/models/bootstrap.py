"""Bootstrap confidence intervals for assessing the significance of portfolio excess returns."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf, xxhash64

from factorloom.operators.performance import with_daily_returns


def bootstrap_excess_intervals(
    curves: DataFrame,
    confidence: float = 0.95,
    resamples: int = 1000,
    min_days: int = 20,
) -> DataFrame:
    """Compute a percentile bootstrap confidence interval for each portfolio's mean daily excess return.

    Resampling is seeded by portfolio ID, so the bounds are deterministic across reruns and task retries.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def compute_interval(seed: int, returns: np.ndarray) -> np.ndarray:
        sample_indices = np.random.default_rng(seed % 2**64).integers(
            len(returns), size=(resamples, len(returns))
        )
        return np.percentile(
            returns.take(sample_indices).mean(axis=1), np.multiply(quantiles, 100)
        )

    @pandas_udf("array<double>")
    def interval_udf(seeds: pd.Series, returns: pd.Series) -> pd.Series:
        return pd.Series(list(map(compute_interval, seeds, returns)), dtype=object)

    daily_returns = with_daily_returns(curves).where("excess_return IS NOT NULL")
    samples = daily_returns.groupBy("portfolio_id").agg(
        expr("count(*) AS days"),
        expr("avg(excess_return) AS mean_excess"),
        expr("sort_array(collect_list(excess_return)) AS returns"),
    )
    eligible_samples = samples.where(f"days >= {min_days}")
    intervals = eligible_samples.withColumn(
        "bounds", interval_udf(xxhash64("portfolio_id"), "returns")
    )
    return intervals.selectExpr(
        "portfolio_id",
        "days",
        "mean_excess",
        "bounds[0] AS lower_bound",
        "bounds[1] AS upper_bound",
    )
