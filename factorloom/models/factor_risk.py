"""Factor risk model based on daily cross-sectional regressions of stock returns on lagged z-scores.

A basket's factor risk is derived from its exposures and the rolling covariance of the regression coefficients,
computed once per date. Its specific risk is derived from rolling mean squared residuals, computed once per stock and date.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, covar_samp, expr

from factorloom.defaults import FACTORS
from factorloom.models.linear import estimate_factor_premiums
from factorloom.models.scenarios import MIN_RETURNS, WINDOW_DAYS
from factorloom.operators.baskets import BASKET_KEY, compute_factor_exposure
from factorloom.operators.calendars import broadcast_join_by_date
from factorloom.operators.performance import TRADING_DAYS_PER_YEAR
from factorloom.schemas import PANEL_KEY
from factorloom.sources.scratch import materialize

# Maps each regression coefficient to its basket exposure column.
_EXPOSURES = {
    "intercept": "covered_weight",
    **{f"{name}_premium": f"{name}_exposure" for name in FACTORS},
}


def decompose_risk(targets: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute each basket's daily factor and specific variance, and its total annualised volatility.

    ``scores`` must contain the z-scores, ``next_return`` and ``next_date``. Stocks without a recent residual add no
    specific risk, and their absolute weights sum to ``unmodelled_weight``. Both inputs are scanned multiple times.
    """
    observations = scores.withColumn("trade_date", col("next_date"))
    premiums = materialize(
        estimate_factor_premiums(observations, outcome="next_return").filter(
            "intercept IS NOT NULL"
        )
    )
    fitted_expr = " + ".join(
        ["intercept", *(f"{name}_premium * standardized_{name}" for name in FACTORS)]
    )
    residuals = broadcast_join_by_date(observations, premiums).selectExpr(
        *PANEL_KEY, f"pow(next_return - ({fitted_expr}), 2) AS squared"
    )

    baskets = _compute_factor_variances(
        compute_factor_exposure(targets, scores), premiums
    )
    baskets = baskets.join(
        _compute_specific_variances(targets, residuals), list(BASKET_KEY)
    )
    variance_cols = ("factor_variance", "specific_variance")
    variance_exprs = (
        f"IF(days >= {MIN_RETURNS}, {name}, NULL) AS {name}" for name in variance_cols
    )
    return baskets.selectExpr(
        *BASKET_KEY, "days", *variance_exprs, "unmodelled_weight"
    ).selectExpr(
        "*",
        f"sqrt({TRADING_DAYS_PER_YEAR} * (factor_variance + specific_variance)) AS predicted_vol",
    )


def _compute_factor_variances(exposures: DataFrame, premiums: DataFrame) -> DataFrame:
    factor_pairs = list(product(_EXPOSURES, repeat=2))
    exploded = premiums.selectExpr(
        "*", f"explode(sequence(0, {WINDOW_DAYS - 1})) AS age"
    )
    covariances = exploded.groupBy(expr("trade_date + age AS trade_date")).agg(
        expr("count(*) AS days"),
        *(
            covar_samp(left, right).alias(f"{left}_{right}")
            for left, right in factor_pairs
        ),
    )
    variance_expr = " + ".join(
        f"{_EXPOSURES[left]} * {_EXPOSURES[right]} * {left}_{right}"
        for left, right in factor_pairs
    )
    return broadcast_join_by_date(exposures, covariances, "left").selectExpr(
        *BASKET_KEY,
        "coalesce(days, 0) AS days",
        f"greatest({variance_expr}, 0) AS factor_variance",
    )


def _compute_specific_variances(targets: DataFrame, residuals: DataFrame) -> DataFrame:
    target_keys = targets.selectExpr(*PANEL_KEY, "true AS is_asked").distinct()
    trailing_window = f"PARTITION BY ts_code ORDER BY unix_date(trade_date) RANGE {WINDOW_DAYS - 1} PRECEDING"
    combined = target_keys.unionByName(residuals, allowMissingColumns=True)
    mean_squares = combined.selectExpr(
        *PANEL_KEY, "is_asked", f"avg(squared) OVER ({trailing_window}) AS mean_square"
    ).filter("is_asked")
    positions = targets.join(materialize(mean_squares), list(PANEL_KEY))
    return positions.groupBy(*BASKET_KEY).agg(
        expr("sum(weight * weight * coalesce(mean_square, 0)) AS specific_variance"),
        expr("sum(IF(mean_square IS NULL, abs(weight), 0)) AS unmodelled_weight"),
    )
