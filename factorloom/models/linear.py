"""Batched least squares regressions of returns on factors.

Spark aggregates the examples of each date or month into sums of cross products. That leaves one small
system of normal equations per row, which is solved with column expressions.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from factorloom.defaults import FACTORS, RETURN_LIMIT, SCORE_LIMIT, STEP_DAYS, TOP_N
from factorloom.functions.numbers import clip, double
from factorloom.operators.calendars import (
    distinct_dates_array,
    broadcast_join_by_date,
    filter_to_rebalance_dates,
)
from factorloom.operators.selection import select_top_stocks

# A feature is treated as collinear if the other features leave less than this fraction of it unexplained.
_PIVOT_TOLERANCE = 1e-12


def build_training_examples(
    scored_df: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Build the features and ``target``, both clipped so that a few bad prices cannot dominate a fit.

    Feature columns are named after their factors. ``known_on`` is the date by which the target was realized.
    """
    score_limit = double(SCORE_LIMIT)
    return_limit = double(RETURN_LIMIT)
    return scored_df.select(
        "trade_date",
        "ts_code",
        *(
            clip(
                f"coalesce(standardized_{name}, 0)", f"-{score_limit}", score_limit
            ).alias(name)
            for name in factors
        ),
        clip("forward_5", f"-{return_limit}", return_limit).alias("target"),
        expr("forward_5_date AS known_on"),
    )


def estimate_factor_premiums(
    scored_df: DataFrame, factors: Sequence[str] = FACTORS, outcome: str = "forward_5"
) -> DataFrame:
    """Regress the outcome on the z-scores and an intercept per date; estimates are null if the fit is not unique."""
    variables = [*(f"standardized_{name}" for name in factors), outcome]
    y = len(factors)
    moments = [
        expr("count(*) AS stocks"),
        *(expr(f"avg({v}) AS mean_{i}") for i, v in enumerate(variables)),
    ]
    for (i, left), (j, right) in combinations_with_replacement(enumerate(variables), 2):
        both_vary = f"min({left}) < max({left}) AND min({right}) < max({right})"
        moments.append(
            expr(
                f"IF({both_vary}, covar_pop({left}, {right}), 0) AS {_moment_column_name(i, j)}"
            )
        )
    moments_df = (
        scored_df.dropna(subset=variables)
        .groupBy("trade_date")
        .agg(*moments)
        .filter(f"stocks >= {y + 2}")
    )

    premiums = [f"{name}_premium" for name in factors]
    fitted_df = _solve_normal_equations(
        moments_df,
        [[_moment_column_name(i, j) for j in range(y + 1)] for i in range(y)],
        premiums,
    )
    mean_contribution = " + ".join(
        f"{premium} * mean_{i}" for i, premium in enumerate(premiums)
    )
    explained_variance = " + ".join(
        f"{premium} * {_moment_column_name(i, y)}" for i, premium in enumerate(premiums)
    )
    return fitted_df.selectExpr(
        "trade_date",
        "stocks",
        f"mean_{y} - ({mean_contribution}) AS intercept",
        *premiums,
        f"try_divide({explained_variance}, {_moment_column_name(y, y)}) AS r_squared",
    )


def fit_walk_forward_weights(
    examples_df: DataFrame, factors: Sequence[str] = FACTORS, penalty: float = 0.01
) -> DataFrame:
    """Fit ridge weights for each month on the ``build_training_examples`` rows whose outcome was known before it.

    Examples are aggregated once by outcome month, and every later month accumulates those partial sums.
    """
    y = len(factors)
    cross_products = {
        _moment_column_name(i, j): f"{left} * {right}"
        for (i, left), (j, right) in combinations_with_replacement(
            enumerate([*factors, "target"]), 2
        )
    }
    monthly_sums_df = (
        examples_df.filter("target IS NOT NULL")
        .groupBy(expr("trunc(known_on, 'month') AS known_in"))
        .agg(
            expr("count(*) AS examples"),
            *(expr(f"sum({term}) AS {name}") for name, term in cross_products.items()),
        )
    )
    moments_df = (
        monthly_sums_df.withColumn(
            "months", distinct_dates_array(examples_df, "trunc(trade_date, 'month')")
        )
        .withColumn(
            "month_start", expr("explode(filter(months, month -> month > known_in))")
        )
        .groupBy("month_start")
        .agg(
            expr("sum(examples) AS examples"),
            *(
                expr(f"sum({name}) / sum(examples) AS {name}")
                for name in cross_products
            ),
        )
    )
    equations = [
        [
            f"{_moment_column_name(i, j)} + {double(penalty * (i == j))}"
            for j in range(y + 1)
        ]
        for i in range(y)
    ]
    weight_columns = [f"{name}_weight" for name in factors]
    return _solve_normal_equations(moments_df, equations, weight_columns).select(
        "month_start", "examples", *weight_columns
    )


def build_learned_portfolio(
    examples_df: DataFrame,
    weights_df: DataFrame,
    factors: Sequence[str] = FACTORS,
    top_n: int = TOP_N,
    step_days: int = STEP_DAYS,
) -> DataFrame:
    """Select top stocks using each month's ``fit_walk_forward_weights``, falling back to equal factor weights."""
    daily_weights_df = weights_df.selectExpr(
        "*", "explode(sequence(0, day(last_day(month_start)) - 1)) AS days"
    ).withColumn("trade_date", expr("date_add(month_start, days)"))
    score_expr = " + ".join(f"{name} * coalesce({name}_weight, 1)" for name in factors)
    scored_df = broadcast_join_by_date(
        filter_to_rebalance_dates(examples_df, step_days), daily_weights_df, "left"
    ).selectExpr(
        "trade_date",
        "ts_code",
        f"{score_expr} AS score",
        "month_start IS NOT NULL AS learned",
    )
    return select_top_stocks(scored_df, "score", top_n).select(
        "trade_date", "ts_code", "score", "weight", "learned"
    )


def _moment_column_name(i: int, j: int) -> str:
    return f"moment_{min(i, j)}_{max(i, j)}"


def _solve_normal_equations(
    df: DataFrame, equations: Sequence[Sequence[str]], unknowns: Sequence[str]
) -> DataFrame:
    """Solve each row's normal equations, given as coefficients followed by the right-hand side.

    Uses Gauss-Jordan elimination with one projection per unknown. A near-zero pivot becomes null,
    which propagates to all unknowns.
    """
    size = len(unknowns)
    cells = {
        f"_{i}_{j}": expr(cell)
        for i, equation in enumerate(equations)
        for j, cell in enumerate(equation)
    }
    system_df = df.withColumns(cells)
    for p in range(size):
        pivot = f"IF(_{p}_{p} > {double(_PIVOT_TOLERANCE)} * ({equations[p][p]}), _{p}_{p}, NULL)"
        system_df = system_df.withColumns(
            {
                f"_{i}_{j}": expr(
                    f"_{p}_{j} / {pivot}"
                    if i == p
                    else f"_{i}_{j} - _{i}_{p} * _{p}_{j} / {pivot}"
                )
                for i in range(size)
                for j in range(p + 1, size + 1)
            }
        )
    return system_df.selectExpr(
        *df.columns, *(f"_{i}_{size} AS {name}" for i, name in enumerate(unknowns))
    )
