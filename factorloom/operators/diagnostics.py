"""Factor diagnostics: predictive power and correlations between factors."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from factorloom.defaults import FACTORS, STEP_DAYS
from factorloom.functions.numbers import correlation
from factorloom.operators.calendars import (
    broadcast_join_by_date,
    build_rebalance_calendar,
)
from factorloom.operators.factors import STOCK_WINDOW, FORWARD_HORIZONS
from factorloom.operators.ordering import with_positions, with_ranks
from factorloom.partitioning import (
    transform_by_group_size,
    get_group_limit,
    get_task_count_for_rows,
)
from factorloom.schemas import PANEL_KEY

_MIN_STOCKS = 3
# Round to this many decimals before ranking so that floating-point noise does not break ties.
_RANK_DECIMALS = 10
# Numeric arrays are much more compact than rows, so a task can rank this multiple of ``get_group_limit`` values.
_ARRAY_LIMIT_MULTIPLIER = 4


def rank_ic(
    df: DataFrame,
    factors: Sequence[str] = FACTORS,
    horizons: Sequence[int] = FORWARD_HORIZONS,
) -> DataFrame:
    """Compute the Spearman correlation between each factor and each ``forward_<h>`` return, per date."""
    numeric_cols = [*factors, *(f"forward_{h}" for h in horizons)]
    rounded = df.selectExpr(
        *PANEL_KEY,
        *(f"rint({name} * 1e{_RANK_DECIMALS}) AS {name}" for name in numeric_cols),
    )

    def compute_correlations(subset: DataFrame, is_large: bool) -> DataFrame:
        if not is_large:
            return _compute_rank_correlations_in_arrays(subset, factors, horizons)
        ranks = _compute_sliced_ranks(subset, factors, horizons).groupBy(
            "trade_date", "horizon"
        )
        return ranks.agg(
            expr("count(*) AS stocks"),
            *(correlation(name, "outcome").alias(name) for name in factors),
        )

    wide_df = transform_by_group_size(
        rounded,
        ["trade_date"],
        compute_correlations,
        _ARRAY_LIMIT_MULTIPLIER * get_group_limit(df.sparkSession),
    )
    long_df = wide_df.unpivot(
        ["trade_date", "horizon", "stocks"], list(factors), "factor", "rank_ic"
    )
    return long_df.filter(f"stocks >= {_MIN_STOCKS}").select(
        "trade_date", "factor", "horizon", "stocks", "rank_ic"
    )


def _compute_rank_correlations_in_arrays(
    df: DataFrame, factors: Sequence[str], horizons: Sequence[int]
) -> DataFrame:
    """Compute each factor's rank correlation with forward returns, per date and ``horizon``.

    ``stocks`` counts the stocks with a non-null forward return. Ranks are cumulative counts of those
    stocks, so each factor is sorted only once for all horizons.
    """
    return_cols = [f"forward_{h}" for h in horizons]

    def correlate_group(group: pa.Table) -> pa.Table:
        dense_ranks = {
            name: _dense_ranks(group[name]) for name in (*factors, *return_cols)
        }
        stock_counts = []
        correlations = {name: [] for name in factors}
        for return_col in return_cols:
            has_return = dense_ranks[return_col] > 0
            y = _centred_ranks(dense_ranks[return_col][has_return])
            stock_counts.append(len(y))
            for name in factors:
                x = _centred_ranks(dense_ranks[name][has_return])
                scale = np.sqrt((x * x).sum() * (y * y).sum())
                correlations[name].append(
                    np.clip((x * y).sum() / scale, -1, 1) if scale else None
                )
        return pa.table(
            {
                "trade_date": pa.repeat(group["trade_date"][0], len(horizons)),
                "horizon": pa.array(horizons, pa.int32()),
                "stocks": pa.array(stock_counts, pa.int64()),
                **{
                    name: pa.array(correlations[name], pa.float64()) for name in factors
                },
            }
        )

    inputs = df.select("trade_date", *factors, *return_cols)
    by_date = inputs.repartition(
        get_task_count_for_rows(df.sparkSession, df.count()), "trade_date"
    ).groupBy("trade_date")
    base_schema = (
        f"trade_date {dict(df.dtypes)['trade_date']}, horizon int, stocks bigint"
    )
    return by_date.applyInArrow(
        correlate_group,
        ", ".join([base_schema, *(f"{name} double" for name in factors)]),
    )


def _dense_ranks(values: pa.ChunkedArray) -> np.ndarray:
    """Return 1-based dense ranks, with 0 for nulls."""
    ranks = np.unique(values.to_numpy(), return_inverse=True)[1] + 1
    return ranks * values.is_valid().to_numpy()


def _centred_ranks(dense_ranks: np.ndarray) -> np.ndarray:
    """Return mean-centred ranks, assigning tied values their average rank."""
    tie_counts = np.bincount(dense_ranks)
    return (tie_counts.cumsum() - (tie_counts + len(dense_ranks)) / 2)[dense_ranks]


def _compute_sliced_ranks(
    df: DataFrame, factors: Sequence[str], horizons: Sequence[int]
) -> DataFrame:
    """Compute average ranks of the factors and ``outcome`` per ``horizon``, for dates too large for one task."""
    stack_args = ", ".join(f"{h}, forward_{h}" for h in horizons)
    long_df = df.selectExpr(
        *PANEL_KEY,
        *factors,
        f"stack({len(horizons)}, {stack_args}) AS (horizon, outcome)",
    )
    ranks = long_df.filter("outcome IS NOT NULL")
    for name in (*factors, "outcome"):
        ranks = with_ranks(ranks, ["trade_date", "horizon"], name, ["ts_code"])
        ranks = ranks.withColumn(name, expr("(rank_from + rank_to) / 2")).drop(
            "rank_from", "rank_to"
        )
    return ranks.drop("ts_code")


def summarize_ic(daily_ic: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, IC ratio and hit rate of ``rank_ic`` per factor and horizon.

    All dates are weighted equally.
    """
    valid_ic = daily_ic.filter("rank_ic IS NOT NULL")
    return valid_ic.groupBy("factor", "horizon").agg(
        expr("count(*) AS dates"),
        expr("avg(rank_ic) AS mean_ic"),
        expr("stddev_samp(rank_ic) AS std_ic"),
        expr(
            "IF(stddev_samp(rank_ic) >= 1e-12, avg(rank_ic) / stddev_samp(rank_ic), NULL) AS ic_ratio"
        ),
        expr("count_if(rank_ic > 1e-9) / count(*) AS hit_rate"),
    )


def compute_quintile_returns(
    scored: DataFrame, score_col: str = "composite_score", return_col: str = "forward_5"
) -> DataFrame:
    """Split each date's stocks into quintiles by descending score and average their forward returns."""

    def add_positions(subset: DataFrame, is_large: bool) -> DataFrame:
        return with_positions(
            subset, ["trade_date"], [desc(score_col), "ts_code"], sliced=is_large
        )

    inputs = scored.select(*PANEL_KEY, score_col, return_col)
    ranked = transform_by_group_size(inputs, ["trade_date"], add_positions).filter(
        "group_rows >= 5"
    )
    quintiles = ranked.groupBy(
        "trade_date", expr("int(1 + 5 * (position - 1) DIV group_rows) AS quintile")
    ).agg(
        expr("count(*) AS stocks"),
        expr(f"avg({score_col}) AS mean_score"),
        expr(f"count({return_col}) AS with_return"),
        expr(f"avg({return_col}) AS mean_return"),
        expr(f"sum({return_col}) AS total"),
    )
    market_return = "try_divide(sum(total) OVER (PARTITION BY trade_date), sum(with_return) OVER (PARTITION BY trade_date))"
    return quintiles.selectExpr(
        "* EXCEPT (total)", f"mean_return - {market_return} AS excess_return"
    )


def compute_factor_correlations(
    df: DataFrame, factors: Sequence[str] = FACTORS, step_days: int = STEP_DAYS
) -> DataFrame:
    """Compute pairwise factor correlations within each rebalance date and against the previous rebalance."""
    periods = build_rebalance_calendar(df, step_days).select("trade_date", "period")
    current = broadcast_join_by_date(df, periods).selectExpr(
        *PANEL_KEY, "period", f"struct({', '.join(factors)}) AS a"
    )
    previous_expr = f"IF(lag(period) OVER ({STOCK_WINDOW}) = period - 1, lag(a) OVER ({STOCK_WINDOW}), NULL) AS before"
    pairs = current.selectExpr("*", previous_expr).selectExpr(
        "trade_date", "a", "stack(2, 0, a, 1, before) AS (periods_back, b)"
    )
    stack_args = ", ".join(
        f"'{left}', '{right}', a.{left}, b.{right}"
        for left, right in product(factors, repeat=2)
    )
    return (
        pairs.filter("b IS NOT NULL")
        .selectExpr(
            "trade_date",
            "periods_back",
            f"stack({len(factors) ** 2}, {stack_args}) AS (factor_a, factor_b, x, y)",
        )
        .groupBy("trade_date", "periods_back", "factor_a", "factor_b")
        .agg(expr("count(*) AS stocks"), correlation("x", "y").alias("correlation"))
        .filter(f"stocks >= {_MIN_STOCKS}")
    )
