"""Long-only mean-variance optimization under position, industry and turnover limits.

At every rebalance the portfolio maximizes

    sum over stocks of score * weight - risk_aversion / 2 * variance * weight ** 2

with weights in whole lots. A stock's lots have diminishing marginal gains and the limits are nested, so
without a turnover limit a greedy selection is optimal: take the top lots per industry, then the top lots among
those. Spark computes this ideal portfolio for all dates at once. Under a turnover limit, the optimum is reached
by repeatedly making the best swap, and such swaps only buy lots of the ideal portfolio (Gabow and Tarjan, 1984).
Dates are therefore processed sequentially in spans of bounded length. Each span needs only its own ideal stocks
and the holdings carried into it, so pruning the other stocks does not affect the result.
"""

from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from factorloom.functions.numbers import double
from factorloom.operators.ordering import top_n_per_group
from factorloom.operators.performance import TRADING_DAYS_PER_YEAR
from factorloom.sources.scratch import materialize

_COLUMNS = {
    "trade_date": "date",
    "ts_code": "string",
    "industry": "string",
    "score": "double",
    "volatility": "double",
    "weight": "double",
    "turnover": "double",
}
_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in _COLUMNS.items())

# Maps each held stock to its industry and lot count; None before the initial purchase.
CarriedHoldings = dict[str, tuple[str | None, int]] | None


@dataclass(frozen=True)
class Mandate:
    """Portfolio constraints, expressed as fractions of portfolio value.

    Turnover is the fraction reallocated between consecutive target weights, with cash treated as a position; the
    initial purchase is exempt. Stocks without an industry are grouped as one industry. ``min_volatility`` is
    a floor that keeps a stock with a flat price from appearing risk-free.
    """

    max_position: float = 0.10
    max_industry: float = 0.30
    max_turnover: float = 0.20
    risk_aversion: float = 100.0
    min_volatility: float = 0.10
    lots: int = 100

    def __post_init__(self) -> None:
        if min(self.in_lots(self.max_position), self.in_lots(self.max_industry)) < 1:
            raise ValueError("position and industry limits must allow at least one lot")
        if self.risk_aversion < 0 or self.max_turnover < 0:
            raise ValueError("risk aversion and turnover must not be negative")

    def in_lots(self, fraction: float) -> int:
        """Convert a fraction of the portfolio to whole lots, rounding down."""
        return int(fraction * self.lots + 1e-9)


def optimize_weights(
    scored_df: DataFrame,
    profiles_df: DataFrame,
    mandate: Mandate = Mandate(),
    span_dates: int = 32,
) -> DataFrame:
    """Compute holdings for every date in ``scored_df``, which needs a ``composite_score`` and ``low_vol`` per stock.

    A held stock with no score on a date is valued like cash and is the first to be replaced.
    A single task processes ``span_dates`` dates at a time; this setting does not affect the result.
    """
    volatility_expr = f"greatest(-low_vol * sqrt({TRADING_DAYS_PER_YEAR}), {double(mandate.min_volatility)}) AS volatility"
    stocks_df = materialize(
        scored_df.join(profiles_df.select("ts_code", "industry"), "ts_code", "left")
        .selectExpr(
            "trade_date",
            "ts_code",
            "industry",
            "composite_score AS score",
            volatility_expr,
        )
        .selectExpr(
            "*",
            f"{double(mandate.risk_aversion / mandate.lots)} * volatility * volatility AS decline",
        )
    )
    lots_df = (
        stocks_df.where("score > 0")
        .selectExpr(
            "*", f"explode(sequence(1, {mandate.in_lots(mandate.max_position)})) AS lot"
        )
        .selectExpr(
            "trade_date",
            "ts_code",
            "industry",
            "lot",
            "score - decline * (lot - 0.5D) AS gain",
        )
        .where("gain > 0")
    )
    sort_order = [desc("gain"), "ts_code", "lot"]
    eligible_df = top_n_per_group(
        lots_df,
        ["trade_date", "industry"],
        sort_order,
        mandate.in_lots(mandate.max_industry),
    )
    ideal_df = top_n_per_group(
        eligible_df.drop("place"), ["trade_date"], sort_order, mandate.lots
    )
    ideal_df = materialize(
        ideal_df.groupBy("trade_date", "ts_code").agg(expr("count(*) AS ideal_lots"))
    )

    dates = sorted(
        day for (day,) in stocks_df.select("trade_date").distinct().collect()
    )
    span_dfs = [scored_df.sparkSession.createDataFrame([], _SCHEMA).limit(0)]
    prior_holdings = None
    for start in range(0, len(dates), span_dates):
        span = dates[start : start + span_dates]
        in_span = col("trade_date").between(span[0], span[-1])
        span_dfs.append(
            materialize(
                _rebalance_span(
                    stocks_df.where(in_span),
                    ideal_df.where(in_span),
                    prior_holdings,
                    mandate,
                )
            )
        )
        # Safe to collect: there is at most one row per lot.
        closing_rows = span_dfs[-1].where(col("trade_date") == span[-1]).collect()
        if closing_rows or prior_holdings is not None or not span_dfs[-1].isEmpty():
            prior_holdings = {
                row.ts_code: (row.industry, mandate.in_lots(row.weight))
                for row in closing_rows
            }
    return reduce(DataFrame.union, span_dfs)


def _rebalance_span(
    stocks_df: DataFrame,
    ideal_df: DataFrame,
    prior_holdings: CarriedHoldings,
    mandate: Mandate,
) -> DataFrame:
    flagged_df = stocks_df.join(
        ideal_df.selectExpr("ts_code", "true AS is_wanted").distinct(),
        "ts_code",
        "left",
    )
    tracked_df = flagged_df.where(
        col("is_wanted") | col("ts_code").isin(list(prior_holdings or ()))
    )
    candidates_df = tracked_df.join(ideal_df, ["trade_date", "ts_code"], "left")
    all_dates_df = (
        stocks_df.select("trade_date")
        .distinct()
        .join(candidates_df, "trade_date", "left")
        .fillna(0, ["ideal_lots"])
    )

    def track_portfolio(pdf: pd.DataFrame) -> pd.DataFrame:
        return _track_ideal_portfolio(pdf, prior_holdings, mandate)

    return all_dates_df.groupBy().applyInPandas(track_portfolio, _SCHEMA)


def _track_ideal_portfolio(
    candidates: pd.DataFrame, prior_holdings: CarriedHoldings, mandate: Mandate
) -> pd.DataFrame:
    industry_by_code = dict(zip(candidates["ts_code"], candidates["industry"]))
    held_lots: Counter[str] = Counter()
    for code, (industry, lots) in (prior_holdings or {}).items():
        industry_by_code[code], held_lots[code] = industry, lots
    holdings = []
    for day, stocks in candidates.groupby("trade_date"):
        stock_by_code = {
            stock.ts_code: stock
            for stock in stocks.dropna(subset="ts_code").itertuples()
        }
        max_swaps = (
            mandate.in_lots(mandate.max_turnover)
            if holdings or prior_holdings is not None
            else mandate.lots
        )
        held_lots, num_swaps = _rebalance(
            held_lots, stock_by_code, industry_by_code, max_swaps, mandate
        )
        for code, lots in held_lots.items():
            metrics = (
                (stock_by_code[code].score, stock_by_code[code].volatility)
                if code in stock_by_code
                else (None, None)
            )
            holdings.append(
                (
                    day,
                    code,
                    industry_by_code[code],
                    *metrics,
                    lots / mandate.lots,
                    num_swaps / mandate.lots,
                )
            )
    return pd.DataFrame(holdings, columns=list(_COLUMNS))


def _rebalance(
    held_lots: Counter,
    stock_by_code: dict,
    industry_by_code: dict,
    max_swaps: int,
    mandate: Mandate,
) -> tuple[Counter, int]:
    """Greedily make up to ``max_swaps`` single-lot swaps, largest gain first. Cash is modelled as lots with no code."""
    ideal_lots = Counter(
        {code: stock.ideal_lots for code, stock in stock_by_code.items()}
    )
    stock_lots = [
        (code, lot)
        for code, max_lots in sorted((held_lots | ideal_lots).items())
        for lot in range(1, max_lots + 1)
    ]
    cash_lots = [(None, lot) for lot in range(1, mandate.lots + 1)]
    lots = stock_lots + cash_lots
    gains = np.array(
        [
            (
                stock_by_code[c].score - stock_by_code[c].decline * (lot - 0.5)
                if c in stock_by_code
                else 0.0
            )
            for c, lot in lots
        ]
    )
    held_mask = np.array(
        [
            lot <= (mandate.lots - held_lots.total() if c is None else held_lots[c])
            for c, lot in lots
        ]
    )
    industry_ids = {
        industry: i
        for i, industry in enumerate(
            {industry_by_code[c] for c, _ in stock_lots}, start=1
        )
    }
    group_ids = np.array(
        [industry_ids[industry_by_code[c]] for c, _ in stock_lots]
        + [0] * len(cash_lots)
    )

    num_swaps = 0
    while num_swaps < max_swaps and not held_mask.all():
        buys = np.flatnonzero(~held_mask)
        sells = np.flatnonzero(held_mask)
        has_capacity = np.bincount(
            group_ids[sells], minlength=len(industry_ids) + 1
        ) < mandate.in_lots(mandate.max_industry)
        has_capacity[0] = True
        is_feasible = has_capacity[group_ids[buys], None] | (
            group_ids[buys, None] == group_ids[sells]
        )
        swap_gains = np.where(is_feasible, gains[buys, None] - gains[sells], 0)
        buy, sell = np.unravel_index(swap_gains.argmax(), swap_gains.shape)
        if swap_gains[buy, sell] <= 1e-12:
            break
        held_mask[buys[buy]], held_mask[sells[sell]] = True, False
        num_swaps += 1
    return (
        Counter(code for (code, _), is_held in zip(stock_lots, held_mask) if is_held),
        num_swaps,
    )
