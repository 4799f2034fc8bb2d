"""Operators for portfolios supplied as rows of stock, signal date and target weight.

A basket is a portfolio's set of rows for one date. Each basket fully replaces the previous one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from factorloom.defaults import FACTORS
from factorloom.functions.numbers import double
from factorloom.operators.calendars import (
    distinct_dates_array,
    as_of_join,
    count_dates_through,
    broadcast_join_by_date,
)
from factorloom.partitioning import disable_broadcast
from factorloom.schemas import PANEL_KEY
from factorloom.sources.scratch import materialize

BASKET_KEY = ("portfolio_id", "trade_date")


def deduplicate_targets(raw_targets: DataFrame) -> DataFrame:
    """Keep the latest weight by ``row_id`` for each portfolio, date and stock, using 0 if it is null."""
    return raw_targets.groupBy(*BASKET_KEY, "ts_code").agg(
        expr("coalesce(max_by(weight, row_id), 0) AS weight")
    )


def collect_basket_maps(targets: DataFrame) -> DataFrame:
    """Collect each basket into a stock-to-weight map for display and export. Other operators use long format."""
    return targets.groupBy(*BASKET_KEY).agg(
        expr(
            "map_from_entries(sort_array(collect_list(struct(ts_code, weight)))) AS weights"
        ),
        expr("count(*) AS stocks"),
        expr("sum(weight) AS invested"),
    )


def get_active_targets(targets: DataFrame) -> DataFrame:
    """Return nonzero targets with the ``next_date`` on which their basket is replaced (null for the last basket)."""
    next_date_sql = "lead(trade_date) OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS next_date"
    baskets = targets.select(*BASKET_KEY).distinct().selectExpr("*", next_date_sql)
    return targets.filter("weight != 0").join(
        disable_broadcast(baskets), list(BASKET_KEY)
    )


def position_exits(targets: DataFrame) -> DataFrame:
    """Return the positions closed by each basket, with the start date of their continuous holding period."""
    position_window = "OVER (PARTITION BY portfolio_id, ts_code ORDER BY trade_date)"
    transitions = get_active_targets(targets).selectExpr(
        "*",
        f"IF(lag(next_date) {position_window} <=> trade_date, NULL, trade_date) AS entered",
        f"NOT lead(trade_date) {position_window} <=> next_date AS is_dropped",
    )
    holding_periods = transitions.selectExpr(
        "*", f"max(entered) {position_window} AS held_since"
    )
    return holding_periods.filter("is_dropped").selectExpr(
        "portfolio_id",
        "next_date AS trade_date",
        "ts_code",
        "trade_date AS previous_date",
        "weight AS previous_weight",
        "held_since",
    )


def compute_factor_exposure(
    targets: DataFrame, scores: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Compute each basket's factor exposures as the weighted sum of its stocks' latest z-scores.

    The as-of lookup runs once per stock and date, regardless of how many portfolios hold the stock.
    """
    holdings = targets.filter("weight != 0")
    zscore_fields = ", ".join(
        f"coalesce(standardized_{name}, 0) AS {name}" for name in factors
    )
    latest_scores = as_of_join(
        holdings.select(*PANEL_KEY).distinct(),
        scores.selectExpr(*PANEL_KEY, f"struct({zscore_fields}) AS z"),
        ["z"],
    )
    scored_targets = targets.join(latest_scores, list(PANEL_KEY), "left")
    return scored_targets.groupBy(*BASKET_KEY).agg(
        expr("count_if(weight != 0 AND z IS NOT NULL) AS covered_stocks"),
        expr("sum(IF(z IS NULL, 0, weight)) AS covered_weight"),
        *(
            expr(f"coalesce(sum(weight * z.{name}), 0) AS {name}_exposure")
            for name in factors
        ),
    )


def find_crowded_stocks(targets: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find stocks that account for at least ``min_share`` of a month's long targets by count.

    Counts are exact: they are combined map-side, and deduplicating the targets already costs more than
    a heavy-hitter sketch would save.
    """
    long_targets = targets.filter("weight > 0").selectExpr(
        "trunc(trade_date, 'month') AS trade_date", "ts_code"
    )
    counts = materialize(
        long_targets.groupBy("trade_date", "ts_code").agg(expr("count(*) AS picks"))
    )
    totals = counts.groupBy("trade_date").agg(expr("sum(picks) AS total_picks"))
    crowded = broadcast_join_by_date(counts, totals).filter(
        f"picks / total_picks >= {double(min_share)}"
    )
    return crowded.selectExpr(
        "trade_date AS month_start", "ts_code", "total_picks", "picks"
    )


def basket_moves(
    standing: DataFrame, bars: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Compute the weighted ``pct_change`` of the latest prior basket for each date in the deduplicated ``bars``.

    ``standing`` is the output of ``get_active_targets``. Pass a ``calendar`` of bar dates to scan ``bars`` only once.
    """
    intervals = standing.withColumn(
        "dates", distinct_dates_array(bars if calendar is None else calendar)
    ).withColumns(
        {
            "skipped": count_dates_through("dates", "trade_date"),
            "reached": count_dates_through("dates", "next_date"),
        }
    )
    active_dates_sql = (
        "slice(dates, skipped + 1, coalesce(reached, size(dates)) - skipped)"
    )
    daily_targets = intervals.selectExpr(
        "portfolio_id",
        "ts_code",
        "weight",
        "trade_date AS signal_date",
        f"explode({active_dates_sql}) AS day",
    )
    quotes = bars.filter("pct_change IS NOT NULL").selectExpr(
        "ts_code", "trade_date AS day", "pct_change"
    )
    return (
        disable_broadcast(daily_targets)
        .join(quotes, ["ts_code", "day"])
        .groupBy("portfolio_id", expr("day AS trade_date"), "signal_date")
        .agg(
            expr("count(*) AS quoted_stocks"),
            expr("sum(weight * pct_change) AS move_pct"),
        )
    )
