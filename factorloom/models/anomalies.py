"""Anomaly detection for bars that are valid but implausible, such as a provisional close that is one percent off.

Each fetch is described by signals that are stable on clean data, mostly because they are consistency checks
between fields. The model holds the centre and spread of each signal per industry, estimated from
percentiles to be robust to outliers. A fetch's score is its largest absolute deviation from the centre, scaled
by the spread combined with the signal's noise floor.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from factorloom.functions.numbers import double
from factorloom.operators.bars import QUALITY_RULES
from factorloom.operators.factors import STOCK_WINDOW
from factorloom.partitioning import disable_broadcast, repartition_by_keys
from factorloom.schemas import FETCH_ORDER, PANEL_KEY

THRESHOLD = 5.0


class Signal(NamedTuple):
    """SQL expressions for a signal and its noise floor, which covers two-decimal rounding or rare genuine moves."""

    formula: str
    noise: str


SIGNALS = {
    "price_spike": Signal("ln(try_divide(close, usual_close))", "0.05D"),
    "day_range": Signal("ln(try_divide(high, low))", "0.05D"),
    "traded_price": Signal("ln(try_divide(amount, volume * close))", "0.03D"),
    "activity": Signal("ln(try_divide(volume, usual_volume))", "0.2D"),
    "share_count": Signal(
        "ln(try_divide(volume, turnover * usual_shares))",
        "try_divide(0.003D, turnover)",
    ),
    "stated_move": Signal(
        "pct_change / 100 - try_divide(change, close - change)",
        "try_divide(0.005D, close)",
    ),
    "continuity": Signal(
        "array_min(transform(closes_before, c -> abs(try_divide(close - change, c) - 1)))",
        "try_divide(0.005D, close)",
    ),
}

# The distance between the 10th and 90th percentile of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563
_MIN_SPREAD = 1e-4


def compute_fetch_signals(bars: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the signals for each distinct fetch, with its stock's industry and whether it violates a quality rule."""
    baselines = _compute_baselines(bars).join(
        profiles.select("ts_code", "industry"), "ts_code", "left"
    )
    violation_expr = " OR ".join(f"({rule})" for rule in QUALITY_RULES.values())
    return (
        bars.distinct()
        .join(disable_broadcast(baselines), list(PANEL_KEY))
        .selectExpr(
            "row_id",
            *PANEL_KEY,
            "industry",
            "row_id = current_row_id AS is_current",
            f"coalesce({violation_expr}, false) AS breaks_rule",
            *(f"{signal.formula} AS {name}" for name, signal in SIGNALS.items()),
            *(f"{signal.noise} AS {name}_noise" for name, signal in SIGNALS.items()),
        )
    )


def fit_normal_ranges(signals: DataFrame) -> DataFrame:
    """Estimate ``<signal>_centre`` and ``<signal>_spread`` per industry, treating a null industry as its own group.

    Only the latest fetch of each bar is used, so frequently polled stocks are not overweighted.
    """
    deciles = (
        expr(f"percentile_approx({name}, array(0.1D, 0.5D, 0.9D), 200) AS {name}")
        for name in SIGNALS
    )
    range_exprs = []
    for name in SIGNALS:
        spread_expr = f"({name}[2] - {name}[0]) / {double(_NORMAL_INTERDECILE_RANGE)}"
        range_exprs += [
            f"{name}[1] AS {name}_centre",
            f"greatest({spread_expr}, {double(_MIN_SPREAD)}) AS {name}_spread",
        ]
    return (
        signals.filter("is_current")
        .groupBy("industry")
        .agg(*deciles)
        .selectExpr("industry", *range_exprs)
    )


def score_anomalies(
    signals: DataFrame, ranges: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each fetch's anomaly ``score``, its highest-scoring ``signal``, and whether it exceeds the threshold."""
    deviations = ", ".join(
        f"struct(abs({name} - {name}_centre) / hypot({name}_spread, {name}_noise) AS score, '{name}' AS signal)"
        for name in SIGNALS
    )
    joined = signals.join(
        ranges.withColumnRenamed("industry", "kind"), expr("industry <=> kind"), "left"
    )
    return joined.selectExpr("*", f"greatest({deviations}) AS worst").selectExpr(
        "row_id",
        *PANEL_KEY,
        "industry",
        "coalesce(worst.score, 0) AS score",
        "IF(worst.score IS NULL, NULL, worst.signal) AS signal",
        f"coalesce(worst.score, 0) > {double(threshold)} AS is_anomaly",
        "breaks_rule",
        "is_current",
    )


def _compute_baselines(bars: DataFrame) -> DataFrame:
    """Compute median baselines and the previous weekday's close for each stock and date.

    Both the first and last reported previous close are returned, since prices are restated after dividends.
    """
    fetch_struct = f"struct({', '.join(FETCH_ORDER)}, IF(close > 0, close, NULL) AS close, volume, turnover)"
    daily_bars = bars.groupBy(*PANEL_KEY).agg(
        expr(f"min({fetch_struct}).close AS first_close"),
        expr(f"max({fetch_struct}) AS bar"),
    )
    ordered_window = f"OVER ({STOCK_WINDOW})"
    unbounded_window = "OVER (PARTITION BY ts_code)"
    is_consecutive = f"datediff(trade_date, lag(trade_date) {ordered_window}) = IF(weekday(trade_date) = 0, 3, 1)"
    baselines = repartition_by_keys(daily_bars, "ts_code").selectExpr(
        *PANEL_KEY,
        "bar.row_id AS current_row_id",
        f"IF({is_consecutive}, lag(array(first_close, bar.close)) {ordered_window}, NULL) AS closes_before",
        f"sort_array(collect_list(bar.close) OVER ({STOCK_WINDOW} ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)) AS nearby",
        f"median(bar.volume) {unbounded_window} AS usual_volume",
        f"median(try_divide(bar.volume, bar.turnover)) {unbounded_window} AS usual_shares",
    )
    # The centred rolling median follows a level shift but ignores a transient spike.
    return baselines.selectExpr(
        "* EXCEPT (nearby)", "get(nearby, int((size(nearby) - 1) / 2)) AS usual_close"
    )
