"""Historical simulation of basket losses, using recent returns as scenarios."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from factorloom.functions.numbers import double
from factorloom.operators.baskets import BASKET_KEY
from factorloom.partitioning import disable_broadcast, shuffles_sized_for
from factorloom.sources.scratch import materialize

WINDOW_DAYS = 90
MIN_RETURNS = 20

# Adding the return history makes each row many times larger, so use smaller shuffle partitions than usual.
_TARGET_TASK_BYTES = 16 * 2**20


def with_return_history(positions_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Add ``history``: the stock's return, or null, for each calendar day of the window ending on the position's date.

    ``series_df`` is the output of ``factors.collect_return_series``. It is split into overlapping two-window
    segments, so each position needs one equi-join and a slice. Positions with no matching segment are dropped.
    """
    keyed_df = positions_df.selectExpr(
        "*", f"floor(unix_date(trade_date) / {WINDOW_DAYS}) AS stretch"
    )
    history_expr = f"slice(returns, pmod(unix_date(trade_date), {WINDOW_DAYS}) + 2, {WINDOW_DAYS}) AS history"
    return keyed_df.join(
        disable_broadcast(_stretches(series_df)), ["ts_code", "stretch"]
    ).selectExpr(*positions_df.columns, history_expr)


def value_at_risk(
    targets_df: DataFrame, series_df: DataFrame, tail: float = 0.05
) -> DataFrame:
    """Compute each basket's one-day historical value at risk and expected shortfall, as fractions of its value.

    Over the worst ``tail`` fraction of recent days, rounded up, ``value_at_risk`` is the minimum loss and
    ``expected_shortfall`` is the mean loss. A missing return is treated as zero, and ``covered_weight`` is the
    total weight of the stocks with at least one return. Every basket gets a row; both risk measures are null
    if ``scenarios`` is below ``MIN_RETURNS``. ``targets_df`` is read more than once.
    """
    if not 0 < tail <= 1:
        raise ValueError(f"tail must be above 0 and at most 1, not {tail}")
    positions_df = with_return_history(targets_df.filter("weight != 0"), series_df)
    # One sum per day in wide format keeps each basket to one shuffle row and still allows map-side aggregation.
    loss_exprs = ", ".join(
        f"0 - sum(weight * history[{day}])" for day in range(WINDOW_DAYS)
    )
    losses_df = positions_df.groupBy(*BASKET_KEY).agg(
        expr(f"array({loss_exprs}) AS losses"),
        expr(
            "sum(weight) FILTER (WHERE array_max(history) IS NOT NULL) AS covered_weight"
        ),
    )
    scenarios_df = losses_df.withColumn(
        "scenarios", expr("bigint(size(array_compact(losses)))")
    )
    tail_losses_expr = (
        f"slice(sort_array(losses, false), 1, ceil(scenarios * {double(tail)} - 1e-9))"
    )
    risk_df = scenarios_df.withColumn(
        "worst", expr(f"IF(scenarios >= {MIN_RETURNS}, {tail_losses_expr}, NULL)")
    ).selectExpr(
        *BASKET_KEY,
        "scenarios",
        "covered_weight",
        "array_min(worst) AS value_at_risk",
        "aggregate(worst, 0D, (total, loss) -> total + loss) / size(worst) AS expected_shortfall",
    )
    with shuffles_sized_for(
        targets_df.sparkSession, targets_df.count(), _TARGET_TASK_BYTES
    ):
        all_baskets_df = materialize(risk_df).unionByName(
            targets_df.select(*BASKET_KEY), allowMissingColumns=True
        )
    return all_baskets_df.groupBy(*BASKET_KEY).agg(
        *(
            expr(f"coalesce(max({name}), 0) AS {name}")
            for name in ("scenarios", "covered_weight")
        ),
        *(
            expr(f"max({name}) AS {name}")
            for name in ("value_at_risk", "expected_shortfall")
        ),
    )


def _stretches(series_df: DataFrame) -> DataFrame:
    """Split each stock's null-padded daily returns into two-window segments; ``stretch`` indexes the second window."""
    indexed_df = series_df.selectExpr(
        "*", f"floor(days[0] / {WINDOW_DAYS}) AS earliest"
    )
    gap_expr = (
        f"int(day - 1 - IF(i = 0, (earliest - 1) * {WINDOW_DAYS} - 1, days[i - 1]))"
    )
    padded_expr = f"flatten(transform(days, (day, i) -> array_append(array_repeat(double(NULL), {gap_expr}), returns[i])))"
    daily_df = indexed_df.selectExpr(
        "*",
        f"concat({padded_expr}, array_repeat(double(NULL), {2 * WINDOW_DAYS})) AS daily",
    )
    segment_expr = f"explode(sequence(earliest, floor(array_max(days) / {WINDOW_DAYS}) + 1)) AS stretch"
    returns_expr = f"slice(daily, int(stretch - earliest) * {WINDOW_DAYS} + 1, {2 * WINDOW_DAYS}) AS returns"
    return daily_df.selectExpr("*", segment_expr).selectExpr(
        "ts_code", "stretch", returns_expr
    )
