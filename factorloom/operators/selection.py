"""Portfolio construction from factor scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, expr, lit

from factorloom.defaults import FACTORS, STEP_DAYS, TOP_N
from factorloom.errors import NoDataError
from factorloom.functions.numbers import double
from factorloom.operators.calendars import (
    distinct_dates_array,
    date_grid,
    build_date_grids,
    broadcast_join_by_date,
    filter_to_rebalance_dates,
)
from factorloom.operators.ordering import top_n_per_group
from factorloom.operators.scoring import composite_scores, standardize, weighted_score
from factorloom.schemas import PANEL_KEY
from factorloom.sources.scratch import materialize


def require_factors(factors: DataFrame) -> DataFrame:
    """Return ``factors``, or raise ``NoDataError`` if it is empty and therefore has no rebalance dates."""
    if factors.isEmpty():
        raise NoDataError(
            "no rebalance date has factor rows; is the history longer than the factors' look-back?"
        )
    return factors


def select_top_stocks(
    scored: DataFrame,
    score_col: str,
    top_n: int = TOP_N,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Select the ``top_n`` highest-scoring stocks per date, adding their rank (``place``) and an equal ``weight``.

    Ties are broken by ascending stock code. Null scores are excluded, so a date without scores returns
    no rows. The weight is 1 / ``top_n`` even if fewer stocks qualify; the remainder is held in cash.
    """
    candidates = scored.filter(f"{score_col} IS NOT NULL")
    top_stocks = top_n_per_group(
        candidates, [*group_cols, "trade_date"], [desc(score_col), "ts_code"], top_n
    )
    return top_stocks.selectExpr("*", f"{double(1 / top_n)} AS weight")


def build_portfolio(
    factors: DataFrame,
    top_n: int = TOP_N,
    step_days: int = STEP_DAYS,
    names: Sequence[str] = FACTORS,
    dates: DataFrame | None = None,
) -> DataFrame:
    """Build an equal-weight portfolio of the stocks with the highest summed z-scores on each rebalance date.

    Rebalance on the ``trade_date`` values of ``dates`` if provided, otherwise on the ``step_days`` grid.
    """
    calendar = (
        date_grid(factors, step_days)
        if dates is None
        else dates.select("trade_date").distinct()
    )
    scored = composite_scores(
        broadcast_join_by_date(factors, calendar, "left_semi"), names
    )
    return select_top_stocks(scored, "composite_score", top_n).select(
        *PANEL_KEY, "weight"
    )


def build_weighted_portfolio(
    factors: DataFrame,
    weights: Mapping[str, float],
    top_n: int = TOP_N,
    step_days: int = STEP_DAYS,
) -> DataFrame:
    """Like ``build_portfolio``, but rank by a weighted sum of factor columns, all of which must be non-null."""
    scored = standardize(filter_to_rebalance_dates(factors, step_days), list(weights))
    top_stocks = select_top_stocks(
        scored.withColumn("score", weighted_score(weights)), "score", top_n
    )
    return top_stocks.select("trade_date", "ts_code", "score", "weight")


def build_portfolio_variants(
    factors: DataFrame, top_n_values: Sequence[int], step_days_values: Sequence[int]
) -> DataFrame:
    """Build holdings for every combination of ``top_n`` and ``step_days``, ranking each date's stocks only once."""
    grids = build_date_grids(factors, step_days_values)
    scored = composite_scores(broadcast_join_by_date(factors, grids, "left_semi"))
    ranked = select_top_stocks(scored, "composite_score", max(top_n_values)).select(
        *PANEL_KEY, "place"
    )
    return (
        broadcast_join_by_date(ranked, grids)
        .withColumn("top_n", explode(lit(list(top_n_values))))
        .filter("place <= top_n")
        .selectExpr("top_n", "step_days", *PANEL_KEY, "1 / top_n AS weight")
    )


def build_portfolio_per_index(
    factors: DataFrame,
    members: DataFrame,
    top_n: int = TOP_N,
    step_days: int = STEP_DAYS,
) -> DataFrame:
    """Score and select stocks within each index. ``members`` has one row per ``index_code`` and ``code``."""
    constituents = members.selectExpr("index_code", "code AS ts_code")
    candidates = materialize(
        filter_to_rebalance_dates(factors, step_days).join(constituents, "ts_code")
    )
    top_stocks = select_top_stocks(
        composite_scores(candidates, within=["index_code"]),
        "composite_score",
        top_n,
        ["index_code"],
    )
    return top_stocks.selectExpr(
        "index_code", "trade_date", "ts_code", "composite_score AS score", "weight"
    )


def build_point_in_time_portfolio(
    factors: DataFrame,
    snapshots: DataFrame,
    top_n: int = TOP_N,
    step_days: int = STEP_DAYS,
) -> DataFrame:
    """Select from an index's members as of each rebalance date to avoid survivorship bias.

    ``snapshots`` holds all membership snapshots of a single index; ``still_member`` refers to the latest one.
    """
    asof_snapshots = (
        date_grid(factors, step_days)
        .withColumn("published", distinct_dates_array(snapshots, "snapshot_date"))
        .selectExpr(
            "trade_date",
            "array_max(filter(published, day -> day <= trade_date)) AS snapshot_date",
            "array_max(published) AS last_snapshot",
        )
    )
    membership_dates = snapshots.groupBy(expr("code AS ts_code")).agg(
        expr("collect_set(snapshot_date) AS listed")
    )
    candidates = materialize(
        broadcast_join_by_date(factors, asof_snapshots)
        .join(membership_dates, "ts_code")
        .filter("array_contains(listed, snapshot_date)")
        .selectExpr(
            *factors.columns,
            "snapshot_date",
            "array_contains(listed, last_snapshot) AS still_member",
        )
    )
    top_stocks = select_top_stocks(
        composite_scores(candidates), "composite_score", top_n
    )
    return top_stocks.selectExpr(
        "trade_date",
        "ts_code",
        "snapshot_date",
        "composite_score AS score",
        "weight",
        "still_member",
    )


def build_buffered_portfolio(
    factors: DataFrame,
    top_n: int = TOP_N,
    keep_rank: int = 2 * TOP_N,
    step_days: int = STEP_DAYS,
) -> DataFrame:
    """Retain holdings that rank within ``keep_rank`` and fill open slots with the highest-ranked remaining stocks.

    Each rebalance depends on the previous one, but only a date's top ``keep_rank`` stocks are eligible. The
    universe is filtered to those in parallel, so the sequential fold processes only that many entries per date.
    """
    if keep_rank < top_n:
        raise ValueError(f"keep_rank must be at least top_n, but {keep_rank} < {top_n}")
    ranked = select_top_stocks(
        composite_scores(filter_to_rebalance_dates(factors, step_days)),
        "composite_score",
        keep_rank,
    )
    entry_expr = "struct(place AS score_rank, ts_code, trade_date)"
    rankings = ranked.groupBy("trade_date").agg(
        expr(f"sort_array(collect_list({entry_expr})) AS ranking")
    )
    held_since_expr = "get(filter(element_at(baskets, -1), held -> held.ts_code = stock.ts_code), 0).held_since"
    # The field order makes these structs sort existing holdings first, then by ascending rank.
    candidates_expr = f"""
        transform(day.ranking, stock -> struct(
            {held_since_expr} IS NULL AS is_new, stock.score_rank AS score_rank, stock.ts_code AS ts_code,
            stock.trade_date AS trade_date, coalesce({held_since_expr}, stock.trade_date) AS held_since))"""
    holding_type = "STRUCT<is_new: BOOLEAN, score_rank: INT, ts_code: STRING, trade_date: DATE, held_since: DATE>"
    rebalance_expr = f"""
        aggregate(days, CAST(array(array()) AS ARRAY<ARRAY<{holding_type}>>),
            (baskets, day) -> concat(baskets, array(slice(sort_array({candidates_expr}), 1, {top_n}))))"""
    return (
        rankings.selectExpr(
            "sort_array(collect_list(struct(trade_date, ranking))) AS days"
        )
        .selectExpr(f"inline(flatten({rebalance_expr}))")
        .selectExpr(
            "trade_date",
            "ts_code",
            "score_rank",
            f"{double(1 / top_n)} AS weight",
            "held_since",
        )
    )


def compare_holdings(**portfolios: DataFrame) -> DataFrame:
    """Compare two named portfolios, giving each holding a ``status`` of 'both' or '<name>_only'."""
    first, second = (
        df.selectExpr(*PANEL_KEY, f"'{name}_only' AS status")
        for name, df in portfolios.items()
    )
    status = expr("IF(count(*) = 2, 'both', max(status)) AS status")
    return first.union(second).groupBy("trade_date", "ts_code").agg(status)


def diff_holdings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Label each holding in either portfolio 'added', 'kept' or 'removed', with its score and weight from ``new``."""
    joined = new.join(
        old.selectExpr(*PANEL_KEY, "true AS was_held"), list(PANEL_KEY), "full"
    )
    action_expr = "CASE WHEN weight IS NULL THEN 'removed' WHEN was_held THEN 'kept' ELSE 'added' END AS action"
    return joined.selectExpr(
        "trade_date", "ts_code", action_expr, "composite_score AS score", "weight"
    )
