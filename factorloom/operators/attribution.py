"""Attribution of portfolio excess returns to industry allocation and stock selection (Brinson and Fachler, 1985)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from factorloom.operators.calendars import broadcast_join_by_date
from factorloom.partitioning import lookup_table
from factorloom.sources.scratch import materialize


def compute_brinson_attribution(
    position_returns: DataFrame, industry_returns: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute mean ``active_weight`` and total ``allocation`` and ``selection`` effects per portfolio and industry.

    ``position_returns`` comes from ``Evaluation.overnight_moves`` and ``industry_returns`` from
    ``series.compute_industry_returns``. Allocation is the active weight times the industry's excess return over the
    market. Selection is the holdings' weighted excess return over their industry. Stocks without an industry are
    grouped together, and an industry missing from the market on a given day is assumed to earn the market return.
    Daily effects are summed, not compounded.
    """
    market = industry_returns.groupBy("trade_date").agg(
        expr("sum(market_value) AS whole_value"),
        expr("sum(market_value * index_return) / sum(market_value) AS market_return"),
    )
    market_weights = broadcast_join_by_date(industry_returns, market).selectExpr(
        "*", "market_value / whole_value AS share"
    )
    market_weights = lookup_table(market_weights, "96 + octet_length(industry)")
    holdings = materialize(
        position_returns.join(profiles.select("ts_code", "industry"), "ts_code", "left")
        .groupBy("portfolio_id", "trade_date", "industry")
        .agg(
            expr("coalesce(sum(weight), 0) AS weight"),
            expr("coalesce(sum(weight * move), 0) AS earned"),
        )
    )

    # Both effects are linear in the portfolio and market weights, so each contribution is computed separately.
    joined = holdings.join(
        market_weights.select("trade_date", "industry", "index_return"),
        ["trade_date", "industry"],
        "left",
    )
    portfolio_effects = broadcast_join_by_date(joined, market, "left").selectExpr(
        "portfolio_id",
        "industry",
        "weight",
        "weight * coalesce(index_return - market_return, 0) AS allocation",
        "earned - weight * coalesce(index_return, market_return, 0) AS selection",
    )
    portfolio_dates = holdings.select("portfolio_id", "trade_date").distinct()
    market_effects = portfolio_dates.join(market_weights, "trade_date").selectExpr(
        "portfolio_id",
        "industry",
        "-share",
        "-share * (index_return - market_return)",
        "0D",
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("weight", "allocation", "selection")
    )
    effects = (
        portfolio_effects.union(market_effects)
        .groupBy("portfolio_id", "industry")
        .agg(*sum_exprs)
    )
    return effects.join(
        portfolio_dates.groupBy("portfolio_id").count(), "portfolio_id"
    ).selectExpr(
        "portfolio_id",
        "industry",
        "weight / count AS active_weight",
        "allocation",
        "selection",
    )
