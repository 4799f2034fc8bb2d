"""Jobs for alternative scoring and selection methods, and robustness checks of the core strategy."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from factorloom.concurrency import run_concurrently
from factorloom.defaults import FACTORS, INDEX_CODE, STEP_DAYS, TOP_N
from factorloom.models import optimizer
from factorloom.operators import (
    calendars,
    cleaning,
    factors,
    fetches,
    performance,
    scoring,
    selection,
    universe,
)
from factorloom.operators.evaluation import Evaluation
from factorloom.plans.market import Market
from factorloom.schemas import PANEL_KEY
from factorloom.sources.scratch import materialize

EXTRA_FACTORS = MappingProxyType({"book_yield": "1 / pb"})
FACTOR_WEIGHTS = MappingProxyType(
    {"value": 0.4, "momentum": 0.3, "low_vol": 0.2, "book_yield": 0.1}
)


def custom_score_portfolio(
    spark: SparkSession,
    data_dir: str,
    *,
    extra_factors: Mapping[str, str] = EXTRA_FACTORS,
    weights: Mapping[str, float] = FACTOR_WEIGHTS,
    top_n: int = TOP_N,
    step_days: int = STEP_DAYS,
) -> DataFrame:
    """Build holdings from a custom weighted score, skipping dates with no scored stocks.

    ``extra_factors`` defines additional factors as SQL expressions over the cleaned close, volume, pe_ttm and pb.
    """
    clean_df = (
        Market(spark, data_dir)
        .clean()
        .withColumns({name: expr(sql) for name, sql in extra_factors.items()})
    )
    factors_df = materialize(factors.factor_table(clean_df, keep=list(extra_factors)))
    return selection.build_weighted_portfolio(factors_df, weights, top_n, step_days)


def industry_neutral_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stocks within each industry to avoid an industry tilt in the selection.

    ``peers`` is the stock count per industry and date. Stocks with a null industry form one peer group.
    """
    market = Market(spark, data_dir)
    industries = market.table("stock_profile").select("ts_code", "industry")
    factors_df = materialize(
        factors.factor_table(market.clean()).join(industries, "ts_code", "left")
    )
    return scoring.composite_scores(factors_df, within=["industry"]).selectExpr(
        "trade_date",
        "ts_code",
        "industry",
        "peers",
        *(f"standardized_{name} AS neutral_{name}" for name in FACTORS),
        "composite_score AS neutral_score",
    )


def winsorized_scores(
    spark: SparkSession, data_dir: str, *, tail: float = 0.01
) -> DataFrame:
    """Score stocks on winsorized factors, so that one bad price cannot distort a date's scores.

    Values are clipped to each date's exact ``tail`` and ``1 - tail`` percentiles. No rows are
    dropped.
    """
    scored_df = scoring.composite_scores(
        scoring.winsorize(Market(spark, data_dir).factors(), tail=tail)
    )
    clipped_exprs = (f"{name} AS clipped_{name}" for name in FACTORS)
    return scored_df.selectExpr(
        "trade_date", "ts_code", *clipped_exprs, "composite_score AS robust_score"
    )


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's approximate score percentile per date, for screening a very large universe.

    ``percentile`` is within 0.005 of the fraction of stocks with an equal or lower score on that date.
    """
    scores = (
        Market(spark, data_dir)
        .scores()
        .select("trade_date", "ts_code", "composite_score")
    )
    return scoring.with_approximate_percentile(materialize(scores), "composite_score")


def portfolio_per_index(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = TOP_N,
    step_days: int = STEP_DAYS,
) -> DataFrame:
    """Build a portfolio from each index's current constituents in a single run.

    Factors and rebalance dates are market-wide, but z-scores are computed within each index.
    """
    market = Market(spark, data_dir)
    return selection.build_portfolio_per_index(
        market.factors(),
        universe.get_current_members(market.snapshots()),
        top_n,
        step_days,
    )


def point_in_time_portfolio(
    spark: SparkSession,
    data_dir: str,
    *,
    index_code: str = INDEX_CODE,
    top_n: int = TOP_N,
    step_days: int = STEP_DAYS,
) -> DataFrame:
    """Select from point-in-time index constituents and flag holdings that survivorship bias would exclude.

    Each date uses the latest snapshot as of that date. ``still_member`` is false for stocks no longer in the index.
    """
    market = Market(spark, data_dir)
    return selection.build_point_in_time_portfolio(
        market.factors(), market.snapshots(index_code), top_n, step_days
    )


def on_time_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdings built with and without late-arriving data.

    A fetch is on time if it arrived before 09:30 on the next day. A holding's ``status`` is 'both',
    'on_time_only' or 'hindsight_only'.
    """
    market = Market(spark, data_dir)
    on_time_fetches = (
        fetches.filter_on_time(df)
        for df in (market.bar_fetches("close", "volume"), market.ratio_fetches())
    )
    on_time_factors, hindsight_factors = run_concurrently(
        spark,
        lambda: materialize(
            factors.factor_table(
                cleaning.clean(cleaning.pair_fetches(*on_time_fetches))
            )
        ),
        market.factors,
    )
    return selection.compare_holdings(
        on_time=selection.build_portfolio(on_time_factors),
        hindsight=selection.build_portfolio(hindsight_factors),
    )


def volatility_scope_holdings(
    spark: SparkSession, data_dir: str, *, top_n: int = TOP_N
) -> DataFrame:
    """Compare holdings built with per-stock and table-wide volatility windows."""
    clean_df = Market(spark, data_dir).clean(shared=True)

    def build_holdings(scope: str) -> DataFrame:
        return selection.build_portfolio(
            materialize(factors.factor_table(clean_df, volatility_scope=scope)), top_n
        )

    per_stock_df, table_wide_df = run_concurrently(
        spark, lambda: build_holdings("stock"), lambda: build_holdings("table")
    )
    return selection.compare_holdings(stock=per_stock_df, table=table_wide_df)


def buffered_portfolio(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = TOP_N,
    keep_rank: int = 2 * TOP_N,
    step_days: int = STEP_DAYS,
) -> DataFrame:
    """Reduce turnover by retaining a holding while it ranks in the top ``keep_rank`` (ten by default).

    Open slots go to the highest-ranked remaining stocks. ``held_since`` is the start of the continuous holding period.
    """
    return selection.build_buffered_portfolio(
        Market(spark, data_dir).factors(), top_n, keep_rank, step_days
    )


def constrained_portfolio_optimizer(
    spark: SparkSession,
    data_dir: str,
    *,
    step_days: int = STEP_DAYS,
    limits: Mapping[str, float] | None = None,
) -> DataFrame:
    """Optimize weights for score versus risk at each rebalance, subject to position, industry and turnover limits.

    ``limits`` overrides fields of ``optimizer.Mandate``.
    """
    market = Market(spark, data_dir)
    scored_df = scoring.composite_scores(
        calendars.filter_to_rebalance_dates(market.factors(), step_days)
    )
    return optimizer.optimize_weights(
        scored_df, market.table("stock_profile"), optimizer.Mandate(**(limits or {}))
    )


def parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    sizes: Sequence[int] = (5, 10, 20, 50),
    steps: Sequence[int] = (3, 7, 14, 30),
) -> DataFrame:
    """Build and evaluate the strategy for every combination of portfolio size and rebalance interval in one run.

    Returns one row per combination. Each has its own holdings and therefore its own start date.
    """
    market = Market(spark, data_dir)
    clean_df = market.clean("open", shared=True)
    holdings = selection.build_portfolio_variants(
        materialize(factors.factor_table(clean_df)), sizes, steps
    )
    variants_sql = ", ".join(
        f"struct({size} AS top_n, {step} AS step_days)"
        for size in sizes
        for step in steps
    )
    targets = holdings.selectExpr(
        "struct(top_n, step_days) AS portfolio_id", *PANEL_KEY, "weight"
    ).unionByName(
        spark.sql(f"SELECT explode(array({variants_sql})) AS portfolio_id"),
        allowMissingColumns=True,
    )
    evaluation = Evaluation.prepare(targets, clean_df, market.benchmark())
    counts = evaluation.targets.groupBy("portfolio_id").agg(
        expr("count(ts_code) AS holdings"),
        expr("count(DISTINCT trade_date) AS signal_dates"),
    )
    return counts.join(
        performance.summarize(evaluation.values()), "portfolio_id", "left"
    ).select(
        "portfolio_id.*",
        "holdings",
        "signal_dates",
        "start_date",
        "final_value",
        "return_pct",
        "benchmark_return_pct",
        "excess_return_pct",
    )
