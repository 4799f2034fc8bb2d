"""Core strategy: hold the top five stocks by composite value, momentum and low-volatility score."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, map_filter, map_from_arrays

from factorloom.concurrency import run_concurrently
from factorloom.defaults import (
    CAPITAL,
    END_DATE,
    FACTORS,
    INDEX_CODE,
    LOOKBACK,
    START_DATE,
    STEP_DAYS,
    TOP_N,
)
from factorloom.functions.text import date_text
from factorloom.operators import (
    bars,
    calendars,
    cleaning,
    evaluation,
    factors,
    performance,
    scoring,
    selection,
)
from factorloom.plans import stages
from factorloom.plans.market import Market
from factorloom.schemas import PANEL_KEY, RATIOS
from factorloom.sources import provider_files
from factorloom.sources.scratch import materialize
from factorloom.sources.tables import OutputFolder

log = logging.getLogger(__name__)

_SUMMARY_LOG_FORMAT = (
    "value from %(initial_text)s to %(final_text)s: "
    "return %(return_text)s, benchmark %(benchmark_text)s, excess %(excess_text)s"
)


def clean_panel(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Join bars to ratios, drop incomplete rows, impute nulls, remove outliers, and write 'clean_data' as CSV.

    Returns one row per stock and date, with an estimated ``market_cap``. Output files are sorted by date and code.
    """
    output = OutputFolder(spark, output_dir)
    stages.clean(output, data_dir)
    return output.read("clean_data")


def impute_daily_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ratios are imputed with the daily median during cleaning, before outlier removal.

    Returns one row per stock and date with a complete bar and a ratio row, including the median and an
    imputation flag for each ratio.
    """
    panel = cleaning.drop_incomplete(Market(spark, data_dir).panel("close", "volume"))
    return cleaning.fill_with_medians(
        materialize(panel.select(*PANEL_KEY, *RATIOS))
    ).selectExpr(
        *PANEL_KEY,
        *RATIOS,
        "pe_ttm_median AS pe_median",
        "pb_median",
        "pe_ttm_filled AS pe_filled",
        "pb_filled",
    )


def simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cleaned row's simple return and the forward returns used to evaluate factors.

    Offsets are measured in cleaned rows per stock. A forward return is null unless both closes are positive.
    """
    returns = factors.with_forward_returns(
        factors.with_returns(Market(spark, data_dir).clean())
    )
    forward_cols = (f"forward_{horizon}" for horizon in factors.FORWARD_HORIZONS)
    return returns.select(
        *PANEL_KEY, "previous_date", "simple_return", *forward_cols, "forward_5_date"
    )


def factor_table(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: int = LOOKBACK,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute value, momentum and low volatility for every stock and date, and write 'factor_data' as CSV.

    All three factors are required, so each stock's first ``lookback`` rows are dropped. Logs the row count.
    """
    factors_df = factors.factor_table(Market(spark, data_dir).clean(), lookback)
    return OutputFolder(spark, output_dir).publish("factor_data", factors_df)


def table_order_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: int = LOOKBACK,
    output_dir: str | None = None,
) -> DataFrame:
    """Write 'factor_data' with volatility computed over a table-wide rolling window, to match legacy results.

    Rows are ordered by date and then code, so the window spans multiple stocks. Value and momentum are unchanged.
    """
    factors_df = factors.factor_table(
        Market(spark, data_dir).clean(), lookback, volatility_scope="table"
    )
    return OutputFolder(spark, output_dir).publish("factor_data", factors_df)


def composite_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the factors cross-sectionally on each date and sum them into a composite score.

    A factor contributes 0 on dates where it has zero variance or there is only one stock.
    """
    standardized_cols = (f"standardized_{name}" for name in FACTORS)
    return (
        Market(spark, data_dir)
        .scores()
        .select("trade_date", "ts_code", *standardized_cols, "composite_score")
    )


def rebalance_dates(
    spark: SparkSession, data_dir: str, *, step_days: int = STEP_DAYS
) -> DataFrame:
    """Build the rebalance calendar. Raises ``NoDataError`` if there are no rebalance dates.

    Returns one row every ``step_days`` calendar days from the first factor date, skipping dates without factors.
    """
    return calendars.build_rebalance_calendar(
        selection.require_factors(Market(spark, data_dir).factors()), step_days
    )


def date_grid(
    spark: SparkSession, data_dir: str, *, step_days: int = STEP_DAYS
) -> DataFrame:
    """List scheduled rebalance dates with their candidate counts, to identify those on non-trading days."""
    grid = calendars.compute_grid_coverage(
        factors.factor_table(Market(spark, data_dir).clean()), step_days
    )
    return grid.withColumn("date_text", date_text("trade_date"))


def rebalance_candidates(
    spark: SparkSession, data_dir: str, *, step_days: int = STEP_DAYS
) -> DataFrame:
    """Return every candidate's factors and score on each rebalance date, to explain the selection."""
    scored_df = scoring.composite_scores(
        calendars.filter_to_rebalance_dates(
            Market(spark, data_dir).factors(), step_days
        )
    )
    return scored_df.select("trade_date", "ts_code", *FACTORS, "composite_score")


def build_portfolio(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = TOP_N,
    step_days: int = STEP_DAYS,
    volatility_scope: str = "stock",
    output_dir: str | None = None,
) -> DataFrame:
    """Select the top-scoring stocks on each rebalance date and write 'portfolio_holding' as CSV.

    Raises ``NoDataError`` if no rebalance date has factors.
    """
    holdings = _build_strategy_holdings(
        Market(spark, data_dir).clean(), top_n, step_days, volatility_scope
    )
    return OutputFolder(spark, output_dir).publish("portfolio_holding", holdings)


def held_stock_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = TOP_N,
    step_days: int = STEP_DAYS,
) -> DataFrame:
    """Extract all cleaned bars for stocks the strategy ever holds, as a price feed for other tools."""
    clean_df = Market(spark, data_dir).clean("open", "high", "low", shared=True)
    held_bars = evaluation.filter_to_target_stocks(
        clean_df, _build_strategy_holdings(clean_df, top_n, step_days)
    )
    return held_bars.select(*PANEL_KEY, "open", "high", "low", "close", "volume")


def carry_forward_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each stock's close across market dates on which it has no cleaned bar.

    Market dates are those with any price or a benchmark close. ``stale_days`` is the age of the price.
    """
    market = Market(spark, data_dir)
    return evaluation.carry_forward_prices(market.clean(), market.benchmark())


def evaluate_portfolio(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = TOP_N,
    step_days: int = STEP_DAYS,
    volatility_scope: str = "stock",
    capital: float = CAPITAL,
) -> DataFrame:
    """Compare the strategy's daily net asset value (NAV) with the benchmark, both raw and rebased to 100.

    The curve starts once the benchmark and every stock that is ever held have a price. ``excess`` is the
    difference between the two rebased curves, in points.
    """
    return _build_strategy_curves(
        Market(spark, data_dir), top_n, step_days, capital, volatility_scope
    ).drop("portfolio_id")


def evaluate_table_order_strategy(
    spark: SparkSession,
    data_dir: str,
    *,
    volatility_scope: str = "table",
    top_n: int = TOP_N,
    step_days: int = STEP_DAYS,
    capital: float = CAPITAL,
) -> DataFrame:
    """Evaluate the strategy with table-wide volatility against the per-stock baseline.

    Returns the ``evaluate_portfolio`` columns plus ``per_stock_nav``, the baseline NAV on the same date, if any.
    Each strategy has its own calendar. Logs the initial value, final value and returns.
    """
    market = Market(spark, data_dir)
    clean_df = market.clean("open", shared=True)
    tasks = (
        partial(_build_strategy_holdings, clean_df, top_n, step_days, scope)
        for scope in (volatility_scope, "stock")
    )
    holdings, baseline_holdings = run_concurrently(spark, *tasks)
    targets = holdings.selectExpr("0 AS portfolio_id", "*").union(
        baseline_holdings.selectExpr("1", "*")
    )
    curves = materialize(
        evaluation.Evaluation.prepare(
            targets, clean_df, market.benchmark(), capital
        ).curves()
    )
    curve = curves.filter("portfolio_id = 0")
    if summary := _build_report(curve).first():
        log.info(_SUMMARY_LOG_FORMAT, summary.asDict())
    baseline_nav = curves.filter("portfolio_id = 1").selectExpr(
        "trade_date", "nav AS per_stock_nav"
    )
    return calendars.broadcast_join_by_date(
        curve.drop("portfolio_id"), baseline_nav, "left"
    )


def performance_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = TOP_N,
    step_days: int = STEP_DAYS,
    volatility_scope: str = "stock",
    capital: float = CAPITAL,
) -> DataFrame:
    """Report the strategy's total, benchmark and excess return, as numbers and as display text.

    Returns one row, or none if there is no benchmark. If a curve does not start above zero, the returns are null
    and a warning is logged.
    """
    return _build_report(
        _build_strategy_curves(
            Market(spark, data_dir), top_n, step_days, capital, volatility_scope
        )
    )


def files_to_holdings(
    spark: SparkSession,
    data_dir: str,
    *,
    index_code: str = INDEX_CODE,
    start: date = START_DATE,
    end: date = END_DATE,
    max_members: int | None = None,
    volatility_scope: str = "stock",
    top_n: int = TOP_N,
    step_days: int = STEP_DAYS,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    file_format: str = "csv",
    resume: bool = False,
) -> DataFrame:
    """Build holdings from landed provider files: ingest, clean, compute factors and select stocks.

    Each stage writes its tables to the output folder. A failure raises a ``StageError`` naming the stage.
    With ``resume``, stages already completed in that folder are skipped if their inputs are unchanged.
    """
    output = OutputFolder(spark, output_dir, file_format)
    ingest_filters = dict(
        index_code=index_code, start=start, end=end, max_members=max_members
    )
    plan = {
        "ingest": dict(data_dir=data_dir, landing_dir=landing_dir, **ingest_filters),
        "clean_panel": {},
        "factor_table": dict(volatility_scope=volatility_scope),
        "build_portfolio": dict(top_n=top_n, step_days=step_days),
    }
    stages.run_stages(output, plan, resume)
    return output.read("portfolio_holding")


def files_to_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    index_code: str = INDEX_CODE,
    start: date = START_DATE,
    end: date = END_DATE,
    max_members: int | None = None,
    volatility_scope: str = "stock",
    top_n: int = TOP_N,
    step_days: int = STEP_DAYS,
    capital: float = CAPITAL,
    output_dir: str | None = None,
) -> DataFrame:
    """Run ``files_to_holdings``, evaluate the holdings against the ingested benchmark, and report the returns."""
    output = OutputFolder(spark, output_dir)
    files_to_holdings(
        spark,
        data_dir,
        index_code=index_code,
        start=start,
        end=end,
        max_members=max_members,
        volatility_scope=volatility_scope,
        top_n=top_n,
        step_days=step_days,
        output_dir=output.path,
    )
    stages.run_stages(output, {"evaluate_portfolio": dict(capital=capital)})
    return _build_report(
        output.read("value_curve").selectExpr("0 AS portfolio_id", "*")
    )


def carry_extra_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    index_code: str = INDEX_CODE,
    start: date = START_DATE,
    end: date = END_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest and clean landed files, preserving columns outside the schema for use in custom factors.

    Extra columns are written to the raw tables and to 'clean_data'. Returns the cleaned rows with the bar and
    ratio extras as two maps from header to raw string value, omitting empty fields.
    """
    output = OutputFolder(spark, output_dir)
    plan = {
        "ingest": dict(
            data_dir=data_dir,
            index_code=index_code,
            start=start,
            end=end,
            keep_extras=True,
        ),
        "clean_panel": dict(keep_extras=True),
    }
    files = Market(spark, data_dir).table("provider_files")
    _, bar_headers, ratio_headers = run_concurrently(
        spark,
        lambda: stages.run_stages(output, plan),
        *(
            partial(provider_files.extra_headers, files, feed)
            for feed in ("bars", "valuation")
        ),
    )
    map_cols = _extras_map(bar_headers, 0).alias("bar_extras"), _extras_map(
        ratio_headers, len(bar_headers)
    ).alias("ratio_extras")
    return output.read("clean_data", keep_extras=True).select(
        *PANEL_KEY, "close", *RATIOS, "market_cap", *map_cols
    )


def research_run(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = TOP_N,
    step_days: int = STEP_DAYS,
    volatility_scope: str = "stock",
    capital: float = CAPITAL,
    stop_after: str = "evaluate_portfolio",
    output_dir: str | None = None,
) -> DataFrame:
    """Run the research stages over the full history, skipping those already completed in the output folder.

    Returns a summary of each stage's output. A stage is rerun if its input has changed.
    """
    output = OutputFolder(spark, output_dir, "parquet")
    plan = {
        "clean_panel": dict(data_dir=data_dir),
        "factor_table": dict(volatility_scope=volatility_scope),
        "rebalance_dates": dict(step_days=step_days),
        "build_portfolio": dict(top_n=top_n, step_days=step_days),
        "evaluate_portfolio": dict(capital=capital, data_dir=data_dir),
    }
    if stop_after not in plan:
        raise ValueError(f"stop_after must be one of {list(plan)}, not {stop_after!r}")
    stage_names = list(plan)[: list(plan).index(stop_after) + 1]
    stages.run_stages(output, {name: plan[name] for name in stage_names}, resume=True)
    stage_outputs = {
        name: output.read(*stages.STAGE_OUTPUTS[name]) for name in stage_names
    }
    return bars.describe_tables(stage_outputs).withColumnRenamed("name", "stage")


def resume_research_run(
    spark: SparkSession,
    data_dir: str,
    *,
    pause_after: str = "factor_table",
    output_dir: str | None = None,
) -> DataFrame:
    """Run ``research_run`` through the ``pause_after`` stage, then resume it from the same output folder."""
    output_path = OutputFolder(spark, output_dir).path
    research_run(spark, data_dir, stop_after=pause_after, output_dir=output_path)
    return research_run(spark, data_dir, output_dir=output_path)


def _extras_map(headers: list[str], offset: int) -> Column:
    fields = map_from_arrays(
        lit(headers).cast("array<string>"), F.slice("extras", offset + 1, len(headers))
    )
    return map_filter(fields, lambda _, value: value.isNotNull())


def _build_strategy_holdings(
    clean: DataFrame, top_n: int, step_days: int, volatility_scope: str = "stock"
) -> DataFrame:
    factors_df = selection.require_factors(
        materialize(factors.factor_table(clean, volatility_scope=volatility_scope))
    )
    return selection.build_portfolio(factors_df, top_n, step_days)


def _build_strategy_curves(
    market: Market, top_n: int, step_days: int, capital: float, volatility_scope: str
) -> DataFrame:
    clean_df = market.clean("open", shared=True)
    holdings = _build_strategy_holdings(clean_df, top_n, step_days, volatility_scope)
    return evaluation.Evaluation.of_holdings(
        holdings, clean_df, market.benchmark(), capital
    ).curves()


def _build_report(curves: DataFrame) -> DataFrame:
    summary = materialize(
        performance.summarize(curves).drop("portfolio_id", "mean_value")
    )
    if not summary.filter("return_pct IS NULL").isEmpty():
        log.warning(
            "returns are undefined, because the portfolio or the benchmark does not start above zero"
        )
    return performance.with_display_text(summary)
