"""Data quality jobs that report invalid or missing data upstream of factor computation."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.defaults import BENCHMARK
from factorloom.models import anomalies
from factorloom.operators import bars, cleaning, factors, selection
from factorloom.plans.market import Market
from factorloom.sources.scratch import materialize
from factorloom.sources.tables import OutputFolder


def cleaning_rejects(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each stock and date rejected by cleaning to a quarantine table with its rejection reason.

    Together, the rejected and clean rows cover each stock and date in the bars and ratios exactly once.
    """
    market = Market(spark, data_dir)
    all_fetches = cleaning.union_bars_and_ratios(
        market.bar_fetches("close", "volume"), market.ratio_fetches()
    )
    rejected = cleaning.get_rejected_rows(cleaning.current_sides(all_fetches))
    return OutputFolder(spark, output_dir, "parquet").publish(
        "cleaning_rejects", rejected
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, dates and stocks remaining after each pipeline stage, from fetched bars to holdings."""
    market = Market(spark, data_dir)
    fetched_df = market.bar_fetches("close", "volume")
    latest_df = materialize(
        cleaning.current_sides(
            cleaning.union_bars_and_ratios(fetched_df, market.ratio_fetches())
        )
    )
    clean_df = cleaning.clean(cleaning.paired(latest_df), is_stored=True, shared=True)
    factors_df = materialize(factors.factor_table(clean_df))
    stage_outputs = {
        "fetched": fetched_df,
        "current": latest_df.filter("bar IS NOT NULL"),
        "paired": cleaning.paired(latest_df),
        "clean": clean_df,
        "factors": factors_df,
        "holdings": selection.build_portfolio(factors_df),
    }
    return bars.describe_tables(stage_outputs).withColumnRenamed("name", "step")


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current bars that are invalid or incomplete, with one row per rule violation.

    The rules are defined in ``bars.QUALITY_RULES``. Superseded fetches are not reported.
    """
    measures = ("open", "high", "low", "close", "volume", "amount", "turnover")
    return bars.find_rule_violations(Market(spark, data_dir).current_bars(*measures))


def bar_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = anomalies.THRESHOLD,
    output_dir: str | None = None
) -> DataFrame:
    """Fit and save normal ranges for bars in each industry, then compute an anomaly score for every fetched bar.

    Rows with ``is_anomaly`` but not ``breaks_rule`` are likely errors that the rule-based audit misses.
    ``is_current`` marks those that have not been corrected yet.
    """
    market = Market(spark, data_dir)
    signals = materialize(
        anomalies.compute_fetch_signals(
            market.bar_fetches(), market.table("stock_profile")
        )
    )
    ranges = OutputFolder(spark, output_dir, "parquet").publish(
        "normal_ranges", anomalies.fit_normal_ranges(signals)
    )
    return anomalies.score_anomalies(signals, ranges, threshold)


def coverage_gaps(
    spark: SparkSession, data_dir: str, *, benchmark: str = BENCHMARK
) -> DataFrame:
    """Find consecutive trading days on which a stock has no bar. Factor lags silently span these gaps.

    The benchmark's dates define the trading calendar. Only days between a stock's first and last bar count as missing.
    """
    market = Market(spark, data_dir)
    index_daily = market.table("index_daily")
    return bars.coverage_gaps(
        market.bar_fetches(), index_daily.filter(index_daily.index_symbol == benchmark)
    )


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stocks and stock-days in the bar and ratio tables, by month and overall.

    ``deliveries`` is the exact row count. The distinct counts are typically accurate to within one percent.
    """
    market = Market(spark, data_dir)
    return bars.estimate_coverage(
        {"stock_daily": market.bar_fetches(), "valuation": market.ratio_fetches()}
    )
