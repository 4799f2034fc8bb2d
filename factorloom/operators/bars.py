"""Data quality checks, coverage statistics and resampling for daily bars."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, explode, expr, lit, when

from factorloom.operators.calendars import distinct_dates_array
from factorloom.schemas import PANEL_KEY

# SQL predicates that flag invalid or incomplete bars. Comparisons with null are treated as false.
QUALITY_RULES = {
    "incomplete": "open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL",
    "nonpositive_price": "least(open, high, low, close) <= 0",
    "bad_range": "greatest(low, open, close) > high OR least(open, close) < low",
    "negative_quantity": "volume < 0 OR amount < 0 OR turnover < 0",
    "zero_turnover": "turnover = 0 AND volume > 0",
}


def find_rule_violations(
    bars: DataFrame, rules: Mapping[str, str] = QUALITY_RULES
) -> DataFrame:
    """Return one row per bar and violated rule. ``rules`` maps rule names to SQL predicates."""
    checks_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    return bars.selectExpr(
        *PANEL_KEY, f"explode(array({checks_sql})) AS rule", "row_id"
    ).filter("rule IS NOT NULL")


def coverage_gaps(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Find ranges of consecutive trading days with no bar between each stock's first and last bar.

    Either table may contain duplicate dates: each stock's dates are deduplicated before the shuffle.
    """
    stock_dates = bars.groupBy("ts_code").agg(
        expr("collect_set(trade_date) AS dates"),
        expr("min(trade_date) AS listed"),
        expr("max(trade_date) AS ended"),
    )
    missing_dates_sql = (
        "filter(array_except(calendar, dates), day -> day > listed AND day < ended)"
    )
    missing_dates = (
        stock_dates.filter("listed < ended")
        .withColumn("calendar", distinct_dates_array(trading_days))
        .selectExpr(
            "ts_code",
            "calendar",
            f"posexplode({missing_dates_sql}) AS (lacking_before, day)",
        )
    )
    # Gaps and islands: the number of preceding covered trading days is constant within a gap.
    grouped = missing_dates.groupBy(
        "ts_code", expr("array_position(calendar, day) - lacking_before AS run")
    )
    gaps = grouped.agg(
        expr("min(day) AS gap_start"),
        expr("max(day) AS gap_end"),
        expr("count(*) AS missing_days"),
    )
    return gaps.drop("run")


def resample(
    bars: DataFrame, frequencies: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Aggregate complete daily bars by 'week', 'month', 'quarter' or 'year'."""
    if unknown := set(frequencies) - {"week", "month", "quarter", "year"}:
        raise ValueError(f"unknown frequencies: {sorted(unknown)}")
    period_starts_sql = ", ".join(
        f"'{name}', trunc(trade_date, '{name}')" for name in frequencies
    )
    periods = bars.selectExpr(
        "*",
        f"stack({len(frequencies)}, {period_starts_sql}) AS (frequency, period_start)",
    )
    return periods.groupBy("ts_code", "frequency", "period_start").agg(
        expr("count(*) AS days"),
        expr("max(trade_date) AS last_date"),
        expr("min_by(open, trade_date) FILTER (WHERE open IS NOT NULL) AS open"),
        expr("max(high) AS high"),
        expr("min(low) AS low"),
        expr("max_by(close, trade_date) AS close"),
        expr("sum(volume) AS volume"),
        expr("sum(amount) AS amount"),
    )


def estimate_coverage(
    tables: Mapping[str, DataFrame], sketch_bits: int = 14
) -> DataFrame:
    """Count rows and estimate distinct stocks and stock-days for each table, by month and overall.

    Only theta sketches are shuffled, and the monthly sketches are merged for the totals. Counts are exact
    up to ``2 ** sketch_bits``; above that, the relative standard error is ``1 / sqrt(2 ** sketch_bits)``.
    """
    combined = reduce(
        DataFrame.union,
        (
            df.selectExpr(f"'{name}' AS source", *PANEL_KEY)
            for name, df in tables.items()
        ),
    )
    monthly_sketches = combined.groupBy(
        "source", expr("trunc(trade_date, 'month') AS month")
    ).agg(
        expr("count(*) AS deliveries"),
        expr(f"theta_sketch_agg(xxhash64(ts_code), {sketch_bits}) AS stocks"),
        expr(
            f"theta_sketch_agg(xxhash64(ts_code, trade_date), {sketch_bits}) AS stock_days"
        ),
    )
    periods = monthly_sketches.selectExpr(
        "*", "explode(array(substring_index(string(month), '-', 2), 'all')) AS period"
    )
    return periods.groupBy("source", "period").agg(
        expr("sum(deliveries) AS deliveries"),
        expr(
            f"theta_sketch_estimate(theta_union_agg(stocks, {sketch_bits})) AS stocks"
        ),
        expr(
            f"theta_sketch_estimate(theta_union_agg(stock_days, {sketch_bits})) AS stock_days"
        ),
    )


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row, date and stock counts and the date range for each table, including empty tables.

    ``stocks`` is null for a table without a ``ts_code`` column.
    """
    spark = next(iter(tables.values())).sparkSession
    projections = [
        table.selectExpr(
            f"'{name}' AS name",
            "ts_code" if "ts_code" in table.columns else "string(NULL) AS ts_code",
            "trade_date",
        )
        for name, table in tables.items()
    ]
    table_names = spark.range(1, numPartitions=1).select(
        explode(lit(list(tables))).alias("name")
    )
    combined = reduce(DataFrame.union, projections).unionByName(
        table_names, allowMissingColumns=True
    )
    has_ts_code = col("name").isin(
        [name for name, table in tables.items() if "ts_code" in table.columns]
    )
    return combined.groupBy("name").agg(
        expr("count(trade_date) AS row_count"),
        expr("count(DISTINCT trade_date) AS dates"),
        when(has_ts_code, count_distinct("ts_code")).alias("stocks"),
        expr("min(trade_date) AS first_date"),
        expr("max(trade_date) AS last_date"),
    )
