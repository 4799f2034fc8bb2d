"""Trading calendars, rebalance grids and date alignment joins.

A calendar has one row per date. Its size is independent of the size of the market, so it is the only kind
of table that the library broadcasts or collects into an array.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, explode, expr, last, lit

from factorloom.defaults import STEP_DAYS
from factorloom.partitioning import repartition_by_keys
from factorloom.sources.scratch import materialize

_DATE_BOUND_EXPRS = ("min(trade_date) AS first_date", "max(trade_date) AS last_date")


def broadcast_join_by_date(
    df: DataFrame,
    date_lookup: DataFrame,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Broadcast join a table with a small, fixed number of rows per ``trade_date`` to avoid shuffling ``df``."""
    return df.join(broadcast(date_lookup), ["trade_date", *also_on], how)


def distinct_dates_array(df: DataFrame, date_col: str = "trade_date") -> Column:
    """Return a table's distinct dates as a sorted array, in a scalar subquery usable from any other table."""
    return (
        df.selectExpr(f"{date_col} AS day")
        .distinct()
        .selectExpr("sort_array(collect_list(day))")
        .scalar()
    )


def count_dates_through(array_col: str, cutoff_col: str) -> Column:
    """Count the dates in an array that are on or before the cutoff. Return null if the cutoff is null."""
    return expr(
        f"int(array_position(sort_array(concat({array_col}, array({cutoff_col} + 1))), {cutoff_col} + 1)) - 1"
    )


def get_date_bounds(df: DataFrame) -> DataFrame:
    """Return a single row with the table's ``first_date`` and ``last_date``."""
    return df.selectExpr(*_DATE_BOUND_EXPRS)


def date_grid(df: DataFrame, step_days: int = STEP_DAYS) -> DataFrame:
    """Generate dates ``step_days`` calendar days apart, from the table's first date up to its last."""
    return build_date_grids(df, [step_days]).drop("step_days")


def build_date_grids(df: DataFrame, step_sizes: Sequence[int]) -> DataFrame:
    """Build a ``date_grid`` for each step size, identified by the ``step_days`` column."""
    _require_positive(min(step_sizes))
    bounds = get_date_bounds(df).withColumn("step_days", explode(lit(list(step_sizes))))
    days_sql = "explode(sequence(unix_date(first_date), unix_date(last_date), step_days)) AS day"
    return bounds.selectExpr("step_days", days_sql).selectExpr(
        "step_days", "date_from_unix_date(day) AS trade_date"
    )


def filter_to_rebalance_dates(
    factors: DataFrame, step_days: int = STEP_DAYS
) -> DataFrame:
    """Keep the rows that fall on the table's own date grid."""
    return broadcast_join_by_date(factors, date_grid(factors, step_days), "left_semi")


def compute_grid_coverage(factors: DataFrame, step_days: int = STEP_DAYS) -> DataFrame:
    """Return the row count for each grid date as ``candidates``, with 0 for dates that have no rows."""
    counts = materialize(
        factors.groupBy("trade_date").agg(expr("count(*) AS candidates"))
    )
    return broadcast_join_by_date(date_grid(counts, step_days), counts, "left").fillna(
        0, ["candidates"]
    )


def build_rebalance_calendar(
    factors: DataFrame, step_days: int = STEP_DAYS
) -> DataFrame:
    """Return the grid dates that have rows, numbered by ``period``. Empty dates are skipped, not rolled."""
    _require_positive(step_days)
    counts = factors.groupBy("trade_date").agg(expr("count(*) AS candidates"))
    dates = counts.selectExpr(
        "sort_array(collect_list(struct(trade_date, candidates))) AS dates",
        *_DATE_BOUND_EXPRS,
    )
    grid_dates_sql = (
        f"filter(dates, d -> datediff(d.trade_date, first_date) % {step_days} = 0)"
    )
    return dates.selectExpr(
        f"posexplode({grid_dates_sql}) AS (i, d)", "first_date", "last_date"
    ).selectExpr(
        "d.trade_date", "i + 1 AS period", "d.candidates", "first_date", "last_date"
    )


def build_market_calendar(*tables: DataFrame) -> DataFrame:
    """Return the distinct dates across all tables, with a zero-based ``day`` index and its maximum, ``last_day``."""
    dates = reduce(
        DataFrame.union, (table.select("trade_date") for table in tables)
    ).distinct()
    return dates.selectExpr("sort_array(collect_list(trade_date)) AS dates").selectExpr(
        "posexplode(dates) AS (day, trade_date)", "size(dates) - 1 AS last_day"
    )


def build_benchmark_calendar(df: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Build the market calendar of a table and a benchmark index, with the benchmark close forward-filled.

    ``benchmark`` must have one ``close`` per date. ``is_benchmark_day`` flags the dates with an observed close.
    """
    combined = df.select("trade_date").unionByName(
        benchmark.select("trade_date", "close"), allowMissingColumns=True
    )
    dates = combined.groupBy("trade_date").agg(expr("max(close) AS close"))
    return (
        dates.selectExpr("sort_array(collect_list(struct(trade_date, close))) AS dates")
        .selectExpr("dates", "posexplode(dates) AS (day, today)")
        .selectExpr(
            "day",
            "today.trade_date",
            "size(dates) - 1 AS last_day",
            "try_element_at(array_compact(slice(dates.close, 1, day + 1)), -1) AS benchmark_close",
            "today.close IS NOT NULL AS is_benchmark_day",
        )
    )


def forward_fill(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forward-fill each row over the calendar until the stock's next row or the end of the calendar.

    ``df`` must have at most one row per stock and date, and ``calendar`` (see ``build_market_calendar``) must
    contain all of its dates. The result adds the calendar's columns and ``source_date``, the original row's date.
    """
    end_day = expr(
        "coalesce(lead(day) OVER (PARTITION BY ts_code ORDER BY day) - 1, last_day)"
    )
    indexed = broadcast_join_by_date(
        df, calendar.select("trade_date", "day", "last_day")
    )
    intervals = repartition_by_keys(indexed, "ts_code").withColumn("_until", end_day)
    passthrough_cols = [f"`{name}`" for name in df.columns if name != "trade_date"]
    daily = intervals.selectExpr(
        *passthrough_cols,
        "trade_date AS source_date",
        "explode(sequence(day, _until)) AS day",
    )
    return daily.join(broadcast(calendar), "day")


def as_of_join(
    lookup_keys: DataFrame, history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """For each stock and date in ``lookup_keys``, return each column's last non-null value on or before that date.

    Both tables must have at most one row per stock and date, so window partitions are bounded by the calendar.
    """
    lookup_rows = lookup_keys.selectExpr("ts_code", "trade_date", "true AS _asked")
    history_rows = history.selectExpr(
        "ts_code", "trade_date", "false AS _asked", *columns
    )
    running_window = (
        Window.partitionBy("ts_code")
        .orderBy("trade_date", "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup_rows.unionByName(history_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(running_window)
                for name in columns
            }
        )
        .filter("_asked")
        .drop("_asked")
    )


def _require_positive(step_days: int) -> None:
    if step_days < 1:
        raise ValueError(f"step_days must be positive, not {step_days}")
