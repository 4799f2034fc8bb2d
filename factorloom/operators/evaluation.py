"""Evaluation stage: backtest the daily value of any number of portfolios.

A basket executes on the next date in its portfolio's calendar, at the open if available and otherwise at
the last close. Shares are fractional and stay fixed until the next execution, so growth within a holding
period is independent of the portfolio's value:

    growth = 1 + sum over the basket of weight * (current price / execution price - 1)

No sequential simulation is needed. The sums use partial aggregation, and compounding is a cumulative
product over one row per date.
"""

from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, expr, lit, product

from factorloom.concurrency import run_concurrently
from factorloom.defaults import CAPITAL, CURVE_BASE
from factorloom.functions.numbers import double
from factorloom.operators.calendars import (
    build_benchmark_calendar,
    forward_fill,
    build_market_calendar,
)
from factorloom.partitioning import lookup_table, disable_broadcast, repartition_by_keys
from factorloom.schemas import PANEL_KEY
from factorloom.sources.scratch import materialize

PORTFOLIO_WINDOW = "PARTITION BY portfolio_id ORDER BY day"
EXECUTION_KEY = ["portfolio_id", "day"]


def filter_to_target_stocks(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep only the rows for stocks that appear in ``targets``."""
    return df.join(targets.select("ts_code").distinct(), "ts_code", "left_semi")


def carry_forward_prices(clean: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Forward-fill each stock's close as ``mark`` on every market date from its first price onward."""
    prices = clean.filter("close > 0").selectExpr(*PANEL_KEY, "close AS mark")
    daily_prices = forward_fill(
        prices, build_market_calendar(prices, benchmark.filter("close IS NOT NULL"))
    )
    return daily_prices.selectExpr(
        *PANEL_KEY,
        "mark",
        "source_date AS price_date",
        "datediff(trade_date, source_date) AS stale_days",
    )


class Evaluation:
    """Backtest reports for multiple portfolios. Shared tables are computed once, on first use.

    ``targets`` has one ``weight`` per ``portfolio_id``, ``ts_code`` and signal ``trade_date``; a row with
    only an id is a placeholder for a portfolio that may have no targets. ``clean`` supplies ``open`` and
    ``close``. ``calendar`` comes from ``build_benchmark_calendar`` and must cover all dates in ``clean``.
    The targets and calendar are read several times, so ``prepare`` and ``of_holdings`` materialize them.

    A portfolio's calendar contains the dates on which the benchmark or any stock it ever targets has a
    price, starting from the latest of their first price dates. Baskets dated outside that calendar never
    execute. Targets with no prices stay in cash. Weights are not rescaled, so they may be short or leveraged.
    """

    def __init__(
        self,
        targets: DataFrame,
        clean: DataFrame,
        calendar: DataFrame,
        capital: float = CAPITAL,
    ):
        self.targets = targets
        self.capital = float(capital)
        self._clean = clean
        self._calendar = calendar

    @classmethod
    def prepare(
        cls,
        targets: DataFrame,
        clean: DataFrame,
        benchmark: DataFrame,
        capital: float = CAPITAL,
    ) -> Self:
        """Create an evaluation of ``targets`` against a ``benchmark`` with one ``close`` per date."""
        materialized_targets, calendar = run_concurrently(
            targets.sparkSession,
            lambda: materialize(targets),
            lambda: materialize(build_benchmark_calendar(clean, benchmark)),
        )
        return cls(materialized_targets, clean, calendar, capital)

    @classmethod
    def of_holdings(
        cls,
        holdings: DataFrame,
        clean: DataFrame,
        benchmark: DataFrame,
        capital: float = CAPITAL,
    ) -> Self:
        """Create an evaluation of a single portfolio. ``holdings`` does not need a ``portfolio_id`` column."""
        placeholder = holdings.sparkSession.sql("SELECT 0 AS portfolio_id")
        targets = holdings.selectExpr("0 AS portfolio_id", *PANEL_KEY, "weight")
        return cls.prepare(
            targets.unionByName(placeholder, allowMissingColumns=True),
            clean,
            benchmark,
            capital,
        )

    @cached_property
    def _series(self) -> DataFrame:
        """One row per priced stock, with price arrays covering each market day from its ``first_day``.

        Arrays let a target fetch the prices for its entire holding period in one joined row, instead of
        one row per day.
        """
        prices = filter_to_target_stocks(
            self._clean.filter("close > 0"), self.targets
        ).select(*PANEL_KEY, "open", "close")
        daily_prices = forward_fill(prices, self._calendar).selectExpr(
            "*", "source_date = trade_date AS is_fresh"
        )
        quote_expr = "struct(day, close, IF(is_fresh AND open > 0, open, NULL) AS open)"
        series = daily_prices.groupBy("ts_code").agg(
            expr("min(day) AS first_day"),
            expr("count_if(is_fresh) AS price_rows"),
            expr(
                "collect_list(IF(is_fresh AND NOT is_benchmark_day, day, NULL)) AS extra_days"
            ),
            expr(f"sort_array(collect_list({quote_expr})) AS days"),
        )
        price_arrays = series.selectExpr(
            "* EXCEPT (days)", "days.close AS marks", "days.open AS opens"
        )
        return lookup_table(price_arrays, row_bytes="100 + 20 * size(marks)")

    @cached_property
    def timeline(self) -> DataFrame:
        """One row per portfolio and date in its calendar, with the latest benchmark close.

        On execution days, ``signal_date`` identifies the basket and ``next_day`` is the next execution day.
        """
        market_days = (
            self._calendar.filter("benchmark_close IS NOT NULL")
            .selectExpr("collect_list(struct(*))")
            .scalar()
        )
        signal_expr = "IF(array_contains(signals, trade_date), trade_date, NULL)"
        portfolio_days = (
            self._calendar_rules()
            .withColumn("market_days", market_days)
            .selectExpr("*", "inline(market_days)")
            .filter(
                "day >= start_day AND (is_benchmark_day OR array_contains(extra_days, day))"
            )
            .selectExpr(
                *EXECUTION_KEY,
                "trade_date",
                "benchmark_close",
                f"lag({signal_expr}) OVER ({PORTFOLIO_WINDOW}) AS signal_date",
            )
        )
        next_execution_exprs = (
            f"lead(IF(signal_date IS NULL, NULL, {column})) IGNORE NULLS OVER ({PORTFOLIO_WINDOW}) AS {name}"
            for name, column in (("next_day", "day"), ("next_date", "trade_date"))
        )
        return materialize(portfolio_days.selectExpr("*", *next_execution_exprs))

    def executions(self) -> DataFrame:
        """Return one row per executed basket."""
        return self.timeline.filter("signal_date IS NOT NULL").selectExpr(
            *EXECUTION_KEY,
            "signal_date",
            "trade_date AS execution_date",
            "next_day",
            "next_date",
        )

    def legs(self) -> DataFrame:
        """Return one row per priced target in an executed basket, with its holding-period prices.

        ``next_price`` and ``next_mark`` are taken at the next execution; ``path`` holds the daily marks until then.
        """
        targets = self.targets.withColumnRenamed("trade_date", "signal_date")
        priced_targets = targets.join(
            self.executions(), ["portfolio_id", "signal_date"]
        ).join(self._series, "ts_code")
        return priced_targets.selectExpr(
            *self.executions().columns,
            "ts_code",
            "weight",
            "coalesce(opens[day - first_day], marks[day - first_day]) AS execution_price",
            "opens[day - first_day] IS NULL AS stale_price",
            "coalesce(opens[next_day - first_day], marks[next_day - first_day]) AS next_price",
            "marks[next_day - first_day] AS next_mark",
            "slice(marks, day - first_day + 1, coalesce(next_day - day, size(marks))) AS path",
        )

    @cached_property
    def _leg_prices(self) -> DataFrame:
        """Materialized ``legs``, with each ``path`` replaced by its final element, ``last_mark``."""
        return materialize(
            self.legs().selectExpr(
                "* EXCEPT (path)", "element_at(path, -1) AS last_mark"
            )
        )

    def periods(self) -> DataFrame:
        """Return one row per execution, with the portfolio's starting value and ``growth`` until the next one."""
        totals = self._leg_prices.groupBy(*EXECUTION_KEY).agg(
            expr("sum(weight) AS invested"),
            expr("sum(weight * (next_price / execution_price - 1)) AS gain"),
        )
        periods = (
            self.executions()
            .join(totals, EXECUTION_KEY, "left")
            .selectExpr(
                "*",
                f"row_number() OVER ({PORTFOLIO_WINDOW}) AS period",
                "IF(next_day IS NULL, NULL, 1 + coalesce(gain, 0)) AS growth",
            )
        )
        return periods.withColumn(
            "start_value", self._compounded("growth", through=-1)
        ).selectExpr(
            *EXECUTION_KEY,
            "signal_date",
            "execution_date",
            "period",
            "start_value",
            "start_value * coalesce(invested, 0) AS invested_value",
            "growth",
        )

    def values(self) -> DataFrame:
        """Return the ``timeline`` with daily ``nav``: the period's ``start_value`` times its growth to date."""
        daily_legs = self.legs().selectExpr("*", "posexplode(path) AS (age, mark)")
        gains = daily_legs.groupBy("portfolio_id", expr("day + age AS day")).agg(
            expr("sum(weight * (mark / execution_price - 1)) AS gain"),
            expr("sum(weight * (next_price / execution_price - 1)) AS period_gain"),
        )
        daily_growth = repartition_by_keys(
            self.timeline.join(disable_broadcast(gains), EXECUTION_KEY, "left"),
            "portfolio_id",
        ).selectExpr(
            "*",
            "1 + coalesce(gain, 0) AS growth_so_far",
            f"IF(signal_date IS NULL, NULL, 1 + lag(period_gain) OVER ({PORTFOLIO_WINDOW})) AS closed_growth",
        )
        return daily_growth.withColumn(
            "start_value", self._compounded("closed_growth", through=0)
        ).selectExpr(
            *EXECUTION_KEY,
            "trade_date",
            "benchmark_close",
            "start_value",
            "growth_so_far",
            "start_value * growth_so_far AS nav",
        )

    def curves(self, base: float = CURVE_BASE) -> DataFrame:
        """Return daily net asset value and benchmark close, raw and rebased to ``base``, and the rebased excess."""
        rebased_cols = {}
        for name, column in (
            ("nav_rebased", "nav"),
            ("benchmark_rebased", "benchmark_close"),
        ):
            first_value = f"first({column}) OVER ({PORTFOLIO_WINDOW})"
            rebased_cols[name] = expr(
                f"IF({first_value} > 0, {column} / {first_value} * {double(base)}, NULL)"
            )
        return (
            self.values()
            .withColumns(rebased_cols)
            .selectExpr(
                "portfolio_id",
                "trade_date",
                "nav",
                "benchmark_close",
                *rebased_cols,
                "nav_rebased - benchmark_rebased AS excess",
            )
        )

    def positions(self) -> DataFrame:
        """Return the ``legs`` with a nonzero weight, adding their ``target_value`` and number of ``shares``."""
        start_values = self.periods().select(*EXECUTION_KEY, "start_value")
        nonzero_legs = self._leg_prices.filter("weight != 0").join(
            start_values, EXECUTION_KEY
        )
        return nonzero_legs.selectExpr(
            "*",
            "start_value * weight AS target_value",
            "start_value * weight / execution_price AS shares",
        )

    def statements(self) -> DataFrame:
        """Return daily positions with shares held, market value and drifted weight."""
        daily_legs = (
            self.legs()
            .filter("weight != 0")
            .selectExpr("*", "posexplode(path) AS (age, mark)")
            .withColumn("day", expr("day + age"))
        )
        daily_positions = (
            disable_broadcast(daily_legs)
            .join(self.values(), EXECUTION_KEY)
            .selectExpr("*", "start_value * weight / execution_price AS shares")
        )
        return daily_positions.selectExpr(
            "portfolio_id",
            "trade_date",
            "ts_code",
            "signal_date",
            "shares",
            "mark",
            "shares * mark AS market_value",
            "try_divide(shares * mark, nav) AS drifted_weight",
        )

    def overnight_moves(self) -> DataFrame:
        """Return each ``statements`` position on its portfolio's next date, with its drifted ``weight`` and ``move``.

        ``move`` is the return on the mark, so trades on that date are ignored. Marks do not change between
        consecutive dates in a portfolio's calendar, so it is safe to use the previous market day's mark.
        """
        mark_pairs = (
            self.legs()
            .filter("weight != 0")
            .selectExpr(
                "*", "array_append(slice(path, 2, size(path)), next_mark) AS following"
            )
            .selectExpr("*", "posexplode(arrays_zip(path, following)) AS (age, marks)")
            .withColumn("day", expr("day + age + 1"))
        )
        lag_exprs = (
            f"lag({name}) OVER ({PORTFOLIO_WINDOW}) AS {name}"
            for name in ("start_value", "nav")
        )
        previous_values = self.values().selectExpr(
            *EXECUTION_KEY, "trade_date", *lag_exprs
        )
        return (
            disable_broadcast(mark_pairs)
            .join(previous_values, EXECUTION_KEY)
            .selectExpr(
                "portfolio_id",
                *PANEL_KEY,
                "try_divide(start_value * weight / execution_price * marks.path, nav) AS weight",
                "marks.following / marks.path - 1 AS move",
            )
        )

    def trades(self) -> DataFrame:
        """Return the net trades per execution. Each position opens at one execution and closes at the next."""
        open_close_expr = """
            stack(2,
                execution_date, execution_price, NULL, target_value,
                next_date, next_price, shares * next_price, NULL)
            AS (traded_on, price, closed, opened)"""
        net_trades = (
            self.positions()
            .selectExpr("portfolio_id", "ts_code", open_close_expr)
            .filter("traded_on IS NOT NULL")
            .groupBy("portfolio_id", expr("traded_on AS execution_date"), "ts_code")
            .agg(
                *(
                    expr(f"max({name}) AS {name}")
                    for name in ("price", "closed", "opened")
                )
            )
        )
        return net_trades.selectExpr(
            "portfolio_id",
            "execution_date",
            "ts_code",
            "CASE WHEN closed IS NULL THEN 'enter' WHEN opened IS NULL THEN 'exit' ELSE 'resize' END AS action",
            "price AS execution_price",
            "coalesce(closed, 0) AS current_value",
            "coalesce(opened, 0) AS target_value",
            "coalesce(opened, 0) - coalesce(closed, 0) AS trade_value",
        )

    def profits(self) -> DataFrame:
        """Return realized plus unrealized profit and the number of position entries, per portfolio and stock."""
        is_entry = "NOT lag(next_day) OVER (PARTITION BY portfolio_id, ts_code ORDER BY day) <=> day AS is_entry"
        end_value = "shares * coalesce(next_price, last_mark) AS end_value"
        position_values = self.positions().selectExpr(
            *EXECUTION_KEY, "ts_code", "next_day", "target_value", end_value
        )
        return (
            position_values.selectExpr("*", is_entry)
            .groupBy("portfolio_id", "ts_code")
            .agg(
                expr("count_if(is_entry) AS entries"),
                expr("sum(IF(next_day IS NULL, end_value, 0)) AS final_value"),
                expr("sum(end_value - target_value) AS profit"),
            )
        )

    def windows(self) -> DataFrame:
        """Summarize each portfolio's date range, price coverage and signal counts."""
        stock_stats = (
            self.targets.select("portfolio_id", "ts_code")
            .distinct()
            .join(self._series.select("ts_code", "price_rows"), "ts_code", "left")
            .groupBy("portfolio_id")
            .agg(
                expr("count(*) AS targeted_stocks"),
                expr("count(price_rows) AS priced_stocks"),
                expr("coalesce(sum(price_rows), 0) AS price_rows"),
            )
        )
        calendar_stats = self.timeline.groupBy("portfolio_id").agg(
            expr("min(trade_date) AS start_date"),
            expr("max(trade_date) AS end_date"),
            expr("count(*) AS curve_days"),
            expr("count(signal_date) AS executed_signals"),
        )
        signal_counts = self.targets.groupBy("portfolio_id").agg(
            expr("count(DISTINCT trade_date) AS signals")
        )
        return (
            stock_stats.join(calendar_stats, "portfolio_id", "left")
            .join(signal_counts, "portfolio_id")
            .fillna(0, ["curve_days", "executed_signals"])
            .select(
                *stock_stats.columns,
                "start_date",
                "end_date",
                "curve_days",
                "signals",
                "executed_signals",
            )
        )

    def _calendar_rules(self) -> DataFrame:
        """Return each portfolio's start day, non-benchmark trading days and signal dates."""
        baskets = (
            self.targets.join(self._series, "ts_code", "left")
            .selectExpr(
                "portfolio_id",
                "trade_date",
                "first_day",
                "explode_outer(extra_days) AS extra_day",
            )
            .groupBy("portfolio_id", "trade_date", "extra_day")
            .agg(expr("max(first_day) AS start_day"))
        )
        by_portfolio = repartition_by_keys(baskets, "portfolio_id").groupBy(
            "portfolio_id"
        )
        return by_portfolio.agg(
            expr("coalesce(max(start_day), 0) AS start_day"),
            expr("collect_set(extra_day) AS extra_days"),
            expr("collect_set(trade_date) AS signals"),
        )

    def _compounded(self, growth_col: str, through: int) -> Column:
        window = (
            Window.partitionBy("portfolio_id")
            .orderBy("day")
            .rowsBetween(Window.unboundedPreceding, through)
        )
        return coalesce(product(growth_col).over(window), lit(1.0)) * self.capital
