"""From logs of fetches, which repeat, correct each other and come late, to current rows and their history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lag, lead

from factorloom.functions.numbers import finite
from factorloom.functions.text import padded_code
from factorloom.operators.grid_join import grid_join, count_rows_per_key
from factorloom.operators.ordering import with_bounded_window
from factorloom.partitioning import transform_by_group_size
from factorloom.schemas import (
    BAR_MEASURES,
    FETCH_ORDER,
    PANEL_KEY,
    RATIOS,
    SOURCE_ORDER,
)

_MEASURES_STRUCT = f"struct({', '.join(BAR_MEASURES)})"
_FIRST_REPORT_EXPR = "coalesce(first_report, last_report)"


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Turn NaN and the infinities into null in every column."""
    return rows.withColumns(
        {name: finite(name) for name, kind in rows.dtypes if kind == "double"}
    )


def normalize(rows: DataFrame) -> DataFrame:
    """Rows ``without_unknowns`` and with padded stock codes, as every other operator expects them."""
    codes = {
        name: padded_code(name) for name in ("ts_code", "code") if name in rows.columns
    }
    return nullify_non_finite(rows).withColumns(codes)


def latest(
    rows: DataFrame, keys: Sequence[str] = PANEL_KEY, order: Sequence[str] = FETCH_ORDER
) -> DataFrame:
    """The greatest row of each key by ``order``, taken whole, so a later null replaces an earlier number.

    As an aggregate this reduces a much-fetched key inside every map task, before the shuffle.
    """
    others = [name for name in rows.columns if name not in (*keys, *order)]
    newest = expr(f"max(struct({', '.join([*order, *others])})) AS _row")
    return (
        rows.groupBy(*keys)
        .agg(newest)
        .select(*(c if c in keys else f"_row.{c}" for c in rows.columns))
    )


def filter_on_time(fetches: DataFrame, hour: int = 9, minute: int = 30) -> DataFrame:
    """The fetches made before the market opened on the calendar day after their trade date."""
    deadline = (
        f"CAST(trade_date AS TIMESTAMP_NTZ) + make_dt_interval(1, {hour}, {minute})"
    )
    return fetches.filter(f"fetched_at < {deadline}")


def with_source_order(rows: DataFrame) -> DataFrame:
    """Fetches or landed lines with all columns of ``SOURCE_ORDER``, null where their kind has none."""
    return rows.withColumns(
        {
            name: expr("bigint(NULL)")
            for name in SOURCE_ORDER
            if name not in rows.columns
        }
    )


def with_first_report(ratios: DataFrame) -> DataFrame:
    """Ratio fetches in the layout that ``first_and_last`` merges: each is its own first and last report."""
    report = f"struct({', '.join([*SOURCE_ORDER, *RATIOS])})"
    return with_source_order(ratios).selectExpr(
        *PANEL_KEY, f"{report} AS first_report", f"{report} AS last_report"
    )


def first_and_last(reports: DataFrame) -> DataFrame:
    """The earliest and the latest report of each stock and date. The result can be merged again.

    ``first_report`` is null where there is only one report, so that it is not stored twice.
    """
    merged = reports.groupBy(*PANEL_KEY).agg(
        expr(f"min({_FIRST_REPORT_EXPR}) AS first_report"),
        expr("max(last_report) AS last_report"),
    )
    return merged.withColumn(
        "first_report", expr("IF(first_report <=> last_report, NULL, first_report)")
    )


def flag_restatements(reports: DataFrame) -> DataFrame:
    """Current ratios beside those first reported, and whether the two differ."""
    unchanged = " AND ".join(
        f"first_report.{name} <=> last_report.{name}" for name in RATIOS
    )
    return reports.withColumn("first_report", expr(_FIRST_REPORT_EXPR)).selectExpr(
        *PANEL_KEY,
        *(f"last_report.{name}" for name in (*RATIOS, "fetched_at")),
        *(f"first_report.{name} AS first_{name}" for name in RATIOS),
        f"NOT ({unchanged}) AS restated",
    )


def classify_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The keys that incoming bars change: 'inserted' if new, or 'updated' if different and not older."""
    before = stored.selectExpr(
        *PANEL_KEY, "fetched_at AS _stored_at", f"{_MEASURES_STRUCT} AS _stored"
    )
    return (
        incoming.join(before, list(PANEL_KEY), "left")
        .filter(
            f"_stored_at IS NULL OR (fetched_at >= _stored_at AND NOT _stored <=> {_MEASURES_STRUCT})"
        )
        .selectExpr(
            *PANEL_KEY, "IF(_stored_at IS NULL, 'inserted', 'updated') AS action"
        )
    )


def build_revision_history(bars: DataFrame) -> DataFrame:
    """One row per run of fetches with equal measures, with the time span in which it was believed.

    Copies are merged first. If a bar was polled more often than one task should handle, the fetches are
    compared in slices.
    """
    return transform_by_group_size(bars, PANEL_KEY, _versions)


def price_adjustments(bars: DataFrame, min_bars: int = 3) -> DataFrame:
    """The days on which the provider rescaled a stock's past prices, as it does after a dividend or a split.

    A bar counts as rescaled if it comes again with the same volume and amount, but with both its close and
    its high moved the same way. ``price_factor`` is the ratio of the new closes to the old ones. Every such
    day is returned. Its ``kind`` is 'adjustment' from ``min_bars`` bars on, and below that 'uncertain', since
    a corrected bar and the adjustment of a newly listed stock look alike.
    """
    rescaled = transform_by_group_size(bars, PANEL_KEY, _with_previous_fetch).filter(
        """measures.volume = before.volume AND measures.amount = before.amount
        AND measures.close > 0 AND before.close > 0
        AND (measures.close - before.close) * (measures.high - before.high) > 0"""
    )
    events = rescaled.groupBy("ts_code", expr("date(fetched_at) AS adjusted_on")).agg(
        expr("count(*) AS bars"),
        expr("min(trade_date) AS first_date"),
        expr("max(trade_date) AS last_date"),
        expr("sum(measures.close) / sum(before.close) AS price_factor"),
    )
    return events.selectExpr(
        "*", f"IF(bars >= {min_bars}, 'adjustment', 'uncertain') AS kind"
    )


def _with_previous_fetch(bars: DataFrame, sliced: bool) -> DataFrame:
    fetches = bars.distinct().selectExpr(
        *PANEL_KEY, *FETCH_ORDER, f"{_MEASURES_STRUCT} AS measures"
    )
    return with_bounded_window(
        fetches,
        PANEL_KEY,
        FETCH_ORDER,
        lambda w: {"before": lag("measures").over(w)},
        reach=1,
        sliced=sliced,
    )


def _versions(bars: DataFrame, sliced: bool) -> DataFrame:
    compared = _with_previous_fetch(bars, sliced)
    starts = compared.filter("NOT measures <=> before").selectExpr(
        *PANEL_KEY,
        *FETCH_ORDER,
        "measures.close",
        "measures.volume",
        "position AS start",
        "group_rows AS all_fetches",
    )
    versions = with_bounded_window(
        starts,
        PANEL_KEY,
        FETCH_ORDER,
        lambda w: {
            "valid_to": lead("fetched_at").over(w),
            "next_start": lead("start").over(w),
        },
        reach=1,
        sliced=sliced,
    )
    return versions.selectExpr(
        *PANEL_KEY,
        "int(position) AS version",
        "fetched_at AS valid_from",
        "valid_to",
        "coalesce(next_start, all_fetches + 1) - start AS fetches",
        "close",
        "volume",
    )


def join_fetches(bars: DataFrame, ratios: DataFrame) -> DataFrame:
    """Every bar row with every ratio row of its stock and date, so repeated keys multiply."""
    return grid_join(
        bars.selectExpr(*PANEL_KEY, "row_id AS bar_row_id", "close", "volume"),
        ratios.selectExpr(*PANEL_KEY, "row_id AS valuation_row_id", *RATIOS),
        PANEL_KEY,
    )


def join_fan_out(bars: DataFrame, ratios: DataFrame) -> DataFrame:
    """Per stock, how many rows ``join_fetches`` would make and how many dates it would lose, from counts alone."""
    dates = count_rows_per_key(bars, ratios, PANEL_KEY).selectExpr(
        "*", "left_rows * right_rows AS pairs"
    )
    stocks = dates.groupBy("ts_code").agg(
        expr("count_if(pairs > 0) AS paired_dates"),
        expr("count_if(right_rows = 0) AS dates_without_ratios"),
        expr("count_if(left_rows = 0) AS dates_without_bar"),
        expr("sum(pairs) AS joined_rows"),
        expr("max(pairs) AS worst_pairs"),
        expr("min(struct(-pairs, trade_date)) FILTER (WHERE pairs > 0) AS worst"),
    )
    return stocks.selectExpr("* EXCEPT (worst)", "worst.trade_date AS worst_date")


def match_fetches(bars: DataFrame, ratios: DataFrame, within_hours: int) -> DataFrame:
    """Each bar fetch with the ratio fetches of its stock and date made near it in time, or with nulls."""
    candidates = ratios.selectExpr(
        *PANEL_KEY, "fetched_at AS _at", "row_id AS valuation_row_id", *RATIOS
    )
    span = f"INTERVAL {within_hours} HOURS"
    is_near = f"_at >= fetched_at - {span} AND _at <= fetched_at + {span}"
    matches = grid_join(
        bars.select(*PANEL_KEY, *FETCH_ORDER, "close"),
        candidates,
        PANEL_KEY,
        "left",
        is_near,
    )
    return matches.selectExpr(
        "row_id AS bar_row_id", "valuation_row_id", *PANEL_KEY, "close", *RATIOS
    )
