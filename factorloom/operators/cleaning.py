"""Cleaning stage: combine bars and ratios into one valid row per stock and date.

Step order matters. Medians are computed after dropping incomplete rows and before dropping outliers, so
outliers contribute to the median, and an imputed value can itself be rejected.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from factorloom.defaults import RATIO_BOUNDS
from factorloom.functions.numbers import double
from factorloom.operators.calendars import broadcast_join_by_date
from factorloom.operators.percentiles import compute_percentiles_by_date
from factorloom.schemas import FETCH_ORDER, PANEL_KEY, RATIOS
from factorloom.sources.scratch import materialize

Bounds = Mapping[str, tuple[float, float]]

_REQUIRED_COLUMNS = ("close", "volume")


def union_bars_and_ratios(bars: DataFrame, ratios: DataFrame) -> DataFrame:
    """Union fetched bars and ratios into one table where each row has either a ``bar`` or a ``ratios`` struct."""

    def pack_into_struct(df: DataFrame, struct_name: str) -> DataFrame:
        measures = [
            column for column in df.columns if column not in (*PANEL_KEY, *FETCH_ORDER)
        ]
        return df.selectExpr(
            *PANEL_KEY,
            f"struct({', '.join([*FETCH_ORDER, *measures])}) AS {struct_name}",
        )

    return pack_into_struct(bars, "bar").unionByName(
        pack_into_struct(ratios, "ratios"), allowMissingColumns=True
    )


def current_sides(sides: DataFrame) -> DataFrame:
    """Deduplicate the output of ``union_bars_and_ratios`` to the latest bar and ratios per stock and date.

    A single shuffle with partial aggregation replaces two deduplications and a join.
    """
    return sides.groupBy(*PANEL_KEY).agg(
        expr("max(bar) AS bar"), expr("max(ratios) AS ratios")
    )


def paired(current: DataFrame) -> DataFrame:
    """Keep the ``current_sides`` rows that have both a bar and ratios, and flatten them into measure columns."""
    matched = current.filter("bar IS NOT NULL AND ratios IS NOT NULL")
    return matched.select(*PANEL_KEY, "bar.*", "ratios.*").drop(*FETCH_ORDER)


def pair_fetches(bars: DataFrame, ratios: DataFrame) -> DataFrame:
    """Return the latest bar and ratios for each stock and date present in both inputs."""
    return paired(current_sides(union_bars_and_ratios(bars, ratios)))


def drop_incomplete(panel: DataFrame) -> DataFrame:
    """Drop rows with a missing close or volume."""
    return panel.dropna(subset=list(_REQUIRED_COLUMNS))


def is_complete() -> Column:
    """Return a predicate matching the rows that ``drop_incomplete`` keeps."""
    return expr(
        " AND ".join(
            f"{name} IS NOT NULL AND NOT isnan({name})" for name in _REQUIRED_COLUMNS
        )
    )


def compute_daily_medians(
    panel: DataFrame, columns: Sequence[str] = RATIOS
) -> DataFrame:
    """Compute the exact median of each column per date, as ``<column>_median``."""
    return compute_percentiles_by_date(
        panel, {f"{name}_median": (name, 0.5) for name in columns}
    )


def fill_with_medians(
    panel: DataFrame,
    columns: Sequence[str] = RATIOS,
    shared: bool = False,
    medians: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls with the date's median, adding ``<column>_median`` and the flag ``<column>_filled``."""
    flags = {
        f"{name}_filled": expr(f"{name} IS NULL AND {name}_median IS NOT NULL")
        for name in columns
    }
    imputed_values = {
        name: expr(f"coalesce({name}, {name}_median)") for name in columns
    }
    medians = compute_daily_medians(panel, columns) if medians is None else medians
    return broadcast_join_by_date(
        panel, materialize(medians) if shared else medians
    ).withColumns(flags | imputed_values)


def drop_outliers(panel: DataFrame, bounds: Bounds = RATIO_BOUNDS) -> DataFrame:
    """Keep the rows whose ratios lie strictly between their bounds. Rows with null ratios are dropped."""
    return panel.filter(
        " AND ".join(_within_bounds_sql(name, bound) for name, bound in bounds.items())
    )


def with_market_cap(panel: DataFrame) -> DataFrame:
    """Add ``market_cap``, estimated from the traded value and the turnover rate (in percent)."""
    return panel.selectExpr(
        "*", "try_divide(close * volume, turnover) * 100 AS market_cap"
    )


def clean(
    panel: DataFrame,
    bounds: Bounds = RATIO_BOUNDS,
    is_stored: bool = False,
    shared: bool = False,
    medians: DataFrame | None = None,
) -> DataFrame:
    """Drop incomplete rows, impute missing ratios and drop outliers. Extra columns are passed through.

    ``market_cap`` is added if the input has a ``turnover`` column. The medians need several scans, so the input
    is first materialized to scratch storage unless ``is_stored`` is set; pass only the required columns.
    Set ``shared`` when several actions reuse the result, so the medians are materialized and computed only once.
    To clean a subset of a date's rows, pass ``compute_daily_medians`` of all its complete rows as ``medians``.
    """
    complete = (
        drop_incomplete(panel) if is_stored else materialize(drop_incomplete(panel))
    )
    cleaned = drop_outliers(
        fill_with_medians(complete, list(bounds), shared, medians), bounds
    ).select(*panel.columns)
    return with_market_cap(cleaned) if "turnover" in panel.columns else cleaned


def get_rejected_rows(current: DataFrame, bounds: Bounds = RATIO_BOUNDS) -> DataFrame:
    """Return the ``current_sides`` rows that cleaning drops, with the first applicable rejection reason."""
    flagged = materialize(
        current.selectExpr(
            *PANEL_KEY,
            "CASE WHEN bar IS NULL THEN 'no_bar' WHEN ratios IS NULL THEN 'no_valuation' "
            + " ".join(
                f"WHEN bar.{name} IS NULL THEN 'no_{name}'"
                for name in _REQUIRED_COLUMNS
            )
            + " END AS lack",
            "bar.close",
            *(f"ratios.{name}" for name in bounds),
        )
    )
    when_clauses = ["WHEN lack IS NOT NULL THEN lack"]
    for name, bound in bounds.items():
        imputed_sql = f"coalesce({name}, {name}_median)"
        label = name.removesuffix("_ttm")
        when_clauses.append(f"WHEN {imputed_sql} IS NULL THEN '{label}_unknown'")
        when_clauses.append(
            f"WHEN NOT ({_within_bounds_sql(imputed_sql, bound)}) THEN '{label}_out_of_range'"
        )
    return (
        broadcast_join_by_date(
            flagged,
            compute_daily_medians(flagged.filter("lack IS NULL"), list(bounds)),
            "left",
        )
        .selectExpr(
            *PANEL_KEY, f"CASE {' '.join(when_clauses)} END AS reason", "close", *bounds
        )
        .filter("reason IS NOT NULL")
    )


def forward_fill_ratios(current: DataFrame) -> DataFrame:
    """Forward-fill each stock's ratios for every bar in ``current_sides``, including each value's source date."""
    running_window = (
        "OVER (PARTITION BY ts_code ORDER BY trade_date ROWS UNBOUNDED PRECEDING)"
    )
    columns = []
    for name in RATIOS:
        source_date_sql = f"IF(ratios.{name} IS NULL, NULL, trade_date)"
        columns.append(f"last(ratios.{name}, true) {running_window} AS {name}")
        columns.append(
            f"max({source_date_sql}) {running_window} AS {name.removesuffix('_ttm')}_date"
        )
    return (
        current.selectExpr(*PANEL_KEY, "bar IS NOT NULL AS has_bar", *columns)
        .filter("has_bar")
        .drop("has_bar")
    )


def _within_bounds_sql(value_sql: str, bound: tuple[float, float]) -> str:
    return f"{value_sql} > {double(bound[0])} AND {value_sql} < {double(bound[1])}"
