"""Exact percentiles per date, for any number of stocks.

Dates within the group size limit are sorted directly. Larger dates use iterative histogram refinement:
each pass counts the values per bin and keeps the bin containing the target position, which the next
pass subdivides. Only counts are shuffled until the remaining values are few enough to sort.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from factorloom.functions.numbers import double
from factorloom.operators.calendars import broadcast_join_by_date
from factorloom.partitioning import transform_by_group_size, get_group_limit
from factorloom.sources.scratch import materialize

_NUM_BINS = 1024
_SEARCH_KEY = ["trade_date", "name"]

PercentileSpecs = Mapping[str, tuple[str, float]]


def compute_percentiles_by_date(df: DataFrame, specs: PercentileSpecs) -> DataFrame:
    """Return one row per date, with a column for each entry in ``specs``: name -> (column, quantile from 0 to 1).

    For n sorted values, quantile p is at position p * (n - 1), with linear interpolation. Values
    must be finite, and nulls are ignored. ``df`` is read more than once.
    """

    def compute_percentiles(groups: DataFrame, is_oversized: bool) -> DataFrame:
        return (
            _percentiles_by_histogram(groups, specs)
            if is_oversized
            else _percentiles_by_sorting(groups, specs)
        )

    return transform_by_group_size(df, ["trade_date"], compute_percentiles)


def _percentiles_by_sorting(df: DataFrame, specs: PercentileSpecs) -> DataFrame:
    columns = dict.fromkeys(column for column, _ in specs.values())
    sorted_values = df.groupBy("trade_date").agg(
        *(expr(f"sort_array(collect_list({c})) AS _{c}") for c in columns)
    )
    percentile_exprs = (
        f"{_percentile_sql(f'_{column}', f'{double(quantile)} * (size(_{column}) - 1)')} AS {name}"
        for name, (column, quantile) in specs.items()
    )
    return sorted_values.selectExpr("trade_date", *percentile_exprs)


def _percentiles_by_histogram(df: DataFrame, specs: PercentileSpecs) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', {double(quantile)}, double({column})"
        for name, (column, quantile) in specs.items()
    )
    values = df.selectExpr(
        "trade_date", f"stack({len(specs)}, {stack_args}) AS (name, share, x)"
    )
    # Each search tracks a range [`low`, `high`], its value count (`inside`) and the target `position` within it.
    searches = values.groupBy(*_SEARCH_KEY).agg(
        expr("min(x) AS low"),
        expr("max(x) AS high"),
        expr("count(x) AS inside"),
        expr("max(share) * (count(x) - 1) AS position"),
    )
    is_converged = expr(
        f"low <=> high OR inside <= {max(2, get_group_limit(df.sparkSession))}"
    )
    converged = []
    while True:
        searches = materialize(searches)
        converged.append(searches.filter(is_converged))
        searches = searches.filter(~is_converged)
        if searches.isEmpty():
            break
        searches = _narrow_search_ranges(_filter_to_search_ranges(values, searches))

    searches = reduce(DataFrame.unionByName, converged)
    is_resolved = expr("low <=> high OR inside = 2")
    from_bounds = searches.filter(is_resolved).selectExpr(
        *_SEARCH_KEY, f"{_interpolate_sql('low', 'high', 'position')} AS x"
    )
    from_sorting = (
        _filter_to_search_ranges(values, searches.filter(~is_resolved))
        .groupBy(*_SEARCH_KEY, "position")
        .agg(expr("sort_array(collect_list(x)) AS xs"))
        .selectExpr(*_SEARCH_KEY, f"{_percentile_sql('xs', 'position')} AS x")
    )
    pivot_exprs = (
        expr(f"max(x) FILTER (WHERE name = '{name}') AS {name}") for name in specs
    )
    return materialize(
        from_bounds.unionByName(from_sorting).groupBy("trade_date").agg(*pivot_exprs)
    )


def _filter_to_search_ranges(values: DataFrame, searches: DataFrame) -> DataFrame:
    return broadcast_join_by_date(values, searches, also_on=["name"]).filter(
        "x >= low AND x <= high"
    )


def _narrow_search_ranges(candidates: DataFrame) -> DataFrame:
    """Narrow each search range to the bin, or the gap between two bins, that contains its target position.

    The endpoints of a range always fall into different bins, so every pass makes progress.
    """
    # Halve the operands so that the width of a very large range does not overflow.
    fraction = "IF(high - low < 1e300D, (x - low) / (high - low), (x / 2 - low / 2) / (high / 2 - low / 2))"
    bins = candidates.groupBy(
        *_SEARCH_KEY, "position", expr(f"floor({fraction} * {_NUM_BINS}) AS bin")
    ).agg(expr("min(x) AS least"), expr("max(x) AS most"), expr("count(*) AS n"))
    cumulative_count = F.sum("n").over(Window.partitionBy(*_SEARCH_KEY).orderBy("bin"))
    target_bins = bins.withColumn("through", cumulative_count).filter(
        "floor(position) < through AND ceil(position) >= through - n"
    )
    return target_bins.groupBy(*_SEARCH_KEY).agg(
        expr("IF(count(*) = 1, min(least), min(most)) AS low"),
        expr("IF(count(*) = 1, max(most), max(least)) AS high"),
        expr("IF(count(*) = 1, max(n), 2) AS inside"),
        expr(
            "max(position) - IF(count(*) = 1, min(through - n), min(through) - 1) AS position"
        ),
    )


def _percentile_sql(sorted_array: str, position: str) -> str:
    low, high = (
        f"get({sorted_array}, int({round_fn}({position})))"
        for round_fn in ("floor", "ceil")
    )
    return _interpolate_sql(low, high, f"({position} - floor({position}))")


def _interpolate_sql(low: str, high: str, fraction: str) -> str:
    return f"IF({low} = {high}, {low}, (1 - {fraction}) * {low} + {fraction} * {high})"
