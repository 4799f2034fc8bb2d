"""Cross-sectional scoring of stocks against their peers.

Means and standard deviations use partial aggregation and a join rather than a window per date, so no task
processes a whole cross-section. The input is read twice; pass a stored or materialized table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from factorloom.defaults import FACTORS
from factorloom.functions.numbers import clip, deviation, double
from factorloom.operators.calendars import broadcast_join_by_date
from factorloom.operators.percentiles import compute_percentiles_by_date
from factorloom.sources.scratch import materialize


def standardize(
    rows: DataFrame, factors: Sequence[str] = FACTORS, within: Sequence[str] = ()
) -> DataFrame:
    """Add each factor's z-score per date as ``standardized_<factor>``, and the peer group size as ``peers``.

    ``within`` splits each date into smaller peer groups, with nulls forming their own group. Constant
    values score 0, and a group with a single value gets a null score.
    """
    moments = [expr("count(*) AS peers")]
    for name in factors:
        moments += [
            expr(f"avg({name}) AS _{name}_mean"),
            deviation(name).alias(f"_{name}_spread"),
        ]
    group_stats = rows.groupBy("trade_date", *within).agg(*moments)
    if within:
        # The number of peer groups is unbounded, so let Spark choose the join strategy from the materialized size.
        keys = ("trade_date", *within)
        group_stats = materialize(
            group_stats.withColumnsRenamed({key: f"_{key}" for key in keys})
        )
        joined = rows.join(
            group_stats, expr(" AND ".join(f"{key} <=> _{key}" for key in keys))
        )
    else:
        joined = broadcast_join_by_date(rows, group_stats)
    score_exprs = (
        f"CASE WHEN _{name}_spread > 0 THEN ({name} - _{name}_mean) / _{name}_spread "
        f"WHEN _{name}_spread = 0 AND {name} IS NOT NULL THEN 0 END AS standardized_{name}"
        for name in factors
    )
    return joined.selectExpr(*rows.columns, "peers", *score_exprs)


def summed_score(factors: Sequence[str] = FACTORS) -> Column:
    """Return the sum of the standardized factors, treating nulls as 0."""
    return expr(" + ".join(f"coalesce(standardized_{name}, 0)" for name in factors))


def weighted_score(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the standardized factors, or null if any factor is null."""
    return expr(
        " + ".join(
            f"{double(weight)} * standardized_{name}"
            for name, weight in weights.items()
        )
    )


def composite_scores(
    rows: DataFrame, factors: Sequence[str] = FACTORS, within: Sequence[str] = ()
) -> DataFrame:
    """``standardize`` the factors and add their sum as ``composite_score``."""
    return standardize(rows, factors, within).withColumn(
        "composite_score", summed_score(factors)
    )


def winsorize(
    rows: DataFrame, factors: Sequence[str] = FACTORS, tail: float = 0.01
) -> DataFrame:
    """Clip each factor to its exact ``tail`` and ``1 - tail`` quantiles per date."""
    if not 0 <= tail <= 0.5:
        raise ValueError(f"tail must lie from 0 to 0.5, not {tail}")
    specs = {f"{name}_low": (name, tail) for name in factors} | {
        f"{name}_high": (name, 1 - tail) for name in factors
    }
    with_bounds = broadcast_join_by_date(
        rows, materialize(compute_percentiles_by_date(rows, specs))
    )
    clipped = {name: clip(name, f"{name}_low", f"{name}_high") for name in factors}
    return with_bounds.withColumns(clipped).select(*rows.columns)


def with_approximate_percentile(
    rows: DataFrame, column: str, bits: int = 8
) -> DataFrame:
    """Add ``percentile``: the approximate fraction of the date's rows with a value at or below this row's.

    A mergeable sketch yields ``2 ** bits`` cut points per date, and each value is located among them by
    binary search, so the rows are neither sorted nor shuffled. The error is below ``1.25 / 2 ** bits``.
    """
    num_cuts = 2**bits
    quantiles = ", ".join(double(cut / num_cuts) for cut in range(1, num_cuts + 1))
    sketch = expr(
        f"percentile_approx({column}, array({quantiles}), {4 * num_cuts}) AS _cuts"
    )
    binned = broadcast_join_by_date(
        rows, rows.groupBy("trade_date").agg(sketch)
    ).withColumn("_passed", lit(0))
    for step in (2**bit for bit in range(bits, -1, -1)):
        step_expr = f"IF(get(_cuts, _passed + {step - 1}) <= {column}, _passed + {step}, _passed)"
        binned = binned.withColumn("_passed", expr(step_expr))
    return binned.selectExpr(*rows.columns, f"_passed / {num_cuts} AS percentile")
