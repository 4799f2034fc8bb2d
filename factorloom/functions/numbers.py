"""Arithmetic and aggregate expressions that return null, rather than an error or infinity, when undefined."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql.functions import expr


def double(number: float) -> str:
    """Format a number as a SQL DOUBLE literal; Spark would parse a bare ``0.2`` as DECIMAL."""
    return f"({float(number)!r}D)"


def finite(number: str) -> Column:
    """Replace NaN and infinite values with null, since Spark would otherwise include them in sorts and averages."""
    return expr(f"nanvl({number} - ({number} - {number}), NULL)")


def clip(number: str, lower: str, upper: str) -> Column:
    """Clip a number to the range [``lower``, ``upper``], preserving nulls."""
    return expr(
        f"CASE WHEN {number} < {lower} THEN {lower} WHEN {number} > {upper} THEN {upper} ELSE {number} END"
    )


def percent_change(value: str, base: str) -> Column:
    """Return the percent change from ``base`` to ``value``, or null if the base is not positive."""
    return expr(f"IF({base} > 0, ({value} / {base} - 1) * 100, NULL)")


def deviation(number: str) -> Column:
    """Aggregate: return the sample standard deviation, exactly 0 for constant input and null for a single value."""
    return expr(f"stddev_samp({number}) * IF(min({number}) < max({number}), 1, 0)")


def correlation(x: str, y: str) -> Column:
    """Aggregate: return the Pearson correlation of two non-null columns, or null if either is constant."""
    pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return clip(
        f"IF(min({x}) < max({x}) AND min({y}) < max({y}), {pearson}, NULL)", "-1D", "1D"
    )


def elementwise_sum(array_expr: str) -> Column:
    """Aggregate: return the element-wise sum of equal-length arrays."""
    return vector_to_array(Summarizer.sum(array_to_vector(expr(array_expr))))
