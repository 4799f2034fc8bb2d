"""Join results back to input rows without column name collisions."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct


def struct_excluding(df: DataFrame, excluded: Collection[str]) -> Column:
    """Pack all columns except ``excluded`` into a struct so their names cannot collide with an operator's columns."""
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return struct(*(col(f"`{name}`") for name in escaped_names))


def left_join_results(
    df: DataFrame,
    results: DataFrame,
    keys: Mapping[str, Column],
    columns: Mapping[str, str],
) -> DataFrame:
    """Left-join ``results`` on ``keys`` computed from ``df``, and add or replace ``columns``.

    ``columns`` maps output column names to SQL expressions over ``results``.
    """
    passthrough = struct_excluding(df, columns).alias("carried")
    packed = df.select(passthrough, *(key.alias(name) for name, key in keys.items()))
    result_columns = (
        expr(expression).alias(name) for name, expression in columns.items()
    )
    return packed.join(results, list(keys), "left").select("carried.*", *result_columns)
