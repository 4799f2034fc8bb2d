"""Helpers for building and collecting small DataFrames in tests with hand-computed results."""

from collections.abc import Sequence
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2025-06-01."""
    return date(2025, 5, 31) + timedelta(number)


def make_clean_rows(
    spark: SparkSession, step: int = 1, **closes_by_code: Sequence[float]
) -> DataFrame:
    """Build clean rows from closing prices, spaced ``step`` days apart from day 1, with a P/E ratio of 20."""
    rows = [
        (code, day(1 + step * index), float(close), 20.0)
        for code, closes in closes_by_code.items()
        for index, close in enumerate(closes)
    ]
    return spark.createDataFrame(
        rows, "ts_code string, trade_date date, close double, pe_ttm double"
    )


def make_return_series(spark: SparkSession, returns_pdf: pd.DataFrame) -> DataFrame:
    """Convert returns with one column per stock, indexed by epoch day, to the ``factors.collect_return_series`` schema."""
    rows = [
        (
            code,
            returns_pdf[code].dropna().index.tolist(),
            returns_pdf[code].dropna().tolist(),
        )
        for code in returns_pdf
    ]
    return spark.createDataFrame(
        rows, "ts_code string, days array<int>, returns array<double>"
    )


def values(df: DataFrame, column: str, *order: str) -> list:
    """Collect a column into a list, sorted by the ``order`` columns or, by default, by the column itself."""
    return [row[column] for row in df.orderBy(*(order or [column])).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
