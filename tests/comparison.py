"""Helpers for running SQL in DuckDB and comparing tables regardless of row order."""

import math

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from factorloom.plans import sql
from factorloom.schemas import MARKET_TABLES

# Differences of large monetary sums need a looser absolute tolerance: rounding error does not shrink with the result.
_MONEY_DIFFERENCE_COLUMNS = {
    "trade_value",
    "profit",
    "invested_value",
    "bought",
    "sold",
    "net_value",
}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a market data directory."""
    with duckdb.connect() as connection:
        for table in MARKET_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return connection.sql(statement).to_arrow_table()


def get_expected_rows(data_dir: str, query_name: str) -> pd.DataFrame:
    """Run one of the library's SQL statements and return the result as a pandas DataFrame."""
    return run_sql(data_dir, sql.build_statement(query_name)).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same columns, types and rows, comparing floats to nine digits."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        for column, value in actual_row.items():
            assert _values_match(
                column, value, expected_row[column]
            ), f"{column} differs: {actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "map" if pa.types.is_map(field.type) else str(field.type))
        for field in table.schema
    ]


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_map(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    ).to_pylist()


def _values_match(column: str, actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual,
            expected,
            rel_tol=1e-9,
            abs_tol=1e-4 if column in _MONEY_DIFFERENCE_COLUMNS else 1e-9,
        )
    return actual == expected
