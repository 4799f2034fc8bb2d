"""Read market data tables and read/write stage output tables using declared schemas."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, from_csv, max_by, struct
from pyspark.sql.types import LongType, StringType, StructField, StructType

from factorloom.functions.text import padded_code
from factorloom.schemas import MARKET_TABLES, STAGE_TABLES, Layout
from factorloom.sources import staging, text_lines
from factorloom.sources.filesystem import Location
from factorloom.sources.scratch import new_folder_path

log = logging.getLogger(__name__)

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}
# Cap the file size so a single task can read each file back without first scanning for multiline records.
_CSV_WRITE_OPTIONS = {"maxRecordsPerFile": 1_000_000}
# These columns are never null, so an empty field is read as an empty string.
_CODE_COLUMNS = ("ts_code", "code")


def read_market_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw Parquet table from a market data directory."""
    return spark.read.schema(MARKET_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def write_csv(df: DataFrame, path: str, layout: Layout) -> None:
    """Overwrite a directory with UTF-8 CSV files using the layout's headers. Existing data is preserved on failure."""
    output_df = _flatten_for_csv(df, layout, map(layout.header, layout.schema.names))
    staging.replace_table(
        Location(df.sparkSession, path),
        output_df.write.options(**_CSV_DIALECT, **_CSV_WRITE_OPTIONS).csv,
    )


def read_csv(
    spark: SparkSession, path: str, layout: Layout, with_position: bool = False
) -> DataFrame:
    """Read a CSV file or directory, resolving columns by name and ignoring those not in the layout.

    Large files are read in parallel even if they contain multiline records, which a quick initial scan detects.
    ``with_position`` adds a ``_position`` column that orders rows by file name, then by position within the file.
    Missing columns, malformed values and inconsistent headers across files raise an error.
    """
    csv_schema = _build_csv_schema(path, layout, _read_csv_headers(spark, path))
    if text_lines.has_multiline_records(spark.read.text(path)):
        records = text_lines.assemble_csv_records(spark.read.text(path, lineSep="\n"))
        options = {
            name: str(value)
            for name, value in _CSV_READ_OPTIONS.items()
            if name != "header"
        }
        string_schema = StructType(
            [StructField(name, StringType()) for name in csv_schema.names]
        )
        if (
            records.filter("is_header")
            .select(from_csv("record", string_schema.toDDL(), options))
            .distinct()
            .count()
            > 1
        ):
            raise ValueError(f"the files of {path} have different headers")
        parsed = from_csv("record", csv_schema.toDDL(), options).alias("fields")
        df = (
            records.filter("NOT is_header")
            .select(parsed, "position")
            .selectExpr("fields.*", "position AS _position")
        )
    else:
        df = spark.read.options(**_CSV_READ_OPTIONS).csv(path, csv_schema)
        df = _with_file_position(df) if with_position else df
    return df.selectExpr(*_csv_select_exprs(layout), *["_position"] * with_position)


def _with_file_position(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{text_lines.POSITION_EXPR} AS _position")


def _read_csv_headers(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**_CSV_READ_OPTIONS).csv(path, multiLine=True).columns


def _build_csv_schema(path: str, layout: Layout, file_headers: list[str]) -> StructType:
    """Build the read schema in header order. Spark binds by position and would otherwise silently swap columns."""
    declared_fields = {layout.header(field.name): field for field in layout.schema}
    if missing := [header for header in declared_fields if header not in file_headers]:
        raise ValueError(f"{path} lacks the columns {missing}")
    read_types = {
        header: field.dataType
        for header, field in declared_fields.items()
        if field.dataType != LongType()
    }
    return StructType(
        [
            StructField(header, read_types.get(header, StringType()))
            for header in file_headers
        ]
    )


def _csv_select_exprs(layout: Layout) -> list[str]:
    column_exprs = (
        f"{_csv_column_expr(layout.header(field.name), field)} AS `{field.name}`"
        for field in layout.schema
    )
    return [*column_exprs, *_extras_array_exprs(layout)]


def _csv_column_expr(header: str, field: StructField) -> str:
    if field.dataType == LongType():
        # DataFrame libraries write integers as floats (e.g. 12.0) when the column contains nulls.
        return f"bigint(IF(`{header}` LIKE '%.0', left(`{header}`, length(`{header}`) - 2), `{header}`))"
    return f"coalesce(`{header}`, '')" if field.name in _CODE_COLUMNS else f"`{header}`"


def _flatten_for_csv(
    df: DataFrame, layout: Layout, headers: Iterable[str]
) -> DataFrame:
    extras = layout.extras or ()
    flat_df = df.selectExpr(
        *layout.schema.names, *(f"extras[{index}]" for index in range(len(extras)))
    )
    return flat_df.toDF(*headers, *extras)


def _extras_array_exprs(layout: Layout) -> list[str]:
    if layout.extras is None:
        return []
    quoted_names = ("`" + header.replace("`", "``") + "`" for header in layout.extras)
    return [
        f"CAST(array({', '.join(f'string({name})' for name in quoted_names)}) AS ARRAY<STRING>) AS extras"
    ]


class OutputFolder:
    """A directory of output tables, each named ``<table>.csv`` or ``<table>.parquet``.

    The path defaults to a new directory under the session's shared directory. Tables are overwritten atomically;
    see ``staging``.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, file_format: str = "csv"
    ):
        if file_format not in ("csv", "parquet"):
            raise ValueError(
                f"file_format must be 'csv' or 'parquet', not {file_format!r}"
            )
        self.spark = spark
        self.path = path or new_folder_path(spark, "output")
        self.is_named = path is not None
        self.file_format = file_format
        self._written: dict[str, Layout] = {}

    def path_of(self, table_name: str) -> str:
        """Return the table's path."""
        return f"{self.path}/{table_name}.{self.file_format}"

    def location_of(self, table_name: str) -> Location:
        """Return the location of the table's current version, even after an interrupted overwrite."""
        return staging.get_current_version(
            Location(self.spark, self.path_of(table_name))
        )

    def extra_headers(self, table_name: str) -> tuple[str, ...]:
        """Return the headers of a stage table's undeclared columns, excluding a redundant ``ts_code``."""
        if table_name in self._written:
            return self._written[table_name].extras or ()
        layout = STAGE_TABLES[table_name]
        path = str(self.location_of(table_name))
        if self.file_format == "csv":
            file_headers, declared_headers = _read_csv_headers(self.spark, path), list(
                map(layout.header, layout.schema.names)
            )
        else:
            file_headers, declared_headers = (
                self.spark.read.parquet(path).columns,
                layout.schema.names,
            )
        return tuple(
            header
            for header in file_headers
            if header not in (*declared_headers, "ts_code")
        )

    def read(self, table_name: str, keep_extras: bool = False) -> DataFrame:
        """Read a stage table, or any table written by this instance, using its layout.

        ``keep_extras`` adds an ``extras`` array with the string values of the columns listed by ``extra_headers``.
        """
        return self._scan(table_name, keep_extras, with_position=False)

    def read_unique(self, table_name: str, keep_extras: bool = False) -> DataFrame:
        """Read a stage table with one row per date and padded code, as required for every stage's input.

        Tables not written by this instance are deduplicated, keeping the last row per key in file name and line order.
        """
        if table_name in self._written:
            return self.read(table_name, keep_extras)
        df = self._scan(table_name, keep_extras, with_position=True)
        dedup_keys = (
            ["trade_date", padded_code("ts_code")]
            if "ts_code" in df.columns
            else ["trade_date"]
        )
        last_row = max_by(struct(*df.drop("_position").columns), "_position")
        return df.groupBy(*dedup_keys).agg(last_row.alias("_line")).select("_line.*")

    def write(self, table_name: str, df: DataFrame, extras: Sequence[str] = ()) -> None:
        """Overwrite a table and log its row and date counts, which are observed during the write.

        ``extras`` names additional columns whose values come from the DataFrame's ``extras`` array.
        """
        layout = STAGE_TABLES.get(table_name) or Layout(df.schema)
        layout = (
            layout if self.file_format == "csv" else Layout(layout.schema)
        ).with_extras(extras)
        metric_exprs = ["count(*) AS rows"] + [
            "size(collect_set(trade_date)) AS dates"
        ] * ("trade_date" in df.columns)
        observation = Observation()
        df = df.observe(observation, *map(expr, metric_exprs))
        if self.file_format == "csv":
            write_csv(df, self.path_of(table_name), layout)
        else:
            flat_df = _flatten_for_csv(df, layout, layout.schema.names)
            staging.replace_table(
                Location(self.spark, self.path_of(table_name)), flat_df.write.parquet
            )
        self._written[table_name] = layout
        log.info(
            "wrote %s: %s",
            self.path_of(table_name),
            ", ".join(f"{count} {metric}" for metric, count in observation.get.items()),
        )

    def publish(self, table_name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        self.write(table_name, df)
        return self.read(table_name)

    def _scan(
        self, table_name: str, keep_extras: bool, with_position: bool
    ) -> DataFrame:
        stored_layout = self._written.get(table_name) or STAGE_TABLES[table_name]
        path = str(self.location_of(table_name))
        layout = replace(
            stored_layout,
            extras=self.extra_headers(table_name) if keep_extras else None,
        )
        if self.file_format == "parquet":
            df = (
                self.spark.read
                if keep_extras
                else self.spark.read.schema(layout.schema)
            ).parquet(path)
            df = _with_file_position(df) if with_position else df
            return df.selectExpr(
                *layout.schema.names,
                *_extras_array_exprs(layout),
                *["_position"] * with_position,
            )
        if table_name not in self._written:
            return read_csv(self.spark, path, layout, with_position)
        csv_schema = _build_csv_schema(
            path,
            layout,
            [
                *map(stored_layout.header, stored_layout.schema.names),
                *(stored_layout.extras or ()),
            ],
        )
        return (
            self.spark.read.options(**_CSV_READ_OPTIONS)
            .csv(path, csv_schema, multiLine=True)
            .selectExpr(_csv_select_exprs(layout))
        )
