"""Parsing of provider responses, which are unquoted CSV text.

Files in the same feed vary in their columns and column order, so each file is mapped to the
declared layout using its own header. Files are parsed independently, and malformed content
never fails the job. Rejected files and lines are reported by ``unreadable``.

Two input formats are supported: one row per file, with its text in ``body``, or one row per chunk of ``lines``,
with the starting line number in ``first_line`` and the file's ``header_line`` and ``is_empty`` flag.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    lit,
    transform,
    when,
)

from factorloom.functions.text import (
    code_of_file,
    padded_code,
    parse_date,
    parse_number,
    parse_whole,
)
from factorloom.partitioning import repartition_by_keys
from factorloom.schemas import LINE_ORDER, PANEL_KEY, STAGE_TABLES, Layout


@dataclass(frozen=True)
class Feed:
    """A provider feed, defined by its layout and the columns required on every line."""

    layout: Layout
    required: tuple[str, ...]

    def reads(self, column: str) -> bool:
        """Return whether a column is read from the CSV fields. A non-required stock code comes from the file name."""
        return column in (
            self.required if column in PANEL_KEY else self.layout.schema.names
        )


FEEDS = {
    "bars": Feed(STAGE_TABLES["stock_daily"], ("trade_date", "ts_code")),
    "valuation": Feed(STAGE_TABLES["valuation"], ("trade_date",)),
    "index": Feed(STAGE_TABLES["benchmark"], ("trade_date",)),
}
LINES_PER_CHUNK = 2000

_PARSERS = {"double": parse_number, "long": parse_whole}
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_IS_EMPTY_EXPR = rf"body IS NULL OR NOT body RLIKE '[^\n\r{_BYTE_ORDER_MARK}]'"
_MAX_EXTRAS = 1000


def strip_bom_and_cr(text_expr: str) -> str:
    """Build a SQL expression that strips byte order marks and carriage returns from ``text_expr``."""
    return rf"replace(replace({text_expr}, '{_BYTE_ORDER_MARK}'), '\r')"


def parse_feeds(
    files: DataFrame,
    feeds: Sequence[str],
    extras: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Parse feeds in one scan into one row per file and one typed row per valid line, using their combined schema.

    The file-level row has ``line_no`` 1, the requested stock code, and a ``failure`` reason if the entire file is
    rejected. Lines of feeds with no code column also get the requested code. Missing or unparsable measures are null.
    If extra headers are given for a feed, the ``extras`` array holds their raw values, or null where empty or missing.
    """
    column_types = {
        column.name: column.dataType.typeName()
        for feed in feeds
        for column in FEEDS[feed].layout.schema
    }
    measures = {
        name: _PARSERS[type_name](name)
        for name, type_name in column_types.items()
        if name not in PANEL_KEY
    }
    chunks = _bind_header_columns(
        _split_into_chunks(files.filter(col("feed").isin(*feeds))), *measures
    )
    fields = {
        name: expr(f"nullif(get(fields, {name}_at), '')")
        for name in (*PANEL_KEY, *measures)
    }
    if feed_extras := {
        feed: headers for feed, headers in (extras or {}).items() if headers
    }:
        extra_names = coalesce(
            *(
                when(col("feed") == feed, lit(list(headers)))
                for feed, headers in feed_extras.items()
            )
        )
        chunks = chunks.withColumn("extras_at", transform(extra_names, _header_index))
        fields["extras"] = expr(
            "transform(extras_at, n -> IF(get(fields, n) = '', NULL, get(fields, n)))"
        )
    lines = _split_lines(chunks.withColumn("requested", code_of_file("file_name")))
    raw_df = lines.filter("line_no = 1 OR size(fields) = width").withColumns(fields)
    # Wrap the date parsing in a generator, or Spark would inline it into every filter on the date.
    parsed_df = raw_df.withColumn(
        "trade_date", explode(array(parse_date("trade_date")))
    )
    valid_df = parsed_df.filter(
        "line_no = 1 OR (trade_date IS NOT NULL AND (ts_code IS NOT NULL OR ts_code_at IS NULL))"
    )
    code = when(expr("line_no = 1 OR ts_code_at IS NULL"), col("requested")).otherwise(
        padded_code("ts_code")
    )
    metadata_columns = [
        name for name in (*LINE_ORDER, "stamp", "feed") if name in lines.columns
    ]
    return valid_df.withColumns({"ts_code": code, **measures}).select(
        *metadata_columns, "failure", *fields
    )


def parse_feed(files: DataFrame, feed: str) -> DataFrame:
    """Parse a feed into one typed row per valid line, with its ``file_id``, ``line_no`` and ``fetched_at``."""
    return (
        parse_feeds(files, [feed])
        .filter("line_no > 1")
        .select(*LINE_ORDER, *FEEDS[feed].layout.schema.names)
    )


def extra_headers(files: DataFrame, feed: str) -> list[str]:
    """Return the sorted headers found in a feed's valid files, excluding the declared ones and ``ts_code``."""
    layout = FEEDS[feed].layout
    valid_files = _bind_header_columns(
        _with_header(files.filter(col("feed") == feed))
    ).filter("failure IS NULL")
    known_headers = ["", "ts_code", *map(layout.header, layout.schema.names)]
    names_df = valid_files.select(
        explode(array_except("header", lit(known_headers))).alias("name")
    ).distinct()
    extra_names = [name for (name,) in names_df.orderBy("name").take(_MAX_EXTRAS + 1)]
    if len(extra_names) > _MAX_EXTRAS:
        raise ValueError(
            f"the {feed} files have more than {_MAX_EXTRAS} extra columns between them"
        )
    return extra_names


def unreadable(files: DataFrame) -> DataFrame:
    """Return the files (as line 0) and nonempty lines that ``parse_feed`` rejects, each with a reason."""
    lines = _split_lines(
        _bind_header_columns(_split_into_chunks(files.filter(col("feed").isin(*FEEDS))))
    )
    reason_expr = """
        CASE
            WHEN failure IS NOT NULL THEN failure
            WHEN line_no = 1 OR fields = array('') THEN NULL
            WHEN size(fields) != width THEN 'field_count'
            WHEN trade_date IS NULL THEN 'bad_date'
            WHEN get(fields, ts_code_at) = '' THEN 'no_code'
        END AS reason"""
    validated_df = lines.withColumn(
        "trade_date", parse_date("get(fields, trade_date_at)")
    ).selectExpr(
        "file_id",
        "IF(failure IS NULL, line_no, 0) AS line_no",
        "feed",
        reason_expr,
        "IF(failure IS NULL, array_join(fields, ','), NULL) AS raw_line",
        "fetched_at",
    )
    return validated_df.filter("reason IS NOT NULL")


def _with_header(files: DataFrame) -> DataFrame:
    if "body" not in files.columns:
        return files
    first_line = strip_bom_and_cr(r"substring_index(body, '\n', 1)")
    return files.selectExpr(
        "*", f"{first_line} AS header_line", f"{_IS_EMPTY_EXPR} AS is_empty"
    )


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Split files into chunks of lines and repartition them, so that large files are parsed in parallel."""
    if "body" not in files.columns:
        return files
    lines_expr = rf"split(coalesce({strip_bom_and_cr('body')}, ''), '\n')"
    df = _with_header(files).selectExpr("* EXCEPT (body)", f"{lines_expr} AS whole")
    starts_expr = f"sequence(1, size(whole), {LINES_PER_CHUNK})"
    chunks_expr = f"transform({starts_expr}, n -> struct(n AS first_line, slice(whole, n, {LINES_PER_CHUNK}) AS lines))"
    return repartition_by_keys(
        df.selectExpr("* EXCEPT (whole)", f"inline_outer({chunks_expr})"),
        "file_id",
        "first_line",
    )


def _bind_header_columns(files: DataFrame, *measures: str) -> DataFrame:
    """Add the ``header``, its ``width``, the file's ``failure``, and a ``<column>_at`` index per key and measure.

    An index is -1 if the column is missing from the header, and null if the feed does not read it.
    """
    column_indexes = {}
    for column in (*PANEL_KEY, *measures):
        headers = {
            name: feed.layout.header(column)
            for name, feed in FEEDS.items()
            if feed.reads(column)
        }
        cases = (f"WHEN '{name}' THEN '{header}'" for name, header in headers.items())
        column_indexes[f"{column}_at"] = _header_index(
            expr(f"CASE feed {' '.join(cases)} END")
        )
    failure = "CASE WHEN is_empty THEN 'empty_file' WHEN least(trade_date_at, ts_code_at) < 0 THEN 'bad_header' END"
    indexed_df = files.selectExpr("*", "split(header_line, ',') AS header").withColumns(
        column_indexes
    )
    return indexed_df.selectExpr("*", "size(header) AS width", f"{failure} AS failure")


def _header_index(name: Column) -> Column:
    return array_position("header", name).cast("int") - 1


def _split_lines(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per line with ``line_no`` and ``fields``. Rejected files keep only line 1."""
    lines_expr = "IF(failure IS NULL, lines, slice(lines, 1, int(first_line = 1)))"
    lines = chunks.selectExpr(
        "*",
        f"posexplode(transform({lines_expr}, line -> split(line, ','))) AS (offset, fields)",
    )
    return lines.selectExpr("*", "first_line + offset AS line_no")
