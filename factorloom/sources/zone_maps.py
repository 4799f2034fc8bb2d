"""Zone maps that record each landed file's date and code ranges, so later runs can skip files that cannot match.

A zone is computed as a by-product of parsing a file. It covers the whole file regardless of the query, so it can be
reused for any index and date range. It is valid only while the file's ``stamp`` is unchanged.
"""

from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from factorloom.sources.filesystem import Location

FILE_VERSION_KEY = ["file_id", "stamp"]

_ZONE_SCHEMA = """
    file_id long, stamp long, feed string, ts_code string, failure string, readable_lines long,
    first_date date, last_date date, first_code string, last_code string"""


def compute_zones(parsed_lines: DataFrame) -> DataFrame:
    """Compute one zone per file from ``provider_files.parse_feeds`` output: its status and min/max dates and codes.

    ``ts_code`` is the code the file was requested for. The ranges are null if no line could be parsed.
    """
    return parsed_lines.groupBy(*FILE_VERSION_KEY, "feed").agg(
        expr("max(ts_code) FILTER (WHERE line_no = 1) AS ts_code"),
        expr("max(failure) AS failure"),
        expr("count(trade_date) AS readable_lines"),
        expr("min(trade_date) AS first_date"),
        expr("max(trade_date) AS last_date"),
        expr("min(ts_code) FILTER (WHERE line_no > 1) AS first_code"),
        expr("max(ts_code) FILTER (WHERE line_no > 1) AS last_code"),
    )


def with_can_match(
    zones: DataFrame, members: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Add ``can_match``, which is false only if the file has no rows for any index member in the date range.

    A single-stock file must match a member's code. A multi-stock file must overlap the members' code range.
    """
    min_code, max_code = (
        members.select(agg_func("code")).scalar() for agg_func in (F.min, F.max)
    )
    codes_overlap = (col("first_code") <= max_code) & (col("last_code") >= min_code)
    has_member = expr("feed = 'index' OR code IS NOT NULL") | (
        expr("first_code < last_code") & codes_overlap
    )
    dates_overlap = (
        (col("readable_lines") > 0)
        & (col("first_date") <= end_date)
        & (col("last_date") >= start_date)
    )
    joined_df = zones.join(members.select("code"), expr("first_code = code"), "left")
    return joined_df.select(
        *zones.columns,
        coalesce(has_member & dates_overlap, lit(False)).alias("can_match"),
    )


@dataclass(frozen=True)
class ZoneMap:
    """An append-only directory of zones. A missing zone only causes its file to be parsed again."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether any run has written to the zone map."""
        return Location(self.spark, self.path).exists()

    def of(self, files: DataFrame) -> DataFrame:
        """Return the deduplicated zones that are still valid for the given files."""
        stored_zones = self.spark.read.schema(_ZONE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
        return stored_zones.join(files, FILE_VERSION_KEY, "left_semi").distinct()

    def add(self, zones: DataFrame) -> None:
        """Append zones to the zone map."""
        zones.write.parquet(f"{self.path}/{uuid4().hex}")
