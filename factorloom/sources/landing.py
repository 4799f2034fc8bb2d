"""Landing sources for raw provider responses: a table with one row per file, or a folder of downloads.

Both return rows with ``file_id``, ``feed``, ``file_name``, ``fetched_at`` and ``stamp``, a fingerprint that changes
whenever the stored bytes may have changed. File content is in one of the two formats that ``provider_files`` parses.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, expr, first

from factorloom.partitioning import lookup_table, repartition_by_keys
from factorloom.sources.provider_files import LINES_PER_CHUNK, strip_bom_and_cr
from factorloom.sources.scratch import materialize
from factorloom.sources.tables import read_market_table
from factorloom.sources.text_lines import POSITION_EXPR

# Filters files using only their metadata columns.
FileFilter = Callable[[DataFrame], DataFrame]

_FINGERPRINT_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS stamp"
_FILE_COLUMNS = ["file_id", "feed", "file_name", "fetched_at", "stamp"]


@dataclass(frozen=True)
class LandedTable:
    """The ``provider_files`` table of a market data folder."""

    spark: SparkSession
    data_dir: str

    def listing(self) -> DataFrame:
        """Return one metadata row per file, without reading any content."""
        return self.read().select(*_FILE_COLUMNS)

    def read(
        self, condition: str = "true", choose: FileFilter = lambda files: files
    ) -> DataFrame:
        """Read the selected files with their ``body``. The SQL ``condition`` is pushed down to the scan."""
        files = read_market_table(self.spark, self.data_dir, "provider_files")
        return choose(files.selectExpr("*", _FINGERPRINT_EXPR).filter(condition))


@dataclass(frozen=True)
class LandingFolder:
    """Downloaded files of any size, stored as ``<path>/.../<feed>/<code>.csv``.

    A file's modification time is used as its ``fetched_at``, and a hash of its path as its ``file_id``.
    Spark ignores zero-byte files and names that begin with a dot or underscore, so those files are never ingested.
    """

    spark: SparkSession
    path: str

    def listing(self) -> DataFrame:
        """Return one metadata row per file, without opening any file."""
        return self._scan("binaryFile").select(*_FILE_COLUMNS)

    def read(
        self, condition: str = "true", choose: FileFilter = lambda files: files
    ) -> DataFrame:
        """Read the selected files as chunks of lines. Files that fail the SQL ``condition`` are not opened.

        Files are read by byte range, so no task or row has to hold an entire file. Each chunk's first line number
        is derived from the cumulative size of the preceding chunks, and each chunk is joined with its file's header.
        """
        line = f"{strip_bom_and_cr('make_valid_utf8(value)')} AS line"
        lines = choose(
            self._scan("text")
            .filter(condition)
            .selectExpr(*_FILE_COLUMNS, f"{POSITION_EXPR} AS position", line)
        )
        chunk_key = ["file_id", "range", "chunk"]
        lines = lines.selectExpr(
            *_FILE_COLUMNS, "line", "position.range", "position.place"
        )
        lines = repartition_by_keys(
            lines.selectExpr("*", f"place DIV {LINES_PER_CHUNK} AS chunk"), *chunk_key
        )
        sorted_lines = expr(
            "sort_array(collect_list(struct(place, line))).line AS lines"
        )
        chunks = lines.groupBy(*_FILE_COLUMNS, "range", "chunk").agg(sorted_lines)
        summary_exprs = (
            "size(lines) AS size",
            "lines[0] AS opening",
            "array_max(lines) = '' AS is_blank",
        )
        chunks = materialize(chunks.selectExpr("*", *summary_exprs))

        file_window = Window.partitionBy("file_id")
        cumulative_window = file_window.orderBy("range", "chunk")
        metadata = chunks.select(
            *chunk_key,
            first("opening").over(cumulative_window).alias("header_line"),
            every("is_blank").over(file_window).alias("is_empty"),
            (F.sum("size").over(cumulative_window) - col("size") + 1).alias(
                "first_line"
            ),
        )
        metadata = lookup_table(metadata, "96 + octet_length(header_line)")
        return chunks.join(metadata, chunk_key).select(
            *_FILE_COLUMNS, "header_line", "is_empty", "first_line", "lines"
        )

    def _scan(self, file_format: str) -> DataFrame:
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.csv", lineSep="\n"
        )
        return reader.load(self.path, file_format).selectExpr(
            "*",
            "_metadata",
            "xxhash64(_metadata.file_path) AS file_id",
            "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1) AS feed",
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS fetched_at",
            _FINGERPRINT_EXPR,
        )


LandingSource = LandedTable | LandingFolder
