"""Jobs that ingest the provider's landed files and constituent lists into raw tables.

Unparseable files and lines are skipped without affecting other records. ``ingest_quarantine`` and
``ingest_report`` record what was skipped.

Files are read from the market table, or from a download directory if ``landing_dir`` is given. Date-range jobs
maintain a zone map in ``zone_dir`` (by default under ``output_dir``) and use it to prune files before parsing.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from factorloom.concurrency import run_concurrently
from factorloom.defaults import (
    BENCHMARK,
    END_DATE,
    INDEX_CODE,
    QUICK_RUN_MEMBERS,
    START_DATE,
)
from factorloom.operators import bars, fetches, universe
from factorloom.plans import stages
from factorloom.plans.intake import update_zone_map
from factorloom.plans.market import Market
from factorloom.schemas import BAR_MEASURES, PANEL_KEY
from factorloom.sources import provider_files
from factorloom.sources.scratch import new_folder_path
from factorloom.sources.tables import OutputFolder
from factorloom.sources.zone_maps import ZoneMap


def ingest_constituents(
    spark: SparkSession,
    data_dir: str,
    *,
    index_code: str = INDEX_CODE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write an index's latest constituents, which define the ingestion universe, as CSV.

    Returns one row per distinct code, with its minimum position in the list.
    """
    return OutputFolder(spark, output_dir).publish(
        "index_constituents", Market(spark, data_dir).members(index_code)
    )


def limit_universe(
    spark: SparkSession, data_dir: str, *, max_members: int = QUICK_RUN_MEMBERS
) -> DataFrame:
    """Limit each index to its first ``max_members`` constituents in provider order, for a quick research run.

    Uses the latest snapshot of each index. ``place`` numbers the retained codes from 1.
    """
    return universe.limit_members(
        universe.get_current_members(Market(spark, data_dir).snapshots()), max_members
    )


def membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stocks that entered or left each index between consecutive snapshots.

    Returns one row per index, snapshot date and 'added' or 'removed' code. An index's first snapshot yields no rows.
    """
    return universe.find_membership_changes(Market(spark, data_dir).snapshots())


def scan_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all landed bar files, regardless of layout, into one typed table with English column names.

    Returns one row per parseable line, keyed by ``file_id`` and ``line_no``. Duplicates are preserved.
    """
    lines = provider_files.parse_feed(
        Market(spark, data_dir).table("provider_files"), "bars"
    )
    return lines.select("file_id", "line_no", *PANEL_KEY, *BAR_MEASURES)


def ingest_daily_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    index_code: str = INDEX_CODE,
    start: date = START_DATE,
    end: date = END_DATE,
    landing_dir: str | None = None,
    zone_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the constituents' latest bars in the date range and write them as CSV with the provider's headers.

    Deduplicates by stock and date, keeping the entire last line of the latest file, including its nulls.
    """
    options = dict(
        index_code=index_code,
        start=start,
        end=end,
        landing_dir=landing_dir,
        zone_dir=zone_dir,
    )
    return _ingest_table("stock_daily", spark, data_dir, output_dir, options).select(
        *PANEL_KEY, *BAR_MEASURES
    )


def ingest_valuation(
    spark: SparkSession,
    data_dir: str,
    *,
    index_code: str = INDEX_CODE,
    start: date = START_DATE,
    end: date = END_DATE,
    landing_dir: str | None = None,
    zone_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the constituents' latest valuation ratios in the date range and write them as CSV.

    Returns one row per stock and date. Ratio files have no code column, so the stock code comes from the file name.
    """
    options = dict(
        index_code=index_code,
        start=start,
        end=end,
        landing_dir=landing_dir,
        zone_dir=zone_dir,
    )
    return _ingest_table("valuation", spark, data_dir, output_dir, options)


def ingest_index_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    benchmark: str = BENCHMARK,
    start: date = START_DATE,
    end: date = END_DATE,
    landing_dir: str | None = None,
    zone_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the benchmark's history in the date range and write it as CSV.

    Returns one row per date, from the latest file containing that date.
    """
    options = dict(
        benchmark=benchmark,
        start=start,
        end=end,
        landing_dir=landing_dir,
        zone_dir=zone_dir,
    )
    return _ingest_table("benchmark", spark, data_dir, output_dir, options)


def landed_file_zones(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    zone_dir: str | None = None,
) -> DataFrame:
    """Update the zone map for all landed files and return the dates and codes that each file covers.

    Returns one row per file, with the stock it was requested for, any ``failure``, and its ``readable_lines``.
    Only files missing from the zone map in ``zone_dir`` are parsed.
    """
    zone_map = ZoneMap(spark, zone_dir or new_folder_path(spark, "zones"))
    return update_zone_map(Market(spark, data_dir).landing(landing_dir), zone_map).drop(
        "stamp"
    )


def ingest_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write unparseable files and lines to a quarantine table with their rejection reasons.

    Line 0 marks a file-level failure: 'empty_file' or 'bad_header'. Line-level failures are
    'field_count', 'bad_date' and 'no_code'. An unparseable number becomes null and does not reject the line.
    """
    rejected = provider_files.unreadable(
        Market(spark, data_dir).table("provider_files")
    ).drop("fetched_at")
    return OutputFolder(spark, output_dir, "parquet").publish(
        "ingest_quarantine", rejected
    )


def ingest_report(
    spark: SparkSession,
    data_dir: str,
    *,
    index_code: str = INDEX_CODE,
    start: date = START_DATE,
    end: date = END_DATE,
    landing_dir: str | None = None,
    zone_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a status table showing whether each constituent's bars and ratios loaded, failed or never arrived.

    Returns one row per constituent and feed, with file and loaded row counts, even if nothing arrived.
    """
    options = dict(
        index_code=index_code,
        start=start,
        end=end,
        landing_dir=landing_dir,
        zone_dir=zone_dir,
    )
    return _ingest_table("ingest_report", spark, data_dir, output_dir, options)


def ingest_all(
    spark: SparkSession,
    data_dir: str,
    *,
    index_code: str = INDEX_CODE,
    start: date = START_DATE,
    end: date = END_DATE,
    max_members: int | None = None,
    landing_dir: str | None = None,
    zone_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write constituents, bars, ratios and the benchmark as four CSV tables, then read back and summarize them.

    Constituents that did not load are skipped and listed in a fifth table, 'ingest_report'.
    """
    output = OutputFolder(spark, output_dir)
    source_options = dict(landing_dir=landing_dir, zone_dir=zone_dir)
    stages.ingest(
        output,
        data_dir,
        index_code,
        start,
        end,
        max_members=max_members,
        **source_options,
    )
    names = ("index_constituents", "stock_daily", "valuation", "benchmark")
    tables = dict(
        zip(
            names,
            run_concurrently(spark, *(partial(output.read, name) for name in names)),
        )
    )
    tables["index_constituents"] = tables["index_constituents"].selectExpr(
        "code AS ts_code", "snapshot_date AS trade_date"
    )
    return (
        bars.describe_tables(tables)
        .withColumnRenamed("name", "table_name")
        .drop("dates")
    )


def bars_csv_round_trip(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export all fetched bars as CSV with the provider's headers and read them back losslessly.

    Duplicates and stock codes are preserved exactly as stored. Null and non-finite numbers are written as empty fields.
    """
    fetched_bars = fetches.nullify_non_finite(
        Market(spark, data_dir).table("stock_daily")
    )
    return (
        OutputFolder(spark, output_dir)
        .publish("stock_daily", fetched_bars)
        .select(*PANEL_KEY, *BAR_MEASURES)
    )


def _ingest_table(
    table: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    options: dict,
) -> DataFrame:
    output = OutputFolder(spark, output_dir)
    stages.ingest(output, data_dir, tables=[table], **options)
    return output.read(table)
