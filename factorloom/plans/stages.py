"""Research pipeline stages. Each reads upstream outputs from a folder, so it can run independently.

Input tables are deduplicated by stock and date, keeping the last row.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from factorloom.concurrency import run_concurrently
from factorloom.defaults import (
    BENCHMARK,
    CAPITAL,
    END_DATE,
    INDEX_CODE,
    LOOKBACK,
    START_DATE,
    STEP_DAYS,
    TOP_N,
)
from factorloom.errors import StageError
from factorloom.operators import (
    calendars,
    cleaning,
    factors,
    fetches,
    selection,
    universe,
)
from factorloom.operators.evaluation import Evaluation
from factorloom.plans.intake import IngestionScan, Request
from factorloom.plans.market import Market
from factorloom.schemas import BAR_MEASURES, PANEL_KEY
from factorloom.sources import provider_files
from factorloom.sources.filesystem import Location
from factorloom.sources.scratch import materialize, scratch_scope
from factorloom.sources.tables import OutputFolder
from factorloom.sources.zone_maps import ZoneMap

log = logging.getLogger(__name__)

_RAW_TABLES = ("stock_daily", "valuation")
# Feeds required by each ingestion output table.
_INGEST_TABLE_FEEDS = {
    "index_constituents": (),
    "stock_daily": ("bars",),
    "valuation": ("valuation",),
    "benchmark": ("index",),
    "ingest_report": ("bars", "valuation"),
}
# Input and output tables of each stage.
_STAGE_INPUTS = {
    "ingest": ("provider_files", "index_constituents"),
    "clean_panel": _RAW_TABLES,
    "factor_table": ("clean_data",),
    "rebalance_dates": ("factor_data",),
    "build_portfolio": ("factor_data",),
    "evaluate_portfolio": ("portfolio_holding", "clean_data", "benchmark"),
}
STAGE_OUTPUTS = {
    "ingest": tuple(_INGEST_TABLE_FEEDS),
    "clean_panel": ("clean_data",),
    "factor_table": ("factor_data",),
    "rebalance_dates": ("rebalance_dates",),
    "build_portfolio": ("portfolio_holding",),
    "evaluate_portfolio": ("value_curve",),
}
# Market tables that replace inputs from the output folder when a stage is given a market data folder.
_MARKET_TABLE_NAMES = {
    name: name for name in (*_STAGE_INPUTS["ingest"], *_RAW_TABLES)
} | {"benchmark": "index_daily"}


def ingest(
    output: OutputFolder,
    data_dir: str,
    index_code: str = INDEX_CODE,
    start: date = START_DATE,
    end: date = END_DATE,
    benchmark: str = BENCHMARK,
    max_members: int | None = None,
    keep_extras: bool = False,
    landing_dir: str | None = None,
    zone_dir: str | None = None,
    tables: Sequence[str] = STAGE_OUTPUTS["ingest"],
) -> None:
    """Write the index constituents, their bars and ratios, the benchmark, and a report of stocks that failed to load.

    Files come from ``landing_dir``, falling back to the market table, and are scanned once for all ``tables``.
    A zone map in ``zone_dir``, or else in a named output folder, lets later runs prune files that cannot match.
    With ``keep_extras``, constituents keep their names, and bars and ratios keep all columns outside the schema.
    """
    market = Market(output.spark, data_dir)
    landing = market.landing(landing_dir)
    members = market.members(index_code, max_members)
    feeds = list(
        dict.fromkeys(feed for table in tables for feed in _INGEST_TABLE_FEEDS[table])
    )
    extra_headers = {}
    if keep_extras:
        files = landing.read()
        extra_headers = {
            feed: provider_files.extra_headers(files, feed)
            for feed in feeds
            if feed != "index"
        }
    zone_dir = zone_dir or (f"{output.path}/_zones" if output.is_named else None)
    zone_map = ZoneMap(output.spark, zone_dir) if zone_dir else None
    scan = IngestionScan(
        landing, Request(feeds, members, start, end, benchmark), zone_map, extra_headers
    )

    def write_table(table: str) -> None:
        if table == "ingest_report":
            output.write(table, scan.report())
        elif table != "index_constituents":
            (feed,) = _INGEST_TABLE_FEEDS[table]
            output.write(table, scan.rows(feed), extra_headers.get(feed, ()))
        elif keep_extras:
            named_members = universe.with_stock_names(
                scan.members, market.snapshots(index_code)
            )
            output.write(
                table,
                named_members.selectExpr("*", "array(stock_name) AS extras"),
                ["stock_name"],
            )
        else:
            output.write(table, scan.members)

    run_concurrently(
        output.spark, scan.remember, *(partial(write_table, table) for table in tables)
    )


def clean(
    output: OutputFolder, data_dir: str | None = None, keep_extras: bool = False
) -> None:
    """Write 'clean_data' sorted by date and code, from the ingested tables or the full market history.

    With ``keep_extras``, the extra columns of the ingested bars are appended, followed by those of the ratios.
    """
    extra_headers = []
    if data_dir is None:
        bars, ratios = (_read_input(output, name, keep_extras) for name in _RAW_TABLES)
        panel = bars.join(
            ratios.withColumnRenamed("extras", "ratio_extras"), list(PANEL_KEY)
        )
        if keep_extras:
            extra_headers = [
                header for name in _RAW_TABLES for header in output.extra_headers(name)
            ]
            panel = panel.selectExpr(
                "* EXCEPT (extras, ratio_extras)",
                "concat(extras, ratio_extras) AS extras",
            )
        clean_df = cleaning.clean(panel)
    else:
        clean_df = Market(output.spark, data_dir).clean(*BAR_MEASURES)
    output.write("clean_data", clean_df.orderBy("trade_date", "ts_code"), extra_headers)


def compute_factors(
    output: OutputFolder, lookback: int = LOOKBACK, volatility_scope: str = "stock"
) -> None:
    """Write 'factor_data' from 'clean_data'."""
    output.write(
        "factor_data",
        factors.factor_table(
            _read_input(output, "clean_data"), lookback, volatility_scope
        ),
    )


def schedule(output: OutputFolder, step_days: int = STEP_DAYS) -> None:
    """Write 'rebalance_dates' from 'factor_data'."""
    factors_df = selection.require_factors(_read_input(output, "factor_data"))
    output.write(
        "rebalance_dates", calendars.build_rebalance_calendar(factors_df, step_days)
    )


def select(
    output: OutputFolder, top_n: int = TOP_N, step_days: int = STEP_DAYS
) -> None:
    """Write 'portfolio_holding' from 'factor_data'."""
    factors_df = _read_input(output, "factor_data")
    # Selection scans the factors three times, which is cheap only in a columnar format.
    factors_df = selection.require_factors(
        materialize(factors_df) if output.file_format == "csv" else factors_df
    )
    output.write(
        "portfolio_holding", selection.build_portfolio(factors_df, top_n, step_days)
    )


def evaluate(
    output: OutputFolder, capital: float = CAPITAL, data_dir: str | None = None
) -> None:
    """Write 'value_curve' from 'portfolio_holding', 'clean_data', and the ingested or market benchmark."""
    holdings = _read_input(output, "portfolio_holding")
    prices = _read_input(output, "clean_data")
    benchmark = (
        _read_input(output, "benchmark")
        if data_dir is None
        else Market(output.spark, data_dir).benchmark()
    )
    output.write(
        "value_curve",
        Evaluation.of_holdings(holdings, prices, benchmark, capital).curves(),
    )


def _read_input(
    output: OutputFolder, name: str, keep_extras: bool = False
) -> DataFrame:
    return fetches.normalize(output.read_unique(name, keep_extras))


STAGES = {
    "ingest": ingest,
    "clean_panel": clean,
    "factor_table": compute_factors,
    "rebalance_dates": schedule,
    "build_portfolio": select,
    "evaluate_portfolio": evaluate,
}


def run_stages(
    output: OutputFolder, plan: Mapping[str, dict], resume: bool = False
) -> list[str]:
    """Run the stages in ``plan`` in order and return the names of those executed. Raises ``StageError`` on failure.

    A stage's completion marker is cleared before it starts and written once its output is complete. It records the
    stage's parameters and input fingerprints. With ``resume``, a stage is skipped only if these are unchanged, its
    output tables still exist, and no upstream stage has run since. New market data or a manually corrected table
    therefore reruns the first stage that reads it and all downstream stages.
    """
    executed_stages, upstream_attempt_id = [], ""
    for name, parameters in plan.items():
        marker = Location(output.spark, f"{output.path}/_finished/{name}")
        fingerprints = {
            table: _resolve_input_location(output, table, parameters).fingerprint()
            for table in _STAGE_INPUTS.get(name, ())
        }
        cache_key = json.dumps(
            {"upstream": upstream_attempt_id, "inputs": fingerprints, **parameters},
            default=str,
            sort_keys=True,
        )
        attempt_id, _, stored_cache_key = (
            marker.read_text() if resume and marker.exists() else ""
        ).partition(" ")
        tables = parameters.get("tables", STAGE_OUTPUTS.get(name, ()))
        if stored_cache_key == cache_key and all(
            output.location_of(table).exists() for table in tables
        ):
            log.info("stage %s has finished before and is reused", name)
        else:
            marker.write_text("")
            try:
                with scratch_scope(output.spark):
                    STAGES[name](output, **parameters)
            except Exception as error:
                raise StageError(name, error) from error
            attempt_id = uuid4().hex
            marker.write_text(f"{attempt_id} {cache_key}")
            executed_stages.append(name)
        upstream_attempt_id = attempt_id
    return executed_stages


def _resolve_input_location(
    output: OutputFolder, table: str, parameters: Mapping[str, object]
) -> Location:
    """Resolve the location of an input table from the stage's parameters."""
    if table == "provider_files" and parameters.get("landing_dir"):
        return Location(output.spark, parameters["landing_dir"])
    if table in _MARKET_TABLE_NAMES and parameters.get("data_dir"):
        return Location(
            output.spark,
            f"{parameters['data_dir']}/{_MARKET_TABLE_NAMES[table]}.parquet",
        )
    return output.location_of(table)
