"""Access to the tables in a market data directory and to the derived tables shared by many jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from factorloom.concurrency import run_concurrently
from factorloom.defaults import BENCHMARK, CAPITAL, INDEX_CODE
from factorloom.operators import (
    baskets,
    calendars,
    cleaning,
    factors,
    fetches,
    scoring,
    universe,
)
from factorloom.operators.evaluation import Evaluation
from factorloom.partitioning import bounded_tasks
from factorloom.plans.fetch_buckets import BUCKET_FOLDER_SETTING, FetchBuckets
from factorloom.schemas import BAR_MEASURES, FETCH_ORDER, PANEL_KEY
from factorloom.sources.landing import LandedTable, LandingSource, LandingFolder
from factorloom.sources.scratch import materialize
from factorloom.sources.tables import read_market_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Market:
    """Reader for a directory of the Parquet tables in ``schemas.MARKET_TABLES``. Nothing is cached between calls."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table as stored."""
        return read_market_table(self.spark, self.data_dir, name)

    def landing(self, landing_dir: str | None = None) -> LandingSource:
        """Return the source of landed files: the download directory if given, otherwise the market table."""
        return (
            LandingFolder(self.spark, landing_dir)
            if landing_dir
            else LandedTable(self.spark, self.data_dir)
        )

    def bar_fetches(self, *measures: str) -> DataFrame:
        """Return all bar fetches with the given measures (all measures by default)."""
        return fetches.normalize(
            self.table("stock_daily").select(
                *PANEL_KEY, *(measures or BAR_MEASURES), *FETCH_ORDER
            )
        )

    def ratio_fetches(self) -> DataFrame:
        """Return all valuation ratio fetches."""
        return fetches.normalize(self.table("valuation"))

    def fetch_count(self) -> int:
        """Count the bar and ratio fetches without reading any columns."""
        return (
            self.table("stock_daily")
            .select()
            .union(self.table("valuation").select())
            .count()
        )

    def current_bars(self, *measures: str) -> DataFrame:
        """Return the latest fetch of each bar."""
        return fetches.latest(self.bar_fetches(*measures))

    def benchmark(self, symbol: str = BENCHMARK) -> DataFrame:
        """Return an index's most recently fetched close for each date."""
        closes = self.table("index_daily").filter(col("index_symbol") == symbol)
        key = ["index_symbol", "trade_date"]
        return fetches.latest(
            fetches.normalize(closes.select(*key, "close", *FETCH_ORDER)), key
        )

    def snapshots(self, index_code: str | None = None) -> DataFrame:
        """Return all constituent snapshots, optionally filtered to one index."""
        snapshots = fetches.normalize(self.table("index_constituents"))
        return (
            snapshots
            if index_code is None
            else snapshots.filter(col("index_code") == index_code)
        )

    def members(
        self, index_code: str = INDEX_CODE, max_members: int | None = None
    ) -> DataFrame:
        """Return an index's latest constituents, optionally limited to the first ``max_members`` for a quick run."""
        members = universe.get_current_members(self.snapshots(index_code))
        return (
            members
            if max_members is None
            else universe.limit_members(members, max_members)
        )

    def targets(self) -> DataFrame:
        """Return the deduplicated target weight of each stock in each submitted basket."""
        return baskets.deduplicate_targets(
            fetches.normalize(self.table("portfolio_targets"))
        )

    def panel(self, *measures: str) -> DataFrame:
        """Return the latest bars, with the given measures, joined to the latest ratios.

        Reads the session's configured ``FetchBuckets`` if they are up to date, and falls back to the fetch logs.
        """
        if bucket_dir := self.spark.conf.get(BUCKET_FOLDER_SETTING, None):
            buckets = FetchBuckets(self.spark, bucket_dir, self.data_dir)
            if buckets.is_current():
                return buckets.paired(measures)
            log.warning(
                "the buckets in %s are behind %s and are not used",
                bucket_dir,
                self.data_dir,
            )
        return cleaning.pair_fetches(self.bar_fetches(*measures), self.ratio_fetches())

    def clean(self, *measures: str, shared: bool = False) -> DataFrame:
        """Return the cleaned panel with close, volume, both ratios and any additional bar ``measures``.

        Set ``shared`` if multiple actions will read the result.
        """
        selected_measures = [
            name for name in BAR_MEASURES if name in ("close", "volume", *measures)
        ]
        return cleaning.clean(self.panel(*selected_measures), shared=shared)

    def factors(self, *horizons: int, panel: DataFrame | None = None) -> DataFrame:
        """Return the factor table with forward returns for the given horizons, materialized for reuse.

        Pass ``panel`` to reuse an existing panel. It must include close and volume.
        """
        forward_columns = [
            f"forward_{horizon}{suffix}"
            for horizon in horizons
            for suffix in ("", "_date")
        ]
        with bounded_tasks(self.spark, self.fetch_count()):
            df = factors.with_forward_returns(
                self.clean() if panel is None else cleaning.clean(panel), horizons
            )
            return materialize(factors.factor_table(df, keep=forward_columns))

    def scores(self, *horizons: int) -> DataFrame:
        """Return the ``factors`` table with z-scores and a composite score for each date."""
        return scoring.composite_scores(self.factors(*horizons))

    def evaluation(self, capital: float = CAPITAL) -> Evaluation:
        """Build the backtest evaluation for all submitted portfolios."""
        inputs = run_concurrently(
            self.spark,
            lambda: materialize(self.targets()),
            lambda: self.clean("open"),
            # Every date in the cleaned panel has ratios, so the calendar can be built in parallel with cleaning.
            lambda: materialize(
                calendars.build_benchmark_calendar(
                    self.table("valuation"), self.benchmark()
                )
            ),
        )
        return Evaluation(*inputs, capital)
