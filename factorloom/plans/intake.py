"""Single-pass scan of the landed files that produces all ingestion tables and the load report."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from factorloom.concurrency import run_concurrently
from factorloom.defaults import BENCHMARK
from factorloom.functions.text import code_of_file
from factorloom.operators import fetches, universe
from factorloom.partitioning import lookup_table
from factorloom.schemas import LINE_ORDER, PANEL_KEY
from factorloom.sources import provider_files, zone_maps
from factorloom.sources.landing import LandingSource
from factorloom.sources.scratch import materialize
from factorloom.sources.zone_maps import FILE_VERSION_KEY, ZoneMap


@dataclass(frozen=True)
class Request:
    """The scope of an ingestion run: feeds, the distinct codes in ``members``, a benchmark and a date range."""

    feeds: Sequence[str]
    members: DataFrame
    start: date
    end: date
    benchmark: str = BENCHMARK

    def concerning(self, files: DataFrame) -> DataFrame:
        """Filter files by feed and file name to those that may match this request.

        A bar file may contain any stock, regardless of its name. Valuation-only requests are limited to members' files.
        """
        is_benchmark = col("file_name") == f"{self.benchmark}.csv"
        candidates = files.filter(
            col("feed").isin(*self.feeds) & (expr("feed != 'index'") | is_benchmark)
        )
        if list(self.feeds) != ["valuation"]:
            return candidates
        return candidates.join(
            self.members.select("code"),
            code_of_file("file_name") == col("code"),
            "left_semi",
        )


class IngestionScan:
    """A single scan of the landed files for a request. ``extras`` lists additional headers to read for each feed.

    With a ``zone_map``, files that cannot match the request are not parsed, and those fetched before the earliest
    required file are not read at all. Pruning does not change the results.
    """

    def __init__(
        self,
        landing: LandingSource,
        request: Request,
        zone_map: ZoneMap | None = None,
        extras: Mapping[str, Sequence[str]] | None = None,
    ):
        self._request = request
        self._zone_map = zone_map
        self._extras = extras or {}
        self._known: DataFrame | None = None
        if zone_map and zone_map.exists():
            zones = zone_map.of(request.concerning(landing.listing()))
            self._known = materialize(
                zone_maps.with_can_match(
                    zones, request.members, request.start, request.end
                )
            )
        tasks = partial(self._scan, landing), partial(
            lookup_table, request.members, "96"
        )
        self.lines, self.members = run_concurrently(landing.spark, *tasks)

    def rows(self, feed: str) -> DataFrame:
        """Return a feed's latest record per date in the range, or per constituent and date for stock feeds."""
        columns = provider_files.FEEDS[feed].layout.schema.names + ["extras"] * bool(
            self._extras.get(feed)
        )
        lines = (
            self._due_lines().filter(col("feed") == feed).select(*LINE_ORDER, *columns)
        )
        latest = fetches.latest(
            lines, [name for name in PANEL_KEY if name in columns], LINE_ORDER
        ).drop(*LINE_ORDER)
        return (
            latest
            if feed == "index"
            else universe.restrict_to_members(latest, self.members)
        )

    def report(self) -> DataFrame:
        """Run ``universe.build_load_report`` for the constituents. Pruned files are counted from the zone map."""
        status_columns = ["ts_code", "feed", "failure"]
        files = self.lines.filter("line_no = 1").select(*status_columns)
        if self._known is not None:
            files = files.union(
                self._known.filter("NOT can_match").select(*status_columns)
            )
        return universe.build_load_report(self.members, files, self._due_lines())

    def remember(self) -> None:
        """Add newly parsed files to the zone map, if one is configured."""
        if self._zone_map:
            zones = zone_maps.compute_zones(self.lines)
            self._zone_map.add(
                zones
                if self._known is None
                else zones.join(self._known, FILE_VERSION_KEY, "left_anti")
            )

    def _scan(self, landing: LandingSource) -> DataFrame:
        request = self._request
        if self._known is None:
            files = landing.read(choose=request.concerning)
        else:
            listed = request.concerning(landing.listing()).select(
                *FILE_VERSION_KEY, "fetched_at"
            )
            to_read = lookup_table(
                listed.join(
                    self._known.filter("NOT can_match"), FILE_VERSION_KEY, "left_anti"
                ),
                "48",
            )
            min_fetched_at = to_read.selectExpr("string(min(fetched_at))").first()[0]
            fetch_time_filter = (
                f"fetched_at >= TIMESTAMP_NTZ '{min_fetched_at}'"
                if min_fetched_at
                else "false"
            )
            files = landing.read(
                fetch_time_filter,
                lambda df: df.join(to_read, FILE_VERSION_KEY, "left_semi"),
            )
        lines = provider_files.parse_feeds(files, request.feeds, self._extras)
        # Keep out-of-range lines for the zone map statistics, but skip parsing their measures.
        in_range = f"trade_date >= DATE '{request.start}' AND trade_date <= DATE '{request.end}'"
        base_columns = [*LINE_ORDER, *PANEL_KEY, "stamp", "feed", "failure"]
        measures = (
            f"IF({in_range}, {name}, NULL) AS {name}"
            for name in lines.columns
            if name not in base_columns
        )
        return materialize(lines.selectExpr(*base_columns, *measures))

    def _due_lines(self) -> DataFrame:
        return universe.filter_date_range(
            self.lines, self._request.start, self._request.end
        )


def update_zone_map(landing: LandingSource, zone_map: ZoneMap) -> DataFrame:
    """Parse unindexed files from all feeds, add them to the zone map, and return the entries for all files."""

    def filter_unindexed_files(files: DataFrame) -> DataFrame:
        if not zone_map.exists():
            return files
        listed = landing.listing().select(*FILE_VERSION_KEY)
        unindexed = lookup_table(
            listed.join(zone_map.of(listed), FILE_VERSION_KEY, "left_anti"), "40"
        )
        return files.join(unindexed, FILE_VERSION_KEY, "left_semi")

    lines = provider_files.parse_feeds(
        landing.read(choose=filter_unindexed_files), list(provider_files.FEEDS)
    )
    zone_map.add(zone_maps.compute_zones(lines))
    return zone_map.of(landing.listing())
