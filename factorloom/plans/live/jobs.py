"""Jobs that backfill a store by replaying market history as a stream, and return the resulting table.

To continue with live data, pass the same store and handler to ``streaming.feeds.start_feed_stream``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from factorloom.defaults import TOP_N
from factorloom.operators import baskets
from factorloom.partitioning import repartition_by_keys
from factorloom.plans.market import Market
from factorloom.schemas import BAR_MEASURES, PANEL_KEY
from factorloom.sources.scratch import materialize
from factorloom.sources.store import SINGLE_PARTITION, Store
from factorloom.streaming import handlers
from factorloom.streaming.replay import replay

_BAR_TABLES = ("stock_daily",)
_BAR_AND_RATIO_TABLES = ("stock_daily", "valuation")


def stream_landed_files(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Ingest bar files as they land, maintaining a table of the latest bars and a quarantine table.

    Returns one row per stock and date. Late-arriving files are processed but never overwrite rows from newer files.
    """
    store = Store(spark, store_dir)
    replay(data_dir, ["provider_files"], store, handlers.update_landed_bars)
    return store.read("bars").select(*PANEL_KEY, *BAR_MEASURES, "file_id")


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Maintain each stock's latest price from the stream of bar fetches.

    Fetches without a positive close are ignored, and a correction to an earlier date never overwrites a newer quote.
    """
    store = Store(spark, store_dir, SINGLE_PARTITION)
    replay(data_dir, _BAR_TABLES, store, handlers.update_quotes)
    return store.read("quotes")


def stream_bar_valuation_match(
    spark: SparkSession,
    data_dir: str,
    *,
    within_hours: int = 24,
    store_dir: str | None = None
) -> DataFrame:
    """Left join the bar stream to the ratio stream, exposing bars whose ratios did not arrive in time.

    Returns one row per pair of bar and ratio fetches for the same stock and date made ``within_hours`` of each other.
    An unmatched bar fetch yields one row with null ratios.
    """
    store = Store(spark, store_dir)
    replay(
        data_dir,
        _BAR_AND_RATIO_TABLES,
        store,
        partial(handlers.update_matches, within_hours=within_hours),
    )
    return store.read("matches")


def stream_factor_updates(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Update the factor table incrementally from the bar and ratio streams, handling late rows and corrections.

    After every batch, the stored factors match a full recomputation over all fetches received so far.
    """
    store = Store(spark, store_dir)
    replay(data_dir, _BAR_AND_RATIO_TABLES, store, handlers.update_factors)
    return store.read("factors")


def stream_daily_picks(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = TOP_N,
    store_dir: str | None = None
) -> DataFrame:
    """Publish the top-scoring stocks for each date as fetches arrive.

    When late or corrected rows change a date's ranking, all picks for that date are overwritten.
    """
    store = Store(spark, store_dir)
    replay(
        data_dir,
        _BAR_AND_RATIO_TABLES,
        store,
        partial(handlers.update_picks, top_n=top_n),
    )
    return store.read("picks")


def stream_feed_health(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Track hourly health metrics for the bar feed: volume, duplicate deliveries, late rows and incomplete bars.

    Rows are grouped by fetch hour, regardless of arrival time. A fetch is late if made after its trade
    date.
    """
    store = Store(spark, store_dir, handlers.FETCH_MONTH_PARTITION_EXPR)
    replay(data_dir, _BAR_TABLES, store, handlers.update_feed_health)
    return store.read("health")


def stream_basket_moves(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Compute an indicative daily return for each portfolio's active targets as bars arrive.

    ``move_pct`` is the weighted sum of the provider's ``pct_change`` over the latest basket before the trade date.
    """
    store = Store(spark, store_dir)
    targets = baskets.get_active_targets(Market(spark, data_dir).targets())
    active_targets = materialize(
        repartition_by_keys(targets, "portfolio_id", "ts_code")
    )
    replay(
        data_dir,
        _BAR_TABLES,
        store,
        partial(handlers.update_basket_moves, standing=active_targets),
    )
    return store.read("moves")
