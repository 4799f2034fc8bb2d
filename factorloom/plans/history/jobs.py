"""Jobs that keep stored tables in sync with duplicate, corrected and late-arriving fetches.

Store updates are atomic and idempotent, so an interrupted job can safely be rerun with the same
``store_dir``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from factorloom.concurrency import run_concurrently
from factorloom.defaults import STEP_DAYS, TOP_N
from factorloom.operators import (
    bars,
    calendars,
    cleaning,
    factors,
    fetches,
    scoring,
    selection,
)
from factorloom.partitioning import bounded_tasks, lookup_table
from factorloom.plans.fetch_buckets import BUCKET_FOLDER_SETTING, FetchBuckets
from factorloom.plans.market import Market
from factorloom.schemas import BAR_MEASURES, LINE_ORDER, PANEL_KEY, RATIOS
from factorloom.sources import provider_files
from factorloom.sources.key_sets import KeySet
from factorloom.sources.scratch import materialize, new_folder_path, scratch_scope
from factorloom.sources.store import Store
from factorloom.sources.tables import OutputFolder
from factorloom.streaming import handlers
from factorloom.streaming.feeds import BatchHandler
from factorloom.streaming.replay import DEFAULT_NUM_DELIVERIES, assign_delivery_number


def upsert_daily_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_NUM_DELIVERIES,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert all bar fetches in batches into the stored table of current bars, and return that table.

    Returns one row per stock and date. An older fetch never overwrites a newer one, regardless of arrival order.
    """
    store = Store(spark, store_dir)
    _apply_in_batches(
        store,
        Market(spark, data_dir).table("stock_daily"),
        handlers.update_bars,
        batches,
    )
    return store.read("bars").select(*PANEL_KEY, *BAR_MEASURES, "row_id", "fetched_at")


def upsert_valuation(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_NUM_DELIVERIES,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert all ratio fetches in batches into the stored table of current and first-reported ratios.

    ``restated`` flags the stocks and dates whose ratios have changed since they were first reported.
    """
    store = Store(spark, store_dir)
    _apply_in_batches(
        store,
        Market(spark, data_dir).table("valuation"),
        handlers.update_ratios,
        batches,
    )
    return fetches.flag_restatements(store.read("ratios"))


def merge_landed_bars(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Store the bar history, merge newly landed files into it, and report the merge action for each bar.

    ``action`` is 'inserted' for a new bar, 'updated' if a file at least as recent changed a measure, and
    'kept' otherwise. No rows are deleted.
    """
    market = Market(spark, data_dir)
    store = Store(spark, store_dir)
    landed = fetches.latest(
        provider_files.parse_feed(market.table("provider_files"), "bars"),
        order=LINE_ORDER,
    )
    with store.update():
        _, incoming = run_concurrently(
            spark,
            lambda: handlers.update_bars(store, market.table("stock_daily")),
            lambda: materialize(landed),
        )
    actions = fetches.classify_upserts(
        store.select("bars", store.scope_of("bars", incoming, PANEL_KEY)), incoming
    )
    with store.update():
        changes = handlers.update_bars(store, incoming)
    matched, unmatched = KeySet(incoming.select(*PANEL_KEY), changes.count).split(
        store.read("bars")
    )
    merged = matched.join(materialize(actions), list(PANEL_KEY), "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return merged.selectExpr(
        *PANEL_KEY, *BAR_MEASURES, "coalesce(action, 'kept') AS action"
    )


def incremental_factor_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2025, 5, 1),
    store_dir: str | None = None,
) -> DataFrame:
    """Update stored clean rows and factors with the fetches since ``cutoff``, and return the factor changes.

    A new store is first backfilled with all fetches before the cutoff.
    """
    market = Market(spark, data_dir)
    store = Store(spark, store_dir)
    is_new = f"fetched_at >= TIMESTAMP_NTZ '{cutoff}'"

    def refresh_factors(condition: str) -> DataFrame:
        fetch_logs = (
            market.table(name).filter(condition)
            for name in ("stock_daily", "valuation")
        )
        with scratch_scope(spark), store.update():
            handlers.update_factors(store, *fetch_logs, measures=BAR_MEASURES)
        return store.read("factors")

    old_factors = (
        store.read("factors")
        if store.partitions("current")
        else refresh_factors(f"NOT ({is_new})")
    )
    return factors.diff_factors(old_factors, refresh_factors(is_new))


def roll_strategy_forward(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = TOP_N,
    step_days: int = STEP_DAYS,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the nightly update: merge landed bars and ratios into the history, reselect stocks and diff the holdings.

    Lags and the rebalance grid continue from stored into landed dates. Unreadable files are skipped. New holdings
    overwrite 'portfolio_holding'. Relative to the history-only portfolio, each holding is 'added', 'kept' or
    'removed'; removed holdings have no score or weight. Raises ``NoDataError`` if there is no rebalance date.
    """
    market = Market(spark, data_dir)
    store = Store(spark, store_dir)
    is_new_store = not (store.partitions("bars") or store.partitions("ratios"))

    def merge_feed(table_name: str, feed: str, handler: BatchHandler) -> DataFrame:
        landed = materialize(
            provider_files.parse_feed(market.table("provider_files"), feed)
        )
        handler(
            store,
            market.table(table_name).unionByName(landed, allowMissingColumns=True),
        )
        return fetches.normalize(landed.select(*PANEL_KEY))

    with store.update():
        bar_keys, ratio_keys = run_concurrently(
            spark,
            lambda: merge_feed("stock_daily", "bars", handlers.update_bars),
            lambda: merge_feed("valuation", "valuation", handlers.update_ratios),
        )
    prices = store.read("bars").select(*PANEL_KEY, "close", "volume")
    ratios = fetches.flag_restatements(store.read("ratios")).select(*PANEL_KEY, *RATIOS)
    with bounded_tasks(spark, prices.count() + ratios.count()):
        merged = materialize(prices.join(ratios, list(PANEL_KEY)))
        new_factors = selection.require_factors(
            materialize(factors.factor_table(cleaning.clean(merged, is_stored=True)))
        )
    # An existing store may contain rows that are in neither the fetch logs nor the landed files.
    old_panel = (
        _reconstruct_pre_merge_panel(market, merged, bar_keys.union(ratio_keys))
        if is_new_store
        else None
    )
    old_factors = market.factors(panel=old_panel)
    scored = scoring.composite_scores(
        calendars.filter_to_rebalance_dates(new_factors, step_days)
    )
    holdings = materialize(
        selection.select_top_stocks(scored, "composite_score", top_n)
    )
    OutputFolder(spark, output_dir).write("portfolio_holding", holdings)
    return selection.diff_holdings(
        selection.build_portfolio(old_factors, top_n, step_days), holdings
    )


def bar_revision_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each bar with its validity interval (SCD Type 2), for audits and replays.

    A new version starts whenever a fetch differs from the previous one. The current version has a null ``valid_to``.
    """
    versions = fetches.build_revision_history(Market(spark, data_dir).bar_fetches())
    return OutputFolder(spark, output_dir, "parquet").publish("bar_versions", versions)


def price_adjustments(
    spark: SparkSession, data_dir: str, *, min_bars: int = 3
) -> DataFrame:
    """Detect the days on which a stock's historical prices were adjusted, to explain changes in past results.

    Returns all candidates. ``kind`` is 'adjustment' if at least ``min_bars`` bars changed, and 'uncertain' otherwise.
    """
    return fetches.price_adjustments(Market(spark, data_dir).bar_fetches(), min_bars)


def join_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join bar fetches to ratio fetches on stock and date, without deduplication.

    A join key with m bar rows and n ratio rows produces m * n rows, which shows how joining the raw tables
    would distort counts and averages.
    """
    market = Market(spark, data_dir)
    joined = fetches.join_fetches(
        market.bar_fetches("close", "volume"), market.ratio_fetches()
    )
    return joined.select(
        *PANEL_KEY, "bar_row_id", "valuation_row_id", "close", "volume", *RATIOS
    )


def join_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stock's fan-out and unmatched date count for a join of the raw tables, without running that join.

    ``worst_date`` is the earliest date with the most joined rows, or null if the stock has no matches.
    """
    market = Market(spark, data_dir)
    return fetches.join_fan_out(market.bar_fetches(), market.ratio_fetches())


def bucketed_clean_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int | None = None,
    bucket_dir: str | None = None,
) -> DataFrame:
    """Ingest new fetches into bucketed bar and ratio tables, and clean them without another shuffle.

    Returns the same rows as ``clean_panel``. ``bucket_dir`` defaults to the ``spark.factorloom.bucketDir`` setting,
    which all other jobs that clean data use to locate the same buckets.
    """
    bucket_path = (
        bucket_dir
        or spark.conf.get(BUCKET_FOLDER_SETTING, None)
        or new_folder_path(spark, "buckets")
    )
    fetch_buckets = FetchBuckets(spark, bucket_path, data_dir)
    fetch_buckets.refresh(buckets)
    return cleaning.clean(fetch_buckets.paired(BAR_MEASURES))


def valuation_asof_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each bar to its stock's latest known ratios, preserving dates that have no ratio row.

    Each ratio is forward-filled independently, with no staleness limit, and returned with its source date.
    """
    market = Market(spark, data_dir)
    combined = cleaning.union_bars_and_ratios(
        market.bar_fetches("close"), market.ratio_fetches()
    )
    return cleaning.forward_fill_ratios(cleaning.current_sides(combined))


def resample_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    frequencies: Sequence[str] = ("week", "month"),
) -> DataFrame:
    """Resample the current daily bars to weekly and monthly bars for lower-frequency strategies.

    Bars missing a close or volume are excluded. Weeks start on Monday and months on the first calendar day.
    """
    current_bars = Market(spark, data_dir).current_bars(
        "open", "high", "low", "close", "volume", "amount"
    )
    return bars.resample(cleaning.drop_incomplete(current_bars), frequencies)


def _reconstruct_pre_merge_panel(
    market: Market, merged: DataFrame, landed_keys: DataFrame
) -> DataFrame:
    """Reconstruct the market's original panel from ``merged``, which also includes the landed rows.

    The panels are identical before each stock's first landed date, so only fetches from that date on are rejoined.
    """
    first_dates = landed_keys.groupBy("ts_code").agg(expr("min(trade_date) AS since"))
    first_date_lookup = lookup_table(first_dates, "64 + octet_length(ts_code)")
    may_differ = expr("ts_code IS NULL OR coalesce(trade_date >= since, false)")

    def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
        return (
            df.join(first_date_lookup, "ts_code", "left")
            .filter(condition)
            .drop("since")
        )

    fetch_logs = (market.bar_fetches("close", "volume"), market.ratio_fetches())
    return cleaning.pair_fetches(
        *(filter_rows(log, may_differ) for log in fetch_logs)
    ).unionByName(filter_rows(merged, ~may_differ))


def _apply_in_batches(
    store: Store, df: DataFrame, handler: BatchHandler, num_batches: int
) -> None:
    """Apply batches, resuming from the store's checkpoint. Restart if the input rows or batch assignment changed."""
    batch_col = assign_delivery_number([df], num_batches)
    row_count, checksum = df.select(
        count("*"), F.sum(F.hash(*df.columns, batch_col))
    ).first()
    progress_key = f"{handler.__name__} {row_count} {checksum}"
    for batch_id in range(store.progress.get(progress_key, 0), num_batches):
        with store.update():
            handler(store, df.filter(batch_col == batch_id))
            store.progress.clear()
            store.progress[progress_key] = batch_id + 1
