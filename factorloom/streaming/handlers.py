"""Micro-batch handlers that apply new rows to a store.

Every handler produces the same tables regardless of batch boundaries or arrival order. Pass one to
``feeds.start_feed_stream``, or call it inside ``Store.update`` for a scheduled refresh.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, struct, when

from factorloom.concurrency import run_concurrently
from factorloom.defaults import LOOKBACK, TOP_N
from factorloom.operators import baskets, cleaning, factors, fetches, scoring, selection
from factorloom.operators.calendars import get_date_bounds
from factorloom.operators.ordering import top_n_per_group
from factorloom.partitioning import lookup_table
from factorloom.schemas import FETCH_ORDER, LINE_ORDER, PANEL_KEY, RATIOS, SOURCE_ORDER
from factorloom.sources import provider_files
from factorloom.sources.key_sets import KeySet
from factorloom.sources.scratch import computed_once, materialize
from factorloom.sources.store import SINGLE_PARTITION, Changes, ScanScope, Store

# Partition expression required for stores passed to ``update_feed_health``.
FETCH_MONTH_PARTITION_EXPR = "string(trunc(date(hour_start), 'month'))"

# Typical maximum gap, in calendar days, between a stock's clean rows. Does not affect results.
_LOOKBACK_DAYS_PER_ROW = 3

_FACTOR_MEASURES = ("close", "volume")


def update_bars(store: Store, bars: DataFrame) -> Changes:
    """Upsert the latest fetched or landed record per stock and date into 'bars'."""
    normalized_bars = fetches.with_source_order(fetches.normalize(bars))
    return store.upsert(
        "bars", normalized_bars, PANEL_KEY, partial(fetches.latest, order=SOURCE_ORDER)
    )


def update_ratios(store: Store, ratios: DataFrame) -> None:
    """Upsert the first and latest fetched or landed report per stock and date into 'ratios'."""
    store.upsert(
        "ratios",
        fetches.with_first_report(fetches.normalize(ratios)),
        PANEL_KEY,
        fetches.first_and_last,
    )


def update_landed_bars(store: Store, files: DataFrame) -> None:
    """Upsert the latest landed record per stock and date into 'bars', and unparseable records into 'quarantine'."""
    bar_files = files.filter("feed = 'bars'")
    parsed_df = provider_files.parse_feed(bar_files, "bars")
    # Rejected records have no trade date, so partition them by fetch date.
    rejected_df = provider_files.unreadable(bar_files).selectExpr(
        "*", "date(fetched_at) AS trade_date"
    )
    run_concurrently(
        store.spark,
        lambda: store.upsert(
            "bars",
            materialize(parsed_df),
            PANEL_KEY,
            partial(fetches.latest, order=LINE_ORDER),
        ),
        lambda: store.upsert(
            "quarantine", materialize(rejected_df), ["file_id", "line_no"], _deduplicate
        ),
    )


def update_quotes(store: Store, bars: DataFrame) -> None:
    """Upsert each stock's latest positive close into 'quotes'. The store must be unpartitioned."""
    if store.partitioning != SINGLE_PARTITION:
        raise ValueError(
            "quotes need a store that is not partitioned, since a stock's date keeps changing"
        )
    valid_bars = _normalize_bars(bars, "close", "volume").filter("close > 0")
    get_latest_quotes = partial(
        fetches.latest, keys=["ts_code"], order=["trade_date", *FETCH_ORDER]
    )
    store.upsert("quotes", valid_bars, ["ts_code"], get_latest_quotes)


def update_matches(
    store: Store, bars: DataFrame, ratios: DataFrame, within_hours: int = 24
) -> None:
    """Join bar and ratio fetches into 'matches'. Unmatched bars appear immediately and are updated if ratios arrive."""
    bars, ratios = _normalize_bars(bars, "close"), fetches.normalize(ratios)
    with computed_once(bars, ratios):
        bar_changes, ratio_changes = run_concurrently(
            store.spark,
            lambda: store.upsert("bar_fetches", bars, ["row_id"], _deduplicate),
            lambda: store.upsert("ratio_fetches", ratios, ["row_id"], _deduplicate),
        )
    affected_partitions = sorted({*bar_changes.partitions, *ratio_changes.partitions})
    existing_partitions = [
        partition
        for partition in affected_partitions
        if partition in store.partitions("matches")
    ]
    new_partitions = [
        partition
        for partition in affected_partitions
        if partition not in existing_partitions
    ]
    tables = ("bar_fetches", "ratio_fetches")
    merge_key = ["bar_row_id", "valuation_row_id"]
    if existing_partitions:
        changed_keys = (
            bar_changes.within(existing_partitions)
            .rows[[*PANEL_KEY]]
            .union(ratio_changes.within(existing_partitions).rows[[*PANEL_KEY]])
        )
        scope = ScanScope(
            existing_partitions,
            [],
            keys=store.scope_of("matches", changed_keys, PANEL_KEY).keys,
        )
        fetch_dfs = run_concurrently(
            store.spark,
            *(partial(materialize, store.select(table, scope)) for table in tables),
        )
        store.revise(
            "matches", fetches.match_fetches(*fetch_dfs, within_hours), merge_key, scope
        )
    # New partitions are computed in full, with no key lookup or comparison against existing rows.
    if new_partitions or not existing_partitions:
        scope = ScanScope(new_partitions, [], bar_changes.count + ratio_changes.count)
        fetch_dfs = [store.read(table, new_partitions) for table in tables]
        store.revise(
            "matches", fetches.match_fetches(*fetch_dfs, within_hours), merge_key, scope
        )


def update_factors(
    store: Store,
    bars: DataFrame,
    ratios: DataFrame,
    measures: Sequence[str] = _FACTOR_MEASURES,
    lookback: int = LOOKBACK,
) -> Changes:
    """Update 'current' and 'clean' with the given bar measures, then update 'factors' and return its changes.

    A fetch can change its date's medians, so median-imputed rows are cleaned again along with the fetched rows.
    A changed row affects its stock's later lags across gaps of any length, so each affected stock's factors
    are recomputed from its first changed row onward. The store must be partitioned by time.
    """
    bars_and_ratios = cleaning.union_bars_and_ratios(
        _normalize_bars(bars, *measures), fetches.normalize(ratios)
    )
    existing_clean_partitions = store.partitions("clean")
    clean_changes = _update_clean_rows(
        store,
        store.upsert("current", bars_and_ratios, PANEL_KEY, cleaning.current_sides),
    )

    start_partition = min(clean_changes.partitions, default=None)
    affected_partitions = [
        partition
        for partition in store.partitions("current")
        if start_partition and partition >= start_partition
    ]
    changed_stocks = materialize(
        clean_changes.rows.groupBy("ts_code").agg(
            F.expr("min(trade_date) AS trade_date")
        )
    )
    start_dates = lookup_table(
        changed_stocks.toDF("code", "since"), "64 + octet_length(code)"
    )

    def filter_since_first_change(rows: DataFrame) -> DataFrame:
        return rows.join(
            start_dates, F.expr("ts_code = code AND trade_date >= since"), "left_semi"
        )

    required_columns = [*PANEL_KEY, "close", "pe_ttm"]
    input_df = store.read("clean", affected_partitions).join(
        start_dates, F.expr("ts_code = code")
    )
    if len(set(affected_partitions).intersection(store.partitions("factors"))) > 2:
        # Rows before a stock's first change predate this batch, so new partitions can be skipped.
        history = store.read(
            "clean", set(affected_partitions).intersection(existing_clean_partitions)
        ).join(start_dates, F.expr("ts_code = code"))
        input_df = _trim_to_lookback(input_df, history, lookback)
    input_df = input_df.selectExpr(
        *required_columns, "trade_date >= since AS is_revised"
    )
    if earlier_partitions := [
        partition
        for partition in store.partitions("clean")
        if start_partition and partition < start_partition
    ]:
        input_df = input_df.union(
            _read_last_n_rows(
                store, changed_stocks[["ts_code"]], earlier_partitions, lookback
            ).selectExpr(*required_columns, "false")
        )
    _update_first_dates(store, changed_stocks)
    factors_df = factors.factor_table(input_df, lookback, keep=["is_revised"])
    scope = ScanScope(
        affected_partitions, [filter_since_first_change], clean_changes.count
    )
    return store.revise(
        "factors", factors_df.filter("is_revised").drop("is_revised"), PANEL_KEY, scope
    )


def update_picks(
    store: Store, bars: DataFrame, ratios: DataFrame, top_n: int = TOP_N
) -> None:
    """Run ``update_factors``, then update 'picks' with the top-scoring stocks per date."""
    prices = bars.select(*PANEL_KEY, *_FACTOR_MEASURES, *FETCH_ORDER)
    with computed_once(prices, ratios):
        date_scope = update_factors(store, prices, ratios).by("trade_date")
    top_stocks = selection.select_top_stocks(
        scoring.composite_scores(store.select("factors", date_scope)),
        "composite_score",
        top_n,
    )
    merge_key = ["trade_date", "place"]
    # Picks stay small however many factors changed. Overestimating their row count would prevent coalescing.
    store.revise(
        "picks",
        top_stocks.select(*merge_key, "ts_code", "composite_score"),
        merge_key,
        ScanScope(date_scope.partitions, date_scope.filters),
    )


def update_feed_health(store: Store, bars: DataFrame) -> None:
    """Update 'health' with exact counts per fetch hour, backed by a 'ledger' of delivery counts per fetch."""
    fetch_exprs = {
        "hour_start": "CAST(date(fetched_at) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(fetched_at))",
        "row_id": "row_id",
        "ts_code": "ts_code",
        "is_late": "date(fetched_at) > trade_date",
        "is_incomplete": "volume IS NULL OR close IS NULL",
    }

    def sum_delivery_counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*fetch_exprs).agg(F.expr("sum(copies) AS copies"))

    deliveries = fetches.normalize(bars).selectExpr(
        *(f"{expr} AS {name}" for name, expr in fetch_exprs.items()), "1L AS copies"
    )
    hour_scope = store.upsert("ledger", deliveries, ["row_id"], sum_delivery_counts).by(
        "hour_start"
    )
    grouped_by_hour = store.select("ledger", hour_scope).groupBy("hour_start")
    health_metrics = grouped_by_hour.agg(
        F.expr("sum(copies) AS deliveries"),
        F.expr("count(*) AS fetches"),
        F.expr("count(DISTINCT ts_code) AS stocks"),
        F.expr("count_if(is_late) AS late_fetches"),
        F.expr("count_if(is_incomplete) AS incomplete_fetches"),
    )
    store.revise("health", health_metrics, ["hour_start"], hour_scope)


def update_basket_moves(store: Store, bars: DataFrame, standing: DataFrame) -> None:
    """Update 'moves' with indicative daily portfolio returns. ``standing`` comes from ``baskets.get_active_targets``."""
    normalized_bars = _normalize_bars(bars, "pct_change")
    existing_partitions = store.partitions("bars")
    with computed_once(normalized_bars):
        changes = store.upsert("bars", normalized_bars, PANEL_KEY, fetches.latest)
    date_scope = changes.by("trade_date")
    existing_partition_changes = changes.within(existing_partitions)
    filters = date_scope.filters
    # Restrict to affected baskets so that one late correction does not recompute every portfolio's past returns.
    if existing_partition_changes.partitions:
        affected_baskets = _get_affected_baskets(
            standing,
            existing_partition_changes,
            changes.within(set(changes.partitions).difference(existing_partitions)),
        )
        standing = affected_baskets.narrow(
            standing.selectExpr("*", "trade_date AS signal_date")
        ).drop("signal_date")
        filters = [*filters, affected_baskets.narrow]
    moves = baskets.basket_moves(
        standing, store.select("bars", date_scope), changes.calendar()
    )
    store.revise(
        "moves", moves, baskets.BASKET_KEY, ScanScope(date_scope.partitions, filters)
    )


def _get_affected_baskets(
    standing: DataFrame,
    existing_partition_changes: Changes,
    new_partition_changes: Changes,
) -> KeySet:
    """Return baskets active during their stocks' changes in existing partitions, or any changes in new partitions."""
    changed_ranges = existing_partition_changes.rows.groupBy("ts_code").agg(
        F.expr("min(trade_date) AS since"), F.expr("max(trade_date) AS until")
    )
    targets = standing.join(changed_ranges, "ts_code", "left").crossJoin(
        broadcast(get_date_bounds(new_partition_changes.calendar()))
    )
    started_targets = targets.filter("trade_date < greatest(until, last_date)")
    active_targets = started_targets.filter(
        "next_date IS NULL OR next_date >= least(since, first_date)"
    )
    affected_baskets = active_targets.selectExpr(
        "portfolio_id", "trade_date AS signal_date"
    )
    observation = Observation()
    keys = materialize(
        affected_baskets.distinct().observe(observation, F.expr("count(*) AS baskets"))
    )
    return KeySet(keys, observation.get["baskets"])


def _update_clean_rows(store: Store, fetched: Changes) -> Changes:
    """Update 'clean' for the changed rows in 'current' and any rows on the same dates with a missing ratio."""
    panel = cleaning.paired(store.select("current", fetched.by("trade_date")))
    has_null_ratio = F.expr(" OR ".join(f"{name} IS NULL" for name in RATIOS))
    # In a single pass, materialize every row's ratios (for the medians) and the full rows that need imputation.
    row_to_impute = when(has_null_ratio, struct(*panel.columns)).alias("to_fill")
    ratios = materialize(
        panel.select(
            "trade_date",
            *RATIOS,
            cleaning.is_complete().alias("is_complete"),
            row_to_impute,
        )
    )
    null_ratio_df = materialize(ratios.filter(has_null_ratio).select("to_fill.*"))
    medians = cleaning.compute_daily_medians(
        ratios.filter("is_complete").select("trade_date", *RATIOS)
    )

    def get_rows_to_clean(changes: Changes) -> DataFrame:
        return (
            cleaning.paired(changes.rows).filter(~has_null_ratio).union(null_ratio_df)
        )

    clean_df = cleaning.clean(
        get_rows_to_clean(fetched), is_stored=True, shared=True, medians=medians
    )
    # Only partitions that already exist in 'clean' need a key lookup.
    existing_partition_changes = fetched.within(store.partitions("clean"))
    scope = ScanScope(fetched.partitions, [], fetched.count)
    if existing_partition_changes.partitions:
        lookup_scope = store.scope_of(
            "clean", get_rows_to_clean(existing_partition_changes), PANEL_KEY
        )
        partitions = (
            set(fetched.partitions)
            .difference(existing_partition_changes.partitions)
            .union(lookup_scope.partitions)
        )
        scope = ScanScope(
            sorted(partitions),
            [],
            fetched.count - existing_partition_changes.count + lookup_scope.keys.count,
            lookup_scope.keys,
        )
    return store.revise("clean", clean_df, PANEL_KEY, scope)


def _update_first_dates(store: Store, stocks: DataFrame) -> None:
    """Add a row to 'first_dates' for each stock that has a new earliest clean date."""
    if store.partitions("first_dates"):
        existing_df = store.read("first_dates").selectExpr(
            "ts_code AS code", "trade_date AS since"
        )
        stocks = materialize(
            stocks.join(
                existing_df,
                F.expr("ts_code = code AND since <= trade_date"),
                "left_anti",
            )
        )
    if not stocks.isEmpty():
        store.upsert("first_dates", stocks, PANEL_KEY, _deduplicate)


def _trim_to_lookback(rows: DataFrame, history: DataFrame, n: int) -> DataFrame:
    """Drop older rows that no lag needs, for stocks with at least ``n`` rows of ``history`` shortly before ``since``.

    Otherwise a single late correction would shuffle the full history of every fetched stock.
    """
    is_before_cutoff = f"trade_date < date_sub(since, {_LOOKBACK_DAYS_PER_ROW * n})"
    recent_counts = (
        history.filter(f"trade_date < since AND NOT {is_before_cutoff}")
        .groupBy("ts_code")
        .count()
    )
    covered_stocks = lookup_table(
        recent_counts.filter(f"count >= {n}").selectExpr("ts_code AS covered"),
        "64 + octet_length(covered)",
    )
    return rows.join(
        covered_stocks, F.expr(f"ts_code = covered AND {is_before_cutoff}"), "left_anti"
    )


def _read_last_n_rows(
    store: Store, stocks: DataFrame, partitions: list[str], n: int
) -> DataFrame:
    """Return each stock's last ``n`` clean rows, scanning the given partitions backwards only as far as needed."""
    num_partitions = 1
    while True:
        recent_df = store.select(
            "clean", ScanScope(partitions[-num_partitions:], [stocks])
        )
        last_n_df = materialize(
            top_n_per_group(recent_df, ["ts_code"], [desc("trade_date")], n)
        )
        incomplete_stocks = stocks.join(
            last_n_df.filter(f"place = {n}"), "ts_code", "left_anti"
        )
        earlier_partitions = [
            partition
            for partition in store.partitions("first_dates")
            if partition < partitions[-num_partitions:][0]
        ]
        if (
            num_partitions >= len(partitions)
            or store.select(
                "first_dates", ScanScope(earlier_partitions, [incomplete_stocks])
            ).isEmpty()
        ):
            return last_n_df
        num_partitions *= 4


def _normalize_bars(bars: DataFrame, *measures: str) -> DataFrame:
    return fetches.normalize(bars.select(*PANEL_KEY, *measures, *FETCH_ORDER))


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()
