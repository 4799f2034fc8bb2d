"""Test scan counts for the store and its handlers, and edge-case rows on their optimized code paths."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark import StorageLevel
from pyspark.sql.functions import expr, udf

from factorloom.operators import baskets, cleaning, fetches, scoring
from factorloom.partitioning import GROUP_LIMIT_SETTING
from factorloom.sources.scratch import computed_once, materialize
from factorloom.sources.store import SINGLE_PARTITION, ScanScope, Store
from factorloom.streaming import handlers
from factorloom.streaming.feeds import start_feed_stream
from tests.frames import collect_sorted_tuples, values
from tests.scans import count_scanned_rows

MAY, JUNE = "2025-05-01", "2025-06-01"


@pytest.fixture(scope="module")
def session(spark):
    """Create a session with a group limit low enough that 100 rows cannot be broadcast or collected."""
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, "50")
    return session


def month(spark, start_date: str, num_rows: int, version: int = 1):
    """Generate synthetic bar and ratio fetches in one DataFrame, with 25 days per stock."""
    return spark.range(0, num_rows, 1, 2).selectExpr(
        f"id + {version * 10**6 + date.fromisoformat(start_date).month * 10**5} AS row_id",
        "lpad(id DIV 25, 6, '0') AS ts_code",
        f"DATE '{start_date}' + int(id % 25) AS trade_date",
        f"CAST(trade_date + {version} AS TIMESTAMP_NTZ) AS fetched_at",
        f"10D + (id * {version}) % 7 AS close",
        "1L AS volume",
        f"{version}D AS pct_change",
        "20D + id % 11 AS pe_ttm",
        "2D AS pb",
    )


def apply_batch(store, handler, *args):
    with store.update():
        return handler(store, *args)


def count_batch_scans(spark, folder, handler, *feeds):
    """Return how many times a stream scans a batch's files when running the handler."""
    for feed in feeds:
        month(spark, MAY, 500).write.parquet(str(folder / feed))
    query = start_feed_stream(
        {feed: str(folder / feed) for feed in feeds}, Store(spark), handler
    )
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress) / (
        500 * len(feeds)
    )


def make_hourly_fetches(spark, hour: int, *rows):
    """Build synthetic bars and ratios fetched at the given hour on 2 June from (row_id, code, close, pe_ttm) rows."""
    df = spark.createDataFrame(
        [(*row, date(2025, 6, 2), datetime(2025, 6, 2, hour)) for row in rows],
        "row_id long, ts_code string, close double, pe_ttm double, trade_date date, fetched_at timestamp_ntz",
    )
    df = materialize(
        df.coalesce(1).selectExpr(
            "*", "1L AS volume", "close AS pct_change", "2D AS pb"
        )
    )
    return df.drop("pe_ttm", "pb"), df.drop("close", "volume", "pct_change")


@pytest.fixture(scope="module")
def corrected(session):
    """Return a store with 2,000 May bars (100 corrected) and 2,000 June bars, along with its latest changes."""
    store = Store(session)
    apply_batch(store, handlers.update_bars, month(session, MAY, 2000))
    return store, apply_batch(
        store,
        handlers.update_bars,
        month(session, MAY, 100, 2).union(month(session, JUNE, 2000)),
    )


def test_only_partitions_with_deltas_are_scanned_twice(session, corrected):
    store, _ = corrected
    assert (
        count_scanned_rows(session, store.read("bars").collect)
        <= 2 * 2000 + 2000 + 3 * 100
    )
    assert values(store.read("bars"), "pct_change") == [1] * 3900 + [2] * 100


def test_lookup_scans_batch_and_stored_rows_once(session, corrected):
    store, matched_rows = corrected[0], []
    batch_df = materialize(
        month(session, MAY, 150).union(month(session, "2025-07-01", 3000))
    )

    def run_lookup():
        matched_rows.extend(
            store.select(
                "bars", store.scope_of("bars", batch_df, ["ts_code", "trade_date"])
            ).collect()
        )

    assert count_scanned_rows(session, run_lookup) < 3150 + 2000 + 1000
    assert sorted(row.pct_change for row in matched_rows) == [1] * 50 + [2] * 100


def test_filtering_by_changed_dates_does_not_scan_changes(session, corrected):
    store, changes = corrected
    scope = ScanScope([JUNE], changes.by("trade_date").filters)
    assert count_scanned_rows(session, store.select("bars", scope).collect) == 2000


def test_picks_for_existing_and_new_months_are_scored_once(session, monkeypatch):
    store = Store(session)
    scan_counts = []
    original_composite_scores = scoring.composite_scores
    original_revise = store.revise

    def revise_spy(table, *args):
        changes = []
        scan_counts.append(
            count_scanned_rows(
                session, lambda: changes.append(original_revise(table, *args))
            )
        )
        return changes[0]

    monkeypatch.setattr(store, "revise", revise_spy)
    monkeypatch.setattr(
        scoring,
        "composite_scores",
        lambda df: original_composite_scores(materialize(df)),
    )
    for batch_df in (
        month(session, MAY, 1000),
        month(session, MAY, 25, 2).union(month(session, JUNE, 1000)),
    ):
        apply_batch(
            store,
            handlers.update_picks,
            batch_df,
            batch_df.drop("close", "volume", "pct_change"),
        )
    # Scoring takes one scan for the means and one for the scores.
    assert scan_counts[-1] < 3 * store.read("factors").count()
    assert store.read("picks").count() == 5 * (15 + 25)


def test_lookups_handle_null_keys_duplicates_and_empty_batches(either_spark):
    store = Store(either_spark, partitioning=SINGLE_PARTITION)
    day = date(2025, 6, 2)

    def upsert(*rows):
        batch_df = either_spark.createDataFrame(rows, "key int, trade_date date, x int")
        with store.update():
            return store.upsert(
                "t",
                batch_df,
                ["key"],
                partial(fetches.latest, keys=["key"], order=["x"]),
            )

    upsert((None, day, 1), (0, None, 1), *((key, day, 1) for key in range(1, 20)))
    assert (
        upsert(
            (None, day, 3), (None, day, 3), (0, None, 3), (1, day, 3), (2, day, 3)
        ).count
        == 4
    )
    assert store.select("t", upsert().by("trade_date")).isEmpty()
    changes = upsert(
        (None, day, 2), (0, None, 4), (1, day, 2), (1, day, 2), (3, day, 2)
    )
    actual = sorted(
        ((row.key, row.x) for row in store.read("t").filter("x > 1").collect()), key=str
    )
    assert actual == [(0, 4), (1, 3), (2, 3), (3, 2), (None, 3)]
    assert store.read("t").count() == 21
    assert store.select("t", changes.by("trade_date")).count() == 20


def test_changes_support_partition_pruning(session, corrected):
    changes = corrected[1].within([MAY, "2025-07-01"])
    assert (changes.partitions, changes.count, set(changes.dates.values())) == (
        [MAY],
        100,
        {MAY},
    )
    assert count_scanned_rows(session, changes.rows.collect) == 100
    assert changes.within([JUNE]).rows.isEmpty()


def test_failed_batch_is_unpersisted_and_caller_cache_is_preserved(session):
    batch_df = session.range(7)
    cached_df = session.range(8).cache()
    with pytest.raises(ZeroDivisionError), computed_once(batch_df, cached_df):
        assert batch_df.storageLevel == StorageLevel.DISK_ONLY
        raise ZeroDivisionError
    assert batch_df.storageLevel == StorageLevel.NONE
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()


def test_update_picks_scans_batch_once_per_feed(session, tmp_path):
    assert (
        count_batch_scans(
            session, tmp_path, handlers.update_picks, "stock_daily", "valuation"
        )
        == 2
    )


def test_cleaning_scans_new_month_once_for_medians_and_once_for_output(session):
    store = Store(session)
    batch_df = month(session, MAY, 1000)
    combined_df = cleaning.union_bars_and_ratios(
        batch_df.drop("pe_ttm", "pb"), batch_df.drop("close", "volume", "pct_change")
    )
    with store.update():
        changes = store.upsert(
            "current", combined_df, ["ts_code", "trade_date"], cleaning.current_sides
        )
        # Also allow three scans of the narrow ratio projection and one for the store to count the rows it wrote.
        assert (
            count_scanned_rows(
                session, lambda: handlers._update_clean_rows(store, changes)
            )
            < (2 + 3 + 1) * 1000 + 100
        )
    assert store.read("clean").count() == 1000


def test_edge_case_rows_are_recleaned_when_late_data_changes_median(spark):
    store = Store(spark)

    def update_and_collect(hour, *rows):
        apply_batch(
            store, handlers.update_picks, *make_hourly_fetches(spark, hour, *rows)
        )
        return collect_sorted_tuples(store.read("clean"), "ts_code", "pe_ttm")

    initial_rows = [
        (1, "1", 5.0, 10.0),
        (1, "1", 5.0, 10.0),
        (2, None, 5.0, 30.0),
        (3, "3", 5.0, None),
        (4, "4", 5.0, None),
    ]
    imputed = update_and_collect(9, *initial_rows, (5, "5", float("nan"), 50.0))
    assert imputed == [(None, 30), ("000001", 10), ("000003", 20), ("000004", 20)]
    revised = update_and_collect(10, (6, "1", 5.0, 40.0), (7, "4", None, None))
    assert revised == [(None, 30), ("000001", 40), ("000003", 35)]
    assert update_and_collect(11) == revised


@pytest.mark.parametrize("kept_in_may", [0, 8])
def test_large_revision_of_existing_and_new_months_evaluates_rows_once(
    session, kept_in_may
):
    store = Store(session)
    evaluation_count = session.sparkContext.accumulator(0)

    @udf("long")
    def track_evaluation(value):
        evaluation_count.add(1)
        return value

    df = session.range(0, 200, 1, 2).selectExpr(
        "nullif(id, 9) AS key", f"DATE '{JUNE}' - int(id < 10) AS trade_date", "id AS x"
    )
    apply_batch(
        store, Store.revise, "t", df.filter("x < 10"), ["key"], ScanScope([MAY], [])
    )
    expected_df = df.filter(f"x >= {10 - kept_in_may}")
    scope = ScanScope([MAY, JUNE], [], 200)
    changes = apply_batch(
        store,
        Store.revise,
        "t",
        expected_df.withColumn("x", track_evaluation("x")),
        ["key"],
        scope,
    )
    assert evaluation_count.value == 190 + kept_in_may
    assert (changes.count, changes.dates) == (
        200 - kept_in_may,
        {"2025-05-31": MAY, JUNE: JUNE},
    )
    assert collect_sorted_tuples(
        Store(session, store.path).read("t"), *df.columns
    ) == collect_sorted_tuples(expected_df, *df.columns)


def make_active_baskets(spark):
    """Build synthetic baskets for 30 April, 10 May and 20 May, where portfolio N (0 to 39) holds only stock N."""
    targets_df = spark.range(0, 120, 1, 2).selectExpr(
        "id DIV 3 AS portfolio_id",
        "DATE '2025-04-30' + int(id % 3 * 10) AS trade_date",
        "lpad(portfolio_id, 6, '0') AS ts_code",
        "0.5D AS weight",
    )
    return materialize(baskets.get_active_targets(targets_df))


def test_update_basket_moves_scans_batch_once(session, tmp_path):
    handler = partial(
        handlers.update_basket_moves, standing=make_active_baskets(session)
    )
    assert count_batch_scans(session, tmp_path, handler, "stock_daily") == 1


def test_basket_moves_do_not_rescan_bars_for_dates(session, corrected):
    june_changes = corrected[1].within([JUNE])
    moves_df = baskets.basket_moves(
        make_active_baskets(session), june_changes.rows, june_changes.calendar()
    )
    assert count_scanned_rows(session, moves_df.collect) < 2000 + 200
    assert moves_df.count() == 40 * 25


def test_late_correction_recomputes_only_baskets_holding_the_stock(
    either_spark, monkeypatch
):
    store = Store(either_spark)
    active_baskets_df = make_active_baskets(either_spark)
    holding_counts = []
    original_basket_moves = baskets.basket_moves

    def basket_moves_spy(holdings_df, *args):
        holding_counts.append(holdings_df.count())
        return original_basket_moves(holdings_df, *args)

    monkeypatch.setattr(baskets, "basket_moves", basket_moves_spy)
    # Correct stock 0 from the last day of its first basket onward, and null out stock 1's quotes for the same dates.
    corrections_df = month(either_spark, MAY, 50, 2).filter("day(trade_date) >= 10")
    corrections_df = corrections_df.withColumn(
        "pct_change", expr("IF(ts_code = '000000', pct_change, NULL)")
    )
    for batch_df in (
        month(either_spark, MAY, 1000),
        corrections_df.union(month(either_spark, JUNE, 1000)),
    ):
        apply_batch(store, handlers.update_basket_moves, batch_df, active_baskets_df)
    assert holding_counts[1] < 50
    assert store.read("moves").count() == 2000 - 16
    assert sorted(store.read("moves").collect()) == sorted(
        original_basket_moves(active_baskets_df, store.read("bars")).collect()
    )


def test_update_basket_moves_handles_null_codes_duplicates_unheld_stocks_and_empty_batches(
    spark,
):
    store = Store(spark)
    active_baskets_df = make_active_baskets(spark)

    def update_and_collect(hour, *rows):
        apply_batch(
            store,
            handlers.update_basket_moves,
            make_hourly_fetches(spark, hour, *rows)[0],
            active_baskets_df,
        )
        return collect_sorted_tuples(
            store.read("moves"), "portfolio_id", "quoted_stocks", "move_pct"
        )

    assert update_and_collect(8) == []
    initial_rows = [
        (1, "1", 4.0, None),
        (1, "1", 4.0, None),
        (2, None, 6.0, None),
        (3, "3", float("inf"), None),
    ]
    assert update_and_collect(9, *initial_rows) == [(1, 1, 2)]
    assert (
        update_and_collect(10, (4, None, 8.0, None), (5, "99", 8.0, None))
        == update_and_collect(11)
        == [(1, 1, 2)]
    )
    assert update_and_collect(12, (6, "1", None, None), (7, "3", 8.0, None)) == [
        (3, 1, 4)
    ]


def test_update_matches_scans_batch_once_per_feed(session, tmp_path):
    assert (
        count_batch_scans(
            session, tmp_path, handlers.update_matches, "stock_daily", "valuation"
        )
        == 2
    )


def test_update_matches_looks_up_keys_only_for_existing_months(session, monkeypatch):
    store, scan_counts = Store(session), []
    original_scope_of = store.scope_of

    def scope_of_spy(table, df, keys):
        if table == "matches":
            scan_counts.append(count_scanned_rows(session, df.collect))
        return original_scope_of(table, df, keys)

    monkeypatch.setattr(store, "scope_of", scope_of_spy)
    for batch_df in (
        month(session, MAY, 500),
        month(session, MAY, 10, 2).union(month(session, JUNE, 500)),
    ):
        apply_batch(
            store,
            handlers.update_matches,
            batch_df,
            batch_df.drop("close", "volume", "pct_change"),
        )
    assert scan_counts == [2 * 10]
    assert store.read("matches").count() == 1000 + 3 * 10


def test_update_matches_handles_null_codes_duplicates_late_ratios_and_empty_batches(
    spark,
):
    store = Store(spark)

    def update_and_collect(hour, bars, ratios):
        batch = (
            make_hourly_fetches(spark, hour, *bars)[0],
            make_hourly_fetches(spark, hour, *ratios)[1],
        )
        apply_batch(store, handlers.update_matches, *batch)
        return collect_sorted_tuples(
            store.read("matches"), "bar_row_id", "valuation_row_id", "close"
        )

    assert update_and_collect(8, [], []) == []
    bars = [
        (1, "1", 4.0, None),
        (1, "1", 4.0, None),
        (2, None, 6.0, None),
        (3, "3", float("nan"), None),
    ]
    assert update_and_collect(9, bars, [(7, None, None, 9.0)]) == [
        (1, None, 4),
        (2, None, 6),
        (3, None, None),
    ]
    late_ratios = [
        (8, "000001", None, 9.0),
        (8, "000001", None, 9.0),
        (9, None, None, 9.0),
    ]
    assert (
        update_and_collect(10, bars[:1], late_ratios)
        == update_and_collect(11, [], [])
        == [(1, 8, 4), (2, None, 6), (3, None, None)]
    )
