"""Tests for crash recovery, out-of-order input and idempotency in stores, streams and staged runs."""

import random
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from factorloom.errors import StageError
from factorloom.operators import baskets, fetches
from factorloom.plans import sql, stages
from factorloom.plans.history import jobs as history
from factorloom.plans.market import Market
from factorloom.plans.research import jobs as research
from factorloom.sources.store import (
    PARTITION_BY_DAY,
    PARTITION_BY_MONTH,
    SINGLE_PARTITION,
    ScanScope,
    Store,
)
from factorloom.sources.tables import OutputFolder
from factorloom.streaming import handlers
from factorloom.streaming.feeds import start_feed_stream
from factorloom.streaming.replay import replay
from tests.comparison import assert_same_rows, run_sql
from tests.frames import day, collect_sorted_tuples, values
from tests.markets import make_dirty_tables, get_weekdays, write_market

FEED_TABLES = ["stock_daily", "valuation"]


class SimulatedCrash(Exception):
    """Raised to simulate a crash."""


def make_dated_rows(spark, *day_numbers):
    return spark.createDataFrame(
        [(day(number), number) for number in day_numbers], "trade_date date, x int"
    )


def assert_matches_sql(df, market, job_name):
    expected = run_sql(market, sql.build_statement(job_name))
    assert_same_rows(df.select(*expected.column_names), expected)


def make_crash_once_handler(handler, at_call):
    calls = []

    def crashing_handler(*args):
        handler(*args)
        calls.append(None)
        if len(calls) == at_call:
            raise SimulatedCrash

    return crashing_handler


def test_update_rewrites_only_affected_partitions(either_spark):
    store = Store(either_spark, partitioning=PARTITION_BY_DAY)

    def upsert_days(*day_numbers):
        return store.upsert(
            "t",
            make_dated_rows(either_spark, *day_numbers),
            ["x"],
            lambda df: df.distinct(),
        ).partitions

    with store.update():
        upsert_days(1, 2, 3)
    untouched_files = store.read("t", [str(day(1))]).inputFiles()
    snapshot_df = store.read("t")
    with store.update():
        assert upsert_days(2, 2, 4, 4) == [str(day(2)), str(day(4))]
        store.replace("t", make_dated_rows(either_spark), [str(day(3))])
    reopened_store = Store(either_spark, store.path)
    assert values(reopened_store.read("t"), "x") == [1, 2, 4]
    assert reopened_store.read("t", [str(day(1))]).inputFiles() == untouched_files
    assert values(snapshot_df, "x") == [1, 2, 3]


def test_deltas_and_deletes_are_merged_on_read_and_compacted(spark, monkeypatch):
    monkeypatch.setattr("factorloom.sources.store._MAX_DELTAS", 2)
    store, expected, file_counts = Store(spark), dict.fromkeys(range(12), 0), []
    for updates in (
        {},
        {0: 1},
        {0: None},
        {0: 2, 1: None},
        {2: 1, 3: None, 4: 1, 20: 1},
    ):
        expected = {
            key: value
            for key, value in (expected | updates).items()
            if value is not None
        }
        df = spark.createDataFrame(
            [(day(1), *row) for row in expected.items()],
            "trade_date date, key int, x int",
        )
        with store.update():
            changes = store.revise("t", df, ["key"], ScanScope([str(day(1))], []))
        assert values(changes.rows, "key") == sorted(updates or expected)
        assert (
            dict(collect_sorted_tuples(Store(spark, store.path).read("t"), "key", "x"))
            == expected
        )
        file_counts.append(len(store.read("t").inputFiles()))
    assert file_counts == [1, 2, 3, 2, 1]


def test_failed_update_leaves_tables_unchanged(spark):
    store = Store(spark, partitioning=SINGLE_PARTITION)
    with store.update():
        store.replace("t", make_dated_rows(spark, 1), ["all"])
    with pytest.raises(SimulatedCrash), store.update():
        store.replace("t", make_dated_rows(spark, 2), ["all"])
        raise SimulatedCrash
    assert (
        values(store.read("t"), "x")
        == values(Store(spark, store.path).read("t"), "x")
        == [1]
    )
    assert len(store.unused_folders()) == 1


def test_store_removes_only_its_own_expired_folders(spark, tmp_path):
    for day_numbers in ([1], [2, 3, 4]):
        store = Store(spark, str(tmp_path), SINGLE_PARTITION, retained_updates=1)
        for number in day_numbers:
            with store.update():
                store.replace("t", make_dated_rows(spark, number), ["all"])
    assert values(store.read("t"), "x") == [4]
    assert sorted(
        spark.read.parquet(folder).first().x for folder in store.unused_folders()
    ) == [1, 3]


def test_rejects_concurrent_writer_and_rows_outside_target_partitions(spark):
    store = Store(spark)
    concurrent_store = Store(spark, store.path)
    with store.update():
        store.replace("t", make_dated_rows(spark, 1), ["2025-06-01"])
    with pytest.raises(FileExistsError), concurrent_store.update():
        concurrent_store.replace("t", make_dated_rows(spark, 2), ["2025-06-01"])
    with pytest.raises(ValueError, match="2025-07-01"), store.update():
        store.replace("t", make_dated_rows(spark, 40), ["2025-06-01"])
    assert values(Store(spark, store.path).read("t"), "x") == [1]


@pytest.fixture(scope="module")
def shuffled_inbox(tmp_path_factory):
    """Return an inbox with the `awkward_market` rows randomly split into three files per table."""
    inbox = tmp_path_factory.mktemp("inbox")
    for name, rows in make_dirty_tables().items():
        random.Random(name).shuffle(rows)
        (inbox / name).mkdir()
        for part in range(3):
            folder = write_market(
                tmp_path_factory.mktemp("part"), **{name: rows[part::3]}
            )
            (inbox / name / f"{part}.parquet").write_bytes(
                Path(folder, f"{name}.parquet").read_bytes()
            )
    return inbox


@pytest.mark.parametrize(
    ("name", "feeds", "handler", "partitioning", "table"),
    [
        (
            "upsert_daily_bars",
            ["stock_daily"],
            handlers.update_bars,
            PARTITION_BY_MONTH,
            "bars",
        ),
        (
            "stream_landed_files",
            ["provider_files"],
            handlers.update_landed_bars,
            PARTITION_BY_MONTH,
            "bars",
        ),
        (
            "stream_latest_quotes",
            ["stock_daily"],
            handlers.update_quotes,
            SINGLE_PARTITION,
            "quotes",
        ),
        (
            "stream_bar_valuation_match",
            FEED_TABLES,
            handlers.update_matches,
            PARTITION_BY_MONTH,
            "matches",
        ),
        (
            "stream_daily_picks",
            FEED_TABLES,
            handlers.update_picks,
            PARTITION_BY_MONTH,
            "picks",
        ),
        (
            "stream_feed_health",
            ["stock_daily"],
            handlers.update_feed_health,
            handlers.FETCH_MONTH_PARTITION_EXPR,
            "health",
        ),
    ],
)
def test_streams_handle_out_of_order_input_and_resume_after_crash(
    spark, awkward_market, shuffled_inbox, name, feeds, handler, partitioning, table
):
    folders = {feed: str(shuffled_inbox / feed) for feed in feeds}
    store = Store(spark, partitioning=partitioning)
    with pytest.raises(StreamingQueryException):
        start_feed_stream(
            folders,
            store,
            make_crash_once_handler(handler, at_call=2),
            files_per_batch=1,
        ).awaitTermination()
    reopened_store = Store(spark, store.path)
    assert reopened_store.last_batch == 0
    start_feed_stream(
        folders, reopened_store, handler, files_per_batch=1
    ).awaitTermination()
    assert_matches_sql(reopened_store.read(table), awkward_market, name)


def test_ratio_and_basket_move_updates_handle_out_of_order_and_duplicate_batches(
    spark, awkward_market, shuffled_inbox
):
    store = Store(spark)
    active_targets = baskets.get_active_targets(Market(spark, awkward_market).targets())
    for part in (2, 0, 1, 2):
        bars_df, ratios_df = (
            spark.read.parquet(str(shuffled_inbox / feed / f"{part}.parquet"))
            for feed in FEED_TABLES
        )
        with store.update():
            handlers.update_ratios(store, ratios_df)
            handlers.update_basket_moves(store, bars_df, active_targets)
    assert_matches_sql(
        fetches.flag_restatements(store.read("ratios")),
        awkward_market,
        "upsert_valuation",
    )
    assert_matches_sql(store.read("moves"), awkward_market, "stream_basket_moves")


def test_replay_delivers_every_row_once_in_evenly_sized_batches(spark, awkward_market):
    batch_sizes = []
    replay(
        awkward_market,
        ["stock_daily"],
        Store(spark),
        lambda _, df: batch_sizes.append(df.count()),
        deliveries=4,
    )
    assert sum(batch_sizes) == len(make_dirty_tables()["stock_daily"])
    assert batch_sizes == pytest.approx([sum(batch_sizes) / 4] * 4, rel=0.1)


def test_late_rows_do_not_rewrite_earlier_partitions(spark, awkward_market):
    store = Store(spark)
    market = Market(spark, awkward_market)
    is_late = "ts_code = '000001' AND trade_date BETWEEN DATE '2025-04-21' AND DATE '2025-04-30'"
    for predicate in (f"NOT ({is_late})", is_late):
        with store.update():
            changes = handlers.update_factors(
                store, *(market.table(name).filter(predicate) for name in FEED_TABLES)
            )
    assert changes.partitions == ["2025-04-01", "2025-05-01"]
    assert_matches_sql(store.read("factors"), awkward_market, "factor_table")


def test_update_io_is_proportional_to_changed_rows(spark, tmp_path, monkeypatch):
    days = get_weekdays(date(2024, 9, 2), date(2025, 5, 30))
    store = Store(spark, str(tmp_path))

    def apply_update(codes, dates, version):
        """Update factors for the given stocks and dates, and return the number of rows written."""
        rows = [
            (code, trade_date, 10.0 + version * trade_date.day)
            for code in codes
            for trade_date in dates
        ]
        fetches_df = spark.createDataFrame(
            rows, "ts_code string, trade_date date, close double"
        ).selectExpr(
            "*",
            "1L AS volume",
            "20D AS pe_ttm",
            "2D AS pb",
            f"{version}L AS row_id",
            "trade_date AS fetched_at",
        )
        existing_files = set(tmp_path.rglob("*.parquet"))
        with store.update():
            handlers.update_factors(
                store, fetches_df, fetches_df.drop("close", "volume")
            )
        return sum(
            pq.read_metadata(file).num_rows
            for file in set(tmp_path.rglob("*.parquet")) - existing_files
        )

    apply_update(map(str, range(50)), days, version=1)
    assert apply_update(["7"], days, version=2) <= 3 * len(days)

    original_read, partitions_read = store.read, set()

    def read_spy(table, partitions=None):
        partitions_read.update(partitions if table == "clean" else ())
        return original_read(table, partitions)

    monkeypatch.setattr(store, "read", read_spy)
    assert apply_update(["7", "newly listed"], days[-1:], version=3) == 6
    assert partitions_read == {"2025-04-01", "2025-05-01"}


def test_restarted_upsert_skips_committed_batches(
    spark, awkward_market, tmp_path, monkeypatch
):
    applied_updates = []
    original_update_bars = handlers.update_bars
    crashing_handler = make_crash_once_handler(
        lambda *args: applied_updates.append(original_update_bars(*args)), at_call=3
    )
    monkeypatch.setattr(handlers, "update_bars", crashing_handler)
    with pytest.raises(SimulatedCrash):
        history.upsert_daily_bars(spark, awkward_market, store_dir=str(tmp_path))
    stored_df = history.upsert_daily_bars(
        spark, awkward_market, store_dir=str(tmp_path)
    )
    assert len(applied_updates) == 4
    assert_matches_sql(stored_df, awkward_market, "upsert_daily_bars")


def test_subsequent_merge_prefers_later_file_on_timestamp_tie(spark, tmp_path):
    # Synthetic provider files.
    files = [
        dict(
            file_id=n,
            feed="bars",
            file_name="1.csv",
            fetched_at=datetime(2025, 6, 3),
            body=body,
        )
        for n, body in enumerate(
            f"日期,股票代码,开盘\n20250602,1,{price}" for price in (100, 10)
        )
    ]
    actual = []
    for run_index, landed_files in enumerate((files[:1], files)):
        market = write_market(tmp_path / str(run_index), provider_files=landed_files)
        actual += collect_sorted_tuples(
            history.merge_landed_bars(spark, market, store_dir=str(tmp_path / "store")),
            "action",
            "open",
        )
    assert actual == [("inserted", 100), ("updated", 10)]


def test_nightly_run_is_idempotent_and_writes_holdings(spark, awkward_market, tmp_path):
    for _ in range(2):
        picks_df = history.roll_strategy_forward(
            spark, awkward_market, store_dir=str(tmp_path), output_dir=str(tmp_path)
        )
    assert_matches_sql(picks_df, awkward_market, "roll_strategy_forward")
    holdings_df = OutputFolder(spark, str(tmp_path)).read("portfolio_holding")
    assert_same_rows(
        holdings_df, picks_df.filter("action != 'removed'").select(holdings_df.columns)
    )


def test_committed_but_unacknowledged_batch_is_not_double_counted(
    spark, awkward_market, monkeypatch
):
    store = Store(spark, partitioning=handlers.FETCH_MONTH_PARTITION_EXPR)
    monkeypatch.setattr(
        store, "_publish", make_crash_once_handler(store._publish, at_call=2)
    )
    with pytest.raises(StreamingQueryException):
        replay(awkward_market, ["stock_daily"], store, handlers.update_feed_health)
    for _ in range(2):
        store = Store(spark, store.path)
        replay(awkward_market, ["stock_daily"], store, handlers.update_feed_health)
        assert_matches_sql(store.read("health"), awkward_market, "stream_feed_health")


def test_incremental_refresh_updates_both_tables_and_is_idempotent(
    spark, awkward_market, tmp_path
):
    actions_df = history.incremental_factor_refresh(
        spark, awkward_market, store_dir=str(tmp_path)
    )
    assert set(values(actions_df, "action")) == {"inserted", "updated", "deleted"}
    assert history.incremental_factor_refresh(
        spark, awkward_market, store_dir=str(tmp_path)
    ).isEmpty()
    store = Store(spark, str(tmp_path))
    assert_matches_sql(store.read("clean"), awkward_market, "clean_panel")
    assert_matches_sql(store.read("factors"), awkward_market, "factor_table")


def test_merge_landed_bars_is_idempotent(spark, awkward_market, tmp_path):
    first_df = history.merge_landed_bars(spark, awkward_market, store_dir=str(tmp_path))
    second_df = history.merge_landed_bars(
        spark, awkward_market, store_dir=str(tmp_path)
    )
    assert set(values(first_df, "action")) == {"inserted", "updated", "kept"}
    assert set(values(second_df, "action")) == {"kept"}
    assert_same_rows(second_df.drop("action"), first_df.drop("action"))


def test_only_completed_stages_with_unchanged_parameters_and_input_are_reused(
    spark, monkeypatch
):
    output = OutputFolder(spark)
    failing_stages = set()

    def fake_stage(name, _output, size):
        if name in failing_stages:
            raise SimulatedCrash("disk full")

    def run(**sizes):
        return stages.run_stages(
            output, {name: {"size": sizes.get(name)} for name in "abc"}, resume=True
        )

    monkeypatch.setattr(
        stages, "STAGES", {name: partial(fake_stage, name) for name in "abc"}
    )
    assert run() == ["a", "b", "c"]
    assert run() == []
    assert run(b=2) == ["b", "c"]
    failing_stages.add("b")
    with pytest.raises(StageError, match="stage 'b' failed: disk full"):
        run(b=3)
    failing_stages.clear()
    assert run(b=2) == ["b", "c"]


def test_partial_output_is_not_treated_as_complete(spark, small_market, tmp_path):
    research.research_run(
        spark, small_market, stop_after="factor_table", output_dir=str(tmp_path)
    )
    output = OutputFolder(spark, str(tmp_path), "parquet")
    factor_files = output.read("factor_data").inputFiles()
    output.write(
        "portfolio_holding",
        spark.sql(
            "SELECT 'A' AS ts_code, DATE '2025-01-01' AS trade_date, 1D AS weight"
        ),
    )
    assert_matches_sql(
        research.research_run(spark, small_market, output_dir=str(tmp_path)),
        small_market,
        "resume_research_run",
    )
    assert_matches_sql(output.read("value_curve"), small_market, "evaluate_portfolio")
    assert output.read("factor_data").inputFiles() == factor_files


def test_clean_rows_are_written_in_date_and_code_order(spark, small_market, tmp_path):
    clean_df = research.clean_panel(spark, small_market, output_dir=str(tmp_path))
    part_files = sorted((tmp_path / "clean_data.csv").glob("part-*"))
    written_keys = [
        line.split(",")[:2]
        for file in part_files
        for line in file.read_text().splitlines()[1:]
    ]
    assert written_keys == [
        [code, str(trade_date)]
        for trade_date, code in collect_sorted_tuples(clean_df, "trade_date", "ts_code")
    ]
