"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from factorloom.models import scenarios
from factorloom.operators import (
    baskets,
    cleaning,
    commission,
    diagnostics,
    factors,
    fetches,
)
from factorloom.operators.evaluation import Evaluation
from factorloom.partitioning import GROUP_LIMIT_SETTING, bounded_tasks, lookup_table
from factorloom.plans import catalog, sql
from factorloom.sources.key_sets import KeySet
from factorloom.sources.scratch import materialize
from factorloom.sources.store import ScanScope, Store
from factorloom.streaming import handlers
from factorloom.streaming.replay import replay
from tests.comparison import assert_same_rows, run_sql
from tests.frames import values
from tests.markets import make_dirty_tables, get_weekdays, write_market
from tests.shuffles import count_shuffled_rows

JOBS = catalog.jobs()


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session with automatic broadcast joins disabled and a 2 KB skewed partition threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "1000")
    return session


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written during the test."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def capture_write(writer, rows):
        written_dfs.append(rows)
        original_init(writer, rows)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write)
    return written_dfs


@pytest.mark.parametrize(
    "name",
    [
        "files_to_holdings",
        "parameter_sweep",
        "holdings_asof",
        "carry_forward_prices",
        "portfolio_overlap",
    ],
)
def test_jobs_avoid_cross_joins_python_udfs_and_full_date_windows(
    cluster_like, small_market, written, name
):
    result_df = JOBS[name](cluster_like, small_market)
    for plan in map(plan_of, [*written, result_df]):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan
        )
        assert not re.search(
            r"windowspecdefinition\((\w+#\w+ (ASC|DESC)|specifiedwindowframe)", plan
        )
        if "windowspecdefinition(trade_date" in plan:
            assert re.search("WindowGroupLimit .* Partial", plan)


def test_fetches_are_pruned_and_partially_aggregated_before_single_shuffle(
    cluster_like, small_market, written
):
    JOBS["factor_table"](cluster_like, small_market)
    pairing_plan, factor_plan = map(plan_of, written)
    assert pairing_plan.count("Exchange") == 1 and "partial_max(bar" in pairing_plan
    assert not re.search("ReadSchema: .*(high|amount|turnover)", pairing_plan)
    assert (
        factor_plan.count("Exchange hashpartitioning(ts_code")
        == factor_plan.count("Sort [")
        == 1
    )


def test_filters_are_pushed_down_to_scans(cluster_like, small_market):
    assert "EqualTo(feed,bars)" in plan_of(
        JOBS["scan_bar_files"](cluster_like, small_market)
    )
    assert "EqualTo(index_symbol,sh000300)" in plan_of(
        JOBS["rolling_beta"](cluster_like, small_market)
    )


@pytest.mark.parametrize(
    ("length", "join"), [(10, "BroadcastHashJoin"), (100_000, "SortMergeJoin")]
)
def test_lookup_table_broadcast_depends_on_in_memory_size_not_disk_size(
    spark, length, join
):
    lookup_df = lookup_table(
        spark.range(100).selectExpr("id", f"array_repeat(1D, {length}) AS marks"),
        "8 * size(marks)",
    )
    assert join in plan_of(spark.range(10**9).join(lookup_df, "id"))


def test_large_basket_triggers_skew_handling_in_every_basket_key_join(
    cluster_like, written
):
    stocks_df = cluster_like.range(0, 8000, 1, 8).selectExpr(
        "string(id) AS ts_code", "1 + rand(1) AS open"
    )
    dates_expr = "explode(sequence(DATE '2025-06-01', DATE '2025-06-02')) AS trade_date"
    clean_df = stocks_df.selectExpr("*", "open AS close", dates_expr)
    holdings_df = stocks_df.selectExpr(
        "ts_code", "DATE '2025-06-01' AS trade_date", "open / 12000 AS weight"
    )
    evaluation = Evaluation.of_holdings(
        holdings_df, clean_df, cluster_like.sql(f"SELECT 1D AS close, {dates_expr}")
    )
    trades_df = evaluation.trades()
    shared_legs_df = written[-1]
    commission.compute_net_values(evaluation)
    for df, min_skew_joins in (
        (evaluation.statements(), 2),
        (shared_legs_df, 1),
        (trades_df, 1),
        (written[-1], 1),
    ):
        df.collect()
        assert plan_of(df).count("SortMergeJoin(skew=true)") >= min_skew_joins


def test_hot_key_triggers_skew_handling_in_stock_code_joins(cluster_like, monkeypatch):
    monkeypatch.setattr("factorloom.partitioning._BROADCAST_LIMIT_BYTES", 0)
    skewed_df = cluster_like.range(0, 8000, 1, 8).selectExpr(
        *(f"id AS {name}" for name in ("portfolio_id", "row_id", "volume")),
        *(f"1 + rand(1) AS {name}" for name in ("weight", "close", "pe_ttm", "pb")),
        "IF(id % 100 = 0, string(id), 'hot') AS ts_code",
        "DATE '2025-06-01' AS trade_date",
    )
    dates_expr = "explode(sequence(DATE '2025-06-01', DATE '2025-06-02')) AS trade_date"
    prices_df = (
        skewed_df.select("ts_code")
        .distinct()
        .selectExpr("*", "1D AS open", "1D AS close", "1D AS pct_change", dates_expr)
    )
    skewed_df = materialize(skewed_df)
    prices_df = materialize(prices_df)
    for joined_df in (
        Evaluation.prepare(
            skewed_df, prices_df, cluster_like.sql(f"SELECT 1D AS close, {dates_expr}")
        ).legs(),
        fetches.join_fetches(skewed_df, skewed_df.where("row_id < 3")),
        baskets.basket_moves(
            skewed_df.selectExpr("*", "date(NULL) AS next_date"), prices_df
        ),
    ):
        joined_df.collect()
        assert "SortMergeJoin(skew=true) [ts_code" in plan_of(joined_df)


def test_medians_are_computed_once_for_all_clean_panel_consumers(
    cluster_like, small_market, written
):
    result_df = JOBS["evaluate_portfolio"](cluster_like, small_market)
    assert (
        sum("collect_list(pe_ttm" in plan_of(df) for df in [*written, result_df]) == 1
    )


@pytest.mark.parametrize("name", ["ingest_all", "ingest_report"])
def test_ingestion_scans_file_bodies_once(
    cluster_like, small_market, written, tmp_path, name
):
    result_df = JOBS[name](cluster_like, small_market, output_dir=str(tmp_path))
    assert (
        sum(
            len(re.findall("ReadSchema: .*body", plan_of(df)))
            for df in [*written, result_df]
        )
        == 1
    )


def test_rank_ic_sorts_once_and_scales_partition_count(cluster_like, monkeypatch):
    monkeypatch.setattr("factorloom.partitioning._TASK_ROWS", 10)
    df = cluster_like.range(400).selectExpr(
        "string(id) AS ts_code",
        "DATE '2025-06-01' + int(id % 2) AS trade_date",
        "double(id DIV 8) AS value",
        "IF(id % 5 = 0, NULL, -double(id DIV 8)) AS forward_1",
    )
    rank_ic_df = diagnostics.rank_ic(df, ["value"], [1])
    assert plan_of(rank_ic_df).count("Sort [") == 1
    assert (
        int(
            re.search(
                r"hashpartitioning\(trade_date#\d+, (\d+)\)", plan_of(rank_ic_df)
            )[1]
        )
        >= 40
    )
    assert [(row.stocks, row.rank_ic) for row in rank_ic_df.collect()] == [
        (160, -1),
        (160, -1),
    ]


def test_factor_ic_summary_uses_one_sort_and_no_window(cluster_like, small_market):
    plan = plan_of(JOBS["factor_ic_summary"](cluster_like, small_market))
    assert plan.count("Sort [") == 1 and "Window" not in plan


def test_fetch_pairing_and_lag_windows_scale_partition_count(
    cluster_like, awkward_market, monkeypatch
):
    fetch_count = sum(
        len(make_dirty_tables()[name]) for name in ("stock_daily", "valuation")
    )
    monkeypatch.setattr("factorloom.partitioning._TASK_ROWS", fetch_count // 20)
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, rows):
        plans.append(plan_of(rows))
        original_init(writer, rows)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    JOBS["factor_ic_summary"](cluster_like, awkward_market)
    partition_counts = re.findall(
        r"hashpartitioning\(ts_code#[^)]*, (\d+)\)", "".join(plans)
    )
    assert len(partition_counts) == 2 and min(map(int, partition_counts)) >= 20


def test_bounded_tasks_keeps_stricter_settings_and_restores_config(spark):
    session = spark.newSession()
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(max_bytes_key, "1GB")
    session.conf.set(advisory_key, "2k")
    original_conf = session.conf.getAll
    with bounded_tasks(session, 10**9):
        assert (session.conf.get(max_bytes_key), session.conf.get(advisory_key)) == (
            str(16 * 2**20),
            "2k",
        )
    assert session.conf.getAll == original_conf


def make_synthetic_fetches(
    spark, num_stocks: int, version: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return bars and valuation ratios for `num_stocks` stocks on each of the 30 days of June 2025."""
    base_df = spark.range(0, 30 * num_stocks, 1, 2).selectExpr(
        f"id + {version} * 1000000 AS row_id",
        "string(id DIV 30) AS ts_code",
        "DATE '2025-06-01' + int(id % 30) AS trade_date",
        "CAST(trade_date AS TIMESTAMP_NTZ) AS fetched_at",
    )
    bars_df = base_df.selectExpr(
        "*", f"10D + {version} * (row_id % 1000000 % 7) AS close", "1L AS volume"
    )
    return bars_df, base_df.selectExpr("*", "20D AS pe_ttm", "2D AS pb")


@pytest.mark.parametrize("words", [1, 1000])
def test_key_set_is_exact_regardless_of_filter_saturation(
    either_spark, monkeypatch, words
):
    monkeypatch.setattr("factorloom.sources.key_sets._MAX_WORDS", words)
    df = either_spark.range(5000).selectExpr("nullif(id, 0) AS key")
    keys = KeySet(
        either_spark.range(200).selectExpr("int(nullif(id % 100, 0)) AS key"), 200
    )
    assert values(keys.keep(df), "key") == [None, *range(1, 100)]
    assert values(keys.remove(df), "key") == list(range(100, 5000))


def test_refresh_does_not_shuffle_unchanged_rows(cluster_like, written):
    store = Store(cluster_like)
    for num_stocks, version in ((200, 1), (1, 2)):
        written.clear()
        with store.update():
            changes = handlers.update_factors(
                store, *make_synthetic_fetches(cluster_like, num_stocks, version)
            )
    assert changes.rows.count() == 20
    assert count_shuffled_rows(*written, store.read("factors")) < 200 * 30 / 4


def test_large_update_temporarily_increases_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr("factorloom.partitioning._TASK_ROWS", 1)
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    store = Store(session)
    with store.update():
        handlers.update_bars(store, make_synthetic_fetches(session, 10)[0])
        assert session.conf.get(conf_key) == "300"
    assert session.conf.get(conf_key, None) is None


def test_value_at_risk_shuffles_baskets_not_daily_rows(cluster_like, written):
    series_df = cluster_like.range(5).selectExpr(
        "string(id) AS ts_code",
        "sequence(1, 90) AS days",
        "array_repeat(-0.01D, 90) AS returns",
    )
    targets_df = cluster_like.range(200).selectExpr(
        "id DIV 5 AS portfolio_id",
        "date_from_unix_date(90) AS trade_date",
        "string(id % 5) AS ts_code",
        "0.2D weight",
    )
    risk_df = scenarios.value_at_risk(targets_df, series_df)
    assert count_shuffled_rows(*written, risk_df) < 4 * 200
    assert [row[2:] for row in risk_df.collect()] == [
        pytest.approx((90, 1, 0.01, 0.01))
    ] * 40


def test_rows_for_changed_dates_are_selected_without_being_shuffled(cluster_like):
    store = Store(cluster_like)
    with store.update():
        changes = handlers.update_bars(
            store, make_synthetic_fetches(cluster_like, 200)[0]
        )
    assert (
        count_shuffled_rows(store.select("bars", changes.by("trade_date")))
        < 200 * 30 / 4
    )


def test_large_revision_compares_only_rows_in_existing_partitions(spark, written):
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, "100")
    store = Store(session)
    months = ["2025-05-01", "2025-06-01"]
    df = session.range(1000).selectExpr(
        "id", "DATE '2025-06-01' - int(id < 10) AS trade_date", "0 AS x"
    )
    for snapshot_df in (
        df.where("id < 10"),
        df.where("id > 0").withColumn("x", (df.id == 1).cast("int")),
    ):
        written.clear()
        with store.update():
            changes = store.revise(
                "t", snapshot_df, ["id"], ScanScope(months, [], 1000)
            )
    assert count_shuffled_rows(*written) < 100
    assert values(changes.rows, "id") == [0, 1, *range(10, 1000)]
    assert sorted(store.read("t").collect()) == sorted(snapshot_df.collect())


def test_late_correction_does_not_shuffle_history_of_other_stocks(spark, monkeypatch):
    # Synthetic fetches for 20 stocks over 120 days. Stock 1 has a seven-week gap before its last days.
    df = spark.range(0, 2400, 1, 2).selectExpr(
        "id AS row_id",
        "string(id DIV 120) AS ts_code",
        "DATE '2025-01-01' + int(id % 120) AS trade_date",
        "CAST(trade_date AS TIMESTAMP_NTZ) AS fetched_at",
    )
    df = df.where("row_id NOT BETWEEN 181 AND 229")
    is_late = "row_id = 3 OR row_id % 120 = 119"
    store = Store(spark)
    input_counts = []
    original_factor_table = factors.factor_table

    def factor_table_spy(clean, *args, **kwargs):
        input_counts.append(clean.count())
        return original_factor_table(clean, *args, **kwargs)

    monkeypatch.setattr(factors, "factor_table", factor_table_spy)
    for batch_df in (df.where(f"NOT ({is_late})"), df.where(is_late)):
        bars_df = batch_df.selectExpr("*", "10D + row_id % 7 AS close", "1L AS volume")
        with store.update():
            handlers.update_factors(
                store, bars_df, batch_df.selectExpr("*", "20D AS pe_ttm", "2D AS pb")
            )
    assert input_counts[1] == 120 + 71 + 18 * 31
    assert sorted(store.read("factors").collect()) == sorted(
        original_factor_table(store.read("clean")).collect()
    )


def test_matches_in_new_partition_skip_lookup_and_comparison(cluster_like, written):
    store = Store(cluster_like)
    june_batch = make_synthetic_fetches(cluster_like, 100)
    may_batch = [
        df.withColumn("trade_date", df.trade_date - 30)
        for df in make_synthetic_fetches(cluster_like, 1, 2)
    ]
    for batch in (may_batch, june_batch):
        written.clear()
        with store.update():
            handlers.update_matches(store, *batch)
    # Each fetch is shuffled three times (deduplicate, count by key, join); a result this small is also repartitioned.
    assert count_shuffled_rows(*written) <= (3 * 2 + 1) * 3000
    assert (
        store.read("matches", ["2025-06-01"])
        .where("bar_row_id = valuation_row_id")
        .count()
        == 3000
    )


def test_inbox_files_and_stored_tables_use_zstd_compression(
    spark, small_market, tmp_path
):
    replay(
        small_market,
        ["stock_daily"],
        Store(spark, str(tmp_path)),
        handlers.update_bars,
        deliveries=1,
    )
    for folder in ("inbox", "bars"):
        files = (tmp_path / folder).rglob("*.parquet")
        assert {
            pq.read_metadata(file).row_group(0).column(0).compression for file in files
        } == {"ZSTD"}


def test_nightly_run_shuffles_each_history_table_once_on_write(
    cluster_like, small_market, written
):
    JOBS["roll_strategy_forward"](cluster_like, small_market)
    assert [
        plan_of(df).count("Exchange") for df in written if "part" in df.columns
    ] == [1, 1]


def test_nightly_run_rejoins_only_restated_dates_and_stores_single_reports_once(
    spark, tmp_path, monkeypatch
):
    # Synthetic fetches, plus provider files that null out one stock's close and restate another's ratios.
    keys = [
        (code, day)
        for code in range(1, 5)
        for day in get_weekdays(date(2025, 5, 1), date(2025, 5, 30))
    ]
    fetch_rows = [
        dict(
            row_id=n, ts_code=str(code), trade_date=day, fetched_at=datetime(2025, 6, 1)
        )
        for n, (code, day) in enumerate(keys)
    ]
    body_by_feed = {
        "bars": "日期,股票代码,开盘\n20250529,1,10",
        "valuation": "trade_date,pe_ttm,pb\n20250530,3,2",
    }
    market = write_market(
        tmp_path / "market",
        stock_daily=[
            dict(row, close=10.0 + row["row_id"] ** 2 % 17, volume=1)
            for row in fetch_rows
        ],
        valuation=[
            dict(row, pe_ttm=20.0 + row["row_id"] % 13, pb=2.0) for row in fetch_rows
        ],
        provider_files=[
            dict(
                file_id=n,
                feed=feed,
                file_name=f"{n}.csv",
                fetched_at=datetime(2025, 6, 3),
                body=body,
            )
            for n, (feed, body) in enumerate(body_by_feed.items(), 1)
        ],
    )
    input_counts = []
    original_pair_fetches = cleaning.pair_fetches

    def pair_fetches_spy(*fetch_dfs):
        input_counts.extend(df.count() for df in fetch_dfs)
        return original_pair_fetches(*fetch_dfs)

    monkeypatch.setattr(cleaning, "pair_fetches", pair_fetches_spy)
    picks_df = JOBS["roll_strategy_forward"](
        spark, market, store_dir=str(tmp_path / "store")
    )
    assert_same_rows(
        picks_df, run_sql(market, sql.build_statement("roll_strategy_forward"))
    )
    assert input_counts == [3, 3]
    assert (
        Store(spark, str(tmp_path / "store"))
        .read("ratios")
        .where("first_report IS NOT NULL")
        .count()
        == 1
    )


def test_merge_labels_bars_without_shuffling_history(
    cluster_like, small_market, monkeypatch
):
    monkeypatch.setattr("factorloom.sources.key_sets._BROADCAST_KEYS", 0)
    merged_df = JOBS["merge_landed_bars"](cluster_like, small_market)
    assert count_shuffled_rows(merged_df) < merged_df.count()
