"""Test bucketed fetch tables, atomic table replacement and input change detection for stages."""

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from factorloom.operators import cleaning
from factorloom.plans import stages
from factorloom.plans.fetch_buckets import BUCKET_FOLDER_SETTING, FetchBuckets
from factorloom.plans.market import Market
from factorloom.sources import staging
from factorloom.sources.buckets import BucketedFolder
from factorloom.sources.filesystem import Location
from factorloom.sources.scratch import materialize_chain
from factorloom.sources.tables import OutputFolder
from tests.comparison import assert_same_rows
from tests.frames import values


def deliver_fetches(market, folder, offset, file_stem=None):
    """Write every third fetch of a market, starting at the offset, to a file in each of the bar and valuation logs."""
    for table_name in ("stock_daily", "valuation"):
        log_dir = folder / f"{table_name}.parquet"
        table = pq.read_table(f"{market}/{table_name}.parquet")
        log_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(list(range(offset, len(table), 3))),
            log_dir / f"{file_stem or offset}.parquet",
        )


def assert_paired_matches_logs(buckets):
    market = Market(buckets.spark, buckets.data_dir)
    assert buckets.is_current()
    expected_df = cleaning.pair_fetches(
        market.bar_fetches("close"), market.ratio_fetches()
    )
    assert_same_rows(buckets.paired(["close"]), expected_df)


def holdings(spark, weight_expr):
    return spark.range(4).selectExpr(
        "string(id) AS ts_code",
        "DATE '2025-06-01' AS trade_date",
        f"{weight_expr} AS weight",
    )


def test_buckets_refresh_incrementally_and_join_without_shuffle(
    spark, awkward_market, tmp_path
):
    session = spark.newSession()
    logs_dir = tmp_path / "logs"
    buckets = FetchBuckets(session, str(tmp_path / "it's bucketed"), str(logs_dir))
    session.conf.set(BUCKET_FOLDER_SETTING, buckets.path)

    def get_plan():
        return (
            Market(session, str(logs_dir))
            .panel("close")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    deliver_fetches(awkward_market, logs_dir, 0)
    deliver_fetches(awkward_market, logs_dir, 1)
    assert (buckets.refresh(3), buckets.refresh()) == (4, 0)
    deliver_fetches(awkward_market, logs_dir, 2)
    assert "Exchange" in get_plan()
    assert buckets.refresh() == 2
    assert (
        "Exchange" not in get_plan()
        and get_plan().count("Bucketed: true") == 2
        and not re.search("amount|turnover", get_plan())
    )
    assert_paired_matches_logs(buckets)
    assert not session.catalog.listTables(pattern="factorloom*")


def test_buckets_recover_from_interrupted_refresh_and_drop_deleted_fetches(
    spark, awkward_market, tmp_path, monkeypatch
):
    buckets = FetchBuckets(spark, str(tmp_path / "buckets"), str(tmp_path))
    original_append = BucketedFolder.append

    def append_then_fail(folder, df):
        original_append(folder, df)
        raise OSError("stopped")

    deliver_fetches(awkward_market, tmp_path, 0, "only")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(BucketedFolder, "append", append_then_fail)
        buckets.refresh(2)
    assert not buckets.is_current() and buckets.refresh() == 2
    assert_paired_matches_logs(buckets)
    deliver_fetches(awkward_market, tmp_path, 1, "only")
    assert not buckets.is_current() and buckets.refresh() == 2
    assert_paired_matches_logs(buckets)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_previous_table_is_readable_after_failed_write(spark, tmp_path, file_format):
    output = OutputFolder(spark, str(tmp_path), file_format)
    output.write("portfolio_holding", holdings(spark, "0.25D"))
    with pytest.raises(Exception, match="disk full"):
        output.write(
            "portfolio_holding",
            holdings(spark, "IF(id < 3, 0.5D, raise_error('disk full'))"),
        )
    previous_df = OutputFolder(spark, str(tmp_path), file_format).read(
        "portfolio_holding"
    )
    assert values(previous_df, "weight") == [0.25] * 4
    assert (
        values(
            output.publish(
                "portfolio_holding",
                previous_df.withColumn("weight", previous_df.weight * 4),
            ),
            "weight",
        )
        == [1] * 4
    )
    assert (
        len(staging.list_replaced_versions(output.location_of("portfolio_holding")))
        == 1
    )


@pytest.mark.parametrize(("renames", "weight"), [(0, 1), (1, 1), (2, 2)])
def test_failure_at_any_swap_step_leaves_complete_table(
    spark, tmp_path, monkeypatch, renames, weight
):
    allowed_renames = iter(range(renames))
    original_move_to = Location.move_to

    def move_or_fail(source, target):
        if next(allowed_renames, None) is None:
            raise OSError("stopped")
        original_move_to(source, target)

    output = OutputFolder(spark, str(tmp_path))
    output.write("portfolio_holding", holdings(spark, "1D"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_to", move_or_fail)
        output.write("portfolio_holding", holdings(spark, "2D"))
    assert (
        values(OutputFolder(spark, str(tmp_path)).read("portfolio_holding"), "weight")
        == [weight] * 4
    )
    assert (
        values(output.publish("portfolio_holding", holdings(spark, "3D")), "weight")
        == [3] * 4
    )
    assert (tmp_path / "portfolio_holding.csv").is_dir()


def test_changed_input_reruns_only_first_consumer_and_downstream_stages(
    spark, awkward_market, tmp_path, monkeypatch
):
    market = Path(shutil.copytree(awkward_market, tmp_path / "market"))
    output = OutputFolder(spark, str(tmp_path))
    plan = {stage_name: {} for stage_name in list(stages.STAGES)[1:]}
    plan["clean_panel"] = plan["evaluate_portfolio"] = {"data_dir": str(market)}
    for stage_name in plan:
        table_path = Path(output.path_of(*stages.STAGE_OUTPUTS[stage_name]))
        monkeypatch.setitem(
            stages.STAGES,
            stage_name,
            lambda *_, table_path=table_path, **__: table_path.write_text("rows"),
        )

    def rerun():
        return stages.run_stages(output, plan, resume=True)

    assert (rerun(), rerun()) == (list(plan), [])
    (market / "stock_profile.parquet").write_text("unrelated")
    assert rerun() == []
    (market / "index_daily.parquet").write_text("corrected")
    assert rerun() == ["evaluate_portfolio"]
    (tmp_path / "factor_data.csv").write_text("corrected by hand")
    assert rerun() == ["rebalance_dates", "build_portfolio", "evaluate_portfolio"]
    (tmp_path / "portfolio_holding.csv").unlink()
    assert rerun() == ["build_portfolio", "evaluate_portfolio"]
    (market / "valuation.parquet").write_text("new fetches")
    assert (rerun(), rerun()) == (list(plan), [])


def test_materialize_chain_retains_only_input_of_next_step(spark):
    files = []

    def increment_ids(df):
        files.extend(Path(file.removeprefix("file://")) for file in df.inputFiles()[:1])
        assert [file.exists() for file in files] == [
            file == files[-1] for file in files
        ]
        return df.selectExpr("id + 1 AS id")

    assert values(materialize_chain(spark.range(2), [increment_ids] * 4), "id") == [
        4,
        5,
    ]
    assert len(files) == 3 and not any(file.exists() for file in files)
