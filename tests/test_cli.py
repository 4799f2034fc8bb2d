"""Tests for the command-line interface."""

import pytest

from factorloom.cli import main
from factorloom.plans import catalog, sql
from factorloom.sources.tables import OutputFolder
from tests.comparison import assert_same_rows, run_sql
from tests.frames import day, values


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    described_jobs = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    }
    assert described_jobs == set(catalog.jobs())


def test_run_parses_parameters_by_type(spark, small_market, tmp_path):
    param_args = [
        "--set",
        "index_code=000300",
        "--set",
        "start=20250603",
        "--set",
        "end=2025-06-04",
    ]
    assert (
        main(
            [
                "run",
                "ingest_daily_bars",
                small_market,
                *param_args,
                "--save",
                str(tmp_path / "bars"),
            ]
        )
        == 0
    )
    assert set(values(spark.read.parquet(str(tmp_path / "bars")), "trade_date")) == {
        day(3),
        day(4),
    }


def test_running_stages_individually_matches_sql_holdings(
    spark, small_market, tmp_path
):
    assert (
        main(["stage", "ingest", str(tmp_path), "--set", f"data_dir={small_market}"])
        == 0
    )
    for stage in (
        "clean_panel",
        "factor_table",
        "rebalance_dates",
        "build_portfolio",
        "evaluate_portfolio",
    ):
        assert main(["stage", stage, str(tmp_path)]) == 0
    output = OutputFolder(spark, str(tmp_path))
    assert_same_rows(
        output.read("portfolio_holding"),
        run_sql(small_market, sql.build_statement("files_to_holdings")),
    )
    assert values(output.read("value_curve"), "nav_rebased", "trade_date")[0] == 100


@pytest.mark.parametrize(
    ("command", "hint"),
    [
        ("run build_portfolio anywhere --set size=5", "it takes top_n, step_days"),
        ("run build_portfolio anywhere --set top_n=five", "cannot read 'five'"),
        ("stage ingest anywhere", "--set data_dir=VALUE is required"),
    ],
)
def test_invalid_parameters_exit_with_error_message(command, hint, capsys):
    with pytest.raises(SystemExit):
        main(command.split())
    assert hint in capsys.readouterr().err


@pytest.mark.parametrize(
    ("folder", "hint"), [("", "no rebalance date"), ("/absent", "does not exist")]
)
def test_job_without_input_data_fails_with_error_message(
    spark, empty_market, folder, hint, capsys
):
    assert main(["run", "build_portfolio", empty_market + folder]) == 1
    assert hint in capsys.readouterr().err
