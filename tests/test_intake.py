"""Test single-pass ingestion, zone map pruning and landing folder reads. All file contents are synthetic."""

import os
from datetime import date, datetime

import pandas as pd
import pytest

from factorloom.plans import sql
from factorloom.plans.ingestion import jobs
from factorloom.plans.intake import IngestionScan, Request
from factorloom.schemas import MARKET_TABLES
from factorloom.sources import provider_files
from factorloom.sources.landing import LandedTable, LandingFolder
from factorloom.sources.zone_maps import ZoneMap
from tests.comparison import assert_same_rows, run_sql
from tests.frames import collect_sorted_tuples, values
from tests.markets import write_market

JUNE = (date(2025, 6, 1), date(2025, 6, 30))
MAY = (date(2025, 5, 1), date(2025, 5, 31))
BAR_FILES = {
    "000001": "1,20250602",
    "000002": "2,20250502\n2,20250531",
    "000003": "3,20250602",
    "000004": "1,20250603",
    "000005": "0,20250604\n2,20250604\n9,20250604",
    "000006": "7,20250604\n8,20250604",
    "000007": "",
}


def make_landing_folder(spark, folder, landing_cls, contents):
    contents = {
        name: f"股票代码,日期\n{lines}" if lines else "<html>busy</html>"
        for name, lines in contents.items()
    }
    if landing_cls is LandedTable:
        files = [
            dict(
                file_id=n,
                feed="bars",
                file_name=f"{name}.csv",
                fetched_at=datetime(2025, 7, 9 - n),
                body=body,
            )
            for n, (name, body) in enumerate(contents.items())
        ]
        return LandedTable(spark, write_market(folder, provider_files=files))
    (folder / "bars").mkdir(parents=True, exist_ok=True)
    for name, body in contents.items():
        (folder / "bars" / f"{name}.csv").write_text(body, encoding="utf-8")
    return LandingFolder(spark, str(folder))


@pytest.mark.parametrize("kind", [LandedTable, LandingFolder])
def test_zone_map_prunes_files_on_subsequent_runs(spark, tmp_path, kind):
    landing = make_landing_folder(spark, tmp_path / "in", kind, BAR_FILES)
    zone_map = ZoneMap(spark, str(tmp_path / "zones"))

    def run_scan(codes, date_range):
        members_df = spark.sql(
            f"SELECT explode(array({', '.join(repr(code.zfill(6)) for code in codes)})) AS code"
        )
        scan = IngestionScan(
            landing, Request(["bars"], members_df, *date_range), zone_map
        )
        return scan, "".join(
            code[-1] for code in values(scan.lines.where("line_no = 1"), "ts_code")
        )

    first_scan, parsed_codes = run_scan("12", JUNE)
    first_scan.remember()
    assert parsed_codes == "1234567"
    second_scan, parsed_codes = run_scan("12", JUNE)
    assert parsed_codes == "145" and second_scan.rows("bars").count() == 3
    assert_same_rows(second_scan.rows("bars"), first_scan.rows("bars"))
    assert_same_rows(second_scan.report(), first_scan.report())

    empty_scan, parsed_codes = run_scan("37", MAY)
    assert not parsed_codes and values(
        empty_scan.report().where("feed = 'bars'"), "status", "ts_code"
    ) == ["empty", "failed"]
    make_landing_folder(
        spark, tmp_path / "in", kind, BAR_FILES | {"000002": "2,20250630"}
    )
    assert run_scan("2", JUNE)[0].rows("bars").count() == 2


def test_complete_zone_map_does_not_change_results(spark, awkward_market, tmp_path):
    for _ in range(2):
        zones_df = jobs.landed_file_zones(spark, awkward_market, zone_dir=str(tmp_path))
    assert len(pd.read_parquet(tmp_path)) == zones_df.count()
    for job in (jobs.ingest_all, jobs.ingest_report):
        actual_df = job(spark, awkward_market, zone_dir=str(tmp_path))
        assert_same_rows(
            actual_df, run_sql(awkward_market, sql.build_statement(job.__name__))
        )


def test_byte_range_reads_match_whole_file_reads(spark, awkward_market, tmp_path):
    files_pdf = pd.read_parquet(f"{awkward_market}/provider_files.parquet")
    large_csv = "\r\n".join(
        ["pb,trade_date", *(f"{n},20250602" if n % 100 else "" for n in range(2, 9000))]
    )
    files = [
        (feed, name, body)
        for feed, name, body in zip(files_pdf.feed, files_pdf.file_name, files_pdf.body)
        if body
    ]
    files = [
        file
        for file in files
        if file[1].endswith(".csv") and not file[1].startswith(".")
    ]
    files += [
        ("valuation", "a+b %.csv", large_csv),
        ("valuation", "blank.csv", "\n" * 70_000),
    ]
    for i, (feed, name, body) in enumerate(files):
        path = tmp_path / str(i) / feed / name
        path.parent.mkdir(parents=True)
        path.write_bytes(body.encode())
        os.utime(path, (i, i))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "40k")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.session.timeZone", "UTC")

    chunks_df = LandingFolder(session, str(tmp_path)).read()
    chunk_sizes = values(
        chunks_df.where("file_name = 'a+b %.csv'").selectExpr("size(lines) AS size"),
        "size",
    )
    assert (
        len(chunk_sizes) >= 5
        and sum(chunk_sizes) == 8999
        and max(chunk_sizes) <= provider_files.LINES_PER_CHUNK
    )
    rows = [
        (n, *feed_and_name, datetime(1970, 1, 1, 0, *divmod(n, 60)), body)
        for n, (*feed_and_name, body) in enumerate(files)
    ]
    whole_files_df = session.createDataFrame(rows, MARKET_TABLES["provider_files"])
    for read in (
        lambda df: provider_files.parse_feeds(df, ["bars", "valuation"]),
        provider_files.unreadable,
    ):
        expected_df = read(whole_files_df).drop("file_id")
        assert collect_sorted_tuples(
            read(chunks_df), *expected_df.columns
        ) == collect_sorted_tuples(expected_df, *expected_df.columns)
