"""Test CSV I/O, landing files and scratch tables. All file contents, valid and corrupt, are synthetic."""

import logging
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from factorloom.plans import stages
from factorloom.plans.ingestion import jobs
from factorloom.schemas import BAR_HEADERS, MARKET_TABLES, STAGE_TABLES
from factorloom.sources import provider_files
from factorloom.sources.landing import LandingFolder
from factorloom.sources.scratch import materialize, scratch_scope, get_shared_folder
from factorloom.sources.tables import OutputFolder, read_csv
from tests.comparison import assert_same_rows
from tests.frames import day, collect_sorted_tuples, values
from tests.markets import write_market

VALUATION_TABLE = STAGE_TABLES["valuation"]
EDGE_CASE_CODES = [
    "000001",
    "",
    " ",
    '"',
    '""',
    "a\rb",
    "a\r\nb",
    "\n",
    "#x",
    "\\",
    '\\"',
    "null",
    "\0",
    "\N{BYTE ORDER MARK}a",
    "a,b",
]


def headers(folder: Path) -> set[str]:
    return {
        part.read_text(encoding="utf-8").splitlines()[0]
        for part in folder.glob("part-*")
    }


@given(
    st.lists(
        st.tuples(
            st.text(), st.none() | st.floats(allow_nan=False, allow_infinity=False)
        ),
        min_size=30,
    )
)
@example([(code, 0.1 + 0.2) for code in EDGE_CASE_CODES])
@example([])
def test_csv_round_trip_preserves_codes_and_numbers(spark, rows):
    input_df = spark.createDataFrame(
        [(code, day(1), number, None) for code, number in rows], VALUATION_TABLE.schema
    )
    actual_df = OutputFolder(spark).publish("valuation", input_df)
    assert collect_sorted_tuples(actual_df, *input_df.columns) == collect_sorted_tuples(
        input_df, *input_df.columns
    )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    csv_path = tmp_path / "benchmark.csv"
    csv_path.write_bytes(
        "\N{BYTE ORDER MARK}volume,close,note,date,low,high,open\r\n12.0,4,x,2025-06-01,,inf,1\r\n".encode()
    )
    assert [
        tuple(row)
        for row in OutputFolder(spark, str(tmp_path)).read("benchmark").collect()
    ] == [(day(1), 1.0, float("inf"), None, 4.0, 12)]


def test_csv_with_missing_schema_column_is_rejected(spark, tmp_path):
    (tmp_path / "ratios.csv").write_text("ts_code,trade_date,pb\n1,2025-06-01,2\n")
    with pytest.raises(ValueError, match="pe_ttm"):
        read_csv(spark, str(tmp_path / "ratios.csv"), VALUATION_TABLE)


def test_write_logs_row_and_date_counts(spark, caplog):
    holdings_df = spark.createDataFrame(
        [("A", day(1), 0.2), ("B", day(1), 0.2)],
        STAGE_TABLES["portfolio_holding"].schema,
    )
    with caplog.at_level(logging.INFO, "factorloom"):
        OutputFolder(spark).write("portfolio_holding", holdings_df)
    assert "2 rows, 1 dates" in caplog.text


def test_ingestion_overwrites_tables_and_uses_provider_headers(
    spark, small_market, tmp_path
):
    first_result = jobs.ingest_all(
        spark, small_market, output_dir=str(tmp_path)
    ).toArrow()
    assert_same_rows(
        jobs.ingest_all(spark, small_market, output_dir=str(tmp_path)), first_result
    )
    assert headers(tmp_path / "stock_daily.csv") == {",".join(BAR_HEADERS.values())}
    assert headers(tmp_path / "benchmark.csv") == {"date,open,high,low,close,volume"}


def test_max_members_limits_ingested_constituents(spark, medium_market):
    summary_df = jobs.ingest_all(spark, medium_market, max_members=20)
    stock_counts = dict(collect_sorted_tuples(summary_df, "table_name", "stocks"))
    assert 0 < stock_counts["stock_daily"] <= stock_counts["index_constituents"] == 20


def test_failed_stocks_are_skipped_and_reported(spark, tmp_path):
    bodies = {
        "1.csv": "股票代码,日期\n1,2025-05-31\n1,2025-06-01\n1,2025-06-30\n1,2025-07-01\n,2025-06-02",
        "3.csv": "<html>busy</html>",
        "4.csv": "股票代码,日期\n",
    }
    market = write_market(
        tmp_path,
        index_constituents=[
            {
                "index_code": "000300",
                "snapshot_date": day(0),
                "list_pos": 1,
                "code": code,
            }
            for code in "1234"
        ],
        provider_files=[
            {
                "file_id": file_id,
                "feed": "bars",
                "file_name": name,
                "fetched_at": datetime(2025, 7, 1),
                "body": body,
            }
            for file_id, (name, body) in enumerate(bodies.items())
        ],
    )
    assert values(jobs.ingest_daily_bars(spark, market), "trade_date") == [
        date(2025, 6, 1),
        date(2025, 6, 30),
    ]
    report_df = jobs.ingest_report(spark, market).filter("feed = 'bars'")
    assert values(report_df, "status", "ts_code") == [
        "loaded",
        "missing",
        "failed",
        "empty",
    ]
    assert collect_sorted_tuples(
        jobs.ingest_quarantine(spark, market), "line_no", "reason"
    ) == [(0, "bad_header"), (6, "no_code")]


def test_large_file_is_parsed_in_parallel_and_preserves_line_numbers(spark):
    body = "\n".join(
        ["trade_date,pb", *(f"2025-06-02,{line_no}" for line_no in range(2, 9001))]
    )
    files_df = spark.createDataFrame(
        [(1, "valuation", "1", datetime(2025, 7, 1), body)],
        MARKET_TABLES["provider_files"],
    )
    parsed_df = provider_files.parse_feed(files_df, "valuation").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    assert collect_sorted_tuples(parsed_df, "line_no", "pb") == [
        (line_no, line_no) for line_no in range(2, 9001)
    ]
    assert len(set(values(parsed_df, "task"))) > 1


def test_large_file_is_split_regardless_of_input_partition_count(spark, tmp_path):
    bodies = [
        "trade_date,pb\n" + "20250602,1\n" * line_count
        for line_count in [40_000, *[1] * 200]
    ]
    rows = [
        (file_id, "valuation", "1", datetime(2025, 7, 1), body)
        for file_id, body in enumerate(bodies)
    ]
    num_partitions = 2 * spark.sparkContext.defaultParallelism + 1
    spark.createDataFrame(rows, MARKET_TABLES["provider_files"]).repartition(
        num_partitions
    ).write.parquet(str(tmp_path / "t"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    files_df = session.read.parquet(str(tmp_path / "t"))
    parsed_df = provider_files.parse_feed(files_df, "valuation").selectExpr(
        "file_id", "spark_partition_id() AS task"
    )
    partition_ids = [
        partition_id for file_id, partition_id in parsed_df.collect() if file_id == 0
    ]
    assert (
        files_df.rdd.getNumPartitions() >= num_partitions
        and len(partition_ids) == 40_000
        and len(set(partition_ids)) > 3
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_extra_columns_are_preserved_when_stages_run_independently(
    spark, tmp_path, file_format
):
    bodies = {
        "bars": '日期,股票代码,收盘,成交量,ts_code,note,a.`b,,note,close\n20250602,1,9,5,1, x ,"q",lost,lost,007',
        "valuation": "trade_date,pe_ttm,pb,PB,note\n20250602,1,1,old,old\n20250602,10,2,high,",
    }
    files = [
        dict(
            file_id=file_id,
            feed=feed,
            file_name="1.csv",
            fetched_at=datetime(2025, 7, 1),
            body=body,
        )
        for file_id, (feed, body) in enumerate(bodies.items())
    ]
    constituents = [
        dict(
            index_code="000300",
            snapshot_date=day(1),
            list_pos=1,
            code="1",
            stock_name="一号",
        )
    ]
    market = write_market(
        tmp_path, provider_files=files, index_constituents=constituents
    )
    output_dir = str(tmp_path / "out")
    stages.ingest(
        OutputFolder(spark, output_dir, file_format), market, keep_extras=True
    )
    stages.clean(OutputFolder(spark, output_dir, file_format), keep_extras=True)
    output = OutputFolder(spark, output_dir, file_format)
    actual = dict(
        zip(
            output.extra_headers("clean_data"),
            output.read("clean_data", keep_extras=True).first().extras,
        )
    )
    assert actual == {
        "a.`b": '"q"',
        "close_": "007",
        "note": " x ",
        "PB_": "high",
        "note_": None,
    }
    assert output.read("index_constituents", keep_extras=True).first().extras == [
        "一号"
    ]


def test_landing_folder_is_read_as_provider_files_table(spark, tmp_path):
    (tmp_path / "monday" / "valuation").mkdir(parents=True)
    (tmp_path / "monday" / "valuation" / "42.csv").write_text(
        "pb,trade_date\n1.5,20250602\n"
    )
    (tmp_path / "monday" / "valuation" / "43.csv").write_bytes(b"\xff\xfe\x00broken")
    files_df = LandingFolder(spark, str(tmp_path)).read()
    ratios_df = provider_files.parse_feed(files_df, "valuation")
    assert collect_sorted_tuples(
        ratios_df, "ts_code", "trade_date", "pe_ttm", "pb"
    ) == [("000042", day(2), None, 1.5)]
    assert values(provider_files.unreadable(files_df), "reason") == ["bad_header"]


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scratch_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scratch_file.exists()
        )
    assert not scratch_file.exists()
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_defaults_to_warehouse_subfolder_in_local_mode(spark, tmp_path):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": str(tmp_path)}
    folder = get_shared_folder(
        SimpleNamespace(
            sparkContext=context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
        )
    )
    assert list(tmp_path.iterdir()) == [Path(folder)]
