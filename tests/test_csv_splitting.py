"""Test byte-range reads of large input CSV files against Python's csv module. All test data is synthetic."""

import csv
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from factorloom.schemas import STAGE_TABLES
from factorloom.sources.tables import OutputFolder, read_csv
from tests.frames import day

VALUATION_TABLE = STAGE_TABLES["valuation"]
HEADER = "pb,note,ts_code,trade_date,pe_ttm"
# Raw CSV fields. One contains text that looks like a record. A quote inside an unquoted field is a literal.
SINGLE_LINE_FIELDS = [
    "plain",
    '5" disk',
    '"a,b"',
    '"say ""hi"", twice"',
    "股票",
    '""""',
    "#x",
    "\\",
]
MULTILINE_FIELDS = [
    '"a\nb"',
    '"\n"',
    '"a\r\nb\rc"',
    '"x\n1,fake,000001,2025-06-01,1\ny"',
    '"""\n"""',
    '"\n"",""\n"',
    '"a,\n"',
    '"' + "long line\n" * 900 + '"',
]


@pytest.fixture(scope="module")
def small_ranges(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


@pytest.mark.parametrize(
    ("notes", "line_end"),
    [
        (SINGLE_LINE_FIELDS, "\r\n"),
        (MULTILINE_FIELDS, "\n"),
        (MULTILINE_FIELDS, "\r\n"),
    ],
)
def test_csv_is_split_across_tasks_and_deduplication_keeps_last_row(
    small_ranges, tmp_path, notes, line_end
):
    rng = random.Random(line_end)
    sampled_notes = rng.choices([*notes[:-1], *SINGLE_LINE_FIELDS], k=900)
    sampled_notes[400] = notes[-1]
    lines = [
        f"{i},{note},{rng.randrange(50):06d},2025-06-01,1"
        for i, note in enumerate(sampled_notes)
    ]
    text = line_end.join([HEADER, *lines[:300], "", *lines[300:]])
    (tmp_path / "valuation.csv").write_bytes(f"\N{BYTE ORDER MARK}{text}".encode())
    records = csv.DictReader(io.StringIO(text, newline=""))
    expected = [(row["ts_code"], float(row["pb"]), [row["note"]]) for row in records]

    df = read_csv(
        small_ranges,
        str(tmp_path / "valuation.csv"),
        VALUATION_TABLE.with_extras(["note"]),
        with_position=True,
    )
    actual = sorted(
        df.selectExpr(
            "_position", "spark_partition_id() AS task", "ts_code", "pb", "extras"
        ).collect()
    )
    assert [row[2:] for row in actual] == expected and len(
        {row.task for row in actual}
    ) >= 4
    deduplicated_df = (
        OutputFolder(small_ranges, str(tmp_path))
        .read_unique("valuation")
        .select("ts_code", "pb")
    )
    assert dict(deduplicated_df.collect()) == {code: pb for code, pb, _ in expected}


def test_split_parquet_deduplication_keeps_last_row(small_ranges, tmp_path):
    rows = [
        dict(ts_code=f"{n % 7:06d}", trade_date=day(1), pe_ttm=1.0, pb=float(-n))
        for n in range(3000)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows), tmp_path / "valuation.parquet", row_group_size=200
    )
    deduplicated_df = (
        OutputFolder(small_ranges, str(tmp_path), "parquet")
        .read_unique("valuation")
        .select("ts_code", "pb")
    )
    assert dict(deduplicated_df.collect()) == {
        row["ts_code"]: row["pb"] for row in rows
    }


@pytest.mark.parametrize(
    ("second_file", "complaint"),
    [
        (f'{HEADER}\n1,"never closed\n', "b.csv ends inside"),
        ("pe_ttm,note,ts_code,trade_date,pb", "different headers"),
    ],
)
def test_rejects_unclosed_quotes_and_mismatched_headers(
    spark, tmp_path, second_file, complaint
):
    (tmp_path / "a.csv").write_text(
        f'{HEADER}\n1,"two\nlines of remarks",1,2025-06-01,1\n'
    )
    (tmp_path / "b.csv").write_text(second_file)
    with pytest.raises(ValueError, match=complaint):
        read_csv(spark, str(tmp_path), VALUATION_TABLE)
