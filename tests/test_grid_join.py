"""Test that the grid join matches regular joins and distributes skewed many-to-many keys across tasks."""

import random
from collections import Counter

import pytest

from factorloom.operators import fetches
from factorloom.operators.grid_join import grid_join, plan_grids
from factorloom.partitioning import GROUP_LIMIT_SETTING
from tests.retries import inject_task_failures, run_with_task_retries


@pytest.mark.parametrize("how", ["inner", "left"])
def test_matches_nested_loop_join(cramped_spark, how):
    rng = random.Random(how)
    keys = ["hot"] * 6 + ["warm", "warm", None, *"abcdefgh"]
    left, right = (
        [(rng.choice(keys), rng.randrange(6)) for _ in range(60)] for _ in range(2)
    )
    left += [("only left", 1)] * 9 + [("once", 1)]
    right += [("once", 2)]
    expected = Counter()
    for key, x in left:
        matches = [
            y
            for right_key, y in right
            if key is not None and key == right_key and x < y
        ]
        expected.update((key, x, y) for y in matches or [None] * (how == "left"))
    input_dfs = map(
        cramped_spark.createDataFrame,
        (left, right),
        ("k string, x int", "k string, y int"),
    )
    assert (
        Counter(map(tuple, grid_join(*input_dfs, ["k"], how, "x < y").collect()))
        == expected
    )


def test_grid_cells_are_as_square_as_row_counts_allow(spark):
    row_counts = [
        (500, 500),
        (3000, 3000),
        (1_000_000, 2),
        (1, 600_000),
        (4 * 10**9, 4 * 10**9),
        (10**6, 0),
    ]
    actual = plan_grids(
        spark.createDataFrame(row_counts, "left_rows long, right_rows long"), 250_000
    ).collect()
    assert [row[2:] for row in actual] == [
        (6, 6),
        (8, 1),
        (1, 3),
        (8_000_000, 8_000_000),
    ]


@pytest.mark.parametrize("row_id", ["id", "7L"])
def test_hot_key_is_distributed_across_tasks_even_with_duplicate_rows(spark, row_id):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    df = session.range(3100).selectExpr(
        f"{row_id} AS row_id",
        "IF(id < 3000, 'hot', string(id)) AS ts_code",
        "DATE '2025-06-02' AS trade_date",
        "TIMESTAMP_NTZ '2025-06-02 18:00:00' AS fetched_at",
        *(f"1D AS {name}" for name in ("close", "volume", "pe_ttm", "pb")),
    )
    expected_df = df.selectExpr("ts_code", "row_id AS a").join(
        df.selectExpr("ts_code", "row_id AS b"), "ts_code"
    )
    checksum = expected_df.selectExpr("sum(hash(a, b))").first()[0]
    for joined_df in (fetches.join_fetches(df, df), fetches.match_fetches(df, df, 24)):
        hashed_df = joined_df.selectExpr(
            "spark_partition_id() AS task",
            "hash(bar_row_id, valuation_row_id) AS h",
            "1 AS n",
        )
        _, sums, counts = zip(*hashed_df.groupBy("task").sum("h", "n").collect())
        assert (sum(counts), sum(sums)) == (9_000_100, checksum)
        assert (
            sum(count > 100 for count in counts) >= 12 and max(counts) < 9_000_000 / 5
        )


def join_unreliable_sides(spark):
    spark.conf.set(GROUP_LIMIT_SETTING, "25")
    df = inject_task_failures(
        spark.range(0, 40, 1, 2).selectExpr("greatest(id, 29) AS k", "id AS x")
    )
    return grid_join(
        df, df.withColumnRenamed("x", "y"), ["k"], "left", "x < y"
    ).collect()


def test_task_retries_do_not_drop_or_duplicate_rows(tmp_path):
    matched = [(29, x, y) for y in range(30) for x in range(y)]
    unmatched = [(x, x, None) for x in range(29, 40)]
    assert Counter(run_with_task_retries(join_unreliable_sides, tmp_path)) == Counter(
        matched + unmatched
    )
